"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
holds the jobs that apply an operator to whole tables of a folder.
"""
