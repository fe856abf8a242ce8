"""Readers of landing folders: files waiting to be loaded, with their lineage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.functions.parse import ntz_literal


def list_landing_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """``(file_name, path, size_bytes, modified_at)`` of the files below ``path``.

    Only file metadata is selected, so no file content is read.
    """
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def read_claim_files(spark: SparkSession, path: str, load_time: datetime | Column) -> DataFrame:
    """Raw claim rows of the NDJSON files below ``path``: one row per line.

    Each line is kept whole as ``raw_data`` (blank and broken lines included,
    so validation can report them), with the file's name and the load time.
    Lines end at line feeds only; a carriage return before one is no data.
    """
    stamp = load_time if isinstance(load_time, Column) else ntz_literal(load_time)
    return spark.read.text(path, lineSep="\n").select(
        F.regexp_replace("value", r"\r\z", "").alias("raw_data"),
        F.col("_metadata.file_name").alias("file_name"),
        stamp.cast("timestamp_ntz").alias("load_timestamp"),
    )
