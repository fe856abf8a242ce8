"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: the text holds all
turns up to and including it, and only the words of that reply are trained on.
A conversation that goes on after its last reply, or has none, gives one more
example without a target, so that no turn is lost.

A turn is written ``<|role|>text</s>``.  Control strings inside roles and
texts, those of this template and of other common ones, get a backslash after
their first character; text that already looks so gets one more.  Reading a
text back takes one off again, so formatting is reversible.

All of it is DataFrame expressions.  An example is one value by design, so a
conversation has to fit into a row; its examples grow with the square of its
turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SPEAKS, END = "<|", "|>", "</s>"
# Places inside a control string: its first character, backslashes, and what makes it one.
_REST = r"(?=[|>]|/?s>|/?INST\]|<SYS>>|</?SYS>>)"
_PLAIN = r"([<|\[])(\\*)" + _REST
_ESCAPED = r"([<|\[])\\(\\*)" + _REST


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_PLAIN), F.lit(r"$1\\$2"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2"))


def expand_replies(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                   role_column: str = "role", text_column: str = "text", target_role: str = "assistant") -> DataFrame:
    """``(id_column, example, text, target_start, target_chars)``, one row per example.

    ``example`` counts from 0.  The target is the part of ``text`` that counts
    in the loss, in characters from 0; both numbers are 0 without a target.
    Turns are ordered by turn, then role and text, repeats included; a null
    turn comes first, a null role or text counts as empty.  Other columns are
    not read.
    """
    said = F.struct(
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    turns = conversations.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    written = turns.select("id", F.transform("turns", lambda t: F.struct(
        (t["role"] == target_role).alias("is_reply"),
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(SPEAKS)).alias("head"),
        escape(t["text"]).alias("body"))).alias("turns"))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda n: F.get("turns", n - 1)["is_reply"] | (n == last))
    examples = written.select("id", "turns", F.posexplode(ends).alias("example", "end"))
    final = F.get("turns", F.col("end") - 1)
    before = F.array_join(F.transform(
        F.slice("turns", 1, F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return examples.select(
        "id", "example", before.alias("before"), final.alias("final"),
    ).select(
        F.col("id").alias(id_column), "example",
        F.concat("before", "final.head", "final.body", F.lit(END)).alias("text"),
        F.when(F.col("final.is_reply"), F.length("before") + F.length("final.head")).otherwise(0).alias("target_start"),
        F.when(F.col("final.is_reply"), F.length("final.body")).otherwise(0).alias("target_chars"),
    )


def target_text(text: Column, start: Column, chars: Column) -> Column:
    """What an example trains on, as it was said."""
    return unescape(F.substring(text, start + 1, chars))


def read_turns(text: Column) -> Column:
    """The ``array<struct<role, text>>`` that an example was written from."""
    turns = F.filter(F.split(text, END, -1), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring(F.substring_index(t, SPEAKS, 1), len(TURN) + 1, 1 << 30)).alias("role"),
        unescape(F.substring(t, F.length(F.substring_index(t, SPEAKS, 1)) + len(SPEAKS) + 1, F.length(t))).alias("text")))
