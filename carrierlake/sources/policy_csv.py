"""Policy CSV files: listing, header checks and parsing bound by header name.

Files are handled as rows ``(file_name, modified_at, content)``, whether they
come from a landing folder (``read_landing_folder``) or from a table of
pending files.  Parsing stays on the JVM and needs no shuffle: patterns split
each file's content into records and each record into values, and values are
bound to the 22 policy fields through the file's own header, so files with
different column orders, letter case, missing or extra columns all land
correctly.  A quote opens a quoted value only at its start and only if it is
closed again; any other quote is text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrierlake.functions.parse import ntz_literal
from carrierlake.schemas import POLICY_FIELDS

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# One value with the spaces around it; a quoted one may hold commas and line breaks.
_VALUE = rf" *+(?:{_QUOTED} *+(?=[,\n]|\z)|[^,\n]*+)"
_RECORD = rf"({_VALUE}(?:,{_VALUE})*+)(?:\n|\z)"
# Values that mean "no value" after unquoting.
NULL_TOKENS = ["", "NULL", "null"]


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files of a landing folder as ``(file_name, modified_at, content)``, one row per file."""
    return spark.read.option("wholetext", "true").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"),
    )


def list_files(files: DataFrame) -> DataFrame:
    """File name, size in UTF-8 bytes and modification time of each pending file."""
    return files.select("file_name", F.octet_length("content").cast("bigint").alias("size_bytes"), "modified_at")


def _header_line(content: Column) -> Column:
    return F.regexp_replace(F.split(content, "\n", 2)[0], "\r$", "")


def header_check(files: DataFrame) -> DataFrame:
    """Compare each file's header with the 22 expected fields.

    The header is the first line split at commas; names match fields ignoring
    letter case and surrounding spaces.
    """
    expected = F.array(*[F.lit(f) for f in POLICY_FIELDS])
    names = F.split(_header_line(F.col("content")), ",", -1)
    norm = F.transform(names, lambda n: F.lower(F.trim(n)))
    matched_positions = F.filter(
        F.transform(norm, lambda n: F.array_position(expected, n)), lambda p: p > 0
    )
    return files.select(
        "file_name",
        F.size(names).cast("int").alias("column_count"),
        F.filter(expected, lambda f: ~F.array_contains(norm, f)).alias("missing_fields"),
        F.filter(names, lambda n: ~F.array_contains(expected, F.lower(F.trim(n)))).alias("extra_columns"),
        (matched_positions == F.array_sort(matched_positions)).alias("canonical_order"),
    )


def _values(record: Column) -> Column:
    """The values of a record: spaces outside quotes removed, quoted values unquoted."""
    def plain(value: Column) -> Column:
        text = F.trim(value)
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.when(text.rlike(rf"\A{_QUOTED}\z"), inner).otherwise(text)

    # A comma before the first value too, so that no match is empty.
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_VALUE})"), F.lit(1)), plain)


def parse_policy_files(files: DataFrame, load_time) -> DataFrame:
    """Raw policy records of every file, bound to the 22 fields by header name.

    ``load_time`` stamps ``load_timestamp`` (a value or a Column).  Fields a
    file lacks are NULL, unknown columns are dropped, and empty, ``NULL`` and
    ``null`` values become NULL.
    """
    content = files.select("file_name", F.replace("content", F.lit("\r\n"), F.lit("\n")).alias("content"))
    names = F.transform(_values(F.regexp_extract("content", _RECORD, 1)), lambda n: F.lower(F.trim(n)))
    # Where each of the 22 fields stands in the file's records; 0 if it is missing.
    places = F.transform(F.array(*[F.lit(f) for f in POLICY_FIELDS]), lambda f: F.array_position(names, f).cast("int"))
    records = (
        content.select("file_name", places.alias("places"),
                       F.regexp_extract_all("content", F.lit(_RECORD), F.lit(1)).alias("records"))
        .select("file_name", "places", F.posexplode("records").alias("number", "record"))
        .where((F.col("number") > 0) & (F.trim("record") != ""))
        .select("file_name", "places", _values(F.col("record")).alias("record"))
    )

    def field(number: int, name: str) -> Column:
        value = F.get("record", F.get("places", F.lit(number)) - 1)
        return F.when(~value.isin(*NULL_TOKENS), value).alias(name)

    stamp = load_time if isinstance(load_time, Column) else ntz_literal(load_time)
    return records.select(
        *[field(i, f) for i, f in enumerate(POLICY_FIELDS)],
        "file_name",
        stamp.cast("timestamp_ntz").alias("load_timestamp"),
    )


# The same for text as it was written, where a line may also end in a carriage return and a line feed.
_LINE_END = r"\r?\n"
_WRITTEN_VALUE = rf" *+(?:{_QUOTED} *+(?=,|{_LINE_END}|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_WRITTEN_RECORD = rf"({_WRITTEN_VALUE}(?:,{_WRITTEN_VALUE})*+)(?:{_LINE_END}|\z)"


def rejected_records(files: DataFrame) -> DataFrame:
    """``(file_name, line_number, reason, record_text)``: records that do not fit their file's header.

    ``unterminated_quote``: a value starts with a quote that is never closed, or
    closed before other text; it encloses nothing then.  ``too_many_values``:
    more values than the header has names.  Lines count from 1, the header.
    Equal file names are still two files.
    """
    rows = files.select(
        F.monotonically_increasing_id().alias("file"), "file_name",
        F.size(F.split(F.split("content", "\n", 2)[0], ",", -1)).alias("names"),
        F.regexp_replace("content", r"\A[^\n]*+\n?+", "").alias("body"))
    records = rows.select("file", "file_name", "names", F.posexplode(
        F.regexp_extract_all("body", F.lit(_WRITTEN_RECORD), F.lit(1))).alias("at", "record_text"))
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    lines = F.length("record_text") - F.length(F.replace("record_text", F.lit("\n"), F.lit(""))) + 1
    values = F.regexp_extract_all(F.concat(F.lit(","), "record_text"), F.lit(f",({_WRITTEN_VALUE})"), F.lit(1))
    unclosed = F.exists("values", lambda v: F.trim(v).startswith('"') & ~F.trim(v).rlike(rf"\A{_QUOTED}\z"))
    reason = F.when(unclosed, "unterminated_quote").when(F.size("values") > F.col("names"), "too_many_values")
    return (records.withColumns({"line_number": F.coalesce(F.sum(lines).over(before), F.lit(0)) + 2, "values": values})
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", F.col("line_number").cast("bigint").alias("line_number"), "reason", "record_text"))
