"""Flattening of landed claim documents.

Bare numbers are put in quotes before parsing, so amounts and codes arrive as
they were written.  The line is then parsed as the only element of an array:
a second object, trailing text, single quotes or NaN make it malformed.  The
address object is read from ``address`` when that is an object, else from
``structured_address``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.functions.parse import ntz_literal, parse_date, parse_money, parse_timestamp
from carrierlake.schemas import CLAIM_COLUMNS

# White space around a document (JSON's four, plus vertical tab and form feed).
_WHITE_SPACE = " \t\n\r\u000b\u000c"

# Top-level keys read from a claim document, all as text.
CLAIM_KEYS = [
    "claim_id", "policy_number", "customer_id", "address", "structured_address", "claim_type",
    "incident_date", "fnol_datetime", "status", "report_channel", "total_incurred", "total_paid",
]
_DOC_SCHEMA = "array<struct<" + ", ".join(f"{k}: string" for k in CLAIM_KEYS) + ">>"
# A bare JSON number (group 2) after text that holds no other (group 1), strings skipped whole.
_BARE_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)')
_ADDRESS_SCHEMA = "city string, state string, zip string"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def classify_lines(raw: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed document), ``is_blank`` and ``is_malformed``."""
    quoted = F.regexp_replace("raw_data", F.lit(_BARE_NUMBER), F.lit('$1"$2"'))
    docs = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), _DOC_SCHEMA, _JSON_OPTIONS)
    text = F.btrim("raw_data", F.lit(_WHITE_SPACE))
    blank = F.coalesce(text == "", F.lit(True))
    # One row out for one row in.  Unlike a plain column, its parse is not repeated by the filters above it.
    one = F.transform(F.array(docs), lambda d: F.when(F.size(d) == 1, F.get(d, F.lit(0))))
    parsed = raw.select("*", F.explode(one).alias("doc")).withColumn("is_blank", blank)
    whole_object = text.startswith("{") & text.endswith("}")
    is_object = whole_object & F.col("doc").isNotNull()
    return parsed.withColumn("is_malformed", ~F.col("is_blank") & ~F.coalesce(is_object, F.lit(False)))


def split_claim_files(files: DataFrame, load_time) -> DataFrame:
    """Raw claim rows of whole files ``(file_name, content)``: one row per line, kept as written.

    A line ends at a line feed or at the end of the file.  A carriage return
    directly before a line feed belongs to the line end, any other one to the
    line.  Blank and broken lines come along; the load judges them.
    """
    stamp = load_time if isinstance(load_time, Column) else ntz_literal(load_time)
    # A line feed at the very end begins no further line.
    body = F.regexp_replace("content", r"\r?\n\z", "")
    lines = F.when(F.col("content") != "", F.split(body, r"\r?\n", -1))
    return files.select(F.explode(lines).alias("raw_data"), "file_name", stamp.cast("timestamp_ntz").alias("load_timestamp"))


def _address(text: Column) -> Column:
    """The address struct of a key whose value is a JSON object, else NULL."""
    return F.when(F.ltrim(text).startswith("{"), F.from_json(text, _ADDRESS_SCHEMA))


def claim_fields(doc: Column) -> dict[str, Column]:
    """The claim columns read from a parsed document, as text or typed values."""
    primary = _address(doc["address"])
    fallback = _address(doc["structured_address"])

    def place(field: str) -> Column:
        return F.when(primary.isNotNull(), primary[field]).otherwise(fallback[field])

    return {
        "claim_id": doc["claim_id"],
        "policy_number": doc["policy_number"],
        "customer_id": doc["customer_id"],
        "incident_date": parse_date(doc["incident_date"]),
        "fnol_datetime": parse_timestamp(doc["fnol_datetime"]),
        "claim_status": doc["status"],
        "report_channel": doc["report_channel"],
        "total_incurred": parse_money(doc["total_incurred"]),
        "total_paid": parse_money(doc["total_paid"]),
        "city": place("city"),
        "state": place("state"),
        "zip": place("zip"),
        "claim_type": doc["claim_type"],
    }


def flatten_claims(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed claim rows of every landed line that holds one JSON object.

    Blank and malformed lines are left out, repeats are kept.  Failed parses
    are NULL.  With ``keep_raw`` the original ``raw_data`` text is kept too.
    """
    lines = classify_lines(raw).where(~F.col("is_blank") & ~F.col("is_malformed"))
    fields = claim_fields(F.col("doc"))
    cols = [fields[c].alias(c) for c in CLAIM_COLUMNS if c in fields]
    cols += [F.col("file_name").alias("source_file"), F.col("load_timestamp")]
    if keep_raw:
        cols.append(F.col("raw_data"))
    return lines.select(*cols)
