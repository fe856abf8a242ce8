"""Readers of the landed tables and typing of raw policy records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.functions.parse import parse_date, parse_money
from carrierlake.schemas import POLICY_FIELDS, RAW_CLAIM_SCHEMA, RAW_POLICY_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def raw_policies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_policies").select(*RAW_POLICY_SCHEMA.fieldNames())


def raw_claims(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_claims").select(*RAW_CLAIM_SCHEMA.fieldNames())


def type_policies(raw: DataFrame) -> DataFrame:
    """Parse both dates and the premium of raw policy rows; failures give NULL.

    Every other column passes through unchanged, and every row is kept.
    """
    typed = {
        "effective_date": parse_date("effective_date"),
        "expiration_date": parse_date("expiration_date"),
        "annual_premium": parse_money("annual_premium"),
    }
    return raw.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in POLICY_FIELDS],
        "file_name",
        "load_timestamp",
    )
