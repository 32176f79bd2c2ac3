"""Reading the bank's tables.

Raw exports carry every value as text. They are bound by column name, so
extra or reordered columns in an export do not matter, and a missing column
is an error.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.sources.csv_exports import NULL_TOKENS, read_csv_export

# Columns each raw export must have (all text).
RAW_COLUMNS = {
    "account_holders": ["client_id", "age", "first_relationship_date", "receives_salary_at_bank",
                        "credit_rating", "segment"],
    "bank_products": ["product_id", "client_id", "product_domain", "opening_date", "closing_date"],
    "bank_transactions": ["product_id", "txn_datetime", "amount", "channel", "direction"],
    "bank_balances": ["product_id", "balance_type", "valid_from", "balance"],
    "bank_contacts": ["case_id", "client_id", "created_at", "case_type", "note"],
}
RAW_TABLES = tuple(RAW_COLUMNS)


def require_columns(df: DataFrame, columns, what: str = "table") -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}")
    return df


def table_path(base_dir: str, name: str) -> str:
    """``<base_dir>/<name>.parquet``, or a folder of that name."""
    path = os.path.join(base_dir, f"{name}.parquet")
    if not os.path.exists(path) and os.path.exists(os.path.join(base_dir, name)):
        path = os.path.join(base_dir, name)
    return path


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Read the table at ``table_path``; optionally keep only ``columns``, failing if any is missing."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = require_columns(df, columns, name).select(*columns)
    return df


def files_version(spark: SparkSession, base_dir: str, names) -> int:
    """A number that changes when a file of the named tables is added, removed or rewritten. The files
    are listed, not read, so this takes as long for a large table as for a small one."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(base_dir, n) for n in names])
    stamp = F.xxhash64("path", "length", "modificationTime")
    return files.agg(F.coalesce(F.bit_xor(stamp), F.lit(0))).first()[0]


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw export (Parquet of text columns), bound by header name."""
    return read_table(spark, base_dir, name, RAW_COLUMNS[name])


def read_raw_csv(spark: SparkSession, path: str, name: str, null_tokens=NULL_TOKENS) -> DataFrame:
    """The CSV export of a raw table, bound by header name, with extra columns left out."""
    return read_csv_export(spark, path, RAW_COLUMNS[name], null_tokens)


def read_raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {n: read_raw(spark, base_dir, n) for n in RAW_TABLES}


def read_decision_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "decision_log")


def read_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "action_catalog", ["action_idx", "action", "cost"])
