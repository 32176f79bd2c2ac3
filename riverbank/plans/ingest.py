"""Ingest queries: typed tables, the ingest audit, the census and date coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.plans.sqlparts import (
    TYPED_BALANCES_SELECT, TYPED_CONTACTS_SELECT, TYPED_HOLDERS_SELECT, TYPED_PRODUCTS_SELECT,
    TYPED_TRANSACTIONS_SELECT, sql_date, sql_ts,
)
from riverbank.sources import typed as T
from riverbank.sources.sinks import stored
from riverbank.sources.tables import RAW_TABLES, read_raw, read_raw_csv, read_raw_tables


def load_typed(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five raw exports, parsed."""
    return T.typed_tables(read_raw_tables(spark, base_dir))


def typed_holders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed clients and return them."""
    return stored(T.typed_holders(read_raw(spark, base_dir, "account_holders")), "typed_holders")


def typed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed products, and beside them how many closing dates held the still-open placeholder."""
    raw = read_raw(spark, base_dir, "bank_products")
    stored(T.placeholder_hits(raw), "typed_products_placeholders")
    return stored(T.typed_products(raw), "typed_products")


def typed_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed ledger partitioned by month (unreadable times share one partition) and return it."""
    typed = T.typed_transactions(read_raw(spark, base_dir, "bank_transactions"))
    return stored(typed.withColumn("month", F.trunc("txn_time", "month")), "typed_transactions", ["month"]).drop("month")


def typed_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed balances and return them."""
    return stored(T.typed_balances(read_raw(spark, base_dir, "bank_balances")), "typed_balances")


def typed_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed contacts and return them."""
    return stored(T.typed_contacts(read_raw(spark, base_dir, "bank_contacts")), "typed_contacts")


def load_csv_exports(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the five exports ``<csv_dir>/<table>.csv`` (files or folders of files), write their text
    columns and the typed tables made from them, and return what was loaded, to compare with what was sent:
    rows, nulls and characters per table and column."""
    parts = []
    for name in RAW_TABLES:
        raw = stored(read_raw_csv(spark, f"{csv_dir}/{name}.csv", name), name)
        stored(T.TYPERS[name](raw), f"typed_{name}")
        sums = raw.agg(F.count(F.lit(1)).alias("n_rows"), *[f(c).alias(f"{k}_{c}") for c in raw.columns for k, f in (
            ("null", lambda c: F.count_if(F.col(c).isNull())), ("chars", lambda c: F.coalesce(F.sum(F.length(c)), F.lit(0))))])
        columns = [F.struct(F.lit(c).alias("column_name"), F.col("n_rows"), F.col(f"null_{c}").alias("n_null"), F.col(f"chars_{c}").alias("n_chars")) for c in raw.columns]
        parts.append(sums.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, parts)


def ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.ingest_audit(read_raw_tables(spark, base_dir))


def table_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows (repeats counted) and columns of each raw table."""
    parts = []
    for name in RAW_TABLES:
        df = read_raw(spark, base_dir, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATED_COLUMNS = [
    ("account_holders", "first_relationship_date"),
    ("bank_products", "opening_date"),
    ("bank_products", "closing_date"),
    ("bank_transactions", "txn_time"),
    ("bank_balances", "valid_from"),
    ("bank_contacts", "created_at"),
]


def date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest parsed value of each dated column; unreadable values ignored."""
    typed = load_typed(spark, base_dir)
    parts = []
    for table, col in DATED_COLUMNS:
        x = F.col(col).cast("timestamp_ntz")
        parts.append(typed[table].agg(F.min(x).alias("earliest"), F.max(x).alias("latest"),
                                      F.count(x).alias("n_values"))
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             "earliest", "latest", "n_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TYPED_HOLDERS_SQL = TYPED_HOLDERS_SELECT
TYPED_PRODUCTS_SQL = TYPED_PRODUCTS_SELECT
TYPED_TRANSACTIONS_SQL = TYPED_TRANSACTIONS_SELECT
TYPED_BALANCES_SQL = TYPED_BALANCES_SELECT
TYPED_CONTACTS_SQL = TYPED_CONTACTS_SELECT

TABLE_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, {n}::INT AS n_columns FROM {t}"
    for t, n in [("account_holders", 6), ("bank_products", 5), ("bank_transactions", 5),
                 ("bank_balances", 4), ("bank_contacts", 5)])

_DATE_SQL_EXPR = {
    ("account_holders", "first_relationship_date"): sql_date("first_relationship_date"),
    ("bank_products", "opening_date"): sql_date("opening_date"),
    ("bank_products", "closing_date"): f"CASE WHEN closing_date = '1/1/2023/' THEN NULL ELSE {sql_date('closing_date')} END",
    ("bank_transactions", "txn_time"): sql_ts("txn_datetime"),
    ("bank_balances", "valid_from"): sql_date("valid_from"),
    ("bank_contacts", "created_at"): sql_ts("created_at"),
}

DATE_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min(v)::TIMESTAMP AS earliest, max(v)::TIMESTAMP AS latest, "
    f"count(v) AS n_values FROM (SELECT ({e})::TIMESTAMP AS v FROM {t})"
    for (t, c), e in _DATE_SQL_EXPR.items())


def _audit_sql() -> str:
    from riverbank.plans.sqlparts import sql_eu_number, sql_plain_number
    parsed = {
        ("account_holders", "age"): sql_plain_number("age"),
        ("account_holders", "first_relationship_date"): sql_date("first_relationship_date"),
        ("account_holders", "credit_rating"): sql_plain_number("credit_rating"),
        ("bank_products", "opening_date"): sql_date("opening_date"),
        ("bank_products", "closing_date"): _DATE_SQL_EXPR[("bank_products", "closing_date")],
        ("bank_transactions", "txn_datetime"): sql_ts("txn_datetime"),
        ("bank_transactions", "amount"): sql_eu_number("amount"),
        ("bank_balances", "valid_from"): sql_date("valid_from"),
        ("bank_balances", "balance"): sql_eu_number("balance"),
        ("bank_contacts", "created_at"): sql_ts("created_at"),
    }
    from riverbank.sources.tables import RAW_COLUMNS
    parts = []
    for t, cols in RAW_COLUMNS.items():
        for c in cols:
            e = parsed.get((t, c), c)
            hits = "count(*) FILTER (WHERE closing_date = '1/1/2023/')" if (t, c) == ("bank_products", "closing_date") else "0"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS raw_nulls, "
                f"count(*) FILTER (WHERE ({e}) IS NULL) AS parsed_nulls, "
                f"(count(*) FILTER (WHERE ({e}) IS NULL) - count(*) FILTER (WHERE {c} IS NULL) - {hits})::BIGINT AS failed, "
                f"({hits})::BIGINT AS placeholder_hits FROM {t}")
    return " UNION ALL ".join(parts)


INGEST_AUDIT_SQL = _audit_sql()
