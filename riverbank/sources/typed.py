"""The ingest job: raw text exports to typed tables.

Each function is one ``select`` over its raw table. Unreadable values become
NULL and the row stays, so the typed table always has as many rows as the
export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.config import OPEN_PLACEHOLDER
from riverbank.functions.parse import day_first_date, day_first_timestamp, eu_number, plain_number


def typed_holders(raw: DataFrame) -> DataFrame:
    return raw.select(
        "client_id",
        plain_number("age").alias("age"),
        day_first_date("first_relationship_date").alias("first_relationship_date"),
        "receives_salary_at_bank",
        plain_number("credit_rating").alias("credit_rating"),
        "segment",
    )


def typed_products(raw: DataFrame, placeholder: str = OPEN_PLACEHOLDER) -> DataFrame:
    """Validity intervals. The raw closing text ``placeholder`` means still
    open and becomes NULL before parsing; ``open_placeholder`` marks it."""
    is_placeholder = F.coalesce(F.col("closing_date") == F.lit(placeholder), F.lit(False))
    return raw.select(
        "product_id", "client_id", "product_domain",
        day_first_date("opening_date").alias("opening_date"),
        F.when(~is_placeholder, day_first_date("closing_date")).alias("closing_date"),
        is_placeholder.alias("open_placeholder"),
    )


def typed_transactions(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_id",
        day_first_timestamp("txn_datetime").alias("txn_time"),
        eu_number("amount").alias("amount"),
        "channel", "direction",
    )


def typed_balances(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_id", "balance_type",
        day_first_date("valid_from").alias("valid_from"),
        eu_number("balance").alias("balance"),
    )


def typed_contacts(raw: DataFrame) -> DataFrame:
    return raw.select(
        "case_id", "client_id",
        day_first_timestamp("created_at").alias("created_at"),
        "case_type", "note",
    )


TYPERS = {
    "account_holders": typed_holders,
    "bank_products": typed_products,
    "bank_transactions": typed_transactions,
    "bank_balances": typed_balances,
    "bank_contacts": typed_contacts,
}

# Raw column -> (typed column, parser) for the columns that the ingest job parses.
PARSED_COLUMNS = {
    "account_holders": {"age": ("age", plain_number),
                        "first_relationship_date": ("first_relationship_date", day_first_date),
                        "credit_rating": ("credit_rating", plain_number)},
    "bank_products": {"opening_date": ("opening_date", day_first_date),
                      "closing_date": ("closing_date", None)},
    "bank_transactions": {"txn_datetime": ("txn_time", day_first_timestamp), "amount": ("amount", eu_number)},
    "bank_balances": {"valid_from": ("valid_from", day_first_date), "balance": ("balance", eu_number)},
    "bank_contacts": {"created_at": ("created_at", day_first_timestamp)},
}


def _parsed(name: str, c: str, placeholder: str):
    _, parser = PARSED_COLUMNS[name][c]
    if parser is None:
        return F.when(~F.coalesce(F.col(c) == F.lit(placeholder), F.lit(False)), day_first_date(c))
    return parser(c)


def typed_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: TYPERS[name](df) for name, df in raw.items()}


def placeholder_hits(raw_products: DataFrame, placeholder: str = OPEN_PLACEHOLDER) -> DataFrame:
    """How many closing dates carry the still-open placeholder."""
    return raw_products.agg(F.count_if(F.col("closing_date") == placeholder).alias("placeholder_hits"))


def ingest_audit(raw: dict[str, DataFrame], placeholder: str = OPEN_PLACEHOLDER) -> DataFrame:
    """Per table and column: rows, NULLs before and after parsing, values the
    parser rejected, and placeholder hits. One aggregate pass per table."""
    parts = []
    for name, df in raw.items():
        parsed = PARSED_COLUMNS[name]
        aggs = [F.count(F.lit(1)).alias("rows")]
        stack = []
        for c in df.columns:
            after = _parsed(name, c, placeholder) if c in parsed else F.col(c)
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"raw__{c}"))
            aggs.append(F.count_if(after.isNull()).alias(f"parsed__{c}"))
            hits = (F.count_if(F.col(c) == placeholder) if (name, c) == ("bank_products", "closing_date")
                    else F.lit(0).cast("bigint"))
            aggs.append(hits.alias(f"hits__{c}"))
            stack.append(F.struct(F.lit(c).alias("column_name"), F.col(f"raw__{c}").alias("raw_nulls"),
                                  F.col(f"parsed__{c}").alias("parsed_nulls"),
                                  F.col(f"hits__{c}").alias("placeholder_hits")))
        wide = df.agg(*aggs)
        parts.append(wide.select(F.lit(name).alias("table_name"), F.col("rows"),
                                 F.explode(F.array(*stack)).alias("s")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "s.column_name", F.col("rows").cast("bigint").alias("rows"),
        F.col("s.raw_nulls").cast("bigint").alias("raw_nulls"),
        F.col("s.parsed_nulls").cast("bigint").alias("parsed_nulls"),
        (F.col("s.parsed_nulls") - F.col("s.raw_nulls") - F.col("s.placeholder_hits")).cast("bigint").alias("failed"),
        F.col("s.placeholder_hits").cast("bigint").alias("placeholder_hits"),
    )
