"""DuckDB spellings of the ingest parsing rules, used to state what the
jobs return as plain SQL over the raw tables."""

from __future__ import annotations


def sql_date(c: str) -> str:
    s = f"regexp_replace(trim({c}), '/$', '')"
    return (f"CASE WHEN regexp_full_match({s}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"THEN try_strptime({s}, '%d/%m/%Y')::DATE END")


def sql_ts(c: str) -> str:
    s = f"replace(trim({c}), '/ ', ' ')"
    return (f"CASE WHEN regexp_full_match({s}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}') "
            f"THEN try_strptime({s}, '%d/%m/%Y %H:%M:%S') END")


def sql_eu_number(c: str) -> str:
    s = f"replace(replace({c}, '.', ''), ',', '.')"
    return f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN try_cast({s} AS DOUBLE) END"


def sql_plain_number(c: str) -> str:
    s = f"trim({c})"
    return f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN try_cast({s} AS DOUBLE) END"


def sql_uniform(seed: int, tag: str, key: str) -> str:
    """The keyed uniform of ``riverbank.functions.columns.keyed_uniform``."""
    return (f"((('0x' || substr(md5(concat_ws('|', '{seed}', '{tag}', CAST({key} AS VARCHAR))), 1, 13))::BIGINT"
            f" + 0.5) / 4503599627370496.0)")


TYPED_HOLDERS_SELECT = (
    f"SELECT client_id, {sql_plain_number('age')} AS age, "
    f"{sql_date('first_relationship_date')} AS first_relationship_date, receives_salary_at_bank, "
    f"{sql_plain_number('credit_rating')} AS credit_rating, segment FROM account_holders")

TYPED_PRODUCTS_SELECT = (
    f"SELECT product_id, client_id, product_domain, {sql_date('opening_date')} AS opening_date, "
    f"CASE WHEN closing_date = '1/1/2023/' THEN NULL ELSE {sql_date('closing_date')} END AS closing_date, "
    f"coalesce(closing_date = '1/1/2023/', false) AS open_placeholder FROM bank_products")

TYPED_TRANSACTIONS_SELECT = (
    f"SELECT product_id, {sql_ts('txn_datetime')} AS txn_time, {sql_eu_number('amount')} AS amount, "
    f"channel, direction FROM bank_transactions")

TYPED_BALANCES_SELECT = (
    f"SELECT product_id, balance_type, {sql_date('valid_from')} AS valid_from, "
    f"{sql_eu_number('balance')} AS balance FROM bank_balances")

TYPED_CONTACTS_SELECT = (
    f"SELECT case_id, client_id, {sql_ts('created_at')} AS created_at, case_type, note FROM bank_contacts")
