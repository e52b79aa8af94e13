"""Declared schemas of the raw input tables.

Inputs are always read with these schemas, so a file whose columns or types drift
fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CONSTITUENTS = _schema(
    ("security_id", LongType()), ("ticker", StringType()), ("company", StringType()),
    ("sector", StringType()), ("sub_industry", StringType()), ("date_added", StringType()),
    ("list_pos", LongType()),
)

LISTING_PAGES = _schema(
    ("page_id", LongType()), ("url", StringType()), ("fetched_at", TimestampType()),
    ("html", StringType()),
)

RATING_PAYLOADS = _schema(
    ("payload_id", LongType()), ("ticker", StringType()), ("attribute", StringType()),
    ("value", StringType()), ("fetched_at", TimestampType()), ("received_at", TimestampType()),
)

FUNDAMENTAL_PAYLOADS = _schema(
    ("fetch_id", LongType()), ("ticker", StringType()), ("fetched_at", TimestampType()),
    ("received_at", TimestampType()), ("http_status", IntegerType()), ("body", StringType()),
)

VENDOR_FILES = _schema(
    ("file_id", LongType()), ("file_name", StringType()), ("delivered_at", TimestampType()),
    ("line_no", IntegerType()), ("line", StringType()),
)

MONTHLY_RETURNS = _schema(
    ("ticker", StringType()), ("period", IntegerType()), ("ret", DoubleType()),
    ("as_of", TimestampType()),
)

FACTOR_RETURNS = _schema(
    ("period", IntegerType()), ("mkt", DoubleType()), ("rf", DoubleType()),
)

TABLES: dict[str, StructType] = {
    "constituents": CONSTITUENTS,
    "listing_pages": LISTING_PAGES,
    "rating_payloads": RATING_PAYLOADS,
    "fundamental_payloads": FUNDAMENTAL_PAYLOADS,
    "vendor_files": VENDOR_FILES,
    "monthly_returns": MONTHLY_RETURNS,
    "factor_returns": FACTOR_RETURNS,
}

# Columns of the per-firm master table, in order, with their Spark SQL types.
MASTER_COLUMNS: list[tuple[str, str]] = [
    ("ticker", "string"), ("esg_total", "double"), ("esg_env", "double"), ("esg_soc", "double"),
    ("esg_gov", "double"), ("controversy", "int"), ("sector", "string"), ("company", "string"),
    ("market_cap", "bigint"), ("revenue", "bigint"), ("net_income", "bigint"),
    ("total_assets", "double"), ("total_debt", "bigint"), ("ebitda", "double"), ("roe", "double"),
    ("roa", "double"), ("profit_margin", "double"), ("debt_equity", "double"),
    ("current_ratio", "double"), ("beta", "double"), ("pe_ratio", "double"),
    ("pb_ratio", "double"), ("employees", "bigint"), ("log_market_cap", "double"),
    ("leverage", "double"),
]
