"""Provider fundamentals payloads (JSON bodies) to one fundamentals row per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratingrift.functions import normalize_ticker, parse_number
from ratingrift.sources.ratings import known_from, latest_per_key, with_end

# Provider JSON keys, the fundamentals columns they become, and the column types.
FUNDAMENTAL_KEYS = [
    ("marketCap", "market_cap", "bigint"),
    ("totalRevenue", "revenue", "bigint"),
    ("netIncomeToCommon", "net_income", "bigint"),
    ("totalAssets", "total_assets", "double"),
    ("totalDebt", "total_debt", "bigint"),
    ("ebitda", "ebitda", "double"),
    ("returnOnEquity", "roe", "double"),
    ("returnOnAssets", "roa", "double"),
    ("profitMargins", "profit_margin", "double"),
    ("debtToEquity", "debt_equity", "double"),
    ("currentRatio", "current_ratio", "double"),
    ("beta", "beta", "double"),
    ("trailingPE", "pe_ratio", "double"),
    ("priceToBook", "pb_ratio", "double"),
    ("fullTimeEmployees", "employees", "bigint"),
]

FUNDAMENTAL_COLUMNS = ["ticker"] + [name for _, name, _ in FUNDAMENTAL_KEYS] + ["fetch_id"]

# Every key is read as text: a JSON number keeps its literal digits and a JSON string
# its content, so both parse the same way and nothing else (booleans, objects) does.
_BODY_SCHEMA = StructType([StructField(key, StringType(), True) for key, _, _ in FUNDAMENTAL_KEYS])


def is_json_object(text: F.Column) -> F.Column:
    """Whether the text is one JSON object and nothing else.

    The JSON functions stop reading at the closing bracket. So the text must be valid both as the one item of an array and as
    the one value of an object: text behind it breaks at least one of them.
    """
    item = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    value = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}")))) == 1
    return F.coalesce(text.rlike(r"^\s*\{") & item & value, F.lit(False))


def valid_body(status_col="http_status", body_col="body") -> F.Column:
    """A usable response: status 200 and a body that parses as a JSON object."""
    return (F.col(status_col) == 200) & is_json_object(F.col(body_col))


def failure_reason(status_col="http_status", body_col="body") -> F.Column:
    """Why a response is not usable, or null when it is."""
    return (F.when(F.col(status_col) != 200, F.concat(F.lit("http_"), F.col(status_col).cast("string")))
            .when(F.col(body_col).isNull(), F.lit("empty_body"))
            .when(~is_json_object(F.col(body_col)), F.lit("invalid_json")))


def _typed(text: F.Column, dtype: str) -> F.Column:
    value = parse_number(text)
    if dtype == "bigint":
        # Text that is an integer keeps all its digits; a double has only 53 bits for them.
        return F.coalesce(text.try_cast("bigint"), value.try_cast("bigint"))
    return value


def parse_fundamentals(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid responses with the 15 provider fields extracted; absent or non-numeric give null. Columns ``keep`` are handed through."""
    ok = payloads.where(valid_body())
    parsed = ok.select(normalize_ticker("ticker").alias("ticker"), "fetch_id", "fetched_at",
                       F.from_json("body", _BODY_SCHEMA).alias("j"), *keep)
    cols = [F.col(c) for c in ("ticker", "fetch_id", "fetched_at", *keep)]
    cols += [_typed(F.col(f"j.{key}"), dtype).alias(name) for key, name, dtype in FUNDAMENTAL_KEYS]
    return parsed.select(*cols).where(F.col("ticker").isNotNull())


def latest_fundamentals(payloads: DataFrame) -> DataFrame:
    """Per normalised ticker, the latest valid response (fetched_at, then fetch_id)."""
    values = [name for _, name, _ in FUNDAMENTAL_KEYS]
    latest = latest_per_key(parse_fundamentals(payloads), "ticker", ["fetched_at", "fetch_id"], values)
    return latest.select(*FUNDAMENTAL_COLUMNS)


def fundamentals_history(payloads: DataFrame) -> DataFrame:
    """The latest fundamentals as they were known at the start of each month, with known_from and known_until (see ``rating_history``)."""
    versions = parse_fundamentals(payloads.withColumn("known_from", known_from()), ("known_from",))
    history = with_end(versions, ["fetched_at", "fetch_id"], [name for _, name, _ in FUNDAMENTAL_KEYS])
    return history.select(*FUNDAMENTAL_COLUMNS, "known_from", "known_until")
