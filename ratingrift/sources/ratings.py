"""Provider rating payloads to one rating row per ticker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingrift.functions import normalize_ticker, parse_number, strip_edges

# Provider attribute keys and the rating columns they become.
RATING_KEYS = {
    "totalEsg": "esg_total",
    "environmentScore": "esg_env",
    "socialScore": "esg_soc",
    "governanceScore": "esg_gov",
    "highestControversy": "controversy",
    "esgPerformance": "esg_performance_label",
}

SCORE_COLUMNS = ["esg_total", "esg_env", "esg_soc", "esg_gov"]

RATING_COLUMNS = ["ticker", "esg_total", "esg_env", "esg_soc", "esg_gov", "controversy",
                  "esg_performance_label", "payload_id", "fetched_at"]


def payload_rows(payloads: DataFrame) -> DataFrame:
    """One row per provider response (payload_id) with the six keys spread into columns.

    Identical redelivered rows collapse in the ``max``; a key absent from a response
    stays null. The aggregate is partial, so rows of a response that sit in one file
    split combine before the shuffle.
    """
    aggs = [F.max(normalize_ticker("ticker")).alias("ticker"),
            F.max("fetched_at").alias("fetched_at")]
    for key, name in RATING_KEYS.items():
        aggs.append(F.max(F.when(F.col("attribute") == key, F.col("value"))).alias(name))
    return payloads.groupBy("payload_id").agg(*aggs)


def coerce_rating(df: DataFrame, keep: list[str] = []) -> DataFrame:
    """Text to numbers: scores as doubles, controversy truncated to an integer. Columns ``keep`` are handed through."""
    cols = [F.col("ticker")]
    cols += [parse_number(c).alias(c) for c in SCORE_COLUMNS]
    cols.append(parse_number("controversy").try_cast("int").alias("controversy"))
    cols.append(strip_edges("esg_performance_label").alias("esg_performance_label"))
    cols += [F.col(c) for c in ("payload_id", "fetched_at", *keep)]
    return df.select(*cols)


def latest_per_key(df: DataFrame, key: str, order: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the row whose ``order`` columns are largest (a struct max, map-side combined).

    A hot key that holds a large share of the rows is pre-aggregated in every task,
    so it never lands whole in one reducer.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in value_cols])).alias("w")
    out = df.groupBy(key).agg(packed)
    return out.select(key, *[F.col(f"w.{c}").alias(c) for c in dict.fromkeys(order + value_cols)])


def latest_ratings(payloads: DataFrame) -> DataFrame:
    """Per normalised ticker, the latest response (fetched_at, then payload_id), coerced.

    Two partial aggregates: responses by payload_id, then the latest response per
    ticker. Parsing happens after the reduction, on one row per ticker.
    """
    per_payload = payload_rows(payloads).where(F.col("ticker").isNotNull())
    values = list(RATING_KEYS.values())
    latest = latest_per_key(per_payload, "ticker", ["fetched_at", "payload_id"], values)
    return coerce_rating(latest).select(*RATING_COLUMNS)


def known_from(received: str = "received_at") -> Column:
    """The first month (YYYYMM) that begins after the row was received, in UTC."""
    day = F.add_months(F.date_from_unix_date(F.floor(F.unix_micros(received) / F.lit(86_400_000_000)).cast("int")), 1)
    return F.year(day) * 100 + F.month(day)


def with_end(versions: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """Per ticker, what counts as latest from each month on: its columns, known_from and known_until (the next such month, or null).

    Versions are reduced to one for each ticker and month first, so no task gets all responses of a ticker.
    """
    latest = versions.groupBy("ticker", "known_from").agg(F.max(F.struct(*order, *values)).alias("w"))
    months = Window.partitionBy("ticker").orderBy("known_from")
    return latest.select("ticker", "known_from", F.lead("known_from").over(months).alias("known_until"), F.max("w").over(months).alias("w")).select(
        "ticker", "known_from", "known_until", *(F.col(f"w.{c}").alias(c) for c in dict.fromkeys(order + values)))


def rating_history(payloads: DataFrame) -> DataFrame:
    """The latest ratings as they were known at the start of each month: the columns of ``latest_ratings`` with known_from and known_until.

    A response whose rows come in over several months has a version for each. Rows that are delivered again change nothing.
    """
    values = list(RATING_KEYS.values())
    rows = payloads.withColumn("known_from", known_from()).groupBy("payload_id", "known_from").agg(
        F.max(normalize_ticker("ticker")).alias("ticker"), F.max("fetched_at").alias("fetched_at"),
        *(F.max(F.when(F.col("attribute") == key, F.col("value"))).alias(name) for key, name in RATING_KEYS.items()))
    so_far = Window.partitionBy("payload_id").orderBy("known_from")
    versions = rows.select("payload_id", "known_from", *(F.max(c).over(so_far).alias(c) for c in ["ticker", "fetched_at", *values]))
    history = with_end(versions.where(F.col("ticker").isNotNull()).withColumn("version", F.col("known_from")),
                       ["fetched_at", "payload_id", "version"], values)
    return coerce_rating(history, ["known_from", "known_until"]).select(*RATING_COLUMNS, "known_from", "known_until")


def monthly_totals(payloads: DataFrame) -> DataFrame:
    """Per normalised ticker and month (YYYYMM of the response time, UTC), the total score of the month's latest response.

    Null if that response has none: earlier responses don't fill in.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int"))
    responses = payload_rows(payloads).where(F.col("ticker").isNotNull() & F.col("fetched_at").isNotNull()).select(
        "ticker", (F.year(day) * 100 + F.month(day)).alias("rating_month"), "fetched_at", "payload_id", "esg_total")
    latest = responses.groupBy("ticker", "rating_month").agg(F.max(F.struct("fetched_at", "payload_id", "esg_total")).alias("w"))
    return latest.select("ticker", "rating_month", parse_number("w.esg_total").alias("esg_total"))


def total_scores(payloads: DataFrame) -> DataFrame:
    """Every response that carries a total score, once: ticker, payload_id, fetched_at and total."""
    return payload_rows(payloads).where(F.col("ticker").isNotNull()).select(
        "ticker", "payload_id", "fetched_at", parse_number("esg_total").alias("total")).where(F.col("total").isNotNull())


def rating_drift(payloads: DataFrame) -> DataFrame:
    """Per ticker, the first and the latest response that carries a total score, and the
    change between them.

    Responses are ordered by (fetched_at, payload_id). Both ends come from one grouped
    ``min``/``max`` of structs over one row per response, so the aggregate is partial and
    a ticker that is re-polled very often never gathers its responses in one task.
    """
    ends = total_scores(payloads).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min(F.struct("fetched_at", "payload_id", "total")).alias("a"),
        F.max(F.struct("fetched_at", "payload_id", "total")).alias("b"))
    return ends.select(
        "ticker", F.col("responses").cast("bigint").alias("responses"),
        F.col("a.fetched_at").alias("first_fetched_at"), F.col("a.total").alias("first_total"),
        F.col("b.fetched_at").alias("latest_fetched_at"), F.col("b.total").alias("latest_total"),
        (F.col("b.total") - F.col("a.total")).alias("drift"),
        ((F.unix_micros("b.fetched_at") - F.unix_micros("a.fetched_at")) / F.lit(86400e6)).alias("days"))


def rated_tickers(payloads: DataFrame) -> DataFrame:
    """Distinct normalised tickers with at least one payload row."""
    return payloads.select(normalize_ticker("ticker").alias("ticker")).where(
        F.col("ticker").isNotNull()).distinct()


LATEST_RATINGS_SQL = """
WITH per_payload AS (
  SELECT payload_id,
         max(replace(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '.', '-')) AS ticker,
         max(fetched_at) AS fetched_at,
         max(CASE WHEN attribute = 'totalEsg' THEN value END) AS esg_total,
         max(CASE WHEN attribute = 'environmentScore' THEN value END) AS esg_env,
         max(CASE WHEN attribute = 'socialScore' THEN value END) AS esg_soc,
         max(CASE WHEN attribute = 'governanceScore' THEN value END) AS esg_gov,
         max(CASE WHEN attribute = 'highestControversy' THEN value END) AS controversy,
         max(CASE WHEN attribute = 'esgPerformance' THEN value END) AS esg_performance_label
  FROM rating_payloads GROUP BY payload_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM per_payload
), num AS (
  SELECT ticker, payload_id, fetched_at, esg_performance_label,
         regexp_replace(esg_total, '^\\s+|\\s+$', '', 'g') AS t,
         regexp_replace(esg_env, '^\\s+|\\s+$', '', 'g') AS e,
         regexp_replace(esg_soc, '^\\s+|\\s+$', '', 'g') AS s,
         regexp_replace(esg_gov, '^\\s+|\\s+$', '', 'g') AS g,
         regexp_replace(controversy, '^\\s+|\\s+$', '', 'g') AS c
  FROM ranked WHERE rn = 1
)
SELECT ticker,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t AS DOUBLE) END AS esg_total,
       CASE WHEN regexp_full_match(e, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(e AS DOUBLE) END AS esg_env,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(s AS DOUBLE) END AS esg_soc,
       CASE WHEN regexp_full_match(g, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g AS DOUBLE) END AS esg_gov,
       CASE WHEN regexp_full_match(c, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trunc(CAST(c AS DOUBLE)) AS INTEGER) END AS controversy,
       regexp_replace(esg_performance_label, '^\\s+|\\s+$', '', 'g') AS esg_performance_label,
       payload_id, fetched_at
FROM num
"""


RATING_DRIFT_SQL = """
WITH per_payload AS (
  SELECT payload_id,
         max(replace(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '.', '-')) AS ticker,
         max(fetched_at) AS fetched_at,
         regexp_replace(max(CASE WHEN attribute = 'totalEsg' THEN value END), '^\\s+|\\s+$', '', 'g') AS t
  FROM rating_payloads GROUP BY payload_id
), scored AS (
  SELECT ticker, payload_id, fetched_at, CAST(t AS DOUBLE) AS total
  FROM per_payload
  WHERE ticker IS NOT NULL
    AND regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(t AS DOUBLE))
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY ticker ORDER BY fetched_at, payload_id) AS up,
         row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, payload_id DESC) AS down,
         count(*) OVER (PARTITION BY ticker) AS responses
  FROM scored
)
SELECT a.ticker, a.responses, a.fetched_at AS first_fetched_at, a.total AS first_total,
       b.fetched_at AS latest_fetched_at, b.total AS latest_total, b.total - a.total AS drift,
       (epoch_us(b.fetched_at) - epoch_us(a.fetched_at)) / 86400e6 AS days
FROM ranked a JOIN ranked b ON a.ticker = b.ticker AND a.up = 1 AND b.down = 1
"""
