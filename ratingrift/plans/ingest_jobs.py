"""Ingestion jobs over one input folder: universe, ratings, fundamentals, vendor files,
coverage and the clean return panel. Each takes (spark, root) and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.functions import normalize_ticker
from ratingrift.operators.segments import steady_periods
from ratingrift.plans.study import study
from ratingrift.session import scratch_path
from ratingrift.sources import universe as uni_src
from ratingrift.sources import vendor as vendor_src
from ratingrift.sources.fundamentals import latest_fundamentals as _latest_fundamentals
from ratingrift.sources.ratings import latest_ratings as _latest_ratings
from ratingrift.sources.ratings import LATEST_RATINGS_SQL, rated_tickers, total_scores
from ratingrift.sources.returns import returns_clean as _returns_clean
from ratingrift.sources.tables import Tables

log = logging.getLogger(__name__)


def universe_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Constituent rows parsed from every stored listing page."""
    return uni_src.universe_from_pages(Tables(spark, root).listing_pages)


def universe_history(spark: SparkSession, root: str) -> DataFrame:
    """Who joined or left the index or was renamed, and when, from every stored listing page."""
    return uni_src.universe_history(Tables(spark, root).listing_pages)


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One rating row per ticker: the latest provider response, coerced to numbers."""
    return _latest_ratings(Tables(spark, root).rating_payloads)


def latest_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """One fundamentals row per ticker: the latest valid JSON response."""
    return _latest_fundamentals(Tables(spark, root).fundamental_payloads)


def first_n_universe(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first n tickers in listing order: the request list of a capped run."""
    return uni_src.first_n_universe(Tables(spark, root).constituents, n)


def sector_counts(spark: SparkSession, root: str) -> DataFrame:
    """Universe firms per sector, largest first."""
    return uni_src.sector_counts(Tables(spark, root).constituents)


def missing_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Universe tickers with no provider rating response at all."""
    t = Tables(spark, root)
    uni = uni_src.universe(t.constituents)
    return uni.join(rated_tickers(t.rating_payloads), "ticker", "left_anti").select(
        "ticker", "company", "sector", "list_pos")


def ingest_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Requested, rated, failed, rated-but-unlisted and fundamentals-covered ticker counts."""
    t = Tables(spark, root)
    uni = uni_src.universe(t.constituents).select("ticker", F.lit(True).alias("listed"))
    cap = _latest_fundamentals(t.fundamental_payloads).select(
        "ticker", F.col("market_cap").isNotNull().alias("has_cap"))
    # One row for each rated ticker, so the payloads are read once.
    rated = _latest_ratings(t.rating_payloads).select(
        "ticker", F.lit(True).alias("rated"), F.col("esg_total").isNotNull().alias("has_target"))
    both = uni.join(rated, "ticker", "full").join(cap, "ticker", "left")
    listed = F.coalesce("listed", F.lit(False))
    is_rated = F.coalesce("rated", F.lit(False))
    agg = both.agg(
        F.count_if(listed).alias("requested"), F.count_if(listed & is_rated).alias("rated"),
        F.count_if(is_rated & ~listed).alias("rated_unlisted"),
        F.count_if(listed & is_rated & F.coalesce("has_cap", F.lit(False))).alias("with_market_cap"),
        F.count_if(listed & is_rated & F.coalesce("has_target", F.lit(False))).alias("with_target"))
    return agg.select(F.col("requested").cast("bigint"), F.col("rated").cast("bigint"),
                      (F.col("requested") - F.col("rated")).cast("bigint").alias("failed"),
                      F.col("rated_unlisted").cast("bigint"), F.col("with_market_cap").cast("bigint"),
                      F.col("with_target").cast("bigint"))


def vendor_file_validation(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per vendor file: accepted or rejected, key column found, usable and skipped lines.

    Rejected files are written to the quarantine area.
    """
    files = Tables(spark, root).vendor_files
    report = vendor_src.validate_files(files)
    target = quarantine_dir or scratch_path(spark, "vendor_quarantine", root)
    report.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{target}/rejected_files")
    return report


def vendor_ratings(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted vendor score lines of universe tickers; skipped lines go to quarantine."""
    t = Tables(spark, root)
    target = quarantine_dir or scratch_path(spark, "vendor_quarantine", root)
    vendor_src.quarantine(t.vendor_files).write.mode("overwrite").parquet(f"{target}/lines")
    return vendor_src.vendor_ratings(t.vendor_files, t.constituents)


def select_source(spark: SparkSession, root: str) -> DataFrame:
    """Provider ratings when the provider returned any, else the vendor ratings, tagged."""
    t = Tables(spark, root)
    provider = _latest_ratings(t.rating_payloads)
    cols = ["ticker", "esg_total", "esg_env", "esg_soc", "esg_gov", "controversy", "esg_performance_label"]
    if not t.rating_payloads.where(normalize_ticker("ticker").isNotNull()).isEmpty():
        return provider.select(*cols, F.lit("provider").alias("source"))
    vendor = vendor_src.latest_vendor_ratings(t.vendor_files, t.constituents)
    if vendor.isEmpty():
        raise RuntimeError("no rating source has rows: provider payloads and vendor files are both empty")
    log.warning("provider returned no ratings; falling back to vendor files")
    return vendor.select("ticker", "esg_total", "esg_env", "esg_soc", "esg_gov", "controversy",
                         F.lit(None).cast("string").alias("esg_performance_label"),
                         F.lit("vendor").alias("source"))


def rating_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: first and latest total score the provider returned, and the drift between."""
    from ratingrift.sources.ratings import rating_drift as _rating_drift
    return _rating_drift(Tables(spark, root).rating_payloads)


def rating_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each firm's total rating kept its level, and so the moments at which it really changed."""
    periods = steady_periods(total_scores(Tables(spark, root).rating_payloads), "ticker", "fetched_at", "payload_id", "total")
    return periods.withColumnRenamed("mean", "mean_total")


ALL_SECTORS = "All sectors"


def provider_vendor_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far the two rating sources agree on the firms both rate.

    Per sector, and once over all such firms, the total risk scores of the latest
    provider response and the latest vendor line: count, mean and mean absolute
    difference (provider - vendor), Pearson and Spearman correlation. Sectors in
    ascending order, the all-firms row last.
    """
    from ratingrift.operators.correlation import grouped_agreement
    t = Tables(spark, root)
    provider = _latest_ratings(t.rating_payloads).select("ticker", F.col("esg_total").alias("provider_total"))
    vendor = vendor_src.latest_vendor_ratings(t.vendor_files, t.constituents).select(
        "ticker", "sector", F.col("esg_total").alias("vendor_total"))
    both = provider.join(vendor, "ticker", "inner")
    out = grouped_agreement(both, "sector", "provider_total", "vendor_total", "ticker", overall=ALL_SECTORS)
    return out.orderBy((F.col("sector") == ALL_SECTORS).cast("int"), "sector")


def returns_clean(spark: SparkSession, root: str) -> DataFrame:
    """One current return per ticker and month, restatements applied, missing removed."""
    return _returns_clean(Tables(spark, root).monthly_returns)


def master_table(spark: SparkSession, root: str) -> DataFrame:
    """The per-firm master table (shared, materialised once per application)."""
    return study(spark, root).master


# Ingestion counts as SQL. A market cap counts when the latest usable fundamentals response
# (status 200, JSON object body; latest fetched_at, then larger fetch_id) holds marketCap as
# a JSON number or as a string holding a decimal number.
INGEST_COVERAGE_SQL = """
WITH uni AS (
  SELECT DISTINCT replace(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '.', '-') AS ticker
  FROM constituents
), rated AS (
  SELECT DISTINCT replace(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '.', '-') AS ticker
  FROM rating_payloads
), fund AS (
  SELECT * FROM (
    SELECT replace(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '.', '-') AS ticker, body,
           row_number() OVER (PARTITION BY replace(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '.', '-')
                              ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM fundamental_payloads
    WHERE http_status = 200 AND body IS NOT NULL
      AND (CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) END) = 'OBJECT')
  WHERE rn = 1
), cap AS (
  SELECT ticker,
         CASE WHEN json_type(CAST(body AS JSON), '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRUE
              WHEN json_type(CAST(body AS JSON), '$.marketCap') = 'VARCHAR'
                   AND regexp_full_match(trim(json_extract_string(body, '$.marketCap')),
                                         '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRUE
              ELSE FALSE END AS has_cap
  FROM fund
), target AS (
  SELECT ticker, esg_total IS NOT NULL AS has_target FROM ({latest})
)
SELECT
  (SELECT count(*) FROM uni) AS requested,
  (SELECT count(*) FROM uni JOIN rated USING (ticker)) AS rated,
  (SELECT count(*) FROM uni) - (SELECT count(*) FROM uni JOIN rated USING (ticker)) AS failed,
  (SELECT count(*) FROM rated WHERE ticker NOT IN (SELECT ticker FROM uni)) AS rated_unlisted,
  (SELECT count(*) FROM uni JOIN rated USING (ticker) JOIN cap USING (ticker) WHERE has_cap) AS with_market_cap,
  (SELECT count(*) FROM uni JOIN rated USING (ticker) JOIN target USING (ticker) WHERE has_target) AS with_target
""".replace("{latest}", LATEST_RATINGS_SQL)
