"""First-stage jobs: the master table, its profiles and the in-sample baseline scores.

Every job takes (spark, root) and returns a DataFrame. They share the materialised
master table of ``Study``.
"""

from __future__ import annotations

import json
import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingrift.operators import profile
from ratingrift.operators.baseline import fit_quality
from ratingrift.operators.correlation import pearson_matrix as _pearson
from ratingrift.operators.correlation import spearman_matrix as _spearman
from ratingrift.plans.master import write_keyed_table
from ratingrift.plans.study import TARGET, VendorStudy, study
from ratingrift.schemas import MASTER_COLUMNS
from ratingrift.session import scratch_path
from ratingrift.sources import vendor as vendor_src
from ratingrift.sources.ratings import LATEST_RATINGS_SQL

log = logging.getLogger(__name__)

# Numeric master columns that are profiled.
NUMERIC_COLUMNS = [c for c, t in MASTER_COLUMNS if t in ("double", "int", "bigint")]
SCORE_COLUMNS = ["esg_total", "esg_env", "esg_soc", "esg_gov"]
# Columns of the correlation matrices: scores, controversy and key fundamentals.
CORRELATION_COLUMNS = ["esg_total", "esg_env", "esg_soc", "esg_gov", "controversy", "log_market_cap",
                       "leverage", "roa", "profit_margin", "debt_equity", "beta", "pe_ratio"]
TREND_COLUMNS = ["log_market_cap", "leverage", "roa"]


def build_master(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The per-firm master table, written keyed by ticker (a rerun replaces it)."""
    master = study(spark, root).master
    write_keyed_table(master, out_dir or scratch_path(spark, "master", root))
    return master


def baseline_ridge_scores(spark: SparkSession, root: str) -> DataFrame:
    """In-sample standardised ridge of the rating; the residual is the inconsistency proxy."""
    return study(spark, root).baseline_scores


def baseline_fit(spark: SparkSession, root: str) -> DataFrame:
    """How well the in-sample baseline explains the ratings: its R2 and the spread of its residuals."""
    return fit_quality(study(spark, root).baseline_scores)


def fit_guard(spark: SparkSession, root: str) -> DataFrame:
    """Whether the in-sample fit is allowed, with its row count and kept features."""
    g = study(spark, root).baseline_guard
    return spark.createDataFrame([(g["n"], g["p"], g["min_rows"], g["allowed"], g["kept"])],
                                 "n bigint, p int, min_rows int, allowed boolean, kept array<string>")


def extreme_residuals(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most over-rated and k most under-rated firms (two top-k selections)."""
    scores = study(spark, root).baseline_scores.where(F.col("inconsistency_proxy").isNotNull())
    cols = ["ticker", "company", "sector", "esg_total", "esg_predicted_ols", "inconsistency_proxy"]
    over = scores.orderBy(F.desc("inconsistency_proxy"), "ticker").limit(k)
    under = scores.orderBy(F.asc("inconsistency_proxy"), "ticker").limit(k)
    w_over = Window.orderBy(F.desc("inconsistency_proxy"), "ticker")
    w_under = Window.orderBy(F.asc("inconsistency_proxy"), "ticker")
    a = over.select(F.lit("over").alias("side"), F.row_number().over(w_over).cast("int").alias("rank"), *cols)
    b = under.select(F.lit("under").alias("side"), F.row_number().over(w_under).cast("int").alias("rank"), *cols)
    return a.unionByName(b)


def empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Master columns with no value at all."""
    return profile.empty_columns(study(spark, root).master)


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the master table."""
    return profile.dataset_summary(study(spark, root).master, TARGET, "sector", len(MASTER_COLUMNS))


def controversy_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Firms per observed controversy level, labelled."""
    return profile.level_distribution(study(spark, root).master, "controversy")


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max per numeric master column."""
    return profile.describe(study(spark, root).master, NUMERIC_COLUMNS)


def approx_describe(spark: SparkSession, root: str) -> DataFrame:
    """As describe_columns with sketched quartiles, for very large tables."""
    return profile.approx_describe(study(spark, root).master, NUMERIC_COLUMNS)


def missingness_report(spark: SparkSession, root: str) -> DataFrame:
    """Null share of every master column, flagged above 30 percent."""
    return profile.missingness(study(spark, root).master, 0.3)


def sector_score_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample sd and count of the rating per sector with at least three firms."""
    return profile.group_stats(study(spark, root).master, "sector", TARGET, 3)


def sector_median_scores(spark: SparkSession, root: str) -> DataFrame:
    """Exact median rating per sector, ascending."""
    return profile.group_median(study(spark, root).master, "sector", TARGET)


def approx_sector_median(spark: SparkSession, root: str) -> DataFrame:
    """Sketched median rating per sector with exact counts."""
    return profile.approx_group_median(study(spark, root).master, "sector", TARGET)


def histograms(spark: SparkSession, root: str) -> DataFrame:
    """25-bin histograms of the four scores and a 30-bin histogram of the in-sample residual."""
    s = study(spark, root)
    scores = profile.histogram(s.master, [(c, 25) for c in SCORE_COLUMNS])
    resid = profile.histogram(s.baseline_scores, [("inconsistency_proxy", 30)])
    return scores.unionByName(resid)


def sector_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per sector of the rating and of the out-of-fold inconsistency."""
    s = study(spark, root)
    a = profile.box_stats(s.master, "sector", TARGET).select(F.lit(TARGET).alias("variable"), "*")
    b = profile.box_stats(s.scored, "sector", "inconsistency").select(F.lit("inconsistency").alias("variable"), "*")
    return a.unionByName(b)


def trend_fits(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line and correlation of the rating against size, leverage and profitability."""
    return profile.trend_fit(study(spark, root).master, TREND_COLUMNS, TARGET, "sector")


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlations among scores and key fundamentals."""
    return _pearson(study(spark, root).master, CORRELATION_COLUMNS)


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Spearman correlations among the same columns."""
    return _spearman(study(spark, root).master, CORRELATION_COLUMNS, "ticker")


def sector_density(spark: SparkSession, root: str) -> DataFrame:
    """Per-sector Gaussian kernel density of each score on a 200-point grid."""
    return profile.group_density(study(spark, root).master, SCORE_COLUMNS, "sector", 200)


def exploratory_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole first stage: inputs to the master table and the in-sample inconsistency scores.

    Writes the master and score tables keyed by ticker (a rerun replaces them) and a
    coverage report; returns the scores.
    """
    from ratingrift.plans.ingest_jobs import ingest_coverage
    s = study(spark, root)
    out = out_dir or scratch_path(spark, "exploratory", root)
    write_keyed_table(s.master, os.path.join(out, "master"))
    scores = s.baseline_scores
    write_keyed_table(scores, os.path.join(out, "inconsistency_scores"))
    coverage = ingest_coverage(spark, root)
    coverage.write.mode("overwrite").json(os.path.join(out, "ingest_coverage"))
    log.info("ingest coverage: %s", json.dumps(coverage.first().asDict()))
    return scores


def _vendor_run(vendor: VendorStudy, out: str) -> DataFrame:
    vendor_src.validate_files(vendor.files).write.mode("overwrite").parquet(os.path.join(out, "validation"))
    vendor_src.quarantine(vendor.files).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    write_keyed_table(vendor.master, os.path.join(out, "master"))
    write_keyed_table(vendor.baseline_scores, os.path.join(out, "inconsistency_scores"))
    return vendor.baseline_scores


def vendor_csv_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole first stage with the stored vendor files as the rating source.

    Validates every file, quarantines rejected files and bad lines, writes the master
    and score tables keyed by ticker and returns the scores.
    """
    return _vendor_run(VendorStudy(spark, root), out_dir or scratch_path(spark, "vendor_run", root))


def vendor_path_run(spark: SparkSession, root: str, path: str, out_dir: str | None = None) -> DataFrame:
    """As ``vendor_csv_run``, with the CSV file or folder of CSV files at ``path`` as the rating source."""
    vendor = VendorStudy(spark, root, vendor_src.path_lines(spark, path))
    return _vendor_run(vendor, out_dir or scratch_path(spark, "vendor_path_run", root))


# Master-table members as SQL: tickers with a total score in their latest rating and at
# least one usable fundamentals response (status 200, body a JSON object), with their
# controversy level and the sector of their deduplicated universe row.
_MASTER_SECTORS_CTE = """
WITH lr AS ({latest}),
fund AS (
  SELECT DISTINCT replace(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '.', '-') AS ticker
  FROM fundamental_payloads
  WHERE http_status = 200 AND body IS NOT NULL
    AND (CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) END) = 'OBJECT'
),
uni AS (
  SELECT ticker, sector FROM (
    SELECT replace(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '.', '-') AS ticker, sector,
           row_number() OVER (PARTITION BY replace(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '.', '-')
                              ORDER BY list_pos, security_id) AS rn
    FROM constituents) WHERE rn = 1 AND ticker IS NOT NULL
),
master AS (
  SELECT lr.ticker, lr.esg_total, lr.controversy, uni.sector
  FROM lr JOIN fund ON lr.ticker = fund.ticker LEFT JOIN uni ON lr.ticker = uni.ticker
  WHERE lr.esg_total IS NOT NULL
)
"""

SECTOR_SCORE_STATS_SQL = _MASTER_SECTORS_CTE.format(latest=LATEST_RATINGS_SQL) + """
SELECT sector, avg(esg_total) AS mean, stddev_samp(esg_total) AS sd, count(*) AS count
FROM master WHERE sector IS NOT NULL
GROUP BY sector HAVING count(*) >= 3 ORDER BY mean, sector
"""

SECTOR_MEDIAN_SCORES_SQL = _MASTER_SECTORS_CTE.format(latest=LATEST_RATINGS_SQL) + """
SELECT sector, median(esg_total) AS median
FROM master WHERE sector IS NOT NULL
GROUP BY sector ORDER BY median, sector
"""

CONTROVERSY_DISTRIBUTION_SQL = _MASTER_SECTORS_CTE.format(latest=LATEST_RATINGS_SQL) + """
SELECT controversy,
       CASE controversy WHEN 0 THEN 'No controversy' WHEN 1 THEN 'Low' WHEN 2 THEN 'Moderate'
                        WHEN 3 THEN 'Significant' WHEN 4 THEN 'High' WHEN 5 THEN 'Severe'
                        ELSE CAST(controversy AS VARCHAR) END AS label,
       count(*) AS firms
FROM master WHERE controversy IS NOT NULL
GROUP BY controversy ORDER BY controversy
"""
