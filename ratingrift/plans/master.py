"""The per-firm master table: latest ratings, latest fundamentals and the universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingrift.functions import clip, leverage, log_size
from ratingrift.schemas import MASTER_COLUMNS


def build_master(ratings: DataFrame, fundamentals: DataFrame, uni: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Ratings with a target, inner-joined to fundamentals, with sector and company from
    the universe and the derived size, leverage and clipped margin.

    With columns ``by``, ratings and fundamentals hold a table for each of their values, and so does the result.

    All three inputs come out of aggregates keyed by ticker, so they are already hash
    partitioned on it and the joins add no shuffle of their own.
    """
    rated = ratings.where(F.col("esg_total").isNotNull())
    joined = (rated.join(fundamentals, ["ticker", *by], "inner")
              .join(uni.select("ticker", "sector", "company"), "ticker", "left"))
    return with_master_columns(joined, by)


def unrated_firms(ratings: DataFrame, fundamentals: DataFrame, uni: DataFrame) -> DataFrame:
    """Universe firms that have fundamentals but no total rating, with the master table's columns."""
    joined = (uni.select("ticker", "sector", "company").join(fundamentals, "ticker", "inner")
              .join(ratings, "ticker", "left").where(F.col("esg_total").isNull()))
    return with_master_columns(joined)


def with_master_columns(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    derived = {
        "profit_margin": clip(F.col("profit_margin"), -1.0, 1.0),
        "log_market_cap": log_size(F.col("market_cap")),
        "leverage": leverage(F.col("total_debt"), F.col("total_assets")),
    }
    cols = []
    for name, dtype in MASTER_COLUMNS:
        expr = derived.get(name, F.col(name))
        cols.append(expr.cast(dtype).alias(name))
    return joined.select(*cols, *keep)


def write_keyed_table(df: DataFrame, path: str, key: str = "ticker", buckets: int | None = None) -> None:
    """Write a table keyed by ``key``; a rerun replaces it.

    Rows are clustered by key (range partitioned, sorted within files) so that readers
    filtering on the key skip most row groups.
    """
    n = buckets or max(1, df.sparkSession.sparkContext.defaultParallelism)
    (df.repartitionByRange(n, key).sortWithinPartitions(key)
     .write.mode("overwrite").parquet(path))
