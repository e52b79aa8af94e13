"""The backtest without hindsight: each month's portfolios are built from what had been received by its start.

One pass over the payloads gives the master tables of all months, with every firm's latest ratings and fundamentals as known at the start
of each. The models of a month then run on its table, in the same way as on the whole tables.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.operators import portfolio
from ratingrift.plans.backtest import GAMMA, RISK_FREE
from ratingrift.plans.master import build_master
from ratingrift.plans.study import TARGET, Study, freeze
from ratingrift.session import scratch_path
from ratingrift.sources.files import write_table
from ratingrift.sources.fundamentals import fundamentals_history
from ratingrift.sources.ratings import rating_history
from ratingrift.sources.returns import returns_clean

PERIODS = [year * 100 + month for year in (2021, 2022, 2023) for month in range(1, 13)]
LEAST_FIRMS = 15
#: Months whose models run side by side; their jobs are small.
PARALLEL = 4
CONSTRAINTS = "spark.sql.constraintPropagation.enabled"

WEIGHTS = "strategy string, ticker string, weight double, period int, firms long"


class Snapshot(Study):
    """A study of what was known at the start of one month."""

    def __init__(self, spark: SparkSession, root: str, masters: DataFrame, period: int):
        super().__init__(spark, root)
        self.masters = masters
        self.period = period

    @cached_property
    def master(self) -> DataFrame:
        return self.masters.where(F.col("period") == self.period).drop("period")

    def weights(self) -> DataFrame | None:
        """The month's portfolio weights, or none if there are too few firms for a model."""
        if self.master_rows < max(LEAST_FIRMS, len(self.feature_names) + 3):
            return None
        scored = self.ridge_design.withColumn("inconsistency", F.col(TARGET) - F.col("pred_ridge"))
        weights = portfolio.tilt_weights(portfolio.strategy_scores(scored), GAMMA)
        return freeze(weights.select("*", F.lit(self.period).alias("period"), F.lit(self.master_rows).cast("long").alias("firms")))


def by_month(history: DataFrame, periods: list[int]) -> DataFrame:
    """The rows of ``history`` once for each of ``periods`` at whose start they were the latest ones known."""
    until = F.col("known_until")
    known = F.filter(F.array(*map(F.lit, periods)).cast("array<int>"), lambda p: (F.col("known_from") <= p) & (until.isNull() | (until > p)))
    return history.withColumn("period", F.explode(known)).drop("known_from", "known_until")


def monthly_masters(spark: SparkSession, root: str, periods: list[int]) -> DataFrame:
    """The master table as it was known at the start of each of ``periods``.

    It is written once, in a folder for each month, so that a month's models read no other month's rows.
    """
    s = Study(spark, root)
    histories = rating_history(s.tables.rating_payloads), fundamentals_history(s.tables.fundamental_payloads)
    masters = build_master(*(by_month(history, periods) for history in histories), s.universe, ("period",))
    path = scratch_path(spark, "walk_forward_masters", root)
    masters.write.mode("overwrite").partitionBy("period").parquet(path)
    return spark.read.schema(masters.schema).parquet(path)


def walk_forward_weights(spark: SparkSession, root: str, periods: list[int] = PERIODS) -> DataFrame:
    """strategy, ticker, weight, period and firms (the number of firms with a rating and fundamentals by then)."""
    masters = monthly_masters(spark, root, periods)
    live = sorted(row["period"] for row in masters.select("period").distinct().collect())
    # Set once for all threads, see Study.ridge_design.
    before = spark.conf.get(CONSTRAINTS)
    spark.conf.set(CONSTRAINTS, "false")
    try:
        with ThreadPoolExecutor(PARALLEL) as pool:
            found = list(pool.map(lambda p: Snapshot(spark, root, masters, p).weights(), live))
    finally:
        spark.conf.set(CONSTRAINTS, before)
    return reduce(DataFrame.unionByName, (w for w in found if w is not None), spark.createDataFrame([], WEIGHTS))


def walk_forward_backtest(spark: SparkSession, root: str, out_dir: str | None = None, periods: list[int] = PERIODS) -> DataFrame:
    """strategy, period, firms, ret and covered_weight of portfolios that know only what had been received by the start of each month.

    A missing return counts as 0; covered_weight is the weight of firms with a return. Each month's weights and the performance
    over all months are written to ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "walk_forward", root)
    write_table(walk_forward_weights(spark, root, periods), os.path.join(out, "weights"))
    weights = spark.read.schema(WEIGHTS).parquet(os.path.join(out, "weights"))
    returns = returns_clean(Study(spark, root).tables.monthly_returns).select("ticker", "period", "ret")
    monthly = freeze(weights.join(returns, ["ticker", "period"]).groupBy("strategy", "period", "firms").agg(
        F.sum(F.col("weight") * F.col("ret")).alias("ret"), F.sum("weight").alias("covered_weight")))
    drawdowns = portfolio.drawdowns(portfolio.cumulative_returns(monthly))
    write_table(portfolio.performance_metrics(monthly, drawdowns, RISK_FREE), os.path.join(out, "performance"))
    return monthly
