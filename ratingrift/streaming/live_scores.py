"""Inconsistency scores that stay current while rating and fundamentals responses arrive.

Both payload tables are streams. Each batch updates the latest responses per ticker and then fits the baseline anew: medians,
sectors and coefficients follow the data, so one response can change every firm's score. A batch reads its own payloads and one
row for each firm, never the earlier payloads.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ratingrift.operators.baseline import baseline_ridge
from ratingrift.plans.master import build_master
from ratingrift.plans.study import freeze
from ratingrift.schemas import FUNDAMENTAL_PAYLOADS, RATING_PAYLOADS
from ratingrift.session import state_path
from ratingrift.sources.tables import Tables
from ratingrift.sources.universe import universe
from ratingrift.streaming.fundamentals_upsert import partial_fundamentals, resolve_fundamentals
from ratingrift.streaming.log_table import MergedTable, table_stream
from ratingrift.streaming.ratings_upsert import partial_ratings, resolve_ratings

SCORES = ("ticker string, esg_total double, esg_predicted_ols double, inconsistency_proxy double, sector string, company string")


class LiveScores:
    """The score table below ``work``, with what its streams need to go on after a stop."""

    def __init__(self, spark: SparkSession, root: str, work: str):
        self.spark, self.root, self.work = spark, root, work
        self.universe = universe(Tables(spark, root).constituents)
        self.ratings = self._table("ratings", partial_ratings, RATING_PAYLOADS)
        self.fundamentals = self._table("fundamentals", partial_fundamentals, FUNDAMENTAL_PAYLOADS)
        # Both streams write the score table, one at a time.
        self.lock = Lock()

    def _table(self, name: str, partial: Callable[[DataFrame], DataFrame], schema) -> MergedTable:
        return MergedTable(self.spark, os.path.join(self.work, name), partial(self.spark.createDataFrame([], schema)).schema)

    def rescore(self) -> None:
        master = freeze(build_master(resolve_ratings(self.ratings.read()), resolve_fundamentals(self.fundamentals.read()), self.universe))
        if master.isEmpty():
            scores = self.spark.createDataFrame([], SCORES)
        else:
            scores = baseline_ridge(master).scores
        scores.write.mode("overwrite").parquet(os.path.join(self.work, "scores"))

    def _start(self, name: str, schema, table: MergedTable, partial: Callable[[DataFrame], DataFrame], files_per_batch: int | None):
        def update(batch: DataFrame, batch_id: int) -> None:
            with self.lock:
                table.merge(partial(batch), batch_id)
                self.rescore()

        source = table_stream(self.spark, self.root, name, schema, files_per_batch)
        return source.writeStream.foreachBatch(update).option("checkpointLocation", os.path.join(self.work, f"{name}_progress")).trigger(
            availableNow=True).start()

    def run(self, files_per_batch: int | None = None) -> DataFrame:
        """Take in all payloads that have arrived, then return the score table."""
        queries = [self._start("rating_payloads", RATING_PAYLOADS, self.ratings, partial_ratings, files_per_batch),
                   self._start("fundamental_payloads", FUNDAMENTAL_PAYLOADS, self.fundamentals, partial_fundamentals, files_per_batch)]
        for query in queries:
            query.awaitTermination()
        return self.spark.read.schema(SCORES).parquet(os.path.join(self.work, "scores"))


def live_inconsistency_scores(spark: SparkSession, root: str, work_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Every firm's in-sample inconsistency score after all payloads of ``root`` that have arrived so far.

    A later call goes on where the last one stopped. ``files_per_batch`` limits how many new files each batch takes.
    """
    return LiveScores(spark, root, work_dir or state_path(spark, "live_scores", root)).run(files_per_batch)
