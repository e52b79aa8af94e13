"""Missing fundamentals estimated from similar firms."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.functions import clip
from ratingrift.operators.completion import complete, rank_errors
from ratingrift.plans.study import freeze, study
from ratingrift.session import scratch_path
from ratingrift.sources.files import write_table
from ratingrift.sources.fundamentals import FUNDAMENTAL_KEYS

FUNDAMENTALS = [name for _, name, _ in FUNDAMENTAL_KEYS]


def completed_fundamentals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """ticker, feature, observed, estimate and value for each firm of the master table and each fundamental.

    Estimates are learned from all firms with fundamentals, rated or not. Their error per column is written to ``out_dir``/errors beside that
    of the column's median.
    """
    s = study(spark, root)
    firms = s.fundamentals.join(s.universe.select("ticker", "sector"), "ticker", "left").withColumn(
        "profit_margin", clip(F.col("profit_margin"), -1.0, 1.0))
    cells = freeze(complete(freeze(firms), s.master, "ticker", "sector", FUNDAMENTALS))
    write_table(rank_errors(cells), os.path.join(out_dir or scratch_path(spark, "completion", root), "errors"))
    return cells
