"""Exact and approximate quantiles that never gather a group's values in one task.

``exact_quantiles`` counts each distinct value of a group with a partial aggregate, and running sums of the
counts over range partitions tell which ranks a value holds. The order statistics next to position
(n - 1) q are then picked by a partial maximum and interpolated linearly, the rule of pandas and NumPy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingrift.operators.positions import prefix_sums

DEFAULT_ACCURACY = 10000


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                    num_partitions: int | None = None) -> DataFrame:
    """Per group with a value: n (non-null values), min, max and ``q_<i>`` for each wanted probability."""
    keys = group_cols or ["_all"]
    data = df.select(*(group_cols or [F.lit(0).alias("_all")]), F.col(value_col).cast("double").alias("_v"))
    counts = data.where(F.col("_v").isNotNull()).groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    placed = prefix_sums(counts, keys, ["_v"], "_c", "_before", num_partitions)
    totals = placed.groupBy(*keys).agg(F.sum("_c").alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_c")), F.col("_v")))

    positions = [(F.col("n") - 1).cast("double") * F.lit(float(q)) for q in probs]
    picks = [x for i, p in enumerate(positions) for x in (at(F.floor(p)).alias(f"_a{i}"), at(F.ceil(p)).alias(f"_b{i}"))]
    picked = placed.join(totals, keys).groupBy(*keys, "n", "min", "max").agg(*picks)
    return picked.select(*group_cols, "n", "min", "max", *(
        (F.col(f"_a{i}") + (p - F.floor(p)) * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(f"q_{i}")
        for i, p in enumerate(positions)))


def long_values(df: DataFrame, cols: list[str], name_col: str = "column",
                value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Wide numeric columns to (name, value) rows; nulls are kept for counting."""
    keep = keep or []
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("double").alias("v"))
                                for c in cols]))
    return df.select(*keep, pairs.alias("_p")).select(
        *keep, F.col("_p.n").alias(name_col), F.col("_p.v").alias(value_col))


def approx_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One-pass approximate quantiles with rank error at most n / accuracy per group."""
    v = F.col(value_col).cast("double")
    agg = df.groupBy(*group_cols).agg(F.count(v).alias("n"),
                                      F.percentile_approx(v, probs, accuracy).alias("_q"))
    return agg.select(*group_cols, "n", *[F.element_at("_q", i + 1).alias(f"q_{i}")
                                          for i in range(len(probs))])
