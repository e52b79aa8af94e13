"""Distributed running sums and row positions over a global order.

A window ordered over a whole table (or over one huge group) runs in a single task.
Here the rows are range partitioned on (group, order) keys instead, each partition's
per-group total is summed, the driver turns those few totals into offsets, and every
row adds its partition offset to a running sum inside its own partition. The work and
memory per task are bounded by the partition size, whatever the group sizes.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ratingrift.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_sums(df: DataFrame, part_cols: list[str], order_cols: list[str], weights: dict[str, Column],
                 num_partitions: int | None = None) -> DataFrame:
    """Adds a column for each of ``weights``: its sum over rows that come strictly earlier in ``order_cols`` within the
    same ``part_cols`` group. Order keys must be unique per group.
    """
    spark = df.sparkSession
    n = _partitions(df, num_partitions)
    keys, names = part_cols + order_cols, list(weights)
    staged = (df.withColumns({f"_w_{name}": w.cast("double") for name, w in weights.items()})
              .repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id()))
    ensure_checkpoint_dir(spark)
    staged = staged.checkpoint(eager=True)
    totals = staged.groupBy("_pid", *part_cols).agg(*(F.sum(f"_w_{name}").alias(f"_t_{name}") for name in names)).collect()
    running: dict[tuple, list[float]] = defaultdict(lambda: [0.0] * len(names))
    offsets = []
    for r in sorted(totals, key=lambda r: (r["_pid"],)):
        key = tuple(r[c] for c in part_cols)
        offsets.append((r["_pid"], *key, *running[key]))
        running[key] = [before + (r[f"_t_{name}"] or 0.0) for before, name in zip(running[key], names)]
    fields = [StructField("_pid", IntegerType())]
    fields += [StructField(c, staged.schema[c].dataType) for c in part_cols]
    fields += [StructField(f"_off_{name}", DoubleType()) for name in names]
    off_df = spark.createDataFrame(offsets, StructType(fields))
    local = (Window.partitionBy("_pid", *part_cols).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, -1))
    # The offsets table has at most one row per partition and one per group. Spark broadcasts it if it is small.
    sums = {name: F.col(f"_off_{name}") + F.coalesce(F.sum(f"_w_{name}").over(local), F.lit(0.0)) for name in names}
    return (staged.join(off_df, ["_pid", *part_cols], "inner").withColumns(sums)
            .drop("_pid", *(f"_w_{name}" for name in names), *(f"_off_{name}" for name in names)))


def prefix_sums(df: DataFrame, part_cols: list[str], order_cols: list[str],
                weight=None, out_col: str = "before", num_partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the running sum of one ``weight`` (by default the number of rows), see ``running_sums``."""
    w = F.lit(1.0) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    return running_sums(df, part_cols, order_cols, {out_col: w}, num_partitions)


def global_positions(df: DataFrame, part_cols: list[str], order_cols: list[str],
                     out_col: str = "position", num_partitions: int | None = None) -> DataFrame:
    """1-based row positions in ``order_cols`` order within each ``part_cols`` group."""
    out = prefix_sums(df, part_cols, order_cols, None, "_before", num_partitions)
    return out.withColumn(out_col, (F.col("_before") + 1).cast("long")).drop("_before")


def average_ranks(df: DataFrame, part_cols: list[str], value_col: str, out_col: str = "rank",
                  num_partitions: int | None = None) -> DataFrame:
    """Rank of each row's value within its group, ties sharing their average rank.

    Values are first counted per (group, value) with a map-side combine, so repeated
    values cost one row; positions of the distinct values come from ``prefix_sums``.
    """
    counts = df.groupBy(*part_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sums(counts, part_cols, [value_col], "_c", "_b", num_partitions)
    rank = (F.col("_b") + (F.col("_c") + F.lit(1.0)) / F.lit(2.0)).alias(out_col)
    return join_by_value(df, ranked.select(*part_cols, value_col, "_c", rank), [*part_cols, value_col], "_c", num_partitions)


def join_by_value(df: DataFrame, values: DataFrame, keys: list[str], count_col: str, num_partitions: int | None = None) -> DataFrame:
    """``df`` with what ``values`` tells about its keys, of which each occurs ``count_col`` times in ``df``.

    Keys with more rows than a task's share are at most as many as tasks; their part is broadcast, so that no task gets all their rows.
    """
    share = (values.agg(F.sum(count_col)).first()[0] or 0) / _partitions(df, num_partitions)
    frequent, others = (values.where(which).drop(count_col) for which in (F.col(count_col) > share, F.col(count_col) <= share))
    return (df.join(F.broadcast(frequent), keys).unionByName(
        df.join(F.broadcast(frequent.select(*keys)), keys, "left_anti").join(others, keys)))
