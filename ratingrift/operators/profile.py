"""Profiles of the master table: summaries, distributions, group statistics and fits.

Each operator returns the table behind a chart or report, computed with grouped
aggregates; nothing is sorted or collected beyond small per-group results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingrift.functions import level_label
from ratingrift.operators.quantiles import approx_quantiles, exact_quantiles, long_values


def dataset_summary(df: DataFrame, target: str, group: str, n_columns: int | None = None) -> DataFrame:
    """Rows, columns, distinct groups, non-null share and the target's moments."""
    cols = df.columns
    ncols = n_columns or len(cols)
    non_null = sum((F.count(F.col(c)) for c in cols), F.lit(0))
    t = F.col(target).cast("double")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(group)).alias("sectors"),
                 non_null.alias("_nn"), F.avg(t).alias("target_mean"),
                 F.stddev_samp(t).alias("target_sd_sample"), F.stddev_pop(t).alias("target_sd_population"),
                 F.min(t).alias("target_min"), F.max(t).alias("target_max"), F.count(t).alias("_nt"))
    return agg.select(
        F.col("rows").cast("bigint"), F.lit(ncols).cast("int").alias("columns"),
        F.col("sectors").cast("bigint"),
        F.when(F.col("rows") > 0, F.col("_nn") / (F.col("rows") * F.lit(ncols))).alias("non_null_share"),
        "target_mean", F.when(F.col("_nt") >= 2, F.col("target_sd_sample")).alias("target_sd_sample"),
        "target_sd_population", "target_min", "target_max")


def level_distribution(df: DataFrame, col: str) -> DataFrame:
    """Firms per observed level, in level order, with the level's label."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("firms"))
            .select(F.col(col).cast("int").alias(col), level_label(F.col(col)).alias("label"), "firms")
            .orderBy(col))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: count, mean, sample sd, min, interpolated quartiles and max (exact)."""
    long = long_values(df, cols)
    moments = long.groupBy("column").agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                                         F.stddev_samp("value").alias("_sd"))
    q = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _o int")
    out = (names.join(moments, "column", "left").join(q, "column", "left")
           .select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                   F.when(F.col("count") >= 2, F.col("_sd")).alias("sd"), "min",
                   F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"),
                   "max", "_o"))
    return out.orderBy("_o").drop("_o")


def approx_describe(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """As ``describe`` with one-pass sketched quartiles (rank error at most n / accuracy)."""
    long = long_values(df, cols)
    moments = long.groupBy("column").agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                                         F.min("value").alias("min"), F.max("value").alias("max"),
                                         F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _o int")
    out = names.join(moments, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "min",
        F.element_at("_q", 1).alias("q25"), F.element_at("_q", 2).alias("q50"),
        F.element_at("_q", 3).alias("q75"), "max", "_o")
    return out.orderBy("_o").drop("_o")


def missingness(df: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Null share per column, descending, flagged when strictly above the threshold."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column"),
                                 F.when(F.col("_rows") > 0, F.col(f"_z{i}") / F.col("_rows")).alias("null_share"))
                        for i, c in enumerate(cols)])
    out = row.select(F.explode(entries).alias("e")).select("e.column", "e.null_share")
    return out.select("column", "null_share", (F.col("null_share") > F.lit(threshold)).alias("flagged")) \
        .orderBy(F.desc("null_share"), "column")


def empty_columns(df: DataFrame) -> DataFrame:
    """Columns whose every value is null, with the table's row count."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_c{i}").alias("_nn"))
                        for i, c in enumerate(cols)])
    return (row.select("_rows", F.explode(entries).alias("e"))
            .where(F.col("e._nn") == 0)
            .select(F.col("e.column").alias("column"), F.col("_rows").cast("bigint").alias("rows")))


def histogram(df: DataFrame, specs: list[tuple[str, int]]) -> DataFrame:
    """Equal-width bins over [min, max] for each (column, bins); every bin appears.

    Bin i is [lo, hi), the last bin also holds max; a constant column spans value +/- 0.5.
    Bounds come from one aggregate; counting is a second grouped aggregate.
    """
    cols = [c for c, _ in specs]
    bins = {c: b for c, b in specs}
    long = long_values(df, cols).where(F.col("value").isNotNull())
    rng = long.groupBy("column").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    nb = F.create_map(*sum([[F.lit(c), F.lit(b)] for c, b in specs], []))
    rng = rng.select("column", F.element_at(nb, F.col("column")).alias("bins"),
                     F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo0"),
                     F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi0"))
    width = (F.col("hi0") - F.col("lo0")) / F.col("bins")
    guess = F.floor((F.col("value") - F.col("lo0")) / width).cast("int") + 1

    def edge(i):
        return F.col("lo0") + (i - 1) * width

    # Correct the division's rounding against the reported edges, then close the last bin.
    fixed = (F.when(F.col("value") < edge(guess), guess - 1)
             .when(F.col("value") >= edge(guess + 1), guess + 1).otherwise(guess))
    idx = F.least(F.greatest(fixed, F.lit(1)), F.col("bins"))
    counted = (long.join(F.broadcast(rng), "column").select("column", idx.alias("bin"))
               .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("column", "bins", "lo0", "hi0",
                      F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    w = (F.col("hi0") - F.col("lo0")) / F.col("bins")
    out = grid.join(counted, ["column", "bin"], "left").select(
        "column", F.col("bin").cast("int"),
        (F.col("lo0") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(F.col("bin") == F.col("bins"), F.col("hi0")).otherwise(F.col("lo0") + F.col("bin") * w).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    return out.orderBy("column", "bin")


def group_stats(df: DataFrame, group: str, col: str, min_count: int = 3) -> DataFrame:
    """Mean, sample sd and count per group (HAVING count >= min_count), by mean."""
    v = F.col(col).cast("double")
    rows = df.where(F.col(group).isNotNull() & v.isNotNull())
    return (rows.groupBy(group).agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
                                    F.count(F.lit(1)).alias("count"))
            .where(F.col("count") >= min_count).orderBy("mean", group))


def group_median(df: DataFrame, group: str, col: str) -> DataFrame:
    """Exact median per group, ascending."""
    rows = df.where(F.col(group).isNotNull() & F.col(col).isNotNull())
    q = exact_quantiles(rows, [group], col, [0.5])
    return q.select(group, F.col("q_0").alias("median")).orderBy("median", group)


def approx_group_median(df: DataFrame, group: str, col: str, accuracy: int = 10000) -> DataFrame:
    """Sketched median per group with rank error at most n / accuracy; n is exact."""
    rows = df.where(F.col(group).isNotNull() & F.col(col).isNotNull())
    q = approx_quantiles(rows, [group], col, [0.5], accuracy)
    return q.select(group, F.col("n").cast("bigint").alias("n"), F.col("q_0").alias("median")).orderBy(group)


def box_stats(df: DataFrame, group: str, col: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    rows = df.where(F.col(group).isNotNull() & F.col(col).isNotNull()).select(
        group, F.col(col).cast("double").alias("_v"))
    q = exact_quantiles(rows, [group], "_v", [0.25, 0.5, 0.75]).select(
        group, "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_f = F.col("q1") - 1.5 * iqr
    hi_f = F.col("q3") + 1.5 * iqr
    joined = rows.join(q, group)
    out = joined.groupBy(group, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= lo_f, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi_f, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo_f) | (F.col("_v") > hi_f)).alias("outliers"))
    return out.select(group, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "lower_whisker",
                      "upper_whisker", F.col("outliers").cast("bigint").alias("outliers"))


def trend_fit(df: DataFrame, xs: list[str], y: str, group: str) -> DataFrame:
    """Per x: least-squares line of y on x and Pearson r on complete (x, y, group) rows."""
    parts = []
    for x in xs:
        xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
        rows = df.where(xv.isNotNull() & yv.isNotNull() & F.col(group).isNotNull())
        agg = rows.agg(F.count(F.lit(1)).alias("n"), F.regr_sxx(yv, xv).alias("sxx"),
                       F.regr_syy(yv, xv).alias("syy"), F.regr_sxy(yv, xv).alias("sxy"),
                       F.avg(xv).alias("mx"), F.avg(yv).alias("my"), F.min(xv).alias("x_min"),
                       F.max(xv).alias("x_max"))
        ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
        slope = F.when(ok, F.col("sxy") / F.col("sxx"))
        parts.append(agg.select(
            F.lit(x).alias("x"), F.col("n").cast("bigint").alias("n"), slope.alias("slope"),
            F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
            F.when(ok & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
            "x_min", "x_max"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_density(df: DataFrame, cols: list[str], group: str, grid: int = 200) -> DataFrame:
    """Per group and column: Gaussian kernel density on an even grid, Scott bandwidth.

    h = s * n^(-1/5) with the sample sd s; the grid spans min - 3h .. max + 3h. Every
    (value, grid point) term is summed in a grouped aggregate, which combines map-side.
    """
    long = long_values(df.where(F.col(group).isNotNull()), cols, keep=[group]).where(F.col("value").isNotNull())
    stats = long.groupBy("column", group).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("mn"), F.max("value").alias("mx"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    start = F.col("mn") - 3 * F.col("h")
    step = (F.col("mx") - F.col("mn") + 6 * F.col("h")) / F.lit(grid - 1)
    points = stats.select("column", group, "n", "h",
                          F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("k"),
                          start.alias("_start"), step.alias("_step")) \
        .withColumn("x", F.col("_start") + (F.col("k") - 1) * F.col("_step"))
    joined = long.join(points.select("column", group, "n", "h", "k", "x"), ["column", group])
    u = (F.col("x") - F.col("value")) / F.col("h")
    kern = F.exp(-u * u / 2.0) / (F.col("h") * F.lit(math.sqrt(2.0 * math.pi)))
    dens = joined.groupBy("column", group, "k", "x", "n").agg(F.sum(kern).alias("_s"))
    return dens.select("column", group, F.col("k").cast("int"), "x",
                       (F.col("_s") / F.col("n")).alias("density")).orderBy("column", group, "k")


def group_mean_flag(df: DataFrame, group: str, col: str) -> DataFrame:
    """Mean per non-null group with n, flagged when the mean is above 0, ascending."""
    rows = df.where(F.col(group).isNotNull())
    return (rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean_inconsistency"))
            .select(group, F.col("n").cast("bigint"), "mean_inconsistency",
                    (F.col("mean_inconsistency") > 0).alias("over_rated"))
            .orderBy("mean_inconsistency", group))


def bucket_profile(df: DataFrame, bucket: str, cols: list[str], digits: int = 3) -> DataFrame:
    """Means of the given columns per observed bucket, rounded half to even."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n")] + [F.bround(F.avg(c), digits).alias(c) for c in cols]
    return df.where(F.col(bucket).isNotNull()).groupBy(bucket).agg(*aggs).orderBy(bucket)
