"""Feature preparation: median imputation, constant pruning, sector dummies, guards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingrift.operators.quantiles import exact_quantiles, long_values

# Fundamentals that feed the cross-validated models, in design order.
MODEL_FEATURES = ["log_market_cap", "revenue", "net_income", "total_debt", "ebitda", "roe", "roa",
                  "profit_margin", "debt_equity", "current_ratio", "beta", "pe_ratio", "pb_ratio",
                  "employees", "controversy"]

# Fundamentals of the in-sample baseline fit.
BASELINE_FEATURES = ["log_market_cap", "leverage", "roa", "profit_margin", "beta"]

# Drivers of the inconsistency regression.
DRIVERS = ["log_market_cap", "controversy", "debt_equity", "roa", "profit_margin", "pe_ratio"]

# Characteristics averaged per inconsistency quintile.
PROFILE_COLUMNS = ["log_market_cap", "controversy", "debt_equity", "roa", "profit_margin"]

DUMMY_PREFIX = "sec_"

# Most values a categorical model input may have.
MAX_LEVELS = 1000


def column_medians(df: DataFrame, cols: list[str], empty_fill: float = 0.0) -> dict[str, float]:
    """Exact median of each column over its non-null values; ``empty_fill`` if it has none."""
    long = long_values(df, cols)
    rows = exact_quantiles(long, ["column"], "value", [0.5]).collect()
    found = {r["column"]: r["q_0"] for r in rows if r["n"] > 0}
    return {c: float(found[c]) if found.get(c) is not None else float(empty_fill) for c in cols}


def impute_median(df: DataFrame, cols: list[str], medians: dict[str, float]) -> list:
    """Columns with nulls replaced by the given medians, as doubles."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])).alias(c) for c in cols]


def category_levels(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a categorical column.

    Each becomes a model column, so a column with more than ``MAX_LEVELS`` values is refused.
    """
    rows = df.where(F.col(col).isNotNull()).select(col).distinct().limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError(f"{col} has more than {MAX_LEVELS} distinct values, too many for one model column each")
    return sorted(r[0] for r in rows)


def dummy_names(levels: list[str], prefix: str = DUMMY_PREFIX) -> list[str]:
    """Names of the 0/1 columns: one per level except the first."""
    return [f"{prefix}{v}" for v in levels[1:]]


def dummy_columns(col: str, levels: list[str]) -> list:
    """0/1 columns per level except the first; a null category gives all zeros."""
    return [F.when(F.col(col) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in levels[1:]]


def varying_columns(df: DataFrame, exprs: dict[str, object]) -> list[str]:
    """Names whose expression takes more than one distinct value (one aggregate)."""
    aggs = []
    for name, e in exprs.items():
        aggs += [F.min(e).alias(f"{name}__min"), F.max(e).alias(f"{name}__max")]
    row = df.agg(*aggs).collect()[0]
    return [n for n in exprs if row[f"{n}__min"] is not None and row[f"{n}__min"] < row[f"{n}__max"]]


def keep_or_first(varying: list[str], candidates: list[str]) -> list[str]:
    """Keep the varying features; when none varies, keep the first candidate."""
    kept = [c for c in candidates if c in varying]
    return kept if kept else candidates[:1]


def sample_guard(n: int, p: int, floor: int = 15, extra: int = 3) -> tuple[int, bool]:
    """(min_rows, allowed): a fit needs a feature and at least max(15, p + 3) rows."""
    min_rows = max(floor, p + extra)
    return min_rows, bool(n >= min_rows and p >= 1)
