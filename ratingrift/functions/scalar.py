"""Column-level helpers used across the study.

Every function here returns a ``Column`` built from native Spark expressions, so it
runs inside whole-stage codegen and is safe under ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Controversy levels 0..5 and the names under which they are reported.
LEVEL_LABELS = ["No controversy", "Low", "Moderate", "Significant", "High", "Severe"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_ticker(c) -> Column:
    """Trim edge white space, upper-case and write class shares with '-' instead of '.'."""
    return F.translate(F.upper(strip_edges(c)), ".", "-")


def parse_decimal(c) -> Column:
    """Trimmed text read as a decimal number; empty, 'n/a', 'NaN' or anything else gives null."""
    text = strip_edges(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def finite(c) -> Column:
    """NaN and infinities become null."""
    x = _col(c)
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None).cast("double")).otherwise(x)


def parse_number(c) -> Column:
    """Decimal text to a finite double, else null."""
    return finite(parse_decimal(c))


def clip(c, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp into [lo, hi]; a null stays null (unlike ``greatest``/``least``)."""
    x = _col(c)
    out = x
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(float(hi))).otherwise(out)
    return out


def log_size(market_cap) -> Column:
    """ln(max(market_cap, 1)); null stays null."""
    return F.log(clip(_col(market_cap).cast("double"), lo=1.0))


def leverage(debt, assets) -> Column:
    """debt / max(assets, 1); null in either gives null."""
    return _col(debt).cast("double") / clip(_col(assets).cast("double"), lo=1.0)


def level_label(c) -> Column:
    """Controversy level to its name; other levels print as their decimal text."""
    level = _col(c).cast("int")
    pairs = []
    for i, name in enumerate(LEVEL_LABELS):
        pairs += [F.lit(i), F.lit(name)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), level), level.cast("string"))


def inconsistency(observed, predicted) -> Column:
    """observed - predicted: positive means over-rated given the fundamentals."""
    return _col(observed) - _col(predicted)


def adjusted_score(score, residual, lam: float = 1.0) -> Column:
    """Rating with the inconsistency taken out; at lam = 1 it equals the prediction."""
    return _col(score) - F.lit(float(lam)) * _col(residual)


def keyed_uniform(tag, key) -> Column:
    """Deterministic uniform in (0, 1) from md5 of ``tag || ':' || key``.

    The first 13 hex digits of the digest give a 52-bit integer h, and the value is
    (h + 0.5) / 2^52. It depends only on the text, never on partitioning.
    """
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    digest = F.md5(F.concat(tag_col.cast("string"), F.lit(":"), _col(key).cast("string")))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2 ** 52))


def keyed_uniform_py(tag: str, key: str) -> float:
    """The same uniform computed in Python, for tests and small driver-side tables."""
    import hashlib

    h = int(hashlib.md5(f"{tag}:{key}".encode("utf-8")).hexdigest()[:13], 16)
    return (h + 0.5) / 2.0 ** 52


def normal_p_value_py(z: float | None) -> float | None:
    """Two-sided p-value 2 (1 - Phi(|z|))."""
    if z is None or not math.isfinite(z):
        return None if z is None or math.isnan(z) else 0.0
    return math.erfc(abs(z) / math.sqrt(2.0))
