"""Scalar Column functions: ticker normalisation, number parsing, clipping, keyed hashing."""

from ratingrift.functions.scalar import (
    LEVEL_LABELS,
    adjusted_score,
    clip,
    finite,
    inconsistency,
    keyed_uniform,
    keyed_uniform_py,
    level_label,
    leverage,
    log_size,
    normal_p_value_py,
    normalize_ticker,
    parse_decimal,
    parse_number,
    strip_edges,
)

__all__ = [
    "LEVEL_LABELS",
    "adjusted_score",
    "clip",
    "finite",
    "inconsistency",
    "keyed_uniform",
    "keyed_uniform_py",
    "level_label",
    "leverage",
    "log_size",
    "normal_p_value_py",
    "normalize_ticker",
    "parse_decimal",
    "parse_number",
    "strip_edges",
]
