
import pytest
from pyspark.sql import functions as F

from ratingrift.functions import (
    clip, keyed_uniform, keyed_uniform_py, level_label, leverage, normalize_ticker, parse_number,
)


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_normalize_ticker(spark):
    got = one(spark, normalize_ticker("t"), [(" brk.b\t",), ("NA",), (None,), ("abc.d.e ",)], "t string")
    assert got == ["BRK-B", "NA", None, "ABC-D-E"]


def test_clip_keeps_nulls(spark):
    got = one(spark, clip(F.col("x"), -1.0, 1.0), [(-3.0,), (0.5,), (2.0,), (None,)], "x double")
    assert got == [-1.0, 0.5, 1.0, None]


def test_leverage_floor(spark):
    got = one(spark, leverage(F.col("d"), F.col("a")), [(10, 0.0), (10, 5.0), (10, None)], "d bigint, a double")
    assert got == [10.0, 2.0, None]


def test_parse_number(spark):
    data = [("1.5",), ("n/a",), ("NaN",), (" 2.3410E+01 ",), ("",), (None,), ("Infinity",), ("1,5",), ("-.5",)]
    got = one(spark, parse_number("v"), data, "v string")
    assert got == [1.5, None, None, 23.41, None, None, None, None, -0.5]


def test_level_label(spark):
    got = one(spark, level_label(F.col("c")), [(0,), (3,), (5,), (7,), (None,)], "c int")
    assert got == ["No controversy", "Significant", "Severe", "7", None]


def test_keyed_uniform_matches_python(spark):
    rows = spark.createDataFrame([("MMM",), ("ABCD-B",)], "k string").select(
        "k", keyed_uniform("42", F.col("k")).alias("u")).collect()
    for r in rows:
        assert r["u"] == pytest.approx(keyed_uniform_py("42", r["k"]), abs=0)
    h = int(round(keyed_uniform_py("42", "MMM") * 2 ** 52 - 0.5))
    assert h == 1242210717002307
