"""Moment matrices, the sums behind the linear models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingrift.operators.linear import cell_moments

ROWS = [(i % 3 or None, float(i), None if i % 5 == 0 else i / 7, float(i * i)) for i in range(60)]


@pytest.mark.parametrize("by", [[], ["cell"]])
def test_moments_of_each_cell_leave_nulls_out(spark, by):
    rows = spark.createDataFrame(ROWS, "cell int, a double, b double, y double").repartition(4)
    found = cell_moments(rows, by, [F.col("a"), F.col("b")], F.col("y"))
    assert set(found) == ({(None,), (1,), (2,)} if by else {()})
    for key, m in found.items():
        v = np.array([[1.0, a, b or 0.0, y] for cell, a, b, y in ROWS if not by or (cell,) == key])
        assert m == pytest.approx(v.T @ v)


def test_no_rows_have_moments_of_zero(spark):
    empty = spark.createDataFrame([], "cell int, a double")
    assert cell_moments(empty, ["cell"], [F.col("a")], None) == {}
    assert cell_moments(empty, [], [F.col("a")], None)[()].tolist() == [[0.0, 0.0], [0.0, 0.0]]


def test_tasks_shuffle_matrices_instead_of_rows(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame
    plans, collect = [], DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or collect(df))
    cell_moments(spark.createDataFrame(ROWS, "cell int, a double, b double, y double"), ["cell"], [F.col("a")], F.col("y"))
    assert len(plans) == 1 and plans[0].count("sum(") == 1 and "MapInArrow" in plans[0]
