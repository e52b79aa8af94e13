"""Ranks with ties, against pandas."""

import numpy as np
import pandas as pd
import pytest

from ratingrift.operators.positions import average_ranks
from ratingrift.operators.prepare import MAX_LEVELS, category_levels


def test_average_ranks_with_a_value_that_most_rows_share(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"k": range(3000), "g": rng.choice(["a", "b"], 3000, p=[0.9, 0.1]),
                         "v": np.where(rng.random(3000) < 0.7, 4.0, rng.integers(0, 500, 3000).astype(float))})
    got = average_ranks(spark.createDataFrame(rows), ["g"], "v").toPandas().sort_values("k")
    assert list(got["k"]) == list(rows["k"])
    assert np.allclose(got["rank"], rows.groupby("g")["v"].rank())


def test_average_ranks_of_no_rows(spark):
    assert average_ranks(spark.createDataFrame([], "g string, v double"), ["g"], "v").count() == 0


def test_too_many_levels_are_refused(spark):
    levels = spark.range(MAX_LEVELS + 1).selectExpr("cast(id as string) as sector")
    assert category_levels(levels.where("sector in ('7', '3')"), "sector") == ["3", "7"]
    with pytest.raises(ValueError):
        category_levels(levels, "sector")
