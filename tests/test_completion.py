"""Estimates of missing fundamentals: accuracy on known cells, and what they may learn from. Small tables are made up for the tests."""

import os

import numpy as np
import pytest

from ratingrift.functions import keyed_uniform_py
from ratingrift.operators.completion import complete, rank_errors
from ratingrift.plans.completion_jobs import FUNDAMENTALS, completed_fundamentals
from ratingrift.plans.exploratory import build_master

COLUMNS = ["a", "b", "c"]
SCHEMA = "ticker string, sector string, a double, b double, c double"


def table(n=300):
    """Column b follows a, column c follows the sector; some cells are missing."""
    draw = np.random.default_rng(7)
    rows = []
    for i in range(n):
        a, sector = draw.lognormal(5, 2), "xyz"[i % 3]
        row = [a, a * draw.lognormal(0, 0.1), float("xyz".index(sector)) + draw.normal(0, 0.1)]
        rows.append((f"T{i}", sector if i % 10 else None, *(None if draw.random() < 0.1 else float(v) for v in row)))
    return rows


def estimates(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {(r.ticker, r.feature): r for r in complete(df, df, "ticker", "sector", COLUMNS).collect()}


def part(ticker, column):
    return int(5 * keyed_uniform_py(f"cell:{column}", ticker))


def test_estimates_follow_other_columns_and_groups_but_never_their_own_part(spark):
    rows = table()
    found = estimates(spark, rows)
    assert len(found) == 900 and all(np.isfinite(r.estimate) for r in found.values())
    assert all(r.value == (r.estimate if r.observed is None else r.observed) for r in found.values())
    near = [abs(np.log(found[t, "b"].estimate / a)) < 1.5 for t, _, a, b, _ in rows if a is not None and part(t, "a") != part(t, "b")]
    assert np.mean(near) > 0.9
    assert np.mean([abs(found[t, "c"].estimate - "xyz".index(s)) < 0.5 for t, s, *_ in rows if s]) > 0.9
    # Other values in all cells of one part leave that part's estimates as they are, and change some of the others.
    changed = [(t, s, *(v * 3 + 1 if v is not None and part(t, c) == 2 else v for c, v in zip(COLUMNS, vs))) for t, s, *vs in rows]
    again = estimates(spark, changed)
    assert all(again[k].estimate == pytest.approx(r.estimate, rel=1e-9) for k, r in found.items() if part(*k) == 2)
    assert any(again[k].estimate != pytest.approx(r.estimate, rel=1e-3) for k, r in found.items() if part(*k) != 2)


def test_no_rows_and_columns_without_values(spark):
    assert estimates(spark, []) == {}
    found = estimates(spark, [(t, s, a, None, c) for t, s, a, _, c in table(40)])
    assert all((r.estimate is None) == (feature == "b") for (_, feature), r in found.items())


def test_rank_errors(spark):
    rows = [("x", 1.0, 2.0), ("x", 2.0, 2.5), ("x", 2.0, 0.0), ("x", 8.0, 8.0), ("x", None, 5.0)]
    r = rank_errors(spark.createDataFrame(rows, "feature string, observed double, estimate double")).first()
    # Ranks of the known values: 1/8, 4/8, 4/8, 7/8. Those of their estimates: 4/8, 6/8, 0, 7/8. The median is 2.
    assert (r.n, r.error, r.median_error) == (4, pytest.approx((3 + 2 + 4 + 0) / 32), pytest.approx((3 + 0 + 0 + 3) / 32))


def test_fundamentals_are_estimated_better_than_by_medians(spark, sf001, workdir):
    cells = completed_fundamentals(spark, sf001, workdir).toPandas()
    master = build_master(spark, sf001).toPandas().set_index("ticker")
    assert len(cells) == 15 * len(master) and set(cells.feature) == set(FUNDAMENTALS)
    wide = cells.pivot(index="ticker", columns="feature", values="observed").loc[master.index]
    for c in FUNDAMENTALS:
        np.testing.assert_array_equal(wide[c].to_numpy(float), master[c].to_numpy(float))
    assert cells.estimate.notna().all() and np.isfinite(cells.estimate).all()
    errors = spark.read.parquet(os.path.join(workdir, "errors")).toPandas()
    assert (errors.n * errors.error).sum() < 0.8 * (errors.n * errors.median_error).sum()
