"""Steady periods against a search of all divisions. All series are made up for the tests."""

import os
import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from ratingrift.operators.segments import Division, steady_periods
from ratingrift.plans.ingest_jobs import rating_breaks
from ratingrift.sources.ratings import total_scores
from ratingrift.sources.tables import read_table


def cost_of(values):
    mean = sum(values) / len(values)
    return 2 + sum((v - mean) ** 2 for v in values)


def best_division(values):
    """Lengths of the segments and cost, by trying every division."""
    n, found = len(values), []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            ends = [0, *cuts, n]
            found.append((sum(cost_of(values[a:b]) for a, b in zip(ends, ends[1:])), [b - a for a, b in zip(ends, ends[1:])]))
    least = min(cost for cost, _ in found)
    equal = [(len(lengths), [-x for x in reversed(lengths)], lengths) for cost, lengths in found if cost <= least + 1e-6]
    return min(equal)[2], least


def divided(values):
    division = Division(2.0)
    found = []
    for i, v in enumerate(values):
        division.add(v, 1, i, i)
        if i % 5 == 4:
            found += division.settled()
    return found + division.finish(), division


@pytest.mark.parametrize("levels", [[0, 1, 2, 3], [0, 2], [10.0, 10.4, 11.3, 14.9, 13.1], [0, 4, 1000000]])
def test_equals_the_best_of_all_divisions(levels):
    draw = random.Random(str(levels))
    for _ in range(150):
        values = [draw.choice(levels) for _ in range(draw.randint(1, 10))]
        lengths, least = best_division(values)
        segments, division = divided(values)
        assert [s.n for s in segments] == lengths, values
        assert [s.number for s in segments] == list(range(1, len(lengths) + 1)) and division.cost == pytest.approx(least)


def test_long_series_keep_few_starts_and_settle():
    draw = random.Random(3)
    division, most, handed = Division(2.0), 0, 0
    for i in range(20000):
        division.add(20 + 10 * (i // 5000 % 2) + draw.gauss(0, 0.3), 1, i, i)
        most = max(most, len(division.starts))
        handed += len(division.settled()) if i % 1000 == 999 else 0
    segments = division.finish()
    assert most < 60 and handed == 3 and [(s.number, s.start, s.end) for s in segments] == [(4, 15000, 19999)]


def test_series_in_spark_equal_the_search(spark):
    draw = random.Random(5)
    start = datetime(2023, 1, 1)
    series = {f"T{i}": [draw.choice([1.0, 2.0, 2.0, 4.0]) for _ in range(draw.randint(1, 9))] for i in range(40)}
    # Days apart, so that series pass the ends of months; pairs of values share a time and differ in their number only.
    rows = [(t, start + timedelta(days=9 * (i // 2)), i, v) for t, values in series.items() for i, v in enumerate(values)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "t string, at timestamp, id long, v double").repartition(7)
    found = {}
    for r in steady_periods(df, "t", "at", "id", "v").orderBy("t", "segment").collect():
        found.setdefault(r.t, []).append((r.n, r.start_at, r.end_at, r["mean"], r.cost))
    assert found.keys() == series.keys()
    for t, values in series.items():
        lengths, least = best_division(values)
        at = 0
        assert [n for n, *_ in found[t]] == lengths
        for n, first, last, mean, cost in found[t]:
            assert (first, last) == (start + timedelta(days=9 * (at // 2)), start + timedelta(days=9 * ((at + n - 1) // 2)))
            assert mean == pytest.approx(sum(values[at:at + n]) / n) and cost == pytest.approx(least)
            at += n


def test_repeated_and_shifted_responses_move_no_cut(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.001")
    payloads = read_table(spark, root, "rating_payloads")
    payloads.unionByName(payloads.limit(500)).repartition(5).write.parquet(os.path.join(workdir, "rating_payloads.parquet"))
    before = sorted(rating_breaks(spark, root).collect())
    assert before == sorted(rating_breaks(spark, workdir).collect())
    assert sum(r.n for r in before) == total_scores(payloads).count()
    shifted = steady_periods(total_scores(payloads).selectExpr("ticker", "fetched_at", "payload_id", "total + 1000 AS total"),
                             "ticker", "fetched_at", "payload_id", "total")
    assert [tuple(r)[:5] for r in before] == sorted(tuple(r)[:5] for r in shifted.collect())


def test_no_responses(spark):
    empty = spark.createDataFrame([], "t string, at timestamp, id long, v double")
    assert steady_periods(empty, "t", "at", "id", "v").count() == 0
