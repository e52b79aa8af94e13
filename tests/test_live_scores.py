"""Scores kept by streams against scores of whole tables."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ratingrift.plans.exploratory import baseline_ridge_scores
from ratingrift.streaming.live_scores import live_inconsistency_scores

RATINGS, FUNDAMENTALS = "rating_payloads", "fundamental_payloads"


def pieces(root, name, n):
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    step = -(-table.num_rows // n)
    return [table.slice(i * step, step) for i in range(n)]


def rows(df):
    return {r.ticker: tuple(r)[1:] for r in df.collect()}


def same(found, expected):
    assert found.keys() == expected.keys()
    for ticker, row in expected.items():
        assert found[ticker][:3] == pytest.approx(row[:3], rel=1e-7, abs=1e-7) and found[ticker][3:] == row[3:], ticker


def test_scores_follow_uneven_streams_stops_and_redelivery(spark, sf001, workdir):
    arrived, whole, work = (os.path.join(workdir, name) for name in ("arrived", "whole", "work"))
    for folder in (arrived, whole):
        os.mkdir(folder)
        os.symlink(os.path.join(sf001, "constituents.parquet"), os.path.join(folder, "constituents.parquet"))
    ratings, fundamentals = pieces(sf001, RATINGS, 4), pieces(sf001, FUNDAMENTALS, 3)

    def arrive(name, number, table):
        pq.write_table(table, os.path.join(arrived, f"{name}_{number}.parquet"))

    arrive(RATINGS, 0, ratings[0])
    # Ratings alone make no master table. The other stream has nothing to read yet but an empty file.
    arrive(FUNDAMENTALS, 9, fundamentals[0].slice(0, 0))
    assert live_inconsistency_scores(spark, arrived, work).count() == 0
    arrive(FUNDAMENTALS, 0, fundamentals[0])
    arrive(RATINGS, 1, ratings[1])
    found = rows(live_inconsistency_scores(spark, arrived, work))
    for name, parts in ((RATINGS, ratings[:2]), (FUNDAMENTALS, fundamentals[:1])):
        os.mkdir(os.path.join(whole, f"{name}.parquet"))
        for i, part in enumerate(parts):
            pq.write_table(part, os.path.join(whole, f"{name}.parquet", f"part-{i}.parquet"))
    assert len(found) > 50
    same(found, rows(baseline_ridge_scores(spark, whole)))
    # The newest first, some of it twice, and one file for each batch.
    for name, number, part in ((RATINGS, 3, ratings[3]), (FUNDAMENTALS, 2, fundamentals[2]), (RATINGS, 5, ratings[0]), (RATINGS, 2, ratings[2]),
                               (FUNDAMENTALS, 1, fundamentals[1])):
        arrive(name, number, part)
    same(rows(live_inconsistency_scores(spark, arrived, work, files_per_batch=1)), rows(baseline_ridge_scores(spark, sf001)))
