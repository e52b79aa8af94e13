"""Membership of the index over time. The listing pages of the first test are made up."""

import os
from datetime import datetime

import pytest

from ratingrift.plans.ingest_jobs import universe_history as history_job
from ratingrift.sources.tables import read_table
from ratingrift.sources.universe import universe_from_pages, universe_history


def page(number, snapshot, firms, day=1):
    cells = "".join(f"<tr><td>{t}</td><td>{c}</td><td>Energy</td></tr>" for t, c in firms)
    return (number, f"http://listing.example/?snapshot={snapshot}", datetime(2024, 1, day),
            f"<table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th></tr>{cells}</table>")


def test_firms_that_join_leave_return_and_change_their_name(spark):
    pages = [page(1, "2023-01-01", [("A", "Ay"), ("B.B", "Bee")]), page(2, "2023-02-01", [("A", "Ay"), ("C", "Sea")]),
             page(3, "2023-03-01", [("A", "Old"), ("", "None")]), page(4, "2023-03-01", [("A", "Aye"), ("b-b", "Bee"), ("A", "Lower")], 2),
             (5, "http://listing.example/?snapshot=2023-02-15", datetime(2024, 1, 3), "<p>Error</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, html string")
    found = sorted(tuple(r)[:5] for r in universe_history(df.unionByName(df)).collect())
    assert found == [("A", "2023-01-01", "2023-03-01", "initial", "Ay"), ("A", "2023-03-01", None, "changed", "Aye"),
                     ("B-B", "2023-01-01", "2023-02-01", "initial", "Bee"), ("B-B", "2023-03-01", None, "added", "Bee"),
                     ("C", "2023-02-01", "2023-03-01", "added", "Sea")]
    assert universe_history(df.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_spells_cover_each_snapshot(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    rows = universe_from_pages(read_table(spark, root, "listing_pages")).where("snapshot IS NOT NULL AND trim(ticker) != ''").collect()
    members = {(r.snapshot, r.ticker.strip().upper()) for r in rows}
    spells = history_job(spark, root).collect()
    covered = [(s, r.ticker) for s in {s for s, _ in members} for r in spells if r.valid_from <= s and (r.valid_to is None or s < r.valid_to)]
    assert len(covered) == len(set(covered)) and set(covered) == members and members
