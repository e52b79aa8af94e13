"""What was known at the start of a month, and portfolios that know no more. All changed payloads are made up for the tests."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ratingrift.plans.master import build_master
from ratingrift.plans.walk_forward import monthly_masters, walk_forward_backtest, walk_forward_weights
from ratingrift.schemas import RATING_PAYLOADS
from ratingrift.sources.fundamentals import fundamentals_history, latest_fundamentals
from ratingrift.sources.ratings import latest_ratings, rating_history
from ratingrift.sources.tables import read_table
from ratingrift.sources.universe import universe


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_snapshots_are_the_latest_rows_received_by_then(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    for table, history, latest in (("rating_payloads", rating_history, latest_ratings), ("fundamental_payloads", fundamentals_history, latest_fundamentals)):
        payloads = read_table(spark, root, table)
        versions = history(payloads).cache()
        for month in (3, 8, 12):
            known = versions.where((F.col("known_from") <= 202300 + month) & F.coalesce(F.col("known_until") > 202300 + month, F.lit(True)))
            found = known.drop("known_from", "known_until").collect()
            expected = latest(payloads.where(F.col("received_at") < F.lit(datetime(2023, month, 1)))).collect()
            assert sorted(found, key=str) == sorted(expected, key=str) and expected


def test_each_month_has_its_master_table_in_files_of_its_own(spark, sf001):
    masters = monthly_masters(spark, sf001, [202212, 202304, 202309])
    ratings, fundamentals = (read_table(spark, sf001, name) for name in ("rating_payloads", "fundamental_payloads"))
    for month in (4, 9):
        known = F.col("received_at") < F.lit(datetime(2023, month, 1))
        expected = build_master(latest_ratings(ratings.where(known)), latest_fundamentals(fundamentals.where(known)),
                                universe(read_table(spark, sf001, "constituents")))
        found = masters.where(F.col("period") == 202300 + month)
        assert sorted(found.drop("period").collect(), key=str) == sorted(expected.collect(), key=str) != []
        files = [row[0] for row in found.select("_metadata.file_path").distinct().collect()]
        assert all(f"period={202300 + month}" in file for file in files)
    assert {row.period for row in masters.select("period").distinct().collect()} == {202304, 202309}


def weights_of(spark, root, periods):
    return {(r.period, r.strategy, r.ticker): r.weight for r in walk_forward_weights(spark, root, periods).collect()}


def test_later_and_repeated_payloads_change_no_earlier_weights(spark, sf001, workdir):
    root = os.path.join(workdir, "root")
    os.mkdir(root)
    for name in os.listdir(sf001):
        if not name.startswith("rating_payloads"):
            os.symlink(os.path.join(sf001, name), os.path.join(root, name))
    payloads = read_table(spark, sf001, "rating_payloads")
    ticker = payloads.where("attribute = 'totalEsg'").groupBy("ticker").count().orderBy(F.desc("count"), "ticker").first().ticker
    # Fetched in May, received on the first of July: known from August on.
    late = spark.createDataFrame([(10**12, ticker, "totalEsg", "99.0", datetime(2023, 5, 30), datetime(2023, 7, 1))],
                                 "payload_id long, ticker string, attribute string, value string, fetched_at timestamp, received_at timestamp")
    again = payloads.where(F.col("received_at") < F.lit(datetime(2023, 4, 1)))
    late = late.select(*(F.col(f.name).cast(f.dataType) for f in RATING_PAYLOADS))
    payloads.unionByName(again).unionByName(late).write.parquet(os.path.join(root, "rating_payloads.parquet"))
    before, after = weights_of(spark, sf001, [202212, 202307]), weights_of(spark, root, [202212, 202307])
    assert before.keys() == after.keys() and {p for p, _, _ in before} == {202307}
    assert before == pytest.approx(after, rel=1e-9)
