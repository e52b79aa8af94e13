"""The choice of a rating source, and the firms at both ends of the residuals."""

import datetime
import os

import pytest

from ratingrift.plans import exploratory, ingest_jobs
from ratingrift.schemas import TABLES

NOW = datetime.datetime(2023, 5, 1)
# Made up for these tests.
FIRM = (1, "ab.c", "Firm", "Energy", None, None, 1)
VENDOR = [(1, "v.csv", NOW, 1, "ticker,esg_total,esg_env,esg_soc,esg_gov"), (1, "v.csv", NOW, 2, "AB.C,20,1,2,3")]
PROVIDER = [(1, "AB-C", "totalEsg", "30", NOW, NOW)]


def folder(spark, root, **tables):
    for name in ("constituents", "vendor_files", "rating_payloads"):
        spark.createDataFrame(tables.get(name, []), TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_provider_ratings_come_first(spark, workdir):
    root = folder(spark, workdir, constituents=[FIRM], vendor_files=VENDOR, rating_payloads=PROVIDER)
    assert [(r["ticker"], r["esg_total"], r["source"]) for r in ingest_jobs.select_source(spark, root).collect()] == [
        ("AB-C", 30.0, "provider")]


def test_vendor_ratings_stand_in(spark, workdir):
    root = folder(spark, workdir, constituents=[FIRM], vendor_files=VENDOR)
    assert [(r["ticker"], r["esg_total"], r["source"]) for r in ingest_jobs.select_source(spark, root).collect()] == [
        ("AB-C", 20.0, "vendor")]


def test_no_source_fails(spark, workdir):
    with pytest.raises(RuntimeError):
        ingest_jobs.select_source(spark, folder(spark, workdir, constituents=[FIRM]))


def test_most_over_and_under_rated_firms(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    scores = exploratory.baseline_ridge_scores(spark, root).toPandas().dropna(subset=["inconsistency_proxy"])
    ranked = list(scores.sort_values(["inconsistency_proxy", "ticker"])["ticker"])
    rows = sorted(exploratory.extreme_residuals(spark, root, 5).collect(), key=lambda r: (r["side"], r["rank"]))
    assert [r["ticker"] for r in rows] == ranked[::-1][:5] + ranked[:5]
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5] * 2
