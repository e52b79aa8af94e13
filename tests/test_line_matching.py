"""Vendor lines find their firm by ticker or name. All names are made up for the tests."""

import os
import re
import unicodedata

import pytest

import brute
from ratingrift.operators.names import most_similar, name_text, with_parts
from ratingrift.plans.line_matching import vendor_line_matching
from ratingrift.sources.tables import Tables
from ratingrift.sources.vendor import parsed_lines


def parts(name):
    kept = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in (name or "").lower())
    text = f" {re.sub(' +', ' ', kept).strip()} "
    return {text[i:i + 3] for i in range(len(text) - 2)} if text.strip() else set()


def alike(a, b):
    a, b = parts(a), parts(b)
    return len(a & b) / len(a | b) if a and b else None


def expected(ticker, name, firms):
    if ticker in firms:
        return "ticker", ticker, firms[ticker], alike(name, firms[ticker])
    scores = sorted(((alike(name, company) or 0, t) for t, company in firms.items()), reverse=True)
    if scores and scores[0][0] >= 0.7 and (len(scores) == 1 or scores[1][0] < scores[0][0]):
        return "name", scores[0][1], firms[scores[0][1]], scores[0][0]
    return "none", None, None, None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_every_line_against_all_firms(spark, data_dir, which, workdir):
    root = os.path.join(data_dir, which)
    firms = {t: None if company != company else company for t, company in brute.universe(root)["company"].items()}
    lines = parsed_lines(Tables(spark, root).vendor_files, ("company_name",)).where("status = 'ok'").collect()
    found = {(r.file_id, r.line_no): tuple(r)[2:] for r in vendor_line_matching(spark, root, workdir).collect()}
    assert found == {(r.file_id, r.line_no): expected(r.ticker, r.company_name, firms) for r in lines} and found
    written = spark.read.parquet(os.path.join(workdir, "scores")).count(), spark.read.parquet(os.path.join(workdir, "unmatched")).count()
    unmatched = sum(by == "none" for by, *_ in found.values())
    assert written == (len(found) - unmatched, unmatched)


def test_names_at_the_threshold_ties_and_odd_characters(spark):
    firms = [("A", "Northwind Traders Inc."), ("B", "NORTHWIND traders, Inc"), ("C", "Brightwater Energy"), ("D", "Élan Vital"), ("E", None),
             ("F", "!!"), ("G", "\U0001D538\U0001D539 Labs"), ("H", "X"), ("I", "abcdefgh"), ("J", "Grand Harbour Shipping Lines " * 2000 + "One")]
    names = ["northwind traders inc", "Brightwater  Energy!", "Brightwater Energie", "Elan Vital", "\U0001D538\U0001D539 labs", "x", "?", "abcdefghijk",
             "abcdefghij", "Grand Harbour Shipping Lines One", "Brightwater Energy Holdings International"]
    asked = spark.createDataFrame([(n,) for n in names], "name string").select(name_text("name").alias("text"), "name")
    texts = {r.name: r.text for r in asked.collect()}
    found = {r.text: (r.ticker, r.similarity) for r in most_similar(asked.where("text is not null"), spark.createDataFrame(firms, "ticker string, company string")).collect()}
    for name in names:
        by, ticker, _, score = expected(None, name, dict(firms))
        assert found.get(texts[name]) == ((ticker, score) if by == "name" else None), name
    assert texts["northwind traders inc"] not in found and texts["Elan Vital"] not in found and texts["x"] in found


def test_parts_count_characters_outside_the_basic_plane_once(spark):
    df = spark.createDataFrame([("\U0001D538b\U0001D539c",), ("ab",), (None,)], "text string")
    assert [r.parts for r in with_parts(df, "text", "parts").collect()] == [["\U0001D538b\U0001D539", "b\U0001D539c"], [], None]


def test_no_firms_or_no_names(spark):
    firms, names = spark.createDataFrame([], "ticker string, company string"), spark.createDataFrame([(" acme ",)], "text string")
    assert most_similar(names, firms).count() == 0
    assert most_similar(names.limit(0), spark.createDataFrame([("A", "Acme")], firms.schema)).count() == 0
