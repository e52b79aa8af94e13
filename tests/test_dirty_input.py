"""One bad value costs only itself; a replaced input table gives new results. All rows are made up for the tests."""

import csv
import os
import random
import shutil
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ratingrift.plans import exploratory, ingest_jobs
from ratingrift.schemas import FUNDAMENTAL_PAYLOADS, RATING_PAYLOADS, VENDOR_FILES
from ratingrift.sources.fundamentals import is_json_object, latest_fundamentals
from ratingrift.sources.ratings import latest_ratings
from ratingrift.sources.universe import decode_entities, universe_from_pages
from ratingrift.sources.vendor import quarantine, split_csv_line, vendor_scores

NOW = datetime(2023, 5, 1)


def test_character_references_are_decoded_once(spark):
    texts = {"Caf&eacute; &#8211; it&#x27;s": "Café – it's", "A &amp;lt; B": "A &lt; B", "AT&T; &unknown; & co": "AT&T; &unknown; & co",
             "&#0;&#xD800;&#99999999;": "&#0;&#xD800;&#99999999;", "&#128200;": "\U0001F4C8", "plain": "plain", "&": "&"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_entities(F.col("t")).alias("d"))
    assert {r.t: r.d for r in rows.collect()} == texts


def test_a_table_without_header_cells_has_rows_without_values(spark):
    good = "<table><tr><th>Symbol</th></tr><tr><td>A.B</td></tr></table>"
    pages = spark.createDataFrame([(1, "u", good), (2, "u", "<table><tr><td>A</td></tr></table>")], "page_id long, url string, html string")
    assert sorted((r.page_id, r.ticker) for r in universe_from_pages(pages).collect()) == [(1, "A-B"), (2, None)]


def test_oversized_controversy_is_null(spark):
    payloads = spark.createDataFrame([(1, "A", "totalEsg", "20.5", NOW, NOW), (1, "A", "highestControversy", "1E+20", NOW, NOW)], RATING_PAYLOADS)
    assert [(r.esg_total, r.controversy) for r in latest_ratings(payloads).collect()] == [(20.5, None)]
    lines = ["ticker,esg_total,esg_env,esg_soc,esg_gov,controversy", "A,1,2,3,4,1E+20", "B,1,2,3,4,3"]
    files = spark.createDataFrame([(1, "f", NOW, i + 1, line) for i, line in enumerate(lines)], ["file_id", "file_name", "delivered_at", "line_no", "line"])
    files = files.select(*(F.col(f.name).cast(f.dataType) for f in VENDOR_FILES))
    assert sorted((r.ticker, r.controversy) for r in vendor_scores(files).collect()) == [("A", None), ("B", 3)]


def test_large_integers_keep_their_digits(spark):
    body = '{"marketCap": 9007199254740993, "totalRevenue": "12.0", "totalDebt": 1e30}'
    rows = spark.createDataFrame([(1, "A", NOW, NOW, 200, body)], ["fetch_id", "ticker", "fetched_at", "received_at", "http_status", "body"])
    row = latest_fundamentals(rows.select(*(F.col(f.name).cast(f.dataType) for f in FUNDAMENTAL_PAYLOADS))).first()
    assert (row.market_cap, row.revenue, row.total_debt) == (9007199254740993, 12, None)


def test_source_falls_back_to_vendor_files(spark, sf001, workdir):
    root = shutil.copytree(sf001, os.path.join(workdir, "root"), copy_function=shutil.copyfile)
    provider = ingest_jobs.select_source(spark, root)
    assert {r.source for r in provider.select("source").distinct().collect()} == {"provider"}
    os.chmod(root, 0o755)
    path = os.path.join(root, "rating_payloads.parquet")
    os.remove(path)
    spark.createDataFrame([], RATING_PAYLOADS).write.parquet(path)
    assert {r.source for r in ingest_jobs.select_source(spark, root).select("source").distinct().collect()} == {"vendor"}


def test_a_rerun_reads_replaced_tables(spark, sf001, workdir):
    root = shutil.copytree(sf001, os.path.join(workdir, "root"), copy_function=shutil.copyfile)
    before = exploratory.build_master(spark, root, os.path.join(workdir, "a")).count()
    os.chmod(root, 0o755)
    path = os.path.join(root, "fundamental_payloads.parquet")
    rows = pq.read_table(path)
    os.remove(path)
    pq.write_table(rows.slice(0, rows.num_rows // 2), path)
    after = exploratory.build_master(spark, root, os.path.join(workdir, "b")).count()
    assert 0 < after < before


def vendor_lines(spark, lines):
    files = spark.createDataFrame([(1, "f", NOW, i + 1, line) for i, line in enumerate(lines)], ["file_id", "file_name", "delivered_at", "line_no", "line"])
    return files.select(*(F.col(f.name).cast(f.dataType) for f in VENDOR_FILES))


def test_lines_are_split_at_commas_outside_quotes(spark):
    rng = random.Random(4)
    fields = [[rng.choice(["", "a", "x,y", ",", 'say "hi"', "\x01", "\x01x,", " b "]) for _ in range(rng.randrange(1, 7))] for _ in range(200)]
    quoted = lambda f: '"' + f.replace('"', '""') + '"' if "," in f or '"' in f or rng.random() < 0.2 else f
    lines = [(i, ",".join(map(quoted, row))) for i, row in enumerate(fields)]
    found = spark.createDataFrame(lines, "i int, line string").select("i", split_csv_line(F.col("line")).alias("fields")).collect()
    assert {r.i: r.fields for r in found} == {i: next(csv.reader([line]), []) or [""] for i, line in lines}


def test_a_very_long_line_is_a_ragged_one(spark):
    lines = ["ticker,esg_total,esg_env,esg_soc,esg_gov", "A,1,2,3,4", ",".join(['"a,b"'] * 100_000)]
    files = vendor_lines(spark, lines)
    assert [r.ticker for r in vendor_scores(files).collect()] == ["A"]
    assert [r.line_no for r in quarantine(files).collect()] == [3]


def test_only_a_whole_object_is_a_response(spark):
    good = ['{"beta":2}', " {} ", '{"a":{"b":[1]}}\n']
    bad = ['{"beta":2} tail', '{"beta":2}]', '{"beta":2}}', '{"a":1},{"b":2}', '{"a":1},"y":3', '{"a":1}],[1', "[1]", "3", "", '{"a":', None]
    found = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json_object(F.col("t")).alias("ok")).collect()
    assert {r.t for r in found if r.ok} == set(good)
