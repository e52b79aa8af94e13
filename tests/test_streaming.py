"""Streaming upserts: files arrive in pieces, a stream stops and restarts, a file is
delivered twice; the keyed table must still equal the batch result exactly."""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ratingrift.plans import ingest_jobs
from ratingrift.sources import vendor
from ratingrift.streaming import ratings_upsert, vendor_landing


def _rows(df):
    return sorted(tuple(None if v != v else v for v in r) for r in df.collect())


def _split_by_received(src: str, name: str, pieces: int) -> list:
    """The table cut into ``pieces`` arrival-ordered chunks (by received_at)."""
    t = pq.read_table(src)
    order = pc.sort_indices(t, sort_keys=[("received_at", "ascending")])
    t = t.take(order)
    step = -(-t.num_rows // pieces)
    return [t.slice(i * step, step) for i in range(pieces)]


def _arrive(folder: str, name: str, idx: int, chunk) -> None:
    pq.write_table(chunk, os.path.join(folder, f"{name}_{idx:03d}.parquet"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rating_stream_restart_and_redelivery(spark, which, request):
    root = request.getfixturevalue(which)
    work = tempfile.mkdtemp(prefix="run-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    chunks = _split_by_received(os.path.join(root, "rating_payloads.parquet"), "rating_payloads", 5)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")

    def run():
        src = ratings_upsert.table_stream(spark, inbox, "rating_payloads", ratings_upsert.RATING_PAYLOADS)
        ratings_upsert.start_rating_upsert(spark, src, table, ckpt)

    for i in range(2):
        _arrive(inbox, "rating_payloads", i, chunks[i])
    run()
    # Stopped; more files arrive, one of them a redelivery of an applied file.
    for i in range(2, 5):
        _arrive(inbox, "rating_payloads", i, chunks[i])
    _arrive(inbox, "rating_payloads", 99, chunks[1])
    run()
    got = ratings_upsert.read_ratings_table(spark, table)
    exp = ingest_jobs.latest_ratings(spark, root)
    assert got.columns == exp.columns
    assert _rows(got) == _rows(exp)
    shutil.rmtree(work)


def test_vendor_files_split_over_arrivals(spark, sf001, workdir):
    # Every file's lines arrive in two parts with a restart between them; some headers come last.
    root = os.path.join(workdir, "root")
    os.makedirs(root)
    shutil.copy(os.path.join(sf001, "constituents.parquet"), root)
    lines = pq.read_table(os.path.join(sf001, "vendor_files.parquet")).to_pandas()
    late = (lines.line_no % 2 == 0) ^ ((lines.line_no == 1) & (lines.file_id % 4 == 2))
    for part, rows in enumerate((lines[~late], lines[late])):
        rows.to_parquet(os.path.join(root, f"vendor_files_{part}.parquet"), index=False, coerce_timestamps="us")
        got = vendor_landing.vendor_file_landing(spark, root, os.path.join(workdir, "work"))
        first = got.count() if not part else first
    exp = vendor.latest_vendor_ratings(spark.read.parquet(os.path.join(sf001, "vendor_files.parquet")),
                                       spark.read.parquet(os.path.join(sf001, "constituents.parquet")))
    assert 0 < first < got.count()
    assert _rows(got) == _rows(exp.select(*got.columns))
