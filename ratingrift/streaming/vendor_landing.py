"""Incremental landing of vendor score files.

A file's lines may arrive in several batches, and its header after some of them. Headers are kept; lines whose
header has not arrived wait for it, and quarantine lists them with the reason ``no_header`` until a later batch has used them or
given another reason. Every other line is parsed as the batch reader does: unusable ones go to
quarantine, and the latest accepted line per ticker becomes a partial row. The table is the per-ticker
maximum by (delivered_at, file_id, line_no), so lines that arrive twice change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.schemas import VENDOR_FILES
from ratingrift.session import state_path
from ratingrift.sources import vendor as vendor_src
from ratingrift.sources.tables import Tables
from ratingrift.sources.universe import universe
from ratingrift.streaming.log_table import PartialLog, run_to_end, table_stream

_ORDER = ["delivered_at", "file_id", "line_no"]
_VALUES = vendor_src.REQUIRED_SCORES + ["controversy"]
LANDED_COLUMNS = ["ticker", "esg_total", "esg_env", "esg_soc", "esg_gov", "controversy", "file_id", "line_no"]

def partial_vendor(lines: DataFrame, uni: DataFrame) -> DataFrame:
    scores = vendor_src.vendor_scores(lines).join(uni.select("ticker"), "ticker", "left_semi")
    return scores.groupBy("ticker").agg(F.max(F.struct(*_ORDER, *_VALUES)).alias("w"))


def resolve_vendor(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("ticker").agg(F.max("w").alias("w"))
    return merged.select("ticker", *[F.col(f"w.{c}").alias(c) for c in _VALUES],
                         F.col("w.file_id").alias("file_id"), F.col("w.line_no").alias("line_no"))


def vendor_file_landing(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Land the vendor files of ``root`` incrementally; return the keyed score table."""
    work = work_dir or state_path(spark, "vendor_landing", root)
    table, quarantine, headers, waiting = (PartialLog(os.path.join(work, name))
                                           for name in ("table", "quarantine", "headers", "waiting"))
    uni = universe(Tables(spark, root).constituents)

    def land(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("line_no") == 1)
        headers.write(new, batch_id)
        known = headers.read(spark, VENDOR_FILES).where(F.col("batch") <= batch_id).drop("batch").dropDuplicates(["file_id"])
        body = batch.where(F.col("line_no") > 1)
        headless = body.join(known, "file_id", "left_anti")
        waiting.write(headless, batch_id)
        earlier = waiting.read(spark, VENDOR_FILES).where(F.col("batch") < batch_id).drop("batch")
        ready = body.unionByName(earlier.join(new, "file_id", "left_semi"))
        lines = known.join(ready, "file_id", "left_semi").unionByName(ready.join(known, "file_id", "left_semi"))
        held = headless.select("file_id", "file_name", "line_no", "line", F.lit("no_header").alias("reason"))
        quarantine.write(vendor_src.quarantine(lines).unionByName(held), batch_id)
        table.write(partial_vendor(lines, uni), batch_id)

    source = table_stream(spark, root, "vendor_files", VENDOR_FILES)
    run_to_end(source.writeStream.foreachBatch(land), os.path.join(work, "checkpoint"))
    schema = partial_vendor(spark.createDataFrame([], VENDOR_FILES), uni).schema
    return resolve_vendor(table.read(spark, schema).drop("batch")).select(*LANDED_COLUMNS)
