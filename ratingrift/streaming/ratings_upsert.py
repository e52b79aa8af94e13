"""Streaming ingest of provider rating payloads into a ratings table keyed by ticker.

Per batch, rows reduce to per-ticker partial maxima: the latest response key
(fetched_at, payload_id) and, per provider attribute, the latest (key, value) seen for
that attribute. On read, an attribute counts only if it belongs to the winning
response, so a key absent from the latest response stays null even when an older
response had it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.functions import normalize_ticker
from ratingrift.schemas import RATING_PAYLOADS
from ratingrift.session import state_path
from ratingrift.sources.ratings import RATING_COLUMNS, RATING_KEYS, coerce_rating
from ratingrift.streaming.log_table import PartialLog, run_to_end, table_stream


def partial_ratings(rows: DataFrame) -> DataFrame:
    """One partial row per normalised ticker for a batch of payload rows."""
    key = F.struct("fetched_at", "payload_id")
    aggs = [F.max(key).alias("latest")]
    for attr, name in RATING_KEYS.items():
        aggs.append(F.max(F.when(F.col("attribute") == attr,
                                 F.struct("fetched_at", "payload_id", "value"))).alias(name))
    return (rows.withColumn("ticker", normalize_ticker("ticker")).where(F.col("ticker").isNotNull())
            .groupBy("ticker").agg(*aggs))


def resolve_ratings(partials: DataFrame) -> DataFrame:
    """The ratings table from partial rows: latest response per ticker, coerced."""
    merged = partials.groupBy("ticker").agg(F.max("latest").alias("latest"),
                                            *[F.max(n).alias(n) for n in RATING_KEYS.values()])
    cols = [F.col("ticker"), F.col("latest.payload_id").alias("payload_id"),
            F.col("latest.fetched_at").alias("fetched_at")]
    for name in RATING_KEYS.values():
        same = (F.col(f"{name}.fetched_at") == F.col("latest.fetched_at")) & \
               (F.col(f"{name}.payload_id") == F.col("latest.payload_id"))
        cols.append(F.when(same, F.col(f"{name}.value")).alias(name))
    return coerce_rating(merged.select(*cols)).select(*RATING_COLUMNS)


def start_rating_upsert(spark: SparkSession, source: DataFrame, table_dir: str, checkpoint: str) -> PartialLog:
    """Run the stream to the end of its input; returns the table's log."""
    log = PartialLog(table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.write(partial_ratings(batch), batch_id)

    run_to_end(source.writeStream.foreachBatch(merge), checkpoint)
    return log


def read_ratings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    sample = partial_ratings(spark.createDataFrame([], RATING_PAYLOADS))
    return resolve_ratings(PartialLog(table_dir).read(spark, sample.schema).drop("batch"))


def rating_stream_upsert(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the rating payloads of ``root`` into the keyed ratings table; return the table."""
    work = work_dir or state_path(spark, "rating_stream", root)
    table_dir, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    start_rating_upsert(spark, table_stream(spark, root, "rating_payloads", RATING_PAYLOADS), table_dir, checkpoint)
    return read_ratings_table(spark, table_dir)
