"""Questions that blocks of documents put to the whole corpus.

Some operators need to know, for the word sequences of a document, what the other documents hold.
Sending every sequence of every document through a shuffle and back costs many times the corpus, and a
sequence that a third of the documents share would meet in one task. Here documents travel in blocks of
a few megabytes, each written once as a compressed Arrow table. A block names every distinct sequence
once, in one packed message for each bucket; a bucket sees the messages of all blocks and answers each
of them with one packed message. Hot sequences so count once for each block, not for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingrift.session import ensure_checkpoint_dir

BLOCK_BYTES = 4 << 20

BLOCK = "block long, content binary"
QUESTION = "block long, bucket int, message binary"


def write_block(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as to:
        to.write_table(table)
    return out.getvalue().to_pybytes()


def read_block(content: bytes) -> pa.Table:
    return pa.ipc.open_stream(content).read_all().combine_chunks()


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.Table]:
    """The rows in tables of about ``most`` bytes of ``column``; a longer value has a table of its own."""
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        first = 0
        for i, n in enumerate(lengths):
            if size and size + n > most:
                held.append(batch.slice(first, i - first))
                yield pa.Table.from_batches(held)
                held, size, first = [], 0, i
            size += n
        held.append(batch.slice(first))
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents' ids (as doc_id) and texts in blocks, kept in the shared checkpoint folder.

    A block's rows and their order stay as they are from then on, also if an executor is lost.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, table in enumerate(slices(batches, "text", block_bytes)):
            yield pa.RecordBatch.from_pydict({"block": pa.array([first + i]),
                                              "content": pa.array([write_block(table)], pa.binary())})

    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(packed, BLOCK).checkpoint()


def bucket_count(docs: DataFrame) -> int:
    """Four buckets for each shuffle partition, so that buckets shrink as the cluster's settings grow."""
    return 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ask(blocks: DataFrame, questions: Callable[[pa.Table], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """One row for each block and bucket with the message that ``questions`` makes of the block."""
    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                sent = list(questions(read_block(content.as_buffer())))
                if sent:
                    buckets, texts = zip(*sent)
                    yield pa.RecordBatch.from_pydict({"block": pa.array([block] * len(sent)),
                                                      "bucket": pa.array(buckets, pa.int32()),
                                                      "message": pa.array(texts, pa.binary())})

    return blocks.mapInArrow(messages, QUESTION)


def settle(blocks: DataFrame, answers: DataFrame,
           finish: Callable[[pa.Table, dict[int, bytes]], pa.Table], schema: str) -> DataFrame:
    """The rows that ``finish`` makes of each block and the answers to it by bucket."""
    def finished(block: pa.Table, answers: pa.Table) -> pa.Table:
        content = read_block(block.column("content")[0].as_buffer())
        got = dict(zip(answers.column("bucket").to_pylist(), answers.column("message").to_pylist()))
        return finish(content, got)

    return (blocks.groupBy("block").cogroup(answers.select("block", "bucket", "message").groupBy("block"))
            .applyInArrow(finished, schema))
