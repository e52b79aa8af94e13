"""Removal of lines that many documents share.

Lines are compared by a 128-bit hash of their key: the line without white space at its ends, A-Z in lower case. The
hashes are range-partitioned together with their document, so a line that stands in a third of all documents is
spread over many partitions, and sorted by document and position. Each document's first occurrence of a line is then
the first row of its run, and a partial sum of the first occurrences counts documents. What goes back to a document is
a bitmap of its dropped lines, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingrift.session import ensure_checkpoint_dir
from ratingrift.sources.tables import table_path

MIN_DOCUMENTS = 10
MIN_CHARS = 1
SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A frequent line is copied so many times, and each copy meets its share of the documents.
SALTS = 32


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def version_of(text: Column) -> Column:
    """Tells texts with one id apart."""
    return F.xxhash64(text)


def dropped_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, version and dropped for each document that loses lines.

    dropped is a bitmap in parts: bit i of dropped[w] is set if line 64 w + i goes. Parts without a set bit are left out.
    """
    line = docs.select("doc_id", version_of(F.col("text")).alias("version"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
    key = F.translate(F.trim(F.col("line"), F.lit(SPACES)), UPPER, LOWER)
    keyed = (line.select("doc_id", "version", "pos", key.alias("key")).where(F.length("key") >= min_chars)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "version", "pos"))
    document = ["h1", "h2", "doc_id", "version"]
    ensure_checkpoint_dir(docs.sparkSession)
    # Written once: both the ranges' bounds and the two passes below read the hashes, not the texts.
    placed = keyed.checkpoint().repartitionByRange(*document)
    first = F.row_number().over(Window.partitionBy(*document).orderBy("pos")) == 1
    frequent = (placed.select("h1", "h2", first.alias("first")).where("first").groupBy("h1", "h2").count()
                .where(F.col("count") >= min_documents)
                .select("h1", "h2", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = placed.withColumn("salt", F.pmod(F.xxhash64("doc_id", "version"), F.lit(SALTS)).cast("int"))
    gone = salted.join(frequent, ["h1", "h2", "salt"], "left_semi")
    return (gone.groupBy("doc_id", "version", F.expr("pos div 64").cast("int").alias("part"))
            .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
            .groupBy("doc_id", "version").agg(F.map_from_entries(F.collect_list(F.struct("part", "bits"))).alias("dropped")))


def without_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row for each row of ``docs``: document (all its columns), n_lines, n_dropped and text, its other lines.

    A line goes from every document if its key has at least ``min_chars`` code points and stands in at least
    ``min_documents`` documents. Rows that share both id and text count as one document. A null or empty text is one
    empty line and gives an empty text.
    """
    dropped = dropped_lines(docs.select("doc_id", "text"), min_documents, min_chars).select(
        F.struct(F.col("doc_id").alias("id"), "version").alias("owner"), "dropped")
    rows = docs.select(F.struct("*").alias("document"), F.struct(F.col("doc_id").alias("id"), version_of(F.col("text")).alias("version")).alias("own"))
    found = rows.join(dropped, F.col("own").eqNullSafe(F.col("owner")), "left").select(
        "document", "dropped", lines_of(F.col("document.text")).alias("lines"))
    goes = lambda i: F.coalesce(F.getbit(F.try_element_at("dropped", F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(False))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line, i: ~goes(i)))
    return found.select("document", F.size("lines").cast("long").alias("n_lines"), kept.alias("kept")).select(
        "document", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))


def with_other_lines(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without lines that at least ten documents share. n_chars, if there, is counted anew."""
    kept = without_frequent_lines(docs)
    new = {"text": F.when(F.col("document.text").isNotNull(), F.col("text")), "n_chars": F.length("text").cast("long")}
    return kept.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def documents_without_frequent_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's lines before and after frequent ones go: doc_id, n_lines, n_dropped, kept_sha256."""
    kept = without_frequent_lines(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
    return kept.select("document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
