"""Quality rules, evaluated once and kept as bits, so that policies can change without reading a text again.

The ledger holds each document's measurements and one bit for each rule that it fails. A policy is a set of rules with a
version. Applying it, or telling what each of its rules rejects alone, takes bitwise operations on the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.sources.tables import table_path

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

#: Each rule's bit is its place here. Add new rules at the end: ledgers that were written keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

BASE = ("few_words", "repeated_words")
#: Rules by version of the policy.
POLICIES = {1: BASE, 2: tuple(RULES)}
CURRENT = max(POLICIES)


def mask(rules) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(hashes: Column) -> Column:
    """How many words lie in windows of three that occur more than once."""
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
                          lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def covered(own: Column) -> Column:
        # Equal windows are neighbours once sorted; the places of all that have one are then sorted again, and each
        # covers the words up to the next, three at most.
        places = let(F.array_sort(F.transform(own, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
                     lambda s: F.array_sort(F.transform(
                         F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))),
                         lambda x: x["i"])))
        return let(places, lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.coalesce(F.least(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    return let(windows, lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), F.lit(0)).otherwise(covered(own)))


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: document (all its columns), the measurements, and failures, the bits of the rules it fails.

    Words are runs without white space. n_words and word_chars count them and their code points; n_symbols counts
    characters of ``#*$%&|<>``; n_lines counts lines with a word and n_dup_lines those that equal an earlier one; n_repeat_words
    counts words in windows of three words that occur at least twice. A null text has none of these.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.trim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.trim(line, F.lit(SPACES)) != "")
    measured = docs.select(F.struct("*").alias("document"), text.alias("text"), words.alias("words"), lines.alias("lines")).select(
        "document", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        let(F.transform("words", lambda w: F.xxhash64(w)), repeated_words).cast("long").alias("n_repeat_words"))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: int = CURRENT) -> Column:
    """Whether a row of the ledger fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: int = CURRENT) -> DataFrame:
    """For each rule of the policy: rule, failed (documents that fail it) and alone (those that it alone rejects)."""
    own = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, name in enumerate(RULES) if name in POLICIES[policy]))
    return own.select("bits", "count", F.inline(rules)).groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("alone"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measurements, whether it fails a base rule, and whether the current policy keeps it."""
    rows = ledger(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
    return rows.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (F.col("failures").bitwiseAND(F.lit(mask(BASE))) != 0).alias("base_failed"), passes().alias("kept"), "failures")
