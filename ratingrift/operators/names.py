"""Similarity of company names, and each name's most similar firm.

A name is compared by its parts: the distinct runs of three characters of its lower-cased words. The similarity of two names is the
number of parts in both over the number of parts in either. Two names that reach a threshold must share one of their rarest
parts, so only names that do are compared; the search stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_text(name: Column | str) -> Column:
    """A name's words in lower case between single spaces; null without letters and digits. Accents stay."""
    words = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    return F.when(words != "", F.concat(F.lit(" "), words, F.lit(" ")))


def with_parts(df: DataFrame, text: str, parts: str) -> DataFrame:
    """``df`` with the distinct substrings of three characters of ``text``; null stays null."""
    def triples(chars: Column) -> Column:
        return F.filter(F.transform(chars, lambda c, i: F.concat(c, F.get(chars, i + 1), F.get(chars, i + 2))), lambda t: t.isNotNull())

    # The outer function gives the characters a name, so that they are split once and not for each position.
    return df.withColumn(parts, F.array_distinct(F.get(F.transform(F.array(F.split(text, "")), triples), F.lit(0))))


def similarity(a: Column | str, b: Column | str) -> Column:
    """Parts in both over parts in either; null if one has none."""
    both = F.size(F.array_intersect(a, b))
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), both / (F.size(a) + F.size(b) - both))


def _rarest_parts(names: DataFrame, firms_with: DataFrame, least: float) -> DataFrame:
    """text, size and part: of each name so many of its rarest parts that any name similar enough holds one of them."""
    each = with_parts(names, "text", "parts").select("text", F.explode("parts").alias("part")).join(firms_with, "part", "left")
    ranked = each.groupBy("text").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("firms", F.lit(0)), "part"))).alias("parts"))
    size = F.size("parts")
    # A similar name shares at least this many parts. The small term keeps rounding from asking for one too many.
    shared = F.ceil(F.lit(least) * size - F.lit(1e-9)).cast("int")
    return ranked.select("text", size.alias("size"), F.explode(F.slice("parts", F.lit(1), size - shared + 1)).alias("p")).select(
        "text", "size", "p.part")


def most_similar(names: DataFrame, firms: DataFrame, least: float = 0.7) -> DataFrame:
    """For each name, the firm with the most similar one: text, ticker, company, similarity.

    ``names`` has a column text (see ``name_text``), without repeats; ``firms`` has ticker and company. Names have no row if no firm
    reaches ``least``, or if several share the first place. Firms of equal name are compared once.
    """
    known = firms.select("ticker", "company", name_text("company").alias("text")).where(F.col("text").isNotNull()).groupBy("text").agg(
        F.min(F.struct("ticker", "company")).alias("first"), F.max("ticker").alias("last_ticker"))
    firms_with = with_parts(known, "text", "parts").select(F.explode("parts").alias("part")).groupBy("part").agg(
        F.count(F.lit(1)).alias("firms"))
    a = _rarest_parts(names.select("text"), firms_with, least)
    b = _rarest_parts(known.select("text"), firms_with, least).select(F.col("text").alias("firm_text"), F.col("size").alias("firm_size"), "part")
    pairs = a.join(b, "part").where(F.least("size", "firm_size") >= F.lit(least) * F.greatest("size", "firm_size") - F.lit(1e-9)).select(
        "text", "firm_text").distinct()
    compared = with_parts(with_parts(pairs, "text", "a"), "firm_text", "b").select("text", "firm_text", similarity("a", "b").alias("similarity"))
    close = compared.where(F.col("similarity") >= least).join(known.withColumnRenamed("text", "firm_text"), "firm_text")
    # The first and the last ticker of all that share the highest similarity: the same if it is one firm's alone.
    best = close.groupBy("text").agg(F.min(F.struct(-F.col("similarity"), "first")).alias("lo"),
                                     F.max(F.struct("similarity", "last_ticker")).alias("hi"))
    return best.where(F.col("lo.first.ticker") == F.col("hi.last_ticker")).select(
        "text", "lo.first.ticker", "lo.first.company", "hi.similarity")
