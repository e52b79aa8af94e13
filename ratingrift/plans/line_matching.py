"""Vendor score lines assigned to firms of the universe, by ticker or else by company name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.operators.names import most_similar, name_text, similarity, with_parts
from ratingrift.plans.study import freeze
from ratingrift.session import scratch_path
from ratingrift.sources.files import write_table
from ratingrift.sources.tables import Tables
from ratingrift.sources.universe import universe
from ratingrift.sources.vendor import REQUIRED_SCORES, parsed_lines

#: Names less similar than this don't tell that two firms are the same.
LEAST_SIMILARITY = 0.7


def matched_lines(files: DataFrame, constituents: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Every usable score line with its firm: matched_by is 'ticker', 'name' or 'none'.

    A line whose ticker is in the universe belongs to that firm, however much the names differ. Any other goes to the firm with the most
    similar name, if that is similar enough and the only one. Each distinct name is looked up once, however many lines hold it.
    """
    firms = universe(constituents).select("ticker", "company")
    lines = parsed_lines(files, ("company_name",)).where(F.col("status") == "ok").drop("status").withColumn("text", name_text("company_name"))
    lines = freeze(lines.join(firms.select("ticker", "company", F.lit(True).alias("listed")), "ticker", "left"))
    names = lines.where(F.col("listed").isNull() & F.col("text").isNotNull()).select("text").distinct()
    found = most_similar(names, firms, least).select("text", F.col("ticker").alias("name_ticker"), F.col("company").alias("name_company"),
                                                     F.col("similarity").alias("name_similarity"))
    both = lines.join(found, "text", "left").withColumn("firm_text", name_text("company"))
    both = with_parts(with_parts(both, "text", "a"), "firm_text", "b")

    def chosen(by_ticker: str | F.Column, by_name: str) -> F.Column:
        return F.when(F.col("listed"), by_ticker).otherwise(F.col(by_name))

    matched_by = F.when(F.col("listed"), "ticker").when(F.col("name_ticker").isNotNull(), "name").otherwise("none")
    return both.select(
        "file_id", "file_name", "delivered_at", "line_no", "line", matched_by.alias("matched_by"),
        chosen(F.col("ticker"), "name_ticker").alias("ticker"), chosen(F.col("company"), "name_company").alias("company"),
        chosen(similarity("a", "b"), "name_similarity").alias("similarity"), *REQUIRED_SCORES, "controversy")


def vendor_line_matching(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """file_id, line_no, matched_by, ticker, company and similarity of every usable vendor line.

    Scores of matched lines are written to ``out_dir``/scores, lines without a firm to ``out_dir``/unmatched.
    """
    t = Tables(spark, root)
    out = out_dir or scratch_path(spark, "vendor_matching", root)
    lines = freeze(matched_lines(t.vendor_files, t.constituents))
    write_table(lines.where("matched_by != 'none'").drop("line"), os.path.join(out, "scores"))
    write_table(lines.where("matched_by = 'none'").select("file_id", "file_name", "line_no", "line", F.lit("unknown_firm").alias("reason")),
                os.path.join(out, "unmatched"))
    return lines.select("file_id", "line_no", "matched_by", "ticker", "company", "similarity")
