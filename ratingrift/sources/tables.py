"""Reading the raw input tables with their declared schemas."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ratingrift.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, read as Parquet with its declared schema.

    Only the columns a query uses reach the scan (Catalyst prunes the rest), and
    filters on them are pushed into the Parquet reader.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def input_version(spark: SparkSession, root: str) -> str:
    """Changes whenever a file of an input table is added, removed or replaced."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in sorted(TABLES):
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(found)).encode("utf-8")).hexdigest()


class Tables:
    """Lazy accessors for the study's inputs under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
