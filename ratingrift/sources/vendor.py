"""Vendor score files stored one CSV line per row: validation and parsing.

Each file is split into its header (line 1) and data lines. Headers decide per file
where the key and score columns sit; data lines are split at the commas outside quotes.
The whole parse stays in native expressions, and its time and memory grow with a line's length only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingrift.functions import normalize_ticker, parse_number, strip_edges
from ratingrift.session import ensure_checkpoint_dir
from ratingrift.sources.universe import universe

# Accepted names of the key column, in order of preference.
KEY_ALIASES = ["ticker", "symbol", "tic"]
# Score columns a file must carry.
REQUIRED_SCORES = ["esg_total", "esg_env", "esg_soc", "esg_gov"]

# Marks the commas between fields while a line is split; one in the line itself is written as MARK + "x".
_MARK = "\x01"

VENDOR_RATING_COLUMNS = ["file_id", "line_no", "ticker", "esg_total", "esg_env", "esg_soc",
                         "esg_gov", "controversy", "sector", "company"]


def path_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of one CSV file, or of all files below a folder, numbered from 1 in each file.

    Every line of text is one record. Folders named ``file_id=<number>`` and ``delivered_at=<microseconds since 1970>``
    tell a file's number and delivery; without them, the number is a hash of its path and the delivery is its
    modification time. A file of no bytes has no lines. Large files are read in blocks, so no task holds a whole one.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    if not text.inputFiles():
        raise FileNotFoundError(f"no file in {path}")
    ensure_checkpoint_dir(spark)
    # Rows of a block are numbered in their order. They are written once, so that both uses below see the same blocks.
    rows = text.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line")).checkpoint()
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
              .select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    number = F.regexp_extract("file_name", "/file_id=(-?[0-9]+)/", 1).try_cast("bigint")
    delivered = F.regexp_extract("file_name", "/delivered_at=(-?[0-9]+)/", 1).try_cast("bigint")
    return rows.join(blocks, ["file_name", "block"]).select(
        F.coalesce(number, F.xxhash64("file_name")).alias("file_id"), "file_name",
        F.coalesce(F.timestamp_micros(delivered), "modified").alias("delivered_at"),
        (F.col("row") + F.col("shift")).alias("line_no"), "line")


def split_csv_line(line) -> F.Column:
    """Fields of one CSV line; quoted fields lose their quotes and '""' becomes '"'.

    A comma that is followed by an even number of quotes is outside any quoted field.
    """
    # Counted from the end, every second part between quotes is outside a field.
    parts = F.reverse(F.split(F.replace(line, F.lit(_MARK), F.lit(_MARK + "x")), '"', -1))
    marked = F.reverse(F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(_MARK + ","))).otherwise(part)))
    raw = F.transform(F.split(F.array_join(marked, '"'), _MARK + ",", -1), lambda f: F.replace(f, F.lit(_MARK + "x"), F.lit(_MARK)))
    return F.transform(raw, lambda f: F.when(f.rlike(r'^\s*".*"\s*$'),
                                             F.replace(F.regexp_extract(f, r'^\s*"(.*)"\s*$', 1),
                                                       F.lit('""'), F.lit('"'))).otherwise(f))


def file_headers(files: DataFrame) -> DataFrame:
    """One row per file: normalised header names, the key column and the missing names."""
    head = (files.where(F.col("line_no") == 1)
            .select("file_id", F.transform(split_csv_line(F.col("line")),
                                           lambda h: F.lower(strip_edges(h))).alias("names")))
    key = F.lit(None).cast("string")
    for alias in reversed(KEY_ALIASES):
        key = F.when(F.array_contains("names", alias), F.lit(alias)).otherwise(key)
    missing = F.array_sort(F.filter(F.array(*[F.lit(c) for c in REQUIRED_SCORES]),
                                    lambda c: ~F.array_contains(F.col("names"), c)))
    return head.select("file_id", "names", key.alias("key_column"),
                       F.when(key.isNull(), F.concat(F.array(F.lit("key")), missing))
                       .otherwise(missing).alias("missing"))


def file_lines(files: DataFrame) -> DataFrame:
    """Data lines (after the header) with their fields and whether they are empty."""
    body = files.where(F.col("line_no") > 1)
    return body.select("file_id", "file_name", "delivered_at", "line_no", "line",
                       (strip_edges(F.col("line")) == "").alias("is_empty"),
                       split_csv_line(F.col("line")).alias("fields"))


def validate_files(files: DataFrame) -> DataFrame:
    """Per file: accepted or rejected, the key column found and usable or skipped lines."""
    names = files.groupBy("file_id").agg(F.max("file_name").alias("file_name"))
    heads = file_headers(files)
    lines = file_lines(files).join(heads.select("file_id", "names"), "file_id", "left")
    counts = lines.where(~F.col("is_empty")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("names").isNull() | (F.size("fields") != F.size("names"))).alias("bad_lines"))
    no_header = F.array(*[F.lit(c) for c in ["key"] + sorted(REQUIRED_SCORES)])
    out = (names.join(heads, "file_id", "left").join(counts, "file_id", "left")
           .select("file_id", "file_name", "key_column",
                   F.coalesce("missing", no_header).alias("missing"),
                   (F.size(F.coalesce("missing", no_header)) == 0).alias("accepted"),
                   F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                   F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines")))
    return out


def _field(name: str) -> F.Column:
    idx = F.array_position("names", F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at("fields", idx))


def parsed_lines(files: DataFrame, texts: tuple[str, ...] = ()) -> DataFrame:
    """Every data line of every file with its status: 'ok', 'empty', 'ragged' or 'rejected_file'.

    Fields named in ``texts`` are handed through as they are, null where a file lacks them.
    """
    heads = file_headers(files)
    lines = file_lines(files).join(heads, "file_id", "left")
    status = (F.when(F.col("key_column").isNull() | (F.size(F.coalesce("missing", F.array(F.lit("key")))) > 0),
                     F.lit("rejected_file"))
              .when(F.col("is_empty"), F.lit("empty"))
              .when(F.size("fields") != F.size("names"), F.lit("ragged"))
              .otherwise(F.lit("ok")))
    key_idx = F.array_position("names", F.col("key_column")).cast("int")
    return lines.select(
        "file_id", "file_name", "delivered_at", "line_no", "line", status.alias("status"),
        normalize_ticker(F.when(key_idx > 0, F.try_element_at("fields", key_idx))).alias("ticker"),
        *[parse_number(_field(c)).alias(c) for c in REQUIRED_SCORES],
        parse_number(_field("controversy")).try_cast("int").alias("controversy"),
        *[_field(c).alias(c) for c in texts],
    )


def vendor_scores(files: DataFrame) -> DataFrame:
    """Accepted score lines: one row per usable data line of an accepted file."""
    return parsed_lines(files).where(F.col("status") == "ok").drop("status", "line")


def vendor_ratings(files: DataFrame, constituents: DataFrame) -> DataFrame:
    """Accepted score lines of universe tickers, with sector and company from the universe."""
    uni = universe(constituents).select("ticker", "sector", "company")
    return vendor_scores(files).join(uni, "ticker", "inner").select(*VENDOR_RATING_COLUMNS)


def latest_vendor_ratings(files: DataFrame, constituents: DataFrame) -> DataFrame:
    """One vendor row per ticker: latest delivered file, then larger file_id, then line_no."""
    uni = universe(constituents).select("ticker", "sector", "company")
    scores = vendor_scores(files).join(uni.select("ticker"), "ticker", "left_semi")
    order = ["delivered_at", "file_id", "line_no"]
    values = REQUIRED_SCORES + ["controversy"]
    best = F.max(F.struct(*[F.col(c) for c in order + values])).alias("w")
    out = scores.groupBy("ticker").agg(best)
    return out.select("ticker", *[F.col(f"w.{c}").alias(c) for c in order + values]).join(
        uni, "ticker", "inner")


def quarantine(files: DataFrame) -> DataFrame:
    """Lines that were not used, with the reason: rejected file, ragged line or empty line."""
    return parsed_lines(files).where(F.col("status") != "ok").select(
        "file_id", "file_name", "line_no", "line", F.col("status").alias("reason"))
