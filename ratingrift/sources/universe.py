"""The index universe: constituents, the first-n request list and parsed listing pages."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingrift.functions import normalize_ticker, strip_edges


def universe(constituents: DataFrame) -> DataFrame:
    """One row per normalised ticker: the row with the smallest list_pos, then security_id.

    A grouped ``min`` of a struct keeps this a partial (map-side) aggregate, so a
    ticker that repeats many times never gathers its rows in one task.
    """
    best = F.min(F.struct("list_pos", "security_id", "company", "sector", "sub_industry")).alias("b")
    return (constituents
            .select(normalize_ticker("ticker").alias("ticker"), "list_pos", "security_id",
                    "company", "sector", "sub_industry")
            .where(F.col("ticker").isNotNull())
            .groupBy("ticker").agg(best)
            .select("ticker", "b.company", "b.sector", "b.sub_industry", "b.list_pos",
                    "b.security_id"))


def first_n_universe(constituents: DataFrame, n: int = 100) -> DataFrame:
    """The first n distinct tickers in listing order (list_pos, then security_id).

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject): every task keeps
    n rows, so only n rows per partition cross the network.
    """
    top = universe(constituents).orderBy("list_pos", "security_id").limit(n)
    w = Window.orderBy("list_pos", "security_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "ticker", "company",
                      "sector", "sub_industry", "list_pos")


def sector_counts(constituents: DataFrame) -> DataFrame:
    """Firms per non-null sector of the deduplicated universe, largest first."""
    return (universe(constituents).where(F.col("sector").isNotNull())
            .groupBy("sector").agg(F.count(F.lit(1)).alias("firms"))
            .orderBy(F.desc("firms"), "sector"))


_ENTITY = r"(?s)^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);(.*)$"


def decode_entities(c) -> F.Column:
    """Character references to characters, each once: named ones of HTML 4, decimal and hexadecimal. Others stay."""
    names = F.create_map(*(F.lit(x) for name, code in [*name2codepoint.items(), ("apos", 39)] for x in (name, chr(code))))

    def decoded(part: F.Column) -> F.Column:
        name, rest = F.regexp_extract(part, _ENTITY, 1), F.regexp_extract(part, _ENTITY, 2)
        code = (F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 8), 16, 10))
                .when(name.startswith("#"), F.substring(name, 2, 8))).try_cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        char = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(F.try_element_at(names, name))
        return F.when((name != "") & char.isNotNull(), F.concat(char, rest)).otherwise(F.concat(F.lit("&"), part))

    parts = F.split(c, "&", -1)
    return F.when(F.contains(c, F.lit("&")), F.concat(parts[0], F.array_join(
        F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), decoded), ""))).otherwise(c)


def html_cell_text(c) -> F.Column:
    """Cell markup to text: <br> as a space, other tags removed, character references decoded, trimmed."""
    text = F.regexp_replace(c, r"(?i)<br\s*/?>", " ")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    return strip_edges(F.replace(decode_entities(text), F.lit("\u00a0"), F.lit(" ")))


_TABLE = r"(?is)<table\b[^>]*>(.*?)</table>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_HEAD_CELL = r"(?is)<th\b[^>]*>(.*?)</th>"
_BODY_CELL = r"(?is)<td\b[^>]*>(.*?)</td>"

# Listing headers and the universe columns they become.
LISTING_COLUMNS = {"Symbol": "ticker", "Security": "company", "GICS Sector": "sector",
                   "GICS Sub-Industry": "sub_industry"}


def universe_from_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Constituent rows from the first <table> of every stored listing page.

    Parsing is per page with native regular expressions: the table, then its rows,
    then cells; header names map cells to columns. Pages without a table give no rows.
    """
    tbl = pages.select("page_id", "url",
                       F.regexp_extract(F.col(html_col), _TABLE, 1).alias("tbl"),
                       F.col(html_col).rlike(r"(?is)<table\b").alias("has_table"))
    tbl = tbl.where("has_table")
    rows = tbl.select("page_id", "url", F.regexp_extract_all("tbl", F.lit(_ROW), 1).alias("rows"))
    header = F.filter("rows", lambda r: r.rlike(r"(?is)<th\b"))
    body = F.filter("rows", lambda r: r.rlike(r"(?is)<td\b"))
    heads = F.transform(F.regexp_extract_all(F.get(header, F.lit(0)), F.lit(_HEAD_CELL), 1),
                        lambda h: html_cell_text(h))
    per_page = rows.select("page_id", "url", heads.alias("heads"), body.alias("body"))
    exploded = per_page.select("page_id", "url", "heads",
                               F.posexplode("body").alias("pos", "row"))
    cells = F.transform(F.regexp_extract_all("row", F.lit(_BODY_CELL), 1),
                        lambda c: html_cell_text(c))
    with_cells = exploded.select("page_id", "url", "pos", "heads", cells.alias("cells"))

    def cell(header: str) -> F.Column:
        idx = F.array_position("heads", F.lit(header)).cast("int")
        return F.when(idx > 0, F.try_element_at("cells", idx))

    snapshot = F.regexp_extract("url", r"[?&]snapshot=([^&#]*)", 1)
    out = with_cells.select(
        "page_id",
        F.when(snapshot != "", snapshot).alias("snapshot"),
        (F.col("pos") + 1).cast("int").alias("row_pos"),
        F.translate(cell("Symbol"), ".", "-").alias("ticker"),
        cell("Security").alias("company"),
        cell("GICS Sector").alias("sector"),
        cell("GICS Sub-Industry").alias("sub_industry"),
    )
    return out


def universe_history(pages: DataFrame) -> DataFrame:
    """Who was in the index when: ticker, valid_from, valid_to, change, company, sector and sub_industry.

    A row covers successive snapshots that list a ticker with the same texts, from valid_from until before valid_to (null: to the end).
    change tells how it began: 'initial' with the first snapshot, 'changed' after other texts, else 'added'. Of several rows for a ticker in
    a snapshot, that of the page fetched last counts, then of the larger page_id, then the upper one.
    """
    texts = ["company", "sector", "sub_industry"]
    listed = universe_from_pages(pages).withColumn("ticker", normalize_ticker("ticker")).where(F.col("snapshot").isNotNull() & (F.col("ticker") != ""))
    fetched = pages.select("page_id", "fetched_at").distinct()
    rows = listed.join(fetched, "page_id").groupBy("snapshot", "ticker").agg(
        F.max(F.struct("fetched_at", "page_id", (-F.col("row_pos")).alias("up"), *texts)).alias("w")).select("snapshot", "ticker", *(f"w.{c}" for c in texts))
    # One row for each snapshot, however many firms it lists.
    dates = Window.orderBy("snapshot")
    timeline = rows.select("snapshot").distinct().select("snapshot", F.row_number().over(dates).alias("pos"), F.lead("snapshot").over(dates).alias("next"))
    own = Window.partitionBy("ticker").orderBy("pos")
    follows = F.coalesce(F.lag("pos").over(own) == F.col("pos") - 1, F.lit(False))
    same = F.lit(True)
    for c in texts:
        same = same & F.lag(c).over(own).eqNullSafe(F.col(c))
    marked = rows.join(timeline, "snapshot").select("*", follows.alias("follows"), (~(follows & same)).cast("int").alias("begins"))
    spells = marked.withColumn("spell", F.sum("begins").over(own)).groupBy("ticker", "spell", *texts).agg(
        F.min(F.struct("pos", "snapshot", "follows")).alias("a"), F.max(F.struct("pos", "next")).alias("b"))
    change = F.when(F.col("a.pos") == 1, "initial").when(F.col("a.follows"), "changed").otherwise("added")
    return spells.select("ticker", F.col("a.snapshot").alias("valid_from"), F.col("b.next").alias("valid_to"), change.alias("change"), *texts)


# The deduplicated universe in SQL: the row with the smallest list_pos, then security_id,
# per normalised ticker.
_UNIVERSE_CTE = """
WITH norm AS (
  SELECT replace(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '.', '-') AS ticker,
         company, sector, sub_industry, list_pos, security_id
  FROM constituents
), universe AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY list_pos, security_id) AS rn
    FROM norm WHERE ticker IS NOT NULL) WHERE rn = 1
)
"""

SECTOR_COUNTS_SQL = _UNIVERSE_CTE + """
SELECT sector, count(*) AS firms FROM universe WHERE sector IS NOT NULL
GROUP BY sector ORDER BY firms DESC, sector
"""

FIRST_N_UNIVERSE_SQL = _UNIVERSE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY list_pos, security_id) AS INTEGER) AS position,
       ticker, company, sector, sub_industry, list_pos
FROM universe ORDER BY list_pos, security_id LIMIT 100
"""

MISSING_RATINGS_SQL = _UNIVERSE_CTE + """
SELECT u.ticker, u.company, u.sector, u.list_pos FROM universe u
WHERE NOT EXISTS (
  SELECT 1 FROM rating_payloads r
  WHERE replace(upper(regexp_replace(r.ticker, '^\\s+|\\s+$', '', 'g')), '.', '-') = u.ticker)
"""
