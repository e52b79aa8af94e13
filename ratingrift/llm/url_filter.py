"""Allow and block rules for URLs, all matched at once.

Rules are globs, where ``*`` stands for any characters and ``?`` for one. They are laid side by side into one row of bits: a bit for
each character of each glob, set while the URL read so far matches the glob up to there (Shift-And). Reading a character
shifts all bits by one and masks them, for all URLs of a batch together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.llm.words import LOWER, as_bytes, ranges
from ratingrift.sources.tables import table_path

#: (verdict, host, path): holds for the host and all its subdomains, if the path begins so. The longest rule wins.
HOST_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

#: Globs over host and path of pages without prose, blocked where no host rule holds.
BLOCKED = ("ads.*", "*.ads.*", "*/ads/*", "*doubleclick.*", "track.*", "click.*", "pixel.*", "analytics.*", "telemetry.*", "*/login*", "*/signup*", "*/cart*", "*/checkout*", "*/wp-admin/*",
           "*casino*", "*porn*", "*.exe", "*.zip", "*.jpg", "*.png", "*.gif", "*.mp4", "*.css", "*.js")

#: Globs over hosts by what they offer, blocked likewise. They see a dot before and behind each word of the host, so
#: ``*.bets.*`` matches free-bets.com (as .free.bets.com.) but not alphabets.com. Words that harmless hosts have too, such as adult,
#: tracker or pharmacy, count only beside another word.
BLOCKED_HOSTS = {
    # .ad is also the domain of a country, hence the character behind it.
    "advertising and tracking": ("*.ad.?*", "*.ads.*", "*.adserv*", "*.adclick*", "*.adtrack*", "*.advert.*", "*.adverts.*", "*.advertising.*",
                                 "*.banner.ads.*", "*.popads.*", "*.popunder*", "*.click.track*", "*.clicktrack*", "*.pixel.track*", "*.user.tracking.*"),
    "gambling": ("*casino*", "*.online.gambling*", "*.bet.*", "*.bets.*", "*.betting*", "*freebet*", "*sportsbet*", "*sportsbook*",
                 "*bookmaker*", "*.poker*", "*.free.slots.*", "*.online.slots.*", "*.slots.win*", "*.slot.machine*", "*jackpot*", "*.online.roulette*",
                 "*blackjack*", "*.online.bingo*", "*.lotto.win*"),
    "spam": ("*.spam.farm*", "*.spammer*", "*spamfarm*", "*.link.farm*", "*linkfarm*", "*.buy.backlinks.*", "*.clickbait*", "*.free.money.*",
             "*.make.money.*", "*.get.rich.*", "*.payday.loan*", "*paydayloan*"),
    "pharmacy": ("*.cheap.pill*", "*.pills.online*", "*.buy.pill*", "*.diet.pills.*", "*cheappills*", "*.cheap.pharmacy*", "*.discount.pharmacy*",
                 "*.pharmacy.discount*", "*.no.prescription*", "*.cheap.meds.*", "*.buy.meds.*", "*viagra*", "*.cialis*", "*levitra*", "*tramadol*", "*xanax*"),
    "adult": ("*porn*", "*.adult.?.*", "*.adult.cam*", "*.adult.chat*", "*.adult.dating*", "*.adult.video*", "*.adults.only*", "*.xxx*", "*xxx.*",
              "*.sex.cam*", "*.sex.chat*", "*.sex.shop*", "*.sex.video*", "*.free.sex.*", "*.live.sex.*", "*.nudes.*", "*.nsfw.*", "*hentai*", "*.erotic*",
              "*.escorts.*", "*camgirl*", "*.milf*"),
}

#: Lower case, and a dot for what parts the words of a host.
HOST_WORDS = LOWER.copy()
HOST_WORDS[[ord("-"), ord("_")]] = ord(".")

#: Stands between host and path; no UTF-8 text has this byte.
BORDER = b"\xff"


class Globs:
    """The automaton of several globs."""

    def __init__(self, globs: list[bytes]):
        size = sum(len(g.replace(b"*", b"")) + 1 for g in globs)
        width = (size + 63) // 64
        moves, loops, starts = np.zeros((256, size), bool), np.zeros(size, bool), np.zeros(size, bool)
        self.ends, at = [], 0
        for glob in globs:
            starts[at] = True
            for c in glob:
                if c == ord("*"):
                    loops[at] = True
                    continue
                at += 1
                moves[slice(None) if c == ord("?") else c, at] = True
            self.ends.append(at)
            at += 1
        words = lambda bits: np.packbits(np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, 64 * width - size)]), axis=-1, bitorder="little").view("<u8")
        self.moves, self.loops, self.starts = words(moves), words(loops), words(starts)

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text in ``data`` and each glob, whether the glob matches the whole text."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = offsets[:-1][order], lengths[order]
        state = np.tile(self.starts, (len(order), 1))
        for t in range(int(lengths.max(initial=0))):
            n = np.searchsorted(-lengths, -t, "left")
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.moves[data[first[:n] + t]] | now & self.loops
        ends = np.array(self.ends)
        found = np.empty((len(order), len(ends)), bool)
        found[order] = state[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1)
        return found


def parts_of(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and where ``://`` is missing."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, url_col: str = "url", host_rules=HOST_RULES, blocked=BLOCKED,
          blocked_hosts=BLOCKED_HOSTS) -> DataFrame:
    """One row for each row of ``pages``: page (all its columns), host, path, rule and verdict.

    rule is the longest host rule that holds, as host and path, or null. verdict is that rule's; without one it is block if a
    glob of ``blocked`` matches host and path or one of ``blocked_hosts`` the host, else allow. For these globs A-Z count as
    lower case. Null and malformed URLs have an empty host and path.
    """
    rules = sorted(host_rules, key=lambda r: -len(r[1] + r[2]))
    globs = [start + host.encode() + BORDER + path.encode() + b"*" for _, host, path in rules for start in (b"", b"*.")]
    # A glob of the second list sees host and path as one text.
    automaton, plain = Globs(globs), Globs([g.encode().lower() for g in blocked])
    offers = Globs([g.encode().lower() for group in blocked_hosts.values() for g in group])
    names = np.array([host + path for _, host, path in rules] + [None], object)
    verdicts = np.array([verdict for verdict, *_ in rules] + [None], object)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host, host_at = as_bytes(batch.column("host"))
            path, path_at = as_bytes(batch.column("path"), "")
            size = np.stack([np.diff(host_at), np.diff(path_at)], 1)
            whole = np.concatenate([host, path])
            whole = whole[ranges(np.stack([host_at[:-1], path_at[:-1] + len(host)], 1).ravel(), size.ravel())]
            offsets = np.append(0, np.cumsum(size.sum(1)))
            border = offsets[:-1] + size[:, 0] - 1
            whole[border] = BORDER[0]
            hit = automaton.match(whole, offsets).reshape(len(border), len(rules), 2).any(2)
            first = np.where(hit.any(1), hit.argmax(1), len(rules)) if rules else np.zeros(len(border), int)
            joined = plain.match(LOWER[np.delete(whole, border)], offsets - np.arange(len(offsets))).any(1)
            named, named_at = as_bytes(pc.binary_join_element_wise("", batch.column("host"), "."), ".")
            joined |= offers.match(HOST_WORDS[named], named_at).any(1)
            verdict = np.where(first < len(rules), verdicts[first], np.where(joined, "block", "allow"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[first], pa.string()), pa.array(verdict, pa.string())],
                                             [*batch.schema.names, "rule", "verdict"])

    host, path = parts_of(F.col(url_col))
    rows = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    schema = rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")).schema
    return rows.mapInArrow(judged, schema)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    return judge(pages).select("page.page_id", "host", "path", "rule", "verdict")
