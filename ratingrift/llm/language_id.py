"""Language of texts, word by word.

Each language's model is the frequency of letter triples in its labelled texts. The script of a word narrows the
languages that it can be in. A Viterbi pass then finds the best sequence of languages for the words of a text,
where each change of language costs ``SWITCH``, so spans in another language stand out and single borrowed words
do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.llm.blocks import slices
from ratingrift.llm.words import PUNCTUATION, Words, coded
from ratingrift.sources.tables import table_path

FOLDS = 3
HELD_OUT = 1
UNKNOWN = "und"
SWITCH = 8.0
SLICE_BYTES = 4 << 20

#: A word is letters and other non-ASCII characters.
NO_LETTER = PUNCTUATION.copy()
NO_LETTER[0x30:0x3A] = True

#: Features: letter triples by hash, then scripts.
TRIPLES = 1 << 16

#: First bytes, in UTF-8, of the characters of each script. All others, and ASCII, count as Latin.
SCRIPTS = {"Greek": range(0xCD, 0xD0), "Cyrillic": range(0xD0, 0xD5), "Hebrew": range(0xD6, 0xD8), "Arabic": range(0xD8, 0xDC),
           "Indic and Thai": range(0xE0, 0xE1), "Kana": range(0xE3, 0xE4), "Han": range(0xE4, 0xEA), "Hangul": range(0xEA, 0xEE)}
SCRIPT = np.zeros(256, np.int64)
for number, first_bytes in enumerate(SCRIPTS.values(), 1):
    SCRIPT[list(first_bytes)] = number

#: A language can have a word in a script if so large a share of its labelled words are.
SHARE = 1e-3


def features(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For some words: the hashed triples, each word's first one (and the end), and its script."""
    data, starts = words.take(at)
    data = data.astype(np.uint32)
    before, after = np.append(np.uint32(0x20), data)[: len(data)], np.append(data, np.uint32(0x20))[1:]
    triples = ((before * 0x9E3779B1 ^ data * 0x85EBCA6B ^ after * 0xC2B2AE35) * np.uint32(0x27D4EB2F)) >> 16
    script = np.maximum.reduceat(SCRIPT[data], starts[:-1]) if len(at) else starts[:0]
    return triples, starts, script


@dataclass
class Model:
    """Languages, each one's log probability of every triple, and which scripts it is written in."""
    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words, at: np.ndarray) -> np.ndarray:
        triples, starts, script = features(words, at)
        scores = np.stack([np.add.reduceat(own[triples], starts[:-1]) for own in self.triples], 1)
        allowed = self.scripts[:, script].T
        return np.where(allowed | ~allowed.any(1, keepdims=True), scores, -1e6).astype(np.float32)


def best_path(scores: np.ndarray, bounds: np.ndarray, switch: float) -> np.ndarray:
    """The Viterbi path over each text's words; all texts advance together, one word at a time."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    first, counts = bounds[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(1, counts.max(initial=0) + 1), "right")
    stay = np.empty(scores.shape, bool)
    leader = np.empty(len(scores), np.int16)
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t, n in enumerate(active.tolist()):
        at, now = first[:n] + t, total[:n]
        best = now.argmax(1)
        jump = now[np.arange(n), best][:, None] - switch
        leader[at], stay[at] = best, now >= jump
        np.maximum(now, jump, out=now)
        now += scores[at]
    path = np.empty(len(scores), np.int16)
    state = total.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at, now = first[:n] + t, state[:n]
        path[at] = now
        state[:n] = np.where(stay[at, now], now, leader[at])
    return path


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """The model of the languages in ``lang_col``. Null languages and null texts teach nothing.

    Counts are summed over all rows. The result has one number for each language and feature, so its size depends on
    the number of languages alone.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for table in slices(batches, "text", SLICE_BYTES):
            words = Words(table.column("text"), lower=True, gaps=NO_LETTER)
            codes, first = coded(words.keys)
            triples, starts, script = features(words, first)
            known = table.column("lang").combine_chunks().dictionary_encode()
            of = np.repeat(known.indices.to_numpy(), words.counts)
            for i, lang in enumerate(known.dictionary.to_pylist()):
                n = np.bincount(codes[of == i], minlength=len(first))
                own = sums.setdefault(lang, np.zeros(TRIPLES + len(SCRIPTS) + 1))
                own[:TRIPLES] += np.bincount(triples, np.repeat(n, np.diff(starts)), TRIPLES)
                own[TRIPLES:] += np.bincount(script, n, len(SCRIPTS) + 1)
        for lang, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(at), pa.string()), "feature": pa.array(at, pa.int32()),
                                              "n": pa.array(own[at], pa.int64())})

    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    total = (rows.where("lang is not null and text is not null").mapInArrow(counted, "lang string, feature int, n long")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(total["lang"].unique())
    counts = np.zeros((len(languages), TRIPLES + len(SCRIPTS) + 1))
    counts[np.searchsorted(languages, total["lang"]) if languages else [], total["feature"]] = total["n"]
    triples, scripts = counts[:, :TRIPLES] + 0.5, counts[:, TRIPLES:]
    return Model(languages, np.log(triples / triples.sum(1, keepdims=True)),
                 scripts >= np.maximum(SHARE * scripts.sum(1, keepdims=True), 1))


def languages_of(texts: pa.ChunkedArray, model: Model, switch: float) -> list[dict]:
    words = Words(texts, lower=True, gaps=NO_LETTER)
    codes, first = coded(words.keys)
    bounds = words.bounds
    path = best_path(model.word_scores(words, first)[codes], bounds, switch) if model.languages and len(codes) else np.zeros(len(codes), np.int16)
    letter = np.append(0, np.cumsum(np.diff(words.starts) - 1))
    out = []
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        own = path[a:b]
        if not model.languages or a == b or not any(map(str.isalpha, texts[i].as_py())):
            out.append({"lang": UNKNOWN, "score": 0.0, "spans": []})
            continue
        share = np.bincount(own, np.diff(letter[a: b + 1]), len(model.languages))
        cuts = np.flatnonzero(np.diff(own, prepend=-1, append=-1))
        best = int(share.argmax())
        out.append({"lang": model.languages[best], "score": float(share[best] / share.sum()),
                    "spans": [{"lang": model.languages[own[x]], "first": x, "n": y - x}
                              for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist())]})
    return out


FOUND = "struct<lang string, score double, spans array<struct<lang string, first long, n long>>>"


def identify(docs: DataFrame, model: Model, keep: list[str] | None = None, text_col: str = "text",
             switch: float = SWITCH) -> DataFrame:
    """One row for each row of ``docs``: document (its columns ``keep``, or all) and language.

    language has lang, the language of most letters; score, their share; spans, the runs of words (first word, number) in one
    language. A text without a letter, a null text, and any text if the model knows no language, has lang ``und``, score 0
    and no spans.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*(keep or ["*"])).alias("document"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("document", F.lit(None).cast(FOUND).alias("language")).schema

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
            [("lang", pa.string()), ("first", pa.int64()), ("n", pa.int64())])))])
        for table in slices(batches, "text", SLICE_BYTES):
            found = languages_of(table.column("text"), known.value, switch)
            yield from pa.table({"document": table.column("document"), "language": pa.array(found, kind)}).combine_chunks().to_batches()

    return rows.mapInArrow(identified, schema)


def held_out():
    """Whether a document is kept from training: crc32 of its id as text leaves 1 when divided by 3 (a null id counts as "")."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS == HELD_OUT


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose text is in some language that the labels of the others teach."""
    model = train(docs.where(~held_out()))
    return identify(docs, model).where(F.col("language.lang") != UNKNOWN).select("document.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language, learned from the labels of two thirds of the documents."""
    docs = spark.read.parquet(table_path(root, "documents"))
    found = identify(docs.select("doc_id", "text"), train(docs.where(~held_out())), keep=["doc_id"])
    return found.select("document.doc_id", "language").select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
        F.size("language.spans").cast("long").alias("n_spans"))
