"""Small made-up corpora with copies, shared passages and odd rows."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("n_chars", T.LongType())])


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Texts with copies, near copies and a passage that a third of them share; then null, empty and blank ones."""
    rng = random.Random(seed)
    vocabulary = [rng.choice(["la", "der", "thé", "on", "ß"]) + rng.choice(["r", "ing", "Ö", "X", ""]) + str(i % 7) * (i % 3)
                  for i in range(80)]
    shared = " ".join(rng.choices(vocabulary, k=20))
    out: list[str | None] = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.choice([0, 1, 5, 12, 13, 14, 60, 200]))
        if i % 3 == 0:
            words.insert(len(words) // 2, shared)
        if i % 7 == 0 and out:
            words = (out[rng.randrange(len(out))] or "").split(" ") + words[:3]
        gap = rng.choice([" ", "  ", "\n", "\t", " \x0b"])
        out.append(gap.join(words) + rng.choice(["", " ", "\n"]))
    return [*out, None, "", " \n\t ", "a " * 40, "   x\x1fy", shared, shared]


def frame(spark, rows: list[str | None], ids: list[int | None] | None = None, partitions: int = 5):
    ids = ids or [(7 * i) % len(rows) for i in range(len(rows))] if len(rows) % 7 else ids or list(range(len(rows)))
    data = [(i, t, "en", "src0", None if t is None else len(t)) for i, t in zip(ids, rows)]
    return spark.createDataFrame(data, DOCUMENTS).repartition(partitions)
