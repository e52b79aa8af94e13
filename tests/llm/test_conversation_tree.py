import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from ratingrift.llm.conversation_tree import SearchTree, middles, prefix_tree

TURNS = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
                      T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    out = set()
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = lambda of: [x for x in below if len(x) == len(of) + 1 and x[:-1] == of]
        text = ",".join(map(str, sorted(ends[node])))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children(node)),
                 sum(not children(x) for x in below), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                 hashlib.sha256(text.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_bytes", [16, 200, 1 << 20])
def test_equals_all_beginnings_one_by_one(spark, shard_bytes):
    rng = random.Random(shard_bytes)
    # Made-up chat turns: few different ones, so that many conversations begin alike.
    rows, conversations = [], {}
    for conv_id in rng.sample(range(1000), 150):
        turns = [(rng.choice(["user", "bot"]), "é🙂x" * rng.choice([0, 1, 1, 1, 2])) for _ in range(rng.choice([1, 2, 3, 5, 9]))]
        turns = [("system", "hi")] * (conv_id % 3 > 0) + turns if conv_id % 5 else [("user", "same"), ("bot", "all the way")]
        conversations[conv_id] = turns
        rows += [(conv_id, 3 * i, *turn) for i, turn in enumerate(turns)]
    conversations |= {2000: [], 2001: []}
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(7)
    ids = spark.createDataFrame([(2000,), (2001,), (rows[0][0],)], "conv_id long")
    found = [tuple(row) for row in prefix_tree(turns, ids, shard_bytes).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(conversations)


def test_null_and_repeated_rows(spark):
    # Made-up chat turns with gaps.
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, None, "", ""), (2, 5, "user", "a"), (2, 5, "user", "a"), (None, 0, "user", "a")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], T.StructType([*TURNS, T.StructField("path", T.StringType())]))
    found = {tuple(row) for row in prefix_tree(turns).collect()}
    assert found == expected({1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a"), ("user", "a")]})


def test_only_conversations_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_tree(none).count() == 0
    found = prefix_tree(none, spark.createDataFrame([(7,), (12,)], "conv_id long")).collect()
    assert {tuple(row) for row in found} == expected({7: [], 12: []})


def test_turns_after_a_node_form_a_balanced_tree():
    tree = SearchTree()
    for i in middles(1000):
        tree.insert([i])
    level, most = {tree.after[0]: 1}, 0
    while level:
        node, steps = level.popitem()
        most = max(most, steps)
        level |= {n: steps + 1 for n in (tree.lower[node], tree.higher[node]) if n >= 0}
    assert most == 10
