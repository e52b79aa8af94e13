"""The tree of conversations that begin alike: which turns they share, and what storing each shared beginning once saves.

A node stands for one sequence of first turns; its members are the conversations that begin with it. Every turn becomes
an id of 16 bytes, so a conversation is a short path of ids. Paths are sorted into range shards. A shard numbers its
turns and builds a ternary search tree of them, into which the middle path goes first, then the middles of both halves,
and so on, so that the turns that may follow a node form a balanced tree. One walk from the last node back to the first sums
members, leaves and savings. Only the nodes on a shard's first and last path can go on in other shards: they
are merged in the order of the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingrift.llm.blocks import slices
from ratingrift.session import ensure_checkpoint_dir

#: Bytes of a turn's id: a digest of role and text, and the text's length in its last four.
ID = 16
#: A shard is a run of paths of so many bytes, or one longer path.
SHARD_BYTES = 4 << 20
NO_MEMBER = np.iinfo(np.int64).max

#: ``shard`` and ``place`` name an open node (one that other shards may share); ``parent_place`` an open parent.
NODE = ("shard long, place int, parent_place int, turn binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends binary, ends_sha256 string")
COLUMNS = pa.schema([("shard", pa.int64()), ("place", pa.int32()), ("parent_place", pa.int32()), ("turn", pa.binary()),
                     *((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                                 "saved_tokens")), ("ends", pa.binary()), ("ends_sha256", pa.string())])
NO_ENDS = hashlib.sha256(b"").hexdigest()


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and path, the ids of its turns in order. Only the ids are shuffled, not the texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn_id = F.unhex(F.concat(F.substring(digest, 1, 2 * ID - 8), F.lpad(F.hex(F.length(text)), 8, "0")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct(F.col("turn"), role.alias("role"), turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.coalesce(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""), F.lit("")).alias("path"))
            .select("conv_id", F.unhex("path").alias("path")))


class SearchTree:
    """A ternary search tree: ``lower`` and ``higher`` lead to other turns after the same beginning, ``after`` to the turns that follow.

    Node 0 is the common root. A parent always has a smaller number than its children.
    """

    def __init__(self) -> None:
        self.code, self.parent, self.depth = [-1], [-1], [0]
        self.lower, self.higher, self.after = [-1], [-1], [-1]

    def _add(self, links: list[int], at: int, code: int, parent: int) -> int:
        node = links[at] = len(self.code)
        self.code.append(code)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.lower, self.higher, self.after):
            links.append(-1)
        return node

    def insert(self, path: list[int]) -> int:
        """The node of a path, with all nodes on the way there."""
        code, lower, higher, after, parent = self.code, self.lower, self.higher, self.after, 0
        for turn in path:
            links, origin = after, parent
            node = after[parent]
            while node >= 0 and code[node] != turn:
                links, origin = (lower if turn < code[node] else higher), node
                node = links[node]
            parent = node if node >= 0 else self._add(links, origin, turn, parent)
        return parent

    def find(self, path: list[int]) -> list[int]:
        """The nodes of an inserted path, the root first."""
        nodes = [self.insert(path)]
        while nodes[-1]:
            nodes.append(self.parent[nodes[-1]])
        return nodes[::-1]


def middles(n: int) -> Iterator[int]:
    """The numbers below n, the middle first, then the middles of both halves, and so on."""
    open_ = [(0, n)]
    while open_:
        low, high = open_.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            open_ += [(low, middle), (middle + 1, high)]


def grow(table: pa.Table, shard: int) -> pa.RecordBatch:
    """The nodes of a shard: rows of sorted conv_id and path. Open nodes come first, each after its parent."""
    data = table.column("path").to_pylist()
    conv_ids = table.column("conv_id").to_pylist()
    first = [0, *(i for i in range(1, len(data)) if data[i] != data[i - 1])]
    turns, codes = np.unique(np.frombuffer(b"".join(data[i] for i in first), f"S{ID}"), return_inverse=True)
    codes, cuts = codes.tolist(), np.cumsum([0, *(len(data[i]) // ID for i in first)]).tolist()
    path = lambda i: codes[cuts[i]: cuts[i + 1]]
    tree, end = SearchTree(), [0] * len(first)
    for i in middles(len(first)):
        end[i] = tree.insert(path(i))
    n = len(tree.code)
    members, least, ends = [0] * n, [int(NO_MEMBER)] * n, {}
    for node, a, b in zip(end, first, [*first[1:], len(data)]):
        members[node], least[node] = b - a, conv_ids[a]
        ends[node] = ",".join(map(str, conv_ids[a:b])).encode()
    # Open nodes: those on the first and the last path, in the order in which a walk through the tree meets them.
    places = {node: place for place, node in enumerate(dict.fromkeys(tree.find(path(0)) + tree.find(path(len(first) - 1))))}
    size = [0, *np.array([int.from_bytes(t.ljust(ID, b"\0")[-4:]) for t in turns.tolist()], np.int64)[tree.code[1:]].tolist()]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):
        if node in places:
            # What an open node and its open children add is known after the merge only.
            if node:
                members[tree.parent[node]] += members[node]
                least[tree.parent[node]] = min(least[tree.parent[node]], least[node])
            continue
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * size[node]
        parent = tree.parent[node]
        members[parent] += members[node]
        least[parent] = min(least[parent], least[node])
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
    order = [*places, *(node for node in range(n) if node not in places)]
    parents = [tree.parent[node] for node in order]
    pick = lambda values: [values[node] for node in order]
    closed = [None] * len(places)
    return pa.RecordBatch.from_pydict({
        "shard": [shard] * n, "place": [*range(len(places)), *[None] * (n - len(places))],
        "parent_place": [places.get(p) for p in parents],
        "turn": [b"" if node == 0 else turns[tree.code[node]].ljust(ID, b"\0") for node in places] + [None] * (n - len(places)),
        "conv_id": pick(least), "depth": pick(tree.depth),
        "parent_conv_id": closed + [None if p in places else least[p] for p in parents[len(places):]],
        "n_convs": pick(members), "n_children": pick(children), "n_leaves": pick(leaves), "saved_tokens": pick(saved),
        "ends": [ends.get(node, b"") for node in places] + [None] * (n - len(places)),
        "ends_sha256": closed + [hashlib.sha256(ends.get(node, b"")).hexdigest() for node in order[len(places):]]}, COLUMNS)


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The open nodes of all shards in order, each merged with its like in the next shards.

    Only the path that is still open is held. A merged node has the row of its first part; further parts come as rows that
    have only ``shard``, ``place`` and ``conv_id``, so that their children find the parent's conv_id.
    """
    open_: list[dict] = []
    out: list[dict] = []

    def close() -> None:
        node = open_.pop()
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["saved_tokens"] += (node["n_convs"] - 1) * int.from_bytes(node["turn"][-4:])
        node["ends_sha256"] = node.pop("hash").hexdigest()
        if open_:
            parent = open_[-1]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
        out.append(node)
        out.extend({"shard": shard, "place": place, "conv_id": node["conv_id"]} for shard, place in node.pop("parts"))

    for batch in batches:
        for row in batch.to_pylist():
            depth, ends = row["depth"], row.pop("ends")
            if len(open_) > depth and open_[depth]["turn"] == row["turn"]:
                node = open_[depth]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for column in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[column] += row[column]
                node["parts"].append((row["shard"], row["place"]))
                if ends:
                    node["hash"].update(b"," + ends if node["ended"] else ends)
            else:
                while len(open_) > depth:
                    close()
                node = row | {"hash": hashlib.sha256(ends), "parts": [], "ended": False}
                open_.append(node)
            node["ended"] |= bool(ends)
        if len(out) > 10_000:
            yield pa.RecordBatch.from_pylist(out, COLUMNS)
            out.clear()
    while open_:
        close()
    yield pa.RecordBatch.from_pylist(out, COLUMNS)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id is its smallest member and depth its number of turns; the root has depth 0 and no parent_conv_id. n_convs
    counts members and n_children the nodes one turn longer. Over the node and all below it, n_leaves counts nodes
    without children, and saved_tokens sums, for each node, the length of its last text in code points once for each member but one.
    ends_sha256 is a digest of the members that end there: their ids in ascending order, joined by commas.

    Turns go by their number, null first, then by role; equal ones in a fixed order. A null role or text counts as empty. Repeated rows
    are turns of their own. Rows without a conv_id belong to no conversation. ``conversations`` (conv_id) may name
    more conversations, which have no turns; these are members of the root. Without any there are no rows. Other columns are not read.
    The ids of conversations that are equal from start to end pass through one task, since their digest is made in order;
    they come in parts of a shard's size.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, table in enumerate(slices(batches, "path", shard_bytes)):
            yield grow(table, first + i)

    own = paths(turns, conversations).checkpoint()
    nodes = own.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(grown, NODE).checkpoint()
    merged = (nodes.where("place is not null").repartition(1).sortWithinPartitions("shard", "place")
              .mapInArrow(merge, NODE).checkpoint())
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    known = nodes.where("place is null and parent_place is null").select(names)
    parents = merged.select("shard", F.col("place").alias("parent_place"), F.col("conv_id").alias("parent"))
    below = (nodes.where("place is null and parent_place is not null").unionByName(merged.where("depth is not null"))
             .join(parents, ["shard", "parent_place"], "left").withColumn("parent_conv_id", F.col("parent")).select(names))
    return known.unionByName(below)
