"""Trie of the beginnings that conversations share.

Each distinct sequence of the first turns of a conversation is a node.  Training on the
trie instead of on every conversation encodes a shared beginning once; each node tells
how much that saves.

Paths (the digests of a conversation's turns, one after another) are sorted into ranges
of equal size.  Copies of one path are told apart by their ids, so that a path that many
conversations share is cut into several ranges too.  A node that lies in more than one
range is a prefix of two neighbouring range borders.  These nodes, the skeleton, are
broadcast.  Each range walks through its sorted paths and finishes all other nodes by
itself; for skeleton nodes it sends what it has seen of them, and these partial results
are added up.

The skeleton holds at most one path for each border, cut where the two ranges part.  A
range holds its finished nodes until their parent is finished, so its memory is bounded
by its size.  One conversation's digests (a few bytes for each turn) must fit one row.

Turns come in order of their number, nulls first; turns with the same number in order of
role and text (of texts with the same first ``TIE_LETTERS`` letters, in order of their
digests).  Null roles and texts count as empty, repeated rows as turns of their own, and
rows without a conversation id belong to none and are left out.  Conversations without
turns end at the root.  An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.corpus import text_or_empty
from starforge.session import materialize

#: Letters of a text that decide the order of turns with the same number.
TIE_LETTERS = 32
#: Bytes of one turn in a path: a digest of its role and text, then the text's length.
STEP = 20
LENGTH_AT = 16
#: The node that stands for no turns.
ROOT = hashlib.md5(b"").digest()
NO_ENDS = hashlib.sha256(b"").hexdigest()
#: Ids of the conversations that end at a skeleton node, sent in one row.
IDS_PER_ROW = 50_000
ROWS_PER_BATCH = 20_000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: What ranges send: whole nodes; ``node`` is set for parts of skeleton nodes, ``parent`` where that is one; ``ids`` are those that end at ``node``.
SENT = f"{NODE}, node binary, parent binary, ids string"
NAMES = [c.split()[0] for c in SENT.split(", ")]


def turn_steps(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, steps``: each conversation's turns in order, as hexadecimal digests of role and text."""
    role, text = text_or_empty(role_col), text_or_empty(text_col)
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    step = F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("long")), 8, "0"))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), role.alias("role"), F.substring(text, 1, TIE_LETTERS).alias("text"), step.alias("step")).alias("at"),
    )
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("at"))["step"].alias("steps"))


def path_of(steps: Column) -> Column:
    return F.unhex(F.array_join(steps, ""))


def child_of(node: bytes, step: bytes) -> bytes:
    """Name of the node that ``step`` leads to."""
    return hashlib.md5(node + step).digest()


def skeleton_of(ranged: DataFrame) -> dict[bytes, tuple[bytes | None, int, int]]:
    """Nodes that lie in more than one range: name to parent, depth and bytes of the last text."""
    borders = ranged.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))

    def shared(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in groups:
            found = []
            for a, b in zip(g["last"], g["next"]):
                if b is not None:
                    steps = 0
                    while (end := (steps + 1) * STEP) <= min(len(a), len(b)) and a[end - STEP : end] == b[end - STEP : end]:
                        steps += 1
                    found.append(bytes(b[: steps * STEP]))
            yield pd.DataFrame({"path": pd.Series(found, dtype=object)})

    following = borders.select((F.col("range") - 1).alias("range"), F.col("first").alias("next"))
    cut = borders.join(following, "range").select("last", "next").mapInPandas(shared, "path binary").distinct()
    nodes: dict[bytes, tuple[bytes | None, int, int]] = {ROOT: (None, 0, 0)}
    for (path,) in cut.toLocalIterator():  # one for each border at most
        node = ROOT
        for at in range(0, len(path), STEP):
            step = bytes(path[at : at + STEP])
            name = child_of(node, step)
            nodes.setdefault(name, (node, at // STEP + 1, int.from_bytes(step[LENGTH_AT:], "big")))
            node = name
    return nodes


class Node:
    """A node whose conversations are still being read."""

    __slots__ = ("name", "length", "n", "least", "children", "leaves", "saved", "ends", "ids", "waiting")

    def __init__(self, name: bytes | None, length: int):
        self.name, self.length = name, length  # only skeleton nodes have a name
        self.n, self.least, self.children, self.leaves, self.saved = 0, None, 0, 0, 0
        self.ends, self.ids, self.waiting = None, [], []


class Walk:
    """Finishes the nodes of one range of sorted paths; ``rows`` are those to send."""

    def __init__(self, skeleton: dict):
        self.skeleton, self.rows, self.path = skeleton, [], b""
        self.open = [Node(ROOT, 0)]

    def send_ids(self, node: Node) -> None:
        if node.ids:
            self.rows.append((node.ids[0], *[None] * 7, node.name, None, ",".join(map(str, node.ids))))
            node.ids = []

    def close(self) -> None:
        """Finish the deepest open node."""
        node, depth = self.open.pop(), len(self.open)
        if node.name is not None:
            self.send_ids(node)
            self.rows.append((node.least, depth, None, node.n, node.children, node.leaves, node.saved, None, node.name, None, None))
        else:
            saved, leaves = node.saved + (node.n - 1) * node.length, node.leaves or 1
            row = [node.least, depth, None, node.n, node.children, leaves, saved, node.ends.hexdigest() if node.ends else None, None, None, None]
            for child in node.waiting:
                child[2] = node.least
            self.rows += node.waiting
        if self.open:
            parent = self.open[-1]
            parent.n += node.n
            parent.least = node.least if parent.least is None else min(parent.least, node.least)
            if node.name is None:
                parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved
                if parent.name is None:
                    parent.waiting.append(row)
                else:
                    row[9] = parent.name
                    self.rows.append(row)

    def add(self, path: bytes, conv_id: int) -> None:
        """The next conversation in order of path and id."""
        if path != self.path:
            same = 0
            while (end := same + STEP) <= min(len(path), len(self.path)) and path[same:end] == self.path[same:end]:
                same = end
            while len(self.open) > same // STEP + 1:
                self.close()
            for at in range(same, len(path), STEP):
                step, above = path[at : at + STEP], self.open[-1].name
                name = child_of(above, step) if above else None
                self.open.append(Node(name if name in self.skeleton else None, int.from_bytes(step[LENGTH_AT:], "big")))
            self.path = path
        node = self.open[-1]
        node.n += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        if node.name is not None:
            node.ids.append(conv_id)
            if len(node.ids) == IDS_PER_ROW:
                self.send_ids(node)
        elif node.ends is None:
            node.ends = hashlib.sha256(str(conv_id).encode())
        else:
            node.ends.update(f",{conv_id}".encode())


def finish_skeleton(partial: DataFrame, ends: dict[bytes, str], skeleton: dict) -> dict[bytes, list]:
    """Whole values of the skeleton nodes, in the order of ``NODE``, from the sums of what the ranges sent."""
    sums = partial.groupBy("node").agg(F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    done = {bytes(name): [least, skeleton[bytes(name)][1], None, *rest, ends.get(bytes(name), NO_ENDS)] for name, least, *rest in sums.collect()}
    for name in sorted(done, key=lambda n: -skeleton[n][1]):  # children before parents
        node, (parent, _, length) = done[name], skeleton[name]
        node[5] = node[5] or 1
        node[6] += (node[3] - 1) * length
        if parent:
            above = done[parent]
            above[4], above[5], above[6] = above[4] + 1, above[5] + node[5], above[6] + node[6]
            node[2] = parent
    for node in done.values():
        node[2] = done[node[2]][0] if node[2] else None
    return done


def digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids; rows are sorted by node, then by their first id."""
    node, digest = None, None
    for batch in batches:
        for name, ids in zip(batch["node"], batch["ids"]):
            if name != node:
                if digest:
                    yield pd.DataFrame({"node": [node], "sha": [digest.hexdigest()]})
                node, digest = name, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
    if digest:
        yield pd.DataFrame({"node": [node], "sha": [digest.hexdigest()]})


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversations`` (``conv_id``, ``steps`` as in :func:`turn_steps`).

    ``conv_id`` is the smallest member, ``depth`` the number of turns, ``parent_conv_id`` the
    parent's smallest member, ``n_convs`` the members, ``n_children`` the children, ``n_leaves``
    the nodes without children in the subtree, ``saved_tokens`` the text bytes that the subtree's
    members repeat, ``ends_sha256`` the digest of the members that end here.
    """
    spark = conversations.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = materialize(conversations.select("conv_id", path_of(F.col("steps")).alias("path")))
    sorted_paths = paths.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    tagged = materialize(sorted_paths.withColumn("part", F.spark_partition_id()))
    filled = sorted(r.part for r in tagged.select("part").distinct().collect())  # a number for each range
    place = F.array_position(F.lit(filled), F.col("part")).cast("long") if filled else F.lit(0).cast("long")
    skeleton = skeleton_of(tagged.select(place.alias("range"), "path"))
    shared = spark.sparkContext.broadcast(skeleton)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = None
        for batch in batches:
            for path, conv_id in zip(batch["path"], batch["conv_id"].tolist()):
                trie = trie or Walk(shared.value)
                trie.add(bytes(path), conv_id)
                if len(trie.rows) >= ROWS_PER_BATCH:
                    yield pd.DataFrame(trie.rows, columns=NAMES, dtype=object)
                    trie.rows = []
        if trie:
            while trie.open:
                trie.close()
            yield pd.DataFrame(trie.rows, columns=NAMES, dtype=object)

    sent = materialize(tagged.select("path", "conv_id").mapInPandas(walk, SENT))
    ids = sent.where("ids is not null").select("node", "conv_id", "ids")
    by_node = ids.repartition("node").sortWithinPartitions("node", "conv_id")
    ends = {bytes(r.node): r.sha for r in by_node.select("node", "ids").mapInPandas(digest_ids, "node binary, sha string").collect()}
    done = finish_skeleton(sent.where("node is not null and ids is null"), ends, skeleton)
    finished = spark.createDataFrame([tuple(n) for n in done.values()], NODE)
    parents = spark.createDataFrame([(bytearray(name), n[0]) for name, n in done.items()], "parent binary, least long")
    own = sent.where("node is null").join(F.broadcast(parents), "parent", "left")
    whole = own.withColumns({"parent_conv_id": F.coalesce("parent_conv_id", "least"), "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_ENDS))})
    return whole.select(*finished.columns).unionByName(finished)
