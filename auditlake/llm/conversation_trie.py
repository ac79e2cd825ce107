"""Prefix tree of conversations: which openings they share, and what sharing saves.

Every turn (role and text) becomes an id of 16 bytes, and a conversation the
string of its turns' ids, so a prefix of turns is a prefix of bytes. The
strings are sorted over all tasks and cut into runs of bounded length; each
run is one adaptive radix tree. Only byte depths that are whole turns are
nodes. A node that goes on in the next run is returned once by each run, with
sums that add up; these few nodes are merged afterwards. So a first turn that
very many conversations share is still counted by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from auditlake.llm.radix_tree import Node, RadixTree, shared_length
from auditlake.sources.lake import checkpoint_root, scratch_root

# Bytes of a turn's id.
WIDTH = 16

# Conversations of one tree.
TREE_ROWS = 50_000

EMPTY = hashlib.sha256(b"").hexdigest()

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]

RUN_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, ends_sha256 string, node string, parent string, first_end long, ends string")


def turn_lists(conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` its ``turns`` in order: array of (turn, id, chars).

    A NULL turn comes first; turns of the same number are in the order of
    their ids, and repeated rows all stay. A NULL role or text is empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    one = F.struct("turn", turn_id.alias("id"), F.length(text).alias("chars"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))


def with_shared_openings(lists: DataFrame, group: int = 100, most: int = 6) -> DataFrame:
    """Put the first turns of each group's first conversation in front.

    Conversation c gets the first h turns of conversation c - c % ``group``
    (none if there is no such conversation), then its own from the h-th on;
    h is the checksum of its id modulo ``most``. This is how a corpus looks
    whose conversations branch off common openings.
    """
    opening = lists.where(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("__first"), F.slice("turns", 1, most - 1).alias("__opening"))
    h = (F.crc32(F.col("conv_id").cast("string")) % most).cast("int")
    own = F.slice("turns", h + 1, F.greatest(F.size("turns") - h, F.lit(0)))
    taken = F.coalesce(F.slice("__opening", F.lit(1), h), F.array().cast(lists.schema["turns"].dataType))
    return (lists.withColumn("__base", F.col("conv_id") - F.col("conv_id") % group)
            .join(opening, F.col("__base") == F.col("__first"), "left")
            .select("conv_id", F.concat(taken, own).alias("turns")))


def prefix_nodes(lists: DataFrame, tree_rows: int = TREE_ROWS) -> DataFrame:
    """Every distinct sequence of first turns of the given turn lists.

    Returns per node: ``conv_id``, the smallest of the conversations that
    start with it; ``depth`` in turns; ``parent_conv_id``, that of the node
    one turn shorter (NULL for the root); ``n_convs``; ``n_children``;
    ``n_leaves``, the nodes without children in its subtree; ``saved_tokens``,
    the characters that storing each node once saves there; ``ends_sha256``,
    the SHA-256 of the comma-joined ascending ids of conversations that end
    at it. Rows that repeat a conv_id all count. No rows give no nodes; a
    conversation without turns ends at the root.
    """
    spark = lists.sparkSession
    checkpoint_root(spark)
    strings = lists.select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["id"]), "")).alias("key"),
        F.transform("turns", lambda t: t["chars"]).alias("chars"))
    ordered = strings.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").checkpoint()
    ordered = ordered.withColumn("task", F.spark_partition_id())
    shared = shared_depths(ordered, tree_rows)

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task, number, rows in runs(batches, tree_rows):
            yield from RunNodes(rows, *shared[task, number]).frames()

    folder = scratch_root(spark)
    ordered.mapInPandas(trees, RUN_NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    _merged(nodes.where("node IS NOT NULL")).write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    columns = [*NODE_COLUMNS, "parent"]
    below = nodes.where("node IS NULL").select(*columns).unionByName(merged.select(*columns))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("__parent"))
    return (below.join(parents, "parent", "left")
            .withColumn("parent_conv_id", F.coalesce("__parent", "parent_conv_id")).select(*NODE_COLUMNS))


def runs(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[tuple[int, int, pd.DataFrame]]:
    """Cut the batches of one task into runs of ``rows`` rows: (task, number, run)."""
    held, size, number = [], 0, 0
    for batch in batches:
        while len(batch):
            part, batch = batch.iloc[:rows - size], batch.iloc[rows - size:]
            held.append(part)
            size += len(part)
            if size == rows:
                yield int(held[0]["task"].iloc[0]), number, pd.concat(held, ignore_index=True)
                held, size, number = [], 0, number + 1
    if held:
        yield int(held[0]["task"].iloc[0]), number, pd.concat(held, ignore_index=True)


def shared_depths(ordered: DataFrame, tree_rows: int) -> dict[tuple[int, int], tuple[int, int]]:
    """By task and number of a run, the turns that its first conversation
    shares with the one before it and its last with the one after it; -1 where
    there is none. Two numbers a run come to the driver; the window has one
    row for each run."""
    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task, number, rows in runs(batches, tree_rows):
            yield pd.DataFrame({"task": [task], "number": [number], "first": [rows["key"].iloc[0]], "last": [rows["key"].iloc[-1]]})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def turns(a: bytes | None, b: bytes | None) -> int:
            return -1 if a is None or b is None else shared_length(a, b) // WIDTH

        for rows in batches:
            yield rows[["task", "number"]].assign(before=list(map(turns, rows["earlier"], rows["first"])),
                                                  after=list(map(turns, rows["last"], rows["later"])))

    in_order = Window.orderBy("task", "number")
    found = (ordered.select("task", "key").mapInPandas(ends, "task int, number int, first binary, last binary")
             .withColumns({"earlier": F.lag("last").over(in_order), "later": F.lead("first").over(in_order)})
             .mapInPandas(compared, "task int, number int, before int, after int"))
    return {(r.task, r.number): (r.before, r.after) for r in found.collect()}


@dataclass
class Subtree:
    """What the nodes below a place of the tree add up to."""

    low: int
    high: int
    conv_id: int
    children: int = 0
    leaves: int = 0
    saved: int = 0
    # Rows of the nodes whose parent is not yet known.
    tops: list[int] = field(default_factory=list)


class RunNodes:
    """Nodes of one run of sorted conversations.

    ``before`` and ``after`` are the turns shared with the neighbouring runs.
    A node that a run before holds too adds neither a child nor its text
    again; whether a node is a leaf is decided by the last run that holds it.
    """

    def __init__(self, rows: pd.DataFrame, before: int, after: int) -> None:
        self.ids, self.keys, self.chars = rows["conv_id"].tolist(), rows["key"].tolist(), rows["chars"].tolist()
        self.before, self.after = before, after
        self.first_names, self.last_names = names(self.keys[0], before), names(self.keys[-1], after)
        self.rows: list[list] = []

    def frames(self, size: int = 50_000) -> Iterator[pd.DataFrame]:
        tree = RadixTree()
        for i, key in enumerate(self.keys):
            tree.insert(key, i)
        self._walk(tree.root)
        columns = [c.split()[0] for c in RUN_NODES.split(", ")]
        for i in range(0, len(self.rows), size):
            frame = pd.DataFrame(self.rows[i:i + size], columns=columns)
            yield frame.astype({"parent_conv_id": "Int64", "first_end": "Int64"})

    def _walk(self, root: Node) -> None:
        """Visit children before their parents, without recursion."""
        pending = [(root, -1, 0, None)]
        done: list[Subtree] = []
        while pending:
            node, above, depth, size = pending.pop()
            if size is None:
                depth += len(node.path)
                below = [child for _, child in node.children.items()]
                pending.append((node, above, depth, len(below)))
                pending.extend((child, depth, depth + 1, None) for child in reversed(below))
            else:
                parts = done[len(done) - size:]
                del done[len(done) - size:]
                done.append(self._emit(node, above, depth, parts))

    def _emit(self, node: Node, above: int, depth: int, parts: list[Subtree]) -> Subtree:
        """Add the nodes at whole turns among the bytes ``above`` + 1 to
        ``depth`` that lead to ``node``, the deepest first."""
        own = node.values
        total = Subtree(low=own[0] if own else parts[0].low, high=parts[-1].high if parts else own[-1] + 1,
                        conv_id=min([*(p.conv_id for p in parts), *([self.ids[own[0]]] if own else [])]),
                        children=sum(p.children for p in parts), leaves=sum(p.leaves for p in parts),
                        saved=sum(p.saved for p in parts), tops=[t for p in parts for t in p.tops])
        goes_on = bool(parts)
        for turn in range(depth // WIDTH, above // WIDTH, -1):
            ends = [str(self.ids[i]) for i in own] if turn * WIDTH == depth else []
            self._add(total, turn, ends, goes_on)
            goes_on = True
        return total

    def _add(self, below: Subtree, turn: int, ends: list[str], goes_on: bool) -> None:
        """Add one node and let it stand for what lies below it."""
        earlier = below.low == 0 and turn <= self.before
        later = below.high == len(self.ids) and turn <= self.after
        n = below.high - below.low
        if turn:
            below.saved += (n - (not earlier)) * int(self.chars[below.low][turn - 1])
        below.leaves += not goes_on and not later
        name = self.first_names[turn] if earlier else self.last_names[turn] if later else None
        digest = None if name else hashlib.sha256(",".join(ends).encode()).hexdigest() if ends else EMPTY
        parent = self._name(below, turn - 1)
        for row in below.tops:
            self.rows[row][2] = below.conv_id
        below.tops = [len(self.rows)]
        self.rows.append([below.conv_id, turn, None, n, below.children, below.leaves, below.saved, digest, name, parent,
                          int(ends[0]) if name and ends else None, ",".join(ends) if name and ends else None])
        below.children = int(not earlier)

    def _name(self, below: Subtree, turn: int) -> str | None:
        """Name of the ancestor after ``turn`` turns if other runs hold it
        too. It holds the run's first or last conversation exactly when its
        turns are also theirs."""
        if turn < 0:
            return None

        def also_in(other: bytes) -> bool:
            return other.startswith(self.keys[below.low][:turn * WIDTH])

        if turn <= self.before and also_in(self.keys[0]):
            return self.first_names[turn]
        return self.last_names[turn] if turn <= self.after and also_in(self.keys[-1]) else None


def names(key: bytes, turns: int) -> list[str]:
    """Digests of the first 0, 1, ... ``turns`` turns of a conversation."""
    running, out = hashlib.md5(), []
    for turn in range(turns + 1):
        out.append(running.hexdigest())
        running.update(key[turn * WIDTH:(turn + 1) * WIDTH])
    return out


def _merged(parts: DataFrame) -> DataFrame:
    """Nodes that several runs hold, each once. The ids of the conversations
    that end at one are hashed as they stream by in order, since their list
    may be as long as the table."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for rows in batches:
            for name, ends in zip(rows["node"], rows["ends"]):
                if name != node:
                    if node is not None:
                        yield pd.DataFrame({"node": [node], "digest": [running.hexdigest()]})
                    node, running = name, hashlib.sha256(ends.encode())
                else:
                    running.update(b"," + ends.encode())
        if node is not None:
            yield pd.DataFrame({"node": [node], "digest": [running.hexdigest()]})

    ends = (parts.where("ends IS NOT NULL").select("node", "first_end", "ends").repartition("node")
            .sortWithinPartitions("node", "first_end").select("node", "ends").mapInPandas(hashed, "node string, digest string"))
    sums = parts.groupBy("node", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
    return (sums.join(ends, "node", "left")
            .select("conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), *SUMS,
                    F.coalesce("digest", F.lit(EMPTY)).alias("ends_sha256"), "node", "parent"))
