"""The prefix trie of a table of conversations.

Conversations that begin with the same turns share the nodes of those turns. Sorted
by their turns, the conversations below a node are neighbours, so range partitions
("shards") of the sorted table hold whole subtrees, except along the paths of the
splitters between them:

1. Each conversation becomes a path, one digest per turn. Splitters are chosen from a
   bounded sample of paths so that shards hold about the same number of turns.
2. The trie of the splitter paths, the skeleton, is sent to all tasks. Every other node
   lies in one shard, which finishes it alone.
3. Shards report partial counts for skeleton nodes. These are summed up per node,
   and then from the leaves of the skeleton to its root.

Equal conversations are told apart by their id, so a splitter can lie between two copies:
any number of copies is dealt to as many shards as it needs.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.tables import stored, text_or_empty

TURNS_PER_SHARD = 1 << 19
SAMPLES_PER_SHARD = 16

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")
# A finished node names its parent if that is in the skeleton; a partial one is named itself and brings its ids.
PART = f"{NODE}, skeleton int, shard int, partial boolean, ends string"

Path = tuple[bytes, ...]


def turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array with a ``digest`` and the ``size`` in code points of each turn, in order.

    A null role or text is empty. Turns are ordered by ``turn``, null first; equal numbers by role, then in a fixed order.
    Rows without ``conv_id`` belong to no conversation. A turn takes about 30 bytes, whatever its length.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), digest.alias("digest"), F.length(text).alias("size")).alias("t"))
    ordered = F.array_sort(F.collect_list("t"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns"))


def with_shared_openings(own: DataFrame, leader: Column, length: Column, longest: int) -> DataFrame:
    """Conversations whose first ``length`` turns are those of the conversation named ``leader``.

    Both are expressions over the ``turns`` table ``own``; ``length`` is at most ``longest``. A leader with fewer turns
    gives all it has, an unknown one none. A conversation's own turns follow after its first ``length``.
    """
    openings = own.select(F.col("conv_id").alias("leader"), F.slice("turns", 1, longest).alias("opening"))
    return (own.withColumn("leader", leader).withColumn("length", length.cast("int")).join(openings, "leader", "left")
            .select("conv_id", F.concat(F.coalesce(F.expr("slice(opening, 1, length)"), F.array().cast(own.schema["turns"].dataType)),
                                        F.expr("slice(turns, length + 1, size(turns))")).alias("turns")))


@dataclass
class Skeleton:
    """The trie of the splitter paths. Nodes are numbered in depth-first order, the root is 0."""

    splitters: list[tuple[Path, int]]
    children: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    parent: list[int] = field(default_factory=lambda: [-1])

    def __post_init__(self):
        # Splitters are sorted, which is what makes the numbers depth-first.
        for path, _ in self.splitters:
            node = 0
            for digest in path:
                if digest not in self.children[node]:
                    self.children[node][digest] = len(self.parent)
                    self.children.append({})
                    self.parent.append(node)
                node = self.children[node][digest]


def choose_splitters(paths: DataFrame, turns_per_shard: int) -> list[tuple[Path, int]]:
    """Paths and ids between shards; a conversation belongs to the shard after the last splitter that is not above it.

    About ``SAMPLES_PER_SHARD`` conversations per shard come to the driver. A splitter is
    cut to the turns that tell it from the sampled path before it.
    """
    n, total = paths.agg(F.count("*"), F.sum(F.size("turns") + 1)).first()
    shards = max(-(-(total or 0) // turns_per_shard), min(paths.sparkSession.sparkContext.defaultParallelism, (total or 0) >> 10))
    if shards < 2:
        return []
    share = min(1.0, SAMPLES_PER_SHARD * shards / n)
    chosen = F.shiftrightunsigned(F.xxhash64("conv_id"), 32) < int(share * (1 << 32))
    rows = sorted((tuple(map(bytes, r.path)), r.conv_id) for r in paths.where(chosen).select("conv_id", F.col("turns.digest").alias("path")).collect())
    splitters, weight, each = [], 0, sum(len(p) + 1 for p, _ in rows) / shards
    for (before, _), (path, conv_id) in zip(rows, rows[1:]):
        weight += len(before) + 1
        if weight >= each:
            shared = next((i for i, (x, y) in enumerate(zip(before, path)) if x != y), min(len(before), len(path)))
            splitters.append((path, conv_id) if path == before else (path[:shared + 1], -(1 << 63)))
            weight -= each
    return sorted(set(splitters))


def _ends(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def shard_nodes(rows: list[tuple[Path, int, list[int]]], skeleton: Skeleton, shard: int) -> dict[str, list]:
    """Nodes of one shard, whose ``rows`` (path, id, sizes of the turns) are sorted.

    One pass over the paths keeps the nodes of the current path open. A node closes when a path leaves it; its children
    have waited for it, as only now its smallest conversation is known.
    """
    out: dict[str, list] = {name.split()[0]: [] for name in PART.split(", ")}

    def emit(*values):
        for column, value in zip(out.values(), values):
            column.append(value)

    class Node:
        __slots__ = ("depth", "size", "place", "first", "n", "children", "leaves", "saved", "ends", "waiting")

        def __init__(self, depth: int, size: int, place: int | None):
            self.depth, self.size, self.place = depth, size, place  # place: its number in the skeleton, if it is there
            self.first, self.n, self.children, self.leaves, self.saved, self.ends, self.waiting = 1 << 63, 0, 0, 0, 0, [], []

    def close(node: Node, parent: Node | None):
        for child in node.waiting:
            emit(child[0], child[1], node.first if node.place is None else None, *child[2:], node.place, shard, False, None)
        if node.place is not None:
            # The last turn's size stands in for the parent: what it saves depends on all shards.
            emit(node.first, node.depth, node.size, node.n, node.children, node.leaves, node.saved, None, node.place, shard, True, _ends(node.ends) or None)
        else:
            leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.size
            parent.waiting.append((node.first, node.depth, node.n, node.children, leaves, saved, hashlib.sha256(_ends(node.ends).encode()).hexdigest()))
            parent.children += 1
            parent.leaves += leaves
            parent.saved += saved
        if parent is not None:
            parent.first = min(parent.first, node.first)
            parent.n += node.n

    open_: list[Node] = [Node(0, 0, 0)]
    last: Path = ()
    for path, conv_id, sizes in rows:
        shared = next((i for i, (x, y) in enumerate(zip(last, path)) if x != y), min(len(last), len(path)))
        while len(open_) > shared + 1:
            close(open_.pop(), open_[-1])
        for depth in range(shared, len(path)):
            place = open_[-1].place
            open_.append(Node(depth + 1, sizes[depth], None if place is None else skeleton.children[place].get(path[depth])))
        end = open_[-1]
        end.first = min(end.first, conv_id)
        end.n += 1
        end.ends.append(conv_id)
        last = path
    while open_:
        close(open_.pop(), open_[-1] if open_ else None)
    return out


def _hashed_ends(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each skeleton node, joined in order of the shards, which is that of the ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done = lambda: pa.RecordBatch.from_pydict({"skeleton": pa.array([node], pa.int32()), "ends_sha256": [state.hexdigest()]})
        for batch in batches:
            for place, ids in zip(batch.column("skeleton").to_pylist(), batch.column("ends")):
                if place != node:
                    if node is not None:
                        yield done()
                    node, state = place, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.as_py().encode())
        if node is not None:
            yield done()

    ends = parts.where("partial and ends is not null").select("skeleton", "shard", "ends")
    return ends.repartition("skeleton").sortWithinPartitions("skeleton", "shard").mapInArrow(digest, "skeleton int, ends_sha256 string")


def _reduced(parts: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Skeleton nodes from the partial counts of all shards; there are at most as many as turns in the splitter paths."""
    sums = (parts.where("partial").groupBy("skeleton")
            .agg(F.min("conv_id").alias("first"), F.first("depth").alias("depth"), F.first("parent_conv_id").alias("size"), F.sum("n_convs").alias("n"),
                 F.sum("n_children").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
            .join(_hashed_ends(parts), "skeleton", "left"))
    nodes = {r.skeleton: r.asDict() for r in sums.collect()}
    # Children have higher numbers than their parent.
    for place in sorted(nodes, reverse=True):
        node, above = nodes[place], nodes.get(skeleton.parent[place])
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["n"] - 1) * node["size"]
        if above is not None:
            above["children"] += 1
            above["leaves"] += node["leaves"]
            above["saved"] += node["saved"]
    empty = hashlib.sha256().hexdigest()
    rows = [(n["first"], n["depth"], nodes[skeleton.parent[place]]["first"] if place else None, n["n"], n["children"], n["leaves"], n["saved"],
             n["ends_sha256"] or empty, place) for place, n in nodes.items()]
    return parts.sparkSession.createDataFrame(rows, f"{NODE}, place int")


def prefix_trie(paths: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """The nodes of the prefix trie of ``paths`` (``conv_id, turns``, as :func:`turns` gives them).

    A node stands for the conversations that begin with its turns; the root has none. Returns per node ``conv_id``, the
    smallest of them, ``depth``, ``parent_conv_id``, the same of its parent (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` below it or itself, ``saved_tokens``, the code points that a prefix cache saves in its subtree, and
    ``ends_sha256``, a digest of the ids of the conversations that end here. No conversations give no nodes.

    A shard of about ``turns_per_shard`` turns is held by one task, and so is the path of one conversation.
    """
    paths = stored(paths, "conversation-paths")
    skeleton = Skeleton(choose_splitters(paths, turns_per_shard))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = [tuple(p) for p in batch.column("path").to_pylist()]
            shard = [bisect_right(skeleton.splitters, key) for key in zip(path, batch.column("conv_id").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *batch.columns], ["shard", *batch.schema.names])

    def grow(key, table):
        rows = sorted(zip(map(tuple, table.column("path").to_pylist()), table.column("conv_id").to_pylist(), table.column("sizes").to_pylist()))
        return pa.Table.from_pydict(shard_nodes(rows, skeleton, key[0].as_py()), schema=_PART)

    dealt = paths.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes")).mapInArrow(
        deal, "shard int, conv_id bigint, path array<binary>, sizes array<int>")
    parts = stored(dealt.groupBy("shard").applyInArrow(grow, PART), "trie-parts")
    top = stored(_reduced(parts, skeleton), "trie-skeleton")
    names = NODE.replace(" bigint", "").replace(" string", "").split(", ")
    above = F.broadcast(top.select(F.col("place").alias("skeleton"), F.col("conv_id").alias("above")))
    finished = parts.where("not partial").join(above, "skeleton", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(*names).unionByName(top.select(*names))


_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
_PART = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in PART.split(", "))])
