"""Near-duplicate documents by an exact n-gram Jaccard join.

Two documents link when the sets of their word n-grams overlap by at least
``percent`` % (intersection over union). A pair that similar must share one of
its rarest n-grams, so only those are joined:

1. Each text becomes a set of hashed n-grams. Equal sets are one node.
2. Document frequencies are counted over all nodes. N-grams that only one node
   has cannot be shared; most documents consist of little else and leave here.
3. What is left is ordered rare-first. Nodes meet on the n-grams of their
   prefix, are tested by length, position and a bound on how much the rest differs, and each
   surviving pair is verified once on the whole sets.
4. Large groups of near copies would meet in all pairs. They are first compared
   with one hub per n-gram; afterwards only pairs whose components still differ
   are compared, which finds every further link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.components import linked_groups
from panelforge.llm.tables import stored
from panelforge.llm.words import WordHasher, mix, run_hashes

GRAMS_PER_BLOCK = 1 << 21
# A set that is spread over more parts names itself more often, so parts are as large as a task can hold.
GRAMS_PER_PART = 3 << 20
SLICES = 8
FREQUENT_SHARE = 16  # an n-gram with over 2**-16 of all occurrences is frequent: at most 65,536 are
SIGNATURE_BITS = 512
_GRAM_BITS = np.uint64((1 << 48) - 1)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    hasher = WordHasher()
    for batch in batches:
        sets = []
        for text in batch.column("text").cast(pa.large_binary()):
            words = (text.as_py() or b"").lower().split()
            sets.append(np.unique(run_hashes(hasher.hashes(words), min(width, len(words)) or 1)))
        yield batch, sets


def _set_key(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def _blocks(batches, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sets in blocks of about GRAMS_PER_BLOCK n-grams: keys, sizes and 48-bit n-grams; a set once per block."""
    found: dict[int, np.ndarray] = {}
    total = 0
    for _, sets in _sets(batches, width):
        for grams in sets:
            if len(grams) and (key := _set_key(grams)) not in found:
                found[key] = grams & _GRAM_BITS
                total += len(grams)
            if total >= GRAMS_PER_BLOCK:
                yield _block(found)
                found, total = {}, 0
    if found:
        yield _block(found)


def _block(found: dict[int, np.ndarray]):
    sizes = np.fromiter(map(len, found.values()), dtype=np.int64, count=len(found))
    return np.fromiter(found, dtype=np.int64, count=len(found)), sizes, np.concatenate(list(found.values()))


def _pack(grams: np.ndarray) -> bytes:
    """48-bit n-grams in six bytes each."""
    return np.ascontiguousarray(grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpack(pieces: pa.ChunkedArray) -> np.ndarray:
    """The n-grams of all pieces, one after the other."""
    buffers = [np.frombuffer(piece.as_buffer(), dtype=np.uint8).reshape(-1, 6) for piece in pieces]
    out, done = np.zeros((sum(map(len, buffers)), 8), dtype=np.uint8), 0
    for piece in buffers:
        out[done:done + len(piece), :6] = piece
        done += len(piece)
    return out.reshape(-1).view("<u8")


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, dtype=np.int64)
    return starts, np.diff(np.r_[starts, len(values)])


PIECE = "keys array<bigint>, sizes array<int>, counts array<int>, grams binary, seen array<int>"


def _pieces(part: np.ndarray, number: np.ndarray, grams: np.ndarray, keys: np.ndarray, sizes: np.ndarray,
            seen: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per part, holding n-grams grouped by set.

    ``part``, ``grams`` and ``seen`` have an entry per n-gram, and so has ``number``, the place of its set in ``keys`` and ``sizes``.
    """
    order = np.lexsort((number, part))
    part, number, grams = part[order], number[order], grams[order]
    seen = seen[order] if seen is not None else None
    rows: dict[str, list] = {"part": [], "keys": [], "sizes": [], "counts": [], "grams": [], "seen": []}
    for start, length in zip(*_runs(part)):
        own = slice(start, start + length)
        firsts, counts = _runs(number[own])
        sets = number[own][firsts]
        rows["part"].append(part[start])
        rows["keys"].append(keys[sets])
        rows["sizes"].append(sizes[sets].astype(np.int32))
        rows["counts"].append(counts.astype(np.int32))
        rows["grams"].append(_pack(grams[own]))
        rows["seen"].append(seen[own].astype(np.int32) if seen is not None else np.empty(0, dtype=np.int32))
    return pa.RecordBatch.from_pydict({
        "part": pa.array(rows["part"], pa.int64()), "keys": pa.array(rows["keys"], pa.list_(pa.int64())),
        "sizes": pa.array(rows["sizes"], pa.list_(pa.int32())), "counts": pa.array(rows["counts"], pa.list_(pa.int32())),
        "grams": pa.array(rows["grams"], pa.binary()), "seen": pa.array(rows["seen"], pa.list_(pa.int32()))})


def _gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]:
    """All pieces together: set keys and sizes; per n-gram the number of its set, itself and, if known, its frequency."""
    flat = {c: table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("keys", "sizes", "counts", "seen")}
    keys, first, place = np.unique(flat["keys"], return_index=True, return_inverse=True)
    number = np.repeat(place.astype(np.int32), flat["counts"])
    return keys, flat["sizes"][first], number, _unpack(table.column("grams")), flat["seen"] if len(flat["seen"]) else None


def _shared(number: np.ndarray, grams: np.ndarray, seen: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams that more than one set has, each n-gram of a set once: set numbers, n-grams, frequencies."""
    order = np.lexsort((number, grams))
    number, grams = number[order], grams[order]
    once = np.r_[True, (grams[1:] != grams[:-1]) | (number[1:] != number[:-1])] if len(grams) else np.empty(0, dtype=bool)
    number, grams = number[once], grams[once]
    if seen is None:
        _, counts = _runs(grams)
        seen = np.repeat(counts, counts).astype(np.int32)
    else:
        seen = seen[order][once]
    kept = seen > 1
    return number[kept], grams[kept], seen[kept]


def gram_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_key`` per document, and frequent n-grams of blocks of them."""

    def read(batches):
        counted: list[np.ndarray] = []

        def frequent(last: bool):
            if not counted or not last and sum(map(len, counted)) < GRAMS_PER_BLOCK:
                return None
            grams, counts = np.unique(np.concatenate(counted) & _GRAM_BITS, return_counts=True)
            often = counts > max(1, counts.sum() >> FREQUENT_SHARE)
            counted.clear()
            return list(zip(grams[often].tolist(), counts[often].tolist()))

        def rows(ids, text_keys, sizes, set_keys, often):
            return pa.RecordBatch.from_arrays(
                [ids, text_keys, pa.array(sizes, pa.int64()), pa.array(set_keys, pa.int64()),
                 pa.array(often, pa.list_(pa.struct([("gram", pa.int64()), ("n", pa.int64())])))],
                ["doc_id", "text_key", "n_shingles", "set_key", "often"])

        for batch, sets in _sets(batches, width):
            counted.extend(sets)
            yield rows(batch.column("doc_id"), batch.column("text_key"), [len(s) for s in sets],
                       [_set_key(s) if len(s) else None for s in sets], [frequent(False), *[None] * len(sets)][:len(sets)])
        if often := frequent(True):
            yield rows(pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), [None], [None], [often])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    return source.mapInArrow(read, "doc_id bigint, text_key bigint, n_shingles bigint, set_key bigint, "
                                   "often array<struct<gram:bigint,n:bigint>>")


def shared_grams(docs: DataFrame, read: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets that can have a partner, with the n-grams they share with any other set, rarest first.

    Returns ``set_key, n`` (set size), ``own`` (n-grams nobody else has),
    ``grams``, ``prefix``, the number of them of which a partner has one, and
    ``signature``, a bit per slot of n-grams telling whether their number is odd.
    """
    total = read.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    parts = max(8, int(total // GRAMS_PER_PART))
    often = (read.select(F.explode("often").alias("o")).groupBy("o.gram").agg(F.sum("o.n").alias("n"))
             .where(F.col("n") > max(1, total >> FREQUENT_SHARE)).orderBy("gram").collect())
    frequent = np.array([r.gram for r in often], dtype=np.uint64)
    frequency = np.array([r.n for r in often], dtype=np.int64).clip(2, (1 << 31) - 1)

    def deal(batches):
        for keys, sizes, grams in _blocks(batches, width):
            number = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
            part = (grams % np.uint64(parts)).astype(np.int32)
            seen = np.zeros(len(grams), dtype=np.int32)
            if len(frequent):
                at = np.searchsorted(frequent, grams).clip(max=len(frequent) - 1)
                known = frequent[at] == grams
                seen[known] = frequency[at[known]]
                # Counted already: these need not meet, so they are spread by set, below zero.
                part[known] = -1 - keys[number[known]] % parts
            for some, often in ((seen == 0, False), (seen > 0, True)):
                if some.any():
                    yield _pieces(part[some], number[some], grams[some], keys, sizes, seen[some] if often else None)

    def count(key, table):
        keys, sizes, number, grams, seen = _gathered(table)
        # Sorted slice by slice, so that the part itself is what takes most memory.
        slice_of = (grams >> np.uint64(40)).astype(np.uint8) % SLICES
        kept = []
        for i in range(SLICES):
            at = np.flatnonzero(slice_of == i)
            kept.append(_shared(number[at], grams[at], None if seen is None else seen[at]))
        number, grams, seen = map(np.concatenate, zip(*kept))
        return pa.Table.from_batches([_pieces(keys[number] % parts, number, grams, keys, sizes, seen)])

    def order(table):
        keys, sizes, number, grams, seen = _gathered(table)
        if seen is None:
            seen = np.empty(0, dtype=np.int32)
        at = np.lexsort((grams, seen, number))
        number, grams = number[at], grams[at].astype(np.int64)
        rows = []
        for start, length in zip(*_runs(number)):
            own_set = number[start]
            n, own = int(sizes[own_set]), int(sizes[own_set] - length)
            prefix = n - -(-percent * n // 100) + 1 - own
            if prefix > 0:
                shared = grams[start:start + length]
                odd = np.bincount(shared % SIGNATURE_BITS, minlength=SIGNATURE_BITS) & 1
                rows.append((keys[own_set], n, own, shared, min(prefix, int(length)), np.packbits(odd.astype(bool)).view(np.int64)))
        columns = list(zip(*rows)) or [[]] * 6
        types = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64())]
        return pa.Table.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                    ["set_key", "n", "own", "grams", "prefix", "signature"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(deal, f"part bigint, {PIECE}")
            .groupBy("part").applyInArrow(count, f"part bigint, {PIECE}")
            .groupBy("part").applyInArrow(order, "set_key bigint, n int, own int, grams array<bigint>, "
                                                   "prefix int, signature array<bigint>"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among ``a, b`` pairs, each pair's whole sets compared once."""
    side = lambda c: sets.select(F.col("set_key").alias(c), F.col("n").alias(f"n_{c}"), F.col("grams").alias(f"grams_{c}"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def _possible(percent: int):
    """Length, positional and suffix filters on two postings ``x`` and ``y`` of one n-gram."""
    length = (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
    enough = lambda most: (100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n"))
    # Common n-grams before this one lie in both prefixes, after it in both rests.
    position = F.least("x.at", "y.at") + F.least(F.col("x.shared") - F.col("x.at"), F.col("y.shared") - F.col("y.at"))
    # Each n-gram that only one side has flips one bit, so differing bits never outnumber them.
    differing = sum(F.bit_count(F.col("x.signature")[i].bitwiseXOR(F.col("y.signature")[i])) for i in range(SIGNATURE_BITS // 64))
    suffix = F.expr("x.shared + y.shared") - differing
    return length & enough(position) & ((100 + percent) * suffix >= 2 * percent * (F.col("x.n") + F.col("y.n")))


def links(sets: DataFrame, percent: int) -> DataFrame:
    """Components of the similarity graph: ``node, component`` for sets with a link."""
    postings = sets.select(
        F.col("set_key").alias("node"), F.col("own").alias("rank"), "n", F.size("grams").alias("shared"), "signature",
        F.posexplode(F.slice("grams", 1, F.col("prefix"))).alias("at", "block"))
    return linked_groups(postings, _possible(percent), lambda pairs: _verified(pairs, sets, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets overlap by ``percent`` % or more.

    Words are maximal runs without ASCII white space, A-Z lower-cased. A text
    shorter than ``width`` words is one n-gram as a whole. Returns one row per
    input row: ``doc_id``, ``text_key`` (hash of the text, to tell repeated ids
    apart), ``n_shingles`` and ``component_id``, the smallest doc_id reachable
    over links. Null, empty and blank texts have no n-grams and link with
    nothing. Equal texts share a component whatever their number. Rows with a
    null doc_id are returned and never name a component unless they are alone
    in it. Other columns of ``docs`` are ignored.
    """
    read = stored(gram_sets(docs, width), "gram-sets")
    sets = stored(shared_grams(docs, read, width, percent), "shared-grams")
    groups = links(sets, percent)
    rows = (read.where("n_shingles is not null").select("doc_id", "text_key", "n_shingles", "set_key")
            .join(groups, F.col("set_key") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "set_key")))
    rows = stored(rows, "labelled-documents")
    first = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(first, "component", "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document per group of near copies: the one with the smallest doc_id.

    Rows without a doc_id go if a document with one is in their group. Rows that
    repeat both id and text are not told apart and stay together.
    """
    groups = near_duplicates(docs, width, percent)
    extra = groups.where("component_id is not null and not doc_id <=> component_id").select(
        F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key")).distinct()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("copy_id")) & (F.xxhash64("text") == F.col("copy_key"))
    return docs.join(extra, same, "left_anti")
