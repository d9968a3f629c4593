"""Benchmark decontamination: find and remove test passages in training text.

Every run of ``width`` consecutive words of a benchmark item is hashed. The
hashes go to all tasks as one sorted array; each text is scanned once with a
rolling window, and a hit counts only after its words have been compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.tables import stored
from panelforge.llm.words import WordHasher, run_hashes

ITEM_WORDS_PER_SCAN = 1 << 20

# Words are runs of ASCII letters and digits and of any character beyond ASCII.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

FOUND = "struct<n_words:bigint,hits:array<struct<first:int,last:int>>,items:array<bigint>>"
_FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    ("items", pa.list_(pa.int64()))])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


@dataclass
class Windows:
    """Windows of some benchmark items, by width: sorted hashes, and where each comes from."""

    items: list[tuple[int | None, list[bytes]]]
    width: int
    hashes: dict[int, np.ndarray] = field(default_factory=dict)
    places: dict[int, dict[int, list[tuple[int, int]]]] = field(default_factory=dict)

    def __post_init__(self):
        hasher = WordHasher()
        for i, (_, words) in enumerate(self.items):
            if words:
                size = min(self.width, len(words))
                by_hash = self.places.setdefault(size, {})
                for at, h in enumerate(run_hashes(hasher.hashes(words), size).tolist()):
                    by_hash.setdefault(h, []).append((i, at))
        self.hashes = {size: np.array(sorted(by_hash), dtype=np.uint64) for size, by_hash in self.places.items()}

    def find(self, words: list[bytes], hashed: np.ndarray) -> tuple[list[tuple[int, int]], set]:
        """Verified hits as (first, last) word and the ids of their items."""
        hits, items = [], set()
        for size, known in self.hashes.items():
            runs = run_hashes(hashed, size)
            at = np.searchsorted(known, runs)
            at[at == len(known)] = 0
            for start in np.flatnonzero(known[at] == runs).tolist():
                own = words[start:start + size]
                same = [i for i, p in self.places[size][int(runs[start])] if self.items[i][1][p:p + size] == own]
                if same:
                    hits.append((start, start + size - 1))
                    items.update(self.items[i][0] for i in same)
        return hits, items


def _merged(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Hits joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(hits):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scan(spark, windows: Windows):
    shared = spark.sparkContext.broadcast(windows)

    @F.arrow_udf(FOUND)
    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher, windows = WordHasher(), shared.value
        for texts, earlier in columns:
            out = []
            for text, before in zip(texts.cast(pa.large_binary()), earlier):
                words = words_of(text.as_py() or b"")
                hits, items = windows.find(words, hasher.hashes(words))
                if before := before.as_py():
                    hits += [(h["first"], h["last"]) for h in before["hits"]]
                    items |= set(before["items"])
                out.append({"n_words": len(words), "hits": [{"first": a, "last": b} for a, b in _merged(hits)],
                            "items": sorted(items - {None})})
            yield pa.array(out, _FOUND)

    return scan


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, found: str = "found") -> DataFrame:
    """Add the struct column ``found`` to ``docs``: where benchmark windows occur in ``text``.

    Fields: ``n_words``; ``hits``, ranges of word positions inside a window,
    merged and in order; ``items``, the item_ids they come from. An item with
    fewer than ``width`` words is one window; one without words never occurs.
    Null texts have no words. An item with a null item_id marks words but is not
    listed. Repeated items and documents are treated row by row. A column of
    ``docs`` that is already named ``found`` is replaced.

    Each scan holds at most about ``ITEM_WORDS_PER_SCAN`` words of the benchmark
    in memory; a larger benchmark takes several scans, each adding to the last.
    """
    spark = docs.sparkSession
    rows = docs.withColumn(found, F.lit(None).cast(FOUND))
    block: list = []
    size, scans = 0, 0

    def scanned(rows, block, scans):
        rows = stored(rows, "benchmark-scan") if scans else rows
        return rows.withColumn(found, _scan(spark, Windows(block, width))(F.col("text").cast("string"), F.col(found)))

    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    for item in items.toLocalIterator():
        words = words_of(item.text.encode())
        if block and size + len(words) > ITEM_WORDS_PER_SCAN:
            rows, block, size, scans = scanned(rows, block, scans), [], 0, scans + 1
        block.append((item.item_id, words))
        size += len(words)
    return scanned(rows, block, scans)


def hit_words(found: str | Column = "found") -> Column:
    """Number of words inside a benchmark window."""
    hits = (F.col(found) if isinstance(found, str) else found)["hits"]
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, hits: pa.Array) -> pa.Array:
    out = []
    for text, ranges in zip(texts.cast(pa.large_binary()), hits):
        text, keep, done = text.as_py(), [], 0
        if text is None:
            out.append(None)
            continue
        places = [m.span() for m in WORD.finditer(text)]
        for r in ranges.as_py():
            keep.append(text[done:places[r["first"]][0]])
            done = places[r["last"]][1]
        out.append(b"".join([*keep, text[done:]]).decode())
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, width: int = 10, cut: bool = False) -> DataFrame:
    """``docs`` without benchmark passages.

    By default a document with any hit is dropped; with ``cut`` it stays and
    loses the passages only. All other rows, null texts included, are unchanged.
    """
    found = "benchmark_found"
    rows = with_benchmark_hits(docs, benchmark, width, found)
    hit = F.size(F.col(found)["hits"]) > 0
    if cut:
        return rows.withColumn("text", F.when(hit, _without("text", F.col(found)["hits"])).otherwise(F.col("text"))).drop(found)
    return rows.where(~hit).drop(found)
