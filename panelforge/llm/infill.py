"""Fill-in-the-middle training text: cut a document in three and move the middle to the end.

Cuts are placed in units of characters, words or lines. Each batch of texts gets one
wavelet matrix over the classes of its UTF-8 bytes. Its ranks tell how many units start
before any byte, so a text's number of units is a difference of two counts, and
bisection on the counts finds the byte at which a given unit starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of bytes: a byte that continues a character, one that starts a character and
# nothing else, a word, a line, or a word and a line.
INNER, CHARACTER, WORD, LINE, WORD_AND_LINE = range(5)
STARTS = {"character": [CHARACTER, WORD, LINE, WORD_AND_LINE], "word": [WORD, WORD_AND_LINE], "line": [LINE, WORD_AND_LINE]}
CLASS_BITS = 3

# Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22


class WaveletMatrix:
    """Rank queries on a sequence of small numbers: how often a value occurs before a position.

    Level by level, from the highest bit, the sequence is split into values without and with
    that bit, both in their former order. Each level keeps its bits and a running count per 64 of them.
    """

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            one = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.append(one, np.zeros(64 - len(one) % 64, dtype=bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((bit, packed, before, len(one) - int(np.count_nonzero(one))))
            values = np.concatenate([values[~one], values[one]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each of the positions ``ends``."""
        start = np.zeros(1, dtype=np.int64)
        for bit, packed, before, zeros in self.levels:
            def ones(at):
                word, rest = at >> 6, (at & 63).astype(np.uint64)
                return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1))).astype(np.int64)
            if value >> bit & 1:
                start, ends = zeros + ones(start), zeros + ones(ends)
            else:
                start, ends = start - ones(start), ends - ones(ends)
        return ends - start


def _classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of each byte of concatenated texts; ``starts`` are the places where texts begin."""
    space = np.isin(data, np.frombuffer(b" \t\n\r\x0b\x0c", dtype=np.uint8))
    first = np.zeros(len(data), dtype=bool)
    first[starts[starts < len(data)]] = True
    after = lambda flags: np.concatenate([[True], flags[:-1]]) if len(flags) else flags
    line = first | after(data == ord("\n"))
    word = ~space & (first | after(space))
    return np.where((data & 0xC0) == 0x80, INNER, CHARACTER + word + 2 * line).astype(np.uint8)


class Units:
    """Where the units of a block of texts start."""

    def __init__(self, texts: list[bytes], unit: str):
        self.edges = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.matrix = WaveletMatrix(_classes(data, self.edges[:-1]), CLASS_BITS)
        self.kinds = STARTS[unit]
        self.passed = self.before(self.edges)

    def before(self, ends: np.ndarray) -> np.ndarray:
        """How many units of the whole block start before each position."""
        return sum(self.matrix.rank(kind, ends) for kind in self.kinds)

    def counts(self) -> np.ndarray:
        """Units of each text."""
        return np.diff(self.passed)

    def places(self, units: np.ndarray) -> np.ndarray:
        """Bytes of each text before its unit number ``units`` (from 0), or its whole length if it has no more units.

        What precedes the first unit, such as leading white space, belongs to it.
        """
        low, high = self.edges[:-1].copy(), self.edges[1:].copy()
        wanted = self.passed[:-1] + units
        # The largest position with no more than the wanted number of units before it.
        while (low < high).any():
            middle = (low + high + 1) >> 1
            enough = self.before(middle) <= wanted
            low, high = np.where(enough, middle, low), np.where(enough, high, middle - 1)
        return np.where(units > 0, low - self.edges[:-1], 0)


def _blocks(texts: list[bytes]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_BYTES:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


CUT = T.StructType().add("units", "long").add("first", "long").add("second", "long").add("form", "string").add("output", "string")
_CUT = pa.struct([("units", pa.int64()), ("first", pa.int64()), ("second", pa.int64()), ("form", pa.string()), ("output", pa.string())])


def _arranged(text: bytes, a: int, b: int, spm: bool) -> bytes:
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    return b"".join([s, suffix, p, prefix, m, middle] if spm else [p, prefix, s, suffix, m, middle])


def _cutter(unit: str):
    @F.arrow_udf(CUT)
    def cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for column, one, other, form in batches:
            texts = [t.as_py() or b"" for t in column.cast(pa.binary())]
            draws = [np.array(d.to_pylist(), dtype=np.int64) for d in (one, other)]
            forms, rows = form.to_pylist(), []
            for block in _blocks(texts):
                units = Units(texts[block], unit)
                n = units.counts()
                cuts = np.sort([d[block] % (n + 1) for d in draws], axis=0)
                places = [units.places(c) for c in cuts]
                for text, kind, count, first, second, a, b in zip(texts[block], forms[block], n.tolist(), *cuts.tolist(), *[p.tolist() for p in places]):
                    if not count or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                        kind = "plain"
                    out = text if kind == "plain" else _arranged(text, a, b, kind == "spm")
                    rows.append({"units": count, "first": first, "second": second, "form": kind, "output": out.decode()})
            yield pa.array(rows, _CUT)
    return cut


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 1, unit: str = "character", plain: int = 10, spm: int = 20) -> DataFrame:
    """``docs`` with a column ``infill``: the rearranged text, its form and where it was cut.

    Two cuts at random units split the text into prefix, middle and suffix. ``infill.output`` holds them behind their
    marks in the order prefix, suffix, middle (form ``psm``) or suffix, prefix, middle (``spm``, ``spm`` % of the cut
    texts); ``plain`` % of all texts stay whole (form ``plain``), as do texts without a unit and texts that
    contain a mark. ``infill.units`` counts the text's units, ``first`` and ``second`` those before each cut. ``unit`` is
    ``character`` (code point), ``word`` or ``line``; white space after a unit belongs to it.

    Everything random is drawn from the SHA-256 of ``seed`` and ``key``, so it is the same in every run. Rows with
    equal keys are cut by the same numbers, null keys like empty ones. A null text is empty. Other columns stay; one named
    ``infill`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    form = F.when(draw[2] % 100 >= 100 - plain, "plain").when(draw[3] % 100 < spm, "spm").otherwise("psm")
    return docs.withColumn("infill", _cutter(unit)(F.coalesce(F.col("text").cast("string"), F.lit("")), draw[0], draw[1], form))


def restored(infill: str = "infill") -> Column:
    """The original text, put together again from ``output`` and ``form`` of an ``infill`` column."""
    output, form = F.col(f"{infill}.output"), F.col(f"{infill}.form")

    # Without marks in the text, each mark occurs once.
    def between(start: str, end: str | None) -> Column:
        rest = F.substring_index(output, start, -1)
        return F.substring_index(rest, end, 1) if end else rest

    middle = between(MIDDLE, None)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))))
