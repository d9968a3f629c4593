"""Repeated lines, small edits included.

Lines that differ by few character edits form a class; the limit falls with their length. A line cut
into ``edits + 1`` segments keeps one of them unharmed, so two such lines share a
segment at nearly the same place. Every distinct line probes the segments that a
line of its own or a slightly smaller length can share with it, and the pairs
that meet are verified by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.components import linked_groups
from panelforge.llm.tables import stored

COUNTED = ascii_lowercase + " 01234"


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two non-null strings of more than ``edits`` characters are at most ``edits`` edits apart.

    The columns of the distance matrix are kept as bits: which neighbours in the
    band of ``2 * edits + 1`` cells around the diagonal go up or down by one. Each
    character of ``b`` updates the whole band with a few integer operations.
    """
    width = 2 * edits + 1
    full = (1 << width) - 1
    chars = F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b"))
    m, n = F.length(a), F.length(b)
    state = lambda up, down, score: F.struct(up.cast("long").alias("up"), down.cast("long").alias("down"), score.cast("int").alias("score"))
    flip = lambda bits: bits.bitwiseXOR(F.lit(full))

    def column(c: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            same = sum(F.when(F.get(c["a"], i - edits + p) == F.get(c["b"], i), 1 << p).otherwise(0) for p in range(width)).cast("long")
            return _let(same, lambda same: _let(rising(s, same), lambda equal: moved(s, i, equal)))

        def rising(s: Column, same: Column) -> Column:
            # Carries pass matches down runs of rising cells.
            up = s["up"]
            return (same.bitwiseAND(up) + up).bitwiseAND(F.lit(full)).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(s["down"])

        def moved(s: Column, i: Column, equal: Column) -> Column:
            right_up, right_down = s["down"].bitwiseOR(flip(equal.bitwiseOR(s["up"]))), equal.bitwiseAND(s["up"])
            beyond = i - (m - edits)
            last = lambda bits: F.getbit(bits, F.greatest(F.lit(width - 2) - beyond, F.lit(0))).cast("int")
            score = s["score"] + F.when(beyond < 0, 1 - F.getbit(equal, F.lit(width - 1)).cast("int")).otherwise(last(right_up) - last(right_down))
            half = F.shiftright(equal, 1)
            return state(right_down.bitwiseOR(flip(half.bitwiseOR(right_up))), half.bitwiseAND(right_up), score)

        start = state(F.lit(full - (1 << edits) + 1), F.lit(0), F.lit(edits))
        return F.aggregate(F.sequence(F.lit(0), n - 1), start, step, lambda s: s["score"])

    return (F.abs(m - n) <= edits) & (_let(chars, column) <= edits)


def _segments(size: Column, parts: int) -> list[tuple[Column, Column]]:
    """First character (from 0) and length of each of ``parts`` nearly equal segments; the last ones are longer."""
    short, longer = F.floor(size / parts).cast("int"), size % parts
    out = []
    for i in range(parts):
        extra = F.greatest(F.lit(0), longer - (parts - i))
        out.append(((short * i + extra).cast("int"), (short + (F.lit(parts - i) <= longer).cast("int")).cast("int")))
    return out


def segment_keys(line: Column, size: Column, edits: int) -> Column:
    """Keys under which lines of ``size`` characters within ``edits`` edits of each other meet: one per segment that they can share.

    For each length up to ``edits`` below the line's own, the segments of a line of
    that length are looked up here. Edits before and after a segment together
    stay within the limit, which leaves only few places to look at. A line with
    repetitions can have a key twice.
    """
    keys = []
    for less in range(edits + 1):
        for i, (start, length) in enumerate(_segments(size - less, edits + 1)):
            # The first segment with i edits at most before it, or the rest with fewer after it.
            low = max(-i, less - (edits - i))
            high = min(i, less + (edits - i))
            keys += [F.xxhash64(F.substring(line, start + 1 + shift, length), size - less, F.lit(i + edits * edits)) for shift in range(low, high + 1)]
    return F.array(*keys)


def character_counts(line: str) -> Column:
    """How often each of 32 characters occurs, modulo four, in two bits each.

    The bits are a Gray code: raising or lowering a count by one flips one bit.
    """
    def code(c: str) -> Column:
        count = (F.octet_length(line) - F.octet_length(F.replace(F.col(line), F.lit(c), F.lit("")))).bitwiseAND(F.lit(3))
        return count.bitwiseXOR(F.shiftright(count, 1)).cast("long")

    return reduce(Column.bitwiseOR, [F.shiftleft(code(c), 2 * i) for i, c in enumerate(COUNTED)])


def edit_limit(size: Column, edits: int, segment: int) -> Column:
    """Edits allowed for a line: so many that each of its segments, one more than edits, has ``segment`` characters."""
    return F.greatest(F.lit(0), F.least(F.lit(edits), F.floor(size / segment) - 1)).cast("int")


def repeated_lines(docs: DataFrame, edits: int = 2, segment: int = 8) -> DataFrame:
    """Every line that occurs more than once in the corpus, edited copies included.

    Returns ``doc_id, line_no`` (from 0)``, class_id`` and ``first``, true for one
    occurrence per class: the smallest doc_id and line_no. Two lines are in one class
    when they are equal or at most ``edits`` edits apart. The shorter line must have
    ``segment`` characters for each edit and one more time; with the defaults that is
    one edit from 16 characters and two from 24. Blank lines, null and empty texts
    and rows without a doc_id have no lines. Rows repeating a doc_id and text
    count as one.
    """
    if segment < 4:
        raise ValueError("a segment needs at least four characters")
    lines = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "line"))
             .where(F.trim("line") != "").withColumn("node", F.xxhash64("line")))
    distinct = lines.select("node", "line").where(F.length("line") >= 2 * segment).distinct()
    distinct = stored(distinct.withColumn("size", F.length("line")), "distinct-lines")
    # A line meets those of its own limit, and where it is little longer than lines of a lower limit, those as well.
    limited = [F.when(F.col("size").between(segment * (n + 1), segment * (n + 2) - 1 + n if n < edits else F.lit(2**31 - 1)),
                      segment_keys(F.col("line"), F.col("size"), n)).otherwise(F.array().cast("array<bigint>")) for n in range(1, edits + 1)]
    keys = distinct.select("node", F.concat(*limited).alias("keys"))
    # Every line has keys; the outer form spares a filter that would compute them twice.
    keys = keys.select("node", F.explode_outer("keys").alias("block")).repartition("block")
    # Most lines are alone with all of their keys and leave here. Both sides read the node, so they share one exchange.
    crowded = keys.groupBy("block").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("block")
    met = stored(keys.join(crowded, "block").distinct(), "shared-segments")
    counts = distinct.join(met.select("node").distinct(), "node").select("node", F.lit(0).alias("rank"), "size", character_counts("line").alias("counts"))
    postings = met.join(counts, "node")
    # An edit changes at most two counts by one.
    limit = edit_limit(F.least("x.size", "y.size"), edits, segment)
    possible = ((F.abs(F.col("x.size") - F.col("y.size")) <= limit)
                & (F.bit_count(F.col("x.counts").bitwiseXOR(F.col("y.counts"))) <= 2 * limit))

    def verified(pairs: DataFrame) -> DataFrame:
        # Written pairs have a known size: where they are few, the lines need not be shuffled to meet them.
        pairs = stored(pairs, "possible-pairs")
        text = lambda c: distinct.select(F.col("node").alias(c), F.col("line").alias(f"line_{c}"))
        a, b = F.col("line_a"), F.col("line_b")
        allowed = edit_limit(F.least(F.length(a), F.length(b)), edits, segment)
        close = reduce(Column.__or__, [(allowed == n) & within_edits(a, b, n) for n in range(1, edits + 1)])
        return pairs.join(text("a"), "a").join(text("b"), "b").where(close).select("a", "b")

    near = linked_groups(postings, possible, verified)
    places = lines.select("doc_id", "line_no", "node").join(near, "node", "left").select(
        "doc_id", "line_no", F.coalesce("component", "node").alias("class_id"))
    # One exchange serves the removal of repeated rows, the counts and the result; a very common line is spread over its documents.
    places = places.repartition("class_id", "doc_id").distinct()
    by_doc = places.groupBy("class_id", "doc_id").agg(F.min("line_no").alias("line_no"), F.count("*").alias("n"))
    firsts = (by_doc.groupBy("class_id").agg(F.min("doc_id").alias("first_doc"), F.min_by("line_no", "doc_id").alias("first_line"), F.sum("n").alias("n"))
              .where("n > 1").drop("n"))
    return places.join(firsts, "class_id").select(
        "doc_id", "line_no", "class_id", F.expr("doc_id = first_doc and line_no = first_line").alias("first"))


def drop_repeated_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated`` lists as later occurrences; all rows and columns stay."""
    later = repeated.where("not first").groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("line_no").alias("later_lines"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("later_lines", i))
    text = F.when(F.col("later_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(later, F.col("doc_id") == F.col("of_doc"), "left").withColumn("text", text).select(*docs.columns)
