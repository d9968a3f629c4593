"""Quality scores, the conversation trie and infilling against plain versions, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import infill, quality, queries, trie

WORDS = [a + b for a in ("ba", "de", "fi", "lo", "mu") for b in ("n", "r", "st", "le")]


# --- quality ---------------------------------------------------------------------

def _rated(n=240, seed=5):
    """Made-up texts: good ones are sentences, bad ones shout, repeat words or are full of symbols."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        words = rnd.choices(WORDS, k=rnd.randint(15, 90))
        good = i % 4 > 0
        if not good:
            words = [[w.upper() + "!!" for w in words], [words[0]] * len(words), [w + " $#" for w in words]][i // 4 % 3]
        rows.append((i, " ".join(words) + ".", int(good)))
    return rows


def test_quality_of_held_out_texts(spark):
    rows = _rated()
    # Null, repeated and unknown ids, and labels that are none.
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5] + [(1, 1), (None, 1), (9999, 0), (5, None), (10, 7)], "doc_id long, quality int")
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (300, "", "x"), (301, "word " * 200_000, "x")],
                                 "doc_id long, text string, score string")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.score("text").alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(rows) + 3
    held_out = [(scores[i] >= 0.7) == (q == 1) for i, _, q in rows if i % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert scores[301] < 0.7


@pytest.mark.parametrize("bad_share", [4, 1.5])
def test_quality_is_learned_from_all_labels(spark, bad_share):
    # Made-up short texts, more of them than one would sample.
    rnd = random.Random(8)
    rows = [(i, " ".join(rnd.choices(WORDS + ["LOUD!", "$#"], k=rnd.randint(3, 9))), int(rnd.random() * bad_share < 1)) for i in range(20_600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.drop("quality"), docs.drop("text"))
    ordered = docs.orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    found, good = np.array([quality.measure(r.text) for r in ordered]), np.array([r.quality == 1 for r in ordered])
    level = (found - found.mean(axis=0)) / np.where(found.std(axis=0) > 1e-12, found.std(axis=0), 1)
    upper, lower = level[good], level[~good]
    longest = np.arange(max(len(upper), len(lower)))
    pairs = [(longest % len(upper), (longest + k * (1 + len(lower) // 8)) % len(lower)) for k in range(8)]
    weights = quality.fit_preferences(np.concatenate([upper[a] for a, _ in pairs]), np.concatenate([lower[b] for _, b in pairs]))
    assert np.allclose(model.weights, weights, atol=1e-7)
    assert np.isclose(model.cut, np.quantile(level @ weights, 1 - good.mean(), method="midpoint"), atol=1e-7)


def test_quality_without_pairs(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = lambda *rows: spark.createDataFrame(list(rows), "doc_id long, quality int")
    score = lambda known: {round(r[0], 9) for r in docs.select(quality.fit_quality(docs, known).score("text")).collect()}
    assert score(labels((1, 1), (2, 1))) == {0.7}
    assert score(labels((1, 0))) == score(labels()) == {0.35}


def test_preferences_equal_gradient_descent():
    rng = np.random.default_rng(2)
    better, worse = rng.normal(0.3, 1, (200, 3)), rng.normal(0, 1, (200, 3))
    weights = np.zeros(3)
    for _ in range(4000):
        weights -= 0.01 * (weights - (better - worse).T @ (1 / (1 + np.exp((better - worse) @ weights))))
    assert np.allclose(quality.fit_preferences(better, worse), weights, atol=1e-6)


# --- trie ------------------------------------------------------------------------

def _plain_trie(rows, shared=True):
    """All nodes by grouping every prefix of every conversation."""
    own = {}
    for c, turn, role, text in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(r, t) for _, _, r, t in sorted(v)] for c, v in own.items()}
    paths = {}
    for c, mine in own.items():
        h = zlib.crc32(str(c).encode()) % 6 if shared else 0
        paths[c] = tuple(own.get(c - c % 100, [])[:h] + mine[h:])
    members, ends = {}, {}
    for c, path in paths.items():
        ends.setdefault(path, []).append(c)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    children = {p: 0 for p in members}
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for p, own_members in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(own_members) - 1) * len(p[-1][1]) if p else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], digest(ends.get(p, []))) for p, m in members.items())


def _conversations(seed, n=260):
    """Made-up dialogues with common openings, many copies of one, and a long one."""
    rnd = random.Random(seed)
    rows = []
    for c in range(n):
        length = rnd.randint(1, 9)
        for turn in range(length):
            # A third of all conversations are one and the same.
            text = f"line {turn}" if c % 3 == 0 else rnd.choice(["hello", "wörld ✓", "no", "", None])
            if c % 3 or turn < 4:
                rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", text))
    rows += [(700, None, None, None), (700, 1, "user", "hello"), (700, 1, "user", "hello"), (None, 0, "user", "lost"), (-7, 0, "user", "hello")]
    return rows + [(800, turn, "user", "hello") for turn in range(400)]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, depth int")


def _nodes(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
                  for r in df.collect())


@pytest.mark.parametrize("turns_per_shard", [40, 1 << 20])
def test_trie_equals_grouping_of_all_prefixes(spark, turns_per_shard):
    rows = _conversations(turns_per_shard)
    assert _nodes(trie.prefix_trie(trie.turns(_frame(spark, rows)), turns_per_shard)) == _plain_trie(rows, shared=False)


def test_trie_of_conversations_with_shared_openings(spark, scratch):
    rows = [r for r in _conversations(3) if r[0] != -7]
    _frame(spark, rows).write.parquet(f"{scratch}/conversations.parquet")
    assert _nodes(queries.conversation_trie(spark, scratch)) == _plain_trie(rows)


def test_copies_of_one_conversation_are_split_between_shards(spark):
    own = trie.turns(_frame(spark, [(c, t, "user", "same") for c in range(500) for t in range(3)]))
    splitters = trie.choose_splitters(own, 100)
    assert len(splitters) > 10 and len({path for path, _ in splitters if len(path) == 3}) == 1
    root = trie.prefix_trie(own, 100).where("depth = 0").first()
    assert (root.n_convs, root.n_leaves, root.saved_tokens) == (500, 1, 499 * 12)


def test_trie_of_no_conversations(spark):
    assert trie.prefix_trie(trie.turns(_frame(spark, [(1, 1, "a", "b")]).limit(0))).count() == 0


# --- infill ----------------------------------------------------------------------

def _plain_infill(doc_id, text):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (n + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_infilled_documents_equal_plain_slicing(spark, scratch):
    rnd = random.Random(8)
    texts = ["".join(rnd.choices("ab é✓𝄞\n<P>", k=rnd.randint(0, 60))) for _ in range(300)] + [None, "", " ", "a <M> b", "<", "é" * 3_000_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (1, texts[1])]
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, infill string").write.parquet(f"{scratch}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = sorted((-1 if i is None else i, *(p := _plain_infill(i, t))[:2], p[2] or 0, p[3] or 0, sha(p[4]), sha(t or "")) for i, t in rows)
    got = queries.infilled_documents(spark, scratch).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:3], r[3] or 0, r[4] or 0, *r[5:]) for r in got) == expected
    assert all((r.prefix_chars is None) == (r.form == "plain") for r in got) and {r.form for r in got} == {"plain", "psm", "spm"}


def test_cuts_at_words_and_lines(spark):
    text = "  one two\n three  four\n\nfive é six"
    docs = spark.createDataFrame([(i, text) for i in range(60)], "doc_id long, text string")
    for unit, starts in (("word", [m.start() for m in re.finditer(r"\S+", text)]), ("line", [0, *[m.end() for m in re.finditer("\n", text)]])):
        places = [0, *starts[1:], len(text)]
        for r in infill.fill_in_middle(docs, unit=unit, plain=0, spm=50).select("infill", infill.restored().alias("back")).collect():
            a, b = places[r.infill.first], places[r.infill.second]
            assert r.infill.units == len(starts) and r.back == text
            assert r.infill.output in (f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")


def test_ranks_equal_counts():
    values = np.random.default_rng(1).integers(0, 5, 1000).astype(np.uint8)
    matrix, ends = infill.WaveletMatrix(values, 3), np.array([0, 1, 63, 64, 65, 640, 1000])
    for value in range(5):
        assert matrix.rank(value, ends).tolist() == [int((values[:e] == value).sum()) for e in ends]


def test_infilling_an_empty_table(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
