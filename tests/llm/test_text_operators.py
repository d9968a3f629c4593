"""Corpus operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from panelforge.llm import benchmark, jaccard, language, lines, pii, secrets

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "rstl"]


def _texts(seed=3):
    """Random texts with edited copies at several distances."""
    rnd = random.Random(seed)
    out = [" ".join(rnd.choices(WORDS, k=rnd.randint(20, 120))) for _ in range(12)]
    for text in out[:8]:
        for edits in (1, 2, 3, 5):
            words = text.split()
            for _ in range(edits):
                words[rnd.randrange(len(words))] = rnd.choice(WORDS)
            out.append(" ".join(words))
    return out


def _groups(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicate_groups_equal_brute_force(documents):
    rows = list(enumerate([*_texts(), None, "", " \n", "one two", "ONE two", *_texts()[:3]]))
    for width, percent in ((4, 85), (5, 80), (2, 50)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents(*rows), width, percent).collect()}
        assert got == _groups(rows, width, percent)


def test_near_duplicates_of_an_empty_table(documents):
    assert jaccard.near_duplicates(documents((1, "x")).limit(0)).count() == 0
    assert jaccard.drop_near_duplicates(documents((1, "a b c d e f"), (2, "a b c d e f"), (3, None))).orderBy("doc_id").select("doc_id").collect() == [(1,), (3,)]


def test_personal_data_equals_plain_patterns(documents):
    # Made-up addresses and numbers.
    text = ("a@b.example.c@d.org, x@y no. +1 (555) 010-2030! 10.0.0.1.7.8.9.10 300.1.1.1 card 4111 1111 1111 1111 é "
            "account no. AB12 3456 7890; at 12 Long Street. @ + 5")
    spans = documents((1, text), (2, None), (3, "")).select("doc_id", pii.personal_data("text").alias("s")).orderBy("doc_id").collect()
    found = [(s.kind, text[s.start:s.end]) for s in spans[0].s]
    assert [f for f in found if f[0] == "email"] == [("email", m[0]) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert ("phone", "+1 (555) 010-2030") in found and ("card", "4111 1111 1111 1111") in found
    assert [f[1] for f in found if f[0] == "ip"] == ["10.0.0.1", "7.8.9.10"]
    assert ("address", "12 Long Street") in found and any(k == "account" for k, _ in found)
    assert spans[1].s == spans[2].s == []
    hidden = documents((1, "to a@b.org now"), (2, None)).select(pii.redact("text", pii.personal_data("text"))).collect()
    assert [r[0] for r in hidden] == ["to <email> now", None]


def test_streets_of_any_length_are_found(documents):
    # Made-up addresses.
    name = "L" + "o" * 200
    text = f"at 12b {name} {name} Ost Street, 1234567 Long Lane; 5 a Road, Big Road, 3 One Two Three Four Road, 9 Street"
    (spans,), = documents((1, text)).select(pii.personal_data("text")).collect()
    assert [text[s.start:s.end] for s in spans if s.kind == "address"] == [f"12b {name} {name} Ost Street", "34567 Long Lane"]


def test_benchmark_hits_and_their_removal(spark, documents):
    item = " ".join(WORDS[:14])
    items = spark.createDataFrame([(7, item), (8, "Kurz é"), (9, None), (10, "!?")], "item_id bigint, text string")
    docs = documents((1, f"x {item.upper()}, y"), (2, " ".join(WORDS[:9])), (3, "so kurz; É"), (4, None), (5, "ganz kurz é hier"))
    got = {r.doc_id: r.found for r in benchmark.with_benchmark_hits(docs, items).collect()}
    assert [(h.first, h.last) for h in got[1].hits] == [(1, 14)] and got[1]["items"] == [7]
    assert got[2].hits == got[3].hits == got[4].hits == [] and got[4].n_words == 0
    assert [(h.first, h.last) for h in got[5].hits] == [(1, 2)] and got[5]["items"] == [8]
    cut = {r.doc_id: r.text for r in benchmark.decontaminate(docs, items, cut=True).collect()}
    assert cut[1] == "x , y" and cut[5] == "ganz  hier" and cut[4] is None
    kept = benchmark.decontaminate(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_languages_are_learned_and_switches_found(spark):
    # Two invented languages with different endings.
    rnd = random.Random(5)
    say = lambda ends, n: " ".join(rnd.choice("bdgklm") + rnd.choice("aeo") + rnd.choice(ends) for _ in range(n))
    north, south = ["sk", "rn", "ft"], ["lla", "ndo", "ssi"]
    rows = [(say(e, 60), lang) for _ in range(40) for e, lang in ((north, "no"), (south, "so"))]
    labeller = language.fit_language_labeller(spark.createDataFrame([*rows, (None, "no"), ("x", None)], "text string, lang string"))
    texts = [say(north, 30), say(south, 5000), say(north, 20) + " " + say(south, 30), None, "12 + 3", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.l for r in docs.select("doc_id", language.language_of(labeller, spark)("text").alias("l")).orderBy("doc_id").collect()]
    assert [g.lang for g in got] == ["no", "so", "so", "und", "und", "und"]
    assert [(r.lang, r.words) for r in got[2].runs] == [("no", 20), ("so", 30)]
    assert all(0 <= g.score <= 1 for g in got) and got[0].score > 0.9


def test_texts_of_several_languages_are_identified(spark):
    # Three invented languages with different endings.
    rnd = random.Random(6)
    ends = {"no": ["sk", "rn", "ft"], "so": ["lla", "ndo", "ssi"], "we": ["oux", "eau", "ieu"]}
    say = lambda lang, n: " ".join(rnd.choice("bdgklm") + rnd.choice("aeo") + rnd.choice(ends[lang]) for _ in range(n))
    labeller = language.fit_language_labeller(spark.createDataFrame([(say(lang, 60), lang) for _ in range(40) for lang in ends], "text string, lang string"))
    texts = [" ".join([say("no", 40), say("so", 35), say("we", 25)]), "12 + 3", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kept = language.keep_identified(docs, language.language_of(labeller, spark))
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]


def test_edit_distance_and_segments_find_every_close_pair(spark):
    rnd = random.Random(2)
    rows = []
    for _ in range(400):
        a = [rnd.choice("abcé") for _ in range(rnd.randint(10, 40))]
        b = list(a)
        for _ in range(rnd.randint(0, 4)):
            at = rnd.randrange(len(b))
            b[at:at + rnd.randint(0, 1)] = rnd.choice(["", "a", "é"])
        rows.append(("".join(a), "".join(b)))
    pairs = spark.createDataFrame(rows, "a string, b string").where("length(b) > 6")
    for edits in (1, 2, 3):
        close = F.levenshtein("a", "b") <= edits
        keys = lambda c: lines.segment_keys(F.col(c), F.length(c), edits)
        meet = F.arrays_overlap(keys("a"), keys("b"))
        alike = F.bit_count(lines.character_counts("a").bitwiseXOR(lines.character_counts("b"))) <= 2 * edits
        assert pairs.where(close != lines.within_edits(F.col("a"), F.col("b"), edits)).count() == 0
        assert pairs.where(close & ~(meet & alike)).count() == 0


def test_repeated_lines_and_their_removal(documents):
    line = "The same long line of text, number 1"
    docs = documents((1, f"{line}\nshort\nonly here, nowhere else at all"), (2, f"{line[:-1]}2\nshort\n"), (3, None), (4, "shorn"))
    found = lines.repeated_lines(docs)
    assert sorted((r.doc_id, r.line_no, r.first) for r in found.collect()) == [(1, 0, True), (1, 1, True), (2, 0, False), (2, 1, False)]
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, found).collect()}
    assert kept[2] == "" and kept[3] is None and kept[1].startswith(line)


def test_line_classes_equal_brute_force(documents):
    rnd = random.Random(11)
    lines_ = ["".join(rnd.choices("abcde ", k=rnd.choice([7, 12, 16, 17, 22, 23, 24, 25, 30]))).strip() + "x" for _ in range(40)]
    for line in lines_[:]:
        for changes in (1, 2):
            copy = list(line)
            for _ in range(changes):
                at = rnd.randrange(len(copy))
                copy[at:at + rnd.randint(0, 1)] = rnd.choice(["", "q", "é"])
            lines_.append("".join(copy))
    lines_ += lines_[:5]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    group = list(range(len(lines_)))
    for i, a in enumerate(lines_):
        for j, b in enumerate(lines_[:i]):
            if group[i] != group[j] and distance(a, b) <= max(0, min(2, min(len(a), len(b)) // 8 - 1)):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    expected = {i: g == i for i, g in enumerate(group) if group.count(g) > 1}
    assert {r.doc_id: r["first"] for r in lines.repeated_lines(documents(*enumerate(lines_))).collect()} == expected


def test_secrets_are_told_apart_by_their_owners(spark):
    # Made-up credentials.
    shared, own = "0123456789abcdef01234567", "fedcba9876543210fedcba98"
    rows = [(1, f'token = "{shared}"', "a"), (2, f"x {shared}", "b"), (3, f"PASSWORD: {own} pwd secret=short", "a"), (4, None, "a"), (5, "é AKIA" + "Z9" * 8, None)]
    got = {r.doc_id: r.secrets for r in secrets.secret_scan(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert [(s.kind, s.start, s.live, s.owners) for s in got[1]] == [("assign", 0, False, 2), ("hex", 9, False, 2)]
    assert [(s.kind, s.start, s.live) for s in got[3]] == [("assign", 0, True), ("hex", 10, True)]
    assert got[4] == [] and [(s.kind, s.start, s.end) for s in got[5]] == [("access", 2, 22)]


def test_copies_of_a_document_do_not_make_a_secret_an_example(spark):
    # Made-up credentials in made-up pages.
    rnd = random.Random(9)
    page = lambda value: " ".join(rnd.choices(WORDS, k=60)) + f" {value} " + " ".join(rnd.choices(WORDS, k=60))
    own, spread, issued = "0a1b2c3d4e5f0a1b2c3d4e5f", "f5e4d3c2b1a0f5e4d3c2b1a0", "ghp_" + "Q7" * 12
    mirrored = page(own)
    rows = [(1, mirrored, "a"), (2, mirrored, "b"), (3, mirrored.rsplit(" ", 2)[0] + " edited", "c"), (4, page(own), "a")]
    rows += [(10 + i, page(spread), "hot") for i in range(12)] + [(30 + i, page(issued), s) for i, s in enumerate("ab")]
    got = {r.doc_id: r.secrets for r in secrets.secret_scan(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert all([(s.live, s.owners, s.repositories) for s in got[i]] == [(True, 1, 2)] for i in (1, 2, 3, 4))
    assert all([(s.live, s.owners, s.repositories) for s in got[10 + i]] == [(False, 1, 12)] for i in range(12))
    assert all([(s.kind, s.live, s.owners) for s in got[i]] == [("issued", False, 2)] for i in (30, 31))
