"""Corpus jobs over whole tables, against plain Python on small made-up ones, and the pipeline's decisions."""

from __future__ import annotations

import random
import re
import zlib
from hashlib import sha256

import corpus_pipeline
from panelforge.llm import queries

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "rstl"]

# Made-up personal data and credentials, right and wrong ones.
PIECES = ["ann.b+c@mail.example.org", "@x", "a@b", "10.0.0.255", "10.0.0.256", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "4111 1111 1111 1112", "+49 (30) 1234-567", "+1 2",
          'token = "abc/DEF123"', "API_KEY:xyz", "PassWord=hunter22", "secret: 0123456789abcdef0123456789", "AKIA" + "Z9" * 8, "AKIAAB", "deadbeef" * 4, "é", "word", "\n", "12-3"]


def _table(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def _digest(spans):
    return sha256(",".join(f"{k}:{s}:{e}" for k, s, e in spans).encode()).hexdigest()


def _matches(kinds, text):
    return [(kind, *m.span()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text, re.ASCII) if valid(m)]


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(re.sub("[^0-9]", "", m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
}
SECRET = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def test_spans_and_digests_equal_plain_patterns(spark, scratch):
    rnd = random.Random(12)
    texts = ["".join(rnd.choice(PIECES) + rnd.choice([" ", "", ", "]) for _ in range(rnd.randint(0, 25))) for _ in range(200)] + [None, ""]
    _table(spark, scratch, "documents", [(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    for job, kinds, order in ((queries.personal_data, PERSONAL, lambda s: 0), (queries.leaked_secrets, SECRET, lambda s: s[1])):
        got = {r.doc_id: r for r in job(spark, scratch).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            spans = sorted(_matches(kinds, text or ""), key=order)
            assert [got[i][f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in spans) for k in kinds], text
            assert got[i].base_sha256 == _digest(spans), text
            assert {f"{k}:{s}:{e}" for k, s, e in spans} <= set(got[i].spans.split(",")) | {""}


def test_benchmark_overlap_equals_brute_force(spark, scratch):
    rnd = random.Random(13)
    say = lambda n: " ".join(rnd.choices(WORDS, k=n))
    items = [(i, say(n)) for i, n in enumerate([3, 10, 12, 25, 25])] + [(9, None), (10, "..."), (11, say(1).upper() + " é")]
    texts = [None, "", "!"] + [", ".join([say(rnd.randint(0, 30)), *[" ".join((t or "").split()[a:]) for _, t in rnd.sample(items, 2) for a in [rnd.randint(0, 4)]], say(5)]) for _ in range(60)]
    _table(spark, scratch, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    _table(spark, scratch, "benchmark", items, "item_id bigint, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {i: {tuple(w[a:a + 10]) for a in range(max(1, len(w) - 9))} for i, t in items if (w := words(t))}
    got = {r.doc_id: r for r in queries.benchmark_overlap(spark, scratch).collect()}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, wanted in windows.items():
            for window in wanted:
                for a in range(len(own) - len(window) + 1):
                    if tuple(own[a:a + len(window)]) == window:
                        hit |= set(range(a, a + len(window)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].contaminated) == (len(own), len(hit), len(found), bool(hit))
        assert got[i].items_sha256 == sha256(",".join(sorted(found)).encode()).hexdigest()


def test_pipeline_keeps_clean_documents_only_once(spark, scratch):
    # Made-up languages with endings of their own, and made-up offensive words.
    rnd = random.Random(14)
    endings = {"no": ["sk", "rn", "ft"], "so": ["lla", "ndo", "ssi"]}
    say = lambda lang, n: " ".join(rnd.choice("bdgklm") + rnd.choice("aeo") + rnd.choice("bdgklm") + rnd.choice("aeo") + rnd.choice(endings[lang]) for _ in range(n))
    clean = {i: (say(lang, 60), lang) for i in range(120) for lang in [("no", "so")[i % 2]]}
    passage = say("no", 14)
    toxic = {300 + i: (" ".join([say("no", 25), "zzgrah", say("no", 10), "zzurgh", say("no", 25)]), "no") for i in range(40)}
    copies = {200 + i: (clean[i][0] + " " + say("no", 1), clean[i][1]) for i in range(10)}
    others = {400: ("12 + 3 = 15", None), 401: (None, "no"), 402: (f"{say('no', 30)} {passage} {say('no', 30)}", "no")}
    rows = [(i, text, lang, "here", len(text or "")) for i, (text, lang) in {**clean, **toxic, **copies, **others}.items()]
    _table(spark, scratch, "documents", rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    _table(spark, scratch, "benchmark", [(1, passage)], "item_id bigint, text string")
    _table(spark, scratch, "labels", [(i, int(i < 300), int(i >= 300)) for i in [*clean, *toxic]], "doc_id bigint, quality int, toxic int")
    kept = corpus_pipeline.run(spark, scratch)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    found = kept.collect()
    assert {r.doc_id for r in found} == set(clean)
    assert all(0 <= r.shard < 8 for r in found) and {r.text for r in found} == {t for t, _ in clean.values()}


def test_shards_carry_sizes_and_checksums(spark, scratch):
    texts = [None, "", "é", "abc", "abc"] * 20
    _table(spark, scratch, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    got = queries.document_shards(spark, scratch).collect()
    assert all((r.size, r.text_crc32, r.law) == (len((texts[r.doc_id] or "").encode()) + 1, zlib.crc32((texts[r.doc_id] or "").encode()), "key") for r in got)
    assert len(got) == len(texts)
