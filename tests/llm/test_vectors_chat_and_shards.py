"""Neighbours, dialogue views, mixtures and shards on small invented tables."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from panelforge.llm import mixing, neighbours, sharding


@pytest.mark.parametrize("per_tree,per_group", [(1 << 14, 1 << 12), (100, 3)])
def test_neighbours_reach_the_brute_force_recall(spark, monkeypatch, per_tree, per_group):
    # With small trees there are many cells, and cells with several groups of vectors and queries.
    monkeypatch.setattr(neighbours, "VECTORS_PER_TREE", per_tree)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TREE", per_group)
    rnd = random.Random(4)
    vectors = [(i, [rnd.gauss(i % 7, 1) for _ in range(12)]) for i in range(1500)]
    odd = [(1600, None), (1700, [0.0] * 12), (1800, [math.nan] * 12), (1900, [1.0, None]), (None, [1.0] * 12)]
    found: dict = {}
    for r in neighbours.nearest_neighbours(spark.createDataFrame([*vectors, *odd], "vec_id bigint, embedding array<double>"), F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    hits = 0
    for q, own in found.items():
        true = sorted((math.dist(vectors[q][1], v), i) for i, v in vectors if i != q)[:10]
        assert [own[k] for k in sorted(own)] == sorted(own.values())
        hits += len({i for _, i in true} & {i for _, i in own.values()})
    assert len(found) == 15 and hits >= 0.9 * 150


def test_repeated_rows_take_no_ranks_from_other_neighbours(spark):
    rnd = random.Random(5)
    vectors = [(i, [rnd.gauss(0, 1) for _ in range(6)]) for i in range(1, 60)]
    rows = [(0, [0.0, 0.0, 0.0, 0.0, 0.0, 0.1]), *vectors]
    twice = spark.createDataFrame([*rows, *rows], "vec_id bigint, embedding array<double>").repartition(3)
    found = neighbours.nearest_neighbours(twice, F.col("vec_id") == 0).orderBy("rank").collect()
    true = sorted((math.dist(rows[0][1], v), i) for i, v in vectors)[:10]
    assert [(r["rank"], r.vec_id) for r in found] == [(k, i) for k, (_, i) in enumerate(true, 1)]


def test_copies_of_one_vector_are_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_TREE", 50)
    rows = [(i, [1.0, 2.0] if i < 300 else [float(i), 1.0]) for i in range(400)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id").isin(7, 350)).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == 7) == [(n + 1, i, 0.0) for n, i in enumerate([0, 1, 2, 3, 4, 5, 6, 8, 9, 10])]
    assert sorted(r.vec_id for r in found if r.query_id == 350) == [i for i in range(345, 356) if i != 350]


def test_mixture_matches_reachable_targets(spark):
    rnd = random.Random(6)
    rows = [(rnd.randint(10, 90), [p, 1 - p]) for p in (rnd.choice([0.05, 0.5, 0.95]) for _ in range(300))]
    members = spark.createDataFrame(rows, "mix_tokens bigint, mix_domains array<double>")
    mixture = mixing.fit_mixture(members, ["a", "b"], {"a": 0.7, "b": 0.3})
    for domain, target in mixture.targets.items():
        assert abs(mixture.expected[domain] - target) < 0.02 * sum(mixture.targets.values())
    assert members.where(mixture.rate() < 0).count() == 0


def test_mixture_reaches_its_targets_where_domains_overlap(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        parts = [rnd.gammavariate(a, 1) for a in (6, 2, 1.5)]
        rows.append((rnd.randint(50, 900), [x / sum(parts) for x in parts]))
    members = spark.createDataFrame(rows, "mix_tokens bigint, mix_domains array<double>")
    mixture = mixing.fit_mixture(members, ["a", "b", "c"], {"a": 0.3, "b": 0.4, "c": 0.3})
    got = members.select(*[F.sum(F.col("mix_tokens") * mixture.rate() * F.col("mix_domains")[d]) for d in range(3)]).first()
    assert all(abs(x / sum(got) - share) < 0.005 for x, share in zip(got, (0.3, 0.4, 0.3)))


def test_domains_are_learned_from_labelled_documents(spark):
    rnd = random.Random(8)
    # Made-up texts: common words, and one telltale word in those of the second domain.
    common = ["".join(rnd.choices("aeioulmnr", k=5)) for _ in range(200)]
    text = lambda bad: " ".join(rnd.choices(common, k=60) + (["Rubbish,"] if bad else []) + rnd.choices(common, k=20))
    rows = [(i, text(i % 4 == 0), "here") for i in range(400)] + [(900, None, "odd"), (901, "", "odd"), (None, "12 !", "odd"), (0, text(True), "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id bigint, bad int")
    domain = F.when(F.col("bad") == 1, "bad").when(F.col("bad") == 0, "fine")
    model = mixing.fit_domains(docs, labels, domain, ["fine", "bad", "never labelled"])
    kept = mixing.mixed(docs, model, {"fine": 1.0, "bad": 0.0, "never labelled": 1.0}, relative=True)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.where("label = 'here'").collect()]
    assert len(set(ids) ^ {i for i in range(400) if i % 4}) <= 4 and len(set(ids)) == len(ids)
    unlabelled = mixing.fit_domains(docs, labels.limit(0), domain, ["fine", "bad"])
    assert mixing.document_rates(docs, unlabelled, {"fine": 0.5, "bad": 0.5}).where("rate = 1").count() == len(rows)
    assert mixing.mixed(docs.limit(0), model, {"fine": 1.0}).count() == 0


def test_mixture_repeats_scarce_domains_and_keeps_every_wanted_document(spark):
    class Known:
        domains = ["good", "plain", "toxic"]

        def memberships(self, docs):
            sure = lambda d: F.array(*[F.lit(0.9 if i == d else 0.05) for i in range(3)])
            return docs.withColumn("mix_tokens", F.lit(100)).withColumn(
                "mix_domains", F.when(F.col("doc_id") % 10 == 0, sure(2)).when(F.col("doc_id") % 10 == 1, sure(1)).otherwise(sure(0)))

    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    kept = [r.doc_id for r in mixing.mixed(docs, Known(), {"good": 0.5, "plain": 0.5}, keep=True).collect()]
    assert set(kept) == {i for i in range(4000) if i % 10}
    # A document belongs to its own domain by 18/19.
    plain = sum(18 / 19 if i % 10 == 1 else 1 / 19 for i in kept) / len(kept)
    assert abs(plain - 0.5) < 0.02


def test_shards_follow_the_published_function_and_grow_in_place(spark):
    def jump(key, shards):
        b, j = -1, 0
        while j < shards:
            b, key = j, (key * 2862933555777941757 + 1) % 2**64
            j = int((b + 1) * (2.0**31 / ((key >> 33) + 1)))
        return b

    keys = [0, 1, -1, 2**63 - 1, -2**63, *range(50, 90)]
    for shards in (1, 8, 1000):
        rows = spark.createDataFrame([(k,) for k in keys], "k bigint").select("k", sharding.jump_shard(F.col("k"), shards).alias("s")).collect()
        assert [r.s for r in rows] == [jump(r.k % 2**64, shards) for r in rows]
    docs = spark.createDataFrame([(i if i % 50 else None, "é" if i % 3 else None) for i in range(400)], "doc_id int, text string")
    got = sharding.assign_shards(docs, 8).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in got) and {r.size for r in got} == {1, 3}
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
