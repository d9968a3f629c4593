"""Connected components of a link table, and of the similar members of many groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` holds two bigint columns, ``a`` and ``b``; nulls and
    self-links are ignored. Returns ``node, component`` for every node with
    a link. Alternating star contraction: each pass hangs the neighbours of
    a node under the smallest of them until only stars are left, which takes
    a number of passes logarithmic in the component's size. Minima combine
    before the shuffle, so a node with very many links is no bottleneck.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.where("a > b").unionByName(low.select("a", F.col("low").alias("b"))).distinct()
        edges = stored(small, "links")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def linked_groups(postings: DataFrame, possible: Column, verified: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components over all similar pairs that share a block, without forming all pairs of a block.

    ``postings`` has a row per ``block`` and ``node`` (bigint) with a ``rank``
    and further columns. ``possible`` is a cheap condition on two postings ``x``
    and ``y`` of one block that every similar pair fulfils; ``verified`` keeps the
    similar ones of distinct node pairs ``a, b``.

    Each block is first compared with its hub, the posting of lowest rank.
    Afterwards only pairs in different components can add anything. Each of them
    has a node outside its block's largest component, so those few are compared
    with the block. Returns ``node, component`` for nodes with a link.
    """
    entry = F.struct(*[c for c in postings.columns if c != "block"])
    # One exchange serves the hubs and the join with them.
    dealt = postings.select("block", entry.alias("x")).repartition("block")
    hubs = (dealt.groupBy("block").agg(F.min(F.struct("x.rank", "x.node", "x")).alias("hub"), F.count("*").alias("members"))
            .where("members > 1").select("block", F.col("hub.x").alias("y")))
    shared = stored(dealt.join(hubs, "block"), "shared-blocks")
    as_pair = F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    first = stored(verified(shared.where("x.node != y.node").where(possible).select(*as_pair).distinct()), "hub-links")

    labels = connected_components(first)
    labelled = (shared.select("block", "x", F.col("x.node").alias("node")).join(labels, "node", "left")
                .select("block", "x", F.coalesce("component", "node").alias("component")))
    labelled = stored(labelled, "labelled-blocks")
    sizes = labelled.groupBy("block", "component").agg(F.count("*").alias("members"))
    mixed = (sizes.groupBy("block").agg(F.max_by("component", "members").alias("main"), F.count("*").alias("components"))
             .where("components > 1").select("block", "main"))
    open_ = labelled.join(mixed, "block")
    outside = open_.where("component != main").select("block", "x", F.col("component").alias("of_x"))
    every = open_.select("block", "main", F.col("x").alias("y"), F.col("component").alias("of_y"))
    # Two outsiders meet in both orders; one is enough.
    met = outside.join(every, "block").where("of_x != of_y and (of_y = main or x.node < y.node)").where(possible)
    second = verified(met.select(*as_pair).distinct())
    return connected_components(first.unionByName(second))
