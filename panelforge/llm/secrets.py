"""Credentials in text, and who else has them.

Candidates are found by their form. Whether one is live or an example cannot be
seen from the text alone, so the hashes of all candidates are counted over the
corpus: a value that several owners hold is a copied example, one that a single
owner holds looks live. A copy of a document says nothing new about its values, so
holders whose surrounding text is nearly the same count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.tables import stored, text_or_empty

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 6
# Runs of 20 and 24 characters at least. A shorter run has no longer one inside.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Prefixes that issuers put before their tokens.
ISSUED = r"(?:gh[pousr]_|github_pat_|glpat-|sk_live_|rk_live_|xox[abprs]-)[A-Za-z0-9_-]{16,}"

BASE_KINDS = ["assign", "access", "hex"]

# Characters on each side of a value that tell a copied document from another one.
SURROUNDINGS = 600
SAMPLES = 5


def _matches(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """Matches of ``pattern`` from left to right: kind, start, end (code points, exclusive) and value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches gives their places.
    between = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def add(done: Column, i: Column) -> Column:
        start = done["at"] + F.length(between[i])
        end = start + F.length(found[i])
        value = F.regexp_extract(found[i], pattern, group) if group else found[i]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), empty, add, lambda s: s["spans"])).otherwise(none)


def candidates(text: Column) -> Column:
    """All candidates of a text, each kind from left to right without overlaps."""
    assigned = F.filter(_matches(text, "assign", ASSIGN, 1), lambda s: F.length(s["value"]) >= ASSIGNED_CHARS)
    return F.concat(assigned, _matches(text, "access", ACCESS), _matches(text, "hex", HEX), _matches(text, "issued", ISSUED))


def _surroundings(text: Column, start: Column, end: Column) -> Column:
    """Samples of the three-word phrases around a span; nearly equal surroundings share most of them."""
    before = F.substr(text, F.greatest(start - SURROUNDINGS, F.lit(0)) + 1, F.least(start, F.lit(SURROUNDINGS)))
    around = F.concat_ws(" ", before, F.substr(text, end + 1, F.lit(SURROUNDINGS)))
    words = F.array_remove(F.split(F.lower(around), r"[^\p{L}]+"), "")
    phrases = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 2, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, 3)))
    sampled = lambda h: F.array(*[F.array_min(F.transform(h, lambda x: F.xxhash64(x, F.lit(k)))) for k in range(SAMPLES)])
    # Each transform over a single element computes its argument once.
    return F.transform(F.transform(F.array(words), phrases), sampled)[0]


def _holders(spans: DataFrame) -> DataFrame:
    """``owners`` and ``repositories`` of each value, copies of a document counted once.

    Owners that only have copies of what the value's main owner has are none of their own.
    """
    held = spans.groupBy("s.value_hash", "row", "owner", "repository").agg(F.min_by("s.around", "s.start").alias("around"))
    # One step per level: what an owner or a repository has many times shrinks before anything meets by value.
    owned = held.select("value_hash", "owner").distinct().groupBy("value_hash").agg(F.count("*").alias("all_owners"))
    kept = held.select("value_hash", "repository").distinct().groupBy("value_hash").agg(F.count("*").alias("all_repositories"))
    texts = held.select("value_hash", "owner", F.posexplode("around").alias("sample", "text")).distinct()
    most = (texts.groupBy("value_hash", "sample", "owner").agg(F.count("*").alias("n"))
            .groupBy("value_hash", "sample").agg(F.max("n").alias("most")))
    apart = texts.select("value_hash", "sample", "text").distinct().groupBy("value_hash", "sample").agg(F.count("*").alias("texts"))
    middle = lambda c: F.sort_array(F.collect_list(c))[SAMPLES // 2]
    counted = (apart.join(most, ["value_hash", "sample"]).groupBy("value_hash")
               .agg(middle(F.col("texts")).alias("texts"), middle(1 + F.col("texts") - F.col("most")).alias("apart")))
    return (counted.join(owned, "value_hash").join(kept, "value_hash")
            .select("value_hash", F.least("all_owners", "apart").alias("owners"), F.least("all_repositories", "texts").alias("repositories")))


def secret_scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 2, example_repositories: int = 10) -> DataFrame:
    """Credentials of every document, told apart by corpus-wide ownership.

    Returns one row per input row: ``doc_id`` and ``secrets``, an array of ``kind,
    start, end, value_hash, owners, repositories, live`` ordered by start, then
    kind (assign, access, hex, issued). ``owners`` and ``repositories`` count
    distinct holders of the value in the whole corpus, those with copies of one
    document once. With fewer than ``example_owners`` owners and fewer than
    ``example_repositories`` repositories it is ``live``. Values themselves are not returned.

    Null and empty texts have no candidates. A null owner is an owner of its own.
    Equal rows get equal results.
    """
    found = stored(
        docs.select("doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"),
                    F.xxhash64("doc_id", "text", owner, repository).alias("row"), text_or_empty().alias("text"), candidates(text_or_empty()).alias("spans"))
        .withColumn("spans", F.transform("spans", lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(s["value"]).alias("value_hash"),
            _surroundings(F.col("text"), s["start"], s["end"]).alias("around")))).drop("text"), "secret-candidates")
    spans = found.where(F.size("spans") > 0).select("row", "owner", "repository", F.explode("spans").alias("s"))
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    order = F.array_position(F.array(*map(F.lit, [*BASE_KINDS, "issued"])), F.col("s.kind"))
    secret = F.struct(F.col("s.start").alias("start"), order.alias("order"), F.col("s.kind").alias("kind"), F.col("s.end").alias("end"),
                      F.col("value_hash"), "owners", "repositories", live.alias("live"))
    by_row = (spans.select("row", F.col("s").dropFields("around").alias("s"), "s.value_hash").distinct().join(_holders(spans), "value_hash")
              .groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets")))
    return (found.select("doc_id", "row").join(by_row, "row", "left")
            .select("doc_id", F.transform(F.coalesce("secrets", F.array().cast(by_row.schema["secrets"].dataType)), lambda s: F.struct(
                *[s[c].alias(c) for c in ("kind", "start", "end", "value_hash", "owners", "repositories", "live")])).alias("secrets")))
