"""Mix documents to target weights of domains that they belong to softly.

A classifier learned from labelled documents gives each document a probability
per domain. Each document then gets a rate, how often it is used, such that the
expected tokens per domain match the targets: a least-squares problem with one
nonnegative unknown per document. Its dual has one unknown per domain and is solved
by Newton steps. A step needs only totals of the domains and of their pairs, so it is
one small aggregation over the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.tables import stored, text_or_empty

# Words that tell domains apart, at most; this bounds the model and what the driver holds.
VOCABULARY = 2000

STYLE = ["mix_letters", "mix_capitals", "mix_variety"]


def _tokens(text: str = "text") -> Column:
    spaced = text_or_empty(text)
    for space in "\n\r\t":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def _with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with its distinct words and three measures of style.

    These are the share of letters among the characters, the share of capitals among the
    letters, and how varied the words are: the logarithm of the distinct words over
    that of all words, which hardly depends on the length of the text. A text without words gets 0, 0 and 1.
    """
    text = text_or_empty("text")
    every = docs.withColumn("mix_all", F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")).withColumn("mix_words", F.array_distinct("mix_all"))
    letters = F.length(F.array_join("mix_all", ""))
    capitals = F.size(F.split(text, r"\p{Lu}")) - 1
    variety = F.log1p(F.size("mix_words")) / F.log1p(F.size("mix_all"))
    return (every.withColumn("mix_letters", letters / F.greatest(F.length(text), F.lit(1)))
            .withColumn("mix_capitals", capitals / F.greatest(letters, F.lit(1)))
            .withColumn("mix_variety", F.when(F.size("mix_all") > 0, variety).otherwise(1.0)).drop("mix_all"))


@dataclass
class DomainModel:
    """A fitted classifier and the names of its classes; without labelled documents there is no classifier."""

    domains: list[str]
    model: PipelineModel | None

    def memberships(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``mix_tokens`` and ``mix_domains``, the probability of each domain in order.

        A domain without labelled documents has probability 0. If none has any, all are equally likely.
        """
        size = len(self.domains)
        if self.model is None:
            return docs.withColumn("mix_tokens", _tokens()).withColumn("mix_domains", F.array_repeat(F.lit(1.0 / size), size))
        rows = self.model.transform(_with_features(docs))
        known = vector_to_array("mix_probability")
        # The classifier ends with the last domain that it has seen.
        every = F.concat(known, F.array_repeat(F.lit(0.0), size - self.model.stages[-1].numClasses))
        return (rows.withColumn("mix_tokens", _tokens()).withColumn("mix_domains", every)
                .drop("mix_words", *STYLE, "mix_found", "mix_features", "mix_raw", "mix_probability", "mix_best"))


def _telling_words(learned: DataFrame, sizes: dict[float, int], domains: int) -> list[str]:
    """Words whose presence depends most on the domain, by the chi-square statistic of the best domain.

    ``sizes`` counts the rows of each label.
    """
    total = sum(sizes.values())
    counts = (learned.select("mix_label", F.explode("mix_words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), *[F.count_if(F.col("mix_label") == d).alias(f"n{d}") for d in range(domains)])
              .where((F.col("n") >= 5) & (F.col("n") < total)))

    def dependence(d: int) -> Column:
        share = sizes.get(d, 0) / total
        if share in (0, 1):
            return F.lit(0.0)
        n = F.col("n")
        return F.pow(F.col(f"n{d}") - n * share, 2) * total / (n * (total - n) * share * (1 - share))

    best = counts.withColumn("dependence", F.greatest(F.lit(0.0), F.lit(0.0), *map(dependence, range(domains))))
    # 15 is passed by chance about once in 10,000 words.
    top = best.where("dependence > 15").orderBy(F.desc("dependence"), "word").limit(VOCABULARY)
    return [r["word"] for r in top.select("word").collect()]


def fit_domains(docs: DataFrame, labels: DataFrame, domain: Column, domains: list[str], sample: int = 6000) -> DomainModel:
    """Learn domains from documents that ``labels`` names by doc_id.

    ``domain`` is an expression over ``labels``; rows where it is null or not in
    ``domains`` are left out. At most ``sample`` labelled documents are learned from,
    chosen by a hash of their id. The classifier sees which of the words that tell the
    domains apart a text holds, and its style.
    """
    known = (labels.select("doc_id", (F.array_position(F.array(*map(F.lit, domains)), domain) - 1).cast("double").alias("mix_label"))
             .where("doc_id is not null and mix_label >= 0").dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # The sample size bounds what is broadcast. Only the texts that meet it are cut into words.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    learned = stored(_with_features(rows).select("mix_words", *STYLE, "mix_label"), "labelled-words").repartition(8).cache()
    sizes = {r["mix_label"]: r["count"] for r in learned.groupBy("mix_label").count().collect()}
    if not sizes:
        return DomainModel(domains, None)
    words = _telling_words(learned, sizes, len(domains))
    steps = [VectorAssembler(inputCols=STYLE, outputCol="mix_features")]
    if words:
        found = CountVectorizerModel.from_vocabulary(words, inputCol="mix_words", outputCol="mix_found").setBinary(True)
        steps = [found, VectorAssembler(inputCols=["mix_found", *STYLE], outputCol="mix_features")]
    regression = LogisticRegression(featuresCol="mix_features", labelCol="mix_label", probabilityCol="mix_probability", rawPredictionCol="mix_raw",
                                    predictionCol="mix_best", family="multinomial", regParam=0.001, maxIter=50)
    model = regression.fit(PipelineModel(steps).transform(learned))
    learned.unpersist()
    return DomainModel(domains, PipelineModel([*steps, model]))


@dataclass
class Mixture:
    """How strongly each domain raises or lowers the rate of a document that belongs to it."""

    pulls: list[float]
    least: float
    expected: dict[str, float]
    targets: dict[str, float]

    def rate(self, memberships: str | Column = "mix_domains") -> Column:
        p = F.col(memberships) if isinstance(memberships, str) else memberships
        return F.greatest(F.lit(self.least), F.lit(1.0) + sum(p[d] * F.lit(pull) for d, pull in enumerate(self.pulls)))


def _totals(members: DataFrame, pulls: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Expected tokens per domain, how they answer to each pull, and the potential that they are the slope of."""
    size = len(pulls)
    p, t, free = F.col("mix_domains"), F.col("mix_tokens"), F.col("free")
    rate, moves = F.greatest(F.lit(least), free), (free > least).cast("double")
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [t * rate * p[d] for d in range(size)] + [t * moves * p[i] * p[j] for i, j in pairs] + [t * rate * (free - rate / 2)]
    rows = members.select("mix_domains", "mix_tokens", (F.lit(1.0) + sum(p[d] * F.lit(float(x)) for d, x in enumerate(pulls))).alias("free"))
    found = np.array(rows.agg(*[F.coalesce(F.sum(s), F.lit(0.0)).alias(f"s{i}") for i, s in enumerate(sums)]).first(), dtype=float)
    answers = np.zeros((size, size))
    for (i, j), x in zip(pairs, found[size:-1]):
        answers[i, j] = answers[j, i] = x
    return found[:size], answers, found[-1]


def fit_mixture(members: DataFrame, domains: list[str], weights: dict[str, float], relative: bool = False, least: float = 0.0,
                tolerance: float = 1e-3, hold: float = 1e-5) -> Mixture:
    """Rates that bring the expected tokens of each domain to its share of the mixture.

    ``members`` has ``mix_tokens`` and ``mix_domains``. With ``relative``, the
    ``weights`` multiply the tokens a domain has: 1 keeps it, 0 removes it.
    Otherwise they are the wanted token shares, and the size
    of the mixture follows: as large as needed for every
    wanted domain to keep all it has, so that scarce domains are repeated and only
    unwanted ones are thinned out. No rate is below ``least``; where that is above 0, the
    mixture of wanted shares grows as far as it must.

    Stops when no domain is off by more than ``tolerance`` of the mixture, or at the
    optimum: soft memberships can put a target out of reach. ``hold`` is the weight of
    rates near 1 against errors of the domains, which makes the optimum unique.
    """
    wanted = np.array([weights.get(d, 0.0) for d in domains])
    pulls = np.zeros(len(domains))
    now, answers, potential = _totals(members, pulls, least)
    have, known = now, now > 0
    scale = max((h / w for h, w in zip(have, wanted) if w > 0), default=0.0)
    targets = wanted * have if relative else wanted * scale
    holds = hold * np.where(known, have, 1.0)
    grows = least > 0 and not relative and bool((wanted * known).any())
    if grows:
        wanted = wanted * known
    # Pulls that are orthogonal to the wanted shares leave the size of the mixture open.
    ways = np.linalg.svd(wanted[None, :])[2][1:].T if grows else np.eye(len(domains))
    aims = lambda: wanted / wanted.sum() * now.sum() if grows else targets
    fixed = np.where(known & (not grows), targets, 0.0)
    while ways.size and known.any():
        off = np.abs(now - aims())[known].max()
        slope = ways.T @ (now - fixed + holds * pulls)
        if off <= tolerance * aims().sum() or np.abs(slope).max() <= 0.01 * tolerance * have.sum():
            break
        # A Newton step, halved until it gains.
        step = ways @ np.linalg.solve(ways.T @ (answers + np.diag(holds)) @ ways, -slope)
        worth = lambda x, reached: reached - fixed @ x + holds @ (x * x) / 2
        before, gain, part = worth(pulls, potential), slope @ (ways.T @ step), 1.0
        while part > 1e-6:
            tried = pulls + part * step
            found = _totals(members, tried, least)
            if worth(tried, found[2]) <= before + 1e-4 * part * gain:
                break
            part /= 2
        else:
            break
        pulls, (now, answers, potential) = tried, found
    return Mixture(pulls.tolist(), least, dict(zip(domains, now.tolist())), dict(zip(domains, aims().tolist())))


def copies(rate: Column, *keys: str) -> Column:
    """How often a row is used: its rate rounded up or down by a hash of ``keys``, so that the mean is the rate.

    Rates within a tenth of a whole number are that number, so that a document
    which should simply stay does.
    """
    near = F.when(F.abs(rate - F.round(rate)) <= 0.1, F.round(rate)).otherwise(rate)
    return F.floor(near + F.pmod(F.xxhash64(*keys), F.lit(1 << 20)) / float(1 << 20)).cast("int")


def document_rates(docs: DataFrame, model: DomainModel, weights: dict[str, float]) -> DataFrame:
    """``doc_id, tokens, domains`` (probability by name)``, rate`` and ``copies`` of every document.

    Null and empty texts have no tokens and do not weigh; they get a rate like any
    other. Repeated rows are rated alike.
    """
    members = stored(model.memberships(docs.select("doc_id", "text")).select("doc_id", "mix_tokens", "mix_domains"), "memberships")
    mixture = fit_mixture(members, model.domains, weights)
    names = F.array(*map(F.lit, model.domains))
    return (members.withColumn("rate", mixture.rate())
            .select("doc_id", F.col("mix_tokens").alias("tokens"), F.map_from_arrays(names, "mix_domains").alias("domains"), "rate",
                    copies(F.col("rate"), "doc_id").alias("copies")))


def _wanted_only(members: DataFrame, domains: list[str], weights: dict[str, float]) -> DataFrame:
    """Rows that belong to a domain with a weight at least as much as to any other, and how they belong to those domains."""
    p = F.col("mix_domains")
    wanted = F.array(*[p[i] if weights.get(d, 0.0) > 0 else F.lit(0.0) for i, d in enumerate(domains)])
    total = F.aggregate(wanted, F.lit(0.0), lambda a, b: a + b)
    return members.where(F.array_max(wanted) >= F.array_max(p)).where(total > 0).withColumn("mix_domains", F.transform(wanted, lambda x: x / total))


def mixed(docs: DataFrame, model: DomainModel, weights: dict[str, float], relative: bool = False, keep: bool = False) -> DataFrame:
    """``docs`` mixed to ``weights``: rows are repeated or left out as their rate says; columns are unchanged.

    With ``keep``, only documents whose likeliest domain has no weight are left out. All
    others stay at least once, and the shares come about by repeating the scarce ones.
    """
    members = stored(model.memberships(docs), "memberships")
    if keep:
        members = _wanted_only(members, model.domains, weights)
    mixture = fit_mixture(members, model.domains, weights, relative, least=1.0 if keep else 0.0)
    times = F.array_repeat(F.lit(1), copies(mixture.rate(), "doc_id"))
    return members.withColumn("mix_copy", F.explode(times)).select(*docs.columns)
