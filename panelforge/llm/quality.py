"""Text quality by pairwise ranking.

A Bradley-Terry model gives every text a score such that the chance that one text
is preferred to another is the logistic function of the difference of their scores.
The score is linear in measures of style, so fitting it is a logistic regression without
intercept on feature differences of preference pairs. A quantile of the scores of
known texts then separates good from bad ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.operators.ranking import global_positions

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SMALL = CAPITALS.lower()
DIGITS = b"0123456789"
SENTENCE_MARKS = b".,;:'\"()-"
LOUD_MARKS = b"!?"
SPACES = b" \t\r\n\x0b\x0c"
SYMBOLS = bytes(c for c in range(33, 127) if c not in CAPITALS + SMALL + DIGITS + SENTENCE_MARKS + LOUD_MARKS)

MEASURES = ["words", "variety", "repeats", "pair_variety", "word_length", "capitals", "digits", "sentence_marks", "loud_marks", "symbols", "loose_marks"]


def measure(text: str) -> list[float]:
    """``MEASURES`` of one whole text: its length, how varied its words are, and shares of kinds of characters and words.

    A text without words has 0 everywhere.
    """
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    data, n = text.encode("utf-8", "replace"), len(words)
    count = lambda some: len(data) - len(data.translate(None, some))
    small, capitals, spaces = count(SMALL), count(CAPITALS), count(SPACES)
    marks = {name: count(some) for name, some in (("digits", DIGITS), ("sentence", SENTENCE_MARKS), ("loud", LOUD_MARKS), ("symbols", SYMBOLS))}
    lone = sum(1 for w in words if len(w) == 1 and not w.isalnum())
    # Square roots tell a few odd characters from none, and many from very many.
    share = lambda part, whole: (part / max(whole, 1)) ** 0.5
    pairs = len(set(zip(words, words[1:]))) if n > 1 else 1
    return [np.log1p(n), np.log1p(len(set(words))) / np.log1p(n), share(sum(map(eq, words, words[1:])), n), np.log1p(pairs) / np.log1p(max(n - 1, 1)),
            np.log1p((len(data) - spaces) / n), share(capitals, capitals + small), share(marks["digits"], len(data)), share(marks["sentence"], n),
            share(marks["loud"], n), share(marks["symbols"], n), share(lone, n)]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``MEASURES`` of a text column; null counts as empty."""
    for batch in texts:
        yield pa.array([measure(t.as_py() or "") for t in batch], pa.list_(pa.float64()))


def _slopes(difference: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """First and second derivatives of the logistic loss of the feature differences, in one matrix."""
    doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
    return np.vstack([-difference.T @ doubt, (difference * (doubt * (1 - doubt))[:, None]).T @ difference])


def _newton(slopes: Callable[[np.ndarray], np.ndarray], size: int, penalty: float) -> np.ndarray:
    weights = np.zeros(size)
    for _ in range(50):
        found = slopes(weights)
        step = np.linalg.solve(found[1:] + penalty * np.eye(size), found[0] + penalty * weights)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit_preferences(better: np.ndarray, worse: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of the Bradley-Terry model from pairs: row i of ``better`` was preferred to row i of ``worse``.

    Newton steps on the logistic loss of the feature differences, with ``penalty`` / 2 times the squared weights.
    """
    return _newton(lambda weights: _slopes(better - worse, weights), better.shape[1], penalty)


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def fit_preference_rows(pairs: DataFrame, size: int, penalty: float = 1.0) -> np.ndarray:
    """:func:`fit_preferences` over a table of pairs: ``difference`` has the ``size`` features of the better text less those of the worse.

    Each Newton step is one pass that adds up the derivatives per task.
    """
    def slopes(weights: np.ndarray) -> np.ndarray:
        def partial(batches):
            total = sum((_slopes(_matrix(b, "difference"), weights) for b in batches if len(b)), np.zeros((size + 1, size)))
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

        parts = pairs.select("difference").mapInArrow(partial, "sums array<double>").toArrow().column("sums").to_pylist()
        return np.sum(parts, axis=0).reshape(size + 1, size)

    return _newton(slopes, size, penalty)


def middle_quantile(values: DataFrame, column: str, share: float) -> float:
    """The exact quantile of a column without nulls, halfway between its neighbours where it lies between two rows.

    A sketch bounds the range around it, and only the distinct values in that range are collected.
    """
    n = values.count()
    place, margin = share * (n - 1), 1e-3 + 2 / n
    low, high = values.select(F.percentile_approx(column, [max(0.0, share - margin), min(1.0, share + margin)], 10000)).first()[0]
    before = values.where(F.col(column) < low).count()
    near = values.where(F.col(column).between(low, high)).groupBy(column).count().orderBy(column).collect()
    ends = before + np.cumsum([r["count"] for r in near])
    return float(np.mean([near[int(np.searchsorted(ends, at, side="right"))][0] for at in (np.floor(place), np.ceil(place))]))


@dataclass
class QualityModel:
    """Weights of the measures, their centre and scale, and the score that separates good from bad texts.

    ``at_cut`` is the published score of a text exactly at that border.
    """

    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    cut: float
    at_cut: float

    def rank(self, rows: np.ndarray) -> np.ndarray:
        """Bradley-Terry scores of rows of measures."""
        return (rows - self.centre) / self.scale @ self.weights

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1: the logistic function of the distance from the border, which itself gets ``at_cut``."""
        start = np.log(self.at_cut / (1 - self.at_cut))
        return 1 / (1 + np.exp(-np.clip(self.rank(rows) - self.cut + start, -500, 500)))

    def score(self, text: str | Column) -> Column:
        """Scores of a text column, each over the whole text."""
        model = self

        @F.arrow_udf(T.DoubleType())
        def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                rows = np.array([measure(t.as_py() or "") for t in batch]).reshape(-1, len(MEASURES))
                yield pa.array(model.chance(rows), pa.float64())

        return scored(text)


def _preference_pairs(known: DataFrame, good: int, bad: int, rounds: int) -> DataFrame:
    """``difference`` of ``level`` for pairs of a good and a bad text. Rows are numbered per label in the order of a hash of their id.

    A shift per round pairs every text of the larger class with others each time.
    """
    placed = global_positions(known, F.shiftright(F.xxhash64("doc_id"), 54), [F.xxhash64("doc_id"), F.col("doc_id")], ["label"])
    shift, more_good = F.col("round") * (1 + bad // rounds), good >= bad
    many = placed.where(F.col("label") == int(more_good)).select(F.col("level").alias("own"), "position", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    partner = F.pmod(F.col("position") + shift, F.lit(bad)) if more_good else F.pmod(F.col("position") - shift, F.lit(bad)) % good
    few = placed.where(F.col("label") == int(not more_good)).select(F.col("level").alias("other"), F.col("position").alias("partner"))
    pairs = many.select("own", partner.alias("partner")).join(few, "partner")
    better, worse = ("own", "other") if more_good else ("other", "own")
    return pairs.select(F.zip_with(better, worse, lambda a, b: a - b).alias("difference"))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rounds: int = 8, at_cut: float = 0.7) -> QualityModel:
    """Learn from documents that ``labels`` names by doc_id and marks 1 (good) or 0 (bad) in the column ``label``.

    All labelled documents are learned from. Each good one is preferred to ``rounds`` bad ones and each bad one loses to
    ``rounds`` good ones, so both classes count alike however rare one is. The border is the quantile of all their scores
    below which the share of bad ones lies. Null ids, other labels and labels without a document are left out, and a repeated
    id counts once. If all labels are alike there are no pairs: every text then gets ``at_cut`` if they are good, and half of
    it otherwise.
    """
    marked = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
              .groupBy("doc_id").agg(F.max("label").alias("label")))
    # Texts are measured where they are read, so that only their measures are exchanged.
    known = (docs.select("doc_id", measures(F.col("text").cast("string")).alias("m")).join(marked, "doc_id")
             .groupBy("doc_id", "label").agg(F.min("m").alias("m")).persist())
    size = len(MEASURES)
    stats = known.agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("good"), F.array(*[F.avg(F.col("m")[i]) for i in range(size)]).alias("centre"),
                      F.array(*[F.stddev_pop(F.col("m")[i]) for i in range(size)]).alias("scale")).first()
    if stats.good in (0, stats.n):
        known.unpersist()
        border = 0.0 if stats.good else np.log(at_cut / (1 - at_cut)) - np.log(at_cut / (2 - at_cut))
        return QualityModel(np.zeros(size), np.zeros(size), np.ones(size), border, at_cut)
    centre, scale = np.array(stats.centre), np.array(stats.scale)
    # A measure that is the same everywhere may differ from its mean by rounding.
    scale[scale < 1e-12] = 1
    level = F.array(*[(F.col("m")[i] - float(centre[i])) / float(scale[i]) for i in range(size)])
    levels = known.select("doc_id", "label", level.alias("level"))
    pairs = _preference_pairs(levels, stats.good, stats.n - stats.good, rounds).persist()
    weights = fit_preference_rows(pairs, size)
    pairs.unpersist()
    rank = sum((F.col("level")[i] * float(weights[i]) for i in range(size)), F.lit(0.0))
    cut = middle_quantile(levels.select(rank.alias("rank")), "rank", 1 - stats.good / stats.n)
    known.unpersist()
    return QualityModel(weights, centre, scale, cut, at_cut)
