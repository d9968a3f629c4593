"""Language of every word of a text, by a linear-chain conditional random field.

Each word scores each language by its affixes, character n-grams and itself (a
learned lexicon); learned transitions make neighbours agree, so that a foreign
phrase is labelled as one and a stray look-alike word is not. Forward-backward
gives each word's probabilities. A text's language is the one with the highest
mean probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 15
SEQUENCE = 64  # words that are decoded together; a longer text is several sequences
WORDS_PER_STEP = 1 << 17
MEMO_WORDS = 1 << 18

LABELS = "struct<lang:string,score:double,certainty:double,runs:array<struct<lang:string,words:int>>>"
_LABELS = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("certainty", pa.float64()),
                     ("runs", pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())])))])


def word_features(word: str) -> list[int]:
    """Hashed features: the word, its first and last one to three letters, and its letter trigrams."""
    marked = f"^{word}$"
    parts = [f"={word}", *(f"<{word[:i]}" for i in (1, 2, 3)), *(f">{word[-i:]}" for i in (1, 2, 3))]
    parts += [marked[i:i + 3] for i in range(len(marked) - 2)]
    return [crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts]


def _emissions(words: list[str], weights: np.ndarray) -> np.ndarray:
    features = [word_features(w) for w in words]
    starts = np.cumsum([0, *map(len, features)])[:-1]
    return np.add.reduceat(weights[np.concatenate(features)], starts, axis=0) if words else np.empty((0, weights.shape[1]))


def posteriors(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``scores`` is sequence x position x label and padded at the end. Returns
    the label probabilities and the expected number of each transition.
    """
    count, size, labels = scores.shape
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(own), np.ones_like(own)
    forward[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, size):
        now = forward[:, t - 1] @ step * own[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((labels, labels))
    for t in range(size - 2, -1, -1):
        inside = (t + 1 < lengths)[:, None]
        ahead = own[:, t + 1] * backward[:, t + 1]
        joint = forward[:, t] @ step * ahead
        pairs += step * ((forward[:, t] * inside / joint.sum(axis=1, keepdims=True)).T @ ahead)
        now = ahead @ step.T
        backward[:, t] = np.where(inside, now / now.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), pairs


@dataclass
class WordLabeller:
    """A fitted field: languages, feature weights and transition weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, texts: list[tuple[str, str]], steps: int = 60, rate: float = 0.15, seed: int = 7) -> WordLabeller:
        """Fit on (text, language) rows.

        A row labels all of its words. Training sequences are spliced from
        phrases of different rows, so that the transitions see both how long
        a language lasts and how it changes.
        """
        languages = sorted({lang for _, lang in texts})
        rng = np.random.default_rng(seed)
        phrases, vocabulary = [], {}
        for text, lang in texts:
            ids = [vocabulary.setdefault(w, len(vocabulary)) for w in WORD.findall(text.lower())]
            at = 0
            while at < len(ids):
                size = int(rng.integers(8, 2 * SEQUENCE))
                phrases.append((ids[at:at + size], languages.index(lang)))
                at += size
        if not phrases:
            return cls(languages, np.zeros((FEATURES, max(1, len(languages)))), np.zeros((max(1, len(languages)),) * 2))
        order = rng.permutation(len(phrases))
        words = np.concatenate([phrases[i][0] for i in order])
        truth = np.concatenate([np.full(len(phrases[i][0]), phrases[i][1]) for i in order])
        count, labels = -(-len(words) // SEQUENCE), len(languages)
        lengths = np.full(count, SEQUENCE)
        lengths[-1] = len(words) - (count - 1) * SEQUENCE
        features = [word_features(w) for w in vocabulary]
        starts, flat = np.cumsum([0, *map(len, features)])[:-1], np.concatenate(features)
        sizes = np.diff(np.r_[starts, len(flat)])
        same = np.flatnonzero(np.arange(1, len(words)) % SEQUENCE)
        seen = np.zeros((labels, labels))
        np.add.at(seen, (truth[same], truth[same + 1]), 1)

        weights, transitions = np.zeros((FEATURES, labels)), np.zeros((labels, labels))
        squares = [np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)]
        for _ in range(steps):
            by_word = np.add.reduceat(weights[flat], starts, axis=0)
            scores = np.zeros((count * SEQUENCE, labels))
            scores[:len(words)] = by_word[words]
            p, pairs = posteriors(scores.reshape(count, SEQUENCE, labels), lengths, transitions)
            p = p.reshape(-1, labels)[:len(words)]
            p[np.arange(len(words)), truth] -= 1
            by_word = np.stack([np.bincount(words, p[:, k], len(vocabulary)) for k in range(labels)], axis=1)
            spread = np.repeat(by_word, sizes, axis=0)
            gradient = np.stack([np.bincount(flat, spread[:, k], FEATURES) for k in range(labels)], axis=1) / len(words)
            for x, g, s in ((weights, gradient + 1e-7 * weights, squares[0]), (transitions, (pairs - seen) / len(words), squares[1])):
                s += g * g
                x -= rate * g / np.sqrt(s)
        return cls(languages, weights.astype(np.float32), transitions)

    def label(self, texts: list[str | None]) -> list[dict]:
        """Language, score and runs of equally labelled words of each text."""
        memo = self.__dict__.setdefault("_memo", _Memo(self.weights))
        totals, sizes = np.zeros((len(texts), max(1, len(self.languages)))), np.zeros(len(texts), dtype=np.int64)
        peaks = np.zeros(len(texts))
        runs: list[list[dict]] = [[] for _ in texts]
        pieces: list[tuple[int, list[str]]] = []

        def decode():
            # Sequences of all pieces are decoded together; each piece starts a new one.
            lengths = [len(words) for _, words in pieces]
            first = np.cumsum([0, *[-(-n // SEQUENCE) for n in lengths]])
            at = np.concatenate([f * SEQUENCE + np.arange(n) for f, n in zip(first, lengths)])
            scores = np.zeros((first[-1] * SEQUENCE, len(self.languages)))
            scores[at] = memo.scores([w for _, words in pieces for w in words])
            filled = np.bincount(at // SEQUENCE, minlength=first[-1])
            p = posteriors(scores.reshape(first[-1], SEQUENCE, -1), filled, self.transitions)[0].reshape(scores.shape)[at]
            best, start = p.argmax(axis=1), 0
            for (i, _), n in zip(pieces, lengths):
                own = best[start:start + n]
                totals[i] += p[start:start + n].sum(axis=0)
                peaks[i] += p[start:start + n].max(axis=1).sum()
                ends = np.r_[np.flatnonzero(own[1:] != own[:-1]) + 1, n]
                runs[i] += [{"lang": self.languages[own[e - 1]], "words": int(k)} for e, k in zip(ends, np.diff(np.r_[0, ends]))]
                start += n
            pieces.clear()

        waiting = 0
        for i, text in enumerate(texts):
            words = WORD.findall((text or "").lower())
            if not self.languages or not any(c.isalpha() for w in words for c in w):
                continue
            sizes[i] = len(words)
            for at in range(0, len(words), WORDS_PER_STEP):
                pieces.append((i, words[at:at + WORDS_PER_STEP]))
                waiting += len(pieces[-1][1])
                if waiting >= WORDS_PER_STEP:
                    decode()
                    waiting = 0
        if pieces:
            decode()
        top = totals.argmax(axis=1)
        return [{"lang": self.languages[top[i]], "score": min(1.0, float(totals[i, top[i]] / n)),
                 "certainty": min(1.0, float(peaks[i] / n)), "runs": runs[i]} if n
                else {"lang": UNKNOWN, "score": 0.0, "certainty": 0.0, "runs": []} for i, n in enumerate(sizes)]


class _Memo(dict):
    """Summed feature weights of the words met so far."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.rows = weights, np.empty((0, weights.shape[1]))

    def scores(self, words: list[str]) -> np.ndarray:
        if len(self) > MEMO_WORDS:
            self.clear()
            self.rows = self.rows[:0]
        if new := [w for w in dict.fromkeys(words) if w not in self]:
            self.rows = np.concatenate([self.rows, _emissions(new, self.weights)])
            self.update(zip(new, range(len(self), len(self) + len(new))))
        return self.rows[np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))]


def training_sample(labelled: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """At most ``per_language`` texts of each language, chosen by a hash of the text."""
    slot = F.xxhash64("text")
    rows = labelled.where("text is not null and lang is not null").select(F.col("text").cast("string"), "lang", slot.alias("h"))
    # One text per slot and language; the shuffle carries hashes only.
    chosen = rows.groupBy("lang", F.pmod("h", F.lit(per_language))).agg(F.min("h").alias("h")).select("h").distinct()
    hashes = [r.h for r in chosen.collect()]
    return [(r.text, r.lang) for r in rows.where(F.col("h").isin(hashes)).dropDuplicates(["h"]).orderBy("h").collect()]


def fit_language_labeller(labelled: DataFrame, per_language: int = 150) -> WordLabeller:
    """Fit on a bounded sample of rows with ``text`` and ``lang``.

    ``per_language`` bounds the texts of each language that reach the driver.
    Rows with a null text or lang are not learned from. Without any row, every
    text is later labelled ``und``.
    """
    return WordLabeller.fit(training_sample(labelled, per_language))


def language_of(labeller: WordLabeller, spark):
    """A column function from text to ``lang``, ``score``, ``certainty`` and ``runs``, the languages of its words in order.

    ``score`` is the share of the text that ``lang`` has, ``certainty`` how sure the
    language of a word is on average, whichever it is; both are from 0 to 1.
    Null texts and texts without a letter are ``und`` with score 0. Nothing but
    the text decides; very long texts are labelled whole, in sequences.
    """
    shared = spark.sparkContext.broadcast(labeller)

    @F.arrow_udf(LABELS)
    def label(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(shared.value.label(batch.to_pylist()), _LABELS)

    return lambda text: label((F.col(text) if isinstance(text, str) else text).cast("string"))


def keep_identified(docs: DataFrame, label, min_certainty: float = 0.5) -> DataFrame:
    """Rows whose words have recognised languages with at least ``min_certainty``; other columns are untouched.

    A text may mix languages in any shares.
    """
    found: Column = label("text")
    return docs.withColumn("language_found", found).where(
        (F.col("language_found.lang") != UNKNOWN) & (F.col("language_found.certainty") >= min_certainty)).drop("language_found")
