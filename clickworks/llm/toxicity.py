"""Toxicity scores by weak supervision.

Many weak voters look at each document: terms (words and word beginnings) that toxic
documents use far more often, and patterns such as shouting. A generative model of their
votes estimates how reliable each voter is and which voters repeat each other, and from
this how likely each sample document is to be toxic. A linear classifier learns these
likelihoods and scores the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworks.llm.tables import map_batches, texts_of
from clickworks.runtime import materialize

#: Labelled documents that the model is fitted on, at most; a seeded random choice.
MOST_SAMPLED = 20_000
LEAST_TOXIC_DOCS = 4
LEAST_LIFT = 8.0
#: How far a given label is believed.
LABEL_TRUST = 0.97
THRESHOLD = 0.7
PREFIXES = (4, 5, 6)

_WORD = re.compile(r"\w+")
PATTERNS = {
    "shouting": lambda text, words: sum(w.isupper() for w in words) > 0.3 * len(words),
    "exclamations": lambda text, words: text.count("!") > 0.05 * len(words),
    "addressed": lambda text, words: re.search(r"\byou(?:'re| are)? (?:a |an |such a )?\w+[!?]", text, re.IGNORECASE) is not None,
}


def document_terms(text: str) -> set[str]:
    """The different words of a text in lower case, and their beginnings marked with `*`."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in PREFIXES))


def term_counts(sample: DataFrame) -> DataFrame:
    """(term, toxic, clean): in how many toxic and other documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for label, text in zip(batch.column("toxic").to_pylist(), texts_of(batch)):
                found[label].update(document_terms(text))
            terms = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_pydict(
                {"term": terms, "toxic": [found[1][t] for t in terms], "clean": [found[0][t] for t in terms]}
            )

    partial = sample.select("toxic", "text").mapInArrow(count, "term string, toxic bigint, clean bigint")
    return partial.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def toxic_terms(sample: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """The terms that are at least LEAST_LIFT times as frequent in toxic documents, the most telling first."""
    in_toxic, in_clean = (F.col("toxic") + 0.5) / (n_toxic + 1), (F.col("clean") + 0.5) / (n_clean + 1)
    telling = (
        term_counts(sample)
        .where(F.col("toxic") >= LEAST_TOXIC_DOCS)
        .where(in_toxic >= LEAST_LIFT * in_clean)
        .orderBy((F.log(in_toxic / in_clean) * F.sqrt("toxic")).desc(), "term")
    )
    return [row["term"] for row in telling.select("term").collect()]


class Voters:
    """Finds which terms and patterns a text has."""

    def __init__(self, terms: list[str]):
        self.size = len(terms) + len(PATTERNS)
        self.words = {t: i for i, t in enumerate(terms) if t[-1] != "*"}
        self.starts = {n: {t[:-1]: i for i, t in enumerate(terms) if t[-1] == "*" and len(t) == n + 1} for n in PREFIXES}
        self.patterns = list(enumerate(PATTERNS.values(), len(terms)))

    def votes(self, text: str) -> list[int]:
        words = _WORD.findall(text)
        different = {w.lower() for w in set(words)}
        found = [self.words[w] for w in different & self.words.keys()]
        for n, starts in self.starts.items():
            if starts:
                found += [starts[w] for w in {w[:n] for w in different if len(w) > n} & starts.keys()]
        return found + [i for i, pattern in self.patterns if pattern(text, words)]


class _Votes:
    """Which voters (columns) vote on which rows, as positions of the votes."""

    def __init__(self, votes: list[list[int]], voters: int):
        self.shape = len(votes), voters
        self.rows = np.repeat(np.arange(len(votes)), [len(v) for v in votes])
        self.columns = np.array([i for v in votes for i in v], np.int64)

    def by_voter(self, values: np.ndarray) -> np.ndarray:
        """Sum of the rows' values for each voter."""
        return np.bincount(self.columns, values[self.rows], self.shape[1])

    def by_row(self, values: np.ndarray) -> np.ndarray:
        """Sum of the voters' values for each row."""
        return np.bincount(self.rows, values[self.columns], self.shape[0])

    def together(self, at_once: int = 1000) -> np.ndarray:
        """On how many rows each two voters both vote."""
        found = np.zeros((self.shape[1], self.shape[1]))
        for first in range(0, self.shape[0], at_once):
            start, stop = np.searchsorted(self.rows, [first, first + at_once])
            part = np.zeros((at_once, self.shape[1]), np.float32)
            part[self.rows[start:stop] - first, self.columns[start:stop]] = 1
            found += part.T @ part
        return found


def label_likelihoods(votes: _Votes, labels: np.ndarray, turns: int = 25) -> np.ndarray:
    """How likely each row is to be toxic, by a generative model of voters and given labels.

    Expectation-maximisation alternates between the likelihoods and each voter's rates of
    voting on toxic and on other rows. Voters that go together more than the classes
    explain are correlated; each counts only for its share of what they say together.
    """
    likely = np.where(labels == 1, LABEL_TRUST, 1 - LABEL_TRUST)
    given = np.log(likely / (1 - likely))
    together = votes.together()
    for _ in range(turns):
        classes = np.stack([likely, 1 - likely])
        sums = np.stack([votes.by_voter(c) for c in classes])
        rates = (sums + 0.1) / (classes.sum(1) + 1)[:, None]
        # Products of what is left of the votes after the rates of the classes are taken off.
        crossed = sums.T @ rates
        left = together - crossed - crossed.T + rates.T @ (classes @ classes.T) @ rates
        size = np.sqrt(np.maximum(left.diagonal(), 0)) + 1e-9
        share = 1 / np.maximum((np.clip(left / np.outer(size, size), 0, 1) ** 2).sum(0), 1)
        present, absent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds = given + votes.by_row(share * (present - absent)) + (share * absent).sum()
        likely = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return likely


def _solved(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, wanted: np.ndarray, turns: int = 300) -> np.ndarray:
    """The x whose `product` is `wanted`, by conjugate gradients scaled with the diagonal."""
    x, rest = np.zeros_like(wanted), wanted
    way = scaled = rest / diagonal
    size = rest @ scaled
    for _ in range(turns):
        if size < 1e-16:
            break
        moved = product(way)
        step = size / (way @ moved)
        x, rest = x + step * way, rest - step * moved
        scaled = rest / diagonal
        size, former = rest @ scaled, size
        way = scaled + size / former * way
    return x


def fit_linear(votes: _Votes, likely: np.ndarray, ridge: float = 0.02, turns: int = 30) -> np.ndarray:
    """Weights of a logistic regression on likelihoods, by Newton's method; the last is the constant."""
    weights, penalty = np.zeros(votes.shape[1] + 1), np.full(votes.shape[1] + 1, ridge)
    penalty[-1] = 1e-3
    by_row = lambda w: votes.by_row(w[:-1]) + w[-1]
    by_voter = lambda v: np.append(votes.by_voter(v), v.sum())
    for _ in range(turns):
        chance = 1 / (1 + np.exp(-np.clip(by_row(weights), -30, 30)))
        bend = chance * (1 - chance)
        slope = by_voter(likely - chance) - penalty * weights
        step = _solved(lambda w: by_voter(bend * by_row(w)) + penalty * w, by_voter(bend) + penalty, slope)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-5:
            break
    return weights


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray

    def score(self, texts: list[str]) -> list[float]:
        voters = Voters(self.terms)
        odds = [self.weights[-1] + sum(self.weights[i] for i in voters.votes(text)) for text in texts]
        return (1 / (1 + np.exp(-np.array(odds, np.float64)))).tolist()


def train(docs: DataFrame, labels: DataFrame, most_sampled: int = MOST_SAMPLED) -> ToxicityModel:
    """Fits the model on documents with a label (doc_id, toxic 0 or 1).

    At most `most_sampled` labelled documents are read, chosen by a hash of their id. With
    no toxic or no other document there is nothing to learn, and every score is the share
    of toxic labels.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_sampled)
    )
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        share = (n_toxic + 0.01) / (n_toxic + n_clean + 1)
        return ToxicityModel([], np.append(np.zeros(len(PATTERNS)), np.log(share / (1 - share))))
    terms = toxic_terms(sample, n_toxic, n_clean)

    def vote(batch: pa.RecordBatch) -> dict:
        voters = Voters(terms)
        return {"toxic": batch.column("toxic"), "votes": [voters.votes(text) for text in texts_of(batch)]}

    rows = map_batches(sample.select("toxic", "text"), vote, "toxic int, votes array<int>").collect()
    rows.sort(key=lambda r: (r["toxic"], sorted(r["votes"])))
    votes = _Votes([row["votes"] for row in rows], len(terms) + len(PATTERNS))
    labels_given = np.array([row["toxic"] for row in rows])
    return ToxicityModel(terms, fit_linear(votes, label_likelihoods(votes, labels_given)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) with a score from 0 to 1 for each whole text; null and empty texts are scored too."""

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "score": model.score(texts_of(batch))}

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below the threshold, with all their columns, without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([score < threshold for score in model.score(texts_of(batch))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
