"""Ranked search of texts for all documents that share words with them.

Each task keeps, for its documents, one bitmap per term. For every search text the bitmaps of
its terms tell which of them a document holds: its mask. Documents with equal masks form a
group whose best possible score is known from the terms alone. Groups are scored from the
best such bound downwards until no other group can reach the results found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickworks.llm.tables import map_batches, texts_of
from clickworks.runtime import materialize

#: Search texts that are ranked in one pass over the documents; this bounds what tasks get sent.
ITEMS_AT_ONCE = 1000
#: Documents whose bitmaps are held at once.
DOCS_AT_ONCE = 4096
RESULTS = "item_id bigint, doc_id bigint, score bigint"

#: ASCII letters in lower case; every ASCII character but letters and digits ends a term.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """The terms of a text with repeats: runs of letters, digits and all characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): number of terms of each document that has any, and how often it holds which of `terms`."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batch: pa.RecordBatch) -> dict:
        number = sent.value.get
        sizes, ends, found, counts = [], [0], [], []
        for text in texts_of(batch):
            words = terms_of(text)
            held = Counter(map(number, words))
            held.pop(None, None)
            found += held
            counts += held.values()
            sizes.append(len(words))
            ends.append(len(found))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (found, counts)]
        return {"doc_id": batch.column("doc_id"), "n": sizes, "terms": lists[0], "counts": lists[1]}

    schema = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
    return map_batches(docs.select("doc_id", "text"), run, schema).where("n > 0")


def _groups(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups the columns of `bitmaps` (one row per term) by equal bits: a column of each group, and every column's group."""
    group = np.zeros(bitmaps.shape[1], np.int64)
    for start in range(0, len(bitmaps), 32):
        bits = np.packbits(bitmaps[start : start + 32], axis=0)
        mask = reduce(lambda mask, row: mask << 8 | row, bits.astype(np.int64))
        _, first, group = np.unique(group << 32 | mask, return_index=True, return_inverse=True)
    return first, group


class _Best:
    """The best results of one search text so far."""

    def __init__(self, top: int):
        self.top, self.rows = top, []

    def least(self) -> int:
        """A score below this one cannot be among the results."""
        return self.rows[-1][0] if len(self.rows) == self.top else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        fit = np.flatnonzero(scores >= self.least())
        new = zip(scores[fit].tolist(), doc_ids[fit].tolist())
        self.rows = list(islice(sorted([*self.rows, *new], key=lambda r: (-r[0], r[1])), self.top))


def _rank(doc_ids, starts, terms, parts, items, best: list[_Best], n_terms: int) -> None:
    """Adds the documents of one batch to the results of every item. `parts` is what each posting adds to a score."""
    docs = np.repeat(np.arange(len(doc_ids)), np.diff(starts))
    bitmaps = np.zeros((n_terms, len(doc_ids)), bool)
    bitmaps[terms, docs] = True
    most = np.zeros(n_terms, np.int64)
    np.maximum.at(most, terms, parts)
    order = np.argsort(terms, kind="stable")
    docs, parts = docs[order], parts[order]
    places = np.searchsorted(terms[order], np.arange(n_terms + 1))
    for wanted, results in zip(items, best, strict=True):
        if most[wanted].sum() < results.least():
            continue
        held = bitmaps[wanted]
        first, group = _groups(held)
        bounds = most[wanted] @ held[:, first]
        by_bound = np.argsort(-bounds, kind="stable")
        rank = np.empty(len(by_bound), np.int64)
        rank[by_bound] = np.arange(len(by_bound))
        turn = rank[group]
        at = np.concatenate([np.arange(places[t], places[t + 1]) for t in wanted])
        done, size = 0, 16
        while done < len(by_bound) and bounds[by_bound[done]] >= results.least():
            chosen = (turn >= done) & (turn < done + size)
            use = at[chosen[docs[at]]]
            # The sums stay below 2**53, so doubles hold them exactly.
            scores = np.bincount(docs[use], parts[use], len(doc_ids)).astype(np.int64)
            among = np.flatnonzero(chosen)
            results.add(scores[among], doc_ids[among])
            done, size = done + size, size * 4


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` documents (doc_id, text) with the highest scores for each item (item_id, text).

    With N documents that have terms, L terms in all and df documents holding a term, the term
    weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``. It adds
    ``weight * (1e9 * tf div (1000 * tf + 8 * m))`` to the score of a document that holds it tf
    times, where m is 10 plus 90 times the document's length over the mean length. Equal scores
    are ranked by ascending doc_id, and only scores above 0 count. Null texts have no terms, rows
    with equal item_id are one item with the terms of all, and documents without doc_id are left out.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null")
    found = spark.createDataFrame([], RESULTS)
    held: dict[int | None, set[bytes]] = {}
    for item_id, text in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if item_id not in held and len(held) == ITEMS_AT_ONCE:
            found = found.union(_search_some(docs, held, top))
            held = {}
        held.setdefault(item_id, set()).update(terms_of(text or ""))
    if any(held.values()):
        found = found.union(_search_some(docs, held, top))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _search_some(docs: DataFrame, texts: dict[int | None, set[bytes]], top: int) -> DataFrame:
    """The best documents of each task for each item."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
    items = {item: np.array(sorted(numbers[t] for t in terms)) for item, terms in texts.items() if terms}
    postings = materialize(_postings(docs, numbers))
    n_docs, length = postings.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    sent = docs.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = sent.value
        best = [_Best(top) for _ in items]
        for whole in batches:
            for start in range(0, len(whole), DOCS_AT_ONCE):
                batch = whole.slice(start, DOCS_AT_ONCE)
                terms, counts = batch.column("terms"), batch.column("counts")
                starts = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
                tf = counts.flatten().to_numpy().astype(np.int64)
                m = 10 + 90 * batch.column("n").to_numpy() * n_docs // length
                numbers = terms.flatten().to_numpy()
                parts = weights[numbers] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, np.diff(starts))))
                _rank(batch.column("doc_id").to_numpy(), starts, numbers, parts, items.values(), best, len(weights))
        rows = [(item, doc, score) for item, results in zip(items, best) for score, doc in results.rows]
        if rows:
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return postings.mapInArrow(run, RESULTS)
