"""Word bigrams of documents: how usual the order of their words is in their language.

Each task sums up its pairs of neighbouring words and deals them to parts by the hash of the
first word. Each part adds up its pairs and rates every one by the other occurrences (absolute
discounting with the pair itself left out). Pairs that occur nowhere else count by the spelling
of the second word, which the character model rates. The number of parts grows with the corpus.

The pairs after a very frequent word would fill a part alone. They are spread over several
parts by the second word. Each of these knows how often the first word occurs in all, and takes
the number of its different successors from those it holds, as the hash deals them evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworks.llm.tables import by_language
from clickworks.runtime import Intermediates

#: Characters of text for each part, and the least number of parts.
PART_CHARS = 40_000_000
LEAST_PARTS = 48
#: A first word is spread if its pairs would take more than this share of a part.
MOST_OF_PART = 1 / 8
#: Slots for each part, by which words are counted before frequent ones are looked for.
SLOTS = 512
#: Pairs and texts that a task sums up at a time.
CHUNK_PAIRS = 3_000_000
CHUNK_TEXTS = 60_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: A pair is 40 bits of its first word's hash, which also name the part, and 24 bits of the second's.
_WORD_BITS = np.uint64(24)
#: Log-probabilities are kept in steps of this size.
_STEP = 1 / 64
PACKED = "part int, chunk bigint, keys binary, words binary, n_texts int, n_pairs int, n_words int, pairs binary"


def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """For code points below 2^16: 0 for space, 1 for letters and digits, 2 for marks, 3 for scripts without spaces; and lower case."""
    kinds = np.ones(1 << 16, np.uint8)
    for first, last in ((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E), (0xA1, 0xBF), (0x2010, 0x206F), (0x3001, 0x303F), (0xFF01, 0xFF0F)):
        kinds[first : last + 1] = 2
    for first, last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF)):
        kinds[first : last + 1] = 3
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    lower = [ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(1 << 16)]
    return kinds, np.array(lower, np.uint32)


_KINDS, _LOWER = _kinds()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(29)


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the joined texts starts, and its 64-bit hash without case. No word spans two texts."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.minimum(points, 0xFFFF)
    kinds = np.where(points > 0xFFFF, 3, _KINDS[low])
    begins = (kinds > 0) & (np.concatenate([[0], kinds[:-1]]) != kinds) | (kinds == 3)
    firsts = np.cumsum([0, *map(len, texts)])[:-1]
    firsts = firsts[firsts < len(points)]
    begins[firsts] = kinds[firsts] > 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(len(points)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    letters = np.where(points > 0xFFFF, points, _LOWER[low]).astype(np.uint64)
    mixed = _mixed((letters << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1))
    mixed[kinds == 0] = 0
    return starts, _mixed(np.add.reduceat(mixed, starts))


def contexts(lang: str, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of the joined texts starts, its text, its hash, and the hash of language and word before it."""
    starts, hashes = words(texts)
    text = np.searchsorted(np.cumsum(list(map(len, texts))), starts, "right")
    before = np.concatenate([np.zeros(1, np.uint64), hashes])[: len(hashes)]
    before[np.flatnonzero(np.diff(text, prepend=-1))] = 0
    return starts, text, hashes, _mixed(before + words([f"{len(lang)}{lang}"])[1].sum())


class Spread:
    """First words whose pairs are spread: sorted hashes, how often each occurs, and over how many slices."""

    def __init__(self, found: dict[int, int], most: float):
        self.words = np.array(sorted(found), np.uint64)
        self.totals = np.array([found[w] for w in sorted(found)], np.int64)
        self.slices = np.ceil(self.totals / most).astype(np.uint64)
        at = np.repeat(np.arange(len(self.words)), self.slices.astype(np.int64))
        slice_ = np.arange(len(at)) - np.searchsorted(at, at)
        made = self._slice(self.words[at], slice_.astype(np.uint64)) >> _WORD_BITS
        order = np.argsort(made)
        self._made, self._at = made[order], at[order]

    @staticmethod
    def _slice(words: np.ndarray, slices: np.ndarray) -> np.ndarray:
        return _mixed(words + (slices + np.uint64(1)) * _MIX)

    def deal(self, before: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """`before` with another hash for each slice of a spread word."""
        if not len(self.words):
            return before
        place = np.minimum(np.searchsorted(self.words, before), len(self.words) - 1)
        rows = np.flatnonzero(self.words[place] == before)
        dealt, place = before.copy(), place[rows]
        dealt[rows] = self._slice(before[rows], _mixed(hashes[rows]) % self.slices[place])
        return dealt

    def correct(self, context: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> None:
        """Puts the numbers of the whole word in place of those of its slice."""
        if len(self._made):
            place = np.minimum(np.searchsorted(self._made, context), len(self._made) - 1)
            rows = np.flatnonzero(self._made[place] == context)
            word = self._at[place[rows]]
            total[rows] = self.totals[word]
            kinds[rows] = np.minimum(kinds[rows] * self.slices[word].astype(np.int64), total[rows])


def words_above(counts: DataFrame, most: float, slots: int) -> DataFrame:
    """(word, n) for each word that occurs more than `most` times. `counts` may have several rows for a word.

    A frequent word makes the sum of its slot large too, so only words of such slots are
    shuffled. There can be no more such slots than the sum of all `n` divided by `most`.
    """
    counts = counts.withColumn("slot", F.pmod("word", F.lit(slots)))
    large = counts.groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") > most).select("slot")
    return counts.join(F.broadcast(large), "slot", "left_semi").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > most)


def frequent_words(docs: DataFrame, parts: int) -> Spread:
    """The first words to spread over several of `parts` parts. `docs` has columns lang and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]

        def merged() -> tuple[np.ndarray, np.ndarray]:
            unique, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            return unique, np.bincount(place, np.concatenate([n for _, n in held]), len(unique)).astype(np.int64)

        for batch in batches:
            for lang, _, texts in by_language(batch):
                held.append(np.unique(contexts(lang, texts)[3], return_counts=True))
                if len(held) > 8:
                    held = [merged()]
        found, n = merged()
        yield pa.RecordBatch.from_pydict({"word": found.view(np.int64), "n": n})

    with Intermediates(docs.sparkSession) as tables:
        counts = tables.table(docs.select("lang", "text").mapInArrow(count, "word bigint, n bigint"))
        most = max((counts.agg(F.sum("n")).first()[0] or 0) / parts * MOST_OF_PART, 1)
        return Spread({r["word"] % (1 << 64): r["n"] for r in words_above(counts, most, parts * SLOTS).collect()}, most)


def _pack(*columns: np.ndarray) -> bytes:
    """The columns byte by byte, first all lowest bytes, which compresses well."""
    planes = b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)
    return pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, *columns: tuple[type, int]) -> list[np.ndarray]:
    """The columns that `_pack` took, by their types and lengths."""
    planes = np.frombuffer(pa.decompress(data, sum(np.dtype(kind).itemsize * n for kind, n in columns), "zstd"), np.uint8)
    found, at = [], 0
    for kind, n in columns:
        size = np.dtype(kind).itemsize
        found.append(np.ascontiguousarray(planes[at : at + size * n].reshape(size, n).T).view(kind).reshape(n))
        at += size * n
    return found


def _columns(n_pairs: int, n_words: int) -> list[tuple[type, int]]:
    """Different pairs as steps between their sorted codes, how often each occurs, its spelling, and the text of each occurrence."""
    return [(np.uint64, n_pairs), (np.uint32, n_pairs), (np.uint16, n_pairs), (np.uint16, n_words)]


class PairChunk:
    """The word pairs of up to about `CHUNK_TEXTS` texts, summed up before they are dealt out."""

    def __init__(self, spread: Spread, parts: int):
        self._spread, self._parts = spread, parts
        self._keys: list[np.ndarray] = []
        self._held: list[tuple[np.ndarray, ...]] = []
        self.texts = self.pairs = 0

    @property
    def full(self) -> bool:
        return self.pairs >= CHUNK_PAIRS or self.texts >= CHUNK_TEXTS

    def add(self, lang: str, keys: np.ndarray, texts: list[str], chances: np.ndarray) -> None:
        """Takes at most 5,000 texts. `chances` has the log-probability of each of their characters."""
        starts, text, hashes, before = contexts(lang, texts)
        if len(starts):
            spelling = (np.add.reduceat(chances, starts) / -_STEP).clip(0, 0xFFFF).astype(np.uint16)
            code = self._spread.deal(before, hashes) >> _WORD_BITS << _WORD_BITS | hashes >> np.uint64(40)
            self._held.append((code, spelling, (text + self.texts).astype(np.uint16)))
        self._keys.append(keys)
        self.texts += len(keys)
        self.pairs += len(starts)

    def rows(self) -> Iterator[tuple]:
        """Rows of `PACKED`, one for each part with pairs. The first has the keys of the texts and their numbers of words."""
        if not self.pairs:
            return
        keys = np.concatenate(self._keys)
        code, spelling, text = (np.concatenate(c) for c in zip(*self._held))
        chunk = int(np.bitwise_xor.reduce(keys * np.arange(1, 2 * len(keys), 2)))
        words_ = np.bincount(text, minlength=len(keys)).astype(np.uint32)
        order = np.argsort(code, kind="stable")
        code, text = code[order], text[order]
        first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        pairs, spelling, n = code[first], spelling[order[first]], np.diff(first, append=len(code)).astype(np.uint32)
        part = ((pairs >> np.uint64(40)) * np.uint64(self._parts) >> np.uint64(24)).astype(np.int64)
        edges = np.searchsorted(part, np.arange(self._parts + 1))
        ends = np.append(first, len(code))
        for i, found in enumerate(np.flatnonzero(np.diff(edges)).tolist()):
            low, high = edges[found], edges[found + 1]
            data = _pack(np.diff(pairs[low:high], prepend=np.uint64(0)), n[low:high], spelling[low:high], text[ends[low] : ends[high]])
            own = (None, None) if i else (keys.tobytes(), words_.tobytes())
            yield found, chunk, *own, len(keys), int(high - low), int(ends[high] - ends[low]), data


def pair_chances(pairs: np.ndarray, n: np.ndarray, spelling: np.ndarray, spread: Spread) -> np.ndarray:
    """Log-probability of the second word of each pair after the first, from all other occurrences.

    A pair may come several times, with its occurrences `n` in several chunks.
    """
    different, place = np.unique(pairs, return_inverse=True)
    sums = np.bincount(place, n).astype(np.int64)
    context, group = np.unique(different >> _WORD_BITS, return_inverse=True)
    total, kinds = np.bincount(group, sums).astype(np.int64), np.bincount(group)
    spread.correct(context, total, kinds)
    total, kinds = total[group] - 1, kinds[group] - (sums == 1)
    once, twice = (sums == 1).sum(), (sums == 2).sum()
    discount = min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)
    some = np.maximum(total, 1)
    seen, left = np.maximum(sums - 1 - discount, 0) / some, np.where(total > 0, discount * kinds / some, 1)
    return np.log(np.maximum(seen[place] + left[place] * np.exp(spelling), 1e-300))


def word_perplexities(packed: DataFrame, parts: int, spread) -> DataFrame:
    """(key, word_perplexity) for each different key: minus the mean log-probability of a text's words.

    `spread` is a broadcast `Spread`, the one that the pairs were dealt by.
    """

    def rate(rows: pd.DataFrame) -> pd.DataFrame:
        found = [_unpack(r.pairs, *_columns(r.n_pairs, r.n_words))[:3] for r in rows.itertuples()]
        pairs = np.concatenate([np.cumsum(steps, dtype=np.uint64) for steps, _, _ in found])
        n, spelling = (np.concatenate([f[i] for f in found]) for i in (1, 2))
        del found
        chances = pair_chances(pairs, n, spelling * -_STEP, spread.value)
        totals, at = [], 0
        for r in rows.itertuples():
            text = _unpack(r.pairs, *_columns(r.n_pairs, r.n_words))[3]
            each = np.repeat(chances[at : at + r.n_pairs], n[at : at + r.n_pairs])
            totals.append(_pack(np.rint(np.bincount(text, each, r.n_texts) / -_STEP).astype(np.uint32)))
            at += r.n_pairs
        return rows[["chunk", "keys", "words", "n_texts"]].assign(totals=totals)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows.dropna(subset=["keys"])
        keys, n = np.frombuffer(own["keys"].iloc[0], np.int64), np.frombuffer(own["words"].iloc[0], np.uint32)
        total = sum(_unpack(data, (np.uint32, len(keys)))[0].astype(np.float64) for data in rows["totals"])
        # Chunks of the same texts have the same number.
        mean = total[n > 0] * _STEP / n[n > 0] / len(own)
        return pd.DataFrame({"key": keys[n > 0], "word_perplexity": mean})

    rated = packed.repartition(parts, "part").groupBy("part").applyInPandas(
        rate, "chunk bigint, keys binary, words binary, n_texts int, totals binary"
    )
    return rated.groupBy("chunk").applyInPandas(add, "key bigint, word_perplexity double").groupBy("key").agg(
        F.min("word_perplexity").alias("word_perplexity")
    )
