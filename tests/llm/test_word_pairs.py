"""Word pairs: their chances against plain Python, and frequent words over several parts. All texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from clickworks.llm import wordpairs


def chunk_of(texts, spread, parts=8):
    chunk = wordpairs.PairChunk(spread, parts)
    chunk.add("en", np.arange(1, len(texts) + 1), texts, np.full(sum(map(len, texts)), -0.5, np.float32))
    return list(chunk.rows())


def pairs_of(rows):
    """Part, pairs, occurrences and texts of each row."""
    for row in rows:
        steps, n, spelling, text = wordpairs._unpack(row[-1], *wordpairs._columns(*row[5:7]))
        yield row[0], np.cumsum(steps, dtype=np.uint64), n, spelling, text


def drawn_texts():
    """Every other word is 'of', before many different words."""
    draw = random.Random(3)
    return [" ".join(f"of {draw.choice('abcdefgh')}{int(draw.paretovariate(0.6)) % 3000}x" for _ in range(200)) for _ in range(100)]


def test_chances_of_pairs_leave_the_pair_itself_out():
    texts = ["a b a b c ", "a b ", "", "c c c "]
    none = wordpairs.Spread({}, 1)
    _, pairs, n, spelling, text = next(pairs_of(chunk_of(texts, none, parts=1)))
    got = np.repeat(wordpairs.pair_chances(pairs, n, spelling * -wordpairs._STEP, none), n)
    words = [["", *t.split()] for t in texts]
    counts = Counter(p for w in words for p in zip(w, w[1:]))
    once, twice = (list(counts.values()).count(k) for k in (1, 2))
    discount = min(max(once / (once + 2 * twice), 0.05), 0.95)
    for i, found in enumerate(words):
        expected = 0
        for a, b in zip(found, found[1:]):
            others = counts[a, b] - 1
            total = sum(n for (x, _), n in counts.items() if x == a) - 1
            kinds = sum(x == a for x, _ in counts) - (others == 0)
            spelled = math.exp(-1.0)  # One letter and the space after it.
            expected += math.log(max(others - discount, 0) / total + discount * kinds / total * spelled if total else spelled)
        assert got[text == i].sum() == pytest.approx(expected, abs=1e-6)


def test_pairs_after_a_frequent_word_are_spread_over_the_parts():
    texts, n_pairs = drawn_texts(), 40_000
    of = wordpairs.contexts("en", ["of a"])[3][1]
    none, spread = wordpairs.Spread({}, 1), wordpairs.Spread({int(of): 20_000}, n_pairs / 8 / 8)

    def largest(found):
        return max(row[6] for row in chunk_of(texts, found))

    assert largest(none) > n_pairs / 2 and largest(spread) < n_pairs / 3
    totals = []
    for found in (none, spread):
        sums = np.zeros(len(texts))
        rows = list(pairs_of(chunk_of(texts, found, parts=1)))
        for _, pairs, n, spelling, text in rows:
            sums += np.bincount(text, np.repeat(wordpairs.pair_chances(pairs, n, spelling * -wordpairs._STEP, found), n), len(texts))
        totals.append(sums / 400)
    assert totals[0] == pytest.approx(totals[1], abs=0.05)


def test_frequent_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("en", t) for t in drawn_texts()] + [(None, None), ("en", "")], "lang string, text string").repartition(3)
    spread = wordpairs.frequent_words(docs, 8)
    of = int(wordpairs.contexts("en", ["of a"])[3][1])
    assert dict(zip(spread.words.tolist(), spread.totals.tolist()))[of] == 20_000
    assert wordpairs.frequent_words(docs.limit(0), 8).words.size == 0


def test_words_of_small_slots_are_not_shuffled(spark, capsys):
    # Words 1 and 4 share a slot, as do 2 and -1; word 3 is alone.
    rows = [(1, 6), (1, 5), (4, 2), (2, 6), (-1, 5), (3, 10)]
    found = wordpairs.words_above(spark.createDataFrame(rows, "word bigint, n bigint").repartition(3), 10, 3)
    capsys.readouterr()
    found.explain()
    above, below = capsys.readouterr().out.split("LeftSemi", 1)
    assert "hashpartitioning(word" in above and "hashpartitioning(word" not in below
    assert list(map(tuple, found.collect())) == [(1, 11)]
