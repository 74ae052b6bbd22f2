"""Quality rules for documents: text statistics and language-model perplexity.

Spark counts the character 4-grams of all documents by language. From these counts each
language gets an interpolated modified Kneser-Ney model (Chen and Goodman, 1999), kept as
sorted arrays of n-gram codes with their log-probabilities. Documents whose perplexity is
far above or below what is usual in their language are rejected: text that is no language,
and text that repeats itself. Word pairs are counted too, so that real words in random
order do not pass for prose.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clickworks.llm import wordpairs
from clickworks.llm.tables import by_language, map_batches
from clickworks.runtime import materialize

ORDER = 4
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
#: A band reaches this many times the distance from the median to the quartile on that
#: side, but at least so far, and further for short texts: by `SHORT_TEXT` over the square
#: root of their characters. Letters are judged alone too: odd marks soon look usual to
#: longer n-grams if many documents share them, but stay rare as letters.
BAND_QUARTILES = 8.0
LEAST_BAND = {"log_perplexity": 0.7, "letter_perplexity": 0.07, "word_perplexity": 1.0}
SHORT_TEXT = {"log_perplexity": 4.0, "letter_perplexity": 0.8, "word_perplexity": 20.0}

_BITS = 6
_SPACE = " \t\n\r\x0b\x0c"


def _classes() -> np.ndarray:
    """A class from 1 to 63 for each code point below 128: letters without case, digits, space, marks."""
    marks = ".,'\"-!?:;()#*$%&|<>"
    found = np.full(128, 48, np.uint8)
    for i in range(26):
        found[[65 + i, 97 + i]] = i + 1
    found[48:58] = 27
    found[[ord(c) for c in _SPACE]] = 28
    for i, mark in enumerate(marks):
        found[ord(mark)] = 29 + i
    return found


_CLASSES = _classes()


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """4-gram codes of the texts, one per character, and where each text starts. Texts begin after three zeros."""
    pad = "\0" * (ORDER - 1)
    points = np.frombuffer((pad + pad.join([*texts, ""])).encode("utf-32-le", "surrogatepass"), np.uint32)
    other = (49 + (points * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(15)).astype(np.uint8)
    classes = np.where(points < 128, _CLASSES[np.minimum(points, 127)], other).astype(np.int32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths + ORDER - 1) - lengths
    for i in range(1, ORDER):
        classes[starts - i] = 0
    codes = classes.copy()
    for i in range(1, ORDER):
        codes[i:] |= classes[:-i] << (_BITS * i)
    real = np.ones(len(codes), bool)
    for i in range(1, ORDER):
        real[starts - i] = False
    real[len(codes) - ORDER + 1 :] = False
    return codes[real], np.cumsum(lengths) - lengths


def ngram_counts(docs: DataFrame) -> DataFrame:
    """(lang, code, n): how often each character 4-gram occurs in all texts of a language; null is the language ''."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = defaultdict(list)

        def merged(lang: str) -> tuple[np.ndarray, np.ndarray]:
            codes = np.concatenate([c for c, _ in held[lang]])
            unique, place = np.unique(codes, return_inverse=True)
            return unique, np.bincount(place, np.concatenate([n for _, n in held[lang]])).astype(np.int64)

        for batch in batches:
            for lang, _, texts in by_language(batch):
                found = np.bincount(symbols(texts)[0])
                codes = np.flatnonzero(found)
                held[lang].append((codes.astype(np.int32), found[codes]))
                if len(held[lang]) > 8:
                    held[lang] = [merged(lang)]
        for lang in held:
            codes, n = merged(lang)
            if len(codes):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(codes), "code": codes, "n": n})

    partial = docs.select("lang", "text").mapInArrow(count, "lang string, code int, n bigint")
    return partial.groupBy("lang", "code").agg(F.sum("n").alias("n"))


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Interpolated modified Kneser-Ney from the counts of the highest order.

    Returns for orders 1 to ORDER: sorted n-gram codes, their log-probabilities, sorted
    context codes, and the log of the weight that each context leaves to the next lower order.
    """
    levels = [(codes, counts.astype(np.float64))]
    for order in range(ORDER - 1, 0, -1):
        # Lower orders count in how many contexts an n-gram was seen.
        shorter, kinds = np.unique(levels[0][0] & ((1 << _BITS * order) - 1), return_counts=True)
        levels.insert(0, (shorter, kinds.astype(np.float64)))
    model: list[tuple[np.ndarray, ...]] = []
    lower = None
    for order, (grams, n) in enumerate(levels, 1):
        ones, twos, threes, fours = (max((n == k).sum(), 1) for k in (1, 2, 3, 4))
        rate = ones / (ones + 2 * twos)
        steps = np.clip([0, 1 - 2 * rate * twos / ones, 2 - 3 * rate * threes / twos, 3 - 4 * rate * fours / threes], 0.05, [1, 0.95, 1.9, 2.85])
        discount = steps[np.minimum(n, 3).astype(int)]
        contexts, place = np.unique(grams >> _BITS, return_inverse=True)
        total = np.bincount(place, n)
        left = np.bincount(place, discount) / total
        if lower is None:
            below = np.full(len(grams), 1 / (1 << _BITS))
        else:
            below = lower[1][np.searchsorted(lower[0], grams & ((1 << _BITS * (order - 1)) - 1))]
        chance = (n - discount) / total[place] + left[place] * below
        lower = (grams, chance)
        model.append((grams, np.log(chance).astype(np.float32), contexts, np.log(left).astype(np.float32)))
    return model


def log_chances(model: list[tuple[np.ndarray, ...]], codes: np.ndarray) -> np.ndarray:
    """Log-probability of the last character of each 4-gram after the others."""
    found = np.zeros(len(codes), np.float32)
    open_ = np.arange(len(codes))
    for order in range(ORDER, 0, -1):
        grams, chances, contexts, left = model[order - 1]
        part = codes[open_] & ((1 << _BITS * order) - 1)
        place = np.minimum(np.searchsorted(grams, part), len(grams) - 1)
        seen = grams[place] == part
        found[open_[seen]] += chances[place[seen]]
        open_, part = open_[~seen], part[~seen] >> _BITS
        place = np.minimum(np.searchsorted(contexts, part), len(contexts) - 1)
        known = contexts[place] == part
        found[open_[known]] += left[place[known]]
    found[open_] -= np.float32(np.log(1 << _BITS))
    return found


def letter_chances(model: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """Log-probability of each character class without its context."""
    table = np.full(1 << _BITS, -np.log(1 << _BITS), np.float32)
    table[model[0][0]] = model[0][1]
    return table


def _means(chances: np.ndarray, starts: np.ndarray) -> list[float | None]:
    """Minus the mean of each text's part; None for empty texts."""
    sums = np.concatenate([[0.0], np.cumsum(chances, dtype=np.float64)])
    stops = np.append(starts[1:], len(chances))
    return [(sums[i] - sums[j]) / (j - i) if j > i else None for i, j in zip(starts.tolist(), stops.tolist())]


def text_chances(model: list[tuple[np.ndarray, ...]], codes: np.ndarray) -> np.ndarray:
    """`log_chances` for the codes of many characters, each different code looked up once."""
    seen = np.zeros(1 << _BITS * ORDER, bool)
    seen[codes] = True
    different = np.flatnonzero(seen).astype(np.int32)
    table = np.empty(len(seen), np.float32)
    table[different] = log_chances(model, different)
    return table[codes]


def train_models(counts: DataFrame) -> dict[str, list[tuple[np.ndarray, ...]]]:
    """A model for each language. A language has at most 64^4 different codes, whatever the corpus."""
    names = ("grams", "chances", "contexts", "left")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("code")
        model = kneser_ney(rows["code"].to_numpy(), rows["n"].to_numpy())
        packed = [dict(zip(names, (a.tobytes() for a in level))) for level in model]
        return pd.DataFrame(packed).assign(lang=rows["lang"].iloc[0], level=range(1, ORDER + 1))

    fitted = counts.groupBy("lang").applyInPandas(
        fit, "lang string, level int, grams binary, chances binary, contexts binary, left binary"
    )
    models: dict[str, list] = defaultdict(list)
    for row in sorted(fitted.collect(), key=lambda r: (r["lang"], r["level"])):
        kinds = (np.int32, np.float32, np.int32, np.float32)
        models[row["lang"]].append(tuple(np.frombuffer(row[n], k) for n, k in zip(names, kinds)))
    return dict(models)


def repeated_words(words: list[list[bytes]], window: int = WINDOW) -> np.ndarray:
    """For each text, how many of its words lie in a run of `window` words that it has twice or more."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter((hash(w) for found in words for w in found), np.int64, lengths.sum()).view(np.uint64)
    if len(hashes) < window:
        return np.zeros(len(words), np.int64)
    text = np.repeat(np.arange(len(words)), lengths)
    runs = len(hashes) - window + 1
    mixed = (text[:runs].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(window):
        mixed = (mixed ^ hashes[i : i + runs]) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
    inside = np.flatnonzero(text[:runs] == text[window - 1 :])
    mixed = mixed[inside]
    ordered = np.sort(mixed)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words), np.int64)
    starts = inside[twice[np.minimum(np.searchsorted(twice, mixed), len(twice) - 1)] == mixed]
    change = np.zeros(len(hashes) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return np.bincount(text[np.cumsum(change[:-1]) > 0], minlength=len(words))


def _statistics(texts: list[str]) -> dict[str, list]:
    words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    lines = [[line for line in text.split("\n") if line.strip(_SPACE)] for text in texts]
    return {
        "n_words": list(map(len, words)),
        "word_chars": [len(text) - sum(map(text.count, _SPACE)) for text in texts],
        "n_symbols": [sum(map(text.count, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(found) - len(set(found)) for found in lines],
        "n_repeat_words": repeated_words(words).tolist(),
    }


def _word_perplexities(docs: DataFrame, models, characters: int) -> DataFrame:
    """(key, word_perplexity) for the documents' different languages and texts."""
    parts = max(wordpairs.LEAST_PARTS, characters // wordpairs.PART_CHARS)
    spread = docs.sparkSession.sparkContext.broadcast(wordpairs.frequent_words(docs, parts))
    schema = to_arrow_schema(T._parse_datatype_string(wordpairs.PACKED))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> Iterator[pa.RecordBatch]:
            for row in chunk.rows():
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

        chunk = wordpairs.PairChunk(spread.value, parts)
        for batch in batches:
            all_keys = batch.column("key").to_numpy()
            for lang, rows, texts in by_language(batch):
                codes, _ = symbols(texts)
                if len(codes):
                    chunk.add(lang, all_keys[rows], texts, text_chances(models.value[lang], codes))
                if chunk.full:
                    yield from packed()
                    chunk = wordpairs.PairChunk(spread.value, parts)
        yield from packed()

    keyed = docs.select(F.xxhash64(F.coalesce("lang", F.lit("")), "text").alias("key"), "lang", "text")
    return wordpairs.word_perplexities(keyed.mapInArrow(pack, wordpairs.PACKED), parts, spread)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Text statistics and the verdict for every document.

    Returns doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    log_perplexity, letter_perplexity and word_perplexity (null without text), base_failed and kept. A document fails the base
    rules with under 20 words or with over 30 % of its words in repeated runs of eight.
    The others are kept if their perplexity lies within the band of their language, which
    is set by the median and quartiles over all its documents that pass the base rules.
    For words only the upper end counts, as copies make the words of good texts likely.
    Null texts have no words; a null language is a language of its own; each row is judged
    alone, so repeated rows get the same verdict.
    """
    spark = docs.sparkSession
    ngrams = materialize(ngram_counts(docs))
    models = spark.sparkContext.broadcast(train_models(ngrams))
    characters = ngrams.agg(F.sum("n")).first()[0] or 0
    by_words = materialize(_word_perplexities(docs, models, characters))

    def run(batch: pa.RecordBatch) -> dict:
        made: dict[str, list] = defaultdict(lambda: [None] * len(batch))
        for lang, rows, texts in by_language(batch):
            codes, starts = symbols(texts)
            values = _statistics(texts) | {"log_perplexity": [None] * len(texts), "n_chars": list(map(len, texts))}
            values["letter_perplexity"] = values["log_perplexity"]
            if len(codes):
                model = models.value[lang]
                values["log_perplexity"] = _means(text_chances(model, codes), starts)
                values["letter_perplexity"] = _means(letter_chances(model)[codes & ((1 << _BITS) - 1)], starts)
            for name, found in values.items():
                for row, value in zip(rows, found):
                    made[name][row] = value
        return {name: batch.column(name) for name in ("doc_id", "lang", "key")} | made

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars")
    schema = "doc_id bigint, lang string, key bigint, log_perplexity double, letter_perplexity double, " + ", ".join(f"{c} bigint" for c in counts)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    judged = materialize(
        map_batches(docs.select("doc_id", "lang", "text", F.xxhash64(F.coalesce("lang", F.lit("")), "text").alias("key")), run, schema)
        .join(by_words, "key", "left")
        .withColumn("base_failed", failed)
        .withColumn("_lang", F.coalesce("lang", F.lit("")))
    )
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(f"_{c}") for c in LEAST_BAND]
    bands = judged.where("not base_failed").groupBy("_lang").agg(*quartiles)
    usual = F.lit(True)
    for name, least in LEAST_BAND.items():
        low, middle, high = (F.col(f"_{name}")[i] for i in range(3))
        away = F.col(name) - middle
        spread = F.greatest(F.when(away > 0, high - middle).otherwise(middle - low) * BAND_QUARTILES, F.lit(least))
        distance = away if name == "word_perplexity" else F.abs(away)
        usual = usual & (distance <= spread + SHORT_TEXT[name] / F.sqrt("n_chars"))
    return judged.join(F.broadcast(bands), "_lang", "left").select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity", "letter_perplexity",
        "word_perplexity", "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"),
    )
