"""Document fingerprints that keep edit distance, by randomised embedding.

All documents are walked through with the same random choices: at each step the current
character decides whether the walk moves on or reads it again. Texts that differ by a few
edits soon read the same characters at the same steps again, so edit distance becomes
Hamming distance between the walks (Chakraborty, Goldenberg and Koucký, 2016). A
fingerprint samples the walk: each of its bytes stands for the characters read at one
random step, chosen alike for all texts and uniform over the length of each walk.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworks.llm.graph import connected_components
from clickworks.llm.tables import map_batches, texts_of
from clickworks.runtime import materialize

SAMPLES = 128
BAND = 4
LEAST_LIKENESS = 0.8
#: Fingerprints of one band value are compared in tiles of about this many.
TILE = 2000
_PERIOD = 1024
_STOP = 255
_LONGEST = 1 << 45

_draw = random.Random(2016)
#: Whether step j (modulo the period) moves on at a character class; the stop class never does.
_MOVES = [bytes(_draw.getrandbits(1) for _ in range(_STOP)) + b"\0" for _ in range(_PERIOD)]
_MOVE_ROWS = [np.frombuffer(row, np.uint8) for row in _MOVES]


def _sample_steps() -> dict[int, list[int]]:
    """Steps at which a sample is taken anew, with the samples.

    The last of them before the end of a walk is uniform over its steps, for every length.
    """
    steps = defaultdict(list)
    for sample in range(SAMPLES):
        at = 0
        while at < _LONGEST:
            steps[at].append(sample)
            at = max(at + 1, math.floor((at + 1) / (1 - _draw.random())))
    return dict(sorted(steps.items()))


_SAMPLE_STEPS = _sample_steps()


def embed(texts: list[str]) -> np.ndarray:
    """One row of SAMPLES bytes per text. All texts take each step together; the last few finish alone."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("\0\0\0\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = ((points * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(_STOP)).astype(np.uint8)
    at = np.cumsum(lengths + 4) - lengths - 4
    end = at + lengths
    for i in range(4):
        classes[end + i] = _STOP
    prints = np.zeros((len(texts), SAMPLES), np.uint8)
    rows = np.flatnonzero(lengths)
    at, end, step = at[rows], end[rows], 0

    def read(where):
        mixed = sum(classes[where + i].astype(np.uint32) * np.uint32(k) for i, k in enumerate((40503, 30011, 52361, 61027)))
        return (mixed * np.uint32(2654435761) >> np.uint32(24)) % np.uint32(255) + np.uint32(1)

    while len(rows) > 24:
        if step in _SAMPLE_STEPS:
            going = at < end
            prints[rows[going, None], _SAMPLE_STEPS[step]] = read(at[going])[:, None]
        at += _MOVE_ROWS[step % _PERIOD][classes[at]]
        step += 1
        if step % 64 == 0:
            going = at < end
            if going.sum() < 0.9 * len(rows):
                rows, at, end = rows[going], at[going], end[going]
    later = [s for s in _SAMPLE_STEPS if s >= step]
    for row, place, stop in zip(rows.tolist(), at.tolist(), end.tolist()):
        text, here, now = classes[place : stop + 1].tobytes(), 0, step
        for sampled in later:
            while now < sampled and text[here] != _STOP:
                here += _MOVES[now % _PERIOD][text[here]]
                now += 1
            if text[here] == _STOP:
                break
            prints[row, _SAMPLE_STEPS[sampled]] = read(np.array([place + here]))[0]
    return prints


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row: 1 for equal texts, near 0 for unrelated ones."""
    return (a == b).mean(1)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint of each whole text in hexadecimal; a null text is empty."""

    def run(batch: pa.RecordBatch) -> dict:
        prints = embed(texts_of(batch))
        return {"doc_id": batch.column("doc_id"), "fingerprint": [p.tobytes().hex() for p in prints]}

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, fingerprint string")


def _unlike(a: str, b: str) -> Column:
    """In how many samples two fingerprints differ."""
    places = F.sequence(F.lit(1), F.lit(2 * SAMPLES - 1), F.lit(2))
    return F.size(F.filter(places, lambda i: F.substr(a, i, F.lit(2)) != F.substr(b, i, F.lit(2))))


def _spanning_links(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect the rows just as links between all rows with at most `most` differences would."""
    links, left = [], np.arange(len(prints))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = (prints[left] != prints[one]).sum(1) <= most
            links += [(one, other) for other in left[near].tolist()]
            reached += left[near].tolist()
            left = left[~near]
    return links


def _tiled_links(members: DataFrame, most: int) -> DataFrame:
    """Links among the fingerprints of each band value, compared in tiles of about TILE of them.

    Every two tiles of a band value meet in one task, which gives only the links that connect them.
    """
    value = ["band", "value"]
    tiles = members.groupBy(*value).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = members.join(tiles, value).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    placed = dealt.select(*value, F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "fingerprint")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        names = sorted(rows["fingerprint"])
        prints = np.frombuffer(bytes.fromhex("".join(names)), np.uint8).reshape(-1, SAMPLES)
        links = _spanning_links(prints, most)
        return pd.DataFrame({"a": [names[i] for i, _ in links], "b": [names[j] for _, j in links]}, dtype=object)

    return placed.groupBy(*value, "one", "two").applyInPandas(compare, "a string, b string")


def near_copy_groups(prints: DataFrame, least: float = LEAST_LIKENESS, band: int = BAND) -> DataFrame:
    """(doc_id, group_id): documents connected by fingerprints alike in at least `least` of their samples.

    Fingerprints that agree in a band of samples are candidates, and all of these count. In each
    band value the members are compared with the first of them. Differences obey the triangle
    inequality, so a member close to the first can only be like members not far from it; where
    there are none, as in a group of near copies, it is done. The others are compared in tiles.
    group_id is the least doc_id of the group. Repeated rows share a group; an empty table gives none.
    """
    most = math.floor(SAMPLES * (1 - least) + 1e-9)
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    width = 2 * band
    bands = F.array(*[F.substring("fingerprint", i + 1, width) for i in range(0, 2 * SAMPLES, width)])
    value = ["band", "value"]
    members = distinct.select("fingerprint", F.posexplode(bands).alias(*value))
    heads = materialize(
        members.groupBy(*value).agg(F.min("fingerprint").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    met = materialize(members.join(heads, value).where("fingerprint <> head").withColumn("unlike", _unlike("fingerprint", "head")))
    near = met.where(F.col("unlike") <= most).select(F.col("fingerprint").alias("a"), F.col("head").alias("b"))
    beyond = met.where(F.col("unlike") > most).groupBy(*value).agg(F.min("unlike").alias("nearest"))
    rest = materialize(met.join(beyond, value).where(F.col("unlike") >= F.col("nearest") - most).select("fingerprint", *value))
    roots = connected_components(near.union(_tiled_links(rest, most)).distinct()).withColumnRenamed("node", "fingerprint")
    merged = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = merged.groupBy("root").agg(F.min("first").alias("group_id"))
    groups = merged.join(firsts, "root").select("fingerprint", "group_id")
    return prints.join(groups, "fingerprint").select("doc_id", "group_id")
