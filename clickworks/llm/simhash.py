"""SimHash near-duplicates by exact comparison of all fingerprints, in tiles.

Equal fingerprints are merged first. The others are sorted into tiles by the number of
one-bits in each quarter of the fingerprint. Two fingerprints within the radius differ by
no more than the radius in these counts, so only such pairs of tiles are compared, with
exclusive-or and bit counts. Large tiles are split, so a comparison has a bounded size.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworks.llm.graph import connected_components
from clickworks.llm.tables import map_batches
from clickworks.runtime import materialize

SHINGLE_WORDS = 3
RADIUS = 2
TILE = 2048
_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if set in over half of the hashes of the text's word shingles.

    A-Z count as a-z; words are runs without ASCII white space. A text with fewer words
    than a shingle is one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    digest, seed, total = xxhash.xxh64_intdigest, _SEED, np.zeros(64, np.int64)
    spans = zip(starts.tolist(), last.tolist())
    hashes = np.fromiter((digest(joined[i:j], seed) for i, j in spans), np.uint64, len(last))
    for i in range(0, len(hashes), 1 << 20):
        bits = np.unpackbits(hashes[i : i + (1 << 20)].view(np.uint8), bitorder="little")
        total += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of each text as a signed 64-bit integer."""

    def run(batch: pa.RecordBatch) -> dict:
        bits = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
        return {"doc_id": batch.column("doc_id"), "bits": np.array(bits, np.uint64).view(np.int64)}

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, bits bigint")


def _tile_pairs(radius: int):
    """Steps from one tile to those whose four bit counts differ by `radius` at most in all, one of each two ways."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    return [s for s in steps if s >= (0, 0, 0, 0)]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives the ends of the links a-b, and all that shared their labels, the least label."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within `radius` in two tiles: a forest, not all pairs."""
    both = left if right is None else np.concatenate([left, right])
    other, shift = (left, 0) if right is None else (right, len(left))
    labels = np.arange(len(both))
    for i in range(0, len(left), 256):
        a, b = np.nonzero(np.bitwise_count(left[i : i + 256, None] ^ other[None, :]) <= radius)
        if len(a):
            _merge(labels, a + i, b + shift)
    moved = np.flatnonzero(labels != np.arange(len(both)))
    return both[moved], both[labels[moved]]


def near_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between the distinct fingerprints `bits` that connect all within `radius` bits."""
    counts = [F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    code = sum((c.cast("int") * 32**i for i, c in enumerate(counts)), F.lit(0))
    coded = distinct.select("bits", code.alias("code"))
    sizes = materialize(
        coded.groupBy("code").count().select("code", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    tiles = materialize(
        coded.join(sizes, "code").groupBy("code", part.alias("part")).agg(F.collect_list("bits").alias("tile"))
    )
    steps = F.array(*[F.struct(*[F.lit(x) for x in s]) for s in _tile_pairs(radius)])
    near = sizes.select("code", "parts", F.explode(steps).alias("step"))
    quarter = [F.shiftright("code", 5 * i).bitwiseAND(F.lit(31)) + F.col("step")[f"col{i + 1}"] for i in range(4)]
    inside = F.lit(True)
    for q in quarter:
        inside = inside & q.between(0, 16)
    near = near.where(inside).select(
        "code", "parts", sum((q * 32**i for i, q in enumerate(quarter)), F.lit(0)).alias("code_b")
    )
    others = sizes.select(F.col("code").alias("code_b"), F.col("parts").alias("parts_b"))
    pairs = (
        near.join(others, "code_b")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("part_b", F.explode(F.sequence(F.lit(0), F.col("parts_b") - 1)))
        .where("code <> code_b or part <= part_b")
    )
    right = tiles.select(F.col("code").alias("code_b"), F.col("part").alias("part_b"), F.col("tile").alias("tile_b"))
    met = pairs.join(tiles, ["code", "part"]).join(right, ["code_b", "part_b"])
    same = (F.col("code") == F.col("code_b")) & (F.col("part") == F.col("part_b"))

    def compare(batch: pa.RecordBatch) -> dict | None:
        found: tuple[list, list] = ([], [])
        for one, x, y in zip(*(batch.column(n) for n in ("same", "tile", "tile_b"))):
            left = x.values.to_numpy().view(np.uint64)
            ends = _links(left, None if one.as_py() else y.values.to_numpy().view(np.uint64), radius)
            for ours, new in zip(found, ends):
                if len(new):
                    ours.append(new.view(np.int64))
        return {"a": np.concatenate(found[0]), "b": np.concatenate(found[1])} if found[0] else None

    return map_batches(met.select(same.alias("same"), "tile", "tile_b"), compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, bits, component_id) per document; component_id is the least doc_id reachable by links.

    Texts link if their fingerprints differ in at most `radius` bits; texts without words
    have fingerprint 0 and link like any other. Null ids are ignored in the least id, which
    is null only where a whole component has none. Rows that repeat an id are each returned.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(distinct, radius))
    merged = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )
    firsts = merged.groupBy("root").agg(F.min("first").alias("component_id"))
    components = materialize(merged.select("bits", "root").join(firsts, "root").select("bits", "component_id"))
    return prints.join(components, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keeps the document with the least id of every group of near-duplicates, with all its columns.

    Rows that repeat the kept id stay together, and so do documents without an id in a
    group that has none.
    """
    groups = near_duplicates(docs, shingle_words, radius)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    rows = docs.select("doc_id", F.struct("*").alias("_row"))
    return rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select("_row.*")
