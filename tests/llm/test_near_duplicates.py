"""SimHash groups, line dedup, edit fingerprints and components against brute force. All texts are made up."""

import random
from pathlib import Path

import numpy as np
import xxhash
from pyspark.sql import functions as F

from clickworks.llm import editprint, linededup, simhash
from clickworks.llm.graph import connected_components
from clickworks.runtime import checkpoint_root

DOCS = "doc_id bigint, text string, _row int, line string, tokens string"


def groups(n, linked):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_paths_stars_and_single_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (5, 5), (201, 200)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert len({roots[i] for i in range(41)}) == 1 and len({roots[i] for i in range(100, 140)}) == 1
    assert len(set(roots.values())) == 3 and len(roots) == 83
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_simhash_groups_match_all_pairs(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "One", "one two", "A b C", "a B c"]
    for _ in range(25):
        base = draw.choices(words, k=draw.choice([5, 60, 300]))
        for _ in range(3):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    assert [simhash.fingerprint(t) for t in texts] == prints
    expected = groups(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    docs = spark.createDataFrame([(i, t, 0, "", "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == dict(enumerate(expected))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected)


def test_tiles_link_whatever_lies_within_the_radius():
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(30)]
    prints = np.array(base + [b ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for b in base * 3], np.uint64)
    a, b = simhash._links(prints[:50], prints[50:], 2)
    place = {int(p): i for i, p in enumerate(prints)}
    found = {(place[int(x)], place[int(y)]) for x, y in zip(a, b)}
    across = lambda i, j: (i < 50) != (j < 50) and int(prints[i] ^ prints[j]).bit_count() <= 2
    same = lambda i, j: prints[i] == prints[j]
    assert groups(len(prints), lambda i, j: across(i, j) or same(i, j)) == groups(
        len(prints), lambda i, j: (i, j) in found or (j, i) in found or same(i, j)
    )


def test_line_dedup_matches_all_pairs(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    lines = [" ".join(draw.choices(words, k=draw.choice([3, 6, 12, 30, 60]))) for _ in range(30)]
    rows = [(0, None, 0, "", ""), (1, "", 0, "", "")]
    for doc in range(2, 60):
        text = []
        for _ in range(draw.randint(0, 6)):
            line = draw.choice(lines).split(" ")
            if draw.random() < 0.5:
                line[draw.choice([0, -1, len(line) // 2])] = draw.choice(words)
            text.append(" ".join(line))
        rows.append((doc, "\n".join(text), doc, "x", "y"))
    odd = ["short line", " short\tline\r", "one\ttwo\tthree\tfour\tfive\tsix", "one two  three four five six ", "\t", "", "同じ行がここにもある。"]
    odd += ["- - - - -", "- - - - - -", "x y x y x y", "y x y x y x", "a\xa0b", "a b", "five words are in here", " five words are in here\r"]
    rows += [(60 + i, "\n".join(draw.sample(odd, 9)), 0, "", "") for i in range(6)]
    seen, expected = [], {}
    for doc, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            found = line.encode().split()
            shingles = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} - {()}
            if not any(shingles and len(shingles & s) >= 0.8 * len(shingles | s) for s in seen):
                kept.append(line)
            seen.append(shingles)
        expected[doc] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame(rows, DOCS)
    result = linededup.dedup_lines(docs)
    assert result.columns == docs.columns
    assert {r.doc_id: r.text for r in result.collect()} == expected
    assert linededup.dedup_lines(docs.limit(0)).count() == 0


def test_line_dedup_leaves_only_the_marks_of_removed_lines_on_disk(spark):
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    line = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, line), (2, line), (3, line + " more"), (4, "another text")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in linededup.dedup_lines(docs).collect()}
    assert kept == {1: line, 2: "", 3: "", 4: "another text"}
    assert len(set(folder.iterdir()) - before) == 1


def test_edit_fingerprints_follow_edit_distance(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choices("abcdefgh ,é", k=n)) for n in (1, 2, 40, 900, 2500, 2500)]
    near = texts[4][:700] + "X" + texts[4][702:]
    half = texts[4][:1250] + texts[5][:1250]
    prints = editprint.embed([*texts, near, half, "", texts[4]])
    same = lambda i, j: editprint.likeness(prints[i : i + 1], prints[j : j + 1])[0]
    assert same(4, 9) == 1 and same(4, 6) > 0.9 and 0.3 < same(4, 7) < 0.7 and same(4, 5) < 0.1
    alone = [editprint.embed([t])[0].tolist() for t in texts]
    assert editprint.embed(texts * 10)[:6].tolist() == alone
    rows = [(1, texts[4]), (2, near), (3, texts[5]), (4, texts[4]), (5, None), (6, "")]
    prints = editprint.fingerprint_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r.doc_id: r.group_id for r in editprint.near_copy_groups(prints).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 6: 5}


def test_edit_groups_lose_no_link_within_a_band(spark, monkeypatch):
    """Chains of fingerprints, where neighbours are alike and others mostly are not."""
    monkeypatch.setattr(editprint, "TILE", 5)
    draw = np.random.default_rng(3)
    prints = []
    for _ in range(6):
        row = draw.integers(0, 255, editprint.SAMPLES, np.uint8)
        for _ in range(12):
            row = row.copy()
            row[draw.choice(np.arange(8, editprint.SAMPLES), draw.integers(5, 40), replace=False)] += 1
            prints.append(row)
    # All of them agree in the first band, so every pair is a candidate.
    prints = np.array(prints + prints[:3])
    prints[:, :4] = 7
    expected = groups(len(prints), lambda i, j: (prints[i] == prints[j]).mean() >= 0.8)
    rows = [(i, row.tobytes().hex()) for i, row in enumerate(prints)]
    found = editprint.near_copy_groups(spark.createDataFrame(rows, "doc_id bigint, fingerprint string"))
    assert {r.doc_id: r.group_id for r in found.collect()} == dict(enumerate(expected))
    assert len(set(expected)) > 12


def test_edit_groups_of_an_empty_table(spark):
    assert editprint.near_copy_groups(spark.createDataFrame([], "doc_id bigint, fingerprint string")).count() == 0
