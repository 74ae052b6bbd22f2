"""Ranked search against its reference SQL. All texts are made up for the tests."""

import random

import duckdb
import numpy as np
import pandas as pd

from clickworks.llm import lexical, queries


def expected(docs, items):
    database = duckdb.connect()
    for name, rows, key in (("documents", docs, "doc_id"), ("benchmark", items, "item_id")):
        database.register(name, pd.DataFrame(rows, columns=[key, "text"]).astype({key: "Int64"}))
    return sorted(database.execute(queries.RANKED_SEARCH_SQL).fetchall())


def found(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "'x' as score", "1 as n").repartition(3)
    return sorted(map(tuple, lexical.search(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()))


def test_results_equal_the_reference_sql(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(90)] + ["Äpfel", "ÄPFEL", "日本語", "don't", "a_b", "X9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.choice([0, 1, 8, 60, 900])))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, "\n\t--")]
    items = [(i, " ".join(draw.choices(words, k=k))) for i, k in enumerate([0, 1, 2, 5, 40, 90, 300])]
    items += [(20, None), (21, "neverseen"), (22, "neverseen W1 w1"), (23, "don't"), (23, "don't")]
    assert found(spark, docs, items) == expected(docs, items)


def test_nothing_to_search_or_to_find(spark):
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a")], []) == found(spark, [(1, None)], [(1, "a")]) == []


def test_groups_have_equal_bits():
    bits = np.random.default_rng(2).random((70, 300)) < 0.02
    first, group = lexical._groups(bits)
    assert (bits[:, first][:, group] == bits).all() and len(first) == len({tuple(c) for c in bits.T.tolist()})


def test_items_are_ranked_in_blocks(spark, monkeypatch):
    docs, items = [(i, f"a b{i % 3}") for i in range(9)], [(i, f"b{i % 3} a") for i in range(7)]
    whole = found(spark, docs, items)
    monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", 2)
    assert found(spark, docs, items) == whole and len(whole) == 63
