import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from clickworks.operators import synthetic
from tests.fixtures import sessions_df

N = 3000


def _rule(clauses, phrases=None, name="r"):
    return Row(name=name, queries_parts=phrases, click_probabilities=[Row(probability=p, positions=pos, count=c) for p, pos, c in clauses], reason=None)


def _pages(spark, n=N):
    rows = [(1, "t", [(i, False) for i in range(10)]) for _ in range(n)]
    df = sessions_df(spark, rows)
    return df.withColumn("_k", F.monotonically_increasing_id())


def _clicks_per_rank(df):
    counts = {}
    for r in df.collect():
        for i, x in enumerate(r.results):
            if x.clicked:
                counts[i + 1] = counts.get(i + 1, 0) + 1
    return counts


def test_shipped_rules_click_exactly_their_ranks(spark):
    pages = _pages(spark, 200)
    first = synthetic.apply_click_rules(pages, _rule([(100.0, [1, 2, 3], 3)]), 1, F.col("_k"))
    last = synthetic.apply_click_rules(pages, _rule([(100.0, [8, 9, 10], 3)]), 1, F.col("_k"))
    assert _clicks_per_rank(first) == {1: 200, 2: 200, 3: 200}
    assert _clicks_per_rank(last) == {8: 200, 9: 200, 10: 200}


def test_clause_frequencies_follow_the_law(spark):
    pages = _pages(spark)
    rule = _rule([(50.0, [4], None), (12.5, [3, 4, 6, 7], 2)])
    got = _clicks_per_rank(synthetic.apply_click_rules(pages, rule, 7, F.col("_k")))
    for rank in range(1, 11):
        p = synthetic.planted_click_rate(rule, rank)
        sd = math.sqrt(N * p * (1 - p)) or 1.0
        assert abs(got.get(rank, 0) - N * p) <= 4 * sd, (rank, got.get(rank), N * p)
    assert math.isclose(synthetic.planted_click_rate(_rule([(50.0, [4], None)]), 4), 51 / 101)
    again = _clicks_per_rank(synthetic.apply_click_rules(pages, rule, 7, F.col("_k")))
    assert got == again


def test_invalid_rules_are_reported(spark):
    rules = spark.createDataFrame(
        [
            ("zero", None, [(0.0, [1], None)]),
            ("too-few", None, [(100.0, [1, 2], 3)]),
            ("missing", None, [(None, [1], None)]),
            ("empty", None, []),
            ("ok", ["a"], [(100.0, [1, 2], 2), (0.5, [3], None)]),
        ],
        "name string, queries_parts array<string>, click_probabilities array<struct<probability:double,positions:array<int>,count:int>>",
    )
    got = {r.name: (r.valid, r.reason) for r in synthetic.validate_click_rules(rules).collect()}
    assert got["zero"][0] is False and got["too-few"][0] is False and got["missing"][0] is False
    assert got["empty"] == (True, None) and got["ok"] == (True, None)
    assert len({got["zero"][1], got["too-few"][1], got["missing"][1]}) == 3
    with pytest.raises(ValueError):
        synthetic.pick_rule(rules, "zero")
    with pytest.raises(ValueError):
        synthetic.pick_rule(rules, "absent")


def test_query_texts_follow_the_law(spark):
    phrases = ["a", "b", "c", "d"]
    rows = synthetic.synthesize_queries(spark, _rule([], phrases), N, 11).collect()
    ks = {}
    entries = {p: 0 for p in phrases}
    for r in rows:
        parts = r.text.split(" ")
        assert len(parts) == len(set(parts)) and set(parts) <= set(phrases)
        ks[len(parts)] = ks.get(len(parts), 0) + 1
        for p in parts:
            entries[p] += 1
    L = len(phrases)
    for k in range(1, L + 1):
        p = 1 / L
        assert abs(ks.get(k, 0) - N * p) <= 4 * math.sqrt(N * p * (1 - p))
    for p_name, c in entries.items():
        p = (L + 1) / (2 * L)
        assert abs(c - N * p) <= 4 * math.sqrt(N * p * (1 - p))
    default = synthetic.synthesize_queries(spark, _rule([], None), 50, 1).collect()
    assert all(set(r.text.split(" ")) <= {"hello", "world"} for r in default)
    with pytest.raises(ValueError):
        synthetic.synthesize_queries(spark, _rule([], []), 5, 1)


def test_synthetic_sessions_follow_text_model_and_rule(spark):
    from clickworks.functions.ids import query_id
    from clickworks.operators import ranking

    attr = spark.createDataFrame(
        [(q, q + 3, 3.0, 4) for q in range(10000)], "query bigint, resultId bigint, attrNumerator double, attrDenominator bigint"
    )
    exam = spark.createDataFrame([(r, 1.0, 2) for r in range(1, 11)], "rank int, examNumerator double, examDenominator bigint")
    rule = _rule([(100.0, [1, 2], 2)], ["alpha beta", "gamma", "delta"])
    rows = synthetic.synthesize_sessions(spark, rule, attr, exam, 300, 5, "2026-01-01 00:00:00").collect()
    check = spark.createDataFrame([(r.text,) for r in rows], "text string").select("text", query_id(F.col("text")).alias("q"))
    ids = {r.text: r.q for r in check.collect()}
    for r in rows:
        assert r.query == ids[r.text] and r.timestamp == "2026-01-01 00:00:00"
        page = [x.resultId for x in r.results]
        assert page[0] == r.query + 3 and sorted(page[1:]) == [r.query + i for i in range(10) if i != 3]
        assert [x.clicked for x in r.results] == [True, True] + [False] * 8
    requests = spark.createDataFrame([(i, r.text, None) for i, r in enumerate(rows)], "request_id bigint, text string, candidates array<bigint>")
    pages = {r.request_id: r.results for r in ranking.rerank_queries(requests, attr, exam).collect()}
    assert all(pages[i] == [x.resultId for x in r.results] for i, r in enumerate(rows))


def test_position_bias_report_compares_planted_and_fitted(spark, data_root):
    import os

    from clickworks.plans import tables

    out = tables.recover_position_bias(spark, os.path.join(data_root, "sf0.1")).collect()
    assert [r.rank for r in out] == list(range(1, 11))
    for r in out:
        assert abs(r.recovered - r.planted) < 0.08, r
