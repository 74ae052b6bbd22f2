import hashlib
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickworks.functions.ids import query_id
from clickworks.functions.scoring import round4
from clickworks.operators import ranking, report
from clickworks.operators.model import train_pbm
from tests.fixtures import TRAINING, sessions_df

KNOWN_IDS = {"": 8366, "scala": 657, "big data": 9158, "java streaming": 8005, "héllo": 5008, "q2533": 0}


def test_query_ids_match_known_values_and_hashlib(spark):
    texts = list(KNOWN_IDS) + ["HELLO ", "héllo", "漢字", "\U0001f600 emoji", "x" * 5000]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    got = {r.text: r.q for r in df.select("text", query_id(F.col("text")).alias("q")).collect()}
    for t in texts:
        expected = int.from_bytes(hashlib.md5(t.encode("utf-8")).digest(), "big") % 10000
        assert got[t] == expected
    for t, v in KNOWN_IDS.items():
        assert got[t] == v
    assert got[None] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=0.0, max_value=1.0, allow_nan=False), min_size=1, max_size=400))
def test_round4_matches_python_round(spark_session_for_hypothesis, xs):
    spark = spark_session_for_hypothesis
    extra = [k / 20000 for k in range(0, 40, 1)] + [5e-05, 0.03125, 0.00015]
    values = xs + extra
    rows = spark.createDataFrame([(x,) for x in values], "x double").select("x", round4(F.col("x")).alias("r")).collect()
    for r in rows:
        assert r.r == round(r.x, 4), r.x


def _requests(spark, rows):
    # Re-ranking requests made up for the test.
    return spark.createDataFrame(rows, "request_id bigint, text string, candidates array<bigint>")


def test_rerank_matches_worked_example(spark):
    fit = train_pbm(sessions_df(spark, TRAINING), iterations=2)
    attr = fit.attractiveness.select("query", "resultId", "attrNumerator", "attrDenominator")
    numbered = spark.createDataFrame(
        [(1, i + 1, 1, d) for i, d in enumerate([12, 11, 10, 13, 9])], "request_id bigint, rank bigint, query bigint, resultId bigint"
    )
    scored = ranking.score_candidates(numbered, attr, ranking.Examination(fit.examination))
    scores = {r.resultId: r.score for r in scored.collect()}
    assert scores == {12: 0.2810, 11: 0.2011, 10: 0.2978, 13: 0.0, 9: 0.0}
    page = ranking.rerank_results(scored).collect()[0]
    assert page.results == [10, 12, 11, 9, 13]


def test_rerank_queries_keeps_every_request(spark):
    attr = spark.createDataFrame(
        [(8366, 8367, 1.0, 2), (8366, 8367, 1.0, 2), (8366, 8368, 3.0, 4)],
        "query bigint, resultId bigint, attrNumerator double, attrDenominator bigint",
    )
    exam = spark.createDataFrame([(1, 1.0, 2), (2, 1.0, 2), (3, 1.0, 4)], "rank int, examNumerator double, examDenominator bigint")
    requests = _requests(
        spark,
        [
            (1, None, None),  # null text: the empty string's default page
            (2, "", [8368, 8367, 8367, 1]),  # duplicate candidate kept
            (3, "", []),  # empty list: empty page
            (4, "scala", [5, 4]),  # unseen pairs: ids ascending
        ],
    )
    got = {r.request_id: (r.query, r.results) for r in ranking.rerank_queries(requests, attr, exam).collect()}
    assert got[1][0] == 8366 and got[1][1][:2] == [8367, 8368] and len(got[1][1]) == 10
    # scores: 8368 at rank 1 -> 0.75*0.5, 8367 at rank 2 -> 0.25, 8367 at rank 3 -> 0.125
    assert got[2] == (8366, [8368, 8367, 8367, 1])
    assert got[3] == (8366, [])
    assert got[4] == (657, [4, 5])
    json_pages = ranking.ranked_pages_json(ranking.rerank_queries(requests, attr, exam)).collect()
    assert len(json_pages) == 4


def test_lookups_keep_unseen_candidates(spark):
    attr = spark.createDataFrame([(657, 657, 1.0, 4)], "query bigint, resultId bigint, attrNumerator double, attrDenominator bigint")
    exam = spark.createDataFrame([(1, 2.0, 4)], "rank int, examNumerator double, examDenominator bigint")
    numbered = ranking.number_candidates(_requests(spark, [(7, "scala", [657, 658, 657])]))
    la = {(r.rank): r.attrNumerator for r in ranking.lookup_attractiveness(numbered, attr).collect()}
    le = {(r.rank): r.examNumerator for r in ranking.lookup_examination(numbered, exam).collect()}
    assert la == {1: 1.0, 2: None, 3: 1.0}
    assert le == {1: 2.0, 2: None, 3: None}
    scores = {r.rank: r.score for r in ranking.click_probabilities(numbered, attr, exam).collect()}
    assert scores == {1: 0.125, 2: 0.0, 3: 0.0}
    assert math.isclose(scores[1], 0.25 * 0.5)


def test_examination_join_path_scores_the_same(spark, monkeypatch):
    attr = spark.createDataFrame([(657, 657, 1.0, 4)], "query bigint, resultId bigint, attrNumerator double, attrDenominator bigint")
    exam = spark.createDataFrame([(1, 2.0, 4)], "rank int, examNumerator double, examDenominator bigint")
    numbered = ranking.number_candidates(_requests(spark, [(7, "scala", [657, 658, 657])]))
    small = {r.rank: r.score for r in ranking.click_probabilities(numbered, attr, exam).collect()}
    monkeypatch.setattr(ranking, "MAX_LITERAL_RANKS", 0)
    joined = {r.rank: r.score for r in ranking.click_probabilities(numbered, attr, exam).collect()}
    assert small == joined == {1: 0.125, 2: 0.0, 3: 0.0}
    pages = ranking.rerank_queries(_requests(spark, [(7, "scala", [658, 657])]), attr, exam).collect()
    assert pages[0].results == [657, 658]


def test_click_gain_ranks_pages_without_a_row_per_impression(spark, capsys):
    sessions = sessions_df(spark, [(1, "2026-02-05 10:11:12", [(10, False), (11, True)]), (2, None, [(7, True)]), (3, None, [(1, True)] * 3)])
    attr = spark.createDataFrame([(1, 10, 2.0, 10), (1, 11, 8.0, 10)], "query long, resultId long, attrNumerator double, attrDenominator long")
    exam = spark.createDataFrame([(1, 9.0, 10), (2, 4.5, 10)], "rank long, examNumerator double, examDenominator long")
    gain = report.rerank_click_gain(sessions, attr, exam)
    assert sorted(map(tuple, gain.collect())) == [(1, 1, 1, 2.0), (2, 1, 1, 1.0)]
    gain.explain()
    assert "Generate" not in capsys.readouterr().out
