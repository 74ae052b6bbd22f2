"""Snapshots, parameter buckets, exploration, page previews and tables that jobs delete after use."""

import os
from collections import Counter

from clickworks.operators import em, ranking
from clickworks.operators.model import train_pbm
from clickworks.operators.messages import latest_rank_counts
from clickworks.plans import jobs, tables
from clickworks.runtime import checkpoint_root
from clickworks.sources.params import BucketedParamStore
from tests.compare import duck, same_rows
from tests.fixtures import TRAINING, sessions_df


def _folders(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    return {name for name in os.listdir(root) if not name.startswith(".")}


def test_a_fit_leaves_only_the_table_its_result_reads(spark):
    before = _folders(spark)
    fitted = train_pbm(sessions_df(spark, TRAINING), 25)
    assert fitted.attractiveness.count() == 5
    assert [name.rsplit("-", 1)[0] for name in _folders(spark) - before] == ["em-fitted"]


def _changelog(spark, rows):
    return spark.createDataFrame(rows, "msg_offset bigint, value string")


def test_snapshot_and_rest_equal_the_whole_changelog(spark, tmp_dir):
    rows = [(i * 3, f'{{"rank": {i % 5}, "count": {i * 7 % 11}}}' if i % 4 else "no json") for i in range(40)]
    path = f"{tmp_dir}/counts"
    for end in (0, 13, 13, 29, 40):
        found = jobs.refresh_rank_counts(_changelog(spark, rows[:end]), path)
        expected = latest_rank_counts(_changelog(spark, rows[:end]))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_records_before_the_snapshot_are_not_folded_again(spark, tmp_dir):
    path = f"{tmp_dir}/counts"
    jobs.refresh_rank_counts(_changelog(spark, [(5, '{"rank": 1, "count": 2}'), (9, "no json")]), path)
    late = _changelog(spark, [(8, '{"rank": 1, "count": 3}'), (10, '{"rank": 2, "count": 4}')])
    assert sorted(map(tuple, jobs.refresh_rank_counts(late, path).collect())) == [(1, 2), (2, 4)]


def test_attractiveness_in_buckets_joins_without_a_shuffle(spark, tmp_dir):
    attr = spark.range(1000).selectExpr("id % 50 query", "id resultId", "1.0D attrNumerator", "2L attrDenominator")
    exam = spark.createDataFrame([(1, 1.0, 2)], "rank int, examNumerator double, examDenominator bigint")
    store = BucketedParamStore(f"{tmp_dir}/params", 4)
    for _ in range(2):
        store.publish(attr, exam)
    stored, _ = store.read(spark)
    assert stored.count() == 1000
    numbered = spark.range(5000).selectExpr("id request_id", "1L rank", "id % 50 query", "id resultId")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = ranking.lookup_attractiveness(numbered, stored)
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert joined.where("attrNumerator is not null").count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_exploration_shows_every_result_at_every_place_equally_often(spark):
    pages = spark.range(6000).selectExpr("id request_id", "7L query", "array(40L, 10L, 30L, 20L) results")
    rows = ranking.explore_pages(pages, 1).collect()
    places = Counter((row.ranked.index(x), j) for row in rows for j, x in enumerate(row.results))
    spread = (6000 * 0.25 * 0.75) ** 0.5
    assert len(places) == 16 and all(abs(n - 1500) < 6 * spread for n in places.values())
    again = ranking.explore_pages(pages.repartition(7), 1).collect()
    other = ranking.explore_pages(pages, 2).collect()
    assert sorted(again) == sorted(rows) != sorted(other)


def test_exploration_keeps_repeated_ids_and_empty_pages(spark):
    pages = spark.createDataFrame([(1, 5, [3, 3, 4]), (2, 5, [])], "request_id bigint, query bigint, results array<bigint>")
    shown = {row.request_id: sorted(row.results) for row in ranking.explore_pages(pages, 1).collect()}
    assert shown == {1: [3, 3, 4], 2: []}


def test_page_preview_lists_exactly_the_changed_pages(spark, sf_small):
    named = {name: tables.table(spark, sf_small, name) for name in ("attr_params", "exam_params", "rank_requests")}
    changes = {row["query"]: row for row in tables.page_changes(spark, sf_small).collect()}
    model, sessions = tables.load_model(spark, sf_small), tables.read_sessions_parquet(spark, sf_small)
    fitted, _ = jobs.retrain_pbm(model, sessions, em.JOB_ITERATIONS)
    asked = named["rank_requests"].where("candidates is null")
    old = {r.request_id: r for r in ranking.rerank_queries(asked, named["attr_params"], named["exam_params"]).collect()}
    new = {r.request_id: r for r in ranking.rerank_queries(asked, fitted.attractiveness, fitted.examination).collect()}
    seen = Counter(r["query"] for r in old.values())
    for key, row in old.items():
        change = changes.get(row["query"])
        assert (change is not None) == (row.results != new[key].results)
        if change:
            assert (change.oldResults, change.newResults) == (row.results, new[key].results)
            assert change.moved == sum(a != b for a, b in zip(row.results, new[key].results))
    assert changes and all(row.requests == seen[query] for query, row in changes.items())
