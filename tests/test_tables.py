"""Properties of the jobs over the shared test tables."""

import json
import os
from collections import Counter

import pytest

from clickworks.plans import tables


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_stamped_payloads_are_the_bodies_plus_a_timestamp(spark, root):
    posts = {r.post_id: r.body for r in tables.table(spark, root, "feedback_posts").collect()}
    for r in tables.stamp_feedback(spark, root).collect():
        body = json.loads(posts[r.post_id])
        value = json.loads(r.value)
        assert next(iter(value)) == "timestamp"
        assert [k for k in value if k != "timestamp"] == [k for k in body if k != "timestamp"]
        assert {k: v for k, v in value.items() if k != "timestamp"} == {k: v for k, v in body.items() if k != "timestamp"}
        if "timestamp" in body:
            assert not r.stamped and value["timestamp"] == body["timestamp"]
        else:
            assert r.stamped and len(value["timestamp"]) == 19


def test_record_ids_group_whole_sessions(spark, root):
    rows = tables.assign_record_ids(spark, root).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.recordId, []).append(r)
    for imps in by_id.values():
        assert len({r.query for r in imps}) == 1
        assert sorted(r.rank for r in imps) == list(range(1, len(imps) + 1))
    sessions = tables.read_sessions_parquet(spark, root).where("size(results) > 0").count()
    assert len(by_id) == sessions


def test_merge_history_keeps_every_row(spark, root):
    merged = tables.merge_history(spark, root)
    saved = tables.table(spark, root, "saved_model")
    priors = tables.init_priors(spark, root)
    assert merged.count() == saved.count() + priors.count()
    old_ids = {r.recordId for r in saved.select("recordId").distinct().collect()}
    new = merged.where("attrNumerator = 1.0 AND attrDenominator = 2 AND examNumerator = 1.0 AND examDenominator = 2")
    assert not old_ids & {r.recordId for r in new.select("recordId").distinct().collect()}


def test_compaction_keeps_newest_and_is_stable(spark, root):
    out = tables.compact_sessions(spark, root).collect()
    keys = Counter((r.query, r.rn) for r in out)
    assert max(keys.values()) == 1
    per_query = {}
    for r in out:
        per_query.setdefault(r.query, []).append(r)
    for rows in per_query.values():
        rows.sort(key=lambda r: r.rn)
        assert [r.rn for r in rows] == list(range(1, len(rows) + 1))
        stamps = [r.timestamp for r in rows]
        non_null = [s for s in stamps if s is not None]
        assert non_null == sorted(non_null, reverse=True)
        assert stamps[: len(non_null)] == non_null


def test_streams_equal_their_batch_forms(spark, root):
    assert sorted(map(tuple, tables.stream_clicks_by_rank(spark, root).collect())) == sorted(
        map(tuple, tables.clicks_by_rank(spark, root).collect())
    )
    published = {r.rank: (bytes(r.msg_key), r["count"]) for r in tables.stream_publish_counts(spark, root).collect()}
    assert all(k == rank.to_bytes(8, "big", signed=True) for rank, (k, _) in published.items())
    stream_rows = sorted(map(str, tables.stream_sessions(spark, root).collect()))
    assert stream_rows == sorted(map(str, tables.drop_malformed_events(spark, root).collect()))
    ingested = {r.post_id: r.value for r in tables.ingest_feedback(spark, root).collect()}
    assert ingested == {r.post_id: r.value for r in tables.stamp_feedback(spark, root).collect()}


def test_rules_and_synthetic_traffic(spark, root):
    rules = tables.table(spark, root, "click_rules").collect()
    judged = tables.validate_click_rules(spark, root).collect()

    def expected(rule):
        clauses = rule.click_probabilities
        if any(c is None or c.probability is None or c.positions is None for c in clauses):
            return False
        if any(not (0 < c.probability <= 100) for c in clauses):
            return False
        return all(c["count"] is None or 0 <= c["count"] <= len(c.positions) for c in clauses)

    assert sorted((r.name, expected(r)) for r in rules) == sorted((r.name, r.valid) for r in judged)
    texts = tables.synthesize_queries(spark, root).collect()
    assert texts and all(t.text for t in texts)
    again = tables.synthesize_queries(spark, root).collect()
    assert texts == again
    sessions = tables.synthesize_sessions(spark, root).collect()
    assert len(sessions) == len(texts)
