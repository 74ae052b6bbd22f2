import datetime as dt
import json

from pyspark.sql import functions as F

from clickworks import schemas
from clickworks.operators import feedback, messages
from clickworks.sources.sessions import sessions_from_json_lines
from tests.fixtures import TRAINING, sessions_df

# Made-up client payloads: (body, accepted, counts in the stream)
PAYLOADS = [
    ('{"query":1,"results":[{"resultId":10,"clicked":true}]}', True, True),
    ('{"query":1,"timestamp":"t","results":[],"x":5}', True, True),
    ('{"query":1}', True, False),
    ('{"query":1,"timestamp":null,"results":[]}', True, False),
    ('{"query":1,"results":[{"resultId":10,"clicked":true},{"resultId":11,"clicked":null}]}', True, False),
    ('{"query":0,"results":[]}', False, None),
    ('{"results":[]}', False, None),
    ('{"query":1,"results":[{"resultId":10}]}', False, None),
    ('{"query":1,"results":null}', False, None),
    ("not json", False, None),
    ('  {"query":"123","results":[{"resultId":"5","clicked":false}]}\n', True, True),
    ('{"query":123.0,"results":[]}', True, True),
    ('{"query":false}', False, None),
    ('{"query":[],"results":[]}', False, None),
    ('{"query":{"a":1}}', True, False),
    ('[1,2]', False, None),
    ("", False, None),
    (None, False, None),
]
RECEIVED = dt.datetime(2026, 2, 2, 4, 8, 42, tzinfo=dt.timezone.utc)


def _posts(spark):
    rows = [(i, RECEIVED, b) for i, (b, _, _) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "post_id bigint, received_at timestamp, body string")


def test_validation_follows_payload_table(spark):
    got = {r.post_id: (r.accepted, r.reason) for r in feedback.validate_feedback(_posts(spark)).collect()}
    for i, (_, accepted, _) in enumerate(PAYLOADS):
        assert got[i][0] is accepted, PAYLOADS[i]
        assert (got[i][1] is None) is accepted
    zero = {r.post_id: r.accepted for r in feedback.validate_feedback(_posts(spark), allow_zero_query=True).collect()}
    assert zero[5] is True and zero[12] is False


def test_stamping_keeps_keys_order_and_types(spark):
    judged = feedback.validate_feedback(_posts(spark)).where("accepted")
    out = {r.post_id: r for r in feedback.stamp_feedback(judged).collect()}
    first = out[0]
    assert first.stamped and first.timestamp == "2026-02-02 07:08:42"
    assert list(json.loads(first.value)) == ["timestamp", "query", "results"]
    kept = out[1]
    assert not kept.stamped and kept.timestamp == "t"
    assert json.loads(kept.value) == {"timestamp": "t", "query": 1, "results": [], "x": 5}
    assert list(json.loads(kept.value)) == ["timestamp", "query", "results", "x"]
    assert json.loads(out[3].value)["timestamp"] is None and out[3].timestamp is None
    quoted = json.loads(out[10].value)
    assert quoted["query"] == "123" and quoted["results"][0]["resultId"] == "5"
    for i, row in out.items():
        body = json.loads(PAYLOADS[i][0])
        parsed = json.loads(row.value)
        assert {k: v for k, v in parsed.items() if k != "timestamp" or "timestamp" in body} == body


def test_published_payloads_decode_as_the_table_says(spark):
    judged = feedback.validate_feedback(_posts(spark)).where("accepted")
    stamped = feedback.stamp_feedback(judged).withColumn("msg_offset", F.col("post_id"))
    decoded = {r.msg_offset: r.decoded for r in messages.decode_sessions(stamped).collect()}
    for i, (_, accepted, counts) in enumerate(PAYLOADS):
        if accepted:
            assert decoded[i] is counts, PAYLOADS[i]
    ranked = messages.clicked_ranks(messages.drop_malformed_events(stamped), "msg_offset")
    counts = {r.rank: r["count"] for r in messages.clicks_by_rank(ranked).collect()}
    assert counts == {1: 1}


def test_clicks_by_rank_over_the_training_pages(spark):
    payloads = messages.encode_sessions(sessions_df(spark, TRAINING)).withColumn("msg_offset", F.monotonically_increasing_id())
    ranked = messages.clicked_ranks(messages.drop_malformed_events(payloads))
    assert {r.rank: r["count"] for r in messages.clicks_by_rank(ranked).collect()} == {1: 2, 2: 1}


def test_session_payloads_round_trip(spark):
    rows = TRAINING + [(5, None, [(None, True), (7, None)]), (6, "x", []), (7, "y", None)]
    df = sessions_df(spark, rows)
    enc = messages.encode_sessions(df)
    for r in enc.collect():
        assert set(json.loads(r.value)) == {"timestamp", "query", "results"}
    back = enc.select(F.from_json("value", schemas.SESSION).alias("s")).select("s.*")
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_small_record_codecs_round_trip(spark):
    df = spark.createDataFrame([(3, True), (10, True)], "rank bigint, clicked boolean")
    enc = df.select(messages.encode_ranked_click(F.col("rank"), F.col("clicked")).alias("v"))
    dec = enc.select(messages.decode_ranked_click(F.col("v")).alias("d")).select("d.*")
    assert sorted(map(tuple, dec.collect())) == [(3, True), (10, True)]
    bad = spark.createDataFrame([('{"rank":"3","clicked":true}',), ('{"rank":3}',), ("x",)], "v string")
    assert all(r.d is None for r in bad.select(messages.decode_ranked_click(F.col("v")).alias("d")).collect())
    counts = spark.createDataFrame([(1, 5), (2, 0)], "rank bigint, count bigint")
    enc = counts.select(messages.encode_rank_count(F.col("rank"), F.col("count")).alias("value"))
    assert all(set(json.loads(r.value)) == {"rank", "count"} for r in enc.collect())
    dec = enc.select(messages.decode_rank_count(F.col("value")).alias("d")).select("d.*")
    assert sorted(map(tuple, dec.collect())) == [(1, 5), (2, 0)]


def test_latest_count_wins_even_when_smaller(spark):
    log = spark.createDataFrame(
        [(1, '{"rank":1,"count":5}'), (2, '{"rank":1,"count":7}'), (3, '{"rank":1,"count":2}'), (4, "junk"), (5, '{"rank":2,"count":1.5}')],
        "msg_offset bigint, value string",
    )
    assert [tuple(r) for r in messages.latest_rank_counts(log).collect()] == [(1, 2)]
    key = log.select(messages.rank_key(F.lit(258)).alias("k")).first().k
    assert bytes(key) == (258).to_bytes(8, "big")


def test_json_lines_reader_is_lenient_and_reports(spark):
    lines = spark.createDataFrame(
        [
            (1, '{"query": 1, "timestamp": 17, "results": [{"resultId": "2", "clicked": "true"}], "x": 1}'),
            (2, '{"query": "3", "timestamp": "t", "results": {}}'),
            (3, "[1]"),
            (4, "{broken"),
        ],
        "msg_offset bigint, value string",
    )
    sessions, rejected = sessions_from_json_lines(lines)
    got = {r.msg_offset: r for r in sessions.collect()}
    assert got[1].query == 1 and got[1].timestamp == "17" and got[1].results[0].resultId is None
    assert got[1].results[0].clicked is None
    assert got[2].query is None and got[2].timestamp == "t" and got[2].results is None
    assert sorted(r.msg_offset for r in rejected.collect()) == [3, 4]


def test_a_null_receive_time_gives_valid_json(spark):
    posts = spark.createDataFrame([(1, None, '{"query":1,"results":[]}'), (2, None, '{"query":1,"timestamp":"t"}')], "post_id bigint, received_at timestamp, body string")
    values = {r.post_id: (r.timestamp, json.loads(r.value)) for r in feedback.stamp_feedback(posts).collect()}
    assert values == {1: (None, {"timestamp": None, "query": 1, "results": []}), 2: ("t", {"timestamp": "t", "query": 1})}
