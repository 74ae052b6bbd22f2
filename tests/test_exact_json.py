"""Broken, repeated and very precise JSON values. All texts here are made up for the tests."""

import json
from itertools import product

import pytest
from pyspark.sql import functions as F

from clickworks.functions import jsonvalues as jv
from clickworks.functions.times import wall_time
from clickworks.operators.feedback import stamp_feedback, validate_feedback
from clickworks.operators.impressions import assign_record_ids
from clickworks.operators.messages import decode_rank_count, latest_rank_counts
from clickworks.sources.sessions import ROW_KEY, sessions_from_json_lines
from clickworks.streaming.feedback import judged_posts

BODY = '{"query":1,"results":[]}'
TRAILING = [" trailing", " {}", "}", "]", ",1", '],[2', '},{"a":1']


@pytest.mark.parametrize("text", TRAILING)
def test_text_after_a_value_makes_it_invalid(spark, text):
    posts = spark.createDataFrame([(1, BODY + text), (2, BODY + " \n")], "post_id bigint, body string")
    accepted = {r.post_id: (r.accepted, r.reason) for r in validate_feedback(posts).collect()}
    assert accepted == {1: (False, "invalid_json"), 2: (True, None)}
    sessions, rejected = sessions_from_json_lines(posts.select("post_id", F.col("body").alias("value")))
    assert [r.post_id for r in sessions.collect()] == [2] and [r.post_id for r in rejected.collect()] == [1]


def _is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_only_one_whole_value_is_parsed(spark):
    tokens = ["1", '"a"', ",", ":", "[", "]", "{", "}"]
    texts = ["".join(t) for n in range(6) for t in product(tokens, repeat=n)]
    found = spark.createDataFrame([(t,) for t in texts], "t string").where(jv.parse(F.col("t")).isNotNull())
    assert {r.t for r in found.collect()} == set(filter(_is_json, texts))


def test_judging_posts_looks_up_no_absent_members(spark, capsys):
    # Each such lookup raises and catches an exception inside Spark.
    posts = spark.createDataFrame([(1, BODY)], "post_id bigint, body string").withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    capsys.readouterr()
    judged_posts(posts).explain(True)
    plan = capsys.readouterr().out
    assert "$[0]" in plan and "$[1]" not in plan and "$.timestamp" not in plan


def test_a_broken_count_record_does_not_win(spark):
    good, late = '{"rank":1,"count":5}', '{"rank":1,"count":9} x'
    log = spark.createDataFrame([(1, good), (2, late)], "msg_offset bigint, value string")
    assert log.select(decode_rank_count(F.col("value")).alias("d")).where("d is not null").count() == 1
    assert [tuple(r) for r in latest_rank_counts(log).collect()] == [(1, 5)]


def test_tiny_fractions_are_not_integers(spark):
    rows = spark.createDataFrame([("0.00000000001",), ("3.000",), ("1e2",), ("7",)], "t string")
    got = [r[0] for r in rows.select(jv.integral_number(jv.parse(F.col("t")))).collect()]
    assert got == [None, 3, 100, 7]


def test_numeric_timestamps_keep_their_text(spark):
    lines = spark.createDataFrame([(i, '{"query":1,"timestamp":%s}' % t) for i, t in enumerate(["1.50", "1e5", "12"])], "i int, value string")
    sessions, _ = sessions_from_json_lines(lines)
    assert [r.timestamp for r in sessions.orderBy("i").collect()] == ["1.50", "1e5", "12"]


def test_stamping_keeps_large_numbers_beside_a_client_timestamp(spark):
    body = '{"n":%s,"query":1,"timestamp":"2026-01-01 00:00:00","s":"a\\"b","z":null,"o":{"k":1.50}}' % ("1234567890" * 5)
    posts = spark.createDataFrame([(1, body)], "post_id bigint, body string").withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    value = stamp_feedback(posts).first().value
    assert "1234567890" * 5 in value and "1.50" in value
    assert json.loads(value) == json.loads(body)


def test_the_repeated_hour_keeps_both_instants(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 05:30 and 06:30 UTC on the day that clocks go back in New York.
        instants = spark.createDataFrame([(1793511000,), (1793514600,)], "s bigint").select(F.timestamp_seconds("s").alias("t"))
        got = [r[0] for r in instants.select(F.date_format(wall_time(F.col("t"), "+03:00"), "HH:mm")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["08:30", "09:30"]


def test_record_ids_differ_between_jobs_over_the_same_rows(spark):
    page = [(7, True), (8, False)]
    schema = f"query bigint, results array<struct<resultId:bigint,clicked:boolean>>, {ROW_KEY} string"
    sessions = spark.createDataFrame([(1, page, "file#0"), (1, page, "file#1")], schema)
    both = assign_record_ids(sessions).union(assign_record_ids(sessions))
    assert both.select("recordId", "rank").distinct().count() == 8
    assert both.select("recordId").distinct().count() == 4
