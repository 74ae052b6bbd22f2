"""A JSON-lines archive through compaction and training. The payloads are made up for the test."""

import os

from clickworks.plans import jobs, tables


def test_json_archive_is_compacted_with_types_and_a_report(spark, tmp_dir):
    day = os.path.join(tmp_dir, "archive", "year=2026", "month=02", "day=03")
    os.makedirs(day)
    with open(os.path.join(day, "part.txt"), "w") as out:
        for second in range(3):
            out.write('{"query":1,"timestamp":"2026-02-03 00:00:0%d","results":[{"resultId":5,"clicked":true}],"x":7}\n' % second)
        out.write('{"query":1,\n')
    bad = os.path.join(tmp_dir, "bad")
    got = jobs.compact_archive(
        spark, os.path.join(tmp_dir, "archive"), 2, os.path.join(tmp_dir, "out"), "json", bad_lines_path=bad
    )
    rows = got.orderBy("rn").collect()
    assert [(r.rn, r.query, r.timestamp[-1]) for r in rows] == [(1, 1, "2"), (2, 1, "1")]
    assert rows[0].results[0].asDict() == {"resultId": 5, "clicked": True} and '"x":7' in rows[0].payload
    assert [r.value for r in spark.read.parquet(bad).collect()] == ['{"query":1,']


def test_archive_and_report_queries(spark, data_root):
    root = os.path.join(data_root, "odd")
    published = tables.archive_and_train(spark, root)
    assert published.count() == published.select("query", "resultId").distinct().count() > 0
    assert all(0 < r.attrNumerator < r.attrDenominator for r in published.collect())
    top = tables.attractiveness_report(spark, root)
    assert top.where("position > 10 or impressions < 1 or attractiveness <= 0").count() == 0
    assert top.groupBy("query").max("position").count() == top.where("position = 1").count()


def test_compacting_day_by_day_equals_compacting_at_once(spark, tmp_dir):
    archive, kept = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "kept")

    def add(day, sessions):
        folder = os.path.join(archive, "year=2026", "month=02", f"day={day:02}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part.txt"), "w") as out:
            for query, second in sessions:
                out.write('{"query":%d,"timestamp":"2026-02-03 00:00:%02d","results":[]}\n' % (query, second))

    add(3, [(1, 5), (1, 9), (2, 1), (1, 9)])
    first = jobs.compact_new_days(spark, archive, kept, 2, "2026-02-04")
    assert sorted((r.query, r.rn, r.timestamp[-1]) for r in first.collect()) == [(1, 1, "9"), (1, 2, "9"), (2, 1, "1")]
    add(4, [(1, 7), (2, 8), (3, 3)])
    add(5, [(2, 9), (1, 10)])
    for _ in range(2):  # a repeated call adds nothing
        jobs.compact_new_days(spark, archive, kept, 2, "2026-02-05")
    daily = jobs.compact_new_days(spark, archive, kept, 2, "2026-02-06")
    at_once = jobs.compact_new_days(spark, archive, os.path.join(tmp_dir, "whole"), 2, "2026-02-06")
    assert sorted(map(str, daily.collect())) == sorted(map(str, at_once.collect())) and daily.count() == 5
