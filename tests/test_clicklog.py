import os
import random

from pyspark.sql import functions as F

from clickworks.operators import clicklog
from clickworks.sources.clicklog import read_click_log_files

# A small made-up log; spaces in the layout below stand for tabs.
LOG = [
    "0 0 C 10",
    "1 0 Q 7 2 10 11 12",
    "1 5 C 11",
    "1 6 C 11",
    "1 7 C 99",
    "1 9 Q 8 2 20 21 20",
    "1 12 C 20",
    "1 13 C 10",
    "2 0 M 5",
]
# Deliberately broken lines, made up for the test.
ODD = [
    "3 0 Q 9 1 30 98x1 31",  # bad result id
    "3 1 C -123u",  # bad click id
    "4 0 Q 5",  # no results: an empty page
    "4 1 Q",  # missing query id
    "",
    "5 0 Q 6 1 40\t\t",  # trailing tabs removed
    "5 0 Q 6 1 41\r",  # a trailing carriage return stays, so the id is not an integer
]


def _lines(spark, rows, file="a.tsv"):
    data = [(i, file, r.replace(" ", "\t")) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, log_file string, value string")


def _pages(sessions):
    return {r.query: [(x.resultId, x.clicked) for x in r.results] for r in sessions.collect()}


def test_worked_example(spark):
    sessions, bad = clicklog.parse_click_log(_lines(spark, LOG), "2024-01-01 00:00:00")
    assert _pages(sessions) == {7: [(10, False), (11, True), (12, False)], 8: [(20, True), (21, False), (20, True)]}
    assert bad.count() == 0
    kinds = {r.line_id: r.kind for r in clicklog.classify_log_lines(_lines(spark, LOG)).collect()}
    assert kinds[0] == "click" and kinds[1] == "query" and kinds[8] == "other"
    attached = {r.click_line_id: r.query_line_id for r in clicklog.attach_clicks(_lines(spark, LOG)).collect()}
    assert attached == {2: 1, 3: 1, 4: 1, 6: 5, 7: 5}


def test_odd_lines_are_reported_not_parsed(spark):
    lines = _lines(spark, LOG + ODD)
    sessions, bad = clicklog.parse_click_log(lines, "t")
    pages = _pages(sessions)
    assert pages[5] == [] and pages[6] == [(40, False)]
    assert 9 not in pages
    reasons = {r.line_id: (r.kind, r.reason) for r in bad.collect()}
    n = len(LOG)
    assert reasons == {
        n: ("query", "bad_result_id"),
        n + 1: ("click", "bad_result_id"),
        n + 3: ("query", "missing_query_id"),
        n + 6: ("query", "bad_result_id"),
    }
    fields = {r.line_id: r.fields for r in clicklog.read_click_log(lines).collect()}
    assert fields[n + 4] == [""]
    assert fields[n + 5][-1] == "40"
    assert fields[n + 6][-1] == "41\r"


def test_files_read_the_same_at_any_split_size(spark, tmp_dir):
    path = os.path.join(tmp_dir, "log")
    os.makedirs(path)
    body = []
    for s in range(300):
        body.append(f"{s}\t0\tQ\t{s % 7}\t1\t{s}\t{s + 1}\t{s + 2}")
        body.append(f"{s}\t3\tC\t{s + 1}")
    with open(os.path.join(path, "part-1.tsv"), "w") as f:
        f.write("\n".join(body) + "\n")
    results = []
    for size in ["128MB", "512"]:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        lines = read_click_log_files(spark, path)
        assert lines.rdd.getNumPartitions() >= (1 if size == "128MB" else 2)
        sessions, _ = clicklog.parse_click_log(lines, "t")
        results.append(sorted((r.line_id, r.query, tuple((x.resultId, x.clicked) for x in r.results)) for r in sessions.collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    assert results[0] == results[1]
    assert len(results[0]) == 300
    assert all(r[2] == ((r[1] * 0 + r[0] // 2, False), (r[0] // 2 + 1, True), (r[0] // 2 + 2, False)) for r in results[0])
    lines = read_click_log_files(spark, path)
    ids = [r.line_id for r in lines.orderBy("line_id").collect()]
    assert ids == list(range(600))


def test_a_session_over_several_line_ranges_keeps_its_clicks(spark):
    draw = random.Random(9)
    rows = [f"{draw.choice('sst')} 0 {draw.choice('QCCCCC')} {draw.randrange(40)} 1 {draw.randrange(40)}" for _ in range(300)]
    rows += ["s 0 C 5"] * 60  # the last query line is several ranges before these
    lines = _lines(spark, rows).union(_lines(spark, rows[100:], "b.tsv"))
    want, opened = set(), {}
    for file, some in (("a", rows), ("b", rows[100:])):
        for i, row in enumerate(some):
            session, _, kind, number = row.split()[:4]
            if kind == "Q":
                opened[file, session] = i
            elif (file, session) in opened:
                want.add((file, i, opened[file, session], int(number)))
    parsed = clicklog.parse_lines(lines)
    for size in (1, 7, 50, 1000):
        got = clicklog.match_clicks(parsed, size).collect()
        assert len(got) == len(want)
        assert sorted(map(tuple, got)) == sorted(w[1:] for w in want)
