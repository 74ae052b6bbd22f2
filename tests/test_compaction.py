import pytest

from clickworks.operators import compaction
from clickworks.operators.compaction import compact_sessions
from clickworks.plans import jobs
from tests.fixtures import RETRAINING, TRAINING, sessions_df


def test_newest_two_per_query(spark):
    out = compact_sessions(sessions_df(spark, TRAINING + RETRAINING), 2).collect()
    got = {(r.query, r.rn): r.timestamp for r in out}
    assert got == {(1, 1): "2024-01-02 09:00:00", (1, 2): "2024-01-01 11:00:00", (2, 1): "2024-01-01 12:00:00"}


def test_ties_nulls_formats_and_idempotence(spark):
    rows = [
        (1, "2026-02-05 10:11:12", [(1, True)]),
        (1, "2026-02-05T10:11:12.123456", [(2, False)]),  # the T form sorts after the space form
        (1, None, [(3, False)]),  # nulls last
        (1, "2026-02-05 10:11:12", [(1, True)]),  # a repeated row counts separately
        (1, "2026-02-05 10:11:12", [(0, True)]),
        (2, "2026-02-01 00:00:00", None),
    ]
    df = sessions_df(spark, rows)
    once = compact_sessions(df, 4)
    got = sorted((r.query, r.rn, r.timestamp) for r in once.collect())
    assert got == [
        (1, 1, "2026-02-05T10:11:12.123456"),
        (1, 2, "2026-02-05 10:11:12"),
        (1, 3, "2026-02-05 10:11:12"),
        (1, 4, "2026-02-05 10:11:12"),
        (2, 1, "2026-02-01 00:00:00"),
    ]
    twice = compact_sessions(once, 4)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    big = compact_sessions(df, 5000)
    assert sorted(r.rn for r in big.where("query = 1").collect()) == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        compact_sessions(df, 0)


def test_writers_refuse_existing_targets_and_read_back(spark, tmp_dir):
    df = compact_sessions(sessions_df(spark, TRAINING + RETRAINING + [(3, None, None)]), 2)
    for fmt in ["parquet", "json"]:
        path = f"{tmp_dir}/{fmt}"
        back = jobs.write_compacted(df, path, fmt)
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
        with pytest.raises(Exception):
            jobs.write_compacted(df, path, fmt)
    with pytest.raises(ValueError):
        jobs.read_archive(spark, f"{tmp_dir}/missing")


def test_old_sessions_are_dropped_before_whole_rows_are_sorted(spark):
    rows = [(1, f"2026-02-05 10:11:{i:02}", [(i, True)]) for i in range(60)] + [(2, None, None), (2, "2026-02-01 00:00:00", None), (3, None, None)]
    df = sessions_df(spark, rows)
    left = sorted((r.query, r.timestamp or "") for r in compaction._drop_old(df, 2).collect())
    assert left == [(1, "2026-02-05 10:11:58"), (1, "2026-02-05 10:11:59"), (2, ""), (2, "2026-02-01 00:00:00"), (3, "")]
    assert sorted((r.query, r.rn) for r in compact_sessions(df, 2).collect()) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]
