import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clickworks.operators import em, history
from clickworks.operators.model import full_model, new_model_rows, retrain_pbm, train_pbm
from clickworks.operators.replay import tune_training, weekly_retraining
from clickworks.sources import models
from clickworks.sources.versions import load_version, save_version
from tests.fixtures import RETRAINING, TRAINING, exact_em, impressions_of, sessions_df


def _values(fitted):
    attr = {(r.query, r.resultId): (r.attrNumerator, r.attrDenominator) for r in fitted.attractiveness.collect()}
    return attr, fitted.exam


def _alike(a, b):
    assert a.keys() == b.keys()
    for key, (numerator, denominator) in a.items():
        assert denominator == b[key][1] and math.isclose(numerator, b[key][0], rel_tol=1e-12)


def test_retraining_from_counts_equals_retraining_from_rows(spark):
    """Twice in a row, so that the second time starts from a history that was itself retrained."""
    rows = new_model_rows(sessions_df(spark, TRAINING * 3))
    model = full_model(rows, train_pbm(sessions_df(spark, TRAINING * 3), 2))
    counts = history.count_impressions(model)
    for new in (RETRAINING * 2 + TRAINING[:1], RETRAINING + [(5, None, [(1, False)])]):
        sessions = sessions_df(spark, new)
        by_rows, rows = retrain_pbm(model, sessions, 3)
        by_counts, counts = history.retrain_counts(counts, sessions, 3)
        for a, b in zip(_values(by_rows), _values(by_counts), strict=True):
            _alike(a, b)
        model = full_model(rows, by_rows)
    assert counts.count() == model.select("query", "resultId", "rank").distinct().count()
    total = counts.agg(F.sum("impressions"), F.sum("clicks")).first()
    assert tuple(total) == (model.count(), model.where("clicked").count())


def test_histories_can_be_merged_in_parts(spark):
    whole = history.count_impressions(new_model_rows(sessions_df(spark, TRAINING + RETRAINING)))
    parts = [history.count_impressions(new_model_rows(sessions_df(spark, [s]))) for s in TRAINING + RETRAINING]
    merged = history.merge_counts(*parts).select(whole.columns)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_a_failed_save_leaves_the_former_version(spark, tmp_dir):
    model = new_model_rows(sessions_df(spark, TRAINING))
    models.save_model(model, tmp_dir)
    broken = model.withColumn("query", F.when(F.col("resultId") == 20, F.raise_error(F.lit("lost"))).otherwise(F.col("query")))
    with pytest.raises(Exception, match="lost"):
        models.save_model(broken.repartition(4), tmp_dir)
    assert models.load_model(spark, tmp_dir).count() == 8
    old = load_version(spark, tmp_dir)
    save_version(old.limit(1), tmp_dir)
    assert load_version(spark, tmp_dir).count() == 1 and old.count() == 8


def _expected_weeks(weeks, iterations, decay=Fraction(95, 100)):
    """Every impression on its own, in exact fractions up to the logarithm."""
    half, old, starts, first, rows = Fraction(1, 2), [], [], None, []
    for week in weeks:
        new = impressions_of(week)
        if old:
            scores = []
            for attr, exam in (current, first):
                p = [
                    float((Fraction(attr[q, d][0]) / attr[q, d][1] if (q, d) in attr else half) * (Fraction(exam[r][0]) / exam[r][1] if r in exam else half))
                    for q, d, r, _ in new
                ]
                scores.append(2 ** (-sum(math.log2(x if i[3] else 1 - x) for x, i in zip(p, new)) / len(new)))
            rows.append((len(new), sum(i[3] for i in new), *scores))
            starts = [(decay * current[0][q, d][0] / current[0][q, d][1], decay * current[1][r][0] / current[1][r][1]) for q, d, r, _ in old]
        old, starts = old + new, starts + [(half, half)] * len(new)
        current = exact_em(old, iterations, starts)
        first = first or current
    return rows


def test_weekly_replay_equals_single_impressions(spark):
    weeks = [
        [(1, "2026-02-02 00:00:01", [(10, True), (11, False)]), (1, "2026-02-08T23:59:59", [(10, True), (12, False)])],
        [(1, "2026-02-09 10:00:00", [(11, True), (10, False), (13, True)]), (2, "2026-02-10 10:00:00", [(10, False)])] * 2,
        [(2, "2026-03-01 10:00:00", [(10, True), (11, False), (13, True), (14, False)])],
    ]
    unusable = [(1, None, [(1, True)]), (1, "2026-02-30 00:00:00", [(1, True)]), (1, "2026-02-11 00:00:00", []), (1, "x", [(1, True)])]
    got = weekly_retraining(sessions_df(spark, sum(weeks, unusable)), 2).orderBy("week").collect()
    assert [str(r.week) for r in got] == ["2026-02-09", "2026-02-23"]
    for row, want in zip(got, _expected_weeks(weeks, 2), strict=True):
        assert tuple(row)[1:] == pytest.approx(want)
    assert weekly_retraining(sessions_df(spark, weeks[0]), 2).count() == weekly_retraining(sessions_df(spark, []), 2).count() == 0


@pytest.mark.parametrize("literal_ranks", [0, 10_000])
def test_tuning_equals_separate_fits_on_the_newest_sessions(spark, monkeypatch, literal_ranks):
    monkeypatch.setattr(em, "MAX_LITERAL_RANKS", literal_ranks)
    old = [(1, f"2024-01-0{day} 10:00", [(10, day % 2 == 0), (11 + day % 3, day == 3)]) for day in range(1, 6)]
    old += [(2, "2024-01-02", [(20, True)]), (2, "2024-01-03", [(21, False), (20, True), (22, False)])]
    new = [(1, "2024-01-13", [(10, True), (13, False), (99, True)]), (3, "2024-01-07T", [(1, False)])]
    odd = [(1, "2024-13-01", [(10, True)]), (1, None, [(10, True)]), (1, "2024-01-20", []), (1, "2024-01-20", None)]
    got = {(r.sessionsPerQuery, r.iteration): r for r in tune_training(sessions_df(spark, old + new + odd), (1, 0), 3).collect()}
    assert len(got) == 6
    for n, kept in ((1, [old[4], old[6]]), (0, old)):
        for k in (1, 2, 3):
            attr, exam = exact_em(impressions_of(kept), k)
            bits = 0.0
            for q, d, r, clicked in impressions_of(new):
                p = float(attr[q, d][0] / attr[q, d][1]) if (q, d) in attr else 0.5
                p *= float(exam[r][0] / exam[r][1]) if r in exam else 0.5
                bits += math.log2(p if clicked else 1 - p)
            assert got[n, k].sessions == len(kept)
            assert got[n, k].perplexity == pytest.approx(2 ** (-bits / 4), rel=1e-9)


def test_tuning_without_earlier_or_any_sessions(spark):
    alone = tune_training(sessions_df(spark, [(1, "2024-01-13", [(10, False)])]), (2, 0), 2).collect()
    assert [(r.sessions, round(r.perplexity, 9)) for r in alone] == [(0, round(1 / 0.75, 9))] * 4
    assert tune_training(sessions_df(spark, []), (2, 0), 2).count() == 0
