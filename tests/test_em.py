import math
from fractions import Fraction

import pytest

from clickworks.operators import em
from clickworks.operators.model import retrain_pbm, train_pbm, full_model, new_model_rows
from tests.fixtures import RETRAINING, TRAINING, exact_em, impressions_of, sessions_df


def _attr(fit):
    return {(r.query, r.resultId): (r.attrNumerator, r.attrDenominator) for r in fit.attractiveness.collect()}


def test_two_iterations_match_exact_fractions(spark):
    fit = train_pbm(sessions_df(spark, TRAINING), iterations=2)
    attr, exam = exact_em(impressions_of(TRAINING), 2)
    got = _attr(fit)
    assert set(got) == set(attr)
    for k, (num, den) in attr.items():
        assert got[k][1] == den
        assert math.isclose(got[k][0], float(num), abs_tol=1e-9)
    for r, (num, den) in exam.items():
        assert fit.exam[r][1] == den
        assert math.isclose(fit.exam[r][0], float(num), abs_tol=1e-9)
    # known cells
    assert math.isclose(got[(1, 11)][0], 1.442307692, abs_tol=1e-8)
    assert math.isclose(fit.exam[1][0], 3.538461538, abs_tol=1e-8)


def test_many_iterations_match_exact_and_stay_in_unit_interval(spark):
    fit = train_pbm(sessions_df(spark, TRAINING), iterations=7)
    attr, exam = exact_em(impressions_of(TRAINING), 7)
    got = _attr(fit)
    for k, (num, den) in attr.items():
        assert math.isclose(got[k][0], float(num), abs_tol=1e-9)
        assert 0 < got[k][0] / got[k][1] < 1
    for r, (num, den) in exam.items():
        assert math.isclose(fit.exam[r][0], float(num), abs_tol=1e-9)


def test_fewer_than_two_iterations_is_an_error(spark):
    with pytest.raises(ValueError):
        train_pbm(sessions_df(spark, TRAINING), iterations=1)


def test_retrain_matches_exact_warm_start(spark):
    first = train_pbm(sessions_df(spark, TRAINING), iterations=2)
    old_rows = new_model_rows(sessions_df(spark, TRAINING))
    model = full_model(old_rows, first)
    fit, rows = retrain_pbm(model, sessions_df(spark, RETRAINING), iterations=2)
    attr0, exam0 = exact_em(impressions_of(TRAINING), 2)
    old = impressions_of(TRAINING)
    new = impressions_of(RETRAINING)
    d = Fraction(95, 100)
    starts = [(d * attr0[(q, r_id)][0] / attr0[(q, r_id)][1], d * exam0[rk][0] / exam0[rk][1]) for q, r_id, rk, _ in old]
    starts += [(Fraction(1, 2), Fraction(1, 2))] * len(new)
    attr, exam = exact_em(old + new, 2, starts)
    got = _attr(fit)
    assert set(got) == set(attr)
    for k, (num, den) in attr.items():
        assert got[k][1] == den
        assert math.isclose(got[k][0], float(num), abs_tol=1e-9), k
    assert math.isclose(got[(1, 10)][0], 3.486203827, abs_tol=1e-8)
    assert math.isclose(fit.exam[1][0], 4.680658963, abs_tol=1e-8)
    assert rows.count() == len(old) + len(new)


def test_join_path_for_many_ranks_gives_the_same_fit(spark, monkeypatch):
    monkeypatch.setattr(em, "MAX_LITERAL_RANKS", 0)
    fit = train_pbm(sessions_df(spark, TRAINING), iterations=3)
    attr, exam = exact_em(impressions_of(TRAINING), 3)
    got = _attr(fit)
    for k, (num, den) in attr.items():
        assert got[k][1] == den
        assert math.isclose(got[k][0], float(num), abs_tol=1e-9)
    for r, (num, den) in exam.items():
        assert math.isclose(fit.exam[r][0], float(num), abs_tol=1e-9)
