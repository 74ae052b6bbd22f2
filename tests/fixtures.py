"""Small hand-built inputs with known answers."""

from fractions import Fraction

from clickworks import schemas

# (query, timestamp, [(resultId, clicked), ...]) in rank order
TRAINING = [
    (1, "2024-01-01 10:00:00", [(10, True), (11, False), (12, False)]),
    (1, "2024-01-01 11:00:00", [(11, False), (10, True), (12, False)]),
    (2, "2024-01-01 12:00:00", [(10, True), (20, False)]),
]
RETRAINING = [(1, "2024-01-02 09:00:00", [(12, True), (10, False), (13, False)])]


def sessions_df(spark, rows):
    data = [(q, ts, [{"resultId": r, "clicked": c} for r, c in res] if res is not None else None) for q, ts, res in rows]
    return spark.createDataFrame(data, schemas.SESSION)


def exact_em(impressions, iterations, starts=None):
    """Per-impression EM in exact fractions.

    impressions: list of (query, resultId, rank, clicked); starts: optional list of
    (alpha, gamma) start values per impression.
    """
    half = Fraction(1, 2)
    cur = list(starts) if starts else [(half, half)] * len(impressions)
    attr = exam = None
    for _ in range(iterations):
        sa, na, se, ne = {}, {}, {}, {}
        for (q, d, r, c), (a, g) in zip(impressions, cur):
            pa = Fraction(1) if c else (1 - g) * a / (1 - a * g)
            pe = Fraction(1) if c else (1 - a) * g / (1 - a * g)
            sa[(q, d)] = sa.get((q, d), 0) + pa
            na[(q, d)] = na.get((q, d), 0) + 1
            se[r] = se.get(r, 0) + pe
            ne[r] = ne.get(r, 0) + 1
        attr = {k: (1 + sa[k], 2 + na[k]) for k in sa}
        exam = {k: (1 + se[k], 2 + ne[k]) for k in se}
        cur = [(attr[(q, d)][0] / attr[(q, d)][1], exam[r][0] / exam[r][1]) for q, d, r, _ in impressions]
    return attr, exam


def impressions_of(rows):
    out = []
    for q, _, res in rows:
        for i, (d, c) in enumerate(res):
            out.append((q, d, i + 1, c))
    return out
