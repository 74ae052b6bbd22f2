"""Synthetic traffic: query texts, rule-based clicks and labelled sessions.

A click rule has phrases (``queries_parts``) and clauses ``(probability, positions,
count)``. A query text joins a uniform number 1..L of distinct phrases in random
order. On a page, each clause fires independently with probability
(floor(p) + 1) / 101 (an integer drawn from 0..100 is at most floor(p)) and then
clicks ``count`` (default 1) distinct positions of its list, chosen uniformly; the
clicked positions are the union over clauses. All draws are seeded hashes of the
row, so results are reproducible and survive task retries.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickworks import schemas
from clickworks.functions import draws
from clickworks.functions.ids import QUERY_ID_SPACE, query_id
from clickworks.operators.ranking import Examination, default_pages

DEFAULT_PHRASES = ["hello", "world"]


def rule_reason(clauses: Column) -> Column:
    """Null for a valid rule, else the first failing check: missing field, probability, count."""
    missing = F.exists(
        clauses, lambda c: c.isNull() | c["probability"].isNull() | c["positions"].isNull()
    )
    bad_probability = F.exists(
        clauses, lambda c: ~((c["probability"] > 0) & (c["probability"] <= 100))
    )
    bad_count = F.exists(
        clauses,
        lambda c: c["count"].isNotNull() & ((c["count"] < 0) | (c["count"] > F.size(c["positions"]))),
    )
    return (
        F.when(clauses.isNull(), F.lit("missing_field"))
        .when(missing, F.lit("missing_field"))
        .when(bad_probability, F.lit("probability_out_of_range"))
        .when(bad_count, F.lit("count_exceeds_positions"))
    )


def validate_click_rules(rules: DataFrame) -> DataFrame:
    reason = rule_reason(F.col("click_probabilities"))
    return rules.select("name", reason.isNull().alias("valid"), reason.alias("reason"))


def pick_rule(rules: DataFrame, name: str, require_valid: bool = True) -> Row:
    """The one rule called `name`; an error when there is none, several, or it is invalid."""
    found = (
        rules.where(F.col("name") == F.lit(name))
        .select("name", "queries_parts", "click_probabilities", rule_reason(F.col("click_probabilities")).alias("reason"))
        .limit(2)
        .collect()
    )
    if len(found) != 1:
        raise ValueError(f"expected exactly one click rule named {name!r}, found {len(found)}")
    rule = found[0]
    if require_valid and rule["reason"] is not None:
        raise ValueError(f"click rule {name!r} is invalid: {rule['reason']}")
    return rule


def rule_phrases(rule: Row) -> list[str]:
    phrases = rule["queries_parts"]
    if phrases is None:
        return list(DEFAULT_PHRASES)
    if len(phrases) == 0:
        raise ValueError(f"click rule {rule['name']!r} has an empty phrase list")
    return list(phrases)


def query_text(phrases: list[str], seed: int, key: Column) -> Column:
    """A join of k ~ U{1..L} distinct phrases in random order."""
    n = len(phrases)
    k = draws.uniform_int(seed, key, "phrase-count", 1, n)
    order = draws.shuffled(F.array(*[F.lit(p) for p in phrases]), seed, key, "phrase-order")
    return F.array_join(F.slice(order, F.lit(1), k), " ")


def synthesize_queries(spark: SparkSession, rule: Row, n: int, seed: int) -> DataFrame:
    phrases = rule_phrases(rule)
    seq = spark.range(1, int(n) + 1).select(F.col("id").alias("seq"))
    return seq.select("seq", query_text(phrases, seed, F.col("seq")).alias("text"))


def clicked_positions(rule: Row, seed: int, key: Column) -> Column:
    """array<int> of the 1-based positions the rule clicks for the row `key`."""
    picked = []
    for j, clause in enumerate(rule["click_probabilities"] or []):
        p = float(clause["probability"])
        count = 1 if clause["count"] is None else int(clause["count"])
        positions = F.array(*[F.lit(int(x)) for x in clause["positions"]]).cast("array<int>")
        fires = draws.uniform_int(seed, key, "fire", 0, 100, F.lit(j)) <= F.lit(int(p // 1))
        chosen = F.slice(draws.shuffled(positions, seed, key, f"pick-{j}"), F.lit(1), F.lit(count))
        picked.append(F.when(fires & F.lit(count > 0), chosen).otherwise(F.array().cast("array<int>")))
    if not picked:
        return F.array().cast("array<int>")
    return F.array_distinct(F.flatten(F.array(*picked)))


def label_results(results: Column, positions: Column) -> Column:
    return F.transform(
        results,
        lambda x, i: F.struct(
            x["resultId"].alias("resultId"), F.array_contains(positions, (i + 1).cast("int")).alias("clicked")
        ),
    ).cast(schemas.RESULTS)


def apply_click_rules(sessions: DataFrame, rule: Row, seed: int, key: Column) -> DataFrame:
    """Pages relabelled by the rule; `key` identifies each row for its draws."""
    positions = clicked_positions(rule, seed, key)
    return sessions.where(F.col("results").isNotNull()).select(
        "query", "timestamp", label_results(F.col("results"), positions).alias("results")
    )


def now_stamp() -> str:
    return _dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")


def synthesize_sessions(
    spark: SparkSession,
    rule: Row,
    attr: DataFrame,
    exam: DataFrame | Examination,
    n: int,
    seed: int,
    timestamp: str | None = None,
    space: int = QUERY_ID_SPACE,
) -> DataFrame:
    """Labelled sessions: rule texts, pages ranked by the published model, rule clicks."""
    ex = exam if isinstance(exam, Examination) else Examination(exam)
    stamp = timestamp if timestamp is not None else now_stamp()
    texts = synthesize_queries(spark, rule, n, seed).withColumn("query", query_id(F.col("text"), space))
    pages = default_pages(texts, attr, ex, space)
    ranked = texts.join(F.broadcast(pages), "query", "left")
    positions = clicked_positions(rule, seed, F.col("seq"))
    page = F.transform(
        F.coalesce(F.col("results"), F.array().cast("array<bigint>")),
        lambda d: F.struct(d.alias("resultId"), F.lit(False).alias("clicked")),
    )
    return ranked.select(
        "seq",
        "text",
        "query",
        F.lit(stamp).alias("timestamp"),
        label_results(page, positions).alias("results"),
    )


def planted_click_rate(rule: Row, rank: int) -> float:
    """Probability that the rule clicks position `rank`."""
    miss = 1.0
    for clause in rule["click_probabilities"] or []:
        positions = list(clause["positions"])
        count = 1 if clause["count"] is None else int(clause["count"])
        fire = (int(float(clause["probability"]) // 1) + 1) / 101.0
        share = positions.count(rank) * min(count, len(positions)) / len(positions) if positions else 0.0
        miss *= 1.0 - fire * min(1.0, share)
    return 1.0 - miss
