"""Re-ranking result pages by the published click model.

A request's text maps to a query id; its candidates are the caller's list or the
default page of ten consecutive ids. Each candidate keeps its original 1-based
position as its rank and is scored by attractiveness of (query, resultId) times
examination of that original position, rounded to four decimals. Pages list ids by
score descending, then id ascending, duplicates kept.

Scale notes. Examination is one row per rank; it travels to tasks as a literal map
after its size is checked. Attractiveness is a large keyed table and is joined.
Requests that use the default page depend only on their query id, and the id space
is bounded (10,000 ids by default), so those pages are computed once per id and
broadcast to the requests: a table whose size is fixed by the id space, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworks.functions import draws
from clickworks.functions.ids import PAGE_SIZE, QUERY_ID_SPACE, candidate_page, query_id
from clickworks.functions.scoring import click_probability
from clickworks.operators.em import MAX_LITERAL_RANKS

# Largest id space whose default pages are precomputed and broadcast.
MAX_PRECOMPUTED_IDS = 1_000_000


def request_query(text: Column, space: int = QUERY_ID_SPACE) -> Column:
    """Query id of a request; a null text counts as the empty string."""
    return query_id(F.coalesce(text, F.lit("")), space)


def query_ids(requests: DataFrame, space: int = QUERY_ID_SPACE) -> DataFrame:
    return requests.select("request_id", "text", query_id(F.col("text"), space).alias("query"))


def candidate_pages(requests: DataFrame, space: int = QUERY_ID_SPACE) -> DataFrame:
    q = query_id(F.col("text"), space)
    return requests.where(F.col("text").isNotNull()).select(
        "request_id", q.alias("query"), candidate_page(q).alias("candidates")
    )


def number_candidates(requests: DataFrame, space: int = QUERY_ID_SPACE) -> DataFrame:
    """One row per listed candidate with its original 1-based position as rank."""
    q = request_query(F.col("text"), space)
    with_list = requests.select(
        "request_id",
        q.alias("query"),
        F.coalesce(F.col("candidates"), candidate_page(q)).alias("_list"),
    )
    return with_list.select(
        "request_id", "query", F.posexplode("_list").alias("_pos", "resultId")
    ).select(
        "request_id",
        (F.col("_pos") + 1).cast("bigint").alias("rank"),
        "query",
        "resultId",
    )


def distinct_attractiveness(attr: DataFrame) -> DataFrame:
    """One row per (query, resultId) of a published table whose repeated rows are copies.

    ``first`` of each column takes both statistics from the same row, nulls kept, and
    keeps primitive buffers, so it runs as a hash aggregate with partial aggregation
    before the shuffle.
    """
    return attr.groupBy("query", "resultId").agg(
        F.first("attrNumerator").alias("attrNumerator"),
        F.first("attrDenominator").alias("attrDenominator"),
    )


class Examination:
    """Published examination statistics, one row per rank.

    Up to ``MAX_LITERAL_RANKS`` ranks (checked by reading one row more) they travel
    to tasks as two literal maps; a larger table is joined on rank instead.
    """

    def __init__(self, exam: DataFrame):
        self.table = exam.select(
            F.col("rank").cast("bigint").alias("rank"), "examNumerator", "examDenominator"
        )
        rows = self.table.limit(MAX_LITERAL_RANKS + 1).collect()
        self.small = len(rows) <= MAX_LITERAL_RANKS
        self.numerators = {int(r["rank"]): r["examNumerator"] for r in rows if r["rank"] is not None}
        self.denominators = {int(r["rank"]): r["examDenominator"] for r in rows if r["rank"] is not None}

    @staticmethod
    def _map(values: dict, value_type: str) -> Column:
        keys = sorted(values)
        if not keys:
            return F.create_map().cast(f"map<bigint,{value_type}>")
        return F.map_from_arrays(
            F.array(*[F.lit(k).cast("bigint") for k in keys]),
            F.array(*[F.lit(values[k]).cast(value_type) for k in keys]),
        )

    def attach(self, df: DataFrame, rank: str = "rank") -> DataFrame:
        """`df` with examNumerator and examDenominator of its `rank` (null when absent)."""
        if self.small:
            return df.withColumns(
                {
                    "examNumerator": F.element_at(self._map(self.numerators, "double"), F.col(rank)),
                    "examDenominator": F.element_at(self._map(self.denominators, "bigint"), F.col(rank)),
                }
            )
        right = self.table.withColumnRenamed("rank", "_exam_rank")
        return df.join(right, F.col(rank) == F.col("_exam_rank"), "left").drop("_exam_rank")


def lookup_attractiveness(numbered: DataFrame, attr: DataFrame) -> DataFrame:
    """Left join of candidates to attractiveness; unseen pairs keep null statistics."""
    return numbered.join(distinct_attractiveness(attr), ["query", "resultId"], "left").select(
        "request_id", "rank", "query", "resultId", "attrNumerator", "attrDenominator"
    )


def lookup_examination(numbered: DataFrame, exam: DataFrame | Examination) -> DataFrame:
    """Examination statistics of each candidate's original position (null if absent)."""
    ex = exam if isinstance(exam, Examination) else Examination(exam)
    return ex.attach(numbered.select("request_id", "rank", "resultId")).select(
        "request_id", "rank", "resultId", "examNumerator", "examDenominator"
    )


def score_candidates(numbered: DataFrame, attr: DataFrame, exam: DataFrame | Examination) -> DataFrame:
    """Candidates with their statistics and score (see ``click_probability``)."""
    ex = exam if isinstance(exam, Examination) else Examination(exam)
    with_attr = numbered.join(distinct_attractiveness(attr), ["query", "resultId"], "left")
    return ex.attach(with_attr).select(
        "request_id",
        "rank",
        "query",
        "resultId",
        click_probability(
            F.col("attrNumerator"), F.col("attrDenominator"), F.col("examNumerator"), F.col("examDenominator")
        ).alias("score"),
    )


def click_probabilities(numbered: DataFrame, attr: DataFrame, exam: DataFrame | Examination) -> DataFrame:
    return score_candidates(numbered, attr, exam).select("request_id", "rank", "resultId", "score")


def ordered_ids(entries: Column) -> Column:
    """Ids of array<struct<score, resultId>> by score descending, then id ascending."""

    def compare(left: Column, right: Column) -> Column:
        return (
            F.when(left["score"] > right["score"], -1)
            .when(left["score"] < right["score"], 1)
            .when(left["resultId"] < right["resultId"], -1)
            .when(left["resultId"] > right["resultId"], 1)
            .otherwise(0)
        )

    return F.transform(F.array_sort(entries, compare), lambda x: x["resultId"])


def rerank_results(scored: DataFrame) -> DataFrame:
    """One page per request with at least one candidate."""
    grouped = scored.groupBy("request_id", "query").agg(
        F.collect_list(F.struct("score", "resultId")).alias("_entries")
    )
    return grouped.select("request_id", "query", ordered_ids(F.col("_entries")).alias("results"))


def default_pages(
    spark_source: DataFrame, attr: DataFrame, exam: Examination, space: int = QUERY_ID_SPACE
) -> DataFrame:
    """The ordered default page of every query id in the space: (query, results)."""
    spark = spark_source.sparkSession
    ids = spark.range(space).select(F.col("id").alias("query"))
    numbered = ids.select("query", F.posexplode(candidate_page(F.col("query"))).alias("_pos", "resultId")).select(
        F.col("query").alias("request_id"),
        (F.col("_pos") + 1).cast("bigint").alias("rank"),
        "query",
        "resultId",
    )
    nearby = attr.where(
        (F.col("resultId") >= F.col("query")) & (F.col("resultId") < F.col("query") + PAGE_SIZE)
    )
    pages = rerank_results(score_candidates(numbered, nearby, exam))
    return pages.select("query", "results")


def rerank_queries(
    requests: DataFrame,
    attr: DataFrame,
    exam: DataFrame | Examination,
    space: int = QUERY_ID_SPACE,
) -> DataFrame:
    """Every request answered with an ordered page: request_id, query, results."""
    ex = exam if isinstance(exam, Examination) else Examination(exam)
    q = request_query(F.col("text"), space)
    keyed = requests.select("request_id", q.alias("query"), "candidates")
    explicit = keyed.where(F.col("candidates").isNotNull())
    listed = explicit.where(F.size("candidates") > 0)
    empty = explicit.where(F.size("candidates") == 0).select(
        "request_id", "query", F.array().cast("array<bigint>").alias("results")
    )
    numbered = listed.select(
        "request_id", "query", F.posexplode("candidates").alias("_pos", "resultId")
    ).select("request_id", (F.col("_pos") + 1).cast("bigint").alias("rank"), "query", "resultId")
    custom = rerank_results(score_candidates(numbered, attr, ex))
    defaults = keyed.where(F.col("candidates").isNull()).select("request_id", "query")
    if space <= MAX_PRECOMPUTED_IDS:
        pages = default_pages(requests, attr, ex, space)
        answered = defaults.join(F.broadcast(pages), "query", "left").select(
            "request_id", "query", F.coalesce("results", F.array().cast("array<bigint>")).alias("results")
        )
    else:
        numbered_defaults = defaults.select(
            "request_id", "query", F.posexplode(candidate_page(F.col("query"))).alias("_pos", "resultId")
        ).select("request_id", (F.col("_pos") + 1).cast("bigint").alias("rank"), "query", "resultId")
        answered = rerank_results(score_candidates(numbered_defaults, attr, ex))
    return custom.unionByName(empty).unionByName(answered)


def explore_pages(pages: DataFrame, seed: int) -> DataFrame:
    """Pages in random order for training traffic, beside the order they are ranked in.

    Clicks on such pages tell how likely a position is examined, whatever is shown there. The
    order depends only on the seed and the request id, so a recomputed task repeats it.
    """
    shown = draws.shuffled(F.col("results"), seed, F.col("request_id"), "exploration")
    return pages.select("request_id", "query", F.col("results").alias("ranked"), shown.alias("results"))


def ranked_pages_json(pages: DataFrame) -> DataFrame:
    """The client response of each page: a JSON object with query and results."""
    return pages.select("request_id", F.to_json(F.struct("query", "results")).alias("page"))
