"""Reports on a click model: how well it predicts clicks, and what it ranks highest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickworks.functions.scoring import click_probability, round4
from clickworks.operators import em
from clickworks.operators.impressions import explode_impressions, usable_sessions
from clickworks.operators.ranking import distinct_attractiveness

START = 0.5


def _between_0_and_1(numerator: str, denominator: str) -> Column:
    ratio = F.try_divide(F.col(numerator), F.col(denominator).cast("double"))
    return F.when((ratio > 0) & (ratio < 1), ratio)


def perplexity_by_rank(sessions: DataFrame, attractiveness: DataFrame, examination: DataFrame) -> DataFrame:
    """Per rank: impressions, clicks, unseen, expectedClicks and perplexity of the model's click predictions.

    A parameter that is missing, or not strictly between 0 and 1, counts as one half, the
    value that training starts from; `unseen` counts the impressions without a usable
    attractiveness. Impressions are summed per query, result and rank before the joins,
    so a hot query sends few rows. Perplexity is 1 for perfect prediction, 2 for a coin toss.
    """
    cells = explode_impressions(usable_sessions(sessions)).groupBy("query", "resultId", "rank").agg(
        F.count("*").alias("n"), F.sum(F.col("clicked").cast("bigint")).alias("c")
    )
    alpha = attractiveness.select("query", "resultId", _between_0_and_1("attrNumerator", "attrDenominator").alias("alpha"))
    gamma = examination.select(F.col("rank").cast("bigint").alias("rank"), _between_0_and_1("examNumerator", "examDenominator").alias("gamma"))
    p = F.coalesce("alpha", F.lit(START)) * F.coalesce("gamma", F.lit(START))
    bits = F.col("c") * F.log2("p") + (F.col("n") - F.col("c")) * F.log2(1 - F.col("p"))
    return (
        cells.join(alpha, ["query", "resultId"], "left").join(gamma, "rank", "left").withColumn("p", p)
        .groupBy("rank")
        .agg(
            F.sum("n").alias("impressions"),
            F.sum("c").alias("clicks"),
            F.sum(F.when(F.col("alpha").isNull(), F.col("n")).otherwise(0)).alias("unseen"),
            F.sum(F.col("n") * F.col("p")).alias("expectedClicks"),
            F.pow(F.lit(2.0), -F.sum(bits) / F.sum("n")).alias("perplexity"),
        )
    )


def perplexity(counts: DataFrame, fitted: em.Fit) -> float:
    """Perplexity of a fitted model's click predictions over `counts` (impressions and clicks per query, resultId and rank).

    A pair or rank that the model lacks counts as one half.
    """
    attr = fitted.attractiveness.select("query", "resultId", "attractiveness")
    shown = em.with_examination(counts.select("query", "resultId", "rank", "impressions", "clicks"), fitted)
    gamma = F.col("examNumerator") / F.col("examDenominator").cast("double")
    p = F.coalesce("attractiveness", F.lit(START)) * F.coalesce(gamma, F.lit(START))
    bits = F.col("clicks") * F.log2("p") + (F.col("impressions") - F.col("clicks")) * F.log2(1 - F.col("p"))
    joined = shown.join(attr, ["query", "resultId"], "left").withColumn("p", p)
    return joined.agg(F.pow(F.lit(2.0), -F.sum(bits) / F.sum("impressions"))).first()[0]


def top_results(attractiveness: DataFrame, n: int) -> DataFrame:
    """The `n` most attractive results of each query, with the impressions they were fitted on.

    Results are ordered by attractiveness to four decimals, then by id.
    """
    ratio = F.col("attrNumerator") / F.col("attrDenominator").cast("double")
    rows = attractiveness.select(
        "query", "resultId", ratio.alias("attractiveness"), (F.col("attrDenominator") - 2).alias("impressions"), round4(ratio).alias("_shown")
    )
    order = Window.partitionBy("query").orderBy(F.col("_shown").desc(), "resultId")
    return rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n).select(
        "query", "position", "resultId", "attractiveness", "impressions"
    )


def _as_map(key: str, value: Column) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(F.col(key), value)))


def rerank_click_gain(sessions: DataFrame, attr: DataFrame, exam: DataFrame) -> DataFrame:
    """Clicks that each query's pages got, and an estimate of what they would get if re-ranked by the model.

    A click on a result that moves from rank r to rank s counts examination(s) / examination(r)
    times, which corrects for how likely the two positions are seen. Sessions with a rank whose
    examination is unknown or zero are left out. Each page is re-ranked where it lies, with the
    published results of its query beside it, so no impression becomes a row of its own.
    """
    by_rank = exam.where("rank is not null").groupBy(F.col("rank").cast("bigint").alias("rank")).agg(
        F.first("examNumerator").alias("numerator"), F.first("examDenominator").alias("denominator")
    )
    gamma = F.try_divide("numerator", F.col("denominator").cast("double"))
    examined = by_rank.agg(_as_map("rank", F.struct("numerator", "denominator", gamma.alias("gamma"))).alias("examined"))
    published = distinct_attractiveness(attr).groupBy("query").agg(
        _as_map("resultId", F.struct("attrNumerator", "attrDenominator")).alias("published")
    )
    pages = usable_sessions(sessions).where(F.size("results") > 0).select(
        "query",
        F.transform("results", lambda x: x["resultId"]).alias("ids"),
        F.transform("results", lambda x: x["clicked"]).alias("clicked"),
    )
    at_rank = F.transform(F.sequence(F.lit(1), F.size("ids")), lambda rank: F.element_at("examined", rank.cast("bigint")))

    def entry(shown: Column, i: Column) -> Column:
        attraction, place = shown["attraction"], shown["place"]
        score = click_probability(
            attraction["attrNumerator"], attraction["attrDenominator"], place["numerator"], place["denominator"]
        )
        return F.struct(
            (-score).alias("order"), shown["id"].alias("resultId"), i.alias("rank"), place["gamma"].alias("gamma"), shown["clicked"].alias("clicked")
        )

    shown = F.transform(
        "ids",
        lambda x, i: F.struct(
            x.alias("id"), F.element_at("published", x).alias("attraction"), F.get("old", i).alias("place"), F.get("clicked", i).alias("clicked")
        ),
    )
    # Examination comes after the join by query, so that only ids and clicks are shuffled.
    placed = pages.join(published, "query", "left").crossJoin(F.broadcast(examined)).withColumn("old", at_rank)
    ranked = placed.where(F.forall("old", lambda x: F.coalesce(x["gamma"] > 0, F.lit(False)))).select(
        "query", "old", F.sort_array(F.transform(shown, entry)).alias("new")
    )
    worth = F.transform("new", lambda x, i: F.when(x["clicked"], F.get("old", i)["gamma"] / x["gamma"]).otherwise(0.0))
    return ranked.groupBy("query").agg(
        F.count("*").alias("sessions"),
        F.sum(F.size(F.filter("new", lambda x: x["clicked"]))).cast("bigint").alias("clicks"),
        F.sum(F.aggregate(worth, F.lit(0.0), lambda total, x: total + x)).alias("estimatedClicks"),
    )
