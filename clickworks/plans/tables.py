"""The pipeline's jobs over a folder holding the standard tables.

Each function takes a SparkSession and the folder, reads the tables it needs
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs that write (models,
compacted archives, parameter tables, stream sinks) write to fresh locations under
the session's checkpoint folder and return what they wrote, read back.

Tables: search_sessions, log_lines, feedback_posts, session_messages, saved_model,
attr_params, exam_params, rank_requests, rank_changelog, click_rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickworks.functions import draws
from clickworks.operators import clicklog, compaction, em, feedback, history, messages, model, ranking, replay, report, synthetic
from clickworks.operators.impressions import assign_record_ids as _assign_record_ids
from clickworks.operators.impressions import explode_impressions as _explode_impressions
from clickworks.operators.impressions import init_priors as _init_priors
from clickworks.operators.impressions import usable_sessions
from clickworks.operators.rows import keep_where
from clickworks.plans import jobs
from clickworks.runtime import scratch_path
from clickworks.sources import models as model_store
from clickworks.sources.params import BucketedParamStore, FileParamStore
from clickworks.sources.sessions import ROW_KEY
from clickworks.sources.sessions import conform_sessions as _conform_sessions
from clickworks.sources.sessions import read_sessions_parquet as _read_sessions_parquet
from clickworks.sources.sessions import sessions_from_json_lines
from clickworks.sources.versions import load_version, save_version
from clickworks.sources.topics import file_topic_for_table
from clickworks.streaming import archive, feedback as feedback_stream, rerank, sessions as session_stream

COMPACT_N = 2
ARCHIVE_N = 20
REPORT_RESULTS = 10
PARAM_BUCKETS = 8
SEED = 20260202
LOG_TIMESTAMP = "2026-03-02 00:00:00"
SYNTHETIC_TIMESTAMP = "2026-03-02 00:00:00"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _sessions(spark: SparkSession, root: str, row_key: bool = False) -> DataFrame:
    return _read_sessions_parquet(spark, f"{root.rstrip('/')}/search_sessions.parquet", row_key=row_key)


def _params(spark: SparkSession, root: str) -> tuple[DataFrame, ranking.Examination]:
    return table(spark, root, "attr_params"), ranking.Examination(table(spark, root, "exam_params"))


def _store(spark: SparkSession, name: str) -> FileParamStore:
    base = scratch_path(spark, name)
    return FileParamStore(f"{base}/attractiveness", f"{base}/examination")


def _topic(spark: SparkSession, root: str, name: str):
    path = f"{root.rstrip('/')}/{name}.parquet"
    return file_topic_for_table(spark, path, spark.read.parquet(path).schema)


# Click log -----------------------------------------------------------------


def read_click_log(spark, root):
    return clicklog.read_click_log(table(spark, root, "log_lines"))


def classify_log_lines(spark, root):
    return clicklog.classify_log_lines(table(spark, root, "log_lines"))


def parse_query_lines(spark, root):
    return clicklog.parse_query_lines(table(spark, root, "log_lines"))


def parse_click_lines(spark, root):
    return clicklog.parse_click_lines(table(spark, root, "log_lines"))


def attach_clicks(spark, root):
    return clicklog.attach_clicks(table(spark, root, "log_lines"))


def mark_clicks(spark, root):
    return clicklog.mark_clicks(table(spark, root, "log_lines"))


def click_log_bad_lines(spark, root):
    return clicklog.click_log_bad_lines(table(spark, root, "log_lines"))


def parse_click_log(spark, root):
    out = scratch_path(spark, "parsed-log")
    return jobs.parse_click_log_job(
        table(spark, root, "log_lines"), LOG_TIMESTAMP, f"{out}/sessions", f"{out}/bad_lines"
    )


def log_to_published_model(spark, root):
    store = _store(spark, "log-model")
    attr = jobs.log_to_published_model(
        table(spark, root, "log_lines"), LOG_TIMESTAMP, store, scratch_path(spark, "log-bad-lines")
    )
    return attr.select("query", "resultId", "attrNumerator", "attrDenominator", "attractiveness")


# Session topic -------------------------------------------------------------


def decode_sessions(spark, root):
    return messages.decode_sessions(table(spark, root, "session_messages"))


def drop_malformed_events(spark, root):
    return messages.drop_malformed_events(table(spark, root, "session_messages"))


def clicked_ranks(spark, root):
    decoded = messages.drop_malformed_events(table(spark, root, "session_messages"))
    return messages.clicked_ranks(decoded, "msg_offset")


def clicks_by_rank(spark, root):
    decoded = messages.drop_malformed_events(table(spark, root, "session_messages").select("value"))
    return messages.clicks_by_rank(messages.clicked_ranks(decoded))


def click_through_by_rank(spark, root):
    """Exposure-normalised clicks per position over the usable archived sessions."""
    usable = usable_sessions(_sessions(spark, root))
    return messages.click_through_by_rank(_explode_impressions(usable))


def encode_sessions(spark, root):
    return messages.encode_sessions(_sessions(spark, root))


def ranked_clicks_json(spark, root):
    return messages.ranked_clicks_json(clicked_ranks(spark, root))


def rank_counts_json(spark, root):
    return messages.rank_counts_json(table(spark, root, "rank_changelog"))


def latest_rank_counts(spark, root):
    return messages.latest_rank_counts(table(spark, root, "rank_changelog"))


def rank_counts_from_snapshot(spark, root):
    """Current totals as a scheduled job keeps them: the first half of the changelog makes a snapshot, the next run reads only the rest."""
    changelog, path = table(spark, root, "rank_changelog"), scratch_path(spark, "rank-counts")
    ends = changelog.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    if ends[0] is not None:
        jobs.refresh_rank_counts(changelog.where(F.col("msg_offset") <= (ends[0] + ends[1]) // 2), path)
    return jobs.refresh_rank_counts(changelog, path)


def read_sessions_json(spark, root):
    """Sessions of JSON lines; lines that are not JSON objects are written to their own table."""
    sessions, bad = sessions_from_json_lines(table(spark, root, "session_messages").select("msg_offset", "value"))
    bad.write.parquet(scratch_path(spark, "bad-session-lines"))
    return sessions


# Streams -------------------------------------------------------------------


def stream_sessions(spark, root):
    topic = _topic(spark, root, "session_messages")
    sink, ckpt = scratch_path(spark, "sessions-stream"), scratch_path(spark, "sessions-stream-ckpt")
    session_stream.stream_sessions(topic.read_stream(spark), sink, ckpt).awaitTermination()
    return spark.read.parquet(sink)


def _run_counts(spark, root) -> str:
    topic = _topic(spark, root, "session_messages")
    sink, ckpt = scratch_path(spark, "rank-counts"), scratch_path(spark, "rank-counts-ckpt")
    session_stream.stream_clicks_by_rank(topic.read_stream(spark), sink, ckpt).awaitTermination()
    return sink


def stream_clicks_by_rank(spark, root):
    return session_stream.last_published_counts(spark, _run_counts(spark, root)).select("rank", "count")


def stream_click_rate_by_hour(spark, root):
    """Click rate per rank for every hour, kept by a stream, so that a broken page or a click robot shows up."""
    topic = _topic(spark, root, "session_messages")
    sink, ckpt = scratch_path(spark, "hourly-rates"), scratch_path(spark, "hourly-rates-ckpt")
    session_stream.stream_click_rate_by_hour(topic.read_stream(spark), sink, ckpt).awaitTermination()
    return session_stream.last_published_rates(spark, sink)


def stream_publish_counts(spark, root):
    return session_stream.last_published_counts(spark, _run_counts(spark, root))


def ingest_feedback(spark, root):
    topic = _topic(spark, root, "feedback_posts")
    judged = scratch_path(spark, "judged-posts")
    feedback_stream.ingest_feedback(topic.read_stream(spark), judged, scratch_path(spark, "ingest-ckpt")).awaitTermination()
    return feedback_stream.accepted_posts(spark, judged).select("post_id", "value")


def feedback_to_rank_counts(spark, root):
    topic = _topic(spark, root, "feedback_posts")
    judged = scratch_path(spark, "judged-posts")
    feedback_stream.ingest_feedback(topic.read_stream(spark), judged, scratch_path(spark, "ingest-ckpt")).awaitTermination()
    stamped = feedback_stream.stream_accepted_posts(spark, judged)
    sink, ckpt = scratch_path(spark, "feedback-counts"), scratch_path(spark, "feedback-counts-ckpt")
    session_stream.stream_clicks_by_rank(
        stamped.withColumn("msg_offset", F.col("post_id")), sink, ckpt
    ).awaitTermination()
    return session_stream.last_published_counts(spark, sink).select("rank", "count")


def stream_archive(spark, root):
    topic = _topic(spark, root, "session_messages")
    path, ckpt = scratch_path(spark, "archive"), scratch_path(spark, "archive-ckpt")
    archive.stream_archive(topic.read_stream(spark), path, ckpt, trigger=None).awaitTermination()
    return archive.read_archive(spark, path).select("year", "month", "day", "value")


def stream_rerank_requests(spark, root):
    topic = _topic(spark, root, "rank_requests")
    sink, ckpt = scratch_path(spark, "answers"), scratch_path(spark, "answers-ckpt")

    def params(s):
        return table(s, root, "attr_params"), table(s, root, "exam_params")

    rerank.stream_rerank_requests(topic.read_stream(spark), params, sink, ckpt).awaitTermination()
    return rerank.read_answers(spark, sink)


# Feedback ------------------------------------------------------------------


def validate_feedback(spark, root):
    return feedback.validate_feedback(table(spark, root, "feedback_posts")).select("post_id", "accepted", "reason")


def stamp_feedback(spark, root):
    judged = feedback.validate_feedback(table(spark, root, "feedback_posts"))
    return feedback.stamp_feedback(keep_where(judged, "accepted"))


# Impressions and model -----------------------------------------------------


def explode_impressions(spark, root):
    return _explode_impressions(_sessions(spark, root))


def assign_record_ids(spark, root):
    return _assign_record_ids(_sessions(spark, root, row_key=True)).select(
        "recordId", "query", "rank", "resultId", "clicked"
    )


def init_priors(spark, root):
    usable = usable_sessions(_sessions(spark, root))
    return _init_priors(_explode_impressions(usable))


def decay_model(spark, root):
    return model.decay_model(model_store.load_model(spark, f"{root.rstrip('/')}/saved_model.parquet"))


def merge_history(spark, root):
    saved = model_store.load_model(spark, f"{root.rstrip('/')}/saved_model.parquet")
    return model.merge_history(saved, _sessions(spark, root, row_key=True))


def e_step_attractiveness(spark, root):
    return model.e_step_attractiveness(table(spark, root, "saved_model"))


def e_step_examination(spark, root):
    return model.e_step_examination(table(spark, root, "saved_model"))


def attractiveness_params(spark, root):
    return model.attractiveness_params(table(spark, root, "saved_model"))


def examination_params(spark, root):
    return model.examination_params(table(spark, root, "saved_model"))


def m_step_attractiveness(spark, root):
    attr, _ = model.m_step(model.training_rows(_sessions(spark, root)))
    return attr


def m_step_examination(spark, root):
    _, exam = model.m_step(model.training_rows(_sessions(spark, root)))
    return exam


def train_pbm(spark, root):
    return model.train_pbm(_sessions(spark, root), em.LIBRARY_ITERATIONS).attractiveness


def examination_by_rank(spark, root):
    return model.train_pbm(_sessions(spark, root), em.JOB_ITERATIONS).examination


def retrain_pbm(spark, root):
    saved = model_store.load_model(spark, f"{root.rstrip('/')}/saved_model.parquet")
    fitted, _ = model.retrain_pbm(saved, _sessions(spark, root), em.LIBRARY_ITERATIONS)
    return fitted.attractiveness


def retrain_from_counts(spark, root):
    """The saved model kept as counts, then retrained from them on the archived sessions and published."""
    path = scratch_path(spark, "history")
    save_version(history.count_impressions(load_model(spark, root)), path)
    return jobs.retrain_stored_history(spark, path, _sessions(spark, root), _store(spark, "retrained-params"))


def weekly_retraining(spark, root):
    """How well each week's clicks would have been predicted with and without retraining every week."""
    return replay.weekly_retraining(_sessions(spark, root))


def tune_training(spark, root):
    """How many sessions per query and how many iterations training needs, by how well held-out clicks are predicted."""
    return replay.tune_training(_sessions(spark, root))


def train_and_publish(spark, root):
    return jobs.train_and_publish(
        _sessions(spark, root, row_key=True),
        _store(spark, "published-params"),
        em.JOB_ITERATIONS,
        model_path=scratch_path(spark, "trained-model"),
    )


def retrain_and_publish(spark, root):
    model_path = scratch_path(spark, "model")
    model_store.save_model(model_store.load_model(spark, f"{root.rstrip('/')}/saved_model.parquet"), model_path)
    loaded = model_store.load_model(spark, model_path)
    return jobs.retrain_and_publish(
        loaded,
        _sessions(spark, root, row_key=True),
        _store(spark, "republished-params"),
        em.JOB_ITERATIONS,
        model_path=model_path,
    )


def publish_params_jdbc(spark, root):
    saved = table(spark, root, "saved_model")
    store = _store(spark, "published-from-model")
    store.publish(model.attractiveness_params(saved), model.examination_params(saved))
    store.publish(model.attractiveness_params(saved), model.examination_params(saved))
    attr, _ = store.read(spark)
    return attr


def read_params_jdbc(spark, root):
    store = FileParamStore(f"{root.rstrip('/')}/attr_params.parquet", f"{root.rstrip('/')}/exam_params.parquet")
    attr, _ = store.read(spark)
    return attr


def load_model(spark, root):
    return model_store.load_model(spark, f"{root.rstrip('/')}/saved_model.parquet")


def save_model(spark, root):
    path = scratch_path(spark, "saved-model")
    model_store.save_model(load_model(spark, root), path)
    model_store.save_model(model_store.load_model(spark, path), path)
    return model_store.load_model(spark, path)


# Sessions and compaction ---------------------------------------------------


def read_sessions_parquet(spark, root):
    return _sessions(spark, root)


def conform_sessions(spark, root):
    return _conform_sessions(_sessions(spark, root))


def compact_sessions(spark, root):
    return compaction.compact_sessions(_sessions(spark, root), COMPACT_N)


def write_compacted_parquet(spark, root):
    return jobs.write_compacted(compact_sessions(spark, root), scratch_path(spark, "compacted"), "parquet")


def write_compacted_json(spark, root):
    return jobs.write_compacted(compact_sessions(spark, root), scratch_path(spark, "compacted-json"), "json")


def compact_archive(spark, root):
    return jobs.compact_archive(
        spark, f"{root.rstrip('/')}/search_sessions.parquet", COMPACT_N, scratch_path(spark, "compacted-archive")
    )


def compact_day_by_day(spark, root):
    """Session payloads archived by day, then compacted as a scheduled job does: each new week merged into what was kept."""
    path, compacted = _archived(spark, root), scratch_path(spark, "compacted-days")
    day = F.make_date(*(F.col(part).cast("int") for part in ("year", "month", "day")))
    next_week = F.date_add(F.date_trunc("week", day).cast("date"), 7).cast("string")
    for row in archive.read_archive(spark, path).select(next_week.alias("until")).distinct().orderBy("until").collect():
        jobs.compact_new_days(spark, path, compacted, COMPACT_N, row["until"])
    return load_version(spark, compacted).select("query", "timestamp", "results", "rn")


def compact_and_retrain(spark, root):
    saved = model_store.load_model(spark, f"{root.rstrip('/')}/saved_model.parquet")
    return jobs.compact_and_retrain(_sessions(spark, root), saved, COMPACT_N, _store(spark, "compacted-model"))


# Re-ranking ----------------------------------------------------------------


def query_ids(spark, root):
    return ranking.query_ids(table(spark, root, "rank_requests"))


def candidate_pages(spark, root):
    return ranking.candidate_pages(table(spark, root, "rank_requests"))


def number_candidates(spark, root):
    return ranking.number_candidates(table(spark, root, "rank_requests"))


def lookup_attractiveness(spark, root):
    numbered = ranking.number_candidates(table(spark, root, "rank_requests"))
    return ranking.lookup_attractiveness(numbered, table(spark, root, "attr_params"))


def lookup_examination(spark, root):
    numbered = ranking.number_candidates(table(spark, root, "rank_requests"))
    return ranking.lookup_examination(numbered, table(spark, root, "exam_params"))


def click_probability(spark, root):
    attr, exam = _params(spark, root)
    numbered = ranking.number_candidates(table(spark, root, "rank_requests"))
    return ranking.click_probabilities(numbered, attr, exam)


def rerank_results(spark, root):
    attr, exam = _params(spark, root)
    numbered = ranking.number_candidates(table(spark, root, "rank_requests"))
    return ranking.rerank_results(ranking.score_candidates(numbered, attr, exam))


def rerank_queries(spark, root):
    attr, exam = _params(spark, root)
    return ranking.rerank_queries(table(spark, root, "rank_requests"), attr, exam)


def ranked_pages_json(spark, root):
    return ranking.ranked_pages_json(rerank_queries(spark, root))


def rerank_with_fresh_model(spark, root):
    fitted = model.train_pbm(_sessions(spark, root), em.JOB_ITERATIONS)
    attr = fitted.attractiveness.select("query", "resultId", "attrNumerator", "attrDenominator")
    return ranking.rerank_queries(table(spark, root, "rank_requests"), attr, ranking.Examination(fitted.examination))


# Synthetic traffic ---------------------------------------------------------


def validate_click_rules(spark, root):
    return synthetic.validate_click_rules(table(spark, root, "click_rules"))


def _first_valid_rule(spark, root, with_phrases: bool = False):
    rules = table(spark, root, "click_rules")
    unique = rules.groupBy("name").count().where("count = 1").select("name")
    valid = synthetic.validate_click_rules(rules).where("valid").join(unique, "name", "left_semi")
    if with_phrases:
        valid = valid.join(rules.where(F.size(F.coalesce("queries_parts", F.array(F.lit("x")))) > 0), "name", "left_semi")
    first = valid.select("name").orderBy("name").limit(1).collect()
    if not first:
        raise ValueError("no valid click rule")
    return synthetic.pick_rule(rules, first[0]["name"])


def _traffic_size(spark, root) -> int:
    return table(spark, root, "rank_requests").count()


def synthesize_queries(spark, root):
    rule = _first_valid_rule(spark, root, with_phrases=True)
    return synthetic.synthesize_queries(spark, rule, _traffic_size(spark, root), SEED)


def apply_click_rules(spark, root):
    rule = _first_valid_rule(spark, root)
    sessions = _sessions(spark, root, row_key=True)
    return synthetic.apply_click_rules(sessions, rule, SEED, F.col(ROW_KEY))


def synthesize_sessions(spark, root):
    rule = _first_valid_rule(spark, root, with_phrases=True)
    attr, exam = _params(spark, root)
    return synthetic.synthesize_sessions(
        spark, rule, attr, exam, _traffic_size(spark, root), SEED, SYNTHETIC_TIMESTAMP
    )


def recover_position_bias(spark, root):
    """Examination per rank, fitted on synthetic traffic whose click rate falls evenly over the ranks.

    Pages are shown in random order: were a query's results always at the same ranks,
    nothing could tell their attractiveness from the ranks' examination. Both columns are
    relative to the first rank, because the model fixes examination only up to a factor.
    """
    phrases = _first_valid_rule(spark, root, with_phrases=True)["queries_parts"]
    clauses = [Row(probability=100.0 - 9 * rank, positions=[rank], count=1) for rank in range(1, 11)]
    rule = Row(name="falling", queries_parts=phrases, click_probabilities=clauses)
    attr, exam = _params(spark, root)
    sessions = synthetic.synthesize_sessions(
        spark, rule, attr, exam, _traffic_size(spark, root), SEED, SYNTHETIC_TIMESTAMP
    )
    pages = draws.shuffled(F.col("results"), SEED, F.col("seq"), "page")
    sessions = synthetic.apply_click_rules(sessions.withColumn("results", pages), rule, SEED, F.col("seq"))
    gamma = model.train_pbm(sessions, em.LIBRARY_ITERATIONS).gamma()
    planted = {rank: synthetic.planted_click_rate(rule, rank) for rank in gamma}
    rows = [(rank, planted[rank] / planted[1], gamma[rank] / gamma[1]) for rank in sorted(gamma)]
    return spark.createDataFrame(rows, "rank bigint, planted double, recovered double")


def _archived(spark, root) -> str:
    """The session topic as JSON lines in day folders."""
    topic = _topic(spark, root, "session_messages")
    path, ckpt = scratch_path(spark, "archive"), scratch_path(spark, "archive-ckpt")
    messages = topic.read_stream(spark).withColumn("value", archive.one_line(F.col("value")))
    archive.stream_archive(messages, path, ckpt, trigger=None).awaitTermination()
    return path


def archive_and_train(spark, root):
    """Session payloads, archived by day as JSON lines, compacted, trained on and published."""
    path = _archived(spark, root)
    published = jobs.train_on_archive(
        spark, path, ARCHIVE_N, _store(spark, "archive-model"), scratch_path(spark, "compacted"), scratch_path(spark, "bad-lines")
    )
    return published.select("query", "resultId", "attrNumerator", "attrDenominator")


def attractiveness_report(spark, root):
    """Top results per query of the saved model retrained on the archive, for review before publishing."""
    saved = model_store.load_model(spark, f"{root.rstrip('/')}/saved_model.parquet")
    fitted, _ = model.retrain_pbm(saved, _sessions(spark, root), em.JOB_ITERATIONS)
    return report.top_results(fitted.attractiveness, REPORT_RESULTS)


def published_model_perplexity(spark, root):
    """How well the published model predicts the clicks of the archived sessions at each rank."""
    return report.perplexity_by_rank(
        _sessions(spark, root), table(spark, root, "attr_params"), table(spark, root, "exam_params")
    )


# Serving -------------------------------------------------------------------


def rerank_from_buckets(spark, root):
    """All requests re-ranked from a parameter store that joins without shuffling attractiveness."""
    store = BucketedParamStore(scratch_path(spark, "bucketed-params"), PARAM_BUCKETS)
    store.publish(table(spark, root, "attr_params"), table(spark, root, "exam_params"))
    attr, exam = store.read(spark)
    return ranking.rerank_queries(table(spark, root, "rank_requests"), attr, exam)


def rerank_exploration(spark, root):
    """Re-ranked pages in random order, for traffic that tells examination apart from attractiveness."""
    attr, exam = _params(spark, root)
    return ranking.explore_pages(ranking.rerank_queries(table(spark, root, "rank_requests"), attr, exam), SEED)


def rerank_click_gain(spark, root):
    """Clicks per query as archived, and as estimated for pages re-ranked by the published model."""
    return report.rerank_click_gain(_sessions(spark, root), table(spark, root, "attr_params"), table(spark, root, "exam_params"))


def page_changes(spark, root):
    """Default pages that publishing the retrained model would change, with the requests that would see it."""
    named = [table(spark, root, name) for name in ("attr_params", "exam_params", "rank_requests")]
    return jobs.preview_page_changes(load_model(spark, root), _sessions(spark, root), *named)
