"""Streams over multi-file topics: any batching and a restart give the batch totals."""

import os

from pyspark.sql import functions as F

from clickworks.operators import messages
from clickworks.sources.topics import FileTopic
from clickworks.streaming import feedback as feedback_stream
from clickworks.streaming import sessions as session_stream


def _split_topic(df, path, parts):
    df = df.withColumn("_part", F.pmod(F.col(df.columns[0]), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(path, f"p{p}"))
    return [os.path.join(path, f"p{p}") for p in range(parts)]


def test_counts_survive_restart(spark, sf_medium, tmp_dir):
    source = spark.read.parquet(os.path.join(sf_medium, "session_messages.parquet"))
    staging = os.path.join(tmp_dir, "staging")
    parts = _split_topic(source, staging, 4)
    topic_dir = os.path.join(tmp_dir, "topic")
    os.makedirs(topic_dir)
    sink, ckpt = os.path.join(tmp_dir, "counts"), os.path.join(tmp_dir, "ckpt")
    topic = FileTopic(topic_dir, source.schema, max_files_per_trigger=1)

    def run():
        session_stream.stream_clicks_by_rank(topic.read_stream(spark), sink, ckpt).awaitTermination()

    for p in parts[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(topic_dir, f"{os.path.basename(p)}-{f}"))
    run()
    for p in parts[2:]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(topic_dir, f"{os.path.basename(p)}-{f}"))
    run()
    run()
    final = {r.rank: r["count"] for r in session_stream.last_published_counts(spark, sink).collect()}
    ranked = messages.clicked_ranks(messages.drop_malformed_events(source))
    expected = {r.rank: r["count"] for r in messages.clicks_by_rank(ranked).collect()}
    assert final == expected
    batches = spark.read.parquet(sink).select("batch_id").distinct().count()
    assert batches >= 4


def test_ingest_publishes_each_post_once_across_restarts(spark, sf_medium, tmp_dir):
    source = spark.read.parquet(os.path.join(sf_medium, "feedback_posts.parquet"))
    staging = os.path.join(tmp_dir, "staging")
    parts = _split_topic(source, staging, 3)
    topic_dir = os.path.join(tmp_dir, "posts")
    os.makedirs(topic_dir)
    judged, ckpt = os.path.join(tmp_dir, "judged"), os.path.join(tmp_dir, "ckpt")
    topic = FileTopic(topic_dir, source.schema, max_files_per_trigger=1)
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(topic_dir, f"{os.path.basename(p)}-{f}"))
        feedback_stream.ingest_feedback(topic.read_stream(spark), judged, ckpt).awaitTermination()
    pub = feedback_stream.accepted_posts(spark, judged)
    rej = feedback_stream.rejected_posts(spark, judged)
    assert pub.count() == pub.select("post_id").distinct().count()
    assert pub.count() + rej.count() == source.count()
    assert rej.where("reason IS NULL").count() == 0
    again = os.path.join(tmp_dir, "again")
    feedback_stream.stream_accepted_posts(spark, judged).writeStream.format("parquet").option(
        "checkpointLocation", os.path.join(tmp_dir, "again-ckpt")
    ).trigger(availableNow=True).start(again).awaitTermination()
    assert sorted(map(str, spark.read.parquet(again).collect())) == sorted(map(str, pub.collect()))


def test_archive_rolls_files_and_pads_day_folders(spark, sf_medium, tmp_dir):
    from clickworks.sources.topics import file_topic_for_table
    from clickworks.streaming import archive

    path = os.path.join(sf_medium, "session_messages.parquet")
    topic = file_topic_for_table(spark, path, spark.read.parquet(path).schema)
    out, ckpt = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "ckpt")
    archive.stream_archive(topic.read_stream(spark), out, ckpt, trigger=None, records_per_file=100).awaitTermination()
    files = []
    for root, _, names in os.walk(out):
        if "_spark_metadata" in root:
            continue
        for n in names:
            if n.startswith("part-"):
                files.append(os.path.join(root, n))
    assert files
    for f in files:
        rel = os.path.relpath(f, out).split(os.sep)
        assert rel[0].startswith("year=") and len(rel[0]) == 9
        assert rel[1].startswith("month=") and len(rel[1]) == 8
        assert rel[2].startswith("day=") and len(rel[2]) == 6
        with open(f, encoding="utf-8") as fh:
            assert sum(1 for _ in fh) <= 100
    back = archive.read_archive(spark, out)
    source = spark.read.parquet(path).where("value IS NOT NULL")
    assert sorted(r.value for r in back.collect()) == sorted(r.value for r in source.collect())
