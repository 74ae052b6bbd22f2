import pytest
from pyspark.sql import functions as F

from clickworks.operators.model import attractiveness_params, examination_params, full_model, new_model_rows, train_pbm
from clickworks.schemas import SchemaMismatch
from clickworks.sources import models
from clickworks.sources.params import FileParamStore
from clickworks.sources.sessions import conform_sessions
from tests.fixtures import TRAINING, sessions_df


def _model(spark):
    s = sessions_df(spark, TRAINING)
    return full_model(new_model_rows(s), train_pbm(s, 2))


def test_save_over_the_loaded_path_keeps_the_whole_model(spark, tmp_dir):
    path = f"{tmp_dir}/model"
    models.save_model(_model(spark), path)
    before = sorted(map(tuple, models.load_model(spark, path).collect()))
    models.save_model(models.load_model(spark, path), path)
    after = sorted(map(tuple, models.load_model(spark, path).collect()))
    assert after == before and len(after) == 8


def test_model_schema_is_checked_and_widened(spark, tmp_dir):
    m = _model(spark).withColumn("rank", F.col("rank").cast("int"))
    assert dict(models.conform_model(m).dtypes)["rank"] == "bigint"
    with pytest.raises(SchemaMismatch, match="clicked"):
        models.conform_model(m.drop("clicked"))
    with pytest.raises(SchemaMismatch, match="attrNumerator"):
        models.conform_model(m.withColumn("attrNumerator", F.lit("x")))


def test_session_schema_is_checked(spark):
    s = sessions_df(spark, TRAINING)
    assert conform_sessions(s.withColumn("extra", F.lit(1))).columns == ["query", "timestamp", "results"]
    assert dict(conform_sessions(s.withColumn("query", F.col("query").cast("int"))).dtypes)["query"] == "bigint"
    with pytest.raises(SchemaMismatch, match="timestamp"):
        conform_sessions(s.drop("timestamp"))
    with pytest.raises(SchemaMismatch, match="query"):
        conform_sessions(s.withColumn("query", F.lit("a")))
    with pytest.raises(SchemaMismatch, match="clicked"):
        conform_sessions(s.withColumn("results", F.expr("transform(results, x -> named_struct('resultId', x.resultId))")))


def test_publishing_twice_leaves_one_copy(spark, tmp_dir):
    m = _model(spark)
    store = FileParamStore(f"{tmp_dir}/a", f"{tmp_dir}/e")
    for _ in range(2):
        store.publish(attractiveness_params(m), examination_params(m))
    attr, exam = store.read(spark)
    assert attr.count() == 5 and exam.count() == 3
    assert dict(exam.dtypes)["rank"] == "bigint"
    assert dict(spark.read.parquet(f"{tmp_dir}/e").dtypes)["rank"] == "int"


def test_full_model_with_joined_examination(spark, monkeypatch):
    from clickworks.operators import em

    small = sorted(tuple(r)[1:] for r in _model(spark).collect())
    monkeypatch.setattr(em, "MAX_LITERAL_RANKS", 0)
    joined = sorted(tuple(r)[1:] for r in _model(spark).collect())
    assert small == joined
