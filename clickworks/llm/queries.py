"""Corpus jobs over a folder of the standard tables (`documents`, `pages`, `labels`)."""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworks.llm import htmltext, lexical, linededup, mixing, packing, quality, simhash, tokenfiles, toxicity, whitening
from clickworks.llm.tables import read_table

#: Weights of the sources of the mix, in the order of their names, repeated.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]

#: DuckDB SQL that states exactly what `ranked_search` returns.
RANKED_SEARCH_SQL = files("clickworks.llm").joinpath("ranked_search.sql").read_text()


def word_tokenizer() -> str:
    """The word-end BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, to measure the toxicity scores on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.train(read_table(spark, sf_dir, "documents"), labels)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return htmltext.extract_main_text(read_table(spark, sf_dir, "pages"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, without the lines that match an earlier line of the corpus."""
    return linededup.dedup_lines(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document, against its source's target."""
    docs = read_table(spark, sf_dir, "documents")
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", mixing.words_taken(F.col("slots")).alias("taken"), "source")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the quality verdict for every document."""
    return quality.judge_documents(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; held-out documents took no part in training."""
    scores = toxicity.score_toxicity(read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), word_tokenizer())


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the token ids of all documents to compact files; place, number and check sum of each document's ids as read back."""
    docs = read_table(spark, sf_dir, "documents")
    return tokenfiles.read_token_files(tokenfiles.write_token_files(docs, tokenfiles.token_folder(spark), word_tokenizer()))


def ranked_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return lexical.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding."""
    return whitening.whiten(read_table(spark, sf_dir, "embeddings"))
