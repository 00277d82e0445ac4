"""One entry point per corpus job: ``job(spark, data_dir) -> DataFrame``, reading ``<table>.parquet`` there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import language, line_dedup, near_duplicates, packing, personal_data, pieces
from auditlens.llm import quality_classifier, quality_rules, toxicity, vector_search, web_archive
from auditlens.llm.samples import remainder
from auditlens.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece encoding of every document and its way back, as digests."""
    return pieces.encoding_digests(table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 1024."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(table(spark, data_dir, "documents"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, copies and number of links of every document among near duplicates."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from four fifths of the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, *toxicity.learn_lexicon(docs, labels.where(remainder(5) != 0)))
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_matches")


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the rows whose language is known."""
    docs = table(spark, data_dir, "documents")
    found = language.predict_language(docs, language.learn_languages(docs.where(remainder(3) != 1)))
    return found.select("doc_id", (remainder(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = quality_classifier.score_quality(docs, quality_classifier.learn_quality(docs, labels.where(remainder(5) != 0)))
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_passages")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the rules find, and all spans."""
    docs = table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("rule_spans", 256).alias("base_sha256"), "spans")


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every page written to web archives and found again by its URL: size and digest of its content, and what it revisits."""
    pages, folder = table(spark, data_dir, "pages"), folder or scratch_path(spark, "web-archive")
    web_archive.write_archive(pages, folder)
    found = web_archive.look_up(spark, folder, pages, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
