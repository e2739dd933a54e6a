"""The text operators applied to the ``documents``, ``labels`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecopy.llm import (
    bpe,
    collocations,
    copies,
    importance,
    language,
    licences,
    overlap,
    packing,
    rules,
    scoring,
    toxicity,
    vectors,
)
from slicecopy.llm.text import split_remainder
from slicecopy.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its importance for a high-quality corpus, and whether the draw keeps it."""
    drawn = importance.resample(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return drawn.select("doc_id", "log_ratio", "rank_key", "kept")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), bpe.default_tokenizer_path())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    held_out = split_remainder(F.col("doc_id"), 5) == 0
    labels = table(spark, folder, "labels").where(~held_out)
    scored = toxicity.learn_and_score(table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, placed in as few sequences as possible."""
    return packing.pack(packing.cut_documents(table(spark, folder, "documents"), bpe.default_tokenizer_path()))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of vectors with a cosine of at least 0.95."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases in every document."""
    return licences.summarize(licences.scan(table(spark, folder, "documents").select("doc_id", "text")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    joined = overlap.join_similar(table(spark, folder, "documents"), size=4, percent=85)
    return joined.select("doc_id", "n_shingles", "component_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    held_out = split_remainder(F.col("doc_id"), 4) == 2
    documents = table(spark, folder, "documents")
    found = language.identify(documents.select("doc_id", "text"), language.fit(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under models learnt from nine tenths of them."""
    held_out = split_remainder(F.col("doc_id"), 10) == 0
    scored = scoring.score(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and the verdict of all rules."""
    judged = rules.judge(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.drop("text")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most."""
    return collocations.collocations(table(spark, folder, "documents"), least=10, top=2000)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the one that stays of all with its text."""
    return copies.mark_copies(table(spark, folder, "documents").select("doc_id", "text"))
