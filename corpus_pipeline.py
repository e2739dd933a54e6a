"""From raw documents to packed training sequences.

Documents pass the quality rules, then the quality selection; of near-duplicates
one stays; what is left is packed into sequences.  Every stage's result is
written to the shared checkpoint folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecopy.llm import bpe, importance, overlap, packing, rules
from slicecopy.llm.graph import stored
from slicecopy.llm.jobs import table


def with_plain_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``doc_id`` and ``text`` in one, where no added column replaces them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")], F.lit(0).alias("_")).alias("_own"))


def with_own_columns(stage: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, after :func:`with_plain_columns`."""
    return stage.select([c if c in ("doc_id", "text") else F.col("_own")[c].alias(c) for c in docs.columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return rules.keep_clean(docs)


def select_by_importance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good."""
    drawn = importance.resample(with_plain_columns(docs), table(spark, sf_dir, "labels")).where("kept")
    return with_own_columns(drawn, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return with_own_columns(overlap.keep_one_of_each(with_plain_columns(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences."""
    return packing.pack(packing.cut_documents(docs, bpe.default_tokenizer_path()))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", select_by_importance),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
