"""Prepare a corpus of documents for training a language model.

Five stages run one after another, each over everything that the one before it
kept: documents of no known language go, site boilerplate lines are removed,
one document of each group of near-duplicates stays, repeated passages are cut
out of all documents but the first, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm.boilerplate import drop_boilerplate
from clickstack.llm.jaccard import one_per_group
from clickstack.llm.language import keep_known_languages
from clickstack.llm.packing import pack_documents
from clickstack.llm.passages import drop_repeats
from clickstack.llm.staging import staged
from clickstack.tables import load


def _measured(docs: DataFrame) -> DataFrame:
    """With ``n_chars`` of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language fits better than all others together."""
    return keep_known_languages(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that a source repeats on many pages."""
    return _measured(drop_boilerplate(docs).select(docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return _measured(drop_repeats(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("boilerplate lines", remove_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; each stage's result is written and read back."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
