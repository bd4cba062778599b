"""Prepare a text corpus for training: identify languages, drop near-duplicates, mix sources, pack sequences.

``run(spark, tables_dir)`` applies the stages to the documents table.  Each stage is a function of
``(spark, docs, tables_dir)``; its result is written and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm import jobs, language, mixing, packing, simhash
from edgetally.llm.stages import stage

MIN_LANGUAGE_SCORE = 0.5


def whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row as one column beside those a stage reads, so that the stage's own columns replace none of the row's."""
    return docs.select(F.struct("*").alias("_row"), *columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in one of the languages the labels name: those that no language gets half the odds for go.

    With no labels at all there is nothing to judge by, and every document with a letter stays."""
    model = language.fit(docs)
    if not model.languages:
        return docs.where(r"text rlike '\\p{L}'")
    return language.identify(whole_rows(docs, "text"), model).where(f"score >= {MIN_LANGUAGE_SCORE}").select("_row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Read documents by source to the target weights; one that is read in several epochs comes as often."""
    rows = whole_rows(docs, "doc_id", "text", "lang", "source")
    return mixing.mix(rows, jobs.MIX_WEIGHTS, jobs.mix_levels()).select("_row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", without_near_duplicates),
    ("mixing sources to target weights", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents table in a folder."""
    docs = jobs.documents(spark, tables_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
