"""Jobs over a folder of tables, ``(spark, tables_dir) -> DataFrame``, that apply the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm import (chat, language, licenses, merkle, mixing, packing, quality, resampling, search, simhash,
                           tokenfile)
from edgetally.llm.stages import stage
from edgetally.session import new_folder

TOKENIZER = "byte_bpe_50k.json"
LONG_TEXT = 2000  # characters from which a text counts as long-form

# Target weights of the mix: half as much short text as long, English twice as much as each other language.
MIX_WEIGHTS = {
    ("long",): 2.0, ("short",): 1.0,
    ("long", "en"): 2.0, ("short", "en"): 2.0,
}


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every document, packed by best fit into 1024 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_path())


def held_out() -> Column:
    """One document in five, by a checksum of its id: never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model learnt from the labels of the documents that aren't held out."""
    docs = documents(spark, tables_dir)
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 50, by BM25 over all its terms."""
    docs = documents(spark, tables_dir)
    asked = docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search.similar_documents(docs, asked)


def mix_levels() -> list[Column]:
    """Where a document stands in the mix's tree: its form, its language, its source."""
    form = F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short")
    return [form, F.col("lang"), F.col("source")]


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen to the target weights of forms, languages and sources, with the epoch each is read in."""
    return mixing.mix(documents(spark, tables_dir), MIX_WEIGHTS, mix_levels()).select("doc_id", "lang", "source", "epoch")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as compressed files, and list the documents read back from them."""
    path = new_folder(spark, "token-files")
    tokenfile.write_token_files(documents(spark, tables_dir), tokenizer_path(), path)
    return tokenfile.documents_in(tokenfile.read_token_files(spark, path))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a licence notice or text: which licence, from which line, and how close the match is."""
    return licenses.scan(documents(spark, tables_dir), licenses.known_notices(spark))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then sum up per conversation what the formatted windows hold."""
    return chat.read_back(chat.format_conversations(turns, tokenizer_path()))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and a random tenth drawn by it."""
    return resampling.resample(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures, and whether it is kept by them and by those of its source."""
    return quality.judge(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def verified_documents(written: DataFrame, found: DataFrame) -> DataFrame:
    """Take a manifest of the documents as ``written``, then check them as ``found`` later against it."""
    held = stage(merkle.manifest(written), "manifest")
    return merkle.verify(held, found).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.concat_ws("", "proof"), 256).alias("proof_sha256"), "folded_root", "verified")
