"""The operators applied to the stored text tables, one function for each published table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    bpe,
    decontaminate,
    language,
    language_model,
    minhash,
    negatives,
    phrases,
    quality,
    shards,
    simhash,
    spelling,
    toxicity,
    wrappers,
)
from tidewater.llm.texts import crc_fold
from tidewater.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_main_text(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(crc_fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit_languages(documents.where(~held_out))
    return language.identify_languages(documents, model, keep=[F.col("doc_id"), held_out.alias("held_out")])


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate components of all documents."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase fingerprints of all documents, each compared with an edited version and with the next document."""
    return phrases.compare_with_edits(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(crc_fold("doc_id", 5) == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity(documents, labels)
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return toxicity.score_toxicity(rows, model, keep=["doc_id", "held_out"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth of the documents is held out from training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(crc_fold("doc_id", 10) == 0, F.lit(False))
    model, counts = language_model.fit_language_model(documents.where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language_model.score_texts(rows, model, counts, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's section in its language."""
    documents = read_table(spark, tables_dir, "documents")
    return quality.judge_quality(documents, quality.fit_quality(documents, read_table(spark, tables_dir, "labels")))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the BPE token ids and of the decoded text of every document."""
    return bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), digests=True)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sixteen shards of near equal bytes."""
    found = shards.shard_rows(read_table(spark, tables_dir, "documents"), shards=16)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles; one of each group is kept."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with every seventh label moved on as if it were mistaken."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").withColumn("label", label)
    rows = negatives.clean_vectors(vectors, "vec_id", "embedding", "label")
    return negatives.mine_hard_negatives(rows, vectors.where("vec_id % 50 = 0").select(F.col("vec_id").alias("id")))


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with the frequent word that each is probably a misspelling of."""
    return spelling.spelling_variants(spelling.corpus_words(read_table(spark, tables_dir, "documents")))
