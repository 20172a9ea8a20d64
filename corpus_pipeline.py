"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes the documents that the stage before it kept and is stored as Parquet,
so an interrupted run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, decontaminate, language, quality, simhash
from tidewater.llm.jobs import tokenizer_path
from tidewater.session import stash
from tidewater.sources.tables import read_table


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with columns named by number, and each column's new name.

    Whatever the documents' further columns are called, they can't clash with
    those that an operator adds.
    """
    names = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are in one of the languages labelled in them.

    Texts without a letter go, and those in which no language reaches a third, or twice an
    even share where there are more than six languages.
    """
    rows, c = _numbered(docs)
    model = language.fit_languages(rows, text=c["text"], label=c["lang"])
    least = min(1 / 3, 2 / max(1, rows.select(c["lang"]).distinct().count()))
    found = language.identify_languages(rows, model, text=c["text"])
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") > least))
    return kept.select(*c.values()).toDF(*c)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely good than bad, by their text and their source."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    rejected = quality.judge_quality(docs, model).where(~F.col("keep")).select("doc_id")
    return docs.join(rejected.distinct(), "doc_id", "left_anti").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates; rows without an id stay.

    Different texts may share an id, as after merging sources: each is a document of its own.
    """
    repeated = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        groups = simhash.near_duplicates(docs, shingle=3, distance=3)
        copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
        return docs.join(copies.distinct(), "doc_id", "left_anti").select(*docs.columns)
    rows, c = _numbered(docs)
    digest = F.sha2(F.coalesce(F.col(c["text"]), F.lit("")), 256)
    rows = rows.withColumn("row_key", F.concat(F.lpad(F.col(c["doc_id"]).cast("string"), 20, "0"), F.lit("-"), digest))
    groups = simhash.near_duplicates(rows, key="row_key", text=c["text"], shingle=3, distance=3)
    copies = groups.where(F.col("row_key") != F.col("component_id")).select("row_key")
    kept = rows.join(copies.distinct(), "row_key", "left_anti")
    once = kept.where("row_key is not null").dropDuplicates(["row_key"])
    return once.unionByName(kept.where("row_key is null")).select(*c.values()).toDF(*c)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents of which less than a twentieth are benchmark passages."""
    rows, c = _numbered(docs)
    found = decontaminate.find_contamination(rows, read_table(spark, sf_dir, "benchmark"), text=c["text"])
    return found.where(~F.col("contaminated")).select(*c.values()).toDF(*c)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with the text that they decode to."""
    found = bpe.encode_documents(docs, tokenizer_path())
    return found.select("doc_id", "n_tokens", "ids", F.col("decoded").alias("text"))


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
