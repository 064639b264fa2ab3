"""Clean a corpus of documents and mix its sources, stage by stage.

Each stage is a function of (spark, docs, folder) that returns a DataFrame. `run` writes what a stage keeps to the
shared folder and hands it to the next one as read back. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leserkreis.llm import decontaminate, exact_dedup, language, mixing, ngram_join
from leserkreis.sources.staging import Staging
from leserkreis.sources.tables import Tables

KEY = "_key"


def keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a key, and the same with the key as doc_id.

    The key is the doc_id. Where that is null it is a hash of the text, above all usual ids.
    """
    hashed = F.pmod(F.xxhash64("text"), F.lit(1 << 62)) + F.lit(1 << 62)
    with_key = docs.withColumn(KEY, F.coalesce(F.col("doc_id").cast("long"), hashed))
    return with_key, with_key.withColumn("doc_id", F.col(KEY)).drop(KEY)


def pick(docs: DataFrame, found: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose key is a doc_id of `found`, or with left_anti the others."""
    return docs.join(found.select(F.col("doc_id").alias(KEY)).distinct(), KEY, how).drop(KEY)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language that the labelled ones teach; texts without letters go."""
    docs, texts = keyed(docs)
    found = language.identify_languages(texts, language.learn_languages(texts))
    return pick(docs, found.where(found.lang_pred != language.UNKNOWN))


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space, also of rows with the same doc_id."""
    docs, texts = keyed(docs)
    kept = exact_dedup.exact_duplicates(texts).where("kept").select(F.col("doc_id").alias(KEY), "text_sha256").distinct()
    plain = F.translate(F.coalesce("text", F.lit("")), exact_dedup.WHITE_SPACE.decode(), "")
    rows = docs.withColumn("text_sha256", F.sha2(plain, 256)).join(kept, [KEY, "text_sha256"], "left_semi")
    same = Window.partitionBy(KEY, "text_sha256").orderBy(F.char_length("text").desc(), "text")
    return rows.withColumn("_place", F.row_number().over(same)).where("_place = 1").drop(KEY, "text_sha256", "_place")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    docs, texts = keyed(docs)
    return pick(docs, ngram_join.near_duplicates(texts).where("doc_id = component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    docs, texts = keyed(docs)
    return pick(docs, decontaminate.find_leaks(texts, Tables(spark, folder).read("benchmark")), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of sources: documents once for every time they are taken, with copy and shard."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("benchmark", without_benchmark),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the mix."""
    staging = Staging(spark, "corpus")
    docs = Tables(spark, folder).read("documents")
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, folder))
    return docs
