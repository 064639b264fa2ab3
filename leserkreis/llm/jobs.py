"""The operators applied to the tables of a data folder, one function of (spark, folder) per job."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leserkreis.llm import (
    decontaminate, exact_dedup, language, license_scan, mixing, ngram_join, quality, resample, simhash, suffix_dedup,
    url_filter, vector_codes, warc,
)
from leserkreis.sources.staging import Staging, shared_folder
from leserkreis.sources.tables import Tables

URL_RULES = [
    url_filter.domain_rule("allow", "org", "/"),
    url_filter.domain_rule("block", "example.org", "/es/"),
    url_filter.domain_rule("block", "example.org", "/en/1"),
    url_filter.domain_rule("allow", "com", "/fr/"),
    url_filter.domain_rule("block", "com", "/de/"),
]
#: Advertising hosts, blocked where no rule for the domain says otherwise.
AD_HOSTS = url_filter.UrlRule("", "block", ("*.ads.*", "*.ads-*", "*.adserver.*"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    judged = url_filter.filter_urls(Tables(spark, folder).read("pages").select("page_id", "url"), [*URL_RULES, AD_HOSTS])
    return judged.select("page_id", "host", "path", F.when(F.col("rule") != "", F.col("rule")).alias("rule"), "verdict")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(Tables(spark, folder).read("documents")).drop("spans")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.exact_duplicates(Tables(spark, folder).read("documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mix = mixing.Mix(Tables(spark, folder).read("documents"))
    taken = mix.apply(mix.sizes).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    taken = Staging(spark, "mix-taken").keep(taken)
    docs = mix.sizes.join(F.broadcast(mix.targets), "source_key").join(taken, "doc_id", "left")
    return docs.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list the records that the archives hold."""
    files = warc.write_archives(Tables(spark, folder).read("pages"), f"{shared_folder(spark)}/archive-{uuid4().hex}")
    return warc.read_archives(Staging(spark, "archive-files").keep(files).repartition(spark.sparkContext.defaultParallelism))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.near_duplicates(Tables(spark, folder).read("documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the long strings that repeat anywhere."""
    return suffix_dedup.cut_repeats(Tables(spark, folder).read("documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones; held_out marks the rest."""
    docs = Tables(spark, folder).read("documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = language.identify_languages(docs, language.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    tables = Tables(spark, folder)
    return decontaminate.find_leaks(tables.read("documents"), tables.read("benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    tables = Tables(spark, folder)
    docs = tables.read("documents")
    return quality.score_quality(docs, quality.co_train(docs, tables.read("labels")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of documents with nearly the same one."""
    return simhash.similar_fingerprints(Tables(spark, folder).read("documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors with the error they cause, also summed up over each label."""
    vectors = Tables(spark, folder).read("embeddings")
    books = vector_codes.train_codebooks(vectors)
    coded = Staging(spark, "vector-codes").keep(vector_codes.encode_vectors(vectors.select("vec_id", "label", "embedding"), books))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words come close to the benchmark's."""
    tables = Tables(spark, folder)
    drawn = resample.draw_documents(tables.read("documents"), tables.read("benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
