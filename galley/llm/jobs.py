"""Ready-made jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns one result table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.llm import (decontamination, jaccard, language_model, languages, licenses, main_text, packing, passages, quality_model,
                        quality_rules, ranking, urls, variants)

#: Host, start of the path, verdict.
ADDRESS_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def one_in(n: int) -> Column:
    """A fixed share of the documents, by their id, that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % n == 0


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the similarity."""
    return decontamination.benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return jaccard.near_copy_groups(table(spark, tables_dir, "documents"))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language; one in five documents is held out from learning."""
    return languages.identify_languages(table(spark, tables_dir, "documents"), one_in(5))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality as labellers would see it; one in five documents is held out from learning."""
    return quality_model.score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), one_in(5))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(table(spark, tables_dir, "pages"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's pieces with their places in training sequences."""
    return packing.pack_documents(table(spark, tables_dir, "documents"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule measures of each document and whether it is worth keeping."""
    return quality_rules.judge_texts(table(spark, tables_dir, "documents"))


def score_with_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log probability; one in ten documents is held out from learning."""
    return language_model.score_texts(table(spark, tables_dir, "documents"), one_in(10))


def judge_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page may be used, by address rules and its host's standing."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, tables_dir, "pages"), rules)


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that a document repeats from an earlier one."""
    return passages.repeated_passages(table(spark, tables_dir, "documents"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranking.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def group_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus's longer words with the frequent word that each rare one probably stands for."""
    return variants.group_variants(table(spark, tables_dir, "documents"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))
