"""The corpus operators as jobs on the tables of a dataset folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.llm.collocations import mine_collocations
from biotope.llm.jaccard_join import similar_documents
from biotope.llm.language import identify_languages
from biotope.llm.lexical_search import search
from biotope.llm.line_cleaning import line_quality
from biotope.llm.mixing import mixture_shares
from biotope.llm.packing import pack_documents
from biotope.llm.pages import extract_pages
from biotope.llm.personal_data import scan_personal_data
from biotope.llm.secrets import scan_secrets
from biotope.llm.suffix_tree import score_documents
from biotope.llm.toxicity import score_toxicity

#: What the ranked search and the collocations return, in SQL for DuckDB.
RANKED_SEARCH_SQL = Path(__file__).with_name("ranked_search.sql").read_text()
COLLOCATIONS_SQL = Path(__file__).with_name("collocations.sql").read_text()


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _fold(folds: int, number: int) -> Column:
    """Whether a document belongs to one of several equal, reproducible parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == number


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords and keys in all documents."""
    return scan_secrets(_documents(spark, base_dir))


def line_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents survive line-by-line cleaning, and why."""
    return line_quality(_documents(spark, base_dir))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_documents(_documents(spark, base_dir))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    return mixture_shares(_documents(spark, base_dir))


def sequence_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of each document in training sequences."""
    return pack_documents(_documents(spark, base_dir))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return extract_pages(spark.read.parquet(f"{base_dir}/pages.parquet"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of all documents; a third of them is held out to measure the accuracy."""
    return identify_languages(_documents(spark, base_dir), _fold(3, 1))


def personal_data_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in all documents."""
    return scan_personal_data(_documents(spark, base_dir))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely all documents are; a seventh of them is held out from learning."""
    return score_documents(_documents(spark, base_dir), _fold(7, 2))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely all documents are toxic; a third of them is held out to measure the accuracy."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return score_toxicity(_documents(spark, base_dir), labels, _fold(3, 1))


def ranked_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that answer each benchmark item best."""
    return search(_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_collocations(_documents(spark, base_dir))
