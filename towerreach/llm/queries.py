"""The operators applied to the tables of a data folder.

Each function takes the session and the folder and returns one row for each
row of its table, or for each piece of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerreach.llm.decontamination import benchmark_overlap
from towerreach.llm.dense_packing import pack_densely
from towerreach.llm.filter_audit import audit_filters
from towerreach.llm.licences import find_licences
from towerreach.llm.near_duplicates import near_duplicate_groups
from towerreach.llm.packing import pack_documents
from towerreach.llm.personal_data import BASE_KINDS as PERSONAL_KINDS
from towerreach.llm.personal_data import scan_personal_data
from towerreach.llm.quality import judge
from towerreach.llm.secrets import BASE_KINDS as SECRET_KINDS
from towerreach.llm.secrets import scan_secrets
from towerreach.llm.spans import span_summary
from towerreach.llm.token_files import read_token_files, write_token_files
from towerreach.llm.url_filter import judge_urls
from towerreach.llm.vector_codes import compress_vectors
from towerreach.sources.files import fresh_dir

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold how much of the benchmark's text, in runs of 13 words."""
    found = benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "longest")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return span_summary(scan_personal_data(_table(spark, data_dir, "documents"), keep=["doc_id"]), PERSONAL_KINDS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents")).drop("tokens")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=3, percent=85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return judge(_table(spark, data_dir, "documents")).withColumn("n_common_lines", F.size("common_lines")).drop("common_lines", "text_hash")


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state."""
    return find_licences(_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids, written to compressed files and read back."""
    path = fresh_dir(spark, "tokens")
    write_token_files(_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path, with_tokens=False)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return span_summary(scan_secrets(_table(spark, data_dir, "documents"), keep=["doc_id"]), SECRET_KINDS)


def densely_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in as few sequences of 2,048 tokens as possible."""
    return pack_densely(_table(spark, data_dir, "documents"), with_tokens=False)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as codes of 16 bytes, with the error that this makes."""
    return compress_vectors(_table(spark, data_dir, "embeddings"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in each of their orders."""
    return audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
