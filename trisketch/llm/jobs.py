"""Jobs that run each text operator with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.bpe import ByteLevelBpe, decode_ids, encode_texts
from trisketch.llm.chat import format_conversations
from trisketch.llm.decision_list import apply_quality_rules, fit_quality_rules
from trisketch.llm.decontamination import find_leaks
from trisketch.llm.extraction import extract_text, fit_extractor
from trisketch.llm.language_model import score_documents
from trisketch.llm.line_runs import remove_repeated_lines
from trisketch.llm.passages import remove_repeated_passages
from trisketch.llm.sharding import ShardTable, assign_shards
from trisketch.llm.simhash import simhash_components
from trisketch.llm.starter_pages import generate_synthetic_pages
from trisketch.sources.tables import table_path

SHARDS = 256


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the corpus."""
    is_training = F.expr("crc32(binary(string(doc_id))) % 7 != 2")
    return score_documents(_read_texts(spark, data_dir), is_training)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a slot and a shard to every document."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), ShardTable.fill(SHARDS)
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from every document and report the source of each passage."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of both outputs for comparing runs."""
    tokenizer = ByteLevelBpe.from_file()
    encoded_df = encode_texts(
        _read_texts(spark, data_dir), tokenizer, packed=True
    ).drop("text")
    return decode_ids(encoded_df, tokenizer).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality rules on the labeled subset and return each document's statistics and verdict."""
    docs_df = _read_texts(spark, data_dir)
    rules = fit_quality_rules(docs_df, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs_df, rules).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report the match locations."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_leaks(_read_texts(spark, data_dir), benchmark_df).drop("text")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as segmented training text with a loss mask."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's SimHash fingerprint and near-duplicate cluster."""
    components_df = simhash_components(_read_texts(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every page with an extractor trained on synthetic pages."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages_df, fit_extractor(generate_synthetic_pages(spark))).drop(
        "html"
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from every document and report the source of each run."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
