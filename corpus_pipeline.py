"""Corpus pipeline: quality filtering, line and near deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless
of their names. Empty input produces empty output, and duplicate rows are treated identically.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.bpe import ByteLevelBpe, encode_texts
from trisketch.llm.decision_list import apply_quality_rules, fit_quality_rules
from trisketch.llm.decontamination import drop_contaminated
from trisketch.llm.frames import nest_rows, unnest_rows
from trisketch.llm.jobs import read_table
from trisketch.llm.line_runs import remove_repeated_lines
from trisketch.llm.simhash import drop_near_duplicates
from trisketch.session import build_session
from trisketch.sources.paths import SharedPath
from trisketch.sources.scratch import scratch_path, scratch_scope, write_table
from trisketch.stores.pinned import save_or_validate_settings


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or learned quality rules, including null and empty texts."""
    rules = fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return unnest_rows(
        apply_quality_rules(nest_rows(docs, text=F.col("text")), rules).filter("kept")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    deduped_df = remove_repeated_lines(
        nest_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    is_unchanged = F.col("n_removed_lines") == 0
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(F.length("text"))
    return unnest_rows(
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")), **updated_columns
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, adding ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode
    to the original text). Null and empty texts have no tokens and pass the round-trip check.
    """
    return encode_texts(docs, ByteLevelBpe.from_file(), verify=True)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the ``documents`` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back for
    the next stage. The stage's input checkpoint and scratch tables are then released.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope():
            checkpoint = write_table(stage(spark, docs, sf_dir), path)
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline like :func:`run`, persisting each stage's output under ``output_dir``.

    A stage is complete once its manifest, ``<stage>.json``, records its output directory and
    document count. Reruns skip completed stages and never read partial output from a failed run.
    A different ``sf_dir`` is rejected, but in-place changes to the tables are not detected.
    """
    output_path = SharedPath(spark, output_dir)
    save_or_validate_settings(
        output_path,
        {"input": str(SharedPath(spark, sf_dir)), "stages": list(dict(STAGES))},
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        manifest_path = output_path / f"{name}.json"
        if not manifest_path.exists():
            with scratch_scope():
                checkpoint = write_table(
                    stage(spark, docs, sf_dir), output_path.new_child(name)
                )
            manifest_path.create_json(
                {"folder": checkpoint.path.name, "documents": checkpoint.count}
            )
        docs = spark.read.parquet(
            str(output_path / manifest_path.read_json()["folder"])
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's document count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="gets a table per stage; give it again to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run_resumably(spark, args.data_dir, args.output_dir)
    output_path = SharedPath(spark, args.output_dir)
    for name, _ in STAGES:
        manifest = (output_path / f"{name}.json").read_json()
        print(
            f"{name}: {manifest['documents']} documents in {output_path / manifest['folder']}"
        )


if __name__ == "__main__":
    main()
