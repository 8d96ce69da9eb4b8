import os
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    text,
    add_conflicting_columns,
)
from trisketch.errors import SettingsMismatch
from trisketch.llm.bpe import DEFAULT_FILE
from trisketch.sources.tables import create_summary_table

FOOTER = "Follow us for more stories"
ITEM = random_words(100, 30)
ESSAY = random_words(101, 20_000)
CLEAN_ROWS = [(i, text(random_words(i, 40))) for i in range(12)]
LOW_QUALITY_ROWS = [(i, "### ".join(random_words(i, 40))) for i in range(20, 26)]
ROWS = [
    *CLEAN_ROWS,
    *LOW_QUALITY_ROWS,
    CLEAN_ROWS[0],
    (None, text(random_words(102, 40))),
    (30, None),
    (31, ""),
    (40, f"{text(random_words(40, 40))}\n{FOOTER}"),
    (41, f"{text(random_words(41, 40))}\n{FOOTER}"),
    (42, CLEAN_ROWS[1][1]),
    (50, text(ESSAY)),
    (51, text(ESSAY, ["postscript"])),
    (60, text(random_words(60, 40), ITEM)),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(i, 1) for i, _ in CLEAN_ROWS[:10]] + [
        (i, 0) for i, _ in LOW_QUALITY_ROWS[:5]
    ]
    tables = {
        "documents": add_conflicting_columns(documents(spark, ROWS)).selectExpr(
            "*",
            "bigint(length(text)) n_chars",
            "string(null) lang",
            "0 kept",
            "0 runs",
            "0 leaks",
        ),
        "labels": create_summary_table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_summary_table(
            spark, [(1, text(ITEM))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir).sort("doc_id")
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    added_dtypes = [
        ("ids", "array<int>"),
        ("n_tokens", "bigint"),
        ("round_trip", "boolean"),
    ]
    assert result.dtypes == input_df.dtypes + added_dtypes
    rows = result.collect()
    assert [row.doc_id for row in rows] == [None, 0, *range(12), 40, 41, 50]
    assert [row.doc_id for row in rows if FOOTER in row.text] == [40]
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
    )
    for row in rows:
        assert (row.ids, row.n_chars) == (
            reference_tokenizer.encode(row.text).ids,
            len(row.text),
        )
        assert row.round_trip
    assert_conflicting_columns_preserved(rows)


def test_pipeline_resumes_from_failed_stage(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    def fail_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error(F.lit("lost")).cast("string"))

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_resumably(spark, data_dir, str(tmp_path))

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main([data_dir, str(tmp_path)])
    doc_counts = re.findall(
        r"^\w+: (\d+) documents", capsys.readouterr().out, re.MULTILINE
    )
    assert doc_counts == ["20", "19", "18", "17", "17"]

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    result = corpus_pipeline.run_resumably(spark, data_dir, str(tmp_path)).sort(
        "doc_id"
    )
    assert [row.doc_id for row in result.collect()] == [None, 0, *range(12), 40, 41, 50]
    with pytest.raises(SettingsMismatch, match="input"):
        corpus_pipeline.run_resumably(spark, f"{data_dir}/other", str(tmp_path))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (None, None)]], ids=["none", "blank"]
)
def test_stages_handle_empty_input_and_blank_text(spark, data_dir, rows):
    docs = documents(spark, rows)
    counts = [
        stage(spark, docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([0, 3, 1, 3, 3] if rows else [0] * 5)
