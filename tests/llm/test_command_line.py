import pytest

from tests.helpers import rows, read_table_rows
from trisketch.llm.__main__ import main


@pytest.mark.parametrize(
    "command, table, key",
    [
        ("find-leaks", "documents", "doc_id"),
        ("format-chats", "conversations", "conv_id"),
    ],
)
def test_output_contains_all_input_keys(
    spark, sample_dir, tmp_path, command, table, key
):
    main([command, sample_dir, str(tmp_path / "result")])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert set(rows(output_df.select(key))) == set(
        read_table_rows(sample_dir, table, key)
    )


def test_rejects_existing_output_path_before_reading_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["score", str(tmp_path / "absent"), str(tmp_path)])
    assert "already exists" in capsys.readouterr().err
