"""End-to-end CLI tests, from input files to printed reports. Malformed lines are synthetic."""

import pytest

from tests.brute_force import clique
from tests.helpers import read_part_lines
from trisketch.cli import main
from trisketch.plans.catalog import JOBS

LINES = [f"{u},{v}" for u, v in clique(range(6))]


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out.replace(" ", "")

    return run_command


@pytest.fixture
def edge_file(tmp_path):
    (tmp_path / "edges.txt").write_text("\n".join(LINES))
    return tmp_path / "edges.txt"


def test_triangle_reports(run, edge_file):
    assert "|15|1|3|20|20|" in run("compare-estimators", 1, 3, edge_file)
    assert "|15|8|2|exact|20|" in run(
        "triangle-report", 8, 2, "exact", edge_file.parent
    )
    assert "|15|2|3|approx|" in run(
        "triangle-report", 2, 3, "approx", edge_file, "--wide"
    )


def test_rejects_invalid_arguments_and_input(run, edge_file):
    assert "colors" in run("compare-estimators", 0, 1, edge_file, status=2)
    assert "repetitions" in run("triangle-report", 2, 0, "exact", edge_file, status=2)
    assert "no file" in run(
        "compare-estimators", 2, 1, edge_file.with_name("absent"), status=2
    )
    edge_file.write_text("1,2\nsrc,dst\n")
    assert "line 2: not_integer" in run("compare-estimators", 2, 1, edge_file, status=2)
    source_args = ("--folder", edge_file.parent)
    assert "depth" in run("frequency-report", 0, 8, 1, 5, 2, *source_args, status=2)
    assert "width" in run("frequency-report", 3, 0, 1, 5, 2, *source_args, status=2)
    assert "reversed" in run("frequency-report", 3, 8, 5, 1, 2, *source_args, status=2)
    assert "k must" in run("frequency-report", 3, 8, 1, 5, 0, *source_args, status=2)
    assert "no folder" in run(
        "frequency-report", 3, 8, 1, 5, 2, "--folder", edge_file, status=2
    )
    assert "exists" in run("shuffle-file", edge_file, edge_file.parent, status=2)
    assert "graph_edges" in run("job", "edge_count", edge_file.parent, status=1)
    assert "--save" in run(
        "job", "edge_count", "tables", "--output-dir", "out", status=2
    )


def test_shuffle_file(run, edge_file, tmp_path):
    lines = [*LINES, "", "junk", "junk"]
    edge_file.write_text("\n".join(lines))
    run("shuffle-file", edge_file, tmp_path / "out")
    assert read_part_lines(tmp_path / "out") != lines
    assert sorted(read_part_lines(tmp_path / "out")) == sorted(lines)
    assert edge_file.read_text() == "\n".join(lines)


def test_frequency_report_resumes(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    command = ["frequency-report", 5, 4096, -5, 5, 1, "--folder", tmp_path / "inbox"]
    command += ["--state-dir", tmp_path / "state"]
    (tmp_path / "inbox" / "a").write_text("1\n1\n9\n")
    assert "|3|2|1|0.0|1.0|1.0|" in run(*command)
    (tmp_path / "inbox" / "b").write_text("1\n-2\njunk\n")
    output = run(*command)
    assert "|5|4|2|0.0|0.625|0.625|" in output and "|1|1|3|3.0|" in output


def test_stops_processing_pending_files_at_threshold(run, tmp_path):
    for i in range(6):
        (tmp_path / str(i)).write_text("1\n" * 10)
    output = run(
        "frequency-report", 5, 64, 1, 5, 1, "--folder", tmp_path, "--threshold", 15
    )
    assert "depth=5,width=64,left=1,right=5,k=1" in output and "|20|20|1|" in output


def test_top_k_output_includes_all_ties(run, tmp_path):
    (tmp_path / "items").write_text("\n".join(map(str, range(1, 1501))))
    output = run("frequency-report", 1, 8, 1, 2000, 3, "--folder", tmp_path)
    assert all(f"|{item}|{item}|1|" in output for item in range(1, 1501))


def test_jobs_are_listed_and_run_by_name(run, spark, odd_dir, tmp_path):
    assert all(job.__doc__ for job in JOBS.values())
    assert set(JOBS) <= set(run("jobs").split())
    run("job", "edge_count", odd_dir, "--save", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).first().n_null_rows == 2
