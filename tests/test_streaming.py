"""Tests for streaming jobs across restarts, crashes and replays. Malformed lines are synthetic."""

import os
import random
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.brute_force import clique
from tests.deliveries import StreamFileFeeder
from tests.helpers import (
    assert_same_table,
    configured,
    create_edges_df,
    create_items_df,
    rows,
    run_sql,
    read_table_rows,
)
from trisketch.errors import BatchOutOfOrder, SettingsMismatch
from trisketch.functions.interval import Interval
from trisketch.operators.changes import changed_triangles, filter_candidate_edges
from trisketch.operators.edges import simple_edges
from trisketch.plans import streams, streams_sql
from trisketch.plans.defaults import COLORINGS, INTERVAL, SKETCH
from trisketch.settings import BATCH_BYTES
from trisketch.sources.line_streams import read_file_stream, read_socket_stream
from trisketch.sources.replay import stream_table
from trisketch.sources.scratch import materialize
from trisketch.sources.tables import (
    SCHEMAS,
    load_table,
    create_summary_table,
    table_path,
)
from trisketch.stores.versioned import VersionedTable
from trisketch.streaming.aggregates import (
    RunningCounts,
    RunningFrequencies,
    RunningSketch,
)
from trisketch.streaming.bursts import BurstAlerts
from trisketch.streaming.heavy_hitters import HeavyHitters
from trisketch.streaming.hourly import HourlySecondMoment
from trisketch.streaming.ingest import ItemIngest
from trisketch.streaming.prefix import StreamFrequencyReport, StreamPrefix
from trisketch.streaming.progress import StreamProgress
from trisketch.streaming.redeliveries import DeduplicatedFrequencies
from trisketch.streaming.triangles import RunningTriangleCount, RunningTriangleEstimate

# SQL statement name -> (source table, job class, constructor arguments, result getter).
RESUMABLE_JOBS = {
    "READ_ITEM_STREAM": ("item_lines", ItemIngest, (), ItemIngest.items),
    "STREAM_ITEM_COUNTS": (
        "item_feed",
        RunningCounts,
        (INTERVAL,),
        RunningCounts.counts,
    ),
    "STREAM_FREQUENCIES": (
        "item_feed",
        RunningFrequencies,
        (INTERVAL,),
        RunningFrequencies.frequencies,
    ),
    "STREAM_FREQUENCIES_WITHOUT_REDELIVERIES": (
        "item_feed",
        DeduplicatedFrequencies,
        (),
        DeduplicatedFrequencies.frequencies,
    ),
    "STREAM_COUNT_SKETCH": (
        "item_feed",
        RunningSketch,
        (SKETCH, INTERVAL),
        lambda job: job.sketch().cells,
    ),
    "STREAM_HOURLY_SECOND_MOMENT": (
        "item_feed",
        HourlySecondMoment,
        (SKETCH,),
        HourlySecondMoment.moments,
    ),
    "STREAM_FREQUENCY_REPORT": (
        "item_lines",
        StreamFrequencyReport,
        (SKETCH, INTERVAL, 10),
        StreamFrequencyReport.report,
    ),
    "STREAM_PROGRESS_AFTER_RESTART": (
        "item_lines",
        StreamProgress,
        (SKETCH, INTERVAL),
        StreamProgress.progress,
    ),
    "STREAM_TRIANGLE_COUNT": (
        "graph_edges",
        RunningTriangleCount,
        (),
        RunningTriangleCount.count,
    ),
    "STREAM_TRIANGLE_ESTIMATE": (
        "edge_changes",
        RunningTriangleEstimate,
        (8, COLORINGS[:3]),
        RunningTriangleEstimate.estimates,
    ),
}

BATCHES = ["1 01 2 9 3", "1 2 oops 3 oops 0 4", "1 2 3 5 7", "5 5 5 5 5 never"]


def write_text_batches(input_dir, batches, start_batch_no=0):
    input_dir.mkdir(exist_ok=True)
    for batch_no, batch in enumerate(batches, start_batch_no):
        file = input_dir / f"{batch_no}.txt"
        file.write_text(batch.replace(" ", "\n"))
        os.utime(file, (1_700_000_000 + batch_no,) * 2)
    return str(input_dir)


def delete_last_commit(state_dir):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = state_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_job_factory(spark, data_dir, state_dir, statement):
    _, job_cls, job_args, _ = RESUMABLE_JOBS[statement]

    def create_job():
        job = job_cls(spark, str(state_dir), *job_args)
        if job_cls is RunningTriangleEstimate:
            job.start_from(load_table(spark, data_dir, "graph_edges"))
        return job

    return create_job


@pytest.mark.parametrize("statement", RESUMABLE_JOBS)
def test_batch_replay_after_restart_is_idempotent(spark, odd_dir, tmp_path, statement):
    table_name, *_, get_result = RESUMABLE_JOBS[statement]
    create_job = make_job_factory(spark, odd_dir, tmp_path, statement)
    feeder = StreamFileFeeder(spark, odd_dir, table_name, tmp_path / "inbox")
    create_job().run(feeder.deliver(2))
    delete_last_commit(tmp_path)
    create_job().run(feeder.deliver())
    expected = run_sql(odd_dir, getattr(streams_sql, statement))
    assert_same_table(get_result(create_job()).toArrow(), expected)


@pytest.mark.parametrize(
    "statement, commits_before_crash",
    [
        ("STREAM_FREQUENCIES_WITHOUT_REDELIVERIES", 1),
        ("STREAM_HOURLY_SECOND_MOMENT", 3),
        ("STREAM_FREQUENCY_REPORT", 1),
        ("STREAM_PROGRESS_AFTER_RESTART", 4),
        ("STREAM_PROGRESS_AFTER_RESTART", 5),
        ("STREAM_TRIANGLE_COUNT", 3),
        ("STREAM_TRIANGLE_ESTIMATE", 3),
    ],
)
def test_recovers_from_crash_between_table_commits(
    spark, odd_dir, tmp_path, monkeypatch, statement, commits_before_crash
):
    table_name, *_, get_result = RESUMABLE_JOBS[statement]
    create_job = make_job_factory(spark, odd_dir, tmp_path, statement)
    stream_df = StreamFileFeeder(
        spark, odd_dir, table_name, tmp_path / "inbox"
    ).deliver()
    original_commit = VersionedTable.commit
    remaining_commits = iter(range(commits_before_crash))

    def commit_or_crash(*args, **kwargs):
        if next(remaining_commits, None) is None:
            raise OSError("simulated crash")
        return original_commit(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(VersionedTable, "commit", commit_or_crash)
        create_job().run(stream_df)
    create_job().run(stream_df)
    expected = run_sql(odd_dir, getattr(streams_sql, statement))
    assert_same_table(get_result(create_job()).toArrow(), expected)


@pytest.mark.parametrize(
    "kind, extra",
    [(RunningSketch, ()), (StreamProgress, ()), (StreamFrequencyReport, (10,))],
)
def test_restart_rejects_mismatched_hashes_or_interval(spark, tmp_path, kind, extra):
    kind(spark, str(tmp_path), SKETCH, INTERVAL, *extra)
    with pytest.raises(SettingsMismatch, match="for: sketch"):
        kind(
            spark,
            str(tmp_path),
            replace(SKETCH, sign_hashes=COLORINGS),
            INTERVAL,
            *extra,
        )
    with pytest.raises(SettingsMismatch, match="for: interval"):
        kind(spark, str(tmp_path), SKETCH, Interval(1, 5), *extra)


@pytest.mark.parametrize("threshold, admitted", [(12, 3), (10, 2), (1000, 4)])
def test_stream_stops_after_batch_that_reaches_threshold(
    spark, tmp_path, threshold, admitted
):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    for start, batches in ((0, BATCHES[:1]), (1, BATCHES[1:])):
        job = StreamPrefix(spark, state_dir, threshold)
        job.run(
            read_file_stream(
                spark, write_text_batches(input_dir, batches, start), files_per_batch=1
            )
        )
    lines = [
        (batch_no, line)
        for batch_no, batch in enumerate(BATCHES[:admitted])
        for line in batch.split()
    ]
    counts = Counter(
        (batch_no, int(line)) for batch_no, line in lines if line.isdigit()
    )
    assert rows(job.counts()) == sorted((*key, freq) for key, freq in counts.items())
    assert rows(job.unreadable()) == [
        (batch_no, line) for batch_no, line in lines if not line.isdigit()
    ]
    assert StreamPrefix(spark, state_dir, threshold).finished.is_set() == (admitted < 4)
    assert not spark.streams.active


def test_unbounded_source_stops_at_threshold_after_reconnect(spark, tmp_path):
    def connect(name, batches):
        return read_file_stream(
            spark, write_text_batches(tmp_path / name, batches), files_per_batch=1
        )

    StreamPrefix(spark, str(tmp_path / "state"), 12).run_unreplayable(
        connect("a", BATCHES[:1])
    )
    job = StreamPrefix(spark, str(tmp_path / "state"), 12)
    job.run_unreplayable(connect("b", BATCHES[1:]), every="1 second")
    assert rows(job.counts().groupBy("batch_no").sum("freq")) == [
        (0, 5),
        (1, 5),
        (2, 5),
    ]
    assert not spark.streams.active


def test_socket_source_schema_matches_file_source(spark):
    lines_df = read_socket_stream(spark, "feed.invalid", 9999)
    assert lines_df.isStreaming and lines_df.dtypes == [("line", "string")]
    with pytest.raises(ValueError):
        read_socket_stream(spark, "feed.invalid", 0)


@pytest.mark.parametrize(
    "kind, extra", [(StreamProgress, ()), (StreamFrequencyReport, (10,))]
)
def test_rejects_out_of_order_batches(spark, tmp_path, kind, extra):
    job = kind(spark, str(tmp_path), SKETCH, INTERVAL, *extra)
    job.apply(
        create_summary_table(spark, [(5, "1")], "batch_no bigint, line string"), 0
    )
    with pytest.raises(BatchOutOfOrder):
        job.apply(
            create_summary_table(spark, [(4, "1")], "batch_no bigint, line string"), 1
        )


def assert_heavy_hitters(estimates, items, one_in, capacity):
    exact_counts, n = Counter(items), len(items)
    assert {
        item for item, freq in exact_counts.items() if freq * one_in >= n
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert exact_counts[item] >= n / (2 * one_in)
        assert 0 <= estimate - exact_counts[item] <= n / (capacity + 1)


def test_heavy_hitters_on_item_feed_meet_error_bounds(spark, medium_dir):
    items = [
        item
        for (item,) in read_table_rows(medium_dir, "item_feed", "item")
        if item is not None
    ]
    estimates = dict(rows(streams.stream_heavy_hitters(spark, medium_dir)))
    assert_heavy_hitters(estimates, items, one_in=200, capacity=2000)


def test_heavy_hitters_with_low_capacity_late_burst_and_replays(spark, tmp_path):
    rng = random.Random(2)
    batches = [[rng.randrange(60) for _ in range(500)] + [-1] * 70 for _ in range(4)]
    batches[0] += [-2] * 3
    batches[3] += [-2] * 270
    for batch_id, batch in enumerate(batches):
        for _ in range(2):
            job = HeavyHitters(spark, str(tmp_path), capacity=20)
            job.apply(create_items_df(spark, [*batch, None]), batch_id)
        assert job.counters.read().count() <= 20
    assert_heavy_hitters(
        dict(rows(job.frequent(10))), sum(batches, []), one_in=10, capacity=20
    )


def test_triangle_estimate_stores_only_sampled_edges(spark, sample_dir, tmp_path):
    job = RunningTriangleEstimate(spark, str(tmp_path), 8, COLORINGS[:2])
    job.start_from(load_table(spark, sample_dir, "graph_edges"))
    job.apply(load_table(spark, sample_dir, "edge_changes"), 0)
    for edge in rows(job.states.read().select("u", "v")):
        assert any(
            len({(h.a * x + h.b) % 8191 % 8 for x in edge}) == 1 for h in COLORINGS[:2]
        )
    assert rows(job.history.read().select("version", "run")) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_candidate_filter_prunes_unrelated_hub_edges_for_small_batch(spark):
    existing_df = simple_edges(
        create_edges_df(spark, [(0, leaf) for leaf in range(1, 500)] + [(7, 900)])
    )
    new_edges = materialize(simple_edges(create_edges_df(spark, [(0, 900)])))
    assert rows(filter_candidate_edges(existing_df, 500, new_edges)) == [
        (0, 7),
        (7, 900),
    ]


def test_triangle_count_stays_exact_across_small_change_batches(
    spark, sample_dir, tmp_path
):
    job = RunningTriangleEstimate(spark, str(tmp_path), 1, COLORINGS[:1])
    job.start_from(load_table(spark, sample_dir, "graph_edges"))
    graph = brute_force.normalize_edges(
        read_table_rows(sample_dir, "graph_edges", "src", "dst")
    )
    adjacency = brute_force.build_adjacency(graph)
    rng = random.Random(4)
    hub, center = sorted(adjacency, key=lambda vertex: -len(adjacency[vertex]))[:2]
    candidates = clique(sorted({hub, center, -1, *sorted(adjacency[center])[:8]}))
    event_time = datetime(2024, 1, 1, tzinfo=timezone.utc)
    for batch_id in range(2):
        toggled_edges = rng.sample(candidates, 25)
        changes = [
            (100 * batch_id + i, event_time, *edge, edge in graph)
            for i, edge in enumerate(toggled_edges)
        ]
        job.apply(
            create_summary_table(spark, changes, SCHEMAS["edge_changes"]), batch_id
        )
        graph ^= set(toggled_edges)
        exact_count = len(brute_force.triangles(graph))
        assert rows(job.estimates()) == [(0, len(graph), exact_count, exact_count)]


def test_ingest_quarantines_malformed_lines(spark, tmp_path):
    job = ItemIngest(spark, str(tmp_path / "state"))
    job.run(read_file_stream(spark, write_text_batches(tmp_path / "inbox", BATCHES)))
    assert job.items().count() == 20
    assert rows(job.unreadable()) == [("never",), ("oops",), ("oops",)]


def test_multi_file_table_is_streamed_in_place(spark, odd_dir, tmp_path):
    feed_df = load_table(spark, odd_dir, "item_feed")
    feed_df.repartition(6).write.parquet(table_path(str(tmp_path), "item_feed"))
    os.utime(next((tmp_path / "item_feed.parquet").glob("part-*")), (10**9, 10**9))
    original_conf = spark.conf.getAll
    job = RunningFrequencies(spark, str(tmp_path / "state"), INTERVAL)
    total_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("item_feed.parquet/part-*")
    )
    with configured(spark, {BATCH_BYTES: str(total_bytes * 5 // 12)}):
        job.run(stream_table(spark, str(tmp_path), "item_feed"))
    assert job.table.version == 2
    assert_same_table(
        job.frequencies().toArrow(), run_sql(odd_dir, streams_sql.STREAM_FREQUENCIES)
    )
    assert spark.conf.getAll == original_conf


def test_builtin_job_processes_only_new_files_on_resume(spark, odd_dir, tmp_path):
    feeder = StreamFileFeeder(
        spark, odd_dir, "item_feed", tmp_path / "item_feed.parquet"
    )
    for n_files in (2, 1, 0):
        feeder.deliver(n_files)
        result_df = streams.stream_frequencies(
            spark, str(tmp_path), str(tmp_path / "state")
        )
    assert_same_table(
        result_df.toArrow(), run_sql(odd_dir, streams_sql.STREAM_FREQUENCIES)
    )


def test_batch_staging_stops_at_threshold(spark, odd_dir, tmp_path):
    expected = run_sql(odd_dir, streams_sql.STREAM_PREFIX)
    last_batch_no = max(expected["batch_no"].to_pylist())
    assert last_batch_no < max(read_table_rows(odd_dir, "item_lines", "batch_no"))[0]
    with configured(spark, {BATCH_BYTES: "1"}):
        for _ in range(2):
            counts_df = streams.stream_prefix(spark, odd_dir, str(tmp_path))
            assert_same_table(counts_df.toArrow(), expected)
            (staged_path,) = (tmp_path / "inbox").iterdir()
            assert staged_path.name.startswith(
                f"range_{last_batch_no}_{last_batch_no}_"
            )


def test_late_duplicate_reads_only_one_extra_bucket(spark, tmp_path, monkeypatch):
    job = DeduplicatedFrequencies(spark, str(tmp_path), bucket_width=10)
    job.apply(spark.range(95).selectExpr("id AS seq_no", "7L AS item"), 0)
    seen_in, state_dfs = job.seen_in, []
    monkeypatch.setattr(
        job,
        "seen_in",
        lambda buckets: state_dfs.append(seen_in(buckets)) or state_dfs[-1],
    )
    job.apply(
        create_summary_table(spark, [(13, 7), (95, 7)], "seq_no bigint, item bigint"), 1
    )
    assert {file.split("/")[-2] for file in state_dfs[0].inputFiles()} == {
        "bucket=1",
        "bucket=9",
    }
    assert rows(job.frequencies()) == [(7, 96)]


def test_changed_triangles_excludes_unchanged_triangles(spark, tight_limits):
    rng = random.Random(6)
    edge_states = {
        edge: rng.choice([1, 2, 3, 3, 3, 3])
        for edge in rng.sample(clique(range(-8, 8)), 90)
    }
    edges_df = create_summary_table(
        spark, [(*e, s) for e, s in edge_states.items()], "u long, v long, seen int"
    )
    actual = sorted(
        (*sorted(vertices), state)
        for *vertices, state in changed_triangles(edges_df).collect()
    )
    assert actual == [
        (a, b, c, state)
        for a, b, c in sorted(brute_force.triangles(edge_states))
        if (state := edge_states[a, b] & edge_states[a, c] & edge_states[b, c]) != 3
    ]


def test_running_triangle_count_matches_brute_force_after_each_batch(spark, tmp_path):
    job = RunningTriangleCount(spark, str(tmp_path))
    rng = random.Random(8)
    graph = []
    for batch_id, batch_size in enumerate([400, 30, 3, 3, 3, 3]):
        batch = [(rng.randrange(25), rng.randrange(25)) for _ in range(batch_size)]
        job.apply(create_edges_df(spark, batch), batch_id)
        graph += batch
        expected_counts = len(brute_force.normalize_edges(graph)), len(
            brute_force.triangles(graph)
        )
        assert rows(job.count()) == [expected_counts]


def test_late_data_creates_updates_and_retracts_alerts(spark, tmp_path):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    steps = [
        ({(30, 1): 10, (30, 2): 9}, []),
        ({(5, 3): 1}, [(1, 10, 0)]),
        ({(6, 1): 48, (5, 1): 7, (30, 2): 1}, [(1, 10, 48), (2, 10, 0)]),
        ({(29, 1): 1}, [(2, 10, 0)]),
    ]
    for batch_id, (counts, expected_alerts) in enumerate(steps):
        events = [
            (start + timedelta(hours=hour), item)
            for hour, item in Counter(counts).elements()
        ]
        for _ in range(2):
            job = BurstAlerts(spark, str(tmp_path))
            job.apply(
                create_summary_table(spark, events, "sent_at timestamp, item bigint"),
                batch_id,
            )
        assert rows(job.alerts().drop("hour_start")) == expected_alerts
