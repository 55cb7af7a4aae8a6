"""Tests that run streaming jobs batch by batch, with a restart after each batch and a simulated crash in the last.

The crash leaves the batch's output written but the batch uncommitted in the checkpoint, so Spark replays it. Each
batch's files are dated one month earlier than the previous batch's to simulate a backfill.
"""

import os
import random
import time
from datetime import date, timedelta
from math import nan

import pytest

from gaintree import Tree
from gaintree.operators import joins
from gaintree.plans import streams
from gaintree.sources import text_files
from gaintree.sources.tables import stream_table
from gaintree.streaming import serving, statistics
from gaintree.streaming.ingest import LabelUpsert, TextIngest
from gaintree.streaming.online import OnlineTreeConfig, OnlineTree
from gaintree.streaming.serving import StreamingClassifier, LeafTraffic, QualityMonitor
from gaintree.streaming.statistics import BestThresholds, DailyEntropy
from tests import brute_force
from tests.helpers import assert_rows, make_table_df, utc

STUMP = Tree.split(0, 0, 0, 1)
NOON = utc(2025, 7, 10, 12)
LONG_AGO = utc(2020, 1, 1, 23, 59)

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def uncommit_last_batch(output_dir):
    """Delete the last batch's commit file from the checkpoint so that Spark replays the batch."""
    last_commit = max(
        output_dir.glob("checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)


def backdate(paths, months):
    timestamp = time.time() - timedelta(days=30 * months).total_seconds()
    for path in paths:
        os.utime(path, (timestamp, timestamp))


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job over input batches, each a dict of table name to rows, and return its result after each batch."""

    def run(make_job, *batches, folder=tmp_path):
        def catch_up():
            input_streams = (
                stream_table(spark, str(folder), name) for name in batches[0]
            )
            return make_job(spark, f"{folder}/out").catch_up(*input_streams)

        results = []
        for months, batch in enumerate(batches):
            existing_files = set(folder.glob("*.parquet/*"))
            for name, rows in batch.items():
                make_table_df(spark, name, rows).coalesce(1).write.mode(
                    "append"
                ).parquet(f"{folder}/{name}.parquet")
            backdate(set(folder.glob("*.parquet/*")) - existing_files, months)
            results.append(catch_up())
        uncommit_last_batch(folder / "out")
        return [*results[:-1], catch_up()]

    return run


def test_text_files_are_ingested_exactly_once(spark, tmp_path):
    def catch_up():
        return TextIngest(spark, f"{tmp_path}/out").catch_up(
            text_files.stream_lines(spark, f"{tmp_path}/in")
        )

    (tmp_path / "in").mkdir()
    assert catch_up().isEmpty()
    (tmp_path / "in" / "a.tsv").write_text("label\tx\n1\t2\n1\t2\n\n")
    assert_rows(catch_up(), [("a.tsv", 4, 2, 2, 2)])
    (tmp_path / "in" / "b c+.tsv").write_text("2\tnan\n")
    backdate([tmp_path / "in" / "b c+.tsv"], months=1)
    catch_up()
    uncommit_last_batch(tmp_path / "out")
    assert_rows(catch_up(), [("a.tsv", 4, 2, 2, 2), ("b c+.tsv", 1, 1, 0, 0)])

    loaded = TextIngest(spark, f"{tmp_path}/out").loaded()
    assert_rows(loaded.points, [(1, [2.0], 1.0), (1, [2.0], 1.0), (2, [nan], 1.0)])
    assert_rows(
        loaded.quarantine, [("a.tsv", "label\tx", "bad_target"), ("a.tsv", "", "blank")]
    )


def test_special_file_names_round_trip_through_partitioned_directory(spark, tmp_path):
    names = [
        "a b.tsv",
        "A B.tsv",
        "_hidden",
        ".dot",
        "x/y=z%20+",
        "007",
        "1.0",
        "",
        "é.tsv",
        "a*[1]{2}?",
        "null",
    ]
    text_files.write_named_files(
        make_table_df(spark, "tsv_lines", [(name, 1, "") for name in names]),
        f"{tmp_path}/in",
    )
    lines_df = text_files.stream_lines(spark, f"{tmp_path}/in", partitioned=True)
    assert_rows(
        TextIngest(spark, f"{tmp_path}/out").catch_up(lines_df),
        [(name, 1, 0, 1, 0) for name in names],
    )


def test_ingestion_resumes_after_interrupted_export(spark, tmp_path, monkeypatch):
    def fail_after_partial_write(lines_df, output_dir):
        text_files.write_named_files(lines_df.limit(1), output_dir)
        os.remove(f"{output_dir}/_SUCCESS")
        raise InterruptedError

    make_table_df(spark, "tsv_lines", [("a", 1, "1\t2"), ("b", 1, "0")]).write.parquet(
        f"{tmp_path}/tsv_lines.parquet"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(streams, "write_named_files", fail_after_partial_write)
        streams.stream_tsv_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    for _ in ("resumed", "finished already"):
        counts_df = streams.stream_tsv_ingest(spark, str(tmp_path), f"{tmp_path}/out")
        assert_rows(counts_df, [("a", 1, 1, 0, 1), ("b", 1, 1, 0, 0)])


def test_late_outcome_does_not_overwrite_newer_label_or_tombstone(feed):
    first_batch = [(1, NOON, 1), (2, NOON, None), (3, NOON, 0), (4, LONG_AGO, 1)]
    second_batch = [
        (1, LONG_AGO, 0),
        (2, LONG_AGO, 1),
        (3, NOON, 2),
        (3, NOON, None),
        (4, NOON, None),
    ]
    before_df, after_df = feed(
        LabelUpsert, {"outcomes": first_batch}, {"outcomes": second_batch}
    )
    assert_rows(before_df, [(1, 1, NOON), (3, 0, NOON), (4, 1, LONG_AGO)])
    assert_rows(after_df, [(1, 1, NOON), (3, 2, NOON)])


REQUEST_BATCHES = (
    {
        "score_requests": [(1, 1, NOON, [1.0])] * 3
        + [(2, None, NOON + timedelta(hours=6), [1.0])]
    },
    {"score_requests": [(1, 1, NOON, [1.0]), (3, 1, LONG_AGO, None)]},
)


def test_duplicate_and_late_requests_are_classified_exactly_once(feed):
    *_, result_df = feed(
        lambda spark, output_dir: StreamingClassifier(spark, output_dir, STUMP),
        *REQUEST_BATCHES,
    )
    assert_rows(
        result_df,
        [(1, NOON, 3, 1), (2, NOON + timedelta(hours=6), 3, 1), (3, LONG_AGO, 2, 0)],
    )


def test_running_job_picks_up_new_files(spark, tmp_path):
    (tmp_path / "score_requests.parquet").mkdir()
    job = StreamingClassifier(spark, f"{tmp_path}/out", STUMP)
    query = job.start(
        stream_table(spark, str(tmp_path), "score_requests"), interval="0 seconds"
    )
    try:
        for batch, n_classified in zip(REQUEST_BATCHES, (2, 3)):
            requests_df = make_table_df(
                spark, "score_requests", batch["score_requests"]
            )
            requests_df.coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/score_requests.parquet"
            )
            # Wait twice: the first call may return after a directory listing that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.result().count() == n_classified
    finally:
        query.stop()


def test_request_is_counted_once_in_each_of_four_sliding_windows(feed):
    *_, result_df = feed(
        lambda spark, output_dir: LeafTraffic(spark, output_dir, STUMP),
        *REQUEST_BATCHES,
    )
    recent_windows = [
        (NOON + timedelta(hours=h), 3, 1, n)
        for h, n in [(-18, 1), (-12, 2), (-6, 2), (0, 2), (6, 1)]
    ]
    assert_rows(
        result_df,
        recent_windows + [(utc(2020, 1, 1, hour), 2, 0, 1) for hour in (0, 6, 12, 18)],
    )


def test_labels_join_requests_within_one_week_regardless_of_arrival_order(feed):
    week = timedelta(hours=168)
    epsilon = timedelta(microseconds=1)
    first_batch = {
        "score_requests": [(request_id, 1, NOON, [1.0]) for request_id in (1, 2, 3, 4)],
        "outcomes": [(1, NOON, 0), (4, NOON, 1), (5, LONG_AGO, 1)],
    }
    second_batch = {
        "score_requests": [(1, 1, NOON, [1.0]), (5, 1, LONG_AGO, [0.0])],
        "outcomes": [
            (1, NOON + week, 1),
            (1, NOON + week + epsilon, 0),
            (2, NOON - epsilon, 1),
            (4, NOON + epsilon, None),
        ],
    }
    before_df, after_df = feed(
        lambda spark, output_dir: QualityMonitor(spark, output_dir, STUMP),
        first_batch,
        second_batch,
    )
    assert_rows(before_df, [(NOON.date(), 1, 1, 0, 0, 0.5, 1)])
    assert_rows(
        after_df,
        [(NOON.date(), 1, 0, 0, 0, 1, 1), (LONG_AGO.date(), 0, 0, 0, 1, None, 0)],
    )


def test_hot_key_outcomes_are_spread_across_partitions_and_not_kept_in_state(
    spark, tmp_path, feed, monkeypatch
):
    max_partition_sizes = []

    def spy_lookup_join(df, *args):
        joined_df = joins.lookup_join(df, *args)
        max_partition_sizes.append(
            max(map(len, joined_df.rdd.glom().collect()), default=0)
        )
        return joined_df

    monkeypatch.setattr(serving, "lookup_join", spy_lookup_join)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    monkeypatch.setattr(QualityMonitor, "settings", SHUFFLE_JOIN_CONF)
    outcomes = [
        (1, NOON + timedelta(seconds=second), second % 2) for second in range(1000)
    ] + [(2, NOON, 1)]
    batch = {"score_requests": [(1, 1, NOON, [1.0])], "outcomes": outcomes}
    [report_df] = feed(
        lambda session, output_dir: QualityMonitor(session, output_dir, STUMP), batch
    )
    assert_rows(report_df, [(NOON.date(), 1, 0, 0, 0, 1, 1)])
    assert 0 < max(max_partition_sizes) < 500
    assert_rows(
        QualityMonitor(spark, f"{tmp_path}/out", STUMP).waiting.read(), outcomes[-1:]
    )


def test_late_points_are_aggregated_by_event_date(feed):
    first_batch = [
        (1, 1, LONG_AGO, None, 1, 1.0),
        (2, 1, NOON, [], 0, 0.0),
        (3, 1, None, [], 1, 1.0),
    ]
    second_batch = [
        first_batch[0],
        (4, 1, LONG_AGO, [], 7, 2.0),
        (5, 1, NOON, [], None, 1.0),
        (6, 1, NOON, [], 1, nan),
    ]
    *_, result_df = feed(
        DailyEntropy, {"labeled_points": first_batch}, {"labeled_points": second_batch}
    )
    assert_rows(result_df, [(date(2020, 1, 1), 3, 2, 4, 1), (NOON.date(), 1, 0, 0, 0)])


def test_best_thresholds_are_exact_after_every_batch(feed, either_path):
    zero_weight = brute_force.random_points(5, seed=18, weights=[0.0])
    rest = brute_force.random_points(120, seed=19)
    batches = (
        {"wide_points": [(0, *point) for point in points]}
        for points in (zero_weight, rest[:50], rest[50:])
    )
    initial_df, *results = feed(BestThresholds, *batches)
    assert initial_df.isEmpty()
    for result_df, points in zip(
        results, (zero_weight + rest[:50], zero_weight + rest), strict=True
    ):
        assert_rows(
            result_df,
            [
                brute_force.best_split(points, [index]) or (index, 7, 0)
                for index in range(6)
            ],
        )


def test_small_late_batch_rescores_few_values(feed, monkeypatch):
    rescored_counts = []
    original_settle = statistics.settle

    def spy_settle(screened, values_df, *args):
        rescored_counts.append(values_df.count())
        return original_settle(screened, values_df, *args)

    monkeypatch.setattr(statistics, "settle", spy_settle)
    rows = [(0, [float(x)], int(x > 5003), 1.0) for x in range(10_000)]
    *_, result_df = feed(
        BestThresholds, {"wide_points": rows}, {"wide_points": [(0, [5003.5], 0, 1.0)]}
    )
    assert result_df.first().threshold == 5003.5
    assert 0 < max(rescored_counts) < 100


@pytest.mark.parametrize("offset", [0, 1e9])
def test_online_tree_is_independent_of_first_batch(spark, tmp_path, offset):
    rng = random.Random(23)
    values = [*range(0, 200, 20), *(rng.uniform(0, 10_000) for _ in range(3000))]
    rows = [
        (n, 1, NOON + timedelta(seconds=n), [offset + x], int(x > 5000), 1.0)
        for n, x in enumerate(values)
    ]
    reports = []
    for first_batch_size in (10,) if offset else (1, 10, len(rows)):
        run_dir = f"{tmp_path}/{first_batch_size}"
        job = OnlineTree(
            spark,
            f"{run_dir}/out",
            OnlineTreeConfig(first_step_rows=500, step_growth=8),
        )
        for batch in filter(None, (rows[:first_batch_size], rows[first_batch_size:])):
            make_table_df(spark, "labeled_points", batch).write.mode("append").parquet(
                f"{run_dir}/labeled_points.parquet"
            )
            job.catch_up(stream_table(spark, run_dir, "labeled_points"))
        reports.append(job.result().orderBy("n_learned").collect())
    assert all(report == reports[0] for report in reports)
    assert reports[0][-1].accuracy > 0.95


def test_online_tree_learns_noiseless_rule_and_counts_each_point_once(
    spark, tmp_path, feed
):
    rng = random.Random(20)

    def make_batch(n_rows):
        vectors = [
            [rng.random(), float(rng.randrange(4)), float(rng.random() < 0.7)]
            for _ in range(n_rows)
        ]
        timestamps = [None, *(NOON + timedelta(seconds=i) for i in range(1, n_rows))]
        return {
            "labeled_points": [
                (0, 1, t, f, int(f[1] > 1 and f[2] > 0), 1.0)
                for t, f in zip(timestamps, vectors)
            ]
        }

    *_, result_df = feed(
        OnlineTree, make_batch(0), make_batch(4), make_batch(800), make_batch(300)
    )
    steps = result_df.orderBy("n_learned").collect()
    assert [(step.n_learned, step.n_leaves) for step in steps] == [
        (0, 1),
        (200, 2),
        (400, 3),
        (800, 3),
    ]
    assert [step.n_learned + step.n_scored for step in steps] == [
        step.n_learned for step in steps[1:]
    ] + [1104]
    assert steps[-1].accuracy == 1

    tree = OnlineTree(spark, f"{tmp_path}/out").tree()
    assert tree.to_dict() == Tree.split(1, 1, 0, Tree.split(2, 0, 0, 1)).to_dict()
    assert tree.nodes[1].n_rows == 1104
