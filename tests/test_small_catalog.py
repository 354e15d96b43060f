"""Jobs on a catalog of a few made-up lines, with answers worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lodestone.plans import benchmark, centers, fits, generate, ingest, labels, logs, online, streams

TOP = "landing/tiny/tiny"
AT = [datetime(2024, 1, 1, 0, 0, s) for s in range(10)]
POINTS = {1: ["0,0", "1,0", "10,0", "bad,1"], 2: ["0,1", "11,0", "4,0", "500,0"]}  # by batch
LABELS = {1: ["0", "0", "1", "0"], 2: ["0", "1", "1", "x"]}


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalog"))

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    put("datasets", [(1, "tiny", 2, 2, 2, 2.0, 8, -9.0, 9.0, None, AT[0], None)],
        "dataset_id long, name string, k int, dim int, n_batches int, cluster_std double, n_points long, "
        "center_low double, center_high double, gen_seed long, created_at timestamp, description string")
    file = lambda b: f"{TOP}_features_{b}.csv/part-00000"
    points = [(1, file(b), n + 1, line, AT[b]) for b, lines in POINTS.items() for n, line in enumerate(lines)]
    put("point_lines", points + [(*points[0][:4], AT[9])], "dataset_id long, file_path string, line_no long, line string, landed_at timestamp")
    put("label_lines", [(1, file(b), n + 1, line) for b, lines in LABELS.items() for n, line in enumerate(lines)],
        "dataset_id long, points_file string, line_no long, line string")
    put("center_lines", [(1, f"{TOP}{kind}.csv", n + 1, line, AT[0]) for kind, lines in
                         (("_centers", ["0,0", "10,0"]), ("_initCenters", ["0,0", "8,0"])) for n, line in enumerate(lines)],
        "dataset_id long, file_path string, line_no int, line string, landed_at timestamp")
    # connection 12 replays 11 from its start; 13 begins with another line
    lines = [(11, 0, 0, "1,1"), (11, 1, 1, "2,2"), (11, 2, 2, "3,3"), (12, 0, 5, "1,1"), (12, 1, 6, "2,2"), (12, 2, 7, "9,9"),
             (12, 1, 6, "2,2"), (13, 0, 8, "2,2")]
    put("stream_lines", [(1, conn, seq, AT[s], AT[s], line) for conn, seq, s, line in lines],
        "dataset_id long, conn_id long, seq long, received_at timestamp, written_at timestamp, line string")
    # runs 1 and 2 finished; run 3 stopped after its fourth batch
    put("fit_runs", [(1, 1, " Warm_Start ", None, AT[0], AT[5], "succeeded"), (2, 1, "online", 1.0, AT[4], AT[5], "succeeded"),
                     (3, 1, "online", 1.0, AT[0], None, "failed")],
        "run_id long, dataset_id long, strategy string, decay double, started_at timestamp, ended_at timestamp, status string")
    # run 1 wrote batch 1 twice and never committed batch 2
    models = [(1, 0, [0, 8], 0, AT[1]), (1, 1, [5, 5], 7, AT[2]), (1, 1, [9, 0], 7, AT[3]), (1, 2, [0, 10], 9, None),
              (2, 1, [0, 13], 4, AT[5]), (3, 4, [0, 4], 5, AT[2])]
    put("model_snapshots", [(run, batch, c, [float(x), 0.0], None if run == 3 and c else 1.0, seen, 1, at)
                            for run, batch, xs, seen, at in models for c, x in enumerate(xs)],
        "run_id long, batch_no int, cluster_id int, center array<double>, weight double, rows_seen long, iterations int, "
        "committed_at timestamp")
    return folder


def rows(df, *names):
    return sorted(tuple(r) for r in df.select(*names).collect())


def test_points_far_from_all_centers(spark, catalog):
    far = centers.outlier_points(spark, catalog)  # beyond 4 * 2 * sqrt(2)
    assert rows(far, "line_no", "truth_id", "distance") == [(4, 1, 490.0)]


def test_center_separation(spark, catalog):
    assert rows(centers.center_separation(spark, catalog), "truth_a", "truth_b", "distance", "in_std") == [(0, 1, 10.0, 5.0)]


def test_assignment_to_seeds_breaks_ties_by_id(spark, catalog):
    got = rows(centers.assign_to_seeds(spark, catalog), "file_path", "line_no", "cluster_id", "sq_dist")
    assert [r[1:] for r in got] == [(1, 0, 0.0), (2, 0, 1.0), (3, 1, 4.0), (1, 0, 1.0), (2, 1, 9.0), (3, 0, 16.0), (4, 1, 492.0**2)]
    stats = rows(centers.seed_cluster_stats(spark, catalog), "cluster_id", "n", "mean", "sse")
    assert stats == [(0, 4, [1.25, 0.25], 18.0), (1, 3, [521 / 3, 0.0], 13.0 + 492.0**2)]


def test_labelled_centers_seeds_and_classifier(spark, catalog):
    assert rows(labels.label_mean_centers(spark, catalog), "label", "n", "center") == [
        (0, 3, [1 / 3, 1 / 3]), (1, 3, [25 / 3, 0.0])]
    assert rows(labels.seed_centers_from_labels(spark, catalog), "label", "line_no", "center") == [(0, 1, [0.0, 0.0]), (1, 3, [10.0, 0.0])]
    got = labels.nearest_center_classifier(spark, catalog)  # trained on batch 1; the point 4,0 goes to label 0
    assert rows(got, "train_points", "test_points", F.round("accuracy", 6)) == [(3, 3, 0.666667)]


def test_replayed_connection(spark, catalog):
    got = streams.stream_replay_detection(spark, catalog)
    assert rows(got, "conn_id", "dataset_id", "replayed_conn", "repeated_lines") == [(12, 1, 11, 2)]


def test_profile_centers_and_label_files(spark, catalog):
    profile = ingest.dataset_profile(spark, catalog)
    assert rows(profile, *profile.columns) == [(1, 7, 1, 2, 6, [0.0, 0.0], [500.0, 1.0], True, True)]
    assert rows(centers.ingest_center_files(spark, catalog), "role", "cluster_id", "center") == [
        ("seed", 0, [0.0, 0.0]), ("seed", 1, [8.0, 0.0]), ("truth", 0, [0.0, 0.0]), ("truth", 1, [10.0, 0.0])]
    files = labels.label_file_alignment(spark, catalog)
    assert [r[1:] for r in rows(files, "file_path", "valid_points", "labelled_points", "unlabelled_points",
                                "orphan_labels", "bad_labels")] == [(3, 3, 0, 1, 0), (4, 3, 1, 0, 1)]


def test_snapshot_tables_take_the_last_committed_attempt(spark, catalog):
    clean = rows(logs.clean_snapshots(spark, catalog), "run_id", "batch_no", "cluster_id", "center")
    assert [r for r in clean if r[0] == 1] == [(1, 0, 0, [0.0, 0.0]), (1, 0, 1, [8.0, 0.0]), (1, 1, 0, [9.0, 0.0]), (1, 1, 1, [0.0, 0.0])]
    current = rows(logs.latest_committed_model(spark, catalog), "run_id", "batch_no", "cluster_id", "center")
    assert current == [r for r in clean if r[:2] != (1, 0)]


def test_logged_models_scored_and_ranked(spark, catalog):
    assert rows(logs.center_error_history(spark, catalog), "run_id", "batch_no", "center_error", "matching") == [
        (1, 0, 2.0, [0, 1]), (1, 1, 1.0, [1, 0]), (2, 1, 3.0, [0, 1]), (3, 4, 6.0, [0, 1])]
    assert rows(logs.strategy_error_ranking(spark, catalog), "run_id", "strategy", "center_error", "rank") == [
        (1, "warm_start", 1.0, 1), (2, "online", 3.0, 2)]
    assert rows(logs.error_by_strategy(spark, catalog), "strategy", "decay", "runs", "mean_error", "min_error", "max_error") == [
        ("online", 1.0, 1, 3.0, 3.0, 3.0), ("warm_start", None, 1, 1.0, 1.0, 1.0)]
    report = logs.model_report_job(spark, catalog).where("run_id = 1")
    assert rows(report, "batch_no", "cluster_id", "coord", "value", "center_error") == [
        (1, 0, 0, 9.0, 1.0), (1, 0, 1, 0.0, 1.0), (1, 1, 0, 0.0, 1.0), (1, 1, 1, 0.0, 1.0)]


def test_points_assigned_to_the_newest_finished_run(spark, catalog):
    got = rows(logs.assign_with_latest_model(spark, catalog), "file_path", "line_no", "run_id", "cluster_id", "sq_dist")
    assert [r[1:] for r in got] == [(1, 2, 0, 0.0), (2, 2, 0, 1.0), (3, 2, 1, 9.0), (1, 2, 0, 1.0), (2, 2, 1, 4.0),
                                    (3, 2, 0, 16.0), (4, 2, 1, 487.0**2)]


def test_fitted_clusters_against_labels(spark, catalog):
    # the fit ends with 500,0 alone in cluster 1
    assert rows(fits.cluster_label_confusion(spark, catalog), "cluster_id", "label", "points") == [(0, 0, 3), (0, 1, 3)]
    assert rows(fits.cluster_purity(spark, catalog), "labelled_points", "purity") == [(6, 0.5)]


def test_online_training_on_files(spark, catalog):
    expected = [(0, [1.0, 0.2], 5.0), (1, [132.25, 0.0], 4.0)]
    by_file = online.online_file_stream_training(spark, catalog)
    assert rows(by_file, "cluster_id", "center", "weight") == expected
    assert rows(by_file, "rows_seen", "batches") == [(7, 2), (7, 2)]
    by_batch = online.online_update_per_batch(spark, catalog).where("decay = 1.0")
    assert rows(by_batch.where("batch_no = 2"), "cluster_id", "center", "weight") == expected
    assert rows(by_batch.where("batch_no = 0"), "cluster_id", "center", "weight") == [(0, [0.0, 0.0], 1.0), (1, [8.0, 0.0], 1.0)]


def test_stream_counts_and_online_training(spark, catalog):
    assert rows(streams.stream_nearest_seed_counts(spark, catalog), "cluster_id", "points") == [(0, 6), (1, 1)]
    idle = streams.online_stream_idle_decay(spark, catalog)  # nine seconds, two of them without points
    assert rows(idle.groupBy("batches", "rows_seen").agg(F.sum("weight")), "batches", "rows_seen", "sum(weight)") == [(9, 7, 1.90625)]
    sweep = streams.online_stream_decay_sweep(spark, catalog)
    assert rows(sweep, "decay", "rows_seen", "batches") == [(a, 7, 7) for a in (0.0, 0.5, 0.8, 1.0)]


def test_stopped_run_goes_on_from_its_last_snapshot(spark, catalog):
    got = rows(streams.resume_logged_online_runs(spark, catalog), "run_id", "batch_no", "cluster_id", "center", "weight", "rows_seen")
    # 1,1 and both 2,2 go to the center that starts at 0,0; 9,9 goes to 4,0
    assert [(r[1], r[5]) for r in got[::2]] == [(5, 6), (6, 7), (7, 8), (8, 9)]
    assert got[0][3:5] == ([0.5, 0.5], 2.0) and got[1][3:5] == ([4.0, 0.0], 1.0)
    assert got[2][3:5] == ([1.0, 1.0], 3.0) and got[3][3:5] == ([4.0, 0.0], 1.0)
    assert got[5][3:5] == ([6.5, 4.5], 2.0) and got[6][3:5] == ([1.25, 1.25], 4.0)


def test_strategies_compared(spark, catalog):
    timing = benchmark.strategy_timing_benchmark(spark, catalog)
    assert rows(timing, "strategy", "size_from", "passes", "rows") == [
        ("cumulative", 1, 5, 27), ("online", 1, 2, 7), ("warm_start", 1, 5, 18), ("weighted_merge", 1, 5, 18)]
    curve = benchmark.strategy_error_curve(spark, catalog).where("batch_no = 1 and (decay is null or decay = 1)")
    assert rows(curve, "strategy", F.round("center_error", 9)) == [
        ("cumulative", 0.5), ("online", 1.333333333), ("warm_start", 0.5), ("weighted_merge", 0.5)]


def test_generated_datasets_compared(spark, catalog):
    points = generate.generate_blob_datasets(spark, catalog)
    assert rows(points, "point_id", "label") == [(i, i % 2) for i in range(8)]
    got = generate.generated_strategy_benchmark(spark, catalog)
    assert rows(got.groupBy("strategy").count(), "strategy", "count") == [
        ("cumulative", 1), ("online", 4), ("warm_start", 1), ("weighted_merge", 1)]
