"""Jobs over the socket stream: ingestion, monitoring and online training.

The stream is ingested with Structured Streaming
(:mod:`lodestone.streaming.sink`) into a points table and a quarantine, each
received identity ``(conn_id, seq)`` once; monitoring views and online
training read those tables.  A micro-batch of online training is one whole
UTC second of ``received_at`` per dataset, applied in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.text import is_blank
from lodestone.operators import online
from lodestone.operators.assign import assign, model_bytes, with_model
from lodestone.operators.matching import center_error
from lodestone.plans.online import DECAYS, ordered_steps
from lodestone.session import work_dir
from lodestone.sources.centers import load_seeds, load_truth
from lodestone.sources.tables import read_table
from lodestone.streaming.sink import run_stream_ingest


def ingest(spark: SparkSession, base: str, out: str | None = None):
    """Run the stream ingestion to the end of the landed input."""
    return run_stream_ingest(spark, base, out or work_dir(spark, "stream_ingest"))


def stream_point_sink(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Valid stream points, each received identity once, appended by a
    checkpointed streaming query (bad lines go to the quarantine).  Called
    again with the same lasting ``folder``, it goes on where it stopped."""
    pts, _ = ingest(spark, base, folder)
    return pts


def stream_parse_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Bad stream lines per connection and reason."""
    _, bad = ingest(spark, base)
    return bad.groupBy("conn_id", "reason").agg(
        F.max("dataset_id").alias("dataset_id"), F.count(F.lit(1)).alias("bad_lines"))


def stream_second_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid stream points and connections per dataset and second received."""
    pts, _ = ingest(spark, base)
    return pts.groupBy("dataset_id", F.date_trunc("second", "received_at").alias("second")).agg(
        F.count(F.lit(1)).alias("points"), F.countDistinct("conn_id").alias("connections"))


def _lag_s():
    return (F.unix_micros("written_at") - F.unix_micros("received_at")) / F.lit(1e6)


def stream_minute_health(spark: SparkSession, base: str) -> DataFrame:
    """Lines, bad lines and storage lag per dataset and minute received."""
    pts, bad = ingest(spark, base)
    cols = ["dataset_id", "received_at", "written_at"]
    rows = pts.select(*cols, F.lit(0).alias("bad")).unionByName(
        bad.select(*cols, F.lit(1).alias("bad")))
    return rows.groupBy("dataset_id", F.date_trunc("minute", "received_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("bad").cast("bigint").alias("bad_lines"),
        F.avg(_lag_s()).alias("mean_lag_s"), F.max(_lag_s()).alias("max_lag_s"))


def stream_nearest_seed_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stream points per dataset, minute received and nearest seed."""
    pts, _ = ingest(spark, base)
    seeds = load_seeds(spark, base)
    a = assign(with_model(pts, seeds, "dataset_id", model_bytes(seeds)))
    return a.groupBy("dataset_id", F.date_trunc("minute", "received_at").alias("minute"),
                     "cluster_id").agg(F.count(F.lit(1)).alias("points"))


def _identities(spark, base) -> DataFrame:
    sl = read_table(spark, base, "stream_lines")
    return sl.groupBy("conn_id", "seq").agg(
        F.max("dataset_id").alias("dataset_id"), F.max("line").alias("line"),
        F.min("received_at").alias("received_at"), F.min("written_at").alias("written_at"))


def stream_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stream rows stored more than a minute after they were received."""
    ident = _identities(spark, base)
    return ident.withColumn("lag_s", _lag_s()).where(F.col("lag_s") > 60).select(
        "dataset_id", "conn_id", "seq", "received_at", "written_at", "lag_s")


def stream_replay_detection(spark: SparkSession, base: str) -> DataFrame:
    """Connections that replayed an earlier connection's stream from its start.

    Connections with the same dataset and the same non-blank first line form
    a group; the replayed connection is the group's earliest (ties: smallest
    conn_id) when it started strictly earlier.  Repeated lines are counted by
    an equi-join on (replayed connection, seq), linear in the lines.
    """
    ident = _identities(spark, base)
    conns = ident.groupBy("conn_id").agg(
        F.max("dataset_id").alias("dataset_id"), F.min("received_at").alias("start"),
        F.max(F.when(F.col("seq") == 0, F.col("line"))).alias("first_line"))
    conns = conns.where(~is_blank(F.col("first_line")))
    w = Window.partitionBy("dataset_id", "first_line").orderBy("start", "conn_id")
    conns = conns.withColumn("p_conn", F.first("conn_id").over(w)).withColumn(
        "p_start", F.first("start").over(w))
    replays = conns.where(F.col("p_start") < F.col("start")).select(
        "conn_id", "dataset_id", F.col("p_conn").alias("replayed_conn"))
    c_lines = ident.select("conn_id", "seq", "line").join(replays, "conn_id")
    p_lines = ident.select(F.col("conn_id").alias("replayed_conn"), "seq",
                           F.col("line").alias("p_line"))
    same = c_lines.join(p_lines, ["replayed_conn", "seq"]).where(F.col("line") == F.col("p_line"))
    counts = same.groupBy("conn_id").agg(F.count(F.lit(1)).alias("repeated_lines"))
    return replays.join(counts, "conn_id", "left").select(
        "conn_id", "dataset_id", "replayed_conn",
        F.coalesce("repeated_lines", F.lit(0)).cast("bigint").alias("repeated_lines"))


def second_received():
    """The UTC second in which a stream row was received, as a number."""
    return F.unix_seconds(F.date_trunc("second", "received_at"))


def stream_steps(points: DataFrame, with_gaps: bool = False) -> DataFrame:
    """Each dataset's micro-batches, named by ``tag``, in the order of their tags."""
    micro = points.groupBy("dataset_id", "tag").agg(F.count(F.lit(1)).alias("m"))
    return ordered_steps(micro, ["tag"], "tag", with_gaps=with_gaps, gaps_from_one=False)


def stream_fold(spark: SparkSession, base: str, decays, idle: bool, name: str, folder: str | None = None,
                snapshots: bool = False):
    """Online training over stream seconds; returns (seeds, state, snapshots).

    A lasting ``folder`` keeps the ingested points and each dataset's models, so
    a later run goes on from there with all that has arrived since.
    """
    folder = folder or work_dir(spark, name)
    pts, _ = ingest(spark, base, f"{folder}/ingest")
    seeds = load_seeds(spark, base)
    pts = pts.withColumn("tag", second_received())
    state, snaps = online.fold(pts, stream_steps(pts, idle), seeds, list(decays), f"{folder}/fold", snapshots, on="tag")
    return seeds, state, snaps


def _final(state: DataFrame) -> DataFrame:
    return online.final_rows(state).select(
        "dataset_id", "cluster_id", "center", "weight", "rows_seen", "batches")


def online_stream_training(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Online model per dataset trained on the stream, one update per
    micro-batch (UTC second) with decay 1.0, from the seeds; snapshots are
    committed per round, so a run with a lasting ``folder`` resumes."""
    _, state, _ = stream_fold(spark, base, [1.0], False, "online_stream_training", folder, True)
    return _final(state)


def online_stream_idle_decay(spark: SparkSession, base: str) -> DataFrame:
    """As online stream training with decay 0.5, but every second between a
    dataset's first and last point is a micro-batch; empty ones decay."""
    _, state, _ = stream_fold(spark, base, [0.5], True, "online_stream_idle_decay")
    return _final(state)


def online_stream_snapshots(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The committed model after every micro-batch of online stream training."""
    _, _, snaps = stream_fold(spark, base, [1.0], False, "online_stream_snapshots", folder, True)
    return snaps.select("dataset_id", F.timestamp_seconds("tag").alias("second"),
                        "cluster_id", "center", "weight", "rows_seen")


def online_stream_decay_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Online stream training at decays 1.0, 0.8, 0.5 and 0.0, each final
    model scored against the true centers."""
    _, state, _ = stream_fold(spark, base, DECAYS, False, "online_stream_decay_sweep")
    scored = center_error(state, load_truth(spark, base), ["dataset_id", "decay"])
    return scored.join(state.select("dataset_id", "decay", "rows_seen", "batches"),
                       ["dataset_id", "decay"]).select(
        "dataset_id", "decay", F.col("center_error").alias("final_error"), "rows_seen",
        "batches")


def resume_logged_online_runs(spark: SparkSession, base: str,
                              out: str | None = None) -> DataFrame:
    """Continue stopped online runs on the stream that followed them.

    A stopped run is an online run that did not succeed or has no end time.
    It resumes from its last usable committed snapshot (centers, weights -
    1.0 where a weight was not logged - and rows_seen) with its own decay,
    over the valid stream points of its dataset received after that
    snapshot's commit, one micro-batch per UTC second.  The new snapshots,
    numbered on from the snapshot's batch_no, are committed round by round
    and written as a snapshot table.
    """
    from lodestone.sources.snapshots import latest_usable, load_usable_snapshots, runs

    fr = runs(spark, base)
    stopped = fr.where((F.col("strategy") == "online")
                       & ((F.lower(F.trim("status")) != "succeeded") | F.col("ended_at").isNull()))
    snaps = latest_usable(load_usable_snapshots(spark, base)).join(
        stopped.select("run_id"), "run_id")
    snaps = snaps.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    models = snaps.groupBy("run_id").agg(
        F.max("batch_no").alias("from_batch"), F.max("committed_at").alias("since"),
        F.max("rows_seen").alias("rows_seen"),
        F.transform(F.array_sort(F.collect_list(F.struct("cluster_id", "center", "weight"))),
                    lambda e: e["center"]).alias("centers"),
        F.transform(F.array_sort(F.collect_list(F.struct("cluster_id", "center", "weight"))),
                    lambda e: e["weight"]).alias("weights"))
    models = models.join(stopped.select("run_id", "dataset_id", F.coalesce(
        "decay", F.lit(1.0)).alias("decay")), "run_id")
    pts, _ = ingest(spark, base, work_dir(spark, "resume_online_ingest"))
    follow = pts.join(models.select("run_id", "dataset_id", "since"), "dataset_id").where(
        F.col("received_at") > F.col("since"))
    follow = follow.withColumn("tag", F.unix_seconds(F.date_trunc("second", "received_at")))
    # the fold is keyed by model id: here each run is its own model
    keyed = follow.select(F.col("run_id").alias("dataset_id"), "tag", "features")
    micro = keyed.groupBy("dataset_id", "tag").agg(F.count(F.lit(1)).alias("m"))
    steps = ordered_steps(micro, ["tag"], "tag", with_gaps=False)
    init = models.select(F.col("run_id").alias("dataset_id"), "decay", "centers", "weights",
                         F.col("rows_seen").cast("bigint"), F.lit(0).cast("bigint").alias("batches"))
    _, new = online.fold(keyed, steps, init, [], work_dir(spark, "resume_logged_online_runs"), on="tag")
    res = new.join(
        models.select(F.col("run_id").alias("dataset_id"), "from_batch"), "dataset_id")
    res = res.select(F.col("dataset_id").alias("run_id"),
                     (F.col("from_batch") + F.col("step")).cast("int").alias("batch_no"),
                     F.timestamp_seconds("tag").alias("second"), "cluster_id", "center",
                     "weight", "rows_seen")
    out = out or work_dir(spark, "resumed_snapshots")
    res.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stream_online_vs_batch_gap(spark: SparkSession, base: str) -> DataFrame:
    """How far each dataset's online stream model (decay 1.0) ends from the
    k-means fit of its batch files: the matched center distance between the
    two center sets, with the matching and the rows each model used.

    Datasets with usable seeds, valid points and at least one stream
    micro-batch.
    """
    from lodestone.plans.fits import fitted_models

    _, state, _ = stream_fold(spark, base, [1.0], False, "stream_online_vs_batch_gap")
    state = state.where(F.col("batches") > 0)
    _, models = fitted_models(spark, base)
    batch = models.where(F.col("rows") > 0).select(
        "dataset_id", F.col("centers").alias("truth"), F.col("rows").alias("batch_rows"))
    gap = center_error(state.select("dataset_id", "centers"), batch, ["dataset_id"])
    return gap.join(state.select("dataset_id", F.col("rows_seen").alias("stream_rows"),
                                 "batches"), "dataset_id").join(
        batch.select("dataset_id", "batch_rows"), "dataset_id").select(
        "dataset_id", F.col("center_error").alias("gap"), "matching", "stream_rows",
        "batches", "batch_rows")
