"""Online k-means with decay, folded over ordered micro-batches.

For a cluster with center c, weight w, decay a and m new points summing to s:

    w' = a*w + m
    c' = (a*w*c + s) / w'    if m > 0, otherwise c

Points are assigned once, to the centers from before the micro-batch.  After
the update, if the least weight is below 1e-8 times the greatest, the
heaviest cluster is split: heaviest x and lightest (lowest id on ties) both
get half their summed weight; with p = 1e-14 * max(|x|, 1) per coordinate
the heaviest moves to x + p and the lightest to x - p.  A micro-batch without
points still decays the weights (and may split).

Micro-batches of one dataset are sequential, but datasets are independent.
Each dataset's micro-batches are cut into parts: consecutive ones that
together hold at most about ``task_values`` numbers form one part, a larger one is
a part of its own.  Job r trains the r-th part of every dataset: a part of
small micro-batches runs in one task, one step after the other, and a large
micro-batch is assigned and summed by all tasks.  A day of small seconds thus
takes a few jobs, not one for each second.

Progress is kept per dataset.  Every part is committed with the micro-batches
that led to its models (a running digest of their tags and sizes).  A later
run over the same folder compares them with the micro-batches it finds and
goes on after the last one that still agrees.  A dataset that got new
micro-batches goes on from its own last one, however far the others are, and
one that got late rows for an old micro-batch goes back to the model before
it.  The result is that of one run over all the data.  Runs never overwrite each other's
files, and readers see committed parts only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lodestone.operators.assign import (PointLayout, assign, cluster_stats, model_bytes,
                                         small_side)
from lodestone.operators.lloyd import sums_without_join
from lodestone.operators.rows import matrix, nested, stats_of
from lodestone.operators.tasks import TASK_VALUES, coordinates, pack, sums_by_center

SPLIT_RATIO = 1e-8
SPLIT_NUDGE = 1e-14

STATE = T.StructType([
    T.StructField("dataset_id", T.LongType()), T.StructField("decay", T.DoubleType()),
    T.StructField("centers", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("rows_seen", T.LongType()), T.StructField("batches", T.LongType())])
STATE_COLS = STATE.fieldNames()
# A model after one micro-batch; ``mark`` stands for all its micro-batches so
# far, ``last`` tells the models that the dataset's next part starts from.
MODEL = T.StructType(STATE.fields + [
    T.StructField("step", T.IntegerType()), T.StructField("tag", T.LongType()),
    T.StructField("mark", T.LongType()), T.StructField("heavy", T.IntegerType()),
    T.StructField("light", T.IntegerType()), T.StructField("last", T.BooleanType())])


def split_rule(c: np.ndarray, w: np.ndarray):
    """Dying-cluster rule; returns (centers, weights, heavy, light)."""
    if len(w) == 0:
        return c, w, None, None
    mx, mn = w.max(), w.min()
    if not mn < SPLIT_RATIO * mx:
        return c, w, None, None
    h, lt = int(np.argmax(w)), int(np.argmin(w))
    x = c[h].copy()
    p = SPLIT_NUDGE * np.maximum(np.abs(x), 1.0)
    half = (w[h] + w[lt]) / 2
    c, w = c.copy(), w.copy()
    c[h], c[lt] = x + p, x - p
    w[h], w[lt] = half, half
    return c, w, h, lt


def online_step(c: np.ndarray, w: np.ndarray, a: float, n: np.ndarray | None = None,
                s: np.ndarray | None = None):
    """One micro-batch: decay, add the points' counts and sums, then split."""
    w1 = a * w + (n if n is not None else 0)
    c1 = c.copy()
    if n is not None:
        for i in np.nonzero(n > 0)[0]:
            c1[i] = (a * w[i] * c[i] + s[i]) / w1[i]
    return split_rule(c1, w1)


def idle_steps(c: np.ndarray, w: np.ndarray, a: float, steps: int):
    """Centers and weights after ``steps`` empty micro-batches.  Weights soon stop
    changing (at 0, or at once without decay), and so do all later steps."""
    for _ in range(steps):
        before = w
        c, w, heavy, _ = online_step(c, w, a)
        if heavy is None and np.array_equal(before, w):
            break
    return c, w


def _trained(model: dict, sums, snapshots: bool) -> list[dict]:
    """Rows of one model after each micro-batch of its part, or after the last only.

    ``sums(step, centers)`` gives the counts and coordinate sums of a
    micro-batch's points by their nearest center.
    """
    c, w, a = matrix(model["centers"]), np.asarray(model["weights"], dtype=float), model["decay"]
    rows, batches, out = model["rows_seen"], model["batches"], []

    def keep(item, tag, heavy, light, last):
        out.append({"dataset_id": model["dataset_id"], "decay": a, "centers": nested(c), "weights": w.tolist(),
                    "rows_seen": rows, "batches": batches, "step": item["step"], "tag": tag,
                    "mark": item["mark"], "heavy": heavy, "light": light, "last": last})

    for i, item in enumerate(model["todo"]):
        if snapshots:
            for tag in range(item["tag"] - item["gap"], item["tag"]):
                c, w, heavy, light = online_step(c, w, a)
                batches += 1
                keep(item, tag, heavy, light, False)
        else:
            c, w = idle_steps(c, w, a, item["gap"])
            batches += item["gap"]
        n, s = sums(item["step"], c)
        c, w, heavy, light = online_step(c, w, a, n, s)
        rows += int(n.sum())
        batches += 1
        last = i + 1 == len(model["todo"])
        if snapshots or last:
            keep(item, item["tag"], heavy, light, last)
    return out


def _train_in_one_task(snapshots: bool):
    """Function of one dataset's points and models that trains a part of small micro-batches."""
    schema = to_arrow_schema(MODEL)

    def run(points: pa.Table, models: pa.Table) -> pa.Table:
        points = points.sort_by("step")
        x, step = coordinates(points["features"]), points["step"].to_numpy()

        def sums(number, centers):
            first, end = np.searchsorted(step, [number, number + 1])
            return sums_by_center(x[:, first:end], centers)

        rows = [row for model in models.to_pylist() for row in _trained(model, sums, snapshots)]
        return pa.Table.from_pylist(rows, schema=schema)
    return run


def _train_from_sums(snapshots: bool):
    """Function of models with the sums of one large micro-batch."""
    schema = to_arrow_schema(MODEL)

    def run(batches):
        for batch in batches:
            rows = []
            for model in batch.to_pylist():
                rows += _trained(model, lambda _, c: stats_of(model["stats"], *c.shape), snapshots)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def initial_state(init: DataFrame, decays: list[float]) -> DataFrame:
    """State at the start: the given centers, weight 1.0 unless given; one
    state per decay, unless ``init`` carries its own ``decay`` column."""
    if "decay" in init.columns:
        st = init
    else:
        st = init.withColumn("decay", F.explode(F.array(*[F.lit(float(a)) for a in decays])))
    if "weights" not in init.columns:
        st = st.withColumn("weights", F.transform("centers", lambda c: F.lit(1.0)))
    for c in ("rows_seen", "batches"):
        if c not in init.columns:
            st = st.withColumn(c, F.lit(0).cast("bigint"))
    return st.select(*[F.col(f.name).cast(f.dataType) for f in STATE.fields])


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed write (checks ``_SUCCESS``)."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _found(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return [str(f.getPath()) for f in fs.globStatus(root.suffix("/" + pattern))]


def _parts(steps: DataFrame, start: DataFrame, done: DataFrame | None, task_values: int) -> DataFrame:
    """The micro-batches of datasets with a model: their ``mark``, and the ``part``
    that trains them, null where the models ``done`` so far include them."""
    by_dataset = Window.partitionBy("dataset_id").orderBy("step")
    sizes = start.groupBy("dataset_id").agg(
        F.max(F.size(F.col("centers")[0])).alias("dim"),
        F.sum(F.size(F.flatten("centers"))).alias("model_values"))
    out = steps.join(sizes, "dataset_id").withColumn(
        "mark", F.bit_xor(F.xxhash64("step", "tag", "m")).over(by_dataset))
    if done is None:
        out = out.withColumn("done", F.lit(0))
    else:
        agree = done.join(out.select("dataset_id", "step", "mark"), ["dataset_id", "step", "mark"])
        out = out.join(agree.groupBy("dataset_id").agg(F.max("step").alias("done")), "dataset_id", "left")
        out = out.withColumn("done", F.coalesce("done", F.lit(0)))
    new = F.col("step") > F.col("done")
    held = F.col("m") * F.col("dim")
    out = out.withColumn("wide", new & (held > task_values))
    before = F.sum(F.when(new, held + F.col("model_values")).otherwise(0)).over(by_dataset.rowsBetween(
        Window.unboundedPreceding, -1))
    out = out.withColumn("slot", F.floor(F.coalesce(before, F.lit(0)) / task_values))
    opens = new & ((F.col("step") == F.col("done") + 1) | F.col("wide") | F.lag("wide").over(by_dataset)
                   | (F.lag("slot").over(by_dataset) != F.col("slot")))
    out = out.withColumn("opens", opens.cast("int"))
    return out.withColumn("part", F.when(new, F.sum("opens").over(by_dataset)).cast("int")).select(
        *steps.columns, "mark", "part", "wide")


def fold(points: DataFrame, steps: DataFrame, init: DataFrame, decays: list[float],
         run_dir: str, snapshots: bool = True, on: str = "step",
         task_values: int = TASK_VALUES) -> tuple[DataFrame, DataFrame | None]:
    """Run the online fold; returns (final state, snapshots).

    Without ``snapshots`` only the state is kept, and long idle times cost little.

    points: dataset_id, features and ``on``, the column that names the micro-batch.
    steps:  dataset_id, ``on``, step (1-based index of the dataset's non-empty
            micro-batch), tag (bigint id of the micro-batch; consecutive
            micro-batches have consecutive tags when gaps are used), gap
            (number of empty micro-batches just before it), m (its points).
    init:   dataset_id, centers [, decay, weights, rows_seen, batches].
    Snapshots: dataset_id, decay, tag, step, cluster_id, center, weight, heavy,
    light, rows_seen (after that micro-batch).  ``batches`` in the state
    counts every micro-batch applied, empty ones included.

    ``run_dir`` belongs to one series of runs with the same seeds and decays.
    """
    spark = points.sparkSession
    earlier = [path.removesuffix("/_SUCCESS") for path in _found(spark, run_dir, "run=*/part=*/_SUCCESS")]
    number = 1 + max((int(p.rsplit("=", 1)[1]) for p in _found(spark, run_dir, "run=*")), default=0)
    run = f"{run_dir}/run={number}"

    def models(paths: list[str]) -> DataFrame:
        return spark.read.schema(MODEL).parquet(*paths) if paths else spark.createDataFrame([], MODEL)

    initial_state(init, decays).write.parquet(f"{run}/start")
    start = spark.read.schema(STATE).parquet(f"{run}/start")
    size = model_bytes(start)
    done = models(earlier).where("last") if earlier else None
    columns = dict.fromkeys(["dataset_id", on, "step", "tag", "gap", "m"])
    _parts(steps.select(*columns), start, done, task_values).write.parquet(f"{run}/steps")
    steps = spark.read.parquet(f"{run}/steps")

    state = start
    if done is not None:
        state = _newest(done, steps, start)
    kinds = steps.where(F.col("part").isNotNull()).groupBy("part").agg(
        F.max("wide").alias("wide"), (~F.min("wide")).alias("small")).orderBy("part").collect()
    waiting = points.select("dataset_id", on, "features").join(
        steps.where(F.col("part").isNotNull()).select(*dict.fromkeys(["dataset_id", on, "step", "part", "wide"])),
        ["dataset_id", on])
    several = len(kinds) > 1
    if several:
        waiting = waiting.sortWithinPartitions("part").persist(StorageLevel.MEMORY_AND_DISK)
    layout = None
    if any(kind["wide"] for kind in kinds):
        layout = PointLayout(waiting.where("wide").select("dataset_id", "part", "features"), size, sort_by="part")
    written = list(earlier)
    try:
        for kind in kinds:
            part, path = kind["part"], f"{run}/part={kind['part']}"
            todo = steps.where(F.col("part") == part).groupBy("dataset_id").agg(
                F.array_sort(F.collect_list(F.struct("step", "tag", "gap", "mark"))).alias("todo"),
                F.max("wide").alias("wide"))
            ready = state.select(*STATE_COLS).join(todo, "dataset_id")
            _train_part(waiting.where(F.col("part") == part), layout, ready, kind, size, snapshots).write.parquet(path)
            written.append(path)
            state = models([path]).where("last")
    finally:
        if layout:
            layout.release()
        if several:
            waiting.unpersist()
    trained = models(written)
    state = _newest(trained.where("last"), steps, start)
    return state, _snapshots(trained, steps if earlier else None) if snapshots else None


def _newest(models: DataFrame, steps: DataFrame, start: DataFrame) -> DataFrame:
    """Each dataset's last model that agrees with its micro-batches, or its first one."""
    models = models.join(steps.select("dataset_id", "step", "mark"), ["dataset_id", "step", "mark"])
    rest = F.struct("centers", "weights", "rows_seen", "batches")
    newest = models.groupBy("dataset_id", "decay").agg(F.max_by(rest, "step").alias("new"))
    return start.withColumn("old", rest).join(newest, ["dataset_id", "decay"], "left").select(
        "dataset_id", "decay", F.coalesce("new", "old").alias("model")).select("dataset_id", "decay", "model.*")


def _train_part(points: DataFrame, layout: PointLayout | None, ready: DataFrame, kind, size, snapshots: bool) -> DataFrame:
    """Models after one part of each dataset in ``ready``."""
    done = []
    if kind["small"]:
        small = points.where(~F.col("wide")).select("dataset_id", "step", "features")
        done.append(small.groupBy("dataset_id").cogroup(ready.where(~F.col("wide")).groupBy("dataset_id")).applyInArrow(
            _train_in_one_task(snapshots), MODEL))
    if kind["wide"]:
        large = ready.where("wide")
        models, keys, now = large.select("dataset_id", "decay", "centers"), ["dataset_id", "decay"], F.col("part") == kind["part"]
        if layout.broadcast:
            stats = sums_without_join(pack(layout.points.where(now).withColumnRenamed("part", "batch_no")), models, keys, "all", None)
        else:
            stats = cluster_stats(assign(layout.attach(models, now)), keys, size.max_dim)
        done.append(large.join(small_side(stats, size), ["dataset_id", "decay"]).mapInArrow(
            _train_from_sums(snapshots), MODEL))
    return done[0].unionByName(done[1]) if len(done) == 2 else done[0]


def _snapshots(models: DataFrame, steps: DataFrame | None) -> DataFrame:
    """One row per cluster of every model; those that no longer agree with ``steps`` are left out."""
    if steps is not None:
        models = models.join(steps.select("dataset_id", "step", "mark"), ["dataset_id", "step", "mark"])
    keys = ["dataset_id", "decay", "tag", "step", "heavy", "light", "rows_seen"]
    return _by_cluster(models, keys).select(
        "dataset_id", "decay", "tag", "step", "cluster_id", "center", "weight", "heavy", "light", "rows_seen")


def _by_cluster(models: DataFrame, keys: list[str]) -> DataFrame:
    pairs = F.arrays_zip(F.col("centers").alias("center"), F.col("weights").alias("weight"))
    return models.select(*keys, F.posexplode(pairs).alias("cluster_id", "cw")).select(
        *keys, F.col("cluster_id").cast("int").alias("cluster_id"),
        F.col("cw.center").alias("center"), F.col("cw.weight").alias("weight"))


def final_rows(state: DataFrame) -> DataFrame:
    """One row per dataset, decay and cluster of a state table."""
    return _by_cluster(state, ["dataset_id", "decay", "rows_seen", "batches"]).select(
        "dataset_id", "decay", "cluster_id", "center", "weight", "rows_seen", "batches")
