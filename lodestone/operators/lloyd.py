"""Lloyd's k-means for many models at once, from given starting centers.

Most datasets are small: when all points of a dataset fit in one task (at most
``task_values`` numbers), that task makes all passes of all its models, and one job
fits all such datasets.  The others share the work of every pass:

One state row per model (a dataset, or a dataset and batch) carries its
centers as ``array<array<double>>``.  Every pass is one distributed job over
all models still moving: points meet their model (a broadcast of the model
table when it is small, else the salted layout of
:class:`lodestone.operators.assign.PointLayout`), are assigned to the nearest
center, and are summed per cluster with a partial aggregate; only
k x dim partial sums per model and task cross the shuffle.  The state is
small: the per-model update (means, movement, stage transitions) runs on
its rows with NumPy in ``mapInPandas``, and the state is checkpointed after
each pass so lineage stays flat.  Chains write theirs as Parquet in the shared
folder, where their history is read once all are done.

Fit rule: each pass moves every center to the mean of its points (a center
with no points stays); the fit stops after the first pass in which no center
moved more than ``tol`` (inclusive, Euclidean distance), or after
``max_iter`` passes.  A model without points is returned after 0 passes.

Three ways to pick a model's points:
  * ``all``    - every point of the dataset;
  * ``prefix`` - points with ``batch_no <= t`` (cumulative refit, all t at once);
  * ``stage``  - a chain of fits over the dataset's batches in order, each
                 starting from the previous result (warm start, weighted merge).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lodestone.operators.assign import (BROADCAST_LIMIT_BYTES, PointLayout, assign, cluster_stats, model_bytes,
                                         small_side, with_model)
from lodestone.operators.rows import matrix, nested, records, stats_of
from lodestone.operators.tasks import TASK_VALUES, pack, sums_by_center, unpack
from lodestone.session import ensure_checkpoint_dir, work_dir

MAX_ITER = 100
TOL = 1e-4

# Columns of the points a fit reads; the identity columns only place points.
IDENTITY = ["file_path", "line_no"]
POINT_COLS = ["dataset_id", "batch_no", "features"] + IDENTITY

# The stage a chain finished in the last pass (null when none finished).
COMPLETED = [("c_batch", "int"), ("c_centers", "array<array<double>>"),
             ("c_fit", "array<array<double>>"), ("c_passes", "int"),
             ("c_m", "bigint"), ("c_rows", "bigint")]


def _updated(c: np.ndarray, n: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Centers after one pass: the mean of their points, or unchanged."""
    new = c.copy()
    for i in np.nonzero(n > 0)[0]:
        new[i] = sums[i] / n[i]
    return new


def _max_move(old: np.ndarray, new: np.ndarray) -> float:
    if old.size == 0:
        return 0.0
    return float(np.sqrt(((old - new) ** 2).sum(axis=1)).max())


def blend(prev: np.ndarray, fit: np.ndarray, n_prev: int, m: int) -> np.ndarray:
    """(n_prev * prev + m * fit) / (n_prev + m), pairing clusters by position."""
    if n_prev == 0:
        return fit
    return (n_prev * prev + m * fit) / (n_prev + m)


def _pass_update(mode: str, strategy: str, max_iter: int, tol: float):
    """mapInPandas function applying one pass's statistics to state rows."""
    def run(batches):
        for pdf in batches:
            pdf = pdf.copy()
            out = {c: list(pdf[c]) for c in pdf.columns if c != "stats"}
            if mode == "stage":
                for name, _ in COMPLETED:
                    out[name] = [None] * len(pdf)
            for r in range(len(pdf)):
                if bool(pdf["done"].iat[r]):
                    out["centers"][r] = nested(matrix(pdf["centers"].iat[r]))
                    if mode == "stage":
                        out["centers_base"][r] = nested(matrix(pdf["centers_base"].iat[r]))
                        out["stages"][r] = records(pdf["stages"].iat[r])
                    continue
                c = matrix(pdf["centers"].iat[r])
                new = _updated(c, *stats_of(pdf["stats"].iat[r], *c.shape))
                passes = int(pdf["passes"].iat[r]) + 1
                conv = _max_move(c, new) <= tol or passes >= max_iter
                if mode != "stage":
                    out["centers"][r] = nested(new)
                    out["passes"][r] = passes
                    out["done"][r] = conv
                    continue
                _advance(out, r, pdf, new, passes, conv, strategy)
            res = pdf.drop(columns=["stats"])
            for col, vals in out.items():
                res[col] = vals
            yield res
    return run


def _advance(out, r, pdf, new, passes, conv, strategy):
    """Stage mode: on convergence record the stage and start the next one."""
    if not conv:
        out["centers"][r] = nested(new)
        out["passes"][r] = passes
        out["centers_base"][r] = nested(matrix(pdf["centers_base"].iat[r]))
        out["stages"][r] = records(pdf["stages"].iat[r])
        return
    stages = records(pdf["stages"].iat[r])
    s = int(pdf["s"].iat[r])
    m = int(stages[s]["m"])
    n_prev = int(pdf["n_prev"].iat[r])
    base = matrix(pdf["centers_base"].iat[r])
    if "strategy" in pdf.columns:
        strategy = pdf["strategy"].iat[r]
    merged = blend(base, new, n_prev, m) if strategy == "weighted_merge" else new
    out["c_batch"][r] = int(stages[s]["batch_no"])
    out["c_centers"][r] = nested(merged)
    out["c_fit"][r] = nested(new)
    out["c_passes"][r] = passes
    out["c_m"][r] = m
    out["c_rows"][r] = n_prev + m
    out["n_prev"][r] = n_prev + m
    out["centers_base"][r] = nested(merged)
    out["centers"][r] = nested(merged)
    out["passes"][r] = 0
    if s + 1 >= len(stages):
        out["done"][r] = True
    else:
        out["s"][r] = s + 1
        out["cur_batch"][r] = int(stages[s + 1]["batch_no"])
    out["stages"][r] = stages


def fit_in_task(x: np.ndarray, c: np.ndarray, max_iter: int, tol: float) -> tuple[np.ndarray, int]:
    """Centers fitted to the points in ``x`` and the number of passes made."""
    passes, moved = 0, np.inf
    while x.size and moved > tol and passes < max_iter:
        new = _updated(c, *sums_by_center(x, c))
        c, moved, passes = new, _max_move(c, new), passes + 1
    return c, passes


def _chain_in_task(x, sizes, batch_nos, c, strategy, max_iter, tol):
    """Fits over the batches in order; yields what :func:`run_fits` returns for ``stage``."""
    seen = 0
    for batch_no, end, m in zip(batch_nos, np.cumsum(sizes), sizes):
        fit, passes = fit_in_task(x[:, end - m:end], c, max_iter, tol)
        c = blend(c, fit, seen, m) if strategy == "weighted_merge" else fit
        seen += int(m)
        yield {"batch_no": int(batch_no), "centers": nested(c), "fit": nested(fit), "passes": passes,
               "m": int(m), "rows_seen": seen}


def _fit_group(mode: str, keys: list[str], schema: T.StructType, strategy: str, max_iter: int, tol: float):
    """Function of one dataset's points and starting models that fits them all."""
    arrow = to_arrow_schema(schema)

    def run(points: pa.Table, models: pa.Table) -> pa.Table:
        points = points.sort_by("batch_no")
        n = points["n"].to_numpy()
        x = [unpack(x.as_py(), m) for x, m in zip(points["x"], n)]
        x = np.concatenate(x, axis=1) if x else np.zeros((0, 0))
        batch = np.repeat(points["batch_no"].to_numpy(), n)
        batch_nos, sizes = np.unique(batch, return_counts=True)
        rows = []
        for model in models.to_pylist():
            key, c = {k: model[k] for k in keys}, matrix(model["centers"])
            if mode == "stage":
                found = _chain_in_task(x, sizes, batch_nos, c, model.get("strategy", strategy), max_iter, tol)
                rows += [key | stage for stage in found]
                continue
            end = len(batch) if mode == "all" else int(np.searchsorted(batch, model["t"], side="right"))
            c, passes = fit_in_task(x[:, :end], c, max_iter, tol)
            rows.append(key | {"centers": nested(c), "passes": passes, "rows": end})
        return pa.Table.from_pylist(rows, schema=arrow)
    return run


RESULT = {"all": "centers array<array<double>>, passes int, rows bigint",
          "stage": "batch_no int, centers array<array<double>>, fit array<array<double>>, "
                   "passes int, m bigint, rows_seen bigint"}
RESULT["prefix"] = RESULT["all"]


def run_fits(points: DataFrame, init: DataFrame, keys: list[str], mode: str = "all",
             strategy: str = "warm_start", max_iter: int = MAX_ITER,
             tol: float = TOL, task_values: int = TASK_VALUES) -> DataFrame:
    """Fit every model of ``init``: those of small datasets each in one task, the
    others pass by pass in all tasks.

    points: dataset_id, batch_no, features (valid points), optionally the
            identity columns file_path and line_no (used to spread a hot
            dataset when models cannot be broadcast).
    init:   ``keys`` (including dataset_id), centers; for ``prefix`` also ``t``.

    Result for ``all``/``prefix``: keys, centers, passes, rows.
    Result for ``stage``: one row per model and batch with points: keys,
    batch_no, centers (the model after the batch), fit (the batch's own fit),
    passes, m, rows_seen (``strategy`` is 'warm_start' or 'weighted_merge').
    """
    ensure_checkpoint_dir(points.sparkSession)
    packed = pack(points).persist(StorageLevel.MEMORY_AND_DISK)
    # renamed to themselves, as points and models may come from one table
    init = init.checkpoint(eager=True).toDF(*init.columns)
    try:
        values = packed.groupBy("dataset_id").agg(F.sum(F.octet_length("x") / 8).alias("values"))
        sizes = init.select("dataset_id").distinct().join(values, "dataset_id", "left").select(
            "dataset_id", (F.coalesce("values", F.lit(0)) > task_values).alias("large")).checkpoint(eager=True)
        counts = {r["large"]: r["count"] for r in sizes.groupBy("large").count().collect()}
        kinds = set(counts)
        fitted = []
        if kinds != {True}:
            small = sizes.where(~F.col("large")).select("dataset_id")
            types = {f.name: f.dataType for f in init.schema}
            schema = T.StructType([T.StructField(k, types[k]) for k in keys] + T.StructType.fromDDL(RESULT[mode]).fields)
            fitted.append(packed.join(small, "dataset_id").groupBy(
                "dataset_id").cogroup(init.join(small, "dataset_id").groupBy("dataset_id")).applyInArrow(
                _fit_group(mode, keys, schema, strategy, max_iter, tol), schema).checkpoint(eager=True))
        if True in kinds:
            # joined where they lie: dealt by dataset, the points of a large one would meet in one task
            large = small_side(sizes.where("large").select("dataset_id"), counts[True] * 16)
            fitted.append(_fit_large(points.join(large, "dataset_id"), init.join(large, "dataset_id"),
                                     packed.join(large, "dataset_id"), keys, mode, strategy, max_iter, tol))
        return fitted[0].unionByName(fitted[1]) if len(fitted) == 2 else fitted[0]
    finally:
        packed.unpersist()


def _fit_large(points: DataFrame, init: DataFrame, packed: DataFrame, keys: list[str], mode: str,
               strategy: str, max_iter: int, tol: float) -> DataFrame:
    """Fit every model of ``init`` pass by pass; takes and returns what :func:`run_fits` does.

    Passes read the ``packed`` points, or a layout of single ones if the models are
    too large to be sent to all tasks.
    """
    spark = points.sparkSession
    folder = work_dir(spark, "fits")

    def kept(state: DataFrame, number: int) -> DataFrame:
        if mode != "stage":
            return state.checkpoint(eager=True)
        state.write.parquet(f"{folder}/pass={number}")
        return spark.read.schema(state.schema).parquet(f"{folder}/pass={number}")

    # chains read one batch per step: keep each task's cached points in batch
    # order so the in-memory scan skips the other batches
    layout = PointLayout(points.select(*[c for c in POINT_COLS if c in points.columns]),
                         model_bytes(init), identity=IDENTITY,
                         sort_by="batch_no" if mode == "stage" else None)
    try:
        state, number = kept(_initial_state(packed, init, keys, mode), 0), 0
        size = model_bytes(state)
        while (current := _current(state, mode)) is not None:
            number += 1
            state = kept(_one_pass(layout, packed, state, keys, mode, strategy, max_iter, tol, size, current), number)
        if mode == "stage":
            return _history(spark.read.schema(state.schema).parquet(folder), keys)
        return _final(state, keys, mode)
    finally:
        layout.release()


def _initial_state(packed: DataFrame, init: DataFrame, keys: list[str], mode: str) -> DataFrame:
    per_batch = packed.groupBy("dataset_id", "batch_no").agg(F.sum("n").alias("m"))
    if mode == "all":
        rows = per_batch.groupBy("dataset_id").agg(F.sum("m").alias("rows"))
        st = init.join(rows, "dataset_id", "left").withColumn(
            "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"))
    elif mode == "prefix":
        rows = init.select(*keys, "t").join(per_batch, "dataset_id").where(
            F.col("batch_no") <= F.col("t")).groupBy(*keys).agg(F.sum("m").alias("rows"))
        st = init.join(rows, keys, "left").withColumn(
            "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"))
    else:
        stages = per_batch.groupBy("dataset_id").agg(F.array_sort(F.collect_list(
            F.struct(F.col("batch_no").cast("int").alias("batch_no"),
                     F.col("m").cast("bigint").alias("m")))).alias("stages"))
        st = init.join(stages, "dataset_id", "left").withColumn(
            "stages", F.coalesce(F.col("stages"), F.array().cast(
                "array<struct<batch_no:int,m:bigint>>")))
        st = st.withColumn("rows", F.lit(0).cast("bigint"))
        st = (st.withColumn("s", F.lit(0))
                .withColumn("cur_batch", F.try_element_at("stages", F.lit(1))["batch_no"])
                .withColumn("n_prev", F.lit(0).cast("bigint")))
        for name, typ in COMPLETED:
            st = st.withColumn(name, F.lit(None).cast(typ))
        return (st.withColumn("passes", F.lit(0))
                  .withColumn("done", F.size("stages") == 0))
    return st.withColumn("passes", F.lit(0)).withColumn("done", F.col("rows") == 0)


def _current(state: DataFrame, mode: str) -> list[int] | None:
    """The batch numbers that the next pass of a chain reads (none otherwise),
    or None when all fits are done."""
    active = state.where(~F.col("done"))
    if mode != "stage":
        return None if active.isEmpty() else []
    return sorted(r["cur_batch"] for r in active.select("cur_batch").distinct().collect()) or None


def _one_pass(layout, packed, state, keys, mode, strategy, max_iter, tol, size, current):
    active = state.where(~F.col("done"))
    # literal batch numbers let the scan of the laid-out points skip all others
    wanted = F.col("batch_no").isin(current) if current else None
    number = {"prefix": "t", "stage": "cur_batch"}.get(mode)
    if layout.broadcast:
        stats = sums_without_join(packed if wanted is None else packed.where(wanted), active, keys, mode, number)
    else:
        joined = layout.attach(active.select(*dict.fromkeys([*keys, "centers", *([number] if number else [])])), wanted)
        if mode == "prefix":
            joined = joined.where(F.col("batch_no") <= F.col("t"))
        elif mode == "stage":
            joined = joined.where(F.col("batch_no") == F.col("cur_batch"))
        stats = cluster_stats(assign(joined), keys, size.max_dim)
    st = state.join(small_side(stats, size), keys, "left")
    return st.mapInPandas(_pass_update(mode, strategy, max_iter, tol), state.schema)


def sums_without_join(packed: DataFrame, active: DataFrame, keys: list[str], mode: str, number: str | None) -> DataFrame:
    """What :func:`cluster_stats` returns, for models small enough to be sent to all tasks.

    A task adds up its ``packed`` points for every model that they belong to: each
    point is read once, however many models it meets, and only the sums leave the task.
    """
    packed = packed if mode == "all" else packed.where(F.col("batch_no").isNotNull())
    models: dict[int, list] = {}
    for row in active.select(*dict.fromkeys([*keys, "centers", *([number] if number else [])])).collect():
        models.setdefault(row["dataset_id"], []).append(
            (tuple(row[k] for k in keys), row[number] if number else None, matrix(row["centers"])))
    sent = packed.sparkSession.sparkContext.broadcast(models)
    schema = T.StructType([active.schema[k] for k in keys] + T.StructType.fromDDL(
        "cluster_id int, pos int, n long, s double").fields)
    arrow = to_arrow_schema(schema)

    def add_up(batches):
        sums: dict[tuple, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                x = unpack(row["x"], row["n"])
                for key, limit, centers in sent.value.get(row["dataset_id"], ()):
                    if mode == "all" or row["batch_no"] == limit or mode == "prefix" and row["batch_no"] < limit:
                        before = sums.get(key, (0, 0))
                        sums[key] = [a + b for a, b in zip(before, sums_by_center(x, centers))]
        for key, (n, s) in sums.items():
            cluster, pos = np.nonzero(np.broadcast_to(n[:, None] > 0, s.shape))
            columns = [pa.array([value] * len(cluster), arrow.field(i).type) for i, value in enumerate(key)]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(cluster.astype(np.int32)), pa.array(pos.astype(np.int32)), pa.array(n[cluster]),
                           pa.array(s[cluster, pos])], schema=arrow)

    parts = packed.mapInArrow(add_up, schema)
    whole = parts.groupBy(*keys, "cluster_id", "pos").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return whole.groupBy(*keys).agg(F.collect_list(F.struct("cluster_id", "pos", "n", "s")).alias("stats"))


def member_counts(points: DataFrame, models: DataFrame, keys: list[str], mode: str) -> DataFrame:
    """How many points lie nearest to each center of fitted models: keys, cluster_id, size.

    ``models`` have ``keys`` with ``t``, and centers; a model's points are those with
    ``batch_no <= t`` (mode ``prefix``) or ``batch_no = t`` (``stage``).
    """
    size = model_bytes(models)
    if size <= BROADCAST_LIMIT_BYTES:
        stats = sums_without_join(pack(points), models, keys, mode, "t").select(*keys, F.explode("stats").alias("e"))
        return stats.where("e.pos = 0").select(*keys, "e.cluster_id", F.col("e.n").alias("size"))
    met = with_model(points, models.select(*keys, "centers"), "dataset_id", size)
    met = met.where(F.col("batch_no") <= F.col("t") if mode == "prefix" else F.col("batch_no") == F.col("t"))
    return assign(met).groupBy(*keys, "cluster_id").agg(F.count(F.lit(1)).alias("size"))


def _history(states: DataFrame, keys: list[str]) -> DataFrame:
    """Stages completed in any pass: keys, batch_no, centers, fit, passes, m, rows_seen."""
    names = {"c_batch": "batch_no", "c_centers": "centers", "c_fit": "fit",
             "c_passes": "passes", "c_m": "m", "c_rows": "rows_seen"}
    return states.where(F.col("c_batch").isNotNull()).select(*keys, *[F.col(k).alias(v) for k, v in names.items()])


def _final(state: DataFrame, keys: list[str], mode: str) -> DataFrame:
    cols = [*keys, "centers", "passes", "rows"] + (["t"] if mode == "prefix" else [])
    return state.select(*dict.fromkeys(cols))


def fit_all(points: DataFrame, seeds: DataFrame, max_iter: int = MAX_ITER,
            tol: float = TOL) -> DataFrame:
    """fit(all valid points of a dataset, its seeds) for every dataset of
    ``seeds`` (dataset_id, centers): dataset_id, centers, passes, rows."""
    return run_fits(points, seeds.select("dataset_id", "centers"), ["dataset_id"],
                    "all", max_iter=max_iter, tol=tol)


def fit_prefixes(points: DataFrame, seeds: DataFrame, last_batch: DataFrame,
                 max_iter: int = MAX_ITER, tol: float = TOL) -> DataFrame:
    """fit(points with batch_no <= t, seeds) for every dataset and t in
    1..last_batch, all at once: dataset_id, t, centers, passes, rows."""
    init = seeds.select("dataset_id", "centers").join(last_batch, "dataset_id").select(
        "dataset_id", F.explode(F.sequence(F.lit(1), F.col("last_batch"))).alias("t"),
        "centers")
    return run_fits(points, init, ["dataset_id", "t"], "prefix",
                    max_iter=max_iter, tol=tol)


def fit_chain(points: DataFrame, seeds: DataFrame, strategy: str,
              max_iter: int = MAX_ITER, tol: float = TOL) -> DataFrame:
    """Chained fits over each dataset's batches in order (see run_fits)."""
    init = seeds.select("dataset_id", "centers").withColumn("centers_base", F.col("centers"))
    return run_fits(points, init, ["dataset_id"], "stage", strategy=strategy,
                    max_iter=max_iter, tol=tol)


def fit_chains(points: DataFrame, seeds: DataFrame, strategies: list[str],
               max_iter: int = MAX_ITER, tol: float = TOL) -> DataFrame:
    """Several chain strategies in one loop, keyed by (dataset_id, strategy):
    each pass serves every strategy's current fit of every dataset."""
    init = seeds.select("dataset_id", "centers").withColumn("centers_base", F.col("centers"))
    init = init.withColumn("strategy", F.explode(F.array(*[F.lit(x) for x in strategies])))
    return run_fits(points, init, ["dataset_id", "strategy"], "stage",
                    max_iter=max_iter, tol=tol)
