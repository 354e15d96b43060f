-- per run: usable snapshots, greatest batch, missing batches, rows going backwards
WITH spec AS (
    SELECT r.run_id, d.k, d.dim FROM fit_runs r JOIN datasets d USING (dataset_id)),
latest AS (
    SELECT run_id, batch_no, max(committed_at) AS committed_at
    FROM model_snapshots WHERE committed_at IS NOT NULL GROUP BY run_id, batch_no),
rows_ AS (
    SELECT DISTINCT s.run_id, s.batch_no, s.cluster_id, s.center, s.weight, s.rows_seen,
           s.iterations, s.committed_at
    FROM model_snapshots s JOIN latest l USING (run_id, batch_no, committed_at)),
usable AS (
    SELECT r.run_id, r.batch_no, max(r.rows_seen) AS rows_seen
    FROM rows_ r JOIN spec USING (run_id)
    WHERE r.cluster_id BETWEEN 0 AND spec.k - 1 AND r.center IS NOT NULL
      AND len(r.center) = spec.dim
    GROUP BY r.run_id, r.batch_no, spec.k
    HAVING count(DISTINCT r.cluster_id) = spec.k AND count(*) = spec.k),
ordered AS (
    SELECT run_id, batch_no, rows_seen,
           max(rows_seen) OVER (PARTITION BY run_id ORDER BY batch_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM usable)
SELECT run_id, count(*) AS snapshots, max(batch_no) AS max_batch,
       CAST(max(batch_no) + 1 - count(*) AS BIGINT) AS gaps,
       coalesce(bool_or(rows_seen < prev_max), false) AS rows_decrease
FROM ordered GROUP BY run_id
