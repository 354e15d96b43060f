-- snapshot batches without a usable committed snapshot, and why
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
attempts AS (
    SELECT run_id, batch_no,
           count(DISTINCT coalesce(CAST(committed_at AS VARCHAR), '<none>')) AS attempts,
           bool_or(committed_at IS NOT NULL) AS any_committed
    FROM model_snapshots GROUP BY run_id, batch_no)
SELECT a.run_id, a.batch_no,
       CASE WHEN a.any_committed THEN 'incomplete' ELSE 'uncommitted' END AS reason, a.attempts
FROM attempts a LEFT JOIN usable u USING (run_id, batch_no)
WHERE u.run_id IS NULL
