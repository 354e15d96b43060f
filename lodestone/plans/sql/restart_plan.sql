-- runs that did not finish: last usable committed batch and where to resume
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
last AS (SELECT run_id, max(batch_no) AS last_committed_batch FROM usable GROUP BY run_id)
SELECT r.run_id, r.dataset_id,
       lower(trim(r.strategy, ' ' || chr(9) || chr(13) || chr(10))) AS strategy, r.status,
       l.last_committed_batch,
       CAST(coalesce(l.last_committed_batch + 1, 1) AS INTEGER) AS resume_batch,
       CASE WHEN lower(trim(r.strategy, ' ' || chr(9) || chr(13) || chr(10))) = 'online'
            THEN NULL ELSE d.n_batches END AS planned_batches
FROM fit_runs r
LEFT JOIN last l USING (run_id)
LEFT JOIN datasets d USING (dataset_id)
WHERE lower(trim(r.status, ' ' || chr(9) || chr(13) || chr(10))) <> 'succeeded'
   OR r.ended_at IS NULL
