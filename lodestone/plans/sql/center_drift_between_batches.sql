-- movement of each cluster between consecutive usable committed snapshots
WITH spec AS (
    SELECT r.run_id, d.k, d.dim FROM fit_runs r JOIN datasets d USING (dataset_id)),
latest AS (
    SELECT run_id, batch_no, max(committed_at) AS committed_at
    FROM model_snapshots WHERE committed_at IS NOT NULL GROUP BY run_id, batch_no),
rows_ AS (
    SELECT DISTINCT s.run_id, s.batch_no, s.cluster_id, s.center
    FROM model_snapshots s JOIN latest l USING (run_id, batch_no, committed_at)),
usable AS (
    SELECT r.run_id, r.batch_no
    FROM rows_ r JOIN spec USING (run_id)
    WHERE r.cluster_id BETWEEN 0 AND spec.k - 1 AND r.center IS NOT NULL
      AND len(r.center) = spec.dim
    GROUP BY r.run_id, r.batch_no, spec.k
    HAVING count(DISTINCT r.cluster_id) = spec.k AND count(*) = spec.k),
snaps AS (
    SELECT r.* FROM rows_ r JOIN usable USING (run_id, batch_no)),
ordered AS (
    SELECT run_id, batch_no, cluster_id, center,
           lag(batch_no) OVER (PARTITION BY run_id, cluster_id ORDER BY batch_no) AS prev_batch_no,
           lag(center) OVER (PARTITION BY run_id, cluster_id ORDER BY batch_no) AS prev_center
    FROM snaps)
SELECT run_id, batch_no, cluster_id, prev_batch_no,
       sqrt(list_sum(list_transform(list_zip(prev_center, center), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
           AS moved
FROM ordered WHERE prev_batch_no IS NOT NULL
