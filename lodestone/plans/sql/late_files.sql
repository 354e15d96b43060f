-- files first landed after a file of a later batch of the same dataset
WITH files AS (
    SELECT dataset_id, file_path,
           CAST(regexp_extract(file_path, '_features_([0-9]+)', 1) AS INTEGER) AS batch_no,
           min(landed_at) AS first_landed
    FROM point_lines GROUP BY dataset_id, file_path)
SELECT f.dataset_id, f.file_path, f.batch_no, timezone('UTC', f.first_landed) AS first_landed,
       count(DISTINCT g.batch_no) AS overtaken_by
FROM files f JOIN files g
  ON g.dataset_id = f.dataset_id AND g.batch_no > f.batch_no AND g.first_landed < f.first_landed
GROUP BY f.dataset_id, f.file_path, f.batch_no, f.first_landed
