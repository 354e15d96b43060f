-- per dataset and batch t: valid points of batch t and of batches 1..t
WITH ident AS (
    SELECT file_path, line_no, max(dataset_id) AS dataset_id, max(line) AS line
    FROM point_lines GROUP BY file_path, line_no),
fields AS (
    SELECT i.*, d.dim, d.k,
           trim(i.line, ' ' || chr(9) || chr(13) || chr(10)) AS t,
           list_transform(string_split(trim(i.line, ' ' || chr(9) || chr(13) || chr(10)), ','),
                          lambda f: trim(f, ' ' || chr(9) || chr(13) || chr(10))) AS f
    FROM ident i LEFT JOIN datasets d USING (dataset_id)),
valid AS (
    SELECT dataset_id, k, file_path, line_no,
           try_cast(regexp_extract(file_path, '_features_([0-9]+)', 1) AS INTEGER) AS batch_no
    FROM fields
    WHERE line IS NOT NULL AND t <> '' AND len(f) = dim
      AND list_bool_and(list_transform(f, lambda x: regexp_full_match(
          x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
      AND list_bool_and(list_transform(f, lambda x: isfinite(try_cast(x AS DOUBLE))))),
counts AS (SELECT dataset_id, batch_no, count(*) AS n FROM valid GROUP BY dataset_id, batch_no),
grid AS (
    SELECT dataset_id, CAST(unnest(generate_series(1, max(batch_no))) AS INTEGER) AS batch_no
    FROM valid GROUP BY dataset_id)
SELECT g.dataset_id, g.batch_no, coalesce(c.n, 0) AS new_rows,
       CAST(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.dataset_id ORDER BY g.batch_no) AS BIGINT)
           AS rows_seen
FROM grid g LEFT JOIN counts c USING (dataset_id, batch_no)
