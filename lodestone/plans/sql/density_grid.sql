-- valid points per label (null: unlabelled) on a 0.1 grid of the first two coordinates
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
           list_transform(f, lambda x: CAST(x AS DOUBLE)) AS features
    FROM fields
    WHERE line IS NOT NULL AND t <> '' AND len(f) = dim
      AND list_bool_and(list_transform(f, lambda x: regexp_full_match(
          x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
      AND list_bool_and(list_transform(f, lambda x: isfinite(try_cast(x AS DOUBLE))))),
labels AS (
    SELECT points_file AS file_path, line_no,
           trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t
    FROM (SELECT DISTINCT points_file, line_no, line FROM label_lines)),
labelled AS (
    SELECT v.*, CASE
        WHEN regexp_full_match(l.t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(try_cast(l.t AS DOUBLE))
         AND try_cast(l.t AS DOUBLE) = floor(try_cast(l.t AS DOUBLE))
         AND try_cast(l.t AS DOUBLE) >= 0 AND try_cast(l.t AS DOUBLE) < v.k
        THEN CAST(try_cast(l.t AS DOUBLE) AS INTEGER) END AS label
    FROM valid v LEFT JOIN labels l USING (file_path, line_no))
SELECT dataset_id, label,
       CAST(floor(features[1] / 0.1) AS BIGINT) AS cell_x,
       CAST(floor(features[2] / 0.1) AS BIGINT) AS cell_y,
       count(*) AS points
FROM labelled
GROUP BY 1, 2, 3, 4
