-- per dataset and numeric batch: files, identities, valid and bad lines, landing times
WITH ident AS (
    SELECT file_path, line_no, max(dataset_id) AS dataset_id, max(line) AS line,
           min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM point_lines GROUP BY file_path, line_no),
fields AS (
    SELECT i.*, d.dim,
           trim(i.line, ' ' || chr(9) || chr(13) || chr(10)) AS t,
           list_transform(string_split(trim(i.line, ' ' || chr(9) || chr(13) || chr(10)), ','),
                          lambda f: trim(f, ' ' || chr(9) || chr(13) || chr(10))) AS f
    FROM ident i LEFT JOIN datasets d USING (dataset_id)),
classified AS (
    SELECT *, CASE
        WHEN line IS NULL OR t = '' THEN 'empty'
        WHEN len(f) <> dim THEN 'width'
        WHEN NOT list_bool_and(list_transform(f, lambda x: regexp_full_match(
            x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'not_number'
        WHEN NOT list_bool_and(list_transform(f, lambda x: isfinite(try_cast(x AS DOUBLE))))
            THEN 'not_finite'
    END AS reason,
    try_cast(regexp_extract(file_path, '_features_([0-9]+)', 1) AS INTEGER) AS batch_no
    FROM fields)
SELECT dataset_id, batch_no, count(DISTINCT file_path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid_points,
       count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
       timezone('UTC', min(first_landed)) AS first_landed,
       timezone('UTC', max(last_landed)) AS last_landed
FROM classified
GROUP BY dataset_id, batch_no
