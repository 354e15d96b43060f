-- every point line identity classified as valid or bad with the first failing reason
WITH ident AS (
    SELECT file_path, line_no, max(dataset_id) AS dataset_id, max(line) AS line,
           count(*) AS deliveries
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
    END AS reason
    FROM fields)
SELECT dataset_id, try_cast(regexp_extract(file_path, '_features_([0-9]+)', 1) AS INTEGER) AS batch_no,
       file_path, line_no,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'bad' END AS status, reason, deliveries
FROM classified
