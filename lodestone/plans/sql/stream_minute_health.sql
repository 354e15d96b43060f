-- stream lines, bad lines and storage lag per dataset and UTC minute received
WITH ident AS (
    SELECT conn_id, seq, max(dataset_id) AS dataset_id, max(line) AS line,
           min(received_at) AS received_at, min(written_at) AS written_at
    FROM stream_lines GROUP BY conn_id, seq),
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
SELECT dataset_id, date_trunc('minute', timezone('UTC', received_at)) AS minute,
       count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
       avg((epoch_us(written_at) - epoch_us(received_at)) / 1e6) AS mean_lag_s,
       max((epoch_us(written_at) - epoch_us(received_at)) / 1e6) AS max_lag_s
FROM classified
GROUP BY 1, 2
