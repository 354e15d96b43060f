-- status of each dataset's seed and true-center file (latest version)
WITH cl AS (
    SELECT *, CASE WHEN ends_with(file_path, '_initCenters.csv') THEN 'seed'
                   WHEN ends_with(file_path, '_centers.csv') THEN 'truth' END AS role
    FROM center_lines),
files AS (
    SELECT dataset_id, role, count(DISTINCT landed_at) AS versions, max(landed_at) AS latest
    FROM cl WHERE role IS NOT NULL GROUP BY dataset_id, role),
kept AS (
    SELECT DISTINCT cl.dataset_id, cl.role, cl.line_no, cl.line
    FROM cl JOIN files USING (dataset_id, role)
    WHERE cl.landed_at = files.latest
      AND trim(cl.line, ' ' || chr(9) || chr(13) || chr(10)) <> ''),
split AS (
    SELECT k.*, d.dim,
           list_transform(string_split(trim(k.line, ' ' || chr(9) || chr(13) || chr(10)), ','),
                          lambda f: trim(f, ' ' || chr(9) || chr(13) || chr(10))) AS f
    FROM kept k JOIN datasets d USING (dataset_id)),
checked AS (
    SELECT dataset_id, role, count(*) AS lines,
           count(*) FILTER (WHERE NOT (len(f) = dim
               AND list_bool_and(list_transform(f, lambda x: regexp_full_match(
                   x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
               AND list_bool_and(list_transform(f, lambda x: coalesce(isfinite(try_cast(x AS DOUBLE)), false)))))
               AS bad
    FROM split GROUP BY dataset_id, role),
roles AS (SELECT unnest(['seed', 'truth']) AS role)
SELECT d.dataset_id, r.role,
       CASE WHEN f.versions IS NULL THEN 'missing'
            WHEN coalesce(c.lines, 0) <> d.k THEN 'wrong_count'
            WHEN c.bad > 0 THEN 'bad_value' ELSE 'ok' END AS status,
       coalesce(c.lines, 0) AS lines, coalesce(f.versions, 0) AS versions
FROM datasets d, roles r
LEFT JOIN files f ON f.dataset_id = d.dataset_id AND f.role = r.role
LEFT JOIN checked c ON c.dataset_id = d.dataset_id AND c.role = r.role
