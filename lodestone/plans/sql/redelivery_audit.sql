-- feature files with more rows than distinct line numbers
SELECT max(dataset_id) AS dataset_id, file_path,
       count(DISTINCT landed_at) AS deliveries, count(*) AS rows,
       count(DISTINCT line_no) AS lines, count(*) - count(DISTINCT line_no) AS extra_rows
FROM point_lines
GROUP BY file_path
HAVING count(*) > count(DISTINCT line_no)
