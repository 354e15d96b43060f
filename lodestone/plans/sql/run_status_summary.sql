-- logged runs per normalized strategy and status
SELECT lower(trim(strategy, ' ' || chr(9) || chr(13) || chr(10))) AS strategy, status,
       count(*) AS runs,
       count(*) FILTER (WHERE ended_at IS NULL) AS open_runs,
       avg(epoch_us(ended_at) - epoch_us(started_at)) FILTER (WHERE ended_at IS NOT NULL) / 1e6
           AS mean_duration_s
FROM fit_runs
GROUP BY 1, 2
