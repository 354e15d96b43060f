-- stream identities stored more than a minute after they were received
SELECT dataset_id, conn_id, seq, timezone('UTC', received_at) AS received_at,
       timezone('UTC', written_at) AS written_at,
       (epoch_us(written_at) - epoch_us(received_at)) / 1e6 AS lag_s
FROM (SELECT DISTINCT dataset_id, conn_id, seq, received_at, written_at FROM stream_lines)
WHERE epoch_us(written_at) - epoch_us(received_at) > 60000000
