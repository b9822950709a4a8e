-- Exact delivery latency percentiles (nearest rank) per subscriber and UTC hour of the read.
WITH firsts AS (
  SELECT subscriber_id, msg_id, min(taken_ts) AS taken_ts FROM outbox_reads GROUP BY 1, 2
), origins AS (
  SELECT DISTINCT msg_id AS frame_id, arrival_ts AS origin_ts FROM mqtt_messages
  UNION ALL
  SELECT record_id, received_ts FROM grpc_records
), lat AS (
  SELECT f.subscriber_id,
         make_timestamp((epoch_us(f.taken_ts) // 3600000000) * 3600000000) AS hour,
         epoch_us(f.taken_ts) - epoch_us(o.origin_ts) AS latency_us
  FROM firsts f JOIN origins o ON f.msg_id = o.frame_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id, hour ORDER BY latency_us) AS rn,
         count(*) OVER (PARTITION BY subscriber_id, hour) AS n
  FROM lat
)
SELECT subscriber_id, hour, CAST(any_value(n) AS BIGINT) AS frames,
       max(latency_us) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50_us,
       max(latency_us) FILTER (WHERE rn = (n * 95 + 99) // 100) AS p95_us,
       max(latency_us) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99_us,
       max(latency_us) AS max_us
FROM ranked GROUP BY 1, 2
