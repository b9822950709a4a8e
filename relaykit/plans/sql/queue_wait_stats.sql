-- Queue waits per shard and UTC hour of entry; p95 by nearest rank.
WITH q AS (
  SELECT DISTINCT msg_id, shard, enqueued_ts, dequeued_ts FROM ingest_queue_log
), w AS (
  SELECT shard,
         make_timestamp((epoch_us(enqueued_ts) // 3600000000) * 3600000000) AS hour,
         dequeued_ts,
         epoch_us(dequeued_ts) - epoch_us(enqueued_ts) AS wait
  FROM q
), ranked AS (
  SELECT shard, hour, wait,
         row_number() OVER (PARTITION BY shard, hour ORDER BY wait) AS rn,
         count(*) OVER (PARTITION BY shard, hour) AS n
  FROM w WHERE wait IS NOT NULL
), p AS (
  SELECT shard, hour, max(wait) FILTER (WHERE rn = (n * 95 + 99) // 100) AS p95_wait_us
  FROM ranked GROUP BY 1, 2
)
SELECT w.shard, w.hour,
       CAST(count(*) AS BIGINT) AS queued,
       CAST(count(dequeued_ts) AS BIGINT) AS taken,
       CAST(count(*) - count(dequeued_ts) AS BIGINT) AS never_taken,
       avg(wait) AS avg_wait_us,
       max(wait) AS max_wait_us,
       any_value(p.p95_wait_us) AS p95_wait_us
FROM w LEFT JOIN p ON w.shard = p.shard AND w.hour = p.hour
GROUP BY 1, 2
