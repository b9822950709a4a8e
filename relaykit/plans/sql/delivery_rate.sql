-- Frames written per subscriber and UTC minute, each frame at its earliest read.
WITH firsts AS (
  SELECT subscriber_id, msg_id, min(taken_ts) AS taken_ts
  FROM outbox_reads GROUP BY 1, 2
)
SELECT subscriber_id,
       make_timestamp((epoch_us(taken_ts) // 60000000) * 60000000) AS minute,
       CAST(count(*) AS BIGINT) AS frames
FROM firsts GROUP BY 1, 2
