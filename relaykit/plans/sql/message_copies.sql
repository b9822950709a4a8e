-- Log rows, distinct messages and copies per shard and UTC arrival day.
SELECT shard,
       CAST(make_timestamp((epoch_us(arrival_ts) // 86400000000) * 86400000000) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS log_rows,
       CAST(count(DISTINCT msg_id) AS BIGINT) AS messages,
       CAST(count(*) - count(DISTINCT msg_id) AS BIGINT) AS copies
FROM mqtt_messages
GROUP BY 1, 2
