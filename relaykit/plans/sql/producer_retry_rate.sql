-- Records and repeated readings per producer and hour; a record without a set time is no repeat.
SELECT producer, date_trunc('hour', received_ts) AS hour, count(*) AS records,
       count(*) FILTER (n > 1) AS retries, count(*) FILTER (n > 1) / count(*) AS retry_rate
FROM (
  SELECT producer, received_ts,
         CASE WHEN coalesce("timestamp".seconds, 0) <> 0 AND "timestamp".nanos IS NOT NULL
                OR coalesce("timestamp".nanos, 0) <> 0 AND "timestamp".seconds IS NOT NULL
              THEN row_number() OVER (PARTITION BY sensor, value + 0.0, "timestamp".seconds, "timestamp".nanos
                                      ORDER BY received_ts, record_id) END AS n
  FROM grpc_records
)
GROUP BY ALL
