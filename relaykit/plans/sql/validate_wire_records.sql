-- One row per wire record and contract problem.
SELECT record_id, producer, problem FROM (
  SELECT record_id, producer, 'no_timestamp' AS problem FROM grpc_records WHERE "timestamp" IS NULL
  UNION ALL
  SELECT record_id, producer, 'bad_nanos' FROM grpc_records
  WHERE "timestamp" IS NOT NULL AND ("timestamp".nanos < 0 OR "timestamp".nanos > 999999999)
  UNION ALL
  SELECT record_id, producer, 'epoch_time' FROM grpc_records
  WHERE "timestamp" IS NOT NULL AND "timestamp".seconds = 0 AND "timestamp".nanos = 0
  UNION ALL
  SELECT record_id, producer, 'non_finite' FROM grpc_records WHERE lower(CAST(value AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity')
  UNION ALL
  SELECT record_id, producer, 'empty_sensor' FROM grpc_records WHERE sensor = ''
)
