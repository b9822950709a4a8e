-- The message log as stored, copies included.
SELECT msg_id, shard, arrival_ts, topic, payload FROM mqtt_messages
