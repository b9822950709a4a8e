-- Distinct messages on the default subscription sensors/#: the topic 'sensors' itself
-- or any topic below it.
SELECT DISTINCT msg_id, shard, arrival_ts, topic, payload
FROM mqtt_messages
WHERE topic = 'sensors' OR starts_with(topic, 'sensors/')
