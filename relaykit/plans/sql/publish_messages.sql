-- Publishing the whole log once and reading it back gives every row unchanged.
SELECT msg_id, topic, payload FROM mqtt_messages
