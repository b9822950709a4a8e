-- Distinct messages per exact topic and UTC arrival minute.
SELECT topic,
       make_timestamp((epoch_us(arrival_ts) // 60000000) * 60000000) AS minute,
       CAST(count(DISTINCT msg_id) AS BIGINT) AS messages
FROM mqtt_messages
GROUP BY 1, 2
