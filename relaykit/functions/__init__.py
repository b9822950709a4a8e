"""Column expressions shared by the operators: UTC time arithmetic, MQTT topic
matching, payload decoding and JSON rendering."""
