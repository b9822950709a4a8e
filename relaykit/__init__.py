"""relaykit: a Spark-native toolkit for sensor-telemetry relay logs.

The package turns the logs of an MQTT -> ingest -> gateway -> WebSocket relay
into DataFrame jobs: topic filtering, strict JSON decoding with a quarantine,
per-shard load shedding, status counters and queue gauges, subscriber
sessions, fan-out of frames to connected subscribers, slow and idle subscriber
detection, and the reports built on them.  Every job is a plain
``DataFrame -> DataFrame`` composition of built-in Spark expressions, so it runs
unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
