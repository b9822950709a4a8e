"""Reports over small made-up logs, with expected rows written by hand or by a plain loop."""

import datetime as dt
import random

import pytest

from relaykit.operators import anomalies, reports

T0 = dt.datetime(2025, 6, 1, 12)
READING = "msg_id long, shard string, arrival_ts timestamp, topic string, sensor string, value double, ts timestamp"


def after(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame([
        (1, "s1", after(10), "sensors/a", "a", 1.0, after(5)),
        (2, "s1", after(20), "sensors/a", "a", 3.0, after(30)),
        (3, "s1", after(100), "sensors/a", "b", 5.0, after(20)),
        (4, "s1", after(4000), "sensors/b", "a", 7.0, after(59)),
        (5, "s2", after(90000), "sensors/b", "b", 9.0, None),
        (6, "s2", after(90001), "sensors/b", "", 9.0, after(90000)),
    ], READING)


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_lag_counts_late_and_future_readings(readings):
    got = rows(reports.ingest_lag(readings), "shard", "hour", "readings", "late", "future", "p50_lag_us", "max_lag_us")
    assert got == [
        ("s1", T0, 3, 1, 1, 5_000_000, 80_000_000),
        ("s1", after(3600), 1, 1, 0, 3_941_000_000, 3_941_000_000),
        ("s2", after(90000), 1, 0, 0, 1_000_000, 1_000_000)]


def test_window_statistics_leave_out_unnamed_and_untimed(readings):
    got = rows(reports.sensor_window_stats(readings), "sensor", "window_start", "window_end", "readings", "min_value", "max_value", "avg_value")
    assert got == [("a", T0, after(60), 3, 1.0, 7.0, 11 / 3), ("b", T0, after(60), 1, 5.0, 5.0, 5.0)]


def test_busiest_sensors_break_ties_by_name(readings):
    assert rows(reports.top_sensors_by_volume(readings, 1), "day", "rank", "sensor", "readings") == [
        (T0.date(), 1, "a", 3), (after(90000).date(), 1, "b", 1)]


def test_silence_is_found_within_and_across_days(readings):
    assert rows(reports.silent_sensors(readings, "1 hour"), "sensor", "silent_from", "silent_to", "gap_us") == [
        ("a", after(20), after(4000), 3_980_000_000), ("b", after(100), after(90000), 89_900_000_000)]


def test_rejects_are_summed_by_reason(spark):
    rejects = spark.createDataFrame(
        [("s", "t", "syntax", after(1)), ("s", "t", "syntax", after(9)), ("s", "t", "type", after(2))],
        "shard string, topic string, reason string, arrival_ts timestamp")
    assert rows(reports.reject_summary(rejects), "day", "reason", "messages", "first_arrival_ts", "last_arrival_ts") == [
        (T0.date(), "syntax", 2, after(1), after(9)), (T0.date(), "type", 1, after(2), after(2))]


def test_retries_count_for_the_producer_that_repeats(spark):
    nan = float("nan")
    records = spark.createDataFrame([
        (1, "p", after(1), "a", 0.0, (9, 0)), (2, "q", after(2), "a", -0.0, (9, 0)), (3, "q", after(3), "a", nan, (9, 0)),
        (4, "q", after(3), "a", nan, (9, 0)), (5, "p", after(4), "a", 0.0, (0, 0)), (6, "p", after(5), "a", 0.0, (0, 0)),
        (7, "p", after(6), "a", 0.0, None), (8, "p", after(3601), "a", 0.0, (9, 0)),
    ], "record_id long, producer string, received_ts timestamp, sensor string, value double, timestamp struct<seconds: long, nanos: int>")
    assert rows(reports.producer_retry_rate(records), "producer", "hour", "records", "retries", "retry_rate") == [
        ("p", T0, 4, 0, 0.0), ("p", after(3600), 1, 1, 1.0), ("q", T0, 3, 2, 2 / 3)]


def test_anomalies_match_a_plain_loop(spark):
    rng, n, k = random.Random(3), 4, 2
    made = [(i, after(rng.randrange(40) * 600), rng.choice("ab"), float(rng.choice([1, 1, 2, 3, 50]))) for i in range(150)]
    made += [(900, after(1), "", 1.0), (901, after(1), "few", 1.0)]
    expected, seen = [], {}
    for msg_id, at, sensor, value in sorted(made, key=lambda r: (r[1], r[0])):
        base = seen.setdefault(sensor, [])[-n:]
        seen[sensor].append(value)
        if sensor and len(base) == n:
            median = sorted(base)[1]
            spread = sorted(abs(v - median) for v in base)[1]
            if abs(value - median) > k * spread:
                expected.append((msg_id, sensor, value, median, spread))
    readings = spark.createDataFrame(made, "msg_id long, arrival_ts timestamp, sensor string, value double")
    assert expected
    assert rows(anomalies.sensor_anomalies(readings, n, k), "msg_id", "sensor", "value", "median", "spread") == sorted(expected)


def test_anomalies_sort_the_values_before_a_reading_only_twice(spark, capsys):
    readings = spark.range(5).selectExpr("string(id) sensor", "id msg_id", "timestamp_seconds(id) arrival_ts", "double(id) value")
    anomalies.sensor_anomalies(readings).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("sort_array(") + plan.count("array_sort(") + plan.count("arraysort(") == 2
