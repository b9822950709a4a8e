"""MQTT topic filter rules, for literal filters and for filter tables."""

import pytest
from pyspark.sql import functions as F

from relaykit.functions.topics import InvalidTopicFilter, filter_problem, topic_matches
from relaykit.operators import reports as R

TOPICS = ["sensors", "sensors/", "sensors/temperature", "sensors/a/b", "sensorsX", "Sensors/a",
          "alerts/temperature", "$SYS/uptime", "sensors//t", " sensors/a", "sensors/a.b", "sensors/(x)"]

CASES = {
    "sensors/#": {"sensors", "sensors/", "sensors/temperature", "sensors/a/b", "sensors//t", "sensors/a.b",
                  "sensors/(x)"},
    "sensors/+": {"sensors/", "sensors/temperature", "sensors/a.b", "sensors/(x)"},
    "#": set(TOPICS) - {"$SYS/uptime"},
    "+/+": {"sensors/", "sensors/temperature", "Sensors/a", "alerts/temperature", " sensors/a", "sensors/a.b",
            "sensors/(x)"},
    "sensors/+/b": {"sensors/a/b"},
    "sensors//+": {"sensors//t"},
    "sensors/a.b": {"sensors/a.b"},
    "+/temperature/#": {"sensors/temperature", "alerts/temperature"},
    "$SYS/#": {"$SYS/uptime"},
}


def brute_match(topic, flt):
    t, f = topic.split("/"), flt.split("/")
    if f[0] in ("+", "#") and topic.startswith("$"):
        return False
    for i, lv in enumerate(f):
        if lv == "#":
            return True
        if i >= len(t) or (lv != "+" and lv != t[i]):
            return False
    return len(t) == len(f)


@pytest.mark.parametrize("flt", sorted(CASES))
def test_literal_filter(spark, flt):
    df = spark.createDataFrame([(t,) for t in TOPICS], "topic string")
    got = {r.topic for r in df.where(topic_matches(F.col("topic"), flt)).collect()}
    assert got == CASES[flt]
    assert got == {t for t in TOPICS if brute_match(t, flt)}


@pytest.mark.parametrize("flt,reason", [("", "empty"), ("a\x00", "bad_char"), ("a" * 65536, "too_long"),
                                        ("sensors/#/a", "hash_not_last"), ("sensors/a+", "wildcard_in_level"),
                                        ("sensors/te#", "wildcard_in_level"), ("sensors/#/", "hash_not_last"),
                                        (" sensors/#", None), ("sensors//temperature", None), ("#", None)])
def test_filter_validation(spark, flt, reason):
    assert filter_problem(flt) == reason
    df = spark.createDataFrame([(1, flt)], "filter_id bigint, filter_text string")
    row = R.validate_topic_filters(df).collect()[0]
    assert row.reason == reason and row.valid == (reason is None)
    if reason:
        with pytest.raises(InvalidTopicFilter):
            topic_matches(F.col("topic"), flt)


def test_filter_table_matches_brute_force(spark):
    flts = sorted(CASES) + ["sensors/a+", "sensors/#", " sensors/#"]
    filters = spark.createDataFrame([(i, f"c{i}", f, None) for i, f in enumerate(flts)],
                                    "filter_id bigint, consumer string, filter_text string, created_ts timestamp")
    msgs = spark.createDataFrame([(i, t) for i, t in enumerate(TOPICS)] + [(0, TOPICS[0])],
                                 "msg_id bigint, topic string")
    got = {(r.filter_id, r.msg_id) for r in R.match_topic_filters(msgs, filters).collect()}
    want = {(fi, mi) for fi, f in enumerate(flts) if filter_problem(f) is None
            for mi, t in enumerate(TOPICS) if brute_match(t, f)}
    assert got == want
