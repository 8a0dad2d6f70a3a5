"""Text after a JSON object, escapes that are not UTF-8, and sketches over empty texts. All values are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from gatewatch.functions.params import decode_media_query, decode_query
from gatewatch.operators.ingest import classify_records
from gatewatch.operators.profiles import approx_gateway_profile, approx_ip_features, gateway_profile, ip_features
from gatewatch.plans.events import EventStore, topic_events
from gatewatch.sources.tables import SCHEMAS, Tables
from handmade import envelope, line

GOOD = envelope("gateway_access", line("1.1.1.1"))


def test_an_envelope_is_one_object_and_nothing_else(spark):
    values = {
        GOOD: None, f" \n{GOOD}\t": None, f"{GOOD} trailing": "bad_json", f"{GOOD}{GOOD}": "bad_json", f"{GOOD},{GOOD}": "bad_json",
        f"{GOOD},{len(GOOD) + 4}": "bad_json", f"{GOOD}] x": "bad_json", f"[{GOOD}]": "bad_json", "{}": "unknown_type", "{} {}": "bad_json", "7": "bad_json",
    }
    rows = [("gateway_access", 0, i, None, v) for i, v in enumerate(values)]
    got = classify_records(spark.createDataFrame(rows, SCHEMAS["log_records"])).orderBy("kafka_offset").collect()
    assert [r.reason for r in got] == list(values.values())


@pytest.mark.parametrize("raw,want", [
    ("a=%EF%BF%BD", {"a": "�"}), ("a=�%ef%bf%bd", {"a": "��"}), ("a=%EF%BF%BD%FF", {}), ("a=%FF", {}), ("b=1&a=�%E2%82", {}),
    ("a=%E2%82%AC", {"a": "€"}), ("%FF=1&b=2", {}), ("a=%EF%BF%EF%BF%BD", {}),
])
def test_only_valid_utf8_is_decoded(spark, raw, want):
    row = spark.createDataFrame([(raw,)], "q string").select(decode_query(F.col("q")).alias("m"), decode_media_query(F.col("q")).alias("n")).first()
    assert row.m == row.n == want


def test_media_parameters_are_one_object_and_nothing_else(spark):
    rows = [('parameters={"a":1}',), ('parameters={"a":1} x',), ('parameters={"a":1}{"b":2}',)]
    got = spark.createDataFrame(rows, "q string").select(decode_media_query(F.col("q")).alias("m")).collect()
    assert [r.m for r in got] == [{"a": "1"}, {}, {}]


def test_sketched_counts_stay_close_to_exact_ones(spark, data_dir):
    tables = Tables(spark, os.path.join(data_dir, "sf0.01"))
    events = topic_events(EventStore.events(tables), "gateway_access")
    for sketched, exact in ((approx_gateway_profile(events), gateway_profile(events, tables.device_pool)),
                            (approx_ip_features(events), ip_features(events, tables.device_pool))):
        columns = [c for c in sketched.columns if c in ("api_count", "uid_count", "udid_count", "device_count")]
        both = sketched.join(exact.select("window_start", "ip", *[F.col(c).alias(f"exact_{c}") for c in columns]), ["window_start", "ip"]).toPandas()
        assert len(both) == exact.count() > 50
        for c in columns:
            off = (both[c] - both[f"exact_{c}"]).abs()
            small = both[f"exact_{c}"] <= 1
            assert (off[small] == 0).all() and (off <= 0.1 * both[f"exact_{c}"]).all() and (off <= 0.05 * both[f"exact_{c}"]).mean() >= 0.95
