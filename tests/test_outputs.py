"""Outbox routing, evidence keys, lag alerts and rerun idempotency."""

import datetime as dt
import os
from gatewatch.operators import monitoring as H
from gatewatch.plans import anomaly

INC_SCHEMA = "topic string, window_seconds int, window_start timestamp_ntz, ip string, action string, rule string, site string, reason string"
T0 = dt.datetime(2026, 3, 1, 23, 30)


def _incidents(spark, actions):
    return spark.createDataFrame(
        [("gateway_access", 30, T0, f"1.1.1.{i}", a, "r", "idc-b", "{}") for i, a in enumerate(actions)], INC_SCHEMA
    )


TARGETS = [("edge", "e1", False), ("edge", "e2", True), ("edge", "e2", True), ("login", "l1", False), ("ops", "o1", False)]


def _lines(spark, n):
    rows = [("gateway_access", "9.9.9.9", T0 + dt.timedelta(seconds=i % 3), f"line{i:02d}", "gateway_access", 0, i)
            for i in range(n)]
    return spark.createDataFrame(
        rows, "topic string, ip string, event_time timestamp_ntz, raw string, kafka_topic string, kafka_partition int, kafka_offset long"
    )


def test_a_rerun_posts_only_new_suspects(spark, tmp_path):
    path = str(tmp_path / "outbox")
    targets = spark.createDataFrame([*TARGETS, ("ops", "o2", False), ("ops", "o2", False)], "kind string, endpoint string, discovered boolean")
    rows = [(T0, "1.1.1.1", "{}"), (T0, "1.1.1.2", "{}"), (T0 + dt.timedelta(minutes=5), "1.1.1.1", "{}")]
    for known in (1, 1, 3, 2):
        report = spark.createDataFrame(rows[:known], "start timestamp_ntz, ip string, record string")
        anomaly.post_report(report, targets, path)
    posts = spark.read.parquet(path).select("endpoint", "start", "ip").collect()
    assert sorted(map(tuple, posts)) == sorted((e, start, ip) for e in ("o1", "o2") for start, ip, _ in rows)


def _progress(spark, delays):
    rows = [("detect_fast@b", "run1", i, 2, T0, T0, T0 + dt.timedelta(seconds=i), 1, 5, d) for i, d in enumerate(delays)]
    return spark.createDataFrame(
        rows,
        "job string, run_id string, batch_id long, batch_seconds int, batch_time timestamp, oldest_event_time timestamp, "
        "completed_time timestamp, num_input_rows long, processing_ms long, total_delay_ms long",
    )


def test_delay_of_exactly_ten_batches_is_not_late(spark):
    assert H.lag_alerts(_progress(spark, [20_000, None])).count() == 0


def test_alerts_every_five_hundred_late_batches(spark):
    alerts = H.lag_alerts(_progress(spark, [20_001] * 501)).collect()
    assert sorted(a.late_rank for a in alerts) == [1, 501]
