"""Small input tables built by the tests, with odd rows on purpose.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from gatewatch.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def envelope(kind, message, shipped="2026-03-01T15:30:10.000Z"):
    body = {"@timestamp": shipped, "type": kind, "message": message, "beat": {"hostname": "h"}}
    return json.dumps(body)


def line(ip, time="2026-03-01 23:30:10", agent="App/1 ( Model/A;udid/d1 )", api="app.view", params="uid=1",
         status="200", latency="12", server="10.0.0.1", method="GET"):
    return "|".join([server, ip, time, method, agent, api, params, status, latency])


def write_tables(spark, folder, records, pool=(), catalog=None, allowlist=None, rules=None, targets=None, progress=()):
    """Write the given rows as ``<table>.parquet`` files under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    base_ts = dt.datetime(2026, 3, 1, 15, 30, 0, tzinfo=UTC)
    log_rows = []
    for i, rec in enumerate(records):
        topic, value = rec[0], rec[1]
        offset = rec[2] if len(rec) > 2 else i
        log_rows.append((topic, 0, offset, base_ts + dt.timedelta(seconds=i), value))
    tables = {
        "log_records": log_rows,
        "device_pool": list(pool),
        "api_catalog": catalog if catalog is not None else [("app.buy", "sensitive"), ("app.login", "login")],
        "allowlist": allowlist if allowlist is not None else [],
        "detection_rules": rules if rules is not None else [],
        "callback_targets": targets if targets is not None else [],
        "batch_progress": list(progress),
        "ip_features_5m": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
