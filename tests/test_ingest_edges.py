"""Odd records: each rejection reason, identities, devices, allowlist and device gates."""

import datetime as dt
import os

import pytest

from conftest import DATA_DIR
from gatewatch.plans import detection, ingest, profiles
from gatewatch.plans.events import EventStore
from gatewatch.sources.tables import Tables, read_table
from handmade import envelope, line, write_tables

GW = "gateway_access"


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd-records"))
    ios = "Mall_iPhone/7.2 (Model/X; sid/1; ts/2; OS/9;udid/IOS1)"
    records = [
        (GW, envelope(GW, line("1.1.1.1"))),                                   # 0 accepted
        (GW, envelope(GW, "a|b|c|d|e|f|g|h")),                                 # 1 eight fields
        (GW, envelope(GW, line("1.1.1.1", agent="A|B"))),                      # 2 ten fields
        (GW, envelope(GW, line("1.1.1.1", latency="-"))),                      # 3 bad latency
        (GW, envelope("order_audit", line("1.1.1.1"))),                        # 4 unknown type
        (GW, '{"type": "gateway_access", "message": "trunc'),                  # 5 truncated
        (GW, "[1, 2]"),                                                        # 6 array
        (GW, "   "),                                                           # 7 blank
        (GW, None),                                                            # 8 null
        (GW, '{"type": "gateway_access", "message": 7}'),                      # 9 message not text
        (GW, envelope(GW, line("1.1.1.1", time="2026-03-01 15:30:10"))),       # 10 UTC clock
        (GW, envelope(GW, line("1.1.1.1", time="20260301233010"))),            # 11 compact time
        (GW, envelope(GW, line("1.1.1.1", time="-"))),                         # 12 bad time
        (GW, envelope(GW, line("1.1.1.1", latency=" 3.5\t"))),                 # 13 padded latency
        (GW, envelope(GW, line("2.2.2.2", agent="App ( udid/a )"))),           # 14
        (GW, envelope(GW, line("2.2.2.3", agent="App ( Udid/a )"))),           # 15
        (GW, envelope(GW, line("2.2.2.4", agent="App ( UDID/a )"))),           # 16
        (GW, envelope(GW, line("2.2.2.5", agent=ios))),                        # 17
        (GW, envelope(GW, line("2.2.2.6", agent="mall/nodejs", params="udid=web1&uid=5"))),  # 18
        ("media_access", envelope("media_access", line("3.3.3.3", params='x=1&parameters={"uid":7,"udid":"m1"}'))),  # 19
        (GW, envelope(GW, line("1.1.1.1")), 0),                                # 20 redelivery of offset 0
    ]
    return write_tables(spark, folder, records, allowlist=[("10.88.0.0", "subnet"), ("9.9.9.9", "exact"),
                                                           ("9.9.9.9", "probe"), ("::1", "exact")])


def test_rejection_reasons(spark, odd_tables):
    got = {r.kafka_offset: r.reason for r in ingest.rejected_records(spark, odd_tables).collect()}
    assert got == {1: "field_count", 2: "field_count", 3: "bad_latency", 4: "unknown_type", 5: "bad_json",
                   6: "bad_json", 7: "blank", 8: "blank", 9: "no_message", 10: "bad_time", 12: "bad_time"}


def test_accepted_and_rejected_cover_every_position_once(spark, odd_tables):
    accepted = {r.kafka_offset for r in ingest.parse_access_log(spark, odd_tables).collect()}
    rejected = {r.kafka_offset for r in ingest.rejected_records(spark, odd_tables).collect()}
    positions = {r.kafka_offset for r in ingest.log_source(spark, odd_tables).collect()}
    assert not accepted & rejected
    assert accepted | rejected == positions


def test_fields_are_trimmed_and_typed(spark, odd_tables):
    rows = {r.kafka_offset: r for r in ingest.parse_access_log(spark, odd_tables).collect()}
    assert rows[13].latency == 3.5
    assert rows[11].event_time == dt.datetime(2026, 3, 1, 23, 30, 10)


def test_identities(spark, odd_tables):
    ids = {r.kafka_offset: r for r in ingest.extract_identities(spark, odd_tables).collect()}
    assert ids[14].udid == "a"
    assert ids[15].udid == "a"
    assert ids[16].udid == ""
    assert ids[17].udid == "IOS1"
    assert (ids[18].udid, ids[18].uid) == ("web1", "5")
    assert (ids[19].uid, ids[19].udid, ids[19].client_type) == ("7", "m1", "")


def test_ios_fingerprint_drops_session_tokens(spark, odd_tables):
    dev = {r.kafka_offset: r.device for r in ingest.device_fingerprints(spark, odd_tables).collect()}
    assert dev[17] == "Model/X;OS/9;udid/IOS1;"
    assert dev[14] == "App ( udid/a )"


def test_media_parameters_replace_the_map(spark, odd_tables):
    rows = {r.kafka_offset: dict(r.params) for r in ingest.decode_media_params(spark, odd_tables).collect()}
    assert rows[19] == {"uid": "7", "udid": "m1"}


def test_allowlist_probe_wins_and_ipv6_has_no_subnet(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [
        (GW, envelope(GW, line(ip))) for ip in ["9.9.9.9", "10.88.3.4", "::1", "2001:db8::7", "10.89.0.1"]
    ], allowlist=[("10.88.0.0", "subnet"), ("9.9.9.9", "exact"), ("9.9.9.9", "probe"), ("::1", "exact"),
                  ("::1", "exact")])
    flags = {r.ip: r.allowlisted for r in ingest.flag_allowlisted(spark, folder).collect()}
    assert flags == {"9.9.9.9": False, "10.88.3.4": True, "::1": True, "2001:db8::7": False, "10.89.0.1": False}


def test_device_gate_and_uid_rules(spark, tmp_path):
    # Seven requests from one IP with two unknown devices and only blank or zero uids.
    records = []
    for i in range(7):
        udid = "u1" if i % 2 else "u2"
        uid = "" if i % 2 else "0"
        records.append((GW, envelope(GW, line("5.5.5.5", agent=f"App ( udid/{udid} )", params=f"uid={uid}"))))
    folder = write_tables(spark, str(tmp_path), records)
    prof = profiles.gateway_profile(spark, folder).collect()
    assert len(prof) == 1
    assert (prof[0].udid_count, prof[0].unknown_udid_count, prof[0].uid_count) == (2, 0, 2)
    feat = profiles.ip_features(spark, folder).collect()
    assert (feat[0].unknown_udid_count, feat[0].uid_count, feat[0].udids_per_uid) == (2, 0, None)


def test_activity_gate_is_strict(spark, tmp_path):
    records = [(GW, envelope(GW, line("6.6.6.6"))) for _ in range(5)]
    records += [(GW, envelope(GW, line("7.7.7.7"))) for _ in range(6)]
    folder = write_tables(spark, str(tmp_path), records)
    assert {r.ip for r in profiles.active_ips(spark, folder).collect()} == {"7.7.7.7"}


def test_rules_first_match_and_nulls(spark, tmp_path):
    records = [(GW, envelope(GW, line("8.8.8.8", api="app.buy"))) for _ in range(40)]
    rules = [
        ("gateway_access", "block", None, 2, "udid_count > 0"),
        ("gateway_access", "block", None, 1, "REQUESTS > 30 AND Sensitive_Pct > 90"),
        ("gateway_access", "block", None, 0, "no_such_column > 1"),
        ("gateway_access", "block", 30, 3, "CAST(NULL AS BOOLEAN)"),
        ("gateway_access", "alert", 30, 1, "requests > 1"),
    ]
    folder = write_tables(spark, str(tmp_path), records, rules=rules)
    blocks = detection.gateway_blocks(spark, folder).collect()
    assert [b.rule for b in blocks] == ["REQUESTS > 30 AND Sensitive_Pct > 90"]
    alerts = detection.gateway_alerts(spark, folder).collect()
    assert [a.action for a in alerts] == ["alert"]


def test_new_input_in_the_same_session_is_ingested(spark, tmp_path):
    for name in ("log_records", "api_catalog", "allowlist"):
        read_table(spark, os.path.join(DATA_DIR, "sf0.001"), name).limit(50).write.parquet(str(tmp_path / f"{name}.parquet"))
    first = EventStore.location(Tables(spark, str(tmp_path)))
    assert EventStore.location(Tables(spark, str(tmp_path))) == first
    read_table(spark, os.path.join(DATA_DIR, "sf0.001"), "log_records").limit(9).write.mode("append").parquet(str(tmp_path / "log_records.parquet"))
    assert EventStore.location(Tables(spark, str(tmp_path))) != first
