"""Decoding work is done once per record, however many columns use its result."""

import re

from pyspark.sql import functions as F

from gatewatch.functions.params import query_entries
from gatewatch.functions.columns import agent_tokens, strip_ws
from gatewatch.operators.ingest import EVENT_FIELDS, classify_records, enrich_identities
from gatewatch.sources.tables import SCHEMAS


def _final_plan(df, capsys):
    capsys.readouterr()
    df.explain(True)
    return capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def test_json_line_and_time_are_read_once(spark, capsys):
    records = spark.createDataFrame([], SCHEMAS["log_records"])
    plan = _final_plan(classify_records(records).select("topic", "message", "shipped_at", "ip", "event_time", "reason"), capsys)
    assert len(re.findall(r"parse_?json", plan, re.IGNORECASE)) == 1
    assert len(re.findall(r"split\(", plan)) == 1


def test_each_key_and_value_is_decoded_once(spark, capsys):
    texts = spark.range(1).select(F.col("id").cast("string").alias("raw"))
    plan = _final_plan(texts.select(query_entries(F.col("raw"))), capsys)
    assert len(re.findall(r"url_?decode", plan, re.IGNORECASE)) == 2


def test_lines_are_split_in_generated_code(spark, capsys):
    records = spark.createDataFrame([], SCHEMAS["log_records"])
    plan = _final_plan(classify_records(records), capsys)
    assert "lambda" not in plan and "regexp_replace" not in plan


def test_agents_are_split_once(spark, capsys):
    fields = ", ".join(f"{name} string" for name in EVENT_FIELDS if name != "event_time")
    events = spark.createDataFrame([], f"topic string, event_time timestamp_ntz, {fields}")
    plan = _final_plan(enrich_identities(events).select("udid", "device"), capsys)
    assert len(re.findall(r"split\([^&]*?, ;, -1", plan)) == 1


def test_trimming_and_agent_parts(spark):
    agents = ["App (a; b ;;\tc\n) (d)", "App ((a;b)", "App (a;b", "App a)b", "App ( ; )", "", None]
    rows = spark.createDataFrame([(a,) for a in agents], "agent string").select(agent_tokens(F.col("agent")).alias("t")).collect()
    assert [r.t for r in rows] == [["a", "b", "c"], ["(a", "b"], [], [], [], [], None]
    padded = spark.createDataFrame([(" \t\n\x0b\f\ra b\u00a0 \r",), ("\n \t",), (None,)], "text string")
    assert [r.t for r in padded.select(strip_ws(F.col("text")).alias("t")).collect()] == ["a b\u00a0", "", None]
