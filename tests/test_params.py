"""Query-string and media-parameter decoding against a plain Python statement of the rules."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatewatch.functions.params import decode_media_query, decode_query

BAD = object()


def _decode_text(text):
    text = text.replace("+", " ")
    out = bytearray()
    i = 0
    while i < len(text):
        if text[i] == "%" and re.fullmatch(r"[0-9A-Fa-f]{2}", text[i + 1:i + 3] or ""):
            out.append(int(text[i + 1:i + 3], 16))
            i += 3
        else:
            out.extend(text[i].encode("utf-8"))
            i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return BAD


def _pieces(raw):
    result = []
    for piece in re.split("[&;]", raw or ""):
        if piece == "":
            continue
        key, value = piece.split("=", 1) if "=" in piece else (piece, None)
        key = _decode_text(key)
        value = None if value is None else _decode_text(value)
        if key is BAD or value is BAD:
            return None
        result.append((key, value))
    return result


def brute_query(raw):
    pieces = _pieces(raw)
    return {} if pieces is None else dict(pieces)


def brute_media(raw):
    pieces = _pieces(raw)
    if pieces is None:
        return {}
    json_values = [v for k, v in pieces if k == "parameters"]
    if not json_values:
        return dict(pieces)
    text = json_values[0]
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        return {}
    if not isinstance(obj, dict):
        return {}
    return {k: (v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))) for k, v in obj.items()}


CASES = [
    "a=1&a=2", "q=a+b%2C", "q=100%", "", "k", "k=", "=v", "a=1;b=2&&c=3", "page=1&page=3",
    "name=%E4%B8%AD%E6%96%87", "x=%FF%FE", "x=%C3", "e=%F0%9F%98%80", "q=a%2Bb", 'q="quoted"', "a=b=c",
    "uid=42&client_type=android&size=2%2C3",
]
MEDIA_CASES = [
    'x=1&parameters={"uid":7}', "parameters={bad", 'parameters=[1,2]', 'parameters={"a":{"b":[1, 2]},"n":null,"s":"t"}',
    'sign=1&parameters={"udid":"abc","media_id":91203,"uid":10000119}', "a=1&b=2",
    'parameters={"uid":1}&parameters={"uid":2}', "parameters", 'parameters={"x":1.50,"y":true}',
]


def _decode_all(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    rows = df.select("i", fn(F.col("raw")).alias("m")).collect()
    return {r.i: dict(r.m) for r in rows}


def test_hand_cases(spark):
    got = _decode_all(spark, CASES, decode_query)
    for i, raw in enumerate(CASES):
        assert got[i] == brute_query(raw), raw


def test_examples_from_the_format():
    assert brute_query("a=1&a=2") == {"a": "2"}
    assert brute_query("q=a+b%2C") == {"q": "a b,"}
    assert brute_query("q=100%") == {"q": "100%"}
    assert brute_query("") == {}


def test_media_cases(spark):
    got = _decode_all(spark, MEDIA_CASES, decode_media_query)
    for i, raw in enumerate(MEDIA_CASES):
        assert got[i] == brute_media(raw), raw
    assert got[0] == {"uid": "7"}
    assert got[1] == {}


TOKENS = ["a", "b", "uid", "=", "&", ";", "%", "%2C", "%2B", "+", "%E4%B8%AD", "%C3", "%A9", "%FF", "é", '"', "1", "0", " "]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TOKENS), max_size=12).map("".join), min_size=1, max_size=20))
def test_random_query_strings(spark, values):
    got = _decode_all(spark, values, decode_query)
    for i, raw in enumerate(values):
        assert got[i] == brute_query(raw), raw
