"""Plain log files become events once, however often and under whatever name they are copied. All lines are made up."""

import datetime as dt

from gatewatch.operators.files import CHUNK_LINES, file_lines, log_folder
from gatewatch.plans.events import EVENT_TABLE_SCHEMA, REJECTED_SCHEMA
from gatewatch.plans.ingest import import_files
from gatewatch.sources.tables import SCHEMAS
from handmade import line


def lookups(spark):
    return spark.createDataFrame([], SCHEMAS["api_catalog"]), spark.createDataFrame([], SCHEMAS["allowlist"])


def test_positions_count_bytes_through_all_chunks(spark):
    lines = [f"{i} \u00e9\u6f22" * (i % 3) for i in range(3 * CHUNK_LINES + 7)]
    text = "\n".join(lines) + "\nunfinished"
    at = dt.datetime(2026, 3, 1)
    rows = [(1, at, "gateway_access", "a", text), (1, at, "gateway_access", "b", text), (1, at, "gateway_access", "c", text[:50]),
            (2, at, "gateway_access", "d", None), (3, at, "gateway_access", "e", ""), (4, at, "gateway_access", "f", "unfinished"),
            (5, at, "gateway_access", "g", "\n")]
    found = file_lines(spark.createDataFrame(rows, SCHEMAS["log_files"])).collect()
    want, position = [(5, 0, "")], 0
    for text in lines:
        want.append((1, position, text))
        position += len(text.encode()) + 1
    assert sorted((r.file_id, r.position, r.message) for r in found) == sorted(want)


def test_growing_and_renamed_files_add_only_new_lines(spark, tmp_path):
    folder, out = tmp_path / "logs", str(tmp_path / "tables")
    folder.mkdir()

    def imported():
        result = import_files(log_folder(spark, str(folder), "gateway_access"), *lookups(spark), out).count()
        events = spark.read.schema(EVENT_TABLE_SCHEMA).parquet(f"{out}/events")
        rejected = spark.read.schema(REJECTED_SCHEMA).parquet(f"{out}/rejected")
        assert result == events.count()
        return events.groupBy("ip").count().orderBy("ip").collect(), [tuple(r) for r in rejected.select("value", "reason").collect()]

    first, other = line("1.1.1.1") + "\n", line("2.2.2.2") + "\n"
    (folder / "access.log").write_text(first + first + "  at some.Frame\n" + other[:20])
    want = [("1.1.1.1", 2)], [("  at some.Frame", "field_count")]
    assert imported() == want
    assert imported() == want
    (folder / "access.log.1").write_text(first + first + "  at some.Frame\n" + other)
    want = [("1.1.1.1", 2), ("2.2.2.2", 1)], want[1]
    assert imported() == want
    (folder / "new.log").write_text(other + line("3.3.3.3", latency="-") + "\n")
    events, rejected = imported()
    assert events == [("1.1.1.1", 2), ("2.2.2.2", 2)]
    assert sorted(rejected) == sorted([("  at some.Frame", "field_count"), (line("3.3.3.3", latency="-"), "bad_latency")])
