"""Web pages as WARC records in ZIP packages, written and read by Spark tasks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.archives import members, open_file, read_range, stored_member
from gatewatch.session import scratch_path, written

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.jsonl"
RANGE_BYTES = 1 << 20
RECORD = "urn:x-page:"
DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the headers of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + payload if refers_to is None else http
    target = quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else f"{RECORD}{page_id}"
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{RECORD}{page_id}>", f"WARC-Date: {DATE}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n", 5, mtime=0)


def parse_record(data: bytes) -> dict:
    """The headers of an uncompressed record, with its HTTP headers under ``http`` and its ``payload``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    record = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(record["Content-Length"])].partition(b"\r\n\r\n")
    record["http"] = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return record | {"payload": payload}


def first_pages(pages: DataFrame) -> DataFrame:
    """For each page that repeats an earlier page's payload, the earliest such page (``id``, ``refers_to``)."""
    digests = pages.select("id", F.sha2(F.col("html").cast("binary"), 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(firsts, "digest").where("refers_to < id").select("id", "refers_to").distinct()


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each row, and return the packages' paths (column ``path``).

    Pages whose payload equals that of a page with a smaller id become revisits of the one with the smallest.
    A null text is an empty payload. Each task writes a package of its own under ``folder``, which all executors
    reach. Packages of failed tasks are not in the result.
    """
    system, inner = fs.FileSystem.from_uri(folder)
    system.create_dir(inner)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        if batch is None:
            return
        path = f"{folder}/pages-{uuid4().hex}.wacz"
        target, inside = fs.FileSystem.from_uri(path)
        index, at = [], 0
        with target.open_output_stream(inside) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                while batch is not None:
                    for row in batch.itertuples(index=False):
                        refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                        record = warc_record(row.id, row.url, row.html.encode(), refers_to)
                        member.write(record)
                        index.append((at, len(record)))
                        at += len(record)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(json.dumps({"offset": a, "length": n}) for a, n in index))
        yield pd.DataFrame({"path": [path]})

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    return written(rows.join(first_pages(rows), "id", "left").mapInPandas(write, "path string"), "packages")


def record_ranges(packages: DataFrame) -> DataFrame:
    """Cut each package's records into ranges of about a megabyte by its index."""

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with open_file(path) as file:
                    found = members(file)
                    records, index = stored_member(found, RECORDS), stored_member(found, INDEX)
                    lines = read_range(file, index.start, index.size).decode().splitlines()
                rows, start, end = [], 0, 0
                for entry in map(json.loads, lines):
                    end = entry["offset"] + entry["length"]
                    if end - start >= RANGE_BYTES:
                        rows.append((path, records.start + start, end - start))
                        start = end
                if end > start:
                    rows.append((path, records.start + start, end - start))
                yield pd.DataFrame(rows, columns=["path", "start", "length"])

    return packages.mapInPandas(ranges, "path string, start long, length long")


def read_records(packages: DataFrame) -> DataFrame:
    """Read all records of the packages by range, without unpacking them.

    Returns ``record_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits), and ``payload_bytes``
    and ``payload_digest`` of the full payload. A response whose payload does not match its digest raises an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["record_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
        number = lambda uri: int(uri.strip("<>").removeprefix(RECORD)) if uri else None
        for batch in batches:
            for part in batch.itertuples(index=False):
                with open_file(part.path) as file:
                    left = read_range(file, part.start, part.length)
                rows = []
                while left:
                    unpacked = zlib.decompressobj(31)
                    record = parse_record(unpacked.decompress(left))
                    left = unpacked.unused_data
                    kind, digest = record["WARC-Type"], record["WARC-Payload-Digest"].removeprefix("sha1:")
                    payload = record["payload"] if kind == "response" else None
                    if payload is not None and payload_digest(payload) != digest:
                        raise ValueError(f"{part.path}: the payload of {record['WARC-Record-ID']} is damaged")
                    size = len(payload) if payload is not None else int(record["http"]["Content-Length"])
                    rows.append((number(record["WARC-Record-ID"]), record["WARC-Target-URI"], kind, number(record.get("WARC-Refers-To")), payload, size, digest))
                yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    schema = "record_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
    return record_ranges(packages).repartition(packages.sparkSession.sparkContext.defaultParallelism * 4).mapInPandas(read, schema)


def archived(pages: DataFrame) -> DataFrame:
    """Write the pages to packages under the shared checkpoint folder and read them back."""
    return read_records(write_packages(pages, scratch_path(pages.sparkSession, "packages")))
