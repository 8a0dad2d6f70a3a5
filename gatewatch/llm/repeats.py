"""Removing passages that an earlier document already holds.

Two texts share a string of 50 bytes exactly if some of their suffixes agree in the first 50 bytes. Suffixes are
sorted into buckets by a cover sample: of the 31 strings of 20 bytes in a string of 50, the one with the least
hash. Equal strings have equal samples wherever they stand, so each bucket is
complete and is compared on its own. Neighbouring suffixes with the same sample are handled as one
stretch of text: long agreements are settled by the hash of the stretch, and only stretches that agree in
part are compared suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.near import BYTE_HASH, ODD, in_batches, mixed
from gatewatch.session import written

LENGTH = 50
SAMPLE = 20
BUCKET = np.uint64(2**64 - 2**24)  # samples that agree in these 40 bits share a bucket; the zeros take no room when rows are sent
FACTORS = mixed(np.arange(101, 109, dtype=np.uint64)) | np.uint64(1)
INVERSE = np.uint64(pow(int(ODD), -1, 2**64))


def joined(left: np.ndarray, right: np.ndarray, gap: int, factor: int) -> np.ndarray:
    """Hashes of strings from those of their first ``gap`` bytes and of the rest."""
    n = max(0, len(right) - gap)
    return left[:n] * FACTORS[factor] + right[gap:]


def suffix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place with 50 bytes ahead: the sample of its string, and the hash of the whole string."""
    h1 = BYTE_HASH[data]
    h2 = joined(h1, h1, 1, 0)
    h4 = joined(h2, h2, 2, 1)
    h8 = joined(h4, h4, 4, 2)
    h16 = joined(h8, h8, 8, 3)
    least = mixed(joined(h16, h4, 16, 4))
    for step in (1, 2, 4, 8, LENGTH - SAMPLE - 15):
        least = np.minimum(least[: max(0, len(least) - step)], least[step:])
    h32 = joined(h16, h16, 16, 5)
    return least, mixed(joined(joined(h32, h16, 32, 6), h2, 48, 7))


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of suffixes of one text with the same sample: text number, first and last suffix, sample and hash of the run's
    text. Also the hash of every suffix's first 50 bytes. Places count through all texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sample, whole = suffix_hashes(data)
    ends = np.cumsum([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[: len(sample)]
    at = np.flatnonzero(np.arange(len(sample)) + LENGTH <= ends[owner]) if len(sample) else np.empty(0, int)
    new = np.r_[True, (np.diff(at) > 1) | (np.diff(owner[at]) > 0) | (sample[at][1:] != sample[at][:-1])][: len(at)]
    first, last = at[new], at[np.r_[new[1:], True][: len(at)]]
    power = np.full(len(data), ODD)
    power[:1] = 1
    np.multiply.accumulate(power, out=power)
    back = np.full(len(data), INVERSE)
    back[:1] = 1
    np.multiply.accumulate(back, out=back)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_HASH[data] * power)])
    text = mixed((sums[last + LENGTH] - sums[first]) * back[first] + (last - first).astype(np.uint64))
    return owner[first], first, last, sample[first], text, whole


def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge stretches that come sorted by sample, text and document.

    Of equal stretches, those outside the first document are covered. The first is partly so, perhaps, if another stretch has
    the same sample. Only the first of the latest equal stretches is remembered, so a passage may occur any number of times.
    """
    last = np.empty((0, 3), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate([last, batch[["sample", "text", "id"]].to_numpy(np.int64)])
        sample, text, ids = rows.T
        new = np.r_[True, (sample[1:] != sample[:-1]) | (text[1:] != text[:-1])]
        first = np.flatnonzero(new)
        covered = np.flatnonzero(ids > ids[first][np.cumsum(new) - 1])
        same = sample[first][1:] == sample[first][:-1]
        partly = first[np.r_[False, same] | np.r_[same, False]]
        last = rows[first[-1:]]
        at = np.r_[covered, partly]
        yield pd.DataFrame({"id": ids[at], "kind": ["covered"] * len(covered) + ["partly"] * len(partly), "key": text[at]})


def settled(entries: DataFrame) -> DataFrame:
    """The verdicts on all stretches; those with one sample meet in one task, in order."""
    order = entries.repartition("sample").sortWithinPartitions("sample", "text", "id")
    return order.mapInPandas(settle, "id long, kind string, key long")


def keys_of(found: pd.Series) -> np.ndarray:
    """The keys of several documents as one array; each is mixed with the number of its document."""
    keys = [np.asarray([] if own is None else own, np.int64).view(np.uint64) + np.uint64(i) * ODD for i, own in enumerate(found)]
    return np.concatenate([*keys, np.empty(0, np.uint64)])


def over_texts(handle: Callable[[pd.DataFrame, list[bytes]], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Run ``handle`` on a few megabytes of text at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in in_batches(batch["text"]):
                with np.errstate(over="ignore"):
                    yield handle(batch.iloc[start : start + len(texts)], texts)

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Returns one row per row of ``docs``: the id, ``n_bytes`` of the whole text as UTF-8, the removed ``spans`` (``start`` and ``stop``,
    in bytes) and the ``kept`` bytes. Strings do not cross documents and are judged on the input. Repeats within
    a document stay. Null texts are empty. Ids are unique. Strings are compared by 64-bit hashes.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    entries = "sample long, text long, id long"

    def scan(part: pd.DataFrame, texts: list[bytes]) -> pd.DataFrame:
        owner, _, _, sample, text, _ = stretches(texts)
        return pd.DataFrame({"sample": (sample & BUCKET).view(np.int64), "text": text.view(np.int64), "id": part["id"].to_numpy(np.int64)[owner]})

    def look_closer(part: pd.DataFrame, texts: list[bytes]) -> pd.DataFrame:
        owner, first, last, _, text, whole = stretches(texts)
        partly = np.isin(text + owner.astype(np.uint64) * ODD, keys_of(part["partly"]))
        at, of = places(first[partly], last[partly])
        string = whole[at].view(np.int64)
        return pd.DataFrame({"sample": string, "text": string, "id": part["id"].to_numpy(np.int64)[owner[partly][of]]})

    def cut(part: pd.DataFrame, texts: list[bytes]) -> pd.DataFrame:
        owner, first, last, _, text, whole = stretches(texts)
        number = owner.astype(np.uint64) * ODD
        covered = np.isin(text + number, keys_of(part["covered"]))
        partly = np.isin(text + number, keys_of(part["partly"]))
        at, of = places(first[partly], last[partly])
        single = at[np.isin(whole[at] + number[partly][of], keys_of(part["suffix"]))]
        bounds = np.cumsum([0, *map(len, texts)])
        change = np.zeros(bounds[-1] + 1, np.int64)
        np.add.at(change, np.concatenate([first[covered], single]), 1)
        np.add.at(change, np.concatenate([last[covered], single]) + LENGTH, -1)
        gone = np.cumsum(change)[:-1] > 0
        result = []
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own = gone[a:b]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
            spans = [{"start": int(x), "stop": int(y)} for x, y in edges]
            result.append((part["id"].iloc[i], b - a, spans, np.frombuffer(texts[i], np.uint8)[~own].tobytes()))
        return pd.DataFrame(result, columns=["id", "n_bytes", "spans", "kept"])

    found = written(settled(rows.mapInPandas(over_texts(scan), entries)), "stretches")
    listed = found.where("kind = 'partly'").groupBy("id").agg(F.collect_list("key").alias("partly"))
    suffixes = settled(rows.join(listed, "id").mapInPandas(over_texts(look_closer), entries)).withColumn("kind", F.lit("suffix"))
    everything = found.unionByName(written(suffixes, "suffixes"))
    kinds = [F.collect_list(F.when(F.col("kind") == k, F.col("key"))).alias(k) for k in ("covered", "partly", "suffix")]
    judged = rows.join(everything.groupBy("id").agg(*kinds), "id", "left")
    schema = "id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return judged.mapInPandas(over_texts(cut), schema).withColumnRenamed("id", id_col)


def places(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the runs from ``first`` to ``last``, and the number of each one's run."""
    n = last - first + 1
    of = np.repeat(np.arange(len(n)), n)
    return first[of] + np.arange(len(of)) - (np.cumsum(n) - n)[of], of
