"""Near-duplicate documents by DartMinHash signatures.

Every shingle owns a strip of a plane: its weight wide and endlessly high. Darts fall on the plane at
places that depend on the shingle's hash alone, one per unit of area on average. Each dart belongs to one of
the signature's coordinates, and the lowest dart in a document's strips is its value there. Two documents agree
in a coordinate with a probability equal to their weighted Jaccard similarity. Heights beyond those that a
document needs are never looked at, so a signature costs about as much as reading the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.operators.components import connected_components
from gatewatch.llm.tables import with_fields
from gatewatch.session import written

WORDS = 5
SIMILARITY = 0.8
BANDS = 16
BAND_SIZE = 5
COMPANY = 4096  # a leader's text is sent once for so much company
USUAL = 4  # a shingle is usual in a group if more than one in so many of its documents have it
BATCH_BYTES = 1 << 18  # arrays for so much text stay in the processor's cache

ODD = np.uint64(0x9E3779B97F4A7C15)
STEPS = np.arange(256, dtype=np.uint64) * ODD
POISSON = np.cumsum([np.exp(-1) / np.prod(np.arange(1, n + 1)) for n in range(16)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASH = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * ODD)


def shingles(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, each with the number of its text.

    Words are separated by ASCII white space. A text with fewer words has one shingle of all its
    words, and a blank one has none. Repeated shingles are returned repeatedly.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    # A word's hash is a polynomial in its bytes; its place in the data is divided out.
    power = np.full(len(data), ODD)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_HASH[data] * power)])
    back = np.full(len(data), np.uint64(pow(int(ODD), -1, 2**64)))
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    word = mixed((sums[end] - sums[start]) * back[start])
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
    n = len(word)
    total = np.zeros(n, np.uint64)
    for k in range(words):
        own = owner[k:] == owner[: n - k] if k < n else np.empty(0, bool)
        total[: max(0, n - k)] += np.where(own, mixed(word[k:] + STEPS[k]), np.uint64(0))
    first = np.diff(owner, prepend=-1) > 0
    whole = np.zeros(n, bool)
    whole[: max(0, n - words + 1)] = owner[words - 1 :] == owner[: max(0, n - words + 1)]
    return owner[first | whole], mixed(total[first | whole])


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """One signature of ``size`` numbers for each weighted set.

    Each element is given by its set's number, its hash and its weight above 0. An element that
    is repeated counts once, with its largest weight. Sets without elements get zeros.
    """
    signatures = np.zeros((n_sets, size), np.uint32)
    todo, turn = np.bincount(owner, minlength=n_sets) > 0, 0
    while todo.any():
        mine = todo[owner]
        owner, element, weight = owner[mine], element[mine], weight[mine]
        if turn == 1:  # what is left often repeats few elements; their copies would only hit the same places
            order = np.lexsort([-weight, element, owner])
            owner, element, weight = owner[order], element[order], weight[order]
            new = np.r_[True, (np.diff(owner) != 0) | (element[1:] != element[:-1])]
            owner, element, weight = owner[new], element[new], weight[new]
        if turn < 2:
            mass = np.bincount(owner, weight, n_sets)
            height = size * (np.log(size) + 4) / np.where(mass > 0, mass, 1)
        o, e, w = owner, element, weight
        high, wide = np.ceil(height[o]).astype(np.int64), np.ceil(w).astype(np.int64)
        cells = high * wide
        at = np.repeat(np.arange(len(o)), cells)
        number = np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells)
        row, column = np.divmod(number, wide[at]) if (wide > 1).any() else (number, np.zeros_like(number))
        cell = mixed(e[at] + mixed(row.astype(np.uint64) * ODD + column.astype(np.uint64)))
        darts = np.searchsorted(POISSON, (cell >> np.uint64(11)) * 2.0**-53)
        of = np.repeat(np.arange(len(at)), darts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mixed(cell[of] + (nth.astype(np.uint64) + np.uint64(1)) * ODD)
        rank = row[of] + (dart >> np.uint64(32)) * 2.0**-32
        across = column[of] + (mixed(dart) >> np.uint64(11)) * 2.0**-53
        at = at[of]
        hit = (rank <= height[o[at]]) & (across < w[at])
        dart, rank, slot = dart[hit], rank[hit], o[at[hit]] * size + (dart[hit] & np.uint64(0xFFFF)).astype(np.int64) % size
        lowest = np.full(n_sets * size, np.inf)
        np.minimum.at(lowest, slot, rank)
        best = np.flatnonzero(rank == lowest[slot])[::-1]  # of equal ranks, the first is written last and stays
        values = np.zeros(n_sets * size, np.uint32)
        values[slot[best]] = (mixed(dart[best]) >> np.uint64(32)).astype(np.uint32)
        full = todo & np.isfinite(lowest).reshape(n_sets, size).all(1)
        signatures[full] = values.reshape(n_sets, size)[full]
        todo &= ~full
        height *= 2
        turn += 1
    return signatures


def in_batches(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in runs of a few megabytes, each with the place of its first text."""
    run, size, start = [], 0, 0
    for i, text in enumerate(texts):
        run.append((text or "").encode())
        size += len(run[-1])
        if size >= BATCH_BYTES:
            yield start, run
            run, size, start = [], 0, i + 1
    if run:
        yield start, run


def band_keys(docs: DataFrame, bands: int = BANDS, band_size: int = BAND_SIZE, words: int = WORDS) -> DataFrame:
    """Hashes of the bands of every document's signature (columns ``id`` and ``bands``); blank texts have none."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in in_batches(batch["text"]):
                owner, element = shingles(texts, words)
                signature = dart_signatures(owner, element, np.ones(len(owner)), len(texts), bands * band_size)
                key = np.zeros((len(texts), bands), np.uint64)
                for k in range(band_size):
                    key = mixed(key + signature[:, k::band_size] + STEPS[k + 1])
                key = mixed(key + STEPS[:bands]).view(np.int64)
                some = np.bincount(owner, minlength=len(texts)) > 0
                ids = batch["id"].to_numpy()[start : start + len(texts)]
                yield pd.DataFrame({"id": ids[some], "bands": list(key[some])})

    return docs.mapInPandas(sketch, "id long, bands array<long>")


def overlaps(texts: list[bytes], leader: np.ndarray, words: int) -> pd.DataFrame:
    """Compare each text with the one at its place in ``leader``, by their distinct shingles. Leaders stand before their followers and name themselves.

    Gives the number of shingles of the leader (``size_a``) and of the text (``size_b``), of those in both (``common``), and those that
    only the text has (``added``).
    """
    owner, element = shingles(texts, words)
    order = np.lexsort([owner, element, leader[owner]])
    owner, element = owner[order], element[order]
    new = np.r_[True, (np.diff(owner) != 0) | (element[1:] != element[:-1])][: len(owner)]
    owner, element = owner[new], element[new]
    group = leader[owner]
    start = np.r_[True, (np.diff(group) != 0) | (element[1:] != element[:-1])][: len(owner)]
    led = owner[start][np.cumsum(start) - 1] == group  # a leader is the first that has a shingle, if it has it
    size = np.bincount(owner, minlength=len(texts))
    common = np.bincount(owner[led], minlength=len(texts))
    alone = np.argsort(owner[~led], kind="stable")
    added = np.split(element[~led][alone].view(np.int64), np.cumsum(size - common))[: len(texts)]
    return pd.DataFrame({"common": common, "size_a": size[leader], "size_b": size, "added": added})


def pair_overlaps(pairs: DataFrame, texts: DataFrame, words: int = WORDS) -> DataFrame:
    """Add the columns of ``overlaps`` to pairs of ids ``a`` and ``b``; ``added`` is left empty where ``more`` is false.

    All pairs with one ``a`` and one ``part`` are compared in one task, which gets the text of ``a`` once.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = b""  # the leader that the rows before ended with
        for batch in batches:
            for start, run in in_batches(batch["text"]):
                rows = batch.iloc[start : start + len(run)].drop(columns="text").reset_index(drop=True)
                leads = (rows["a"] == rows["b"]).to_numpy()
                leader = np.maximum.accumulate(np.r_[0, np.where(leads, np.arange(1, len(run) + 1), 0)])
                run = [last, *run]
                found = overlaps(run, leader, words).iloc[1:].reset_index(drop=True)
                found["added"] = found["added"].where(rows["more"], None)
                last = run[leader[-1]]
                yield pd.concat([rows, found], axis=1)[~leads]

    others = [F.first(c).alias(c) for c in pairs.columns if c not in ("a", "b", "part")]
    leaders = pairs.groupBy("a", "part").agg(F.first("a").alias("b"), *others)
    sides = pairs.unionByName(leaders).join(texts.toDF("b", "text"), "b")
    sides = sides.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
    return sides.mapInPandas(compare, with_fields(sides.drop("text").schema, "common long, size_a long, size_b long, added array<long>"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """Put documents that are near-duplicates of each other, directly or through others, into one class.

    Returns one row per row of ``docs``: the id, ``class_id`` (the smallest id in the class), and ``kept``, true for that
    document. Equal texts are always in one class, blank and null ones included. Different texts are linked if the
    Jaccard similarity of their shingles reaches ``similarity``. Rows that repeat an id share its outcome.

    Documents that share a band meet in a bucket. The one that has the most company in all its buckets leads there,
    and is compared with all others. Its shingles and those that are usual in the group form a core. Two documents that
    are not both similar to the leader can only be similar to each other if they share shingles outside the core, so they meet
    again in a bucket of such a shingle, or if both have enough of the core, which their counts tell.
    A bucket of a thousand copies thus takes about a thousand comparisons, and no links are lost.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blank = F.trim(F.translate("text", "\t\n\x0b\f\r", "     ")) == ""
    content = F.when(blank, F.lit("")).otherwise(F.sha2("text", 256))
    digests = written(rows.select("id", content.alias("content")), "digests")
    firsts = written(digests.groupBy("content").agg(F.min("id").alias("first")), "distinct-texts")

    keys = written(band_keys(rows, words=words), "bands")
    distinct = keys.join(firsts.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    members = distinct.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    company = F.sum("n").over(Window.partitionBy("id"))
    members = members.join(shared, "bucket").select("bucket", "id", F.col("id").alias("class_id"), company.alias("company"))
    members = written(members, "buckets")
    company = written(members.select("id").distinct(), "bucket-ids")  # Spark knows the size of a written table, and can spare the texts a shuffle
    texts = written(rows.join(company, "id", "left_semi").dropDuplicates(["id"]), "bucket-texts")

    links = None
    part = similarity / (1 + similarity)  # of the shingles of two similar documents, those that they share, at least
    while not members.isEmpty():
        first = F.max_by(F.struct("id", "class_id", "company"), F.struct("company", -F.col("id"))).alias("first")
        leaders = members.groupBy("bucket").agg(first, (F.count("*") > 2).alias("more"))
        met = members.join(leaders, "bucket").where(F.col("id") != F.col("first.id"))
        pairs = met.groupBy(F.col("first.id").alias("a"), F.col("id").alias("b")).agg(
            F.min("first.class_id").alias("class_a"), F.min("class_id").alias("class_b"), F.max("company").alias("company"), F.max("more").alias("more"),
            F.pmod(F.xxhash64(F.col("id")), F.ceil(F.max("first.company") / COMPANY)).alias("part"),
        )
        pairs = written(pairs.where("more or class_a <> class_b"), "pairs")
        pairs = written(pair_overlaps(pairs, texts, words), "overlaps")
        similar = F.col("common") >= part * (F.col("size_a") + F.col("size_b")) - 1e-6
        found = pairs.where(similar).select("a", "b")
        links = found if links is None else links.union(found)

        rest = pairs.where("more").withColumn("class_id", F.when(similar, F.col("class_a")).otherwise(F.col("class_b")))
        ends = F.min("class_id").alias("low"), F.max("class_id").alias("high")
        rest = rest.join(rest.groupBy("a").agg(*ends, F.count("*").alias("n")).where("low <> high").select("a", "n"), "a")
        rest = rest.select("a", "n", F.col("b").alias("id"), "class_id", "company", "common", F.col("size_b").alias("size"), "added", similar.alias("similar"))
        rest = written(rest, "undecided")
        if rest.isEmpty():
            break
        each = rest.select("a", "n", "id", "class_id", "company", F.explode("added").alias("shingle"))
        counts = each.groupBy("a", "shingle").agg(*ends, (F.count("*") > F.first("n") / USUAL).alias("usual"), F.count("*").alias("m")).where("m > 1")
        each = each.join(counts, ["a", "shingle"])
        again = each.where("not usual and low <> high").select(F.xxhash64("a", "shingle").alias("bucket"), "id", "class_id", "company")
        usual = each.where("usual").groupBy("a", "id").agg(F.count("*").alias("usual"))
        rest = rest.drop("added").join(usual, ["a", "id"], "left").withColumn("common", F.col("common") + F.coalesce("usual", F.lit(0)))
        one = F.struct("id", "class_id", "company", "common", "size")
        apart = rest.where(~F.col("similar") & (F.col("common") >= similarity * F.col("size") - 1e-6)).select("a", one.alias("x"))
        enough = F.least("x.common", "y.common") >= part * (F.col("x.size") + F.col("y.size")) - 1e-6
        kept = apart.join(rest.select("a", one.alias("y")), "a").where((F.col("x.class_id") != F.col("y.class_id")) & enough)
        kept = kept.select(F.xxhash64(F.least("x.id", "y.id"), F.greatest("x.id", "y.id")).alias("bucket"), F.explode(F.array("x", "y")).alias("one"))
        kept = kept.select("bucket", "one.id", "one.class_id", "one.company").distinct()
        members = written(again.union(kept), "buckets")

    result = digests.join(firsts, "content").select("id", "first")
    if links is not None:
        classes = connected_components(written(links, "links")).toDF("first", "new_class")
        result = result.join(classes, "first", "left")
        result = result.select("id", F.coalesce("new_class", "first").alias("first"))
    return result.select(F.col("id").alias(id_col), F.col("first").alias("class_id"), (F.col("id") == F.col("first")).alias("kept"))
