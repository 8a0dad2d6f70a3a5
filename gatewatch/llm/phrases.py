"""Mining collocations: phrases whose words occur together far more often than apart.

Texts are cut into chunks, and the words of each chunk become numbers. Frequent words get ids by falling frequency over
the whole corpus, so the pairs of common words lie in few square tiles of a table of all pairs. In such a tile a pair is
its own address, and one dense count takes in all its pairs. The other tiles are sparse and are counted by sorting. Frequent
pairs are then ranked in the same way and take the place of words: two that overlap by a word are a phrase of three.
A phrase can only be frequent if all its parts are, so no frequent phrase is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.session import written

CHUNK_BYTES = 4 << 20
PIECE_BYTES = 1 << 20  # text that is split into words at a time
SIDE = 1024  # words along each side of a tile
DENSE = SIDE * SIDE // 16  # pairs from which a tile is counted by address

FEW_PAIRS = 2_000_000  # up to 48 MB of pairs go to every executor; more are joined by a shuffle

BREAKS = b".,;:!?\n\x0b\x0c\r"
UPPER = bytes(range(65, 91))
FOLD = bytes.maketrans(UPPER + b"\t" + BREAKS, UPPER.lower() + b" " + b"\n" * len(BREAKS))


def chunks_of(data: bytes, size: int) -> Iterator[bytes]:
    """Cut folded text at the first line break after every ``size`` bytes."""
    start = 0
    while start < len(data):
        end = data.find(b"\n", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on in as few bytes each as the largest needs, after a byte that tells how many. Bytes of equal weight lie together."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : len(planes)] = planes.T
    return numbers.view("<i8").ravel()


def numbered_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The different words of each chunk by falling count, and the chunk as numbers of its words from 1; 0 is a break."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for chunk in chunks_of(b"\n".join(t.encode() for t in texts).translate(FOLD), CHUNK_BYTES):
                known = {b"": 0, b"\n": 1}
                parts = []
                for piece in chunks_of(chunk, PIECE_BYTES):
                    number, words = pd.factorize(np.array([b"\n", *piece.replace(b"\n", b" \n ").split(b" ")], dtype=object))
                    number = np.array([known.setdefault(w, len(known)) for w in words])[number]
                    parts.append(number[number > 0])
                number = np.concatenate(parts)
                counts = np.bincount(number, minlength=len(known))[2:]
                order = np.argsort(-counts, kind="stable")
                place = np.zeros(len(known), np.int64)
                place[order + 2] = np.arange(1, len(order) + 1)
                words = [*known][2:]
                yield pd.DataFrame({"lang": [lang], "words": [[words[i].decode() for i in order]], "counts": [counts[order]], "symbols": [packed(place[number])]})


def tile_counts(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each pair of numbers below ``size`` occurs: the keys ``left * size + right`` in order, and their counts."""
    across = size // SIDE + 1
    tile = left // SIDE * across + right // SIDE
    keys, counts = [], []
    for t in np.flatnonzero(np.bincount(tile) >= DENSE):
        inside = tile == t
        count = np.bincount(left[inside] % SIDE * SIDE + right[inside] % SIDE)
        address = np.flatnonzero(count)
        keys.append((t // across * SIDE + address // SIDE) * size + t % across * SIDE + address % SIDE)
        counts.append(count[address])
        left, right, tile = left[~inside], right[~inside], tile[~inside]
    rest = np.unique(left * size + right, return_counts=True)
    key, count = np.concatenate([*keys, rest[0]]), np.concatenate([*counts, rest[1]])
    order = np.argsort(key)
    return key[order], count[order]


def counted(chunk: int, symbols: np.ndarray) -> pd.DataFrame:
    """A chunk of ids with the counts of its pairs of neighbours; 0 is a break."""
    ids, local = np.unique(symbols, return_inverse=True)
    both = (symbols[:-1] > 0) & (symbols[1:] > 0)
    key, n = tile_counts(local[:-1][both], local[1:][both], len(ids))
    left, right = (ids[key // len(ids)], ids[key % len(ids)]) if len(key) else (key, key)
    return pd.DataFrame({"chunk": [chunk], "symbols": [packed(symbols)], "left": [left], "right": [right], "n": [n]})


COUNTED = "chunk long, symbols binary, left array<long>, right array<long>, n array<long>"


def ranked_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the words of each chunk by their ranks and count the pairs."""
    for batch in batches:
        for row in batch.itertuples():
            rank = np.zeros(row.size + 1, np.int64)
            if row.place is not None:
                rank[row.place + 1] = row.id
            yield counted(row.chunk, rank[unpacked(row.symbols)])


def ranked_pairs(chunk: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Replace the pairs of neighbours in one chunk by their ranks in ``known`` and count the pairs of those."""
    if chunk.empty or known.empty:
        return pd.DataFrame()
    symbols = unpacked(chunk["symbols"].iloc[0])
    ids, local = np.unique(symbols, return_inverse=True)
    keys = np.searchsorted(ids, known["left"]) * len(ids) + np.searchsorted(ids, known["right"])
    order = np.argsort(keys)
    keys, rank = keys[order], known["id"].to_numpy()[order]
    pair = local[:-1] * len(ids) + local[1:]
    at = np.searchsorted(keys, pair).clip(max=len(keys) - 1)
    return counted(chunk["chunk"].iloc[0], np.where(keys[at] == pair, rank[at], 0))


def with_rank(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``id``: the place of each row in the given order, from 1. Each range of the order is numbered by itself."""
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    sorted_rows = written(sorted_rows, "ranked").withColumn("range", F.shiftright("row", 33))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sorted_rows.groupBy("range").agg(F.count("*").alias("rows"))
    starts = sizes.select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    in_range = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return sorted_rows.join(starts, "range").withColumn("id", F.col("start") + in_range + 1).drop("row", "range", "start")


def frequent_symbols(found: DataFrame, least: int) -> DataFrame:
    """Rank the pairs that occur ``least`` times or more in all chunks together."""
    totals = found.groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    return with_rank(totals, F.desc("a"), F.asc("left"), F.asc("right"))


def phrase_pairs(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Spell out pairs of overlapping phrases, with the counts of all their beginnings (``heads``) and ends (``tails``)."""
    first = parts.select(F.col("id").alias("left"), "lang", "phrase", F.concat("heads", F.array("a")).alias("heads"))
    second = parts.select(F.col("id").alias("right"), "last", F.concat("tails", F.array("a")).alias("tails"))
    spelled = pairs.join(first, "left").join(second, "right")
    return spelled.withColumn("phrase", F.concat_ws(" ", "phrase", "last"))


def scored(phrases: DataFrame, words: int) -> DataFrame:
    """Add the lowest score of all cuts of phrases of ``words`` words, and the counts ``l`` and ``r`` of the two parts there."""
    cuts = []
    for k in range(1, words):
        head, tail = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(words - k - 1))
        cuts.append(F.struct(head.alias("l"), tail.alias("r"), F.lit(k).alias("k")))
    million = F.expr("1000000 * cast(a as decimal(20, 0)) * a div (cast(cut.l as decimal(20, 0)) * cut.r)")
    each = phrases.withColumn("cut", F.explode(F.array(*cuts))).withColumn("score", million)
    lowest = F.min_by(F.struct("score", "cut.l", "cut.r"), F.struct("score", "cut.k")).alias("lowest")
    return each.groupBy("id", "lang", "phrase", "a").agg(lowest).select("id", "lang", "phrase", "a", "lowest.*")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10,
                 part_of: float = 0.5, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language.

    Letters A to Z are lower-cased. Words are split by spaces and tabs, and no phrase crosses one of ``. , ; : ! ?`` or a line break.
    A phrase of 2 to ``longest`` words that occurs ``least`` times or more (``a``) is cut into two parts with the counts ``l`` and ``r``
    where ``score``, a million times ``a * a / (l * r)`` rounded down, is lowest. Phrases inside a longer one that occurs at
    least ``part_of`` times as often are left out. ``n`` is the number of words of the language.
    Ties in score go to the more frequent phrase, then to the first by its bytes. Null texts are empty, a null language is ``und``,
    repeated rows count each time, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chunks = texts.mapInPandas(numbered_words, "lang string, words array<string>, counts array<long>, symbols binary")
    chunks = written(chunks.withColumn("chunk", F.monotonically_increasing_id()), "numbered-words")
    words = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word"))
    words = words.select("chunk", "lang", "place", F.col("word.words").alias("phrase"), F.col("word.counts").alias("n"))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    totals = words.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    nothing = F.array().cast("array<long>")
    parts = with_rank(totals, F.desc("a"), F.asc("lang"), F.asc("phrase"))
    parts = parts.select("id", "lang", "phrase", "a", F.col("phrase").alias("last"), nothing.alias("heads"), nothing.alias("tails"))

    ranks = words.join(parts.select("lang", "phrase", "id"), ["lang", "phrase"]).groupBy("chunk").agg(F.collect_list(F.struct("place", "id")).alias("m"))
    known = chunks.select("chunk", "symbols", F.size("words").alias("size")).join(ranks, "chunk", "left")
    chunks = known.select("chunk", "symbols", "size", "m.place", "m.id").mapInPandas(ranked_words, COUNTED)

    levels = []
    for length in range(2, longest + 1):
        chunks = written(chunks, "counted-pairs")
        found = chunks.select("chunk", F.inline(F.arrays_zip("left", "right", "n")))
        pairs = frequent_symbols(found, least)
        parts = written(phrase_pairs(pairs, parts), "phrases")
        levels.append((length, parts))
        if length < longest:
            known = pairs.select("left", "right", "id")
            known = F.broadcast(known) if parts.count() <= FEW_PAIRS else known
            # Pairs stay rows until they meet their chunk, so a task holds those of one chunk at a time.
            ranks = found.join(known, ["left", "right"]).select(F.col("chunk").alias("of"), "left", "right", "id").groupBy("of")
            chunks = chunks.select("chunk", "symbols").groupBy("chunk").cogroup(ranks).applyInPandas(ranked_pairs, COUNTED)

    result = None
    for k, (length, phrases) in enumerate(levels):
        rows = scored(phrases, length)
        if k + 1 < len(levels):  # whatever holds a phrase holds it within one more word, at least as often
            longer = levels[k + 1][1]
            around = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("within")).groupBy("id").agg(F.max("within").alias("within"))
            rows = rows.join(around, "id", "left").where(F.col("within").isNull() | (F.col("within") < F.col("a") * part_of)).drop("within")
        result = rows if result is None else result.unionByName(rows)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    best = result.drop("id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
