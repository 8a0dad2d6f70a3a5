"""Packing tokenized documents into sequences of fixed length.

Groups of documents are packed by best-fit decreasing. Dual feasible
functions give a lower bound of each group's number of sequences. A group that meets
its bound is done. The others keep their full sequences, exchange the
documents of the rest and pack again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.tables import with_fields
from gatewatch.session import written

CAPACITY = 2048
GROUP_PIECES = 20_000
ROUNDS = 4
END = 0

# How byte-level BPE vocabularies split text before merging.
LONG_SPACE = re.compile(r"\s{500}")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_level_encoder(tokenizer_file: str):
    """An encoder for a byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    tiktoken gives the same ids several times faster. A special token that a text spells out gets its own id.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def plain_reader(tokenizer_file: str):
    """The slower ``tokenizers`` reader of the same file."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def token_ids(text: str, tokenizer_file: str) -> list[int]:
    """The ids of a whole text. Very long runs of white space exceed what tiktoken's splitting can take, so the plain reader gets those texts."""
    if LONG_SPACE.search(text):
        return plain_reader(tokenizer_file).encode(text, add_special_tokens=False).ids
    return byte_level_encoder(tokenizer_file).encode(text, allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with id 0, and cut those longer than ``capacity``.

    Returns a row per piece: the id, ``piece`` from 0, ``start`` in its document, ``length``
    and ``ids`` as little-endian unsigned 32-bit numbers. Of a document that is cut, only the first piece
    may be shorter than ``capacity``. A null or empty text is the end token alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = np.array([*token_ids(text or "", tokenizer_file), END], "<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc, piece, start, end - start, ids[start:end].tobytes()))
                    size += end - start
                if size > 1 << 21:
                    yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = "id long, piece int, start long, length long, ids binary"
    return rows.mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there: longest first, each where the least room is left."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some sequence has room for exactly r
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            bin_no = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_no, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = bin_no, capacity - room
        by_room[room - need].append(bin_no)
        rooms |= 1 << (room - need)
    return sequence, offset


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound of the number of sequences, from two families of dual feasible functions."""
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    # For each limit: pieces that leave less room than it count as full, pieces below it count as nothing.
    n_from, sum_from = count[::-1].cumsum()[::-1], (count * size)[::-1].cumsum()[::-1]
    limit = np.arange(1, capacity // 2 + 1)
    above = capacity - limit + 1
    best = int((-(-(n_from[above] * capacity + sum_from[limit] - sum_from[above]) // capacity)).max(initial=0))
    for k in range(1, 21):  # rounding sizes to k-ths of a sequence
        whole = (k + 1) * size % capacity == 0
        parts = np.where(whole, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((count * parts).sum()) // (k * capacity)))
    return max(best, -(-int(sum_from[0]) // capacity))


def packer(capacity: int, turn: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one group and marks the pieces that need no further turn."""

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        order = np.lexsort([group["pack_key"].to_numpy(), -lengths])
        group, lengths = group.iloc[order], lengths[order]
        sequence, offset = best_fit_decreasing(lengths, capacity)
        room = capacity - np.bincount(sequence, lengths).astype(int)
        certified = len(room) <= least_sequences(lengths, capacity)
        settled = np.full(len(group), True) if last or certified else (room <= capacity // 256)[sequence]
        number = (turn << 56) + (int(key[0]) << 28) + sequence
        return group.assign(sequence_id=number, offset=offset, settled=settled).drop(columns=["pack_key", "pack_group"])

    return place


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES, rounds: int = ROUNDS) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset`` to the columns of ``pieces``.

    ``length`` is from 1 to ``capacity``. Sequences have no gaps and start at offset 0. Groups are drawn
    by the hash of all columns, so equal rows are packed as separate pieces. Columns named like those that
    it adds are replaced.
    """
    left = pieces.drop("sequence_id", "offset", "settled")
    columns = left.columns
    done = []
    for turn in range(rounds):
        n = left.count()
        if not n and done:
            break
        groups = max(1, -(-n // group_pieces))

        keyed = left.withColumn("pack_key", F.xxhash64(F.lit(turn), *columns))
        keyed = keyed.withColumn("pack_group", F.pmod("pack_key", F.lit(groups)))
        schema = with_fields(left.schema, "sequence_id long, offset long, settled boolean")
        placed = written(keyed.groupBy("pack_group").applyInPandas(packer(capacity, turn, turn == rounds - 1), schema), f"packed-{turn}")
        done.append(placed.where("settled").drop("settled"))
        left = placed.where("not settled").select(columns)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents with their token ``ids``, each with its ``sequence_id`` and ``offset``.

    The rows of one sequence, in order of offset, are a training example. Rows that repeat an id are packed
    separately. Only lengths take part in the packing; the ids are moved once.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity, id_col, text_col)
    pieces = written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select("row", "length"), capacity).drop("length"), "row").drop("row")
