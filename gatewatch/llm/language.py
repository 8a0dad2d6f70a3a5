"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: for every context of up to three bytes
that the training texts hold often enough, how often each byte followed. A byte
that a context has not seen costs an escape and is then coded by the next
shorter context. The trees are frozen after training, and a text belongs to the language
whose tree codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 3
START = b"\n" * ORDER
PIECE = 1 << 20
UNIT = 1024  # code lengths are held in 1/1024 bits
LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModels:
    """Frozen context trees of several languages over one common set of contexts."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; bytes that no training text holds share the last one
    context: np.ndarray  # three symbols, as a number -> the longest known context
    bits: np.ndarray  # context, next symbol, language -> code length

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's tree needs for each whole text."""
        total = np.zeros((len(texts), len(self.languages)))
        pieces, owners, size = [], [], 0
        for i, text in enumerate(texts):
            data = START + text
            for at in range(0, len(text), PIECE):
                pieces.append(data[at : at + PIECE + ORDER])
                owners.append(i)
                size += len(pieces[-1])
                if size >= PIECE:
                    np.add.at(total, owners, self._piece_lengths(pieces))
                    pieces, owners, size = [], [], 0
        if pieces:
            np.add.at(total, owners, self._piece_lengths(pieces))
        return total

    def _piece_lengths(self, pieces: list[bytes]) -> np.ndarray:
        """Bits of each piece without its first three bytes, which are context."""
        n = len(self.symbol_counts)
        s = self.symbol[np.frombuffer(b"".join(pieces), np.uint8)]
        context = self.context[(s[:-3] * n + s[1:-2]) * n + s[2:-1]]
        bits = self.bits[context * n + s[3:]]
        starts = np.cumsum([0] + [len(p) for p in pieces[:-1]])
        for k in range(1, ORDER + 1):  # positions whose context reaches into the piece before
            bits[starts[1:] - k] = 0
        return np.add.reduceat(bits, starts, axis=0, dtype=np.int64) / UNIT

    @property
    def symbol_counts(self) -> range:
        return range(int(self.symbol.max()) + 1)


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs in the texts of each language (columns ``lang``, ``text``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                data = np.frombuffer(b"".join(START + t.lower().encode() for t in texts), np.uint8).astype(np.int64)
                gram, n = np.unique(((data[:-3] * 256 + data[1:-2]) * 256 + data[2:-1]) * 256 + data[3:], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    return docs.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        sample_docs: int = 1500, least_count: int = 12) -> LanguageModels:
    """Learn the trees from whole labelled texts.

    Of each language, at most ``sample_docs`` documents are used, picked by the hash of
    their ids; this bounds the model and the counts that reach the driver. A context of three
    bytes that occurs fewer than ``least_count`` times gives way to a shorter one.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("key")
    )
    # Keys are uniform, so the first of a language are in a share of them that its number of documents tells.
    # Only about twice as many as needed are moved and ranked. The table of shares has one row per language, as the model does.
    shares = labelled.groupBy("lang").agg((F.lit(2.0 * sample_docs) / F.count("*")).alias("share"))
    early = labelled.join(F.broadcast(shares), "lang").where(F.col("key") / F.lit(2.0**64) + 0.5 <= F.col("share"))
    pick = F.row_number().over(Window.partitionBy("lang").orderBy("key", "text"))
    sample = early.withColumn("pick", pick).where(F.col("pick") <= sample_docs)
    counts = gram_counts(sample.select("lang", "text")).toPandas()
    languages = sorted(counts["lang"].unique())
    gram = counts["gram"].to_numpy()
    digits = np.stack([gram >> 24, gram >> 16 & 255, gram >> 8 & 255, gram & 255])
    seen = np.unique(digits).astype(int)
    n = len(seen) + 1
    symbol = np.full(256, n - 1, np.int32)
    symbol[seen] = np.arange(n - 1)
    a, b, c, d = symbol[digits].astype(np.int64)
    lang = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    times = counts["n"].to_numpy(dtype=float)

    often = np.bincount((a * n + b) * n + c, times, n**3) >= least_count
    long_contexts = np.flatnonzero(often)
    # Contexts in order: the empty one, one byte, two bytes, and the frequent ones of three.
    first = np.array([0, 1, 1 + n, 1 + n + n * n])
    context = (first[2] + np.arange(n**3) % (n * n)).astype(np.int32)
    context[long_contexts] = first[3] + np.arange(len(long_contexts))
    bits = np.empty((first[3] + len(long_contexts), n, len(languages)), np.uint16)
    for k in range(len(languages)):
        own = lang == k
        table = lambda key, size: np.bincount(key[own] * n + d[own], times[own], size * n).reshape(size, n)
        unseen_bytes = max(1, 256 - (n - 1))
        uniform = np.full((1, n), 1 / 256)
        uniform[0, -1] = unseen_bytes / 256
        p0 = with_escape(table(np.zeros_like(d), 1), uniform)
        p1 = with_escape(table(c, n), np.repeat(p0, n, 0))
        p2 = with_escape(table(b * n + c, n * n), np.tile(p1, (n, 1)))
        place = np.searchsorted(long_contexts, (a * n + b) * n + c).clip(max=max(0, len(long_contexts) - 1))
        kept = own & often[(a * n + b) * n + c]
        seen3 = np.bincount(place[kept] * n + d[kept], times[kept], len(long_contexts) * n).reshape(-1, n)
        p3 = with_escape(seen3, p2[long_contexts % (n * n)])
        p = np.concatenate([p0, p1, p2, p3])
        p[:, -1] /= unseen_bytes
        bits[:, :, k] = np.minimum(-np.log2(p) * UNIT, 65535).round()
    return LanguageModels(languages, symbol, context, bits.reshape(len(bits) * n, len(languages)))


def with_escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the next symbol in each context (a row).

    As many escapes are counted as there are different symbols seen. Their share goes
    to the unseen symbols, as likely among each other as in the shorter context.
    """
    seen = counts > 0
    kinds = seen.sum(1, keepdims=True)
    total = counts.sum(1, keepdims=True) + kinds
    rest = np.where(seen, 0, shorter)
    left = rest.sum(1, keepdims=True)
    escape = np.where(kinds > 0, kinds / np.maximum(total, 1), 1) / np.maximum(left, 1e-300)
    return np.maximum(np.where(seen, counts / np.maximum(total, 1), rest * escape), 1e-19)


def identify(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the id, ``lang_pred`` and ``score``, the probability of that language if all
    were equally likely beforehand. A text that is null or has no letter is ``und`` with score 0,
    as is every text when there was nothing to learn from. Equal code lengths go to the first language
    by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        names = np.array([*m.languages, "und"], dtype=object)
        for batch in batches:
            pred, score = np.full(len(batch), len(m.languages)), np.zeros(len(batch))
            known = [i for i, t in enumerate(batch["text"]) if m.languages and t is not None and LETTER.search(t)]
            if known:
                bits = m.code_lengths([batch["text"].iat[i].lower().encode() for i in known])
                pred[known] = bits.argmin(1)
                score[known] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            yield pd.DataFrame({"id": batch["id"], "lang_pred": names[pred], "score": score})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by id, that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
