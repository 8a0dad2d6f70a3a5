"""Collocations against a count of all phrases in plain Python."""

import re
from collections import Counter

import numpy as np
import pandas as pd

from gatewatch.llm import phrases

SCHEMA = "id long, text string, lang string, n long, word string"


def brute_force(rows, least, top):
    count, size = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            for m in (1, 2, 3):
                count.update((lang, tuple(words[i : i + m])) for i in range(len(words) - m + 1))
    result = {}
    frequent = {k: a for k, a in count.items() if a >= least}
    for (lang, p), a in frequent.items():
        around = [(lang, q) for lang, q in frequent if len(q) > len(p) and p in [q[i : i + len(p)] for i in range(len(q))]] if len(p) == 2 else []
        if len(p) == 1 or any(100 * frequent[q] >= 50 * a for q in around if q[0] == lang):
            continue
        score, k = min((10**6 * a * a // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p)))
        result.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, size[lang], -s) for lang, all_rows in result.items() for i, (s, a, p, left, right) in enumerate(sorted(all_rows)[:top]))


def test_collocations_match_a_plain_count(spark):
    rng = np.random.default_rng(5)
    words = ["New", "york", "City", "of", "the", "a", "Ünï", "b c", "x-1", "漢字"] + [f"w{i}" for i in range(30)]
    weight = 1 / np.arange(1, len(words) + 1)
    rows = [(None, "A"), ("", "A"), (" \t ", None), ("la " * 5000, "A"), ("same words here, same words", None)]
    rows += [("same words here, same words", None)] * 12
    for i in range(400):
        text = "".join(w + s for w, s in zip(rng.choice(words, 60, p=weight / weight.sum()), rng.choice([" ", "\t", "  ", ", ", ".", "\n", "\r\n"], 60, p=[0.7, 0.05, 0.05, 0.05, 0.05, 0.05, 0.05])))
        rows.append((text + " new York city" * (i % 3), ["A", "B", None][i % 3]))
    table = spark.createDataFrame([(i, t, x, 1, "") for i, (t, x) in enumerate(rows)], SCHEMA)
    got = sorted(tuple(r) for r in phrases.collocations(table, top=150).collect())
    assert got == brute_force(rows, 10, 150)
    assert phrases.collocations(table.limit(0)).collect() == []
    assert phrases.collocations(table.where("id < 3")).collect() == []


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.geometric(0.002, 50_000), 4999) for _ in range(2))
    want = np.unique(left * 5000 + right, return_counts=True)
    for dense in (1, 10_000, 10**9):
        monkeypatch.setattr(phrases, "DENSE", dense)
        key, n = phrases.tile_counts(left, right, 5000)
        assert (key == want[0]).all() and (n == want[1]).all()


def test_scores_are_exact_for_very_large_counts(spark):
    a, left, right = 10**15 + 7, 10**15 + 9, 10**15 + 11
    table = spark.createDataFrame([(1, "A", "x y", a, [left], [right])], "id long, lang string, phrase string, a long, heads array<long>, tails array<long>")
    assert phrases.scored(table, 2).first().score == 10**6 * a * a // (left * right)


def test_long_runs_are_cut_at_breaks():
    pieces = list(phrases.chunks_of(b"one two\nthree\nfour five six\n", 5))
    assert b"".join(pieces) == b"one two\nthree\nfour five six\n" and len(pieces) == 4


def test_packed_numbers_come_back():
    for numbers in ([], [0], [0, 255, 5], [0, 256], [3, 2**40]):
        assert phrases.unpacked(phrases.packed(np.array(numbers, np.int64))).tolist() == numbers


def test_pairs_of_one_chunk_are_ranked_from_plain_rows():
    chunk = pd.DataFrame({"chunk": [7], "symbols": [phrases.packed(np.array([0, 4, 9, 4, 9, 2, 0, 9, 4]))]})
    known = pd.DataFrame({"left": [9, 4], "right": [4, 9], "id": [2, 1]})
    row = phrases.ranked_pairs(chunk, known).iloc[0]
    assert row.chunk == 7 and phrases.unpacked(row.symbols).tolist() == [0, 1, 2, 1, 0, 0, 0, 2]
    assert list(zip(row.left, row.right, row.n)) == [(1, 2, 1), (2, 1, 1)]
    assert phrases.ranked_pairs(chunk, known[:0]).empty
