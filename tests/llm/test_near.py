"""DartMinHash signatures and near-duplicate classes against brute force."""

import tracemalloc

import numpy as np

from gatewatch.llm import near
from gatewatch.operators.components import connected_components

SCHEMA = "doc_id long, text string, bucket string, class_id long"


def test_signatures_agree_as_often_as_the_weighted_sets_are_similar():
    element = near.mixed(np.array([1, 2, 3, 1, 2, 3], dtype=np.uint64))
    weight = np.array([1, 2.5, 0.3, 2, 0.5, 0.3])
    one, two = near.dart_signatures(np.repeat([0, 1], 3), element, weight, 2, 4000)
    assert abs((one == two).mean() - 1.8 / 4.8) < 0.04


def test_shingles_ignore_the_kind_of_white_space():
    owner, value = near.shingles([b"a b", b" a\n\tb", b"", b"b a", b"1 2 3 4 5 6"])
    assert owner.tolist() == [0, 1, 3, 4, 4]
    assert value[0] == value[1] != value[2]


def test_classes_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", "  ", "same", "same", "same words", "la " * 30_000, "la " * 29_000]
    for _ in range(12):
        base = rng.integers(0, 500, 120)
        for copy in range(6):
            changed = base.copy()
            changed[rng.integers(0, 120, copy)] = 999
            texts.append(" ".join(map(str, changed)))
    common = rng.integers(0, 500, 200)
    for copy in range(90):  # a large group of copies: some similar to the original, some only to each other, some to none
        changed = common.copy()
        if copy % 3 == 2:
            changed[20:45] = 1000 + copy % 4
        changed[rng.integers(0, 200, copy % 9)] = 2000 + copy
        texts.append(" ".join(map(str, changed)))
    sets = [set(near.shingles([(t or "").encode()])[1].tolist()) for t in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for k in range(i):
            union = len(sets[i] | sets[k])
            if not union or len(sets[i] & sets[k]) >= 0.8 * union:
                old, new = max(want[i], want[k]), min(want[i], want[k])
                want = [new if x == old else x for x in want]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.class_id, r.kept) for r in near.near_duplicates(docs).collect()}
    assert got == {i: (w, i == w) for i, w in enumerate(want)}
    assert near.near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(10, 61), 10), **dict.fromkeys(range(100, 140), 100)}


def test_signatures_of_many_texts_need_little_memory_at_once():
    texts = [" ".join(f"w{i * j % 9973}" for j in range(400)) for i in range(1, 3000)]  # made up for the test
    tracemalloc.start()
    for _, run in near.in_batches(texts):
        owner, element = near.shingles(run)
        near.dart_signatures(owner, element, np.ones(len(owner)), len(run), 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
