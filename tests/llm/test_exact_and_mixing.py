"""Exact de-duplication and source mixing against brute force on small made-up rows."""

import hashlib
import re

from gatewatch.llm.exact import exact_duplicates
from gatewatch.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, digest string, id long"


def rows(texts, source=lambda i: "a"):
    return [(i, t, source(i), "clashing", 7) for i, t in enumerate(texts)]


def test_the_longest_then_first_of_equal_texts_stays(spark):
    texts = ["a b", "ab", "a\tb ", None, " \n", "", "x" * 200_000, "x" * 200_000, "a b", "ab", "é", "e"]
    got = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for i, p in enumerate(plain):
        group = [k for k, q in enumerate(plain) if q == p]
        keep = min(group, key=lambda k: (-len(texts[k] or ""), k))
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(group), i == keep)
        assert got[i].text_sha256 == hashlib.sha256(p.encode()).hexdigest()
    assert len(got) == len(texts)


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).collect() == []
    assert mix_sources(none).collect() == []


def test_each_source_is_cut_at_its_budget(spark):
    texts = [" ".join("w" * (i % 7 + 1)) if i % 11 else None for i in range(300)]
    docs = spark.createDataFrame(rows(texts, lambda i: [None, "b", "a", "ä"][i % 4 if i % 3 else 1]), SCHEMA)
    got = mix_sources(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=str)
    size, target, taken = {}, {}, {}
    for r in got:
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 2 * r.size
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(taken[s] == round(target[s]) and target[s] <= 2 * size[s] + 1e-9 for s in size)
    # Weights 3, 1, 2, 3 go to a, b, ä and null; those below their cap share in proportion.
    free = {s: target[s] / w for s, w in zip(["a", "b", "ä", None], [3, 1, 2, 3]) if target[s] < 2 * size[s]}
    assert len(free) >= 1 and max(free.values()) - min(free.values()) < 1e-6
