"""Removal of repeated passages against a brute-force version on made-up texts."""

import random

from gatewatch.llm.repeats import LENGTH, remove_repeats


def expected(texts):
    """Per text: the removed spans and the bytes that stay."""
    seen, result = set(), []
    for text in texts:
        strings = [text[i : i + LENGTH] for i in range(len(text) - LENGTH + 1)]
        gone = bytearray(len(text))
        for i, s in enumerate(strings):
            if s in seen:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        seen.update(strings)
        edges = [i for i in range(len(text) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(text) else 0)]
        result.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return result


def test_repeats_are_cut_as_by_brute_force(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 9)))
    shared = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)]
    texts = [None, "", "short", "a" * 3000, "a" * 49, "a" * 50, "b" + "a" * 60, "ab" * 400, "ba" * 30]
    for _ in range(120):
        parts = [rng.choice(shared)[rng.randint(0, 9) :] if rng.random() < 0.4 else word() * rng.randint(1, 12) for _ in range(9)]
        texts.append(rng.choice(["", " ", "\n"]).join(parts))
    texts += texts[20:30] + ["x" * 200_000, "x" * 200_000]
    docs = spark.createDataFrame([(i, t, b"x", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept binary, bucket long")
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, (spans, kept) in enumerate(expected([(t or "").encode() for t in texts])):
        assert [(s.start, s.stop) for s in got[i].spans] == spans
        assert bytes(got[i].kept) == kept and got[i].n_bytes == len((texts[i] or "").encode())
    assert remove_repeats(docs.limit(0)).collect() == []
