"""Language identification on held-out text, and packing checked by an exact round trip."""

import os

import numpy as np
import pytest

from gatewatch.llm import language, packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_probabilities_of_every_context_sum_to_one():
    counts = np.array([[3.0, 0, 1, 0], [0, 0, 0, 0]])
    p = language.with_escape(counts, np.full((2, 4), 0.25))
    assert np.allclose(p.sum(1), 1) and np.isclose(p[0, 0], 3 / 6) and np.isclose(p[0, 1], 1 / 6)


def test_held_out_documents_get_their_language(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    models = language.fit(docs.where(~language.held_out()))
    found = language.identify(docs.where(language.held_out()), models).join(docs, "doc_id")
    rows = found.select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_long_texts_are_scored_whole_and_odd_ones_are_undetermined(spark):
    schema = "doc_id long, text string, lang string"
    train = spark.createDataFrame([(i, w * 50, x) for i, (w, x) in enumerate([("aba ", "A"), ("cdc ", "C"), ("?", None)])], schema)
    models = language.fit(train)
    pieces = [b"aba " * 300_000 + b"cdc " * 310_000]
    assert models.code_lengths(pieces).argmin() == 1
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 !", None), (4, "ABA", None)], schema)
    got = [(r.lang_pred, r.score > 0) for r in language.identify(odd, models).orderBy("doc_id").collect()]
    assert got == [("und", False)] * 3 + [("A", True)]
    nothing = language.fit(train.limit(0))
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}


def test_lower_bound_never_exceeds_the_packing():
    rng = np.random.default_rng(1)
    for high in (40, 60, 100):
        lengths = rng.integers(1, high + 1, 500)
        sequence, offset = packing.best_fit_decreasing(lengths, 100)
        used = np.bincount(sequence, lengths)
        assert used.max() <= 100
        assert packing.least_sequences(lengths, 100) <= len(used) <= packing.least_sequences(lengths, 100) * 1.05 + 1
    assert packing.least_sequences(np.array([60] * 4 + [50]), 100) == 5


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the vocabulary files that TOKENIZER_DIR names")
def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    reader = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", "<|endoftext|> a", "x  <|endoftext|>\n<|endoftext|><|endof", "naïve 漢字 \n\n x", "long words " * 700, "dup", "dup"] + [f"doc {i} " * i for i in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length long")
    got = packing.packed_documents(docs, TOKENIZER, 256).toPandas()
    for i, text in enumerate(texts):
        mine = got[got.doc_id == i].sort_values("piece")
        ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
        assert ids == [*reader.encode(text or "", add_special_tokens=False).ids, 0]
        assert (mine.length[1:] == 256).all() and mine.start.tolist() == (mine.length.cumsum() - mine.length).tolist()
    got = got.sort_values(["sequence_id", "offset"])
    by = got.groupby("sequence_id").length
    assert (got.offset == by.cumsum() - got.length).all() and by.sum().max() <= 256
    assert by.ngroups <= -(-got.length.sum() // 256) + 1
    assert packing.packed_documents(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the vocabulary files that TOKENIZER_DIR names")
@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "x" + " " * 499 + "\n y", "\t \n" * 400 + "<|endoftext|>"])
def test_long_white_space_gives_the_ids_of_the_plain_reader(text):
    from tokenizers import Tokenizer

    assert packing.token_ids(text, TOKENIZER) == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
