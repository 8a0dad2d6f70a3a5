"""Toxicity on held-out texts, and the features behind it. The insulting texts are made up for these tests."""

import os

import numpy as np
from pyspark.sql import functions as F

from gatewatch.llm import language, toxicity

SCHEMA = "doc_id long, text string, toxic int, score string"


def test_disguised_insults_are_read():
    lexicon = toxicity.Lexicon(frozenset(["idiot", "stupid"]), frozenset(["blor"]))
    find = lambda text: dict(zip(toxicity.FEATURES, toxicity.text_features(text, lexicon), strict=True))
    for text in ("an 1d10t!", "st*pid", "i d i o t", "idiooooot", "$tupid", "i.d.i.o.t"):
        assert find(text)["disguised_insults"] > 0, text
    for text in ("a tidy room", "it costs $5", "e.g. this", "a b c", "hmmm", None, ""):
        assert find(text)["disguised_insults"] == find(text)["insults"] == 0, text
    assert np.isclose(find("Blorfing blorbs")["insults"], np.log(3))
    near, far = find("you idiot"), find("idiot " + "word " * 9 + "you")
    assert near["insults_near_reader"] > far["insults_near_reader"] == 0
    assert find("GO away!")["capitals"] == 2 / 8 and find("GO away!")["calls"] == 1 / 8


def test_unknown_insults_are_learned_by_their_beginnings(spark):
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(5000)]
    rows = []
    for i in range(300):
        text = list(rng.choice(words, 40))
        if i % 3 == 0:
            text[7] = "zork" + str(rng.choice(words))
        rows.append((i, " ".join(text), int(i % 3 == 0), "x"))
    rows += [(1000 + i, "copied words of one text", 1, "x") for i in range(50)]
    table = spark.createDataFrame(rows, SCHEMA)
    labelled = table.selectExpr("text", "cast(toxic as double) toxic")
    assert toxicity.telling_stems(labelled) == ["zork"]
    model = toxicity.fit(table.where("doc_id < 1000"))
    new = [(1, "zorkle " + " ".join(words[:30]), None, "x"), (2, " ".join(words[:30]), None, "x"), (3, None, None, "x"), (3, "", None, "x")]
    assert [r.predicted for r in toxicity.score(spark.createDataFrame(new, SCHEMA), model).orderBy("doc_id").collect()] == [1, 0, 0, 0]


def test_tables_without_both_labels_give_one_score(spark):
    table = spark.createDataFrame([(1, "a", 1, "x"), (2, None, None, "x")], SCHEMA)
    assert [r.score for r in toxicity.score(table, toxicity.fit(table)).collect()] == [1.0, 1.0]
    assert [r.score for r in toxicity.score(table, toxicity.fit(table.limit(0))).collect()] == [0.0, 0.0]


def test_held_out_english_documents_are_told_apart(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet"))
    docs = read("documents").join(read("labels").select("doc_id", "toxic"), "doc_id")
    scores = toxicity.score(docs, toxicity.fit(docs.where(~language.held_out()))).join(docs, "doc_id")
    rows = scores.where(language.held_out() & (F.col("lang") == "en")).select("toxic", "predicted").collect()
    found = {label: np.mean([r.predicted for r in rows if r.toxic == label]) for label in (0, 1)}
    # Some texts of this table are labelled toxic at random and hold no insult, so not all of them can be found.
    assert len(rows) > 300 and found[0] < 0.005 and found[1] > 0.85
