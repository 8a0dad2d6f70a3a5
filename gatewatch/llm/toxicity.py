"""Toxicity scores from boosted trees over dense features of a text.

A lexicon of insults is extended by beginnings of words that are far more common in toxic training texts. The features measure how densely a text uses
them, how close they stand to words for the reader, how often they are disguised, and how the text uses capitals and
punctuation. Isotonic regression on labelled texts that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p
from unicodedata import category
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.session import written

# Common insults in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch clown coward creep cretin crybaby disgusting dumb dumbass failure fool freak garbage idiot idiotic imbecile jerk
liar loser lowlife moron parasite pathetic pig rat scum stupid trash ugly useless vermin worthless
abschaum arschloch blödmann depp dummkopf idiotin penner schwachkopf trottel versager widerlich wichser
abruti clochard connard connasse crétin débile imbécile minable ordure pourriture raté salaud salope
basura cabrón escoria estúpida estúpido fracasado gilipollas idiota imbécil inútil mierda patético perdedor tonto
""".split()
READER = frozenset("you your yours yourself u du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split())

WORD = re.compile(r"[^\W\d_]+")
REPEATED = re.compile(r"([^\W\d_])\1\1+")
APART = re.compile(r"(?<!\S)[^\W\d_](?:[ .\-_][^\W\d_]){2,}(?!\S)")
READ_AS = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"} | dict.fromkeys(" .,-_~^'\"/|+", None))
EDGES = ".,;:?!\"'()[]{}|"
# Capitals are 1, punctuation and symbols 2, and ! and ? 6. Characters from U+3000 on count as other ones.
KINDS = np.array([{"Lu": 1}.get(c, 2 * (c[0] in "PS")) for c in map(category, map(chr, range(0x3000)))], np.uint8)
KINDS[[ord("!"), ord("?")]] += 4
NEAR = 5
STEMS = (4, 7)  # letters of the beginnings by which unknown insults are learned, whatever their endings
SAMPLE_PARTS = 24  # tasks that read the training sample

FEATURES = ("insults", "insult_density", "disguised_insults", "disguised_rate", "insults_near_reader", "reader_density",
            "capitals", "shouted", "calls", "marks", "length")


@dataclass
class Lexicon:
    """Insults as whole words, and beginnings of others."""

    words: frozenset[str]
    stems: frozenset[str]

    def __post_init__(self) -> None:
        self.masked = frozenset(w[:i] + "*" + w[i + 1 :] for w in self.words for i in range(1, len(w) - 1))

    def __contains__(self, word: str) -> bool:
        return word in self.words or any(word[:k] in self.stems for k in STEMS)

    def disguises(self, text: str) -> bool:
        """Whether the text is an insult written so that a plain search misses it."""
        if text.lower() in self:
            return False
        plain = text.lower().strip(".,;:?\"'()").translate(READ_AS)
        return REPEATED.sub(r"\1", plain) in self or plain.rstrip("i") in self or plain in self.masked


def text_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The values of ``FEATURES`` for a whole text; null counts as empty."""
    text = text or ""
    tokens, words = text.split(), WORD.findall(text.lower())
    insults = {w for w in set(words) if w in lexicon}
    at = [i for i, w in enumerate(words) if w in insults] if insults else []
    near = sum(not READER.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in at)
    odd = [t for t in tokens if not t.isalpha() and not t.strip(EDGES).isalpha() and WORD.search(t)]
    odd += [m.group() for m in APART.finditer(text)]
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if ((codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2])).any():
        odd += [t for t in tokens if REPEATED.search(t)]
    disguised = sum(map(lexicon.disguises, odd))
    n, size = max(1, len(words)), max(1, len(text))
    kinds = KINDS[np.minimum(codes, len(KINDS) - 1)]
    capital, mark, call = np.bincount(kinds, minlength=7)[[1, 2, 6]].tolist()
    return [
        log1p(len(at)), len(at) / n, log1p(disguised), len(odd) / n, log1p(near), sum(w in READER for w in words) / n,
        capital / size, sum(t.isupper() and len(t) > 2 for t in tokens) / n, call / size, (mark + call) / size, log1p(len(words)),
    ]


def with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` by ``features``; the other columns are ``id`` and ``toxic``."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(features=[text_features(t, lexicon) for t in batch["text"]]).drop(columns="text")

    found = docs.select("id", "toxic", "text").mapInPandas(measure, "id long, toxic double, features array<double>")
    return found.withColumn("features", array_to_vector("features"))


def telling_stems(docs: DataFrame, least: int = 6, odds: float = 20.0, most: int = 1000) -> list[str]:
    """Beginnings of words, other than known insults, that are at least ``odds`` times as common in toxic texts as in others.

    Texts with the same least word hash are mostly copies or made from the same few words, so a stem counts once for all of them.
    It needs ``least`` such kinds of toxic texts, and stems that hardly leave one kind are left out. The ``most`` frequent ones are returned.
    """

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [set(WORD.findall((t or "").lower())).difference(INSULTS) for t in batch["text"]]
            kinds = [min((crc32(w.encode()) for w in own), default=0) for own in words]
            stems = [list({w[:k] for w in own for k in STEMS if len(w) >= k}) for own in words]
            yield pd.DataFrame({"toxic": batch["toxic"], "kind": kinds, "stems": stems})

    spelled = docs.select("toxic", "text").mapInPandas(spell, "toxic double, kind long, stems array<string>")
    kinds = spelled.select("toxic", "kind", F.explode("stems").alias("stem"))
    kinds = kinds.groupBy("stem", "kind").agg(F.max("toxic").alias("toxic"), F.count("*").alias("texts"))
    counts = kinds.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"), F.sum("texts").alias("texts"))
    counts = written(counts, "stem-kinds")
    total = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    if not total.bad or not total.good:
        return []
    ratio = (F.col("bad") + 0.5) / (F.col("good") + 0.5) * (total.good / total.bad)
    spread = F.col("bad") + F.col("good") >= F.col("texts") / 3
    return [r.stem for r in counts.where((F.col("bad") >= least) & (ratio >= odds) & spread).orderBy(F.desc("bad"), "stem").limit(most).collect()]


@dataclass
class ToxicityModel:
    """A lexicon, the trees over its features and the calibration of their output; without trees, one score for all."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        sample_docs: int = 20_000, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from labelled texts (1 toxic, 0 not; rows without a label are ignored).

    Of larger tables, about ``sample_docs`` rows are used, picked by the hash of their ids. A fifth of them calibrates the trees.
    If all labels are alike, every text gets that label as its score; without labels it is 0.
    """
    labelled = docs.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("toxic"), F.col(text_col).alias("text"))
    spot = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    share = sample_docs / max(sample_docs, labelled.count())
    sample = written(labelled.where(spot <= share).repartition(SAMPLE_PARTS, "id"), "labelled-texts")
    lexicon = Lexicon(frozenset(INSULTS), frozenset(telling_stems(sample)))
    rows = written(with_features(sample, lexicon).withColumn("later", F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(5)) == 0), "labelled-features")
    counts = {r.later: (r.low, r.high) for r in rows.groupBy("later").agg(F.min("toxic").alias("low"), F.max("toxic").alias("high")).collect()}
    whole = [v for pair in counts.values() for v in pair]
    if len(set(whole)) < 2:
        return ToxicityModel(lexicon, None, None, max(whole, default=0.0))
    both = lambda later: len(set(counts.get(later, ()))) == 2
    first, second = (rows.where(~F.col("later")), rows.where("later")) if both(True) and both(False) else (rows, rows)
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(first)
    judged = model.transform(second)
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="probability", featureIndex=1, predictionCol="score").fit(judged)
    return ToxicityModel(lexicon, model, calibration, 0.0)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is toxic: the id, ``score`` and ``predicted``, which is 1 from a score of 0.5.

    Null texts count as empty ones, which get a score like any other. Repeated rows are scored each, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.lit(None).cast("double").alias("toxic"), F.col(text_col).alias("text"))
    if model.trees is None:
        found = rows.withColumn("score", F.lit(float(model.share)))
    else:
        judged = model.trees.transform(with_features(rows, model.lexicon)).select("id", "probability")
        found = model.calibration.transform(judged)
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score"))
    return found.select(F.col("id").alias(id_col), bounded.alias("score"), (bounded >= 0.5).cast("int").alias("predicted"))
