"""Corpus jobs over one data set: each takes a session and the folder of its tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm import language, packing, toxicity
from gatewatch.llm.exact import exact_duplicates
from gatewatch.llm.mixing import mix_sources
from gatewatch.llm.near import near_duplicates
from gatewatch.llm.phrases import collocations
from gatewatch.llm.repeats import remove_repeats
from gatewatch.llm.tables import corpus_table
from gatewatch.llm.urls import judge_urls
from gatewatch.llm.vectors import similar_vectors
from gatewatch.llm.warc import archived
from gatewatch.llm.whitening import whiten
from gatewatch.session import written


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row that stays for each document, of all whose text differs in white space only."""
    return exact_duplicates(corpus_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of one and a half corpus sizes takes of each document."""
    return mix_sources(corpus_table(spark, tables_dir, "documents")).drop("source")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models that never saw the held-out fifth."""
    docs = corpus_table(spark, tables_dir, "documents")
    models = language.fit(docs.where(~language.held_out()))
    found = language.identify(docs, models)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each tokenized piece of the corpus lies in sequences of 2,048 tokens, with a checksum of its ids."""
    docs = corpus_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, default_tokenizer())
    return packing.pack(written(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "piece-sizes"))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and which document of it stays."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of equal label with a cosine of 0.93 or more, and the groups that they form."""
    return similar_vectors(corpus_table(spark, tables_dir, "embeddings"))


URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages the crawl's rules for hosts and paths let in."""
    return judge_urls(corpus_table(spark, tables_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the web archive holds of each page, read back from the packages written for it."""
    records = archived(corpus_table(spark, tables_dir, "pages"))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document remains without the passages that earlier documents hold."""
    cut = remove_repeats(corpus_table(spark, tables_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in their eight leading principal components, each of variance 1.

    ``deviation`` is null where it does not fit in 64 bits; ``exact_deviation`` always holds it.
    """
    rows = whiten(corpus_table(spark, tables_dir, "embeddings"))
    narrow = F.col("deviation").try_cast("bigint")
    return rows.withColumns({"exact_deviation": F.col("deviation"), "deviation": narrow})


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the labels of the held-out fifth."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, tables_dir, "labels").where(~language.held_out()).select("doc_id", "toxic")
    scores = toxicity.score(docs, toxicity.fit(docs.join(labels, "doc_id")))
    return scores.select("doc_id", language.held_out().alias("held_out"), "score", "predicted")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations(corpus_table(spark, tables_dir, "documents"))
