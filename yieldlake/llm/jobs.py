"""Corpus jobs: each reads tables under ``root`` and applies one operator to all their rows."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.llm import align, bpe, lm, mixing, near, phrases, quality, repeats, rules, simhash, topk, toxicity, urls


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int = 5) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with sources weighing 1, 2, 3 in turn."""
    return mixing.taken(_table(spark, root, "documents"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document: 0 poor, 1 sound but toxic, 2 sound and clean."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    return quality.score(docs, quality.learn(docs, quality_ratings(labels)))


def quality_ratings(labels: DataFrame) -> DataFrame:
    """Grades from the two labels: poor texts 0, sound ones 1 when toxic, else 2."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, of edited copies, and how alike they are."""
    return simhash.edited_likeness(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products for every fiftieth vector among all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, root, "embeddings").where(usable).select("vec_id", whole.alias("vector"))
    return topk.top(vectors.where("vec_id % 50 = 0"), vectors)


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without any passage of 200 bytes that occurs twice."""
    left = repeats.remove(_table(spark, root, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document of each that stays."""
    return near.groups(_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages a short list of host and path rules lets through."""
    rules = [
        urls.Rule("allow", "org", "/"),
        urls.Rule("block", "example.org", "/es/"),
        urls.Rule("block", "example.org", "/en/1"),
        urls.Rule("allow", "com", "/fr/"),
        urls.Rule("block", "com", "/de/"),
    ]
    return urls.judge(_table(spark, root, "pages"), rules)


def rank_file() -> Path:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents and the text they decode to, as digests."""
    tokens = bpe.decode(bpe.encode(_table(spark, root, "documents"), rank_file()), rank_file())
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of all documents under a language model of those outside one fold."""
    docs = _table(spark, root, "documents")
    held_out = _fold() == 1
    model, vocabulary = lm.learn(docs.where(~held_out))
    scored = lm.score(docs, model, vocabulary)
    train_tokens = F.lit(model.total).cast("long").alias("train_tokens")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels outside one fold."""
    docs = _table(spark, root, "documents")
    model = toxicity.learn(docs, _table(spark, root, "labels").where(_fold() != 0))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and one of pieces line up in all documents."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    return align.compare(_table(spark, root, "documents"), folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model")


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language in all documents."""
    return phrases.collocations(_table(spark, root, "documents"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the rules on words, repetition and compression."""
    return rules.judge(_table(spark, root, "documents"))
