"""Preparing documents for language-model training, from raw texts to tokens.

Poor texts go, one document of each near-duplicate group stays, passages that an earlier
document already holds are cut, sources are mixed to their target weights, and the result
is tokenised.  Every stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.llm import bpe, jobs, mixing, near, quality, repeats
from yieldlake.sources.store import materialize, settled


def good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, fitted on the labels under ``root``, doesn't reject."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality.keep(docs, quality.learn(docs, jobs.quality_ratings(labels)))


def keyed(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as one column ``doc``, with ``key``, a number of its own, as ids may repeat or be null.

    The rows are written once, so their keys stay the same however often they are read.
    """
    return materialize(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("key")), "keyed")


def by_key(rows: DataFrame) -> DataFrame:
    """Texts with their keys as ids."""
    return rows.select(F.col("key").alias("doc_id"), "doc.text", "doc.source")


def with_text(text: Column) -> Column:
    """The documents with another text."""
    return F.col("doc").withField("text", text).withField("n_chars", F.char_length(text).cast("long")).alias("doc")


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every near-duplicate group, and all that are in none."""
    rows = keyed(docs)
    staying = settled(spark, "staying", lambda: near.groups(by_key(rows)).where("kept").select(F.col("doc_id").alias("key")))
    return rows.join(staying, "key", "left_semi").select("doc.*")


def new_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages of 200 bytes or more that stand earlier in the corpus."""
    rows = keyed(docs)
    repeated = settled(spark, "repeated", lambda: repeats.ranges(by_key(rows)))
    left = repeats.cut(by_key(rows), repeated, characters=True).select(F.col("doc_id").alias("key"), F.col("kept").cast("string").alias("kept"))
    others = rows.select("key", F.col("doc").dropFields("text").alias("doc"))
    return others.join(left, "key").select(with_text(F.col("kept"))).select(*[f"doc.`{c}`" for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in training order, each as often as the mix reads it; a source's last reading ends at its target."""
    rows = keyed(docs)

    def readings() -> DataFrame:
        pieces = mixing.ordered(by_key(rows)).where("words > 0").withColumnRenamed("doc_id", "key")
        return pieces.groupBy("key", "size", "from").agg(F.min("slot").alias("slot"), F.sum("words").cast("int").alias("words"))

    joined = rows.join(settled(spark, "readings", readings), "key")
    ends = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(ends, 1, F.col("words")), "")).otherwise(F.col("doc.text"))
    return joined.orderBy("slot", "from", "key").select(with_text(text)).select("doc.*")


def tokenised(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, jobs.rank_file())


STAGES = [
    ("quality", good_texts),
    ("near duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("source mix", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
