"""A bounded, repeatable sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and the label columns of at most ``rows`` labelled documents, chosen by id hash.

    The chosen labels are broadcast: their number is bounded by ``rows``, whatever the
    tables hold, and document texts are never shuffled.  A text that occurs more than once
    among them counts once, so that a much copied text doesn't decide the fit.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = labels.where("doc_id is not null").orderBy(order, *labels.columns).limit(rows)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return texts.dropDuplicates(["text"]).drop("doc_id")
