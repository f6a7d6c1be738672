"""Bounded samples of labelled texts for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``: a split that does not depend on the table's order."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, *, id_col: str = "doc_id", text_col: str = "text",
                   per_label: int = 1000) -> list[tuple[str, object]]:
    """Up to ``per_label`` whole texts of every label in ``labels``, chosen by a hash of the id, as (text, label)."""
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label).alias("label")).where("id is not null and label is not null")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).drop("place"))
    text = F.col(text_col)
    rows = documents.join(F.broadcast(chosen), F.col(id_col) == F.col("id")).where(text.isNotNull()).select(F.col("id"), text.alias("text"), "label")
    return [(r["text"], r["label"]) for r in sorted(rows.collect(), key=lambda r: (r["id"], r["text"]))]
