"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts up to three bytes long with the counts of the bytes that followed.
A byte's probability comes from the longest known context; if it never followed there, the model pays an
escape and asks the next shorter context, down to all 256 bytes alike. With the counts frozen, a text's exact
code length under a language is a sum of table entries, and the language with the shortest code wins.

The trees are built on the driver from whole texts, at most ``per_language`` of each language. They hold every
context seen and nothing else: 256 KB a language, and at most 28 bytes for each byte of its sample.

Rows and columns: a NULL text, or one without a letter, is ``und`` with score 0. Repeated rows and NULL ids
pass through. Only the id and text columns are read for scoring. An empty table gives an empty result; without
any labelled text, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.llm.batches import slices, texts
from formhound.llm.sampling import id_remainder, labelled_texts

FILLING = b"\n\n\n"  # the context of a text's first bytes


@dataclass
class ContextTree:
    """Code lengths of one language, for what its sample holds. A gram is a context with the byte after it, as one number."""

    grams: dict[int, tuple[np.ndarray, np.ndarray]]  # by context length, 3 and 2: grams in order, and their bits
    escapes: dict[int, tuple[np.ndarray, np.ndarray]]  # likewise: contexts, and the bits for a byte that never followed
    pairs: np.ndarray  # any byte and the next one: bits when no longer context applies

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each four-byte gram."""
        bits, left = np.zeros(len(grams), "f4"), np.arange(len(grams))
        for length in (3, 2):
            wanted = grams[left] & _MASK[length]
            seen, own = _find(*self.grams[length], wanted)
            bits[left[seen]] += own[seen]
            left, wanted = left[~seen], wanted[~seen]
            known, escape = _find(*self.escapes[length], wanted >> 8)
            bits[left[known]] += escape[known]
        bits[left] += self.pairs[grams[left] & _MASK[1]]
        return bits


_MASK = {3: np.uint32(0xFFFFFFFF), 2: np.uint32(0xFFFFFF), 1: np.uint32(0xFFFF)}


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the ordered ``keys``, and the values there."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), "f4")
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


def _grams(data: np.ndarray) -> np.ndarray:
    """Every four bytes in a row as one number."""
    wide = data.astype(np.uint32)
    return wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]


def _mix(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the next byte: its share where it was seen, else an escape to the shorter context."""
    total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    whole = np.maximum(total + kinds, 1)
    return np.where(counts > 0, counts / whole, np.where(total > 0, kinds / whole, 1) * shorter)


def _tree(texts: list[bytes]) -> ContextTree:
    found = _grams(np.frombuffer(FILLING + FILLING.join(texts), np.uint8))
    grams, escapes = {}, {}
    for length in (3, 2):
        keys, counts = np.unique(found & _MASK[length], return_counts=True)
        contexts, starts = np.unique(keys >> 8, return_index=True)
        kinds = np.diff(starts, append=len(keys))
        whole = kinds + (np.add.reduceat(counts, starts) if len(keys) else 0)
        grams[length] = keys, -np.log2(counts / np.repeat(whole, kinds)).astype("f4")
        escapes[length] = contexts, -np.log2(kinds / whole).astype("f4")
    pairs = np.bincount(found & _MASK[1], minlength=1 << 16).reshape(256, 256)
    return ContextTree(grams, escapes, -np.log2(_mix(pairs, _mix(pairs.sum(0), np.full(256, 1 / 256)))).astype("f4").ravel())


def fit(samples: dict[str, list[bytes]]) -> dict[str, ContextTree]:
    """A context tree for every language, from its texts."""
    return {language: _tree(samples[language]) for language in sorted(samples)}


def identify(documents: DataFrame, trees: dict[str, ContextTree], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``lang_pred`` and ``score``, the language's probability if all are equally likely."""
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        languages = list(trees)
        for batch in slices(batches, "text", 1_000_000):
            found, scores = [], []
            data = [FILLING + t.encode() for t in texts(batch, "text")]
            starts = np.cumsum([0, *map(len, data)])
            step, sums = 1 << 21, np.zeros((len(trees), len(data)))
            whole = np.frombuffer(b"".join(data), np.uint8)
            for at in range(0, len(whole) - 3, step):
                grams = _grams(whole[at:at + step + 3])
                filling = (starts[:-1, None] + np.arange(3)).ravel() - at - 3  # only context: not part of any text's code
                counted = np.ones(len(grams), bool)
                counted[filling[(filling >= 0) & (filling < len(grams))]] = False
                own = (np.searchsorted(starts, np.arange(at + 3, at + 3 + len(grams))[counted], "right") - 1 if len(data) > 1
                       else np.zeros(counted.sum(), int))
                # Texts repeat few grams many times, so each language looks up every gram once.
                distinct, place = np.unique(grams[counted], return_inverse=True)
                for i, tree in enumerate(trees.values()):
                    sums[i] += np.bincount(own, tree.code_lengths(distinct)[place], len(data))
            for lengths in sums.T:
                best = int(lengths.argmin())
                found.append(languages[best])
                scores.append(float(1 / np.exp2(np.clip(lengths[best] - lengths, -1000, 0)).sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64()), batch.column("letters")],
                                             ["doc_id", "lang_pred", "score", "letters"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                            F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not trees:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    known = rows.mapInArrow(run, "doc_id long, lang_pred string, score double, letters boolean")
    return known.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, data_dir: str, per_language: int = 400) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones, at most ``per_language`` whole texts of each language."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    learn = documents.where(id_remainder(F.col("doc_id"), 3) != 1).select("doc_id", "lang")
    samples: dict[str, list[bytes]] = {}
    for text, lang in labelled_texts(documents.select("doc_id", "text"), learn, "lang", per_label=per_language):
        samples.setdefault(lang, []).append(text.encode())
    return identify(documents, fit(samples)).select(
        "doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")
