"""Why a document scores as it does: the terms that push a saved classifier hardest toward a form.

A document's terms are weighed where the document is: the work per batch of documents runs on arrays, each distinct term
is hashed once, and the strongest terms are picked inside the row. No row per term is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formhound.functions import urls
from formhound.operators import features
from formhound.operators.ordering import with_global_position
from formhound.operators.scoring import SavedClassifier, apply_classifier
from formhound.session import stored

_PART_1, _PART_2, _SEED = np.uint32(0xCC9E2D51), np.uint32(0x1B873593), 42  # of MurmurHash3, x86, 32 bits


def _turned(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint32(by)) | (x >> np.uint32(32 - by))


def _hash_alike(terms: Sequence[bytes], blocks: int) -> np.ndarray:
    """MurmurHash3 of terms that have the same number of whole four-byte blocks."""
    sizes = np.array([len(t) for t in terms], "u4")
    data = np.frombuffer(b"".join(t.ljust(4 * blocks + 4, b"\0") for t in terms), "<u4").reshape(len(terms), blocks + 1)
    state = np.full(len(terms), _SEED, "u4")
    for i in range(blocks + 1):
        state ^= _turned(data[:, i] * _PART_1, 15) * _PART_2  # the rest behind the last block is zero where there is none
        if i < blocks:
            state = _turned(state, 13) * np.uint32(5) + np.uint32(0xE6546B64)
    state ^= sizes
    state = (state ^ (state >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    state = (state ^ (state >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return state ^ (state >> np.uint32(16))


def term_buckets(terms: Sequence[str], num_features: int) -> np.ndarray:
    """The bucket of each term, as ``HashingTF`` puts it."""
    coded = [t.encode() for t in terms]
    blocks = np.array([len(t) // 4 for t in coded], "i8")
    out = np.zeros(len(coded), "i8")
    for count in np.unique(blocks).tolist():
        alike = np.flatnonzero(blocks == count)
        out[alike] = _hash_alike([coded[i] for i in alike], count).view("i4").astype("i8") % num_features
    return out


def _strongest(rows: pa.ListArray, weights: np.ndarray, k: int | None, repeats: bool) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Per list of terms, its ``k`` terms with the largest push above 0 (all without ``k``): how many, the terms and their pushes."""
    coded = rows.flatten().dictionary_encode()
    terms = coded.dictionary.to_pylist()
    push = weights[term_buckets(terms, len(weights))] if terms else np.zeros(0)
    sizes = np.diff(rows.offsets.to_numpy())
    pairs, counts = np.unique(np.repeat(np.arange(len(rows)), sizes) * max(len(terms), 1) + coded.indices.to_numpy(), return_counts=True)
    row, term = np.divmod(pairs, max(len(terms), 1))
    total = counts * push[term] if repeats else push[term]
    row, term, total = row[total > 0], term[total > 0], total[total > 0]
    place = np.empty(len(terms), "i8")
    place[sorted(range(len(terms)), key=lambda i: terms[i])] = np.arange(len(terms))  # code points order as bytes do
    order = np.lexsort((place[term], -total, row))
    row, term, total = row[order], term[order], total[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < (k or len(row))
    return np.bincount(row[kept], minlength=len(rows)), coded.dictionary.take(pa.array(term[kept])), total[kept]


def with_form_terms(rows: DataFrame, model: SavedClassifier, terms_col: str, k: int | None = None, repeats: bool = True) -> DataFrame:
    """Replace the token lists in ``terms_col`` by their distinct terms with a push above 0, strongest first, as structs (term, push).

    A term's push is the IDF times the coefficient of its bucket, with ``repeats`` also times its count. ``k`` keeps the strongest.
    """
    weights = np.array(model.idf) * np.array(model.coefficients)
    rows = rows.select(*[c for c in rows.columns if c != terms_col], terms_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                lists = pa.concat_arrays([batch.column(terms_col)])  # offsets from 0
                counts, names, pushes = _strongest(lists, weights, k, repeats)
                best = pa.StructArray.from_arrays([names, pa.array(pushes)], ["term", "push"])
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, best)], batch.schema.names)

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{types}, `{terms_col}` array<struct<term: string, push: double>>")


def strongest_terms(docs: DataFrame, model: SavedClassifier, stop_words: Sequence[str], keep: Sequence[str], k: int = 5) -> DataFrame:
    """(keep, term_rank, term, push, prob): each document's ``k`` terms that push its score up most.

    A term's push is its count times the IDF and the coefficient of its bucket; terms of one bucket keep separate pushes. Ties go
    to the first term in byte order. Documents without any push above 0 have no row.
    """
    terms = features.remove_stop_words(features.tokenize(docs, "text", "_tokens"), stop_words, "_tokens", "_terms")
    scored = apply_classifier(features.with_term_counts(terms, "_terms", "_counts", model.num_features), model, "_counts")
    best = with_form_terms(scored.select(*keep, "prob", "_terms"), model, "_terms", k)
    return best.select(*keep, "prob", F.posexplode("_terms").alias("place", "found")).select(
        *keep, (F.col("place") + 1).alias("term_rank"), "found.term", "found.push", "prob")


def terms_by_host(docs: DataFrame, model: SavedClassifier, stop_words: Sequence[str]) -> DataFrame:
    """(host, term_rank, term, n_docs, doc_share, push): per host, the terms with a push above 0, those of most documents first.

    Documents are told apart by ``pdf_url``, however many rows one has. Ranks come from a global order, so a host that holds much of
    the table is spread over many tasks.
    """
    tokens = features.remove_stop_words(features.tokenize(docs.select("pdf_url", "text"), "text", "_tokens"), stop_words, "_tokens", "terms")
    found = stored(with_form_terms(tokens.select(urls.host(F.col("pdf_url")).alias("host"), "pdf_url", "terms"), model, "terms", repeats=False), "form-terms")
    sizes = found.select("host", "pdf_url").distinct().groupBy("host").agg(F.count("*").alias("docs"))
    counts = (found.select("host", "pdf_url", F.inline("terms")).distinct()
              .groupBy("host", "term").agg(F.count("*").alias("n_docs"), F.first("push").alias("push")))
    order = [F.asc("host"), F.desc("n_docs"), F.asc("term")]
    ranked = with_global_position(counts.join(sizes, "host"), order, "term_rank", group_cols=["host"])
    return ranked.select("host", "term_rank", "term", "n_docs", (F.col("n_docs") / F.col("docs")).alias("doc_share"), "push")
