"""Near duplicates: a join of shingle sets on Jaccard similarity, heavy and light sets apart.

A document's set holds its distinct shingles of five words. Two sets that are similar enough share most of their
elements, and how such pairs are found best depends on size:

* Light (small) sets enumerate their subsets of the sizes that an intersection must have. Similar sets have
  their intersection in common, so they meet in that subset, and unrelated ones do not.
* For heavy (large) sets this explodes. They are entered into inverted lists instead, each keyed by a sample of
  four shingles: the least ones under four hash orders. Two similar sets meet in at least one of 73 lists except
  with a chance below 10^-12, less than that of two shingles sharing a hash.

The border is where enumerating subsets would cost more entries than the lists. Passages that many documents share
rarely fill a whole sample, so they bring few wrong pairs.

Sets that are equal are joined first. In each list the set that meets most others is the pivot; all others are
compared with it, and only those not similar to it are compared with the rest, in blocks of bounded size. Every link
is checked on whole sets. Links then give components, in which no pair needs to be written out for large groups.

Rows and columns: a NULL or blank text has an empty set and links with nothing. Rows that repeat id and text are one
document. A row whose id is NULL can link others and belongs to their component. Only the two named columns are read.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.llm.batches import slices, texts
from formhound.llm.components import connected
from formhound.llm.skew import join_groups, keeps_columns, split_by_partner
from formhound.session import stored

SIMILAR = 75  # least Jaccard similarity, in hundredths
WORDS = 5
LISTS, SAMPLE = 73, 4
BLOCK = 128  # sets compared at once
_SET = ["n", "total", "mix"]
_ODD = np.uint64(0x9E3779B97F4A7C15)  # golden ratio times 2^64, a usual multiplier for hashes


def _subset_sizes(n: int, most: int) -> range:
    return range(ceil(n * SIMILAR / 100), min(n, most) + 1)


# Largest light set: enumerating its subsets makes no more entries than the inverted lists would.
LIGHT = max(n for n in range(1, 30) if sum(comb(n, s) for s in _subset_sizes(n, n)) <= LISTS)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; fewer words than a shingle has count as one."""
    words = text.encode().lower().split()  # as bytes, only A-Z change and only ASCII white space separates
    if not words:
        return np.zeros(0, "u8")
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), "u8", len(words))
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, "u8")
    for i in range(width):
        out = _mixed(out + hashes[i:i + count])
    return np.unique(out)


@lru_cache(maxsize=1)
def _orders() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 2**63, LISTS * SAMPLE, "u8") * np.uint64(2) + np.uint64(1)


def meeting_keys(own: np.ndarray) -> np.ndarray:
    """Keys under which a set meets all sets similar to it."""
    keys, n = [], len(own)
    for size in _subset_sizes(n, LIGHT) if n else ():
        picks = own[np.array(list(combinations(range(n), size)))]
        keys.append(_mixed(_mixed(picks).sum(1) + np.uint64(size)))
    if n > LIGHT:
        least = np.full(LISTS * SAMPLE, 2**64 - 1, "u8")
        for start in range(0, n, 2048):
            np.minimum(least, np.multiply.outer(_orders(), own[start:start + 2048]).min(1), out=least)
        key = np.arange(LISTS, dtype="u8") + np.uint64(1000)
        for column in least.reshape(LISTS, SAMPLE).T:
            key = _mixed(key + column)
        keys.append(key)
    return np.concatenate(keys) if keys else np.zeros(0, "u8")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILAR * (len(a) + len(b) - shared)


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = list(map(shingles, texts(batch, "text")))
        keys = list(map(meeting_keys, sets))
        ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
        flat = np.concatenate(keys).view("i8") if keys else np.zeros(0, "i8")
        yield pa.RecordBatch.from_arrays([
            batch.column("row_key"), batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array(np.array([s.sum(dtype="u8") for s in sets], "u8").view("i8")),
            pa.array(np.array([np.bitwise_xor.reduce(_mixed(s)) if len(s) else 0 for s in sets], "u8").view("i8")),
            pa.ListArray.from_arrays(ends, pa.array(flat))], ["row_key", "doc_id", *_SET, "keys"])
    _word_hashes().clear()  # the worker lives on


def _whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array([shingles(t).tobytes() for t in texts(batch, "text")], pa.binary())], ["node", "own"])
    _word_hashes().clear()


def _check_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark which nodes are similar to their pivot."""
    for batch in batches:
        found = [similar(np.frombuffer(x.as_py(), "u8"), np.frombuffer(y.as_py(), "u8")) for x, y in zip(batch.column("own"), batch.column("other"))]
        yield pa.RecordBatch.from_arrays([batch.column("pivot"), batch.column("node"), pa.array(found, pa.bool_())], ["pivot", "node", "linked"])


def _check_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between two blocks of sets."""
    for batch in batches:
        for i in range(len(batch)):
            left, right = ([(r["node"], np.frombuffer(r["own"], "u8")) for r in batch.column(c)[i].as_py()] for c in ("strays", "members"))
            sizes = np.array([len(s) for _, s in right])
            ends, every = np.cumsum(sizes), np.concatenate([s for _, s in right])
            order = np.argsort(every, kind="stable")
            ranked, owner = every[order], np.searchsorted(ends, order, "right")
            links = []
            for node, own in left:
                first, last = np.searchsorted(ranked, own, "left"), np.searchsorted(ranked, own, "right")
                many = last - first
                at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
                shared = np.bincount(owner[at], minlength=len(right))
                links += [(node, right[j][0]) for j in np.flatnonzero(100 * shared >= SIMILAR * (len(own) + sizes - shared))]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _links(documents: DataFrame, sets: DataFrame, classes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Checked links between classes of equal sets that connect all that are similar."""
    # Rows that repeat another one, or only its set, are few or narrow; the keys of all others stay where they are.
    doubles = stored(join_groups(sets.select("row_key", *_SET), classes, _SET, "rows").groupBy("row_key").agg(
        F.first("node").alias("node"), F.count("*").alias("n")).where("n > 1 or row_key != node").select("row_key", "node"), "doubles")
    near, rest = split_by_partner(sets.select("row_key", "keys"), doubles, "row_key")
    single = near.join(doubles, "row_key", "left").where("node is null or row_key = node").dropDuplicates(["row_key"]).drop("node")
    entries = single.unionByName(rest).select(F.col("row_key").alias("node"), F.explode("keys").alias("key"))
    lists = stored(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "lists")
    met = stored(join_groups(entries, lists, ["key"], "n"), "met")
    fame = stored(met.groupBy("node").agg(F.sum("n").alias("fame")), "fame")
    pivots = stored(met.join(fame, "node").groupBy("key", "n").agg(F.max(F.struct("fame", "node")).alias("pivot")), "pivots")
    groups = stored(join_groups(met.select("key", "node"), pivots, ["key"], "n").select("pivot", "node").distinct(), "groups")
    nodes = groups.select("node").distinct()
    keyed = documents.select(_row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    near, _ = split_by_partner(keyed, nodes.withColumnRenamed("node", "row_key"), "row_key")
    whole = stored(near.join(nodes.withColumnRenamed("node", "row_key"), "row_key").dropDuplicates(["row_key"])
                   .mapInArrow(_whole_sets, "node long, own binary"), "whole")

    def check(pairs: DataFrame, name: str) -> DataFrame:
        other = whole.select(F.col("node").alias("pivot"), F.col("own").alias("other"))
        return stored(pairs.join(whole, "node").join(other, "pivot").mapInArrow(_check_pairs, "pivot long, node long, linked boolean"), name)

    # First each set meets only its most popular pivot. Sets that this joins need no further check in other groups.
    first = check(groups.groupBy("node").agg(F.max("pivot")["node"].alias("pivot")).where("pivot != node"), "first")
    joined = first.where("linked").select("node", F.col("pivot").alias("label"))
    label = lambda side: F.coalesce(F.col(f"{side}_label"), F.col(side))
    known = stored(groups.select(F.col("pivot.node").alias("pivot"), "node").where("pivot != node")
                   .join(joined.withColumnRenamed("label", "node_label"), "node", "left")
                   .join(joined.select(F.col("node").alias("pivot"), F.col("label").alias("pivot_label")), "pivot", "left")
                   .join(first.select("pivot", "node", F.col("linked").alias("found")), ["pivot", "node"], "left")
                   .select("pivot", "node", ((label("pivot") == label("node")) | F.coalesce("found", F.lit(False))).alias("linked"), "found"), "known")
    checked = stored(check(known.where("not linked and found is null").select("pivot", "node"), "second")
                     .unionByName(known.where("linked or found is not null").select("pivot", "node", "linked")), "checked")
    # Groups in which some are not joined with the pivot: these strays meet all others there, block by block.
    open_groups = stored(checked.groupBy("pivot").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("strays")).where("strays > 0 and n > 1"), "open")
    members = join_groups(checked, open_groups, ["pivot"], "n").withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK)))
    packed = lambda rows, name: (rows.join(whole, "node").groupBy("pivot", "block").agg(F.collect_list(F.struct("node", "own")).alias(name)).drop("block"))
    between = packed(members.where(~F.col("linked")), "strays").join(packed(members, "members"), "pivot").select("strays", "members")
    pairs = first.unionByName(checked).where("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    return pairs.unionByName(between.mapInArrow(_check_blocks, "a long, b long"))


def find_groups(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id (least id of its group) and row_key.

    ``row_key`` is a hash of id and text.
    """
    rows = documents.select(_row_key(id_col, text_col).alias("row_key"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(rows.mapInArrow(_describe, "row_key long, doc_id long, n long, total long, mix long, keys array<long>"), "sets")
    filled = sets.where("n > 0")
    classes = stored(filled.groupBy(*_SET).agg(F.min("row_key").alias("node"), F.min("doc_id").alias("low"), F.count("*").alias("rows")), "classes")
    roots = stored(connected(_links(documents, filled, classes, id_col, text_col)), "roots")
    placed = stored(classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    lows = stored(placed.groupBy("root").agg(F.min("low").alias("component_id"), F.count("*").alias("classes")), "lows")
    named = stored(join_groups(placed.select(*_SET, "rows", "root"), lows, ["root"], "classes").select(*_SET, "rows", "component_id"), "named")
    return (join_groups(filled.drop("keys"), named, _SET, "rows").select("doc_id", F.col("n").alias("n_shingles"), "component_id", "row_key")
            .unionByName(sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), "row_key")))


@keeps_columns
def drop_near_copies(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input with one document of each group, the one with the least id, and all its columns."""
    found = find_groups(documents, id_col=id_col, text_col=text_col)
    gone = stored(found.where("component_id is not null and not doc_id <=> component_id").select(F.col("row_key").alias("_key")).distinct(), "dropped-documents")
    near, rest = split_by_partner(documents.withColumn("_key", _row_key(id_col, text_col)), gone, "_key")
    # Not an anti join: Spark would move that below the split, and shuffle every text.
    stay = near.join(gone.withColumn("_gone", F.lit(True)), "_key", "left").where("_gone is null").drop("_gone")
    return stay.unionByName(rest).drop("_key")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return find_groups(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row_key")
