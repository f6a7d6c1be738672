"""Phrases whose words keep company more often than chance, mined from sorted suffixes.

Each word of a text starts a suffix, of which only the first words matter. Suffixes are routed to tasks by their two
leading words, so every longer phrase is counted in one place. A task sorts its suffixes with a three-way multikey
quicksort: a partition of suffixes that are equal up to some depth is one phrase, and its size is the phrase's count.
Partitions too small to hold a frequent phrase are abandoned unsorted. Suffixes that are equal within one batch of
texts travel once, with their number, so a pair of words that fills much of the corpus stays small on its way.

A phrase scores by how often it occurs against how often its two parts do, cut where they hold together least.

Rows and columns: a NULL or empty text has no words, a NULL language counts as ``und``. Repeated rows count each time.
Only the two named columns are read. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formhound.llm.batches import slices
from formhound.session import stored

BREAKS = b".,;:!?\n\x0b\x0c\r"  # a phrase never crosses these
LONGEST = 3  # words in a phrase
BREAK = b"\xff"  # no byte of UTF-8
_FOLD = bytes(BREAK[0] if b in BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
SUFFIXES_PER_TASK = 1_500_000
SMALL = 30_000  # partitions up to this size are sorted at once


def word_codes(texts: Sequence[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of texts and, in reading order, each word's place among them; 0 stands for a break."""
    places: dict[bytes, int] = defaultdict(lambda: len(places))
    places[BREAK]
    tokens = BREAK.join([*texts, b""]).translate(_FOLD).replace(BREAK, b" \xff ").split()
    codes = np.fromiter(map(places.__getitem__, tokens), "i8", len(tokens))
    return list(places), codes


def equal_prefixes(keys: Sequence[np.ndarray], sizes: np.ndarray, least: int, shallowest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort pointers to rows of ``keys`` by a three-way multikey quicksort and find the prefixes that are frequent.

    ``sizes`` says how often each row counts; a negative key ends a row. For every prefix of at least ``shallowest``
    keys that counts ``least`` times or more, gives a row that starts with it, its length and its count.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, "i8"),) * 3]
    waiting = [(np.arange(len(sizes)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if depth == len(keys) or not len(rows) or sizes[rows].sum() < least:
            continue
        if len(rows) <= SMALL:
            found += _sorted_at_once(keys, sizes, rows, depth, least, shallowest)
            continue
        key = keys[depth][rows]
        pivot = np.partition(key[::len(key) // 99], 50)[50]
        same = rows[key == pivot]
        count = sizes[same].sum()
        if pivot >= 0 and count >= least:
            if depth + 1 >= shallowest:
                found.append((same[:1], np.array([depth + 1]), np.array([count])))
            waiting.append((same, depth + 1))
        waiting += (rows[key < pivot], depth), (rows[key > pivot], depth)
    return tuple(map(np.concatenate, zip(*found)))


def _sorted_at_once(keys, sizes, rows, depth, least, shallowest) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The frequent prefixes among few rows that are equal up to ``depth``."""
    rows = rows[np.lexsort([k[rows] for k in keys[depth:][::-1]])]
    starts = np.zeros(len(rows), bool)
    starts[0] = True
    alive = np.ones(len(rows), bool)
    for at, key in enumerate(keys[depth:], depth + 1):
        own = key[rows]
        starts[1:] |= own[1:] != own[:-1]
        alive &= own >= 0
        first = np.flatnonzero(starts)
        counts = np.add.reduceat(sizes[rows], first)
        frequent = (counts >= least) & alive[first]
        if at >= shallowest:
            yield rows[first[frequent]], np.full(frequent.sum(), at), counts[frequent]


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, distinct words and word codes of the texts of each slice."""
    for batch in slices(batches, "text", 16_000_000):
        groups = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            groups[lang].append(text)
        for lang, texts in groups.items():
            yield lang, *word_codes(texts)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, codes in _by_language(batches):
        counts = np.bincount(codes, minlength=len(words))[1:]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(words[1:], pa.binary()).cast(pa.string()), pa.array(counts)],
                                         ["lang", "word", "n"])


def _suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct suffixes of two or more words of each slice, with how often they occur."""
    for lang, words, codes in _by_language(batches):
        ahead = [np.concatenate([codes[i:], np.zeros(i, "i8")]) for i in range(LONGEST)]
        rows = (ahead[0] > 0) & (ahead[1] > 0)
        first, second, third = (a[rows] for a in ahead)
        if len(words) < 2**21:  # three codes fit one integer
            packed, counts = np.unique((first << 42) | (second << 21) | third, return_counts=True)
            first, second, third = packed >> 42, (packed >> 21) & (2**21 - 1), packed & (2**21 - 1)
        else:
            counts = np.ones(len(first), "i8")
        names = pa.array([None, *words[1:]], pa.binary()).cast(pa.string())
        for at in range(0, len(first), 200_000):
            part = slice(at, at + 200_000)
            columns = [names.take(pa.array(c[part])) for c in (first, second, third)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(columns[0]), pa.string()), *columns, pa.array(counts[part])],
                                             ["lang", "first", "second", "third", "n"])


def _frequent_phrases(least: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)  # a bounded number of suffixes, see SUFFIXES_PER_TASK
        if not sum(map(len, batches)):
            return
        table = pa.Table.from_batches(batches)
        names = ["lang", "first", "second", "third"]
        coded = [table.column(c).cast(pa.large_string()).combine_chunks().dictionary_encode() for c in names]
        coded = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in coded]
        keys = [c.indices.fill_null(-1).to_numpy(zero_copy_only=False) for c in coded]
        rows, depths, counts = equal_prefixes(keys, table.column("n").to_numpy(), least, 3)
        columns = [c.dictionary.cast(pa.string()).take(pa.array(k[rows], mask=depths <= i)) for i, (c, k) in enumerate(zip(coded, keys))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*names, "a"])
    return run


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)), exact beyond 64 bits."""
    wide = [c.cast("decimal(16,0)") for c in (a, left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000).cast("decimal(7,0)"), wide[1] * wide[2])


def count_phrases(documents: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Words (lang, word, n) and phrases of two and three words (lang, first, second, third, a), those counted ``least`` times.

    In the first table a row without a word counts all rarer words of its language together.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = stored(counted.groupBy("lang", F.when(F.col("n") >= least, F.col("word")).alias("word"))
                   .agg(F.sum("n").alias("n")), "word-counts")
    suffixes = words.agg(F.sum("n")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-suffixes // SUFFIXES_PER_TASK))
    phrases = (texts.mapInArrow(_suffixes, "lang string, first string, second string, third string, n long")
               .repartition(tasks, "lang", "first", "second")
               .mapInArrow(_frequent_phrases(least), "lang string, first string, second string, third string, a long"))
    return words, stored(phrases, "frequent-phrases")


def collocations(documents: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = 10, covered: int = 50,
                 first: int = 2000) -> DataFrame:
    """Each language's ``first`` best phrases: lang, rank, phrase, a, l, r, n, score.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of the language. A pair of words is left out
    when a longer phrase around it makes up ``covered`` percent of its occurrences.
    """
    words, phrases = count_phrases(documents, text_col=text_col, lang_col=lang_col, least=least)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    single = lambda place, name: words.where("word is not null").select("lang", F.col("word").alias(place), F.col("n").alias(name))
    pairs, triples = phrases.where("third is null").drop("third"), phrases.where("third is not null")
    double = lambda x, y, name: pairs.select("lang", F.col("first").alias(x), F.col("second").alias(y), F.col("a").alias(name))

    cuts = (triples.join(single("first", "l1"), ["lang", "first"]).join(double("second", "third", "r1"), ["lang", "second", "third"])
            .join(double("first", "second", "l2"), ["lang", "first", "second"]).join(single("third", "r2"), ["lang", "third"])
            .withColumns({"s1": _score(F.col("a"), F.col("l1"), F.col("r1")), "s2": _score(F.col("a"), F.col("l2"), F.col("r2"))}))
    later = F.col("s2") < F.col("s1")
    pick = lambda x, y: F.when(later, F.col(y)).otherwise(F.col(x))
    long = cuts.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", pick("l1", "l2").alias("l"), pick("r1", "r2").alias("r"),
                       pick("s1", "s2").alias("score"))

    inside = triples.select("lang", "first", "second", "a").unionByName(
        triples.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "a"))
    around = inside.groupBy("lang", "first", "second").agg(F.max("a").alias("around"))
    short = (pairs.join(around, ["lang", "first", "second"], "left").where(f"around is null or 100 * around < {covered} * a")
             .join(single("first", "l"), ["lang", "first"]).join(single("second", "r"), ["lang", "second"])
             .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score")))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = short.unionByName(long).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the document table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
