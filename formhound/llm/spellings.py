"""Groups of words that are spelled alike, found by pivotal grams.

Two words are near when one inserted, deleted or replaced character turns one into the other. Such an edit leaves one
of any two disjoint bigrams whole. So each word picks two disjoint pivots among its rarest bigrams (the prefix), by
dynamic programming for the least total frequency, and near words meet where a pivot of one is in the prefix of the
other. The edit lies either behind that bigram, and then both words have it at the same place from the front, with the
same characters before it and the same last one, or ahead of it, and then the same holds from the end. Pivots are looked
up under these positions and characters; words whose first or last character differs are looked up without it. What meets
is compared by the letters used and then verified by edit distance.

Rows and columns: a NULL or empty text has no words. Repeated rows count each time. Only the two named columns are read.
An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.session import stored

LETTERS = "A-Za-zÀ-ÿ"
PREFIX = 3  # bigrams that hold every rarest one an edit can leave: one edit touches two, one more stays
FORM_RATIO = 2  # a word's form occurs at least this many times as often


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters, with only A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase),
                                F.lit(f"[{LETTERS}]+"), F.lit(0))


def word_counts(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", slips: int = 0) -> DataFrame:
    """(word, n): how often each word occurs in all texts.

    With ``slips``, one in that many pairs of a document and a word loses a letter, chosen by a hash of both. This brings
    spelling mistakes into clean texts to measure how well they are found.
    """
    runs = documents.select(F.col(id_col).cast("string").alias("doc_id"), F.explode(letter_runs(F.col(text_col))).alias("word"))
    if slips:
        mark = F.crc32(F.concat(F.coalesce("doc_id", F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
        place = F.col("mark") % F.length("word")
        cut = F.concat(F.substring("word", F.lit(1), place.cast("int")), F.substring("word", (place + 2).cast("int"), F.length("word")))
        runs = runs.withColumn("mark", mark).withColumn("word", F.when(F.col("mark") % slips == 0, cut).otherwise(F.col("word")))
    return runs.groupBy("word").agg(F.count("*").alias("n"))


def choose_pivots(places: Sequence[int], weights: Sequence[int]) -> tuple[int, int]:
    """Of bigrams at ascending ``places``, the two that don't overlap and weigh least together."""
    best_one, best_two = (float("inf"), -1), (float("inf"), -1, -1)
    done = 0  # bigrams that end before the current one starts
    for place, weight in zip(places, weights):
        while places[done] + 1 < place:
            best_one = min(best_one, (weights[done], places[done]))
            done += 1
        best_two = min(best_two, (best_one[0] + weight, best_one[1], place))
    return best_two[1:]


def prefix_and_pivots(word: str, frequency: dict[str, int]) -> tuple[list[int], tuple[int, int], tuple[int, str]]:
    """Places of a word's rarest bigrams, those of the two pivots, and the last bigram of the prefix in order of rarity.

    The word has at least four letters. A word looks for others whose prefix reaches as far as its own.
    """
    grams = [word[i:i + 2] for i in range(len(word) - 1)]
    order = [(frequency[g], g) for g in grams]
    last = sorted(order)[PREFIX - 1]
    places = [i for i, o in enumerate(order) if o <= last]  # with all repeats of the last one
    return places, choose_pivots(places, [order[i][0] for i in places]), last


def _entries(word: str, frequency: dict[str, int], ranks: dict[str, int]) -> Iterator[tuple[str, int, int]]:
    """(key, looks, rank): under which keys a word is entered, whether it looks for others there, and how far its prefix reaches."""
    places, pivots, (_, last) = prefix_and_pivots(word, frequency)
    rank = ranks[last]
    for i in places:
        looks = i in pivots
        yield f"<{word[:i + 2]}.{word[-1]}", looks, rank
        yield f">{word[0]}.{word[i:]}", looks, rank
    for side, rest in ("<", word[:-1]), (">", word[1:]):
        yield side + rest, True, -1
        yield side + word, False, rank


def _index(words: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """(key, looks, rank, letters, word, n): where each word is entered; ``letters`` has a bit for each letter used."""
    ranks = {g: i for i, (_, g) in enumerate(sorted((n, g) for g, n in frequency.items()))}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("word").to_pylist()
            entries = [(row, *entry) for row, word in enumerate(names) for entry in _entries(word, frequency, ranks)]
            of, keys, looks, rank = zip(*entries) if entries else ((),) * 4
            of = pa.array(of, pa.int64())
            letters = pa.array([reduce(or_, (1 << ord(c) % 63 for c in word)) for word in names], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(looks, pa.bool_()), pa.array(rank, pa.int32()), letters.take(of),
                                              batch.column("word").take(of), batch.column("n").take(of)], ["key", "looks", "rank", "letters", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "key string, looks boolean, rank int, letters long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, n): all pairs of near words among stored ``words`` (word, n), both ways, with the other's count.

    Words must have at least four letters, all of them Latin.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    # At most one row for each pair of the 90 letters.
    frequency = {r["gram"]: r["n"] for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect()}
    index = stored(_index(words, frequency), "gram-index")
    side = lambda rows, name: rows.select("key", *[F.col(c).alias(f"{name}_{c}") for c in ("rank", "letters", "word", "n")])
    # One edit adds or takes away at most two letters; this rules out most pairs before the edit distance is computed.
    letters = F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters")))
    met = side(index.where("looks"), "a").join(side(index, "b"), "key").where(
        (F.col("a_rank") <= F.col("b_rank")) & (letters <= 2) & (F.col("a_word") != F.col("b_word")) & (F.levenshtein("a_word", "b_word", 1) == 1))
    both = F.array(F.struct(F.col("a_word").alias("word"), F.col("b_word").alias("other"), F.col("b_n").alias("n")),
                   F.struct(F.col("b_word").alias("word"), F.col("a_word").alias("other"), F.col("a_n").alias("n")))
    return met.select(F.inline(both)).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form: the last form reached from it.

    Each round doubles the steps taken. Counts at least double from word to form, so there are few rounds and no circles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "form-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        "form-roots")
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame) -> DataFrame:
    """For stored ``words`` (word, n): word, form, root, n, n_near, form_n.

    A word's ``form`` is its most frequent near word, if that occurs ``FORM_RATIO`` times as often; ties go to the first in
    character order. ``root`` is where following forms ends.
    """
    best = F.min(F.struct((-F.col("n")).alias("rare"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rare") >= FORM_RATIO * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.rare")).alias("form_n")), "word-forms")
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling groups of the document table's words of five letters or more that occur three times, with slips brought in."""
    counts = word_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), slips=97)
    return group_spellings(stored(counts.where((F.length("word") >= 5) & (F.col("n") >= 3)), "frequent-words"))
