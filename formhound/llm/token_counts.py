"""Token counts of whole texts, huge ones encoded in overlapping chunks by many tasks.

A document longer than one chunk is cut into chunks that each reach over the start of the next one. Two
neighbours are spliced where both begin a new word in their overlap. Such a place is proven stable: the tokenizer
splits a text into words from left to right and merges only within words, so once both chunks start a word there, the
next chunk goes on as the whole text would. A few last characters of an overlap don't count, since the split looks
at the characters behind a word. Where two neighbours share no such place - in a very long word, for instance - the
document is cut again with chunks and overlaps eight times as long, up to the whole text.

Rows and columns: a NULL text is empty and has no tokens. Rows that repeat an id are counted each for itself, and a NULL
id stays NULL. Only the two named columns are read. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.llm.batches import slices, texts, tokenizer_file
from formhound.llm.tokens import is_byte_level, text_encoder
from formhound.session import stored

CHUNK, OVERLAP = 50_000, 500  # characters
WIDER = 8
_CHUNK_SCHEMA = "row long, part int, tokens long, head map<int, int>, tail map<int, int>"


@lru_cache(maxsize=1)
def _chunk_tokenizer(path: str):
    """The tokenizer and how many characters behind a word can change where it ends."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    if not is_byte_level(config):
        raise ValueError("chunks can be spliced only for byte-level tokenizers that leave the text as it is")
    return Tokenizer.from_file(path), max([3, *(len(t["content"]) for t in config["added_tokens"])])


def word_starts(tokenizer, text: str) -> tuple[int, list[tuple[int, int]]]:
    """The number of tokens, and (place in the text, tokens before it) of every word's start."""
    encoding = tokenizer.encode(text, add_special_tokens=False)
    words = encoding.word_ids
    places = [(start, i) for i, ((start, _), word) in enumerate(zip(encoding.offsets, words)) if not i or word != words[i - 1]]
    return len(words), places


def overlapping_chunks(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Cut texts (row, text) into rows (row, part, own, text): ``own`` characters and up to ``overlap`` of the next chunk."""
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}+"), F.lit(0))  # possessive, so that Java doesn't recurse
    part = lambda own, i: F.struct(i.alias("part"), F.length(own).alias("own"),
                                   F.concat(own, F.coalesce(F.left(F.get("cut", i + 1), F.lit(overlap)), F.lit(""))).alias("text"))
    return long_texts.select("row", cut.alias("cut")).select("row", F.inline(F.transform("cut", part)))


def _encode_chunks(chunks: DataFrame, tokenizer_path: str, overlap: int) -> DataFrame:
    """Token counts of chunks, with the word starts in the overlaps at their head and tail.

    ``head`` gives the tokens before each start, ``tail`` those behind it; both places count from the start of the
    later chunk.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, unsure = _chunk_tokenizer(tokenizer_path)
        for batch in slices(batches, "text"):
            rows = []
            for row, part, own, text in zip(*(batch.column(c).to_pylist() for c in ("row", "part", "own", "text"))):
                count, starts = word_starts(tokenizer, text)
                head = [(at, before) for at, before in starts if at <= overlap] if part else []
                tail = [(at - own, count - before) for at, before in starts if own <= at <= len(text) - unsure]
                rows.append((row, part, count, head, tail))
            pairs = pa.map_(pa.int32(), pa.int32())
            types = (pa.int64(), pa.int32(), pa.int64(), pairs, pairs)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["row", "part", "tokens", "head", "tail"])

    return chunks.mapInArrow(run, _CHUNK_SCHEMA)


def splice(chunks: DataFrame) -> DataFrame:
    """(row, n_tokens) of chunked texts; NULL where two neighbours have no word start in common."""
    earlier = chunks.select("row", (F.col("part") + 1).alias("part"), "tail")
    common = F.array_min(F.array_intersect(F.map_keys("head"), F.map_keys("tail")))
    twice = F.col("head")[F.col("at")] + F.col("tail")[F.col("at")]
    seams = (chunks.where("part > 0").drop("tail").join(earlier, ["row", "part"]).withColumn("at", common)
             .select("row", (-twice).cast("long").alias("tokens")))
    counted = chunks.select("row", "tokens").unionByName(seams).groupBy("row")
    return counted.agg(F.when(F.count("*") == F.count("tokens"), F.sum("tokens")).alias("n_tokens"))


def _count_long(long_texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """(row, n_tokens) of stored texts (row, text), cut wider and wider until every document is spliced."""
    count, done = int(long_texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), []
    while True:
        chunks = overlapping_chunks(long_texts, chunk, overlap).repartition(count, "row", "part")
        counted = stored(splice(stored(_encode_chunks(chunks, tokenizer, overlap), "token-chunks")), "spliced-counts")
        done.append(counted.where("n_tokens is not null"))
        open_rows = counted.where("n_tokens is null").select("row")
        if open_rows.isEmpty():
            return reduce(DataFrame.unionByName, done)
        long_texts, chunk, overlap = long_texts.join(open_rows, "row"), chunk * WIDER, overlap * WIDER


def count_tokens(documents: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Columns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, without added special tokens."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    # Bytes decide first: counting the characters of every text would cost more.
    is_long = (F.col("n_bytes") > chunk) & (F.length("text") > chunk)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        for batch in slices(batches, "text"):
            counts = pa.array([len(ids) // 4 for ids in encode(texts(batch, "text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    short = rows.where(~is_long).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    long_rows = stored(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    if long_rows.isEmpty():
        return short
    counted = _count_long(long_rows.select("row", "text"), tokenizer, chunk, overlap)
    return short.unionByName(long_rows.select("row", "doc_id", "n_bytes").join(counted, "row").drop("row"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
