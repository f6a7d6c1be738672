"""Packing tokenised documents into sequences of fixed length, planned on counts of lengths.

Best fit puts each piece, longest first, where it leaves the least room. Pieces of one length are alike, so
the plan needs only how many there are of each: at most ``capacity`` numbers, whatever the corpus. The
plan hands out slots in ranges - so many pieces of this length, so many to a sequence, from this sequence
on - and pieces take them by their rank among those of their length. Ranks come from counters within
each partition plus the counts of earlier partitions, so no length gathers in one task.

Rows and columns: a NULL text is empty and still gets its end id. Rows that repeat an id are packed each
for itself, a NULL id stays NULL. Only the two named columns are read. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formhound.llm.batches import slices, texts, tokenizer_file
from formhound.llm.tokens import text_encoder
from formhound.session import stored


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over counts of lengths.

    Gives rows (length, first rank, rank after the last, first sequence, pieces per sequence, offset): the
    pieces of these ranks go, so many to a sequence, into consecutive sequences from that offset on.
    """
    rooms: list[int] = []  # distinct free room of open sequences, ascending
    open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: ranges (first sequence, how many)
    slots, following = [], 0

    def put(first: int, many: int, room: int) -> None:
        if room and many:
            if not open_at[room]:
                insort(rooms, room)
            open_at[room].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = open_at[room].pop()
                if not open_at[room]:
                    rooms.pop(at)
            else:
                room, first, many = capacity, following, -(-left // (capacity // length))
                following += many
            per = min(room // length, left)
            used = min(many, left // per)
            slots.append((length, rank, rank + used * per, first, per, capacity - room))
            put(first + used, many - used, room)
            put(first, used, room - per * length)
            rank, left = rank + used * per, left - used * per
    return slots


def cut_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, *, id_col: str = "doc_id",
               text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encode each text, append ``end_id`` and cut what exceeds ``capacity``; the first piece takes the odd rest.

    Columns: doc_id, piece, start, length, ids_crc32, ids (little-endian unsigned 32-bit, or NULL without
    ``keep_ids``), and part and place, which number the pieces of one length within a partition.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.binary()), ("part", pa.int32()), ("place", pa.int64())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = text_encoder(tokenizer), defaultdict(int)
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, part, ids in zip(batch.column("id").to_pylist(), batch.column("part").to_pylist(), encode(texts(batch, "text"))):
                ids += end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    stop = start + ((total - start) % capacity or capacity)
                    own = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), own if keep_ids else None, part, seen[stop - start]))
                    seen[stop - start] += 1
                    start, piece = stop, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*rows), schema)], schema=schema)

    return (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.spark_partition_id().alias("part"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, place long"))


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give stored pieces (see ``cut_pieces``) their ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(by_length, capacity),
                                  "length long, first long, beyond long, sequence long, per long, base long")
    rank = F.col("earlier") + F.col("place")
    # The plan's size depends on the capacity alone.
    return (pieces.join(earlier, ["length", "part"]).withColumn("rank", rank)
            .join(F.broadcast(slots), ["length"]).where("rank >= first and rank < beyond")
            .withColumns({"sequence_id": F.expr("sequence + (rank - first) div per"), "offset": F.expr("base + (rank - first) % per * length")})
            .drop("part", "place", "earlier", "rank", "first", "beyond", "sequence", "per", "base"))


def pack(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, *, id_col: str = "doc_id",
         text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encode, cut and place all documents; one row per piece with its ids, sequence and offset."""
    pieces = cut_pieces(documents, tokenizer, end_id, capacity, id_col=id_col, text_col=text_col, keep_ids=keep_ids)
    return place_pieces(stored(pieces, "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the document table lies in training sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), 0, 2048,
                keep_ids=False).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
