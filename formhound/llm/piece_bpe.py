"""SentencePiece BPE encoding and decoding by a table of last tokens.

For merge-based vocabularies, every prefix of a word has one last token that the encoding of this prefix can
end with. An automaton over all pieces lists the tokens that end at a place; the right one is the token that
can stand behind the last token of what comes before it. Two tokens can stand side by side when merging
their joined characters never crosses the border between them. With the table filled left to right, the
word's ids are read off from its end backwards, so no merge queue is needed.

Pieces never span words here: the vocabulary joins the blank mark only to the front of a word or to other
blank marks, which is checked on loading. Characters without a piece become their UTF-8 bytes.

Rows and columns: a NULL or empty text has no ids and decodes to the empty text. Repeated rows and NULL ids pass through.
Only the named columns are read. An empty table gives an empty result.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.llm.batches import WordIds, slices, texts, tokenizer_file

BLANK = "▁"  # stands for a blank in pieces
_UNITS = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
_NEVER = float("inf")

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class Pieces:
    """The pieces of a model file: what each id stands for in a text."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as format

        model = format.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rule = model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or rule.precompiled_charsmap or rule.remove_extra_whitespaces:
            raise ValueError("only BPE models that leave the text as it is are supported")
        self.prefix = BLANK if rule.add_dummy_prefix else ""
        kinds = format.ModelProto.SentencePiece
        self.surface = [b"" if p.type == kinds.CONTROL else bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
                        else model.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN
                        else p.piece.replace(BLANK, " ").encode() for p in model.pieces]
        self.starts_blank = [p.type == kinds.NORMAL and p.piece.startswith(BLANK) for p in model.pieces]
        self.model, self.kinds = model, kinds

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "each-byte")
        return text[1:] if self.prefix and ids and self.starts_blank[ids[0]] else text


class PieceTable(Pieces):
    """The same with each piece's merge order and its two halves, for encoding."""

    def __init__(self, path: str):
        super().__init__(path)
        model, kinds = self.model, self.kinds
        self.bytes = {self.surface[i][0]: i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if any(BLANK in p[1:] and p.strip(BLANK) for p in self.ids):
            raise ValueError("a piece of this model spans two words")
        self.order = {p: -model.pieces[i].score for p, i in self.ids.items()}
        self.halves: dict[str, tuple[str, str]] = {}
        self.formed: dict[str, float] = {}
        for piece in sorted(self.ids, key=len):
            self._derive(piece)
        self.automaton = ahocorasick.Automaton()
        for piece in self.formed:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.left = {p: self._edge(p, 0) for p in self.formed}
        self.right = {p: self._edge(p, 1) for p in self.formed}
        self.fits: dict[tuple[str, str], bool] = {}

    def _derive(self, piece: str) -> None:
        """Merge a piece's own characters; note its last merge, unless they never join to the whole piece."""
        parts = list(piece)
        if len(parts) == 1:
            self.formed[piece] = -_NEVER
            return
        while len(parts) > 1:
            order, at = min((self.order.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if order == _NEVER:
                return
            if len(parts) == 2:
                self.halves[piece] = (parts[0], parts[1])
                self.formed[piece] = max(order, self.formed[parts[0]], self.formed[parts[1]])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The tokens at a piece's edge while it is merged, each with the order of the merge that ends it."""
        edge, until = [], _NEVER
        while piece in self.halves:
            edge.append((piece, until))
            until, piece = self.formed[piece], self.halves[piece][side]
        return [*edge, (piece, until)][::-1]

    def _side_by_side(self, a: str, b: str) -> bool:
        """Whether merging the characters of ``a + b`` ends with just these two tokens."""
        left, right = iter(self.right[a]), iter(self.left[b])
        (x, x_until), (y, y_until) = next(left), next(right)
        while True:
            across = self.order.get(x + y, _NEVER)
            if across < x_until and across <= y_until:  # of equal merges, the leftmost comes first
                return False
            if x_until == y_until == _NEVER:
                return True
            if x_until <= y_until:
                x, x_until = next(left)
            else:
                y, y_until = next(right)

    def encode_unit(self, unit: str) -> list[int]:
        last: list[str | None] = [None] * (len(unit) + 1)
        fits = self.fits
        for end, piece in self.automaton.iter(unit):
            if last[end + 1] is None:
                before = last[end + 1 - len(piece)]
                if before is None:  # the start, or a character without a piece
                    last[end + 1] = piece
                else:
                    known = fits.get((before, piece))
                    if known is None:
                        if len(fits) > 200_000:
                            fits.clear()
                        known = fits[before, piece] = self._side_by_side(before, piece)
                    if known:
                        last[end + 1] = piece
        ids, at = [], len(unit)
        while at:
            piece = last[at]
            if piece is None:
                ids += [self.bytes[x] for x in reversed(unit[at - 1].encode())]
                at -= 1
            else:
                ids.append(self.ids[piece])
                at -= len(piece)
        return ids[::-1]

    def units(self, text: str) -> list[str]:
        """Cut a text before each run of blank marks."""
        marked = self.prefix + text.replace(" ", BLANK) if text else ""
        if BLANK + BLANK in marked or marked[-1:] == BLANK or marked[:1] != BLANK:
            return _UNITS.findall(marked)
        return list(map(BLANK.__add__, marked[1:].split(BLANK)))


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> WordIds:
    table = PieceTable(path)
    return WordIds(table.units, lambda units: list(map(table.encode_unit, units)), most=150_000)


def encode(documents: DataFrame, model: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``ids`` (array of int) of every text, without begin or end ids."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = piece_encoder(model)
        for batch in slices(batches, "text"):
            ids = ids_of(texts(batch, "text"))
            ends = np.cumsum([0, *map(len, ids)]) // 4
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], ["doc_id", "ids"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add the column ``text``, decoded from ``ids``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(model)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                decoded = [table.decode(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid and len(x.values) else "" for x in batch.column("ids")]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], [*batch.schema.names, "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digests of the document table's piece ids and of the texts decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    return decode(ids, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
