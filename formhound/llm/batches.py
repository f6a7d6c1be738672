"""Small helpers for operators whose per-row work runs in Python over Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice holds about ``most`` bytes of ``column``, or a single longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(batch):
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()  # the worker lives on


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch, NULL as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


class WordIds:
    """Token ids of whole texts from the ids of their words.

    Where a tokenizer never joins characters across certain places, a text's ids are those of the words
    between these places, one after another. ``split`` cuts a text there and ``encode`` gives the ids of
    many words. Words seen before are looked up. Beyond ``most`` remembered words a new memory begins, and
    takes over from the one before it the words that turn up again.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]],
                 most: int = 300_000):
        self.split, self.encode, self.most = split, encode, most
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, documents: list[str]) -> list[bytes]:
        """Each document's ids as little-endian unsigned 32-bit integers."""
        words = [self.split(t) for t in documents]
        if len(self.known) > self.most:
            self.older, self.known = self.known, {}
        missing = set().union(*words).difference(self.known)
        new = [w for w in missing if w not in self.older]
        self.known.update((w, self.older[w]) for w in missing if w in self.older)
        ids = self.encode(new)
        flat = np.fromiter((i for x in ids for i in x), "<u4").tobytes()
        at = 0
        for word, x in zip(new, ids):
            self.known[word] = flat[at:(at := at + 4 * len(x))]
        get = self.known.__getitem__
        return [b"".join(map(get, w)) for w in words]
