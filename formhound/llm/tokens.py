"""Whole texts to token ids with a saved tokenizer file of the ``tokenizers`` library.

Byte-level files run on ``tiktoken``, whose merging by rank gives the same ids from the same vocabulary in a fifth of
the time. So do files that drop white space and mark the ends of words, for texts of Latin letters and common signs.
All other files and texts run on the library itself, each distinct word once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import regex
import tiktoken

from formhound.llm.batches import WordIds

# How byte-level tokenizers split a text before they merge, and the letters they write bytes as: a printable
# Latin-1 character stands for itself, the other bytes follow from U+0100 on.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

# How tokenizers that mark the ends of words split a lower-cased text, and the characters whose normal form, lower case
# and class depend neither on their neighbours nor on the Unicode version.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNCOMMON = re.compile("[^\0-\u024f\u2010-\u2027\u20ac]")


def is_byte_level(config: dict) -> bool:
    """Whether a tokenizer file splits the bare text by ``BYTE_LEVEL_SPLIT`` and merges in the order of its ids."""
    split, vocab = config["pre_tokenizer"] or {}, config["model"]["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in config["model"]["merges"]]
    return (split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not config["normalizer"]
            and not config["model"]["end_of_word_suffix"] and merged == sorted(merged))


def byte_level_encoding(config: dict) -> tiktoken.Encoding:
    """The ``tiktoken`` encoding with the ids of a byte-level tokenizer file."""
    byte_of = {letter: b for b, letter in BYTE_LETTERS.items()}
    special = {t["content"]: t["id"] for t in config["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in config["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def marks_word_ends(config: dict) -> bool:
    """Whether a tokenizer file lower-cases, splits by ``WORD_SPLIT``, marks each part's end and merges in the order of its ids."""
    steps, model = (config["normalizer"] or {}).get("normalizers"), config["model"]
    splits = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    blanks = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    if steps != [{"type": "NFC"}, blanks, {"type": "Lowercase"}] or [s["type"] for s in splits] != ["Split", "ByteLevel"] or not model["end_of_word_suffix"]:
        return False
    cut, letters = splits
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    ends = [model["vocab"].get(letter + model["end_of_word_suffix"], merged[0]) for letter in BYTE_LETTERS.values()]
    return (cut["pattern"] == {"Regex": WORD_SPLIT} and cut["behavior"] == "Removed" and cut["invert"] and not letters["add_prefix_space"]
            and not letters["use_regex"] and merged == sorted(merged) and max(ends) < merged[0])


def marked_word_encoder(config: dict) -> Callable[[str], bytes]:
    """Ids of a text without uncommon characters and special tokens.

    A blank after each part stands for the mark at its end. No part holds a blank, and a last letter joins its mark
    before all other merges. Most words have their blank already, so only digits, signs and short endings are set apart.
    """
    byte_of, suffix = {letter: b for b, letter in BYTE_LETTERS.items()}, config["model"]["end_of_word_suffix"]
    special = {t["content"] for t in config["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, piece.removesuffix(suffix))) + b" " * piece.endswith(suffix): i
             for piece, i in config["model"]["vocab"].items() if piece not in special}
    encode = tiktoken.Encoding("file", pat_str=r"\S+ ", mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
    set_apart = regex.compile(WORD_SPLIT.replace(r"[\p{L}]+|", "") + r"|[^\S ]").sub
    return lambda text: encode(set_apart(r" \g<0> ", text.lower()) + " ").astype("<u4", copy=False).tobytes()


def word_encoder(path: str, config: dict) -> Callable[[list[str]], list[list[int]]]:
    """Ids of words without white space.

    Words of Latin-1 characters are lower-cased and split here, so that the library's model runs once for each
    distinct part; other words, and those with special tokens, go through the whole library.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = regex.compile("|".join(regex.escape(t["content"]) for t in config["added_tokens"]) or "(?!)")
    steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
    splits = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    known = (steps == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in splits] == ["Split", "ByteLevel"]
             and splits[0]["behavior"] == "Removed" and splits[0]["invert"])
    parts_of = regex.compile(splits[0]["pattern"]["Regex"]).findall if known else None

    def encode(words: list[str]) -> list[list[int]]:
        plain = [known and (w.isascii() or max(w) < "Ā") and not special.search(w) for w in words]
        parts = [parts_of(w.lower()) if p else () for w, p in zip(words, plain)]
        tokenize = tokenizer.model.tokenize
        ids = {p: [t.id for t in tokenize(p if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(BYTE_LETTERS))]
               for p in set().union(*parts)}
        rest = iter(tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [[i for part in own for i in ids[part]] if p else next(rest).ids for own, p in zip(parts, plain)]

    return encode


def words(text: str) -> list[str]:
    """Cut at blanks and line feeds, for tokenizers that drop white space before they split words."""
    return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """An encoder of texts for the tokenizer stored at ``path``, without special tokens around them.

    It gives each text's ids as little-endian unsigned 32-bit integers. A Python worker keeps it from one task to the next.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    if is_byte_level(config):
        encode = byte_level_encoding(config).encode_to_numpy
        return lambda texts: [encode(t, allowed_special="all").astype("<u4", copy=False).tobytes() for t in texts]
    by_word = WordIds(words, word_encoder(path, config))
    if not marks_word_ends(config):
        return by_word
    encode_common = marked_word_encoder(config)
    special = re.compile("|".join(re.escape(t["content"]) for t in config["added_tokens"]) or "(?!)")

    def encode_all(texts: list[str]) -> list[bytes]:
        common = [(t.isascii() or not _UNCOMMON.search(t)) and not special.search(t) for t in texts]
        rest = iter(by_word([t for t, c in zip(texts, common) if not c]))
        return [encode_common(t) if c else next(rest) for t, c in zip(texts, common)]

    return encode_all
