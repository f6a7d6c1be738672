"""Token counts against the tokenizer library on small rows made up here."""

import os
import random

import pytest
from tokenizers import Tokenizer

from formhound.llm import token_counts, tokens
from formhound.llm.batches import tokenizer_file
from formhound.llm.tokens import text_encoder

PARTS = ["'s", "'re", "'", " ", "  ", "\n", "\t", "a", "Bcd", "ü", "İ", "ΑΣ", "ß", "́", "1", "23", "<|endoftext|>", "<|endo", "!", "%%", "日本", "😀",
         "\xa0", "\x00", "\x85", "ll", "’"]


def mixture(seed: int, most: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choices(PARTS, k=rng.randint(0, most)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    path = tokenizer_file(name)
    library, strings = Tokenizer.from_file(path), [mixture(i, 14) for i in range(20_000)]
    for text, ids in zip(strings, text_encoder(path)(strings)):
        assert memoryview(ids).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_of_common_letters_need_no_word_memory(monkeypatch):
    seen = []
    monkeypatch.setattr(tokens, "word_encoder", lambda path, config: lambda words: seen.extend(words) or [[] for _ in words])
    path, rng = tokenizer_file("word_bpe_49k.json"), random.Random(4)
    letters = [chr(c) for c in (*range(0x250), *range(0x2010, 0x2028), 0x20AC)]
    texts = [f"{c} ab{c}cd{c}{c}'s{c}e" for c in letters] + ["".join(rng.choices([*letters, *"etaoin '" * 40], k=40)) for _ in range(5000)]
    library = Tokenizer.from_file(path)
    for text, ids in zip(texts, text_encoder.__wrapped__(path)(texts)):
        assert memoryview(ids).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    assert not seen


def test_counts_equal_the_library(spark):
    texts = [mixture(i, 400) for i in range(200)] + [None, "", " " * 3000, "a" * 5000, "ab <|endoftext|>" * 300, "x" * 700 + " y" * 700,
                                                     "😀a" * 2000, "a " * 60_000]
    rows = [(i // 2 if i % 7 else None, t, "clash", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n_tokens int").repartition(3)
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = sorted((str(i), len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)
    for chunk, overlap in ((60, 30), (2000, 100), (50_000, 500)):
        got = token_counts.count_tokens(docs, path, chunk=chunk, overlap=overlap).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == expected
    assert token_counts.count_tokens(docs.where("false"), path).count() == 0


def test_registered_columns(spark, scratch):
    spark.createDataFrame([(1, "one two"), (2, "word " * 600), (3, None)], "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.document_token_counts(spark, scratch).collect()}
    assert got == {1: (7, 2, False), 2: (3000, 601, True), 3: (0, 0, False)}
