"""Code lengths of the language model against a plain version over dictionaries, and its size with many languages."""

import math
import pickle
import random
from collections import Counter, defaultdict

import pytest

from formhound.llm import language


def plain_bits(sample, text):
    """Bits of ``text`` after counting ``sample``: the longest context that saw the byte answers, each longer one costs an escape."""
    followed = defaultdict(Counter)
    joined = b"\n\n\n" + b"\n\n\n".join(sample)
    for i in range(3, len(joined)):
        for length in range(4):
            followed[joined[i - length:i]][joined[i]] += 1
    total, padded = 0.0, b"\n\n\n" + text
    for i in range(3, len(padded)):
        for length in (3, 2, 1, 0):
            seen = followed.get(padded[i - length:i])
            if seen and padded[i] in seen:
                total -= math.log2(seen[padded[i]] / (seen.total() + len(seen)))
                break
            if seen:
                total -= math.log2(len(seen) / (seen.total() + len(seen)))
        else:
            total += 8
    return total


def made_up_texts(rng, letters, n):
    return ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(n)]


def test_equals_plain_version(spark):
    rng = random.Random(5)
    alphabets = {"a": "abcde ", "b": "cdefé ", "c": "xyzжд\n"}
    samples = {k: [t.encode() for t in made_up_texts(rng, v, 15)] for k, v in alphabets.items()} | {"empty": [b""]}
    rows = [(i, t) for i, t in enumerate([*made_up_texts(rng, "abcdefxyzé жд\n€", 60), "a", "", None, "€", "abc" * 5000])]
    got = language.identify(spark.createDataFrame(rows, "doc_id long, text string"), language.fit(samples)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[r.doc_id][1]
        if not text or not any(c.isalpha() for c in text):
            assert (r.lang_pred, r.score) == ("und", 0.0)
            continue
        bits = {k: plain_bits(v, text.encode()) for k, v in samples.items()}
        assert bits[r.lang_pred] == pytest.approx(min(bits.values()), rel=1e-5)
        assert r.score == pytest.approx(1 / sum(2.0 ** max(min(bits.values()) - b, -1000) for b in bits.values()), rel=1e-2)


def test_size_grows_with_the_samples_only():
    rng = random.Random(6)
    samples = {f"l{i}": [t.encode() for t in made_up_texts(rng, [chr(rng.randint(97, 0x24F)) for _ in range(30)], 50)] for i in range(100)}
    size = sum(len(t) + 3 for texts in samples.values() for t in texts)
    assert len(pickle.dumps(language.fit(samples))) < 100 * 270_000 + 28 * size
