"""Phrase mining against a plain count on small texts made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from formhound.llm import collocations as c


def expected(rows, least, covered, first):
    n, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                for i in range(len(words) - k + 1):
                    f[lang][tuple(words[i:i + k])] += 1
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) and 100 * b >= covered * a
                   for q, b in candidates.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:first], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    words = ["ab", "Ab", "É", "é", "x\xa0y", "der", "die", "und", "so", "1", "'", "😀", "\x00"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ; "]
    text = lambda k: "".join(rng.choices(words, range(len(words), 0, -1))[0] + rng.choice(ends) for _ in range(k))
    return [(rng.choice(["de", "fr", None, "und"]), text(rng.randint(0, 60))) for _ in range(300)] + [
        ("de", None), ("de", ""), ("xx", " .\n"), ("fr", "new york city " * 3000), ("de", "a " * 40_000)]


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(a, b, "clash", 1) for a, b in rows], "lang string, text string, word string, n int").repartition(5)
    for least, covered, first in ((10, 50, 2000), (3, 80, 7)):
        got = c.collocations(docs, least=least, covered=covered, first=first).collect()
        assert sorted(map(tuple, got)) == expected(rows, least, covered, first)
    assert c.collocations(docs.where("false")).count() == 0


def test_quicksort_equals_the_sort_of_small_partitions(monkeypatch):
    rng = np.random.default_rng(1)
    keys = [rng.zipf(1.5, 20_000).clip(max=50) - 1 for _ in range(3)]
    keys[2][::5] = -1
    sizes = rng.integers(1, 4, 20_000)
    prefixes = lambda: sorted((tuple(int(k[i]) for k in keys[:d]), int(n)) for i, d, n in zip(*c.equal_prefixes(keys, sizes, 10, 2)))
    at_once = prefixes()
    monkeypatch.setattr(c, "SMALL", 100)
    assert prefixes() == at_once and len(at_once) > 100


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 10**13 + 7, 10**13 + 9, 3 * 10**14 + 1
    row = spark.range(1).select(c._score(F.lit(a), F.lit(left), F.lit(right)).alias("s")).first()
    assert row.s == 10**6 * a * a // (left * right)
