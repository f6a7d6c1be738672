"""Spelling groups against a plain comparison of all words, on rows made up here."""

import os
import random
import re
import zlib
from collections import Counter

from formhound.llm import spellings


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(rows):
    n = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            n[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    form, around = {}, {}
    for w in n:
        around[w] = [o for o in n if near(w, o)]
        best = min(around[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, str(form[w]), root(w), n[w], len(around[w]), str(n.get(form[w]))) for w in n)


def made_up_rows():
    rng = random.Random(7)
    stems = ["".join(rng.choices("abnéÀx÷", k=rng.randint(4, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa"]
    change = lambda w: w[:(i := rng.randrange(len(w)))] + rng.choice(["", "a", "É", w[i] * 2]) + w[i + 1:]
    vocabulary = stems + [change(w) for w in stems * 3]
    vocabulary += [change(w) for w in vocabulary]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = [(i, rng.choice([" ", "9", "ā"]).join(x.upper() if rng.random() < .1 else x for x in rng.choices(vocabulary, weights, k=60))) for i in range(150)]
    return rows + [(1000, None), (1001, ""), (1002, "banana " * 5000), (3, rows[3][1])]


def test_equals_a_plain_comparison(spark, scratch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, word string, n int")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    got = spellings.document_spellings(spark, scratch)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = sorted((r.word, str(r.form), r.root, r.n, r.n_near, str(r.form_n)) for r in got.collect())
    assert got == expected(rows) and len(got) > 200 and any(r[1] not in ("None", r[2]) for r in got)
    assert spellings.group_spellings(spellings.word_counts(docs.where("false"))).count() == 0


def test_pivots_weigh_least():
    rng = random.Random(2)
    for _ in range(2000):
        places = sorted(rng.sample(range(9), rng.randint(3, 7)))
        weights = [rng.randint(1, 9) for _ in places]
        a, b = spellings.choose_pivots(places, weights)
        weight = dict(zip(places, weights))
        assert b - a >= 2 and weight[a] + weight[b] == min(weight[x] + weight[y] for x in places for y in places if y - x >= 2)
