"""Work on one text or page grows with its length, not with its square; personal data against plain patterns. All values are made up."""

import hashlib
import os
import random
import re
import time

from formhound.llm import personal_data
from formhound.llm.main_text import main_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    spans = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(k, m.group())]
    listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    return *(sum(k == kind for k, *_ in spans) for kind in PATTERNS), hashlib.sha256(listed.encode()).hexdigest()


def test_base_spans_equal_plain_patterns(spark, scratch):
    rng = random.Random(5)
    parts = ["a.b@c.example", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111", "5500-0000-0000-0004", "+49 (30) 1234-567", "+1", "é", "😀", " ", "\n", ".", "-", "7", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)] + [None, "", " ".join(f"10.0.{i % 256}.{i % 250}" for i in range(3000))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in personal_data.document_personal_data(spark, scratch).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_many_addresses_take_linear_time(spark):
    def seconds(count):
        docs = spark.createDataFrame([(1, " ".join(f"10.{i % 256}.0.{i % 250}" for i in range(count)))], "doc_id long, text string")
        start = time.time()
        personal_data.sanitise(docs).collect()
        return time.time() - start

    seconds(100)
    assert seconds(40_000) < 3 * seconds(10_000) + 10


def test_deep_pages_take_linear_time():
    def seconds(depth):
        start = time.process_time()
        assert main_text("<div>" * depth + "<p>Some words of an article.</p>" * 3 + "</div>" * depth).startswith("Some words")
        return time.process_time() - start

    seconds(100)
    assert seconds(32_000) < 10 * seconds(8_000) + 1
