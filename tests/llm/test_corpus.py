"""Corpus operators against brute force on small rows made up here, odd ones included."""

import hashlib
import io
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from formhound.llm import (exact_dedup, language, main_text, near_dedup, packing, personal_data, piece_bpe, quality, token_files,
                           top_products)
from formhound.llm.batches import tokenizer_file
from formhound.llm.sampling import labelled_texts
from formhound.llm.skew import join_groups
from formhound.session import scratch_path, stored

SCHEMA = "doc_id long, text string, score string, n long, row int, key string, start int"  # the last five must not clash


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


def odd_rows() -> list[tuple[int | None, str | None]]:
    base = words(1, 60)
    changed = base.split()
    changed[30] = "other"
    return [(1, base), (2, base), (3, " ".join(changed)), (4, None), (5, ""), (6, "  \n\t "), (7, "One two"), (8, "one  TWO"), (9, words(2, 20_000)),
            (10, "ünï cödé 日本語 😀 \x00 a  b\n\n c "), (11, words(3, 12)), (12, words(3, 12) + " tail"), (None, base), (7, "One two"), (7, "else"),
            (13, "<|endoftext|> it's don't... <s> ▁x")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2, "k", 3) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, odd_rows())


def test_token_files_give_back_every_document(spark, docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    files = token_files.write_token_files(docs, scratch_path(spark, "t"), path, 2, files=3)
    got = sorted((r.start, r.doc_id, bytes(r.ids)) for r in token_files.read_token_files(files).collect())
    tokenizer = Tokenizer.from_file(path)
    ids = lambda t: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
    assert sorted((str(i), x) for _, i, x in got) == sorted((str(i), ids(t)) for i, t in odd_rows())
    assert [i for _, i, _ in got] == sorted((i for i, _ in odd_rows()), key=lambda i: (i is not None, i))
    assert [s for s, _, _ in got] == np.cumsum([0, *(len(x) // 4 for _, _, x in got)])[:-1].tolist()


def test_token_file_reads_one_document_and_notices_damage():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    for i in (3, 5, 5, 9):
        writer.add(i, bytes([i] * 400))
    writer.finish()
    reader = token_files.TokenFileReader(io.BytesIO(out.getvalue()))
    assert reader.find(5) == [1, 2] and reader.find(4) == [] and reader.document(3) == bytes([9] * 400)
    damaged = bytearray(out.getvalue())
    damaged[int(reader.starts[1]) + 12] ^= 1
    with pytest.raises(Exception):
        token_files.TokenFileReader(io.BytesIO(bytes(damaged))).document(1)


def test_exact_copies(spark, docs):
    got = exact_dedup.find_copies(docs, fan_in=2).collect()
    groups = defaultdict(list)
    for i, t in odd_rows():
        groups[hashlib.sha256((t or "").encode()).hexdigest()].append(i)
    assert len(got) == len(odd_rows())
    for r in got:
        own = groups[r.text_sha256]
        assert r.group_size == len(own) and r.keep_id == max(i for i in own if i is not None)
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    smallest = {r.keep_id for r in exact_dedup.find_copies(docs.where("doc_id < 3"), keep="smallest").collect()}
    assert smallest == {1}


def test_pieces_equal_the_library(spark, docs):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = sorted((str(r.doc_id), tuple(r.ids), r.text) for r in piece_bpe.decode(piece_bpe.encode(docs, model), model).collect())
    assert got == sorted((str(i), tuple(e := library.encode(t or "")), library.decode(e)) for i, t in odd_rows())
    encode = piece_bpe.piece_encoder(model)
    rng = random.Random(4)
    pieces = [p.replace("▁", " ") for p in piece_bpe.PieceTable(model).ids]
    mixed = ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(3000)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encode(mixed)] == library.encode(mixed)


def test_quality_learns_marks_of_junk(spark):
    rows = [(words(i, 80).encode() if i % 2 else words(i, 80).replace(" ", "*** ").encode(), i % 2) for i in range(200)]
    net = quality.fit(rows[:150], epochs=6)
    assert np.mean([(net.score(t) >= 0.5) == y for t, y in rows[150:]]) > 0.95
    long = words(9, 300_000).encode()
    assert 0 <= net.score(b"") <= 1 and net.score(long) > 0.5
    assert quality.fit([]).score(b"x") == pytest.approx(0.5)


def test_training_texts_are_whole(spark, docs):
    labels = spark.createDataFrame([(9, 1), (7, 0)], "doc_id long, quality int")
    assert (words(2, 20_000), 1) in labelled_texts(docs, labels, "quality")


def test_quality_keeps_rows_and_columns(spark, docs):
    got = quality.score(docs, quality.fit([]), score_col="own")
    assert got.columns == [*docs.columns, "own"] and got.count() == len(odd_rows())


def test_main_text():
    body = "Some longer sentence of the article, with words. " * 5
    page = f"""<body><nav><a>Home</a></nav><div class="cookie-notice">{body}</div><article><header><h1>Title &amp; more</h1></header>
      <p>{body}<b>bold</b>text<p>Short.<script>x < 1</script></article><div id="comments"><p>{body}</p></div><footer>&copy;</footer>"""
    assert main_text.main_text(page) == " ".join(f"Title & more {body}boldtext Short.".split())
    plain = f"<div><h1>T</h1><div><p>{body}</p><p>{body}</p></div></div><ul><li><a>a</a><li><a>b</a></ul>"
    assert main_text.main_text(plain) == " ".join(f"T {body} {body}".split())
    assert [main_text.main_text(x) for x in ("", "text", "<p>a<p>b", "<", "</div></p>", "<div>" * 3000 + "deep")] == ["", "text", "a b", "<", "", "deep"]


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='no-sidebar'", "div class='sidebar'", "form id='aspnetForm'"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_main_text_survives_wrappers(wrapper, inner):
    body = "Some longer sentence of the article, with words. " * 5
    page = f"<body><{wrapper}><nav><a>Home</a></nav><{inner}><p>{body}</p><p>{body}</p></{inner}><div class='left-sidebar'>Other</div></{wrapper.split()[0]}></body>"
    assert main_text.main_text(page) == f"{body}{body}".strip()


def test_near_copies_equal_all_pairs(spark):
    rng, rows = random.Random(8), odd_rows()
    for family in range(12):
        start = words(100 + family, rng.choice([6, 9, 14, 17, 40, 120])).split()
        for _ in range(14):
            own = list(start)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = rng.choice(["x", "y", "zz"])
            rows.append((len(rows) + 100, " ".join(own)))

    def shingles(text):
        own = (text or "").encode().lower().split()
        return frozenset(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset()

    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = {x: min((i for (i, _), y in zip(rows, label) if y == x and i is not None), default=None) for x in label}
    expected = sorted((str(i), len(s), str(least[x])) for (i, _), s, x in zip(rows, sets, label))
    got = near_dedup.find_groups(table(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected


@pytest.mark.parametrize("common", [40, 1500])
def test_only_large_groups_are_broadcast(spark, common):
    keys = [0] * common + [i // 3 for i in range(3, 90)]
    rows = stored(spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key long, row long"), "rows")
    groups = stored(rows.groupBy("key").agg(F.count("*").alias("n")), "groups")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_groups(rows, groups, ["key"], "n")
        assert ("Broadcast" in joined._jdf.queryExecution().executedPlan().toString()) == (common > 1000)
        assert sorted(map(tuple, joined.collect())) == sorted((k, i, keys.count(k)) for i, k in enumerate(keys))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_packing_fills_sequences_without_gaps(spark, docs):
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), 0, 64).collect()
    whole, places = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length * 4 == len(p.ids) and zlib.crc32(bytes(p.ids)) == p.ids_crc32
        places[p.sequence_id].append((p.offset, p.length))
    for own in places.values():
        assert [o for o, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))])[:-1].tolist() and sum(n for _, n in own) <= 64
    assert len(places) <= -(-sum(p.length for p in pieces) // 64) + 1
    assert {p.doc_id for p in pieces} == {i for i, _ in odd_rows()}


def test_packed_sequences_hold_their_tokens(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    own = docs.where("doc_id in (1, 3, 9)")
    pieces = sorted(corpus_pipeline.pack_sequences(spark, own, "").collect(), key=lambda p: (p.doc_id, p.start))
    for doc_id, text in {r.doc_id: r.text for r in own.collect()}.items():
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces if p.doc_id == doc_id), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_language(spark, docs):
    sample = {"a": [words(i, 50).encode() for i in range(20)], "b": [words(i, 50).translate(str.maketrans("abcde", "vwxyz")).encode() for i in range(20)]}
    trees = language.fit(sample)
    rows = table(spark, [(1, words(77, 30)), (2, words(78, 30).translate(str.maketrans("abcde", "vwxyz"))), (3, None), (4, "12 34"), (5, "a")])
    got = {r.doc_id: r.lang_pred for r in language.identify(rows, trees).collect()}
    assert got == {1: "a", 2: "b", 3: "und", 4: "und", 5: got[5]} and got[5] in "ab"
    assert language.identify(docs, trees).count() == len(odd_rows())


def test_language_scores_do_not_depend_on_neighbours(spark):
    trees = language.fit({"a": [words(i, 50).encode() for i in range(20)], "b": [words(i, 50).upper().encode() for i in range(20)]})
    rows = [(i, t) for i, t in enumerate(["ab", "AB", "aB c", "x", "Ab cd", "b"])]
    together = {r.doc_id: r.score for r in language.identify(table(spark, rows).coalesce(1), trees).collect()}
    for row in rows:
        assert language.identify(table(spark, [row]), trees).first().score == pytest.approx(together[row[0]], abs=1e-9)


def test_personal_data(spark):
    # All addresses and numbers here are made up for the test.
    text = "é mail a.b@c.example.org, 10.0.0.255 and 10.0.0.256; card 4111 1111 1111 1111, not 4111 1111 1111 1112; +49 (30) 123-4567."
    near = [(i, f"{words(i, 30)} zanzibar secret@corp.example {words(i + 50, 30)}") for i in range(20, 26)]
    ordinary = " ".join(["mail and card not", *[words(i, 30) for i in [*range(20, 26), *range(70, 76)]]])  # all words but zanzibar are common
    rows = table(spark, [(1, text), (2, None), (3, ""), *near, *[(i, words(i, 40)) for i in range(40, 80)], *[(i, ordinary) for i in range(100, 130)]])
    got = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    value = lambda spans: [s.value for s in spans]
    assert value(got[1].email) == ["a.b@c.example.org"] and value(got[1].ip) == ["10.0.0.255"]
    assert value(got[1].card) == ["4111 1111 1111 1111"] and value(got[1].phone) == ["+49 (30) 123-4567"]
    assert all(text[s.start:s.end] == s.value for kind in personal_data.PATTERNS for s in got[1][kind])
    assert value(got[20].terms) == ["zanzibar"] and got[40].terms == [] and got[2].email == []
    clean = {r.doc_id: r.text for r in personal_data.sanitise(rows).collect()}
    assert clean[2] is None and clean[40] == words(40, 40) and "zanzibar" not in clean[21] and "[EMAIL]" in clean[21]
    assert clean[1].startswith("é mail [EMAIL], [IP] and 10.0.0.256; card [CARD], not")


def test_rare_words_reveal_personal_data_seen_once(spark):
    # The address and the names are made up for the test.
    rows = table(spark, [(1, "please write to quillfeather at only.once@corp.example today"), *[(i, "please write to someone at work today") for i in range(2, 60)]])
    got = {r.doc_id: [(t.value, t.action) for t in r.terms] for r in personal_data.find_personal_data(rows).collect()}
    assert got.pop(1) == [("quillfeather", "remove")] and not any(got.values())


def test_revealing_words_are_hidden_in_the_whole_text(spark):
    # The addresses and the names are made up for the test.
    filler = "please write to someone at work today. " * 80
    letter = f"Quillfeather: {filler}münchen@x.example, +41 11 111 111 111 and one@corp.example {filler}QUILLFEATHER 😀 {filler}bye quillfeather"
    rows = table(spark, [(1, letter), (2, f"{filler} quillfeather"), *[(i, f"{filler} and bye") for i in range(3, 90)]])
    clean = {r.doc_id: r.text for r in personal_data.sanitise(rows).collect()}
    hidden = "[TERM]" if "[TERM]" in clean[1] else ""
    assert clean[1] == f"{hidden}: {filler}mü[EMAIL], [PHONE] and [EMAIL] {filler}{hidden} 😀 {filler}bye {hidden}"
    assert clean[2] == f"{filler} quillfeather"  # no personal data in this text


def test_largest_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: (rng.normal(size=8) * rng.choice([0.1, 1, 5])).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 330)} | {400: [0.0] * 8}
    odd = {500: None, 501: [1.0, None], 502: [float("nan")] * 8, 503: []}
    df = spark.createDataFrame([(i, v, 1.0) for i, v in {**vectors, **odd}.items()], "vec_id long, embedding array<double>, norm double")
    got = top_products.largest_products(df, F.col("vec_id") % 50 == 0, 5, scale=16, block_rows=40, query_rows=3).collect()
    whole = {i: np.floor(np.array(v) * 16) for i, v in vectors.items()}
    expected = [(q, n + 1, i, -s) for q in whole if q % 50 == 0
                for n, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])]
    assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("operator", [
    exact_dedup.find_copies, exact_dedup.drop_copies, near_dedup.find_groups, near_dedup.drop_near_copies, personal_data.sanitise,
    lambda d: packing.pack(d, tokenizer_file("byte_bpe_50k.json"), 0, 64),
    lambda d: piece_bpe.encode(d, tokenizer_file("piece_bpe_32k.model")),
    lambda d: token_files.read_token_files(token_files.write_token_files(d, scratch_path(d.sparkSession, "t"), tokenizer_file("word_bpe_49k.json"), 2))])
def test_empty_tables_give_empty_results(spark, docs, operator):
    assert operator(docs.limit(0)).count() == 0
