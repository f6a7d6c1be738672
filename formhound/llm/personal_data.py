"""Personal data, and the words around it that give it away.

Addresses, card and phone numbers are found by patterns. They are the protected entities of a second step
after the information-theoretic model of text sanitisation: a word that keeps turning up in the same texts as an
entity tells a reader about it even when the entity itself is blanked. How much it tells is the pointwise mutual
information of word and entity over the corpus, as a share of all the information the entity holds:

    disclosure = log(p(word, entity) / (p(word) p(entity))) / -log p(entity)

It is 1 for a word that occurs only with the entity and 0 for one that is independent of it. Words beyond
one threshold are generalised to a placeholder, beyond a higher one removed, wherever they stand in a text with
the entity. An entity needs no least number
of occurrences: for one that occurs once, the disclosure is how rare the word is in the corpus.

All of it is DataFrame operations. Rows and columns: a NULL text is empty and has no spans. Repeated rows
each keep their own result, a NULL id stays NULL. Only the two named columns are read, except by
``sanitise``, which keeps all. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formhound.llm.skew import join_groups, keeps_columns, split_by_partner
from formhound.session import stored

# A match can begin only where its run of characters begins or the match before it ended, and repeats never
# give characters back: the same matches as without these marks, in time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_WORD = r"(?<!\p{L})\p{L}{3,}+"
PIECE = 1024  # characters of a text that are worked on at a time, so that long texts take linear time
MATCHES = 256  # matches of a text that are listed at a time, for the same reason
_SPANS = "array<struct<start:int,end:int,instead:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(items: Column) -> Column:
    """An array cut into arrays of up to ``MATCHES`` items, at least one."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(MATCHES)), lambda i: F.slice(items, i + 1, F.lit(MATCHES)))


def _holds(kind: str, match: Column) -> Column:
    """Whether a match is what its pattern looks for."""
    value = match["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _only(kind: str):
    return lambda match: _holds(kind, match)


def _located(text: Column, pattern: str) -> Column:
    """All matches as structs of start, end (exclusive, in characters) and value."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["value"].isNull(), seen["spans"]).otherwise(F.array_append(seen["spans"], span)).alias("spans"))

    def shifted(blocks: Column) -> Column:
        """Places in the blocks count from each block's start; add where that lies."""
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda found, b: F.array_append(found, F.element_at(found, -1) + b["at"]))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), lambda b, at: F.transform(b["spans"], lambda x: F.struct(
            (x["start"] + at).alias("start"), (x["end"] + at).alias("end"), x["value"].alias("value")))))

    located = lambda block: F.aggregate(block, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)
    pairs = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
    return _once(_once(pairs, lambda own: F.transform(_blocks(own), located)), shifted)


def _entities(text: Column) -> dict[str, Column]:
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    possible = {"email": text.contains("@"), "ip": text.rlike("[0-9]\\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"), "phone": text.contains("+")}
    return {kind: F.when(possible[kind], F.filter(_located(text, pattern), _only(kind))).otherwise(none)
            for kind, pattern in PATTERNS.items()}


def _merged(spans: Column) -> Column:
    """Sorted spans (start, end, instead) without overlaps: one that begins inside an earlier one only extends it."""
    def add(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"), last["instead"].alias("instead"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > x["start"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.array_append(done, x))

    def join(done: Column, block: Column) -> Column:
        """Only the last span so far can reach into the next block."""
        before = F.greatest(F.size(done) - 1, F.lit(0))
        return F.concat(F.slice(done, F.lit(1), before), F.aggregate(F.concat(F.slice(done, before + 1, F.lit(1)), block), F.array().cast(_SPANS), add))

    return _once(spans, lambda own: F.aggregate(_blocks(own), F.array().cast(_SPANS), join))


def _rewritten(text: Column, spans: Column) -> Column:
    """The text with each span (start, end, instead) replaced; spans are sorted and do not overlap."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda x: x["end"]))
    gaps = F.arrays_zip(ends.alias("start"), F.concat(F.transform(spans, lambda x: x["start"]), F.array(F.length(text))).alias("end"),
                        F.concat(F.transform(spans, lambda x: x["instead"]), F.array(F.lit(""))).alias("instead"))

    def part(pieces: Column, x: Column) -> Column:
        first = F.floor(x["start"] / PIECE).cast("int")
        held = F.array_join(F.slice(pieces, first + 1, F.floor(x["end"] / PIECE).cast("int") - first + 1), "")
        return F.concat(F.substring(held, x["start"] % PIECE + 1, x["end"] - x["start"]), x["instead"])

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return _once(pieces, lambda own: F.array_join(F.transform(gaps, lambda x: part(own, x)), ""))


def _words(text: Column, entities: Column) -> Column:
    """All words outside the entities, in small letters, with their places."""
    blank = F.transform(entities, lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"), F.repeat(F.lit(" "), e["end"] - e["start"]).alias("instead")))
    rest = _once(_merged(F.sort_array(blank)), lambda spans: _rewritten(text, spans))
    pieces = _once(rest, lambda own: _located(own, rf"(?s).{{1,{PIECE}}}+\p{{L}}*+"))  # no word is cut
    return F.flatten(F.transform(pieces, lambda piece: F.transform(_located(piece["value"], _WORD), lambda w: F.struct(
        (w["start"] + piece["start"]).alias("start"), (w["end"] + piece["start"]).alias("end"), F.lower(w["value"]).alias("word")))))


def _revealing(found: DataFrame, documents: DataFrame, text_col: str, threshold: float) -> DataFrame:
    """Columns row, word and disclosure: the words of each text that tell at least ``threshold`` about an entity in it.

    ``found`` has one row per text with an entity: row, values and words. Entities that occur in exactly the same
    texts share all their disclosures, so each such set of texts is counted once, however many entities it has.
    """
    total = documents.count()
    entities = found.select("row", F.explode(F.array_distinct("values")).alias("value"))
    texts = stored(entities.groupBy("value").agg(F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("row")).alias("a"),
                                                 F.bit_xor(F.xxhash64("row", F.lit(1))).alias("b")), "entities")
    group = ["with_entity", "a", "b"]
    owners = join_groups(entities, texts, ["value"], "with_entity").select("row", *group).distinct()

    def disclosure(both: str) -> Column:
        return (F.log(F.col(both) * total / F.col("with_word") / F.col("with_entity"))
                / F.greatest(F.log(total / F.col("with_entity")), F.lit(1e-9)))

    words = found.select("row", F.explode(F.array_distinct("words.word")).alias("word"))
    everywhere = documents.select(F.explode(F.array_distinct(F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\P{L}+"), F.lower))).alias("word"))
    spread = everywhere.groupBy("word").agg(F.count("*").alias("with_word"))  # counted within each task before it is shuffled
    known = stored(words.groupBy("word").agg(F.count("*").alias("seen")).join(spread, "word", "left")
                   .select("word", "seen", F.greatest("seen", "with_word").alias("with_word")), "words")
    # No word shares more texts with an entity than the entity has: common words fall below the threshold here already.
    pairs = stored(join_groups(words, known, ["word"], "seen").select("row", "word", "with_word").join(owners, "row")
                   .where(disclosure("with_entity") >= threshold), "pairs")
    told = (pairs.groupBy(*group, "word", "with_word").agg(F.count("*").alias("both")).withColumn("disclosure", disclosure("both"))
            .where(F.col("disclosure") >= threshold).select(*group, "word", "disclosure"))
    return pairs.join(told, [*group, "word"]).groupBy("row", "word").agg(F.max("disclosure").alias("disclosure"))


def find_personal_data(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", generalise: float = 0.6,
                       remove: float = 0.9) -> DataFrame:
    """One row per input row: doc_id, an array of spans for each kind of entity, ``terms`` and ``row_key``.

    Spans have start, end and value; terms also have ``action``, either generalise or remove. ``row_key`` is
    a hash of id and text, to find the row again where ids repeat.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    found = found.select("*", *[spans.alias(kind) for kind, spans in _entities(F.col("text")).items()])
    every = F.concat(*PATTERNS)
    kept = stored(found.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), *PATTERNS, F.transform(every, lambda e: e["value"]).alias("values"),
                               F.when(F.size(every) > 0, _words(F.col("text"), every)).alias("words"))
                  .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    holders = kept.where(F.size("values") > 0).select("row", "values", "words")
    told = _revealing(holders, documents, text_col, generalise)
    terms = (holders.select("row", F.explode("words").alias("w")).select("row", "w.*").join(told, ["row", "word"])
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", F.col("word").alias("value"), F.when(
                 F.col("disclosure") >= remove, "remove").otherwise("generalise").alias("action")))).alias("terms")))
    return kept.drop("values", "words").join(terms, "row", "left").drop("row").withColumn(
        "terms", F.coalesce("terms", F.array().cast("array<struct<start:int,end:int,value:string,action:string>>")))


@keeps_columns
def sanitise(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **thresholds) -> DataFrame:
    """The input with entities replaced by their kind in brackets and revealing words generalised or removed.

    All columns and rows stay; a text without personal data stays as it is, NULL included.
    """
    spans = find_personal_data(documents, id_col=id_col, text_col=text_col, **thresholds)
    span = lambda instead: lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), instead(x).alias("instead"))
    entities = F.concat(*[F.transform(kind, span(lambda x, kind=kind: F.lit(f"[{kind.upper()}]"))) for kind in PATTERNS])
    terms = F.transform("terms", span(lambda x: F.when(x["action"] == "remove", "").otherwise("[TERM]")))
    few = stored(spans.select("row_key", F.sort_array(F.concat(_merged(F.sort_array(entities)), terms)).alias("_spans")).where(F.size("_spans") > 0)
                 .dropDuplicates(["row_key"]).withColumnRenamed("row_key", "_key"), "spans")
    text = F.col(text_col)
    keyed = documents.withColumn("_key", F.xxhash64(F.col(id_col).cast("long"), F.coalesce(text, F.lit(""))))
    near, rest = split_by_partner(keyed, few, "_key")
    changed = near.join(few, "_key", "left").withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(_rewritten(text, F.col("_spans"))))
    return changed.drop("_key", "_spans").unionByName(rest.drop("_key"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every text of the document table."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    named = lambda kind, column: F.transform(column, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))
    base = F.concat(*[named(kind, F.col(kind)) for kind in PATTERNS])
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, named("term", F.col("terms"))), ",").alias("spans"))
