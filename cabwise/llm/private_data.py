"""Personal data in texts, and the terms that give it away.

Mail addresses, IP addresses, card and phone numbers are found by pattern.
Each value is a protected entity, and so is having a value of a kind at all: a
name may stand beside another address each time. Words that stand near entities
are weighed by how much of an entity's information they disclose: with p(e) the
share of texts that hold entity e, and p(e|t) the share of the texts with term t
in which t stands near e, a term discloses `1 - log p(e|t) / log p(e)` of it,
from 0 (nothing) to 1 (t gives e away).
Terms above a threshold are marked as well, wherever they stand. Marked spans
can be replaced by the name of their kind. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.storage import saved

# Possessive forms of the patterns, with the same matches: they neither go back
# over what they have read nor start again inside a run that has failed.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# How far from an entity a term counts as near it, in characters.
NEAR = 100
# How much of an entity a term may disclose.
MOST_DISCLOSED = 0.9
# A term must stand near an entity in so many different texts; copies of one text count once.
LEAST_TEXTS = 5
# Characters of text, and entries of an array, that are handled as one block where the work on a block grows faster than its size.
TEXT_BLOCK, ARRAY_BLOCK = 16_384, 256
# Terms that are broadcast at most; more are joined by shuffling.
MOST_BROADCAST = 500_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
    "card": lambda value: F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(sizes: Column) -> Column:
    """The sum up to and with each entry of an array of ints. Appending copies an array, so sums are made in blocks."""

    def of_block(first: Column) -> Column:
        add = lambda done, size: F.array_append(done, F.element_at(done, -1) + size)
        return F.aggregate(F.slice(sizes, first, ARRAY_BLOCK), F.array(F.lit(0)), add)

    def joined(blocks: Column) -> Column:
        add = lambda done, block: F.array_append(done, F.element_at(done, -1) + F.element_at(block, -1))
        before = F.slice(F.aggregate(blocks, F.array(F.lit(0)), add), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda block, start: F.transform(F.slice(block, 2, ARRAY_BLOCK), lambda end: end + start)))

    starts = F.sequence(F.lit(1), F.size(sizes), F.lit(ARRAY_BLOCK))
    return F.when(F.size(sizes) > 0, _let(F.transform(starts, of_block), joined)).otherwise(F.array().cast("array<int>"))


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of a pattern as an array of (start, rank, end, kind, value), in code points, end exclusive."""
    rank = KINDS.index(kind) if kind in KINDS else len(KINDS)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def placed(part: Column, end: Column) -> Column:
        start = end - F.length(part["value"])
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))

    def spans(found: Column) -> Column:
        sizes = F.transform(found, lambda part: F.length(part["gap"]) + F.length(part["value"]))
        return F.zip_with(found, _let(sizes, running_sums), placed)

    return _let(F.filter(parts, lambda part: part["value"].isNotNull()), spans)


def text_blocks(text: Column) -> Column:
    """The text in pieces of `TEXT_BLOCK` characters. A place in a piece is found quickly, one in a very long text isn't."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))


def _around(blocks: Column, span: Column) -> tuple[Column, Column]:
    """The characters within reach before and after a span."""

    def block(number: Column) -> Column:
        return F.coalesce(F.when(number >= 0, F.get(blocks, number)), F.lit(""))

    first, last = F.floor(span["start"] / TEXT_BLOCK).cast("int"), F.floor(span["end"] / TEXT_BLOCK).cast("int")
    size, reach = F.least(span["start"], F.lit(NEAR)), F.greatest(first - 1, F.lit(0)) * TEXT_BLOCK
    before = F.substring(F.concat(block(first - 1), block(first)), span["start"] - size - reach + 1, size)
    return before, F.substring(F.concat(block(last), block(last + 1)), span["end"] - last * TEXT_BLOCK + 1, F.lit(NEAR))


def base_spans(text: Column) -> Column:
    """The valid matches of all four kinds, by start and then kind."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    needed = {"email": ("@", EMAIL), "ip": (".", IP), "card": ("", CARD), "phone": ("+", PHONE)}

    def valid(kind: str, sign: str, pattern: str) -> Column:
        found = F.filter(matches(text, F.lit(pattern), kind), lambda span: _VALID[kind](span["value"]))
        return F.when(F.contains(text, F.lit(sign)), found).otherwise(none)

    return F.array_sort(F.concat(*(valid(kind, *how) for kind, how in needed.items())))


def spans_text(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]++"), lambda w: w != "")


def disclosing_terms(found: DataFrame, most_disclosed: float = MOST_DISCLOSED) -> DataFrame:
    """(term) for every word that discloses more than `most_disclosed` of some entity. `found` has text and base.

    Everything is counted over the distinct texts, so that copies neither add to a term nor take from it.
    """
    # Whole words within reach on either side; the word cut off at the far end is left out.
    def place(span: Column) -> Column:
        before, after = _around(F.col("blocks"), span)
        return F.struct(
            F.array(F.lower(span["value"]), span["kind"]).alias("entities"),
            F.regexp_replace(before, r"^[\p{L}\p{N}]++", "").alias("before"),
            F.regexp_replace(after, r"[\p{L}\p{N}]++$", "").alias("after"),
        )

    holding = found.where(F.size("base") > 0).select(F.xxhash64("text").alias("key"), "base", text_blocks(F.col("text")).alias("blocks"))
    places = holding.select("key", F.inline(F.transform("base", place)))
    places = saved(places.select("key", F.explode("entities").alias("entity"), "before", "after"), "entities")
    near = places.select("key", "entity", F.explode(F.array_union(_words(F.col("before")), _words(F.col("after")))).alias("term"))
    together = near.distinct().groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= LEAST_TEXTS)
    together = saved(together, "together")
    # No word is empty, so the empty term counts the texts.
    terms = together.select("term").union(together.sparkSession.createDataFrame([("",)], "term string")).distinct()
    candidates = terms.count()
    if candidates == 1:
        return terms.where("term != ''")
    texts = found.select("text").distinct()
    counts = saved(
        texts.select(F.explode(F.array_union(_words(F.col("text")), F.array(F.lit("")))).alias("term"))
        .join(F.broadcast(terms) if candidates <= MOST_BROADCAST else terms, "term")
        .groupBy("term")
        .agg(F.count("*").alias("n_term")),
        "term-counts",
    )
    total = counts.where("term = ''").first()["n_term"]
    seen = places.select("key", "entity").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    disclosed = 1 - F.log(F.col("together") / F.col("n_term")) / F.log(F.col("n_entity") / F.lit(total + 1))
    return together.join(counts, "term").join(seen, "entity").where(disclosed > most_disclosed).select("term").distinct()


def find_private_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` with `base` (the spans found by pattern) and `spans` (those and the disclosing terms outside them).

    Null texts count as empty and have no spans. Offsets are code points.
    Columns named base or spans are replaced.
    """
    row = F.struct(*(F.col(c) for c in docs.columns if c not in ("base", "spans"))).alias("row")
    # Written once, since each text is searched with four patterns and read three times.
    based = saved(docs.select(row, base_spans(F.coalesce(F.col(text_column), F.lit(""))).alias("base")), "base-spans")
    whole = F.col("row")[text_column]
    text = F.coalesce(whole, F.lit(""))
    terms = saved(disclosing_terms(based.select(text.alias("text"), "base")), "terms")
    if terms.isEmpty():
        return based.select("row.*", "base", F.col("base").alias("spans"))
    listed = F.broadcast(terms) if terms.count() <= MOST_BROADCAST else terms
    by_doc = (
        based.where(whole.isNotNull())
        .select(F.xxhash64(whole).alias("key"), F.explode(F.array_distinct(_words(whole))).alias("term"))
        .join(listed, "term")
        .groupBy("key")
        .agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("terms"))
    )
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("terms"), F.lit(r")(?![\p{L}\p{N}])"))
    outside = F.filter(
        matches(text, pattern, "term"),
        lambda term: ~F.exists("base", lambda b: (b["start"] < term["end"]) & (term["start"] < b["end"])),
    )
    return (
        based.withColumn("key", F.xxhash64(whole))
        .join(by_doc, "key", "left")
        .select("row.*", "base", F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", outside))).alias("spans"))
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap are replaced as one. `spans` are in order."""

    def masked_block(block: Column, number: Column) -> Column:
        first = number * TEXT_BLOCK
        inside = F.filter(spans, lambda s: (s["start"] < first + TEXT_BLOCK) & (s["end"] > first))

        def add(done: Column, s: Column) -> Column:
            kind = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            pieces = F.concat(done["pieces"], F.array(F.substring(block, done["at"] - first + 1, s["start"] - done["at"]), kind))
            # A span that starts in the block before has been named there.
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], pieces).otherwise(done["pieces"]).alias("pieces"))

        start = F.struct(first.alias("at"), F.array().cast("array<string>").alias("pieces"))
        rest = lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring(block, done["at"] - first + 1, F.lit(TEXT_BLOCK)))
        return F.aggregate(inside, start, add, rest)

    return F.when(F.size(spans) > 0, F.array_join(F.transform(text_blocks(text), masked_block), "")).otherwise(text)


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_private_data(docs)
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [F.size(F.array_remove(F.array_append(kinds, F.lit("")), kind)) for kind in KINDS]
    counts = [(F.size(kinds) + 1 - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(KINDS, counts, strict=True)]
    return found.select(
        "doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans")
    )
