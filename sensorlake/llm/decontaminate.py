"""Benchmark decontamination by winnowing.

A text's fingerprints are the smallest hashes of its short word runs, one chosen in every
sliding window. Two texts that share `span` consecutive words therefore share a fingerprint at
the same place in the span, although only about two runs in seven are kept. Training and test
fingerprints are joined, and each match is extended over the runs around it to find all shared
spans that contain it. Everything runs as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rows import without
from sensorlake.llm.sizes import broadcast_if_small
from sensorlake.llm.words import lower_ascii, split_words, with_grams, word_hashes

SPAN_WORDS = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _hashed(df: DataFrame, *keys: Column) -> DataFrame:
    return df.select(*keys, word_hashes(split_words(lower_ascii(F.col("text")), SEPARATORS)).alias("hashes"))


def _fingerprints(texts: DataFrame, span: int, key: list[str]) -> DataFrame:
    """One row per chosen run: the key columns, `print` (its hash), `at` (its position), `near`
    (hashes of the runs up to `reach` places before and after it) and `skipped` (how many of the
    places before it lie ahead of the text)."""
    run = (span + 1) // 2
    reach = span - run
    texts = with_grams(texts, "hashes", run, "runs")
    last = F.size("runs") - reach - 1
    window = F.when(last >= 0, F.sequence(F.lit(0), last))  # null, and so no rows, for shorter texts

    def smallest(i: Column) -> Column:
        part = F.slice("runs", i + 1, F.lit(reach + 1))
        return i + F.array_position(part, F.array_min(part)).cast("int") - 1

    texts = texts.withColumn("chosen", F.array_distinct(F.transform(window, smallest)))
    picked = F.transform("chosen", lambda p: F.struct(
        F.get("runs", p).alias("print"), p.alias("at"),
        F.slice("runs", F.greatest(p - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near"),
        F.greatest(reach - p, F.lit(0)).alias("skipped"),
    ))
    return texts.select(*key, F.inline(picked))


def shared_spans(docs: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """Columns doc_id, text_key, item_id and first: where `span` words of a document equal words of an item.

    Both sides have a column `hashes` of word hashes. A place is returned for each item that
    has those words anywhere, perhaps more than once."""
    run = (span + 1) // 2
    reach = span - run
    left = _fingerprints(docs, span, ["doc_id", "text_key"])
    right = _fingerprints(items, span, ["item_id"]).distinct()
    right = right.select("item_id", *[F.col(c).alias(f"item_{c}") for c in ("print", "near", "skipped")]).checkpoint()
    both = left.join(broadcast_if_small(right, 16 * reach + 80), F.col("print") == F.col("item_print"))

    def equal(place: Column) -> Column:
        ours, theirs = F.get("near", place - F.col("skipped")), F.get("item_near", place - F.col("item_skipped"))
        return F.coalesce(ours == theirs, F.lit(False))

    # A span that starts `reach - i` words before the match is its first run and the one that ends it.
    starts = F.filter(F.sequence(F.lit(0), F.lit(reach)), lambda i: equal(i) & equal(i + reach))
    return both.select("doc_id", "text_key", "item_id", F.explode(starts).alias("i"), "at").select(
        "doc_id", "text_key", "item_id", (F.col("at") - reach + F.col("i")).alias("first")
    )


def find_contamination(docs: DataFrame, items: DataFrame, *, span_words: int = SPAN_WORDS) -> DataFrame:
    """Per document: doc_id, text_key (`xxhash64` of the text), n_words, n_hit (words inside a shared span), items (sorted ids, as
    text, of the items with a shared span) and contaminated (any hit).

    Words are runs of digits, letters and all non-ASCII characters; A-Z count as lower case. A
    span is `span_words` consecutive words of an item; an item with fewer words is one span as a
    whole. Null and empty texts have no words; items without words match nothing. Rows that are
    equal in doc_id and text give one result, rows that share only the doc_id one each."""
    docs = docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    found = docs.select("doc_id", "text_key", F.size(split_words(F.col("text"), SEPARATORS)).alias("n_words"),
                        F.lit(None).cast("string").alias("item"), F.lit(None).cast("struct<first:int,end:int>").alias("span"))
    items = _hashed(items, F.col("item_id").cast("string").alias("item_id")).filter(F.size("hashes") > 0).checkpoint()
    length = F.least(F.size("hashes"), F.lit(span_words))
    hashed = _hashed(docs, F.col("doc_id"), F.col("text_key"))
    for (span,) in items.select(length.alias("n")).distinct().orderBy("n").collect():
        hits = shared_spans(hashed, items.filter(length == span), span)
        place = F.struct(F.col("first").cast("int").alias("first"), (F.col("first") + span).cast("int").alias("end"))
        found = found.unionAll(hits.select("doc_id", "text_key", F.lit(None).cast("int"), "item_id", place))
    found = found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"),
                              (a["n"] + s["end"] - F.least(s["end"], F.greatest(a["end"], s["first"]))).alias("n")),
        lambda a: a["n"],
    )
    found = found.select("doc_id", "text_key", "n_words", covered.alias("n_hit"), "items")
    return found.withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(docs: DataFrame, items: DataFrame, *, span_words: int = SPAN_WORDS) -> DataFrame:
    """The rows of `docs`, with all their columns, that share no span with a benchmark item."""
    return without(docs, find_contamination(docs, items, span_words=span_words).filter("contaminated"))
