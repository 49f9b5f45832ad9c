"""Quality rules: word statistics, and likeness to trusted text.

The likeness of a document is the mean log-likelihood ratio of its hashed words and word pairs
between two multinomials: one counted over trusted documents, one over the whole corpus.
Documents that resemble the corpus but not the trusted text score low, be it for their words or
for the order of them. The score is divided by the number of n-grams, so length does not matter.

How far apart good and bad documents score depends on the size of the corpus, so the threshold
is not fixed: a fifth of the good documents is held out of the trusted ones, and the threshold is
put where the share lost of these and the share kept of the bad documents have the smallest sum.

Everything runs as column expressions. One aggregation counts the n-grams of all documents
into a fixed number of buckets; later scans look ratios up in that table, row by row,
without a shuffle. Of the texts, only those of labelled documents are ever shuffled."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.rows import join_by_id
from sensorlake.llm.words import split_words, with_grams, word_hashes

MAX_GRAM = 2
BUCKETS = 1 << 16
SCORE_STEPS = 1000
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good and not toxic. Null labels are not trusted."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0))
    return good.select(F.col("doc_id").alias("trusted_id")).filter("trusted_id is not null").distinct()


def fit_likeness(docs: DataFrame, labels: DataFrame) -> tuple[list[float], float]:
    """The likeness table of `docs` and the least likeness of a document to keep.

    Four fifths of the good documents, by the hash of the id, are trusted; the others and the
    bad ones set the threshold."""
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(5)) == 0
    table = likeness_table(docs, trusted_ids(labels.filter(~held_out)))
    return table, likeness_threshold(docs, labels.filter(held_out | (F.col("quality") == 0)), table)


def likeness_threshold(docs: DataFrame, labels: DataFrame, table: list[float]) -> float:
    """The likeness at which the shares of good documents below and bad documents above have the
    smallest sum, over all labelled documents that pass the other rules.

    Good documents that are toxic do not count. Without good documents everything passes."""
    toxic = F.coalesce(F.col("toxic"), F.lit(0)) != 0
    known = labels.filter((F.col("quality") == 0) | (F.col("quality") == 1) & ~toxic)
    known = known.select(F.col("doc_id").alias("held_id"), (F.col("quality") == 1).alias("good")).distinct()
    found = join_by_id(docs.select("doc_id", "text"), known, "held_id").select("text", "good")
    judged = score_documents(found, table).select("judged.likeness", "good", "judged.base_failed")
    scores = judged.groupBy("likeness").agg(F.count_if(~F.col("base_failed") & F.col("good")).alias("good"),
                                            F.count_if(~F.col("base_failed") & ~F.col("good")).alias("bad"))
    scores = scores.filter("good + bad > 0").withColumn("step", F.floor(F.col("likeness") * SCORE_STEPS)).persist()
    try:
        return _cheapest_cut(scores)
    finally:
        scores.unpersist()


def _cheapest_cut(scores: DataFrame) -> float:
    """The cut with the smallest cost among the counts `good` and `bad` of each `likeness`.

    Only the sums of each `step` of the scale reach the driver, and their number follows the width
    of the scale; the scores within a step are added up where they lie."""
    steps = scores.groupBy("step").agg(F.sum("good"), F.sum("bad")).orderBy("step").collect()
    n_good, n_bad = sum(r[1] for r in steps), sum(r[2] for r in steps)
    if not n_good:
        return -math.inf
    before, good, bad = [], 0, 0
    for step, in_good, in_bad in steps:
        before.append((step, good, bad))
        good, bad = good + in_good, bad + in_bad
    starts = scores.sparkSession.createDataFrame(before, "step long, good_before long, bad_before long")
    lower = Window.partitionBy("step").orderBy("likeness").rowsBetween(Window.unboundedPreceding, -1)
    lost = F.col("good_before") + F.coalesce(F.sum("good").over(lower), F.lit(0))
    kept = n_bad - F.col("bad_before") - F.coalesce(F.sum("bad").over(lower), F.lit(0))
    costs = scores.join(F.broadcast(starts), "step").select("likeness", (lost / n_good + kept / max(1, n_bad)).alias("cost"))
    best = costs.agg(F.min(F.struct("cost", "likeness"))["likeness"]).first()[0]
    below = scores.filter(F.col("likeness") < best).agg(F.max("likeness")).first()[0]
    return ((best if below is None else below) + best) / 2


def likeness_table(docs: DataFrame, trusted: DataFrame, *, max_gram: int = MAX_GRAM, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of trusted to corpus frequency for each bucket of hashed runs of up to `max_gram` words.

    Counts every document. All ratios are zero when no document is trusted, so that every
    document then passes. `trusted` has one column, trusted_id, without repeats."""
    # Trusted documents are counted once more by themselves, so that the texts of all others stay where they are.
    good_texts = join_by_id(docs.select("doc_id", "text"), trusted, "trusted_id").select("text", F.lit(True).alias("good"))
    texts = docs.select("text", F.lit(False).alias("good")).union(good_texts)
    grams = _with_short_grams(texts.select("good", word_hashes(split_words(F.col("text"))).alias("hashes")), max_gram)
    # The outer form, because a plain explode adds a filter that computes the grams twice.
    rows = grams.select("good", F.explode_outer("grams").alias("gram")).filter("gram is not null")
    counts = F.count_if(~F.col("good")), F.count_if("good")
    found = rows.groupBy(_bucket(F.col("gram"), buckets)).agg(*counts).collect()
    corpus, good = sum(r[1] for r in found), sum(r[2] for r in found)
    table = [0.0] * buckets
    if good:
        for bucket, in_corpus, in_good in found:
            ratio = (in_good + 1) / (good + buckets) / ((in_corpus + 1) / (corpus + buckets))
            table[bucket] = round(math.log(ratio), 4)
    return table


def _with_short_grams(df: DataFrame, longest: int) -> DataFrame:
    """Add column `grams`: the hashes of all runs of 1 to `longest` words."""
    names, runs = df.columns, [f"grams{n}" for n in range(1, longest + 1)]
    for n, run in enumerate(runs, 1):
        df = with_grams(df, "hashes", n, run)
    return df.select(*names, F.concat(*runs).alias("grams"))


def _bucket(hashed: Column, buckets: int) -> Column:
    """`buckets` is a power of two."""
    return hashed.bitwiseAND(F.lit(buckets - 1)).cast("int")


def score_documents(docs: DataFrame, table: list[float], *, max_gram: int = MAX_GRAM,
                    min_likeness: float = -math.inf) -> DataFrame:
    """Append the statistics and verdicts of each document to the columns of `docs`, in one
    struct column `judged`.

    Fields: n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words inside a window of five that occurs
    again in the text), likeness, base_failed and kept. A null or empty text has no words and
    fails. Repeated rows are judged alike. A column of `docs` called `judged` is replaced."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "judged"]).alias("row")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(own, text.alias("text"), split_words(text).alias("words"))
    rows = rows.select("row", "text", F.size("words").alias("n"), F.length(F.array_join("words", "")).alias("chars"),
                       word_hashes(F.col("words")).alias("hashes"))
    rows = _with_short_grams(with_grams(rows, "hashes", REPEAT_WINDOW, "windows"), max_gram)
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
    rows = rows.withColumn("placed", F.when(repeats, placed))
    n_repeat = F.coalesce(_covered(_repeated_starts(F.col("placed")), REPEAT_WINDOW), F.lit(0))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select("row", "n", "chars", n_repeat.alias("repeated"), lines.alias("lines"),
                       F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("symbols"),
                       _likeness(F.col("grams"), table).alias("likeness"))
    failed = (F.col("n") < MIN_WORDS) | (100 * F.col("repeated") > MAX_REPEATED_PERCENT * F.col("n"))
    judged = F.struct(
        F.col("n").cast("long").alias("n_words"),
        F.col("chars").cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("repeated").cast("long").alias("n_repeat_words"),
        F.col("likeness"),
        failed.alias("base_failed"),
        (~failed & (F.col("likeness") >= min_likeness)).alias("kept"),
    )
    return rows.select("row.*", judged.alias("judged"))


def _repeated_starts(placed: Column) -> Column:
    """Start positions, in order, of the windows whose hash has an equal neighbour in `placed`."""
    same = F.filter(
        placed,
        lambda x, i: F.coalesce(x["window"] == F.get(placed, i - 1)["window"], F.lit(False))
        | F.coalesce(x["window"] == F.get(placed, i + 1)["window"], F.lit(False)),
    )
    return F.sort_array(F.transform(same, lambda x: x["at"]))


def _covered(starts: Column, width: int) -> Column:
    """Number of positions that windows of `width` at these ascending starts cover."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    total = F.aggregate(
        starts, zero,
        lambda a, s: F.struct((s + width).alias("end"), (a["n"] + s + width - F.greatest(a["end"], s)).alias("n")),
    )
    return total["n"]


def _likeness(grams: Column, table: list[float]) -> Column:
    """Mean log ratio over an array of hashed n-grams; 0 for none."""
    ratios = F.from_json(F.lit(json.dumps(table)), "array<double>")
    total = F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.get(ratios, _bucket(g, len(table))))
    return total / F.greatest(F.size(grams), F.lit(1))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that pass the rules, with all their columns, judged against the
    trusted documents among them."""
    table, least = fit_likeness(docs, labels)
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own")
    judged = score_documents(docs.select("text", own), table, min_likeness=least)
    # A filter would be pushed below the projections and compute every array again inside it.
    return judged.select(F.inline(F.when(F.col("judged.kept"), F.array("own"))))
