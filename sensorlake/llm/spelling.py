"""Grouping the spellings of a word.

Two words are near if one inserted, deleted or replaced letter turns one into the other. A rare
word hangs on its most frequent near word if that is much more frequent, and following these
forms leads to the word's root.

Near words are found through a reduced alphabet. Hashing letters to a few symbols keeps near
words near, but makes the neighbourhood of a word small enough to write down: all that one edit
makes of its symbols. Neighbourhoods are joined with the reduced words that exist, and what the
join finds is verified on the words themselves. An insertion into one word is a deletion from
the other, and a replacement can be undone, so each pair is generated from one of its sides
only: the longer word, or the one with the smaller symbol."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import lower_ascii, text_slices

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE = 10
SYMBOLS = 8
SHORT = 200
PART = 1 << 20  # neighbours that a task holds at once, times SYMBOLS
SLICE = 256 << 10  # bytes of words that are reduced together

# A reduced word is known by its number: the sum of its symbols times powers of this, modulo 2^64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNDO = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_occurrences(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Columns doc_id and word: each run of letters in each text, with A-Z in lower case.

    A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(letters), F.lit(0))).alias("run"))
    return runs.select("doc_id", lower_ascii(F.col("run")).alias("word"))


def vocabulary(words: DataFrame, *, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Columns word and n of the distinct words that are long and frequent enough. Null is no word."""
    long = words.filter(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def spelling_variants(vocabulary: DataFrame, *, dominance: float = DOMINANCE, symbols: int = SYMBOLS) -> DataFrame:
    """Columns word, form, root, n, n_near and form_n for each row of `vocabulary` (word, n).

    form is the most frequent near word, the first in code-point order among equals, if it is at
    least `dominance` times as frequent as the word, else null; form_n is its frequency. root is
    the last word that following the forms reaches, or the word itself. n_near counts near words.
    `dominance` must exceed 1, so that forms never lead in a circle. `symbols` changes the work,
    not the result: more of them mean larger neighbourhoods with fewer false hits."""
    if dominance <= 1:
        raise ValueError("dominance must exceed 1")
    coded = with_codes(vocabulary.select("word", "n"), symbols).checkpoint()
    near = near_words(coded, symbols)
    both = near.unionAll(near.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = both.groupBy(F.col("a").alias("of")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form"))).alias("best")
    )
    found = coded.join(best, F.col("word") == F.col("of"), "left")
    form_n = -F.col("best.less")
    found = found.withColumn("hangs", F.coalesce(form_n >= dominance * F.col("n"), F.lit(False))).select(
        "word", F.when(F.col("hangs"), F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("hangs"), form_n).alias("form_n"),
    ).checkpoint()
    ends = _roots(found.filter("form is not null").select("word", F.col("form").alias("root")))
    rooted = found.join(ends.select(F.col("word").alias("of"), "root"), F.col("word") == F.col("of"), "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(coded: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Each pair of near words once: a, a_n, b and b_n. `coded` has distinct words, from `with_codes`."""
    codes = coded.select(F.col("code").alias("known")).distinct()
    around = neighbourhoods(coded.select("word", "code"), symbols)
    met = around.join(codes, F.col("near_code") == F.col("known"), "left_semi").distinct()
    a = coded.select(F.col("code").alias("a_code"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = coded.select(F.col("code").alias("b_code"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = met.join(a, F.col("code") == F.col("a_code")).join(b, F.col("near_code") == F.col("b_code"))
    near = pairs.filter((F.col("code") != F.col("near_code")) | (F.col("a") < F.col("b"))).filter(_one_edit("a", "b"))
    # Two reduced words may share a number; then a pair can turn up from both sides.
    first = F.col("a") < F.col("b")
    ends = [F.when(first, F.col(x)).otherwise(F.col(y)).alias(x) for x, y in (("a", "b"), ("a_n", "b_n"), ("b", "a"), ("b_n", "a_n"))]
    return near.select(*ends).distinct()


def _one_edit(a: str, b: str) -> Column:
    """Whether one edit turns one of two different words into the other.

    `levenshtein` takes time with the square of the length, so long words are compared from the
    first letter on that differs."""
    differ = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: ~x.eqNullSafe(y))
    place = F.array_position(differ, True).cast("int")
    rest = [F.substring(x, place + (F.length(x) >= F.length(y)).cast("int"), F.length(x)) for x, y in ((a, b), (b, a))]
    short = F.greatest(F.length(a), F.length(b)) <= SHORT
    return F.when(short, F.levenshtein(a, b, 1) == 1).otherwise(rest[0] == rest[1])


def with_codes(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Add column code, the number of the reduced word. `words` has the columns word and n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0, SLICE):
            reduced, start, powers = _reduce(batch.column(0), symbols)
            codes = _sums(reduced * powers, start)[start[1:]] - _sums(reduced * powers, start)[start[:-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], ["word", "n", "code"])

    return words.mapInArrow(run, "word string, n long, code long")


def neighbourhoods(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Columns code and near_code: the numbers of all that one edit makes of each reduced word, itself included.

    `words` has the columns word and code. Replacements by a smaller symbol and insertions are
    left to the other word of a pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0, SLICE):
            codes = np.asarray(batch.column(1)).view(np.uint64)
            yield _links(codes, codes)
            reduced, start, powers = _reduce(batch.column(0), symbols)
            sums = _sums(reduced * powers, start)
            word = np.repeat(np.arange(len(codes)), np.diff(start))
            for at in range(0, len(reduced), PART):
                part = slice(at, at + PART)
                own, symbol, power = codes[word[part]], reduced[part], powers[part]
                before = sums[:-1][part] - sums[start[word[part]]]
                yield _links(own, before + (own - before - symbol * power) * _UNDO)
                for more in range(1, symbols):
                    fits = symbol + np.uint64(more) <= symbols
                    yield _links(own[fits], own[fits] + np.uint64(more) * power[fits])

    return words.mapInArrow(run, "code long, near_code long")


def _links(code: np.ndarray, near_code: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(near_code.view(np.int64))], ["code", "near_code"])


def _reduce(words: pa.Array, symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols (1 and up) of all letters of all words, where each word starts, and the power of each place."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    start = np.concatenate(([0], np.cumsum(np.asarray(pc.utf8_length(words)), dtype=np.int64)))
    longest = int(np.diff(start).max(initial=0))
    powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(longest, _BASE))))
    place = np.arange(len(letters)) - np.repeat(start[:-1], np.diff(start))
    return (letters % symbols + 1).astype(np.uint64), start, powers[place]


def _sums(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Running sums of all values, modulo 2^64, with a zero in front."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to their ends: each round doubles the length of the way that a row has gone.

    A form is much more frequent than its word, so ways are short and a few rounds do."""
    forms = forms.checkpoint()
    while True:
        further = forms.select(F.col("word").alias("via"), F.col("root").alias("end"))
        step = forms.join(further, F.col("root") == F.col("via"), "left")
        moved = step.select("word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")).checkpoint()
        forms = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return forms
