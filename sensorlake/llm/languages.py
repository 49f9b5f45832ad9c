"""The languages of a text, as a mixture.

Each language is a distribution over hashed runs of three letters, counted in labelled texts. A
text is taken as a mixture of languages, whose proportions expectation-maximisation finds from
the likelihoods of its runs. A text starts with its likeliest language alone; others join, the
most promising first, while the likelihood gains more than a penalty that grows with the
logarithm of the text's length."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import text_slices

BUCKETS = 1 << 16
MOST_LANGUAGES = 100
SAMPLE = 20_000
SMOOTHING = 0.5
PENALTY = 3.0
ROUNDS = 12
WIDTH = 3  # letters in a run; each letter is in so many runs, so that a run tells a third of its likelihood
SLICE = 2 << 20


class LanguageModel(NamedTuple):
    """`likelihoods` has a row for each language, in the order of `names`, and a column for each bucket."""

    names: list[str]
    likelihoods: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a space if it is no letter."""
    lower = (ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(sys.maxunicode + 1))
    return np.fromiter(lower, np.uint32, sys.maxunicode + 1)


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the runs around each letter of each text, and the text that each belongs to.

    What lies between words counts as one space."""
    texts = pc.fill_null(texts, "")
    points = np.frombuffer((" " + " ".join(texts.to_pylist()) + " ").encode("utf-32-le"), "<u4")
    lengths = np.asarray(pc.utf8_length(texts), np.int64) + 1
    found = _letters()[points]
    keep = np.concatenate(([True], (found[1:] != 32) | (found[:-1] != 32)))
    text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    text = np.append(text, text[-1])[keep]
    found = found[keep]
    mixed = found[:-2] * np.uint32(0x9E3779B1) + found[1:-1] * np.uint32(0x85EBCA77) + found[2:] * np.uint32(0xC2B2AE3D)
    inside = found[1:-1] != 32
    return (mixed[inside] >> np.uint32(16)).astype(np.int64), text[1:-1][inside]


def fit_languages(docs: DataFrame, *, sample: int = SAMPLE, most_languages: int = MOST_LANGUAGES) -> LanguageModel:
    """Learn languages from the texts and langs of `docs`; rows where either is null are left out.

    About `sample` documents of each language are counted, chosen by a hash. The most frequent
    `most_languages` langs are learned, which bounds the model to 25 MB."""
    known = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    sizes = {r["lang"]: r["count"] for r in sorted(sizes, key=lambda r: r["lang"])}
    names = list(sizes)
    if not names:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))
    numbers = docs.sparkSession.createDataFrame([(n, i, min(1.0, sample / sizes[n])) for i, n in enumerate(names)],
                                                "of string, number int, rate double")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53))
    chosen = known.join(F.broadcast(numbers), F.col("lang") == F.col("of")).filter(chance < F.col("rate"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, SLICE):
            bucket, text = letter_runs(batch.column(1))
            pairs, counts = np.unique(np.asarray(batch.column(0), np.int64)[text] * BUCKETS + bucket, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    counted = chosen.select("number", "text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # at most a row for each language and bucket
    totals = np.full(len(names) * BUCKETS, SMOOTHING)
    totals[np.asarray(table.column("pair"))] += np.asarray(table.column("n"))
    totals = totals.reshape(-1, BUCKETS)
    return LanguageModel(names, (totals / totals.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, *, penalty: float = PENALTY) -> DataFrame:
    """Columns doc_id and languages (an array of lang and share, the largest share first) of every row.

    A text that is null or has no letter has no languages. Shares are drawn towards an even
    split by one letter for each known language, so that a short text never looks certain."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, SLICE):
            found = mixtures(*letter_runs(batch.column(1)), batch.num_rows, shared.value, penalty)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _LANGUAGES)], ["doc_id", "languages"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, languages array<struct<lang: string, share: double>>")


_LANGUAGES = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))


def mixtures(bucket: np.ndarray, text: np.ndarray, n_texts: int, model: LanguageModel, penalty: float) -> list[list[dict]]:
    """For each text, its languages and their shares, from the buckets of its runs."""
    found: list[list[dict]] = [[] for _ in range(n_texts)]
    if not len(bucket) or not model.names:
        return found
    pairs, counts = np.unique(text.astype(np.int64) * BUCKETS + bucket, return_counts=True)
    rows = _Rows(pairs // BUCKETS, pairs % BUCKETS, counts.astype(np.float64), model.likelihoods)
    chosen = np.argmax([rows.total(np.log(likelihood[rows.bucket])) for likelihood in model.likelihoods], axis=0)[:, None]
    shares = np.ones((len(chosen), 1))
    fit = rows.fit(chosen, shares)
    while len(rows.texts):
        mixed = rows.mixed(chosen, shares)
        # How fast the likelihood would grow with a language's share; it can't gain where that is at most 1.
        slopes = np.stack([rows.total(likelihood[rows.bucket] / mixed) for likelihood in model.likelihoods], axis=1)
        np.put_along_axis(slopes, chosen, -1.0, axis=1)
        more = np.column_stack((chosen, np.argmax(slopes, axis=1)))
        least = penalty * np.log(rows.sizes + 1)
        able = (slopes.max(axis=1) - rows.sizes) / WIDTH > least  # the likelihood is concave, so this bounds the gain
        grown = np.flatnonzero(able)
        wider = rows.only(able)
        new_shares = wider.proportions(more[able])
        new_fit = wider.fit(more[able], new_shares)
        better = (new_fit - fit[able]) / WIDTH > least[able]
        done = np.ones(len(rows.texts), bool)
        done[grown[better]] = False
        for i in np.flatnonzero(done):
            found[rows.texts[i]] = _named(chosen[i], shares[i], rows.sizes[i], model.names)
        rows, chosen, shares, fit = wider.only(better), more[able][better], new_shares[better], new_fit[better]
    return found


def _named(chosen: np.ndarray, shares: np.ndarray, size: float, names: list[str]) -> list[dict]:
    shares = (shares * size + 1) / (size + len(names))
    return [{"lang": names[chosen[j]], "share": float(shares[j])} for j in np.lexsort((chosen, -shares))]


class _Rows:
    """Distinct runs of many texts, sorted by text, with the sums that the estimates need."""

    def __init__(self, text: np.ndarray, bucket: np.ndarray, counts: np.ndarray, likelihoods: np.ndarray):
        self.text, self.bucket, self.counts, self.likelihoods = text, bucket, counts, likelihoods
        self.starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(text)), bool), text[1:] != text[:-1])))
        self.texts = text[self.starts]
        self.lengths = np.diff(np.append(self.starts, len(text)))
        self.sizes = self.total(np.ones(len(text)))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text's runs, repeats counted."""
        return np.add.reduceat(self.counts * values, self.starts) if len(self.starts) else np.zeros(0)

    def only(self, texts: np.ndarray) -> _Rows:
        keep = np.repeat(texts, self.lengths)
        return _Rows(self.text[keep], self.bucket[keep], self.counts[keep], self.likelihoods)

    def _parts(self, chosen: np.ndarray) -> list[np.ndarray]:
        return [self.likelihoods[np.repeat(column, self.lengths), self.bucket] for column in chosen.T]

    def _mix(self, parts: list[np.ndarray], shares: np.ndarray) -> np.ndarray:
        return sum(part * np.repeat(share, self.lengths) for part, share in zip(parts, shares.T))

    def mixed(self, chosen: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Likelihood of each run in its text's mixture."""
        return self._mix(self._parts(chosen), shares)

    def fit(self, chosen: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Log-likelihood of each text."""
        return self.total(np.log(self.mixed(chosen, shares)))

    def proportions(self, chosen: np.ndarray) -> np.ndarray:
        """Shares of each text's chosen languages by expectation-maximisation."""
        parts = self._parts(chosen)
        shares = np.full(chosen.shape, 1 / chosen.shape[1])
        for _ in range(ROUNDS if len(chosen) else 0):
            mixed = self._mix(parts, shares)
            shares = np.stack([share * self.total(part / mixed) / self.sizes for part, share in zip(parts, shares.T)], axis=1)
        return shares
