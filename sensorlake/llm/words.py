"""Words of a text, as column expressions and as bytes inside tasks.

A word is a run of characters other than the ASCII white space characters. A null text
has no words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
SPACES = r"[\x20\x09-\x0D]+"


def split_words(text: Column, separators: str = SPACES) -> Column:
    """The words of `text` in order, as an array of strings."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    `lower` does the same, and faster, where all characters are ASCII."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def with_grams(df: DataFrame, hashes: str, size: int, to: str) -> DataFrame:
    """Add column `to`: the hash of each run of `size` consecutive entries of column `hashes`.

    Runs of doubling width are joined pairwise (a run of 5 is one of 4 and one of 1), each in a
    projection of its own, so that no array is computed twice. An array with fewer entries
    than `size` has no runs."""
    if size == 1:
        return df.withColumn(to, F.col(hashes))
    names, width, done, have = df.columns, 1, 0, None
    power = hashes
    while width <= size:
        if size & width:
            have_next = power if have is None else f"{to}_sum{width}"
            if have is not None:
                df = df.withColumn(have_next, _side_by_side(have, power, done))
            have, done = have_next, done + width
        if 2 * width <= size:
            df = df.withColumn(f"{to}_run{2 * width}", _side_by_side(power, power, width))
            power = f"{to}_run{2 * width}"
        width *= 2
    runs = F.slice(have, F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(0)))
    return df.select(*names, runs.alias(to))


def _side_by_side(left: str, right: str, offset: int) -> Column:
    """Hash of each entry of `left` with the entry of `right` that lies `offset` places later."""
    later = F.slice(right, F.lit(offset + 1), F.greatest(F.size(right), F.lit(1)))
    return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))


def bytes_of_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; `bytes.split` parts at exactly the same characters."""
    return text.split() if text else []


def text_slices(batches: Iterable[pa.RecordBatch], column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice has at most `most` bytes of text, or one row."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, upto - at)
            at = upto
