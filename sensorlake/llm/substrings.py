"""Removing passages that occur more than once in a corpus.

A passage is a window of consecutive words. First, every task counts its windows into a count-min
sketch, and the sketches are merged piece by piece. A merged count is never too low, so a window
whose count stays below two occurs once and is done with. The second pass sends only the other
windows through a shuffle, which groups them exactly.

The sketch has a fixed size. Tasks keep it compressed and unpack one piece at a time, so that several
of them fit beside each other on an executor. If a corpus has many more windows than the sketch has
cells, more windows pass on to the exact grouping; the result is the same."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.words import bytes_of_words, text_slices

WINDOW_WORDS = 35
SKETCH_BITS = 29  # each of the two rows has 2 ** SKETCH_BITS cells
SKETCH_ROWS = 2
PIECE_BITS = 22  # cells that are merged in one piece
KNOWN_WORDS = 1 << 18
COUNTED_AT_ONCE = 1 << 22

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    """Remembers the hash of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_WORDS = _WordHashes()


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _M1 + b
    x ^= x >> np.uint64(32)
    x *= _M2
    return x ^ (x >> np.uint64(29))


def window_hashes(texts: list[bytes | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word of each window of `width` words in a list of UTF-8 texts."""
    words = [np.fromiter(map(_WORDS.__getitem__, w), np.uint64, len(w)) for w in map(bytes_of_words, texts)]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    power = np.concatenate(words) if words else np.empty(0, np.uint64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Runs of doubling length; the window is put together from those in its binary form.
    total, done, size = None, 0, 1
    while size <= width:
        if width & size:
            later = power[done:]
            total = later if total is None else _mix(total[: len(later)], later)
            done += size
        power = _mix(power[:-size], power[size:]) if len(power) > size else power[:0]
        size *= 2
    whole = np.flatnonzero(first + width <= sizes[text]) if len(text) else np.empty(0, np.int64)
    return total[whole], text[whole], first[whole]


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(row * 32)).astype(np.uint32) & np.uint32((1 << bits) - 1)


def pack_cells(held: list[list[np.ndarray]], bits: int) -> pa.RecordBatch:
    """The cells of some windows: per row and piece, the distances between the sorted cells,
    their low bytes first, because those hardly compress and the others do.

    `held` has a list of arrays for each row of the sketch; the lists are emptied."""
    piece_bits = min(PIECE_BITS, bits)
    squeeze = zstandard.ZstdCompressor(level=1).compress
    out = []
    for row, parts in enumerate(held):
        cells = np.concatenate(parts)
        parts.clear()
        cells.sort()
        cuts = np.searchsorted(cells, np.arange(0, (1 << bits) + 1, 1 << piece_bits, dtype=np.uint32))
        for piece, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            if a < b:
                inside = cells[a:b] & np.uint32((1 << piece_bits) - 1)
                steps = np.diff(inside, prepend=np.uint32(0)).astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
                out.append((row, piece, squeeze(steps.T.tobytes())))
    types = [pa.int32(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), types)), ["row", "piece", "cells"])


def maybe_repeated(hashes: np.ndarray, sketch: dict[tuple[int, int], bytes], bits: int) -> np.ndarray:
    """Places in `hashes`, ascending, of the windows that the sketch does not show to occur once."""
    piece_bits = min(PIECE_BITS, bits)
    expand = zstandard.ZstdDecompressor().decompress
    left = np.arange(len(hashes))
    for row in range(SKETCH_ROWS):
        cells = _cells(hashes[left], row, bits)
        pieces = (cells >> np.uint32(piece_bits)).astype(np.uint16)
        by_piece = np.argsort(pieces, kind="stable")
        ends = np.cumsum(np.bincount(pieces, minlength=1)).tolist()
        twice = np.zeros(len(left), bool)
        for piece, (a, b) in enumerate(zip([0, *ends], ends)):
            if a < b and (row, piece) in sketch:
                inside = cells[by_piece[a:b]] & np.uint32((1 << piece_bits) - 1)
                found = np.frombuffer(expand(sketch[row, piece]), np.uint8)[inside >> 3]
                twice[by_piece[a:b]] = found >> (7 - (inside & 7)).astype(np.uint8) & 1
        left = left[twice]
    return left


def repeat_sketch(texts: DataFrame, width: int, bits: int = SKETCH_BITS) -> dict[tuple[int, int], bytes]:
    """The merged sketch: for each row and piece, one bit per cell, set if its count is two or more.

    Its size is fixed by `bits`, so it can be gathered and broadcast whatever the input."""
    piece_bits = min(PIECE_BITS, bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [[] for _ in range(SKETCH_ROWS)], 0
        for batch in text_slices(batches, 1):
            hashes = window_hashes(batch.column(1).to_pylist(), width)[0]
            for row, parts in enumerate(held):
                parts.append(_cells(hashes, row, bits))
            n += len(hashes)
            if n >= COUNTED_AT_ONCE:
                yield pack_cells(held, bits)
                n = 0
        if n:
            yield pack_cells(held, bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        now, counts = None, None

        def done() -> pa.RecordBatch:
            twice = zstandard.ZstdCompressor(level=1).compress(np.packbits(counts > 1).tobytes())
            return pa.RecordBatch.from_pydict({"row": pa.array([now[0]], pa.int32()), "piece": pa.array([now[1]], pa.int32()),
                                               "twice": pa.array([twice])})

        for batch in batches:
            for row, piece, cells in zip(*(c.to_pylist() for c in batch.columns)):
                if (row, piece) != now:
                    if now:
                        yield done()
                    now, counts = (row, piece), np.zeros(1 << piece_bits, np.uint8)
                steps = np.ascontiguousarray(np.frombuffer(expand(cells), np.uint8).reshape(4, -1).T).view("<u4")
                cells = np.cumsum(steps, dtype=np.int64)
                again = cells[1:][cells[1:] == cells[:-1]]
                counts[cells] = np.minimum(counts[cells] + 1, 2)
                counts[again] = 2
        if now:
            yield done()

    parts = texts.select("row_key", "text").mapInArrow(count, "row int, piece int, cells binary")
    parts = parts.repartition("row", "piece").sortWithinPartitions("row", "piece")
    merged = parts.mapInArrow(merge, "row int, piece int, twice binary").collect()
    return {(r.row, r.piece): bytes(r.twice) for r in merged}


def repeated_spans(texts: DataFrame, width: int, bits: int = SKETCH_BITS) -> DataFrame:
    """Columns row_key, first and end: spans of words that windows with an equal elsewhere cover.

    `texts` has row_key, a long that stands for the row, and text as binary. Each slice of a few
    megabytes sends one row for a window that it has several times, so a passage that fills the
    corpus gives at most one row per slice."""
    sketch = texts.sparkSession.sparkContext.broadcast(repeat_sketch(texts, width, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            hashes, text, first = window_hashes(batch.column(1).to_pylist(), width)
            maybe = maybe_repeated(hashes, sketch.value, bits)
            hashes, text, first = hashes[maybe], text[maybe], first[maybe]
            keys = np.asarray(batch.column(0))[text]
            _, one, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            known = times[which] > 1
            # Runs of windows that this batch already knows to be repeated.
            t, f = text[known], first[known]
            new = np.concatenate(([True], (t[1:] != t[:-1]) | (f[1:] != f[:-1] + 1)))[: len(t)]
            starts = np.flatnonzero(new)
            lasts = np.append(starts[1:], len(t))[: len(starts)] - 1
            # They go to any task: their hash is only a place to send them to.
            anywhere = _mix(keys[known][starts].view(np.uint64), f[starts].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((hashes[one], anywhere)).view(np.int64)),
                pa.array(np.concatenate((keys[one], keys[known][starts]))),
                pa.array(np.concatenate((first[one], f[starts])).astype(np.int32)),
                pa.array(np.concatenate((first[one], f[lasts])).astype(np.int32) + np.int32(width)),
                pa.array(np.concatenate((known[one].astype(np.int8), np.full(len(starts), 2, np.int8)))),
            ], ["hash", "row_key", "first", "end", "kind"])

    rows = texts.select("row_key", "text").mapInArrow(
        candidates, "hash long, row_key long, first int, end int, kind tinyint")
    # kind: 0 seen once in its batch, 1 stands for several in its batch, 2 a span found already.
    times = F.count(F.when(F.col("kind") < 2, 1)).over(Window.partitionBy("hash"))
    rows = rows.withColumn("times", times).filter("kind = 2 or kind = 0 and times > 1")
    return rows.select("row_key", "first", "end")


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans in the third column out of the texts in the second, a few megabytes at a time."""
    for batch in text_slices(batches, 1):
        out = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2)):
            words = bytes_of_words(text)
            if spans.is_valid:
                packed = np.asarray(spans.values)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, packed >> 32, 1)
                np.subtract.at(change, packed & 0xFFFFFFFF, 1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            else:
                kept = words
            out.append((len(words), len(words) - len(kept), b" ".join(kept)))
        columns = list(zip(*out)) if out else [(), (), ()]
        arrays = map(pa.array, columns, [pa.int64(), pa.int64(), pa.binary()])
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, *, window_words: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, n_removed and text, the words that are left joined by a space.

    A word goes if a window of `window_words` words that covers it starts at a second place as
    well, in the same document or another. All windows are judged on the texts as given. A null
    or empty text has no words; texts shorter than a window stay whole; of repeated rows with
    long enough texts, nothing stays."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), text.alias("text"))
    spans = repeated_spans(texts, window_words, sketch_bits).groupBy(F.col("row_key").alias("of_row")).agg(
        F.collect_list(F.expr("shiftleft(bigint(first), 32) + end")).alias("spans"))

    rows = texts.join(spans, F.col("row_key") == F.col("of_row"), "left")
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "spans")
    cleaned = rows.mapInArrow(cut_spans, "doc_id long, n_words long, n_removed long, text binary")
    return cleaned.withColumn("text", F.col("text").cast("string"))
