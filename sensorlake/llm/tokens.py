"""Token ids of a corpus in Parquet files.

Each row holds one document: its id, its number of tokens and the list of token ids, ended by an
end id. Rows lie in ascending doc_id order over all files. Small row groups with page indexes let
a reader fetch a few documents, or only the metadata columns, without touching other tokens. Ids
are dictionary-encoded where that is smaller, else delta-encoded."""

from __future__ import annotations

import functools
import json
import os
import re
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm.words import text_slices

END_ID = 0
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
KNOWN_PARTS = 400_000  # parts of texts whose ids a worker remembers
BATCH_BYTES = 8 << 20  # texts in which each distinct part is looked up once

# How GPT-2 and its kin cut text before they merge bytes: contractions, then runs of letters, digits or other
# signs, each with a space before it, then white space. Sure of ASCII, Latin and Cyrillic letters only; text
# near any other character is left in one part, up to the next white space.
_LETTER, _SIGN, _SPACE = "A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ", r"!-/:-@\[-`{-~", r" \t-\r"
_OTHER = f"[^{_LETTER}0-9{_SIGN}{_SPACE}]"
_PARTS = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?(?:[{_LETTER}]++|[0-9]++|[{_SIGN}]++)(?!{_OTHER})"
    rf"|[{_SPACE}]+(?=[{_SPACE}]|\Z)(?![{_SPACE}]*{_OTHER})|[\t-\r](?![{_SPACE}]|{_OTHER})"
    rf"|(?s:.)+?(?=(?<=\S)[{_SPACE}]|\Z)"
)
_WORD = re.compile(rf" ?(?:[{_LETTER}]+|[0-9]+|[{_SIGN}]+)")

# The same cuts, as far as two neighbouring bytes of UTF-8 show them: a byte of the first kind, then one of the
# second. Cuts that they do not show are left to the tokenizer.
_BYTES = np.arange(256, dtype=np.uint8)
_IS_LETTER = np.isin(_BYTES, np.frombuffer(string.ascii_letters.encode(), np.uint8))
_IS_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
_IS_WHITE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_IS_SIGN = _IS_VISIBLE & ~_IS_LETTER  # digits too
_ENDS_BEFORE = _IS_LETTER[:, None] & _IS_SIGN | _IS_VISIBLE[:, None] & _IS_WHITE
_ENDS_BEFORE |= ((_IS_SIGN | _IS_WHITE) & ~np.isin(_BYTES, [32, 39]))[:, None] & _IS_LETTER  # "'" may begin a contraction
_ENDS_BEFORE = _ENDS_BEFORE.ravel()
_STARTS_WORD = _IS_VISIBLE | (_BYTES >= 0xC3) & (_BYTES <= 0xDF)  # no white space starts with these
# Two-byte letters, Latin or Cyrillic; the second bytes of the signs × and ÷ are left out.
_LETTER_LEAD = np.isin(_BYTES, [*range(0xC3, 0xC9), 0xD0, 0xD1])
_LETTER_TAIL = (_BYTES >= 0x80) & (_BYTES < 0xC0) & ~np.isin(_BYTES, [0x97, 0xB7])

# Byte-level vocabularies write each byte as a visible character: those that have none of their own from U+0100 on.
_SPELLING = np.arange(256, dtype="<u2")
_SPELLING[[*range(33), *range(127, 161), 173]] = range(256, 324)
_USUAL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class _KnownParts(dict):
    """Remembers the ids of each part of a text, as little-endian 32-bit integers."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer, described = Tokenizer.from_str(definition), json.loads(definition)
        self.cuts_as_usual = not described.get("normalizer") and _USUAL.items() <= (described.get("pre_tokenizer") or {}).items()
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, part: str) -> bytes:
        if _WORD.fullmatch(part):
            self.learn([part])
        else:
            self[part] = self.encode_whole(part)
        return self[part]

    def learn(self, words: list[str]) -> None:
        """Nothing is left to cut in `words`, and the model alone takes a fraction of the tokenizer's time."""
        text = np.frombuffer("\n".join(words).encode(), np.uint8)
        for word, spelled in zip(words, _SPELLING[text].tobytes().decode("utf-16-le").split("Ċ")):
            ids = [t.id for t in self.merge(spelled)]
            self[word] = struct.pack(f"<{len(ids)}I", *ids)

    def look_up(self, parts: list[str]) -> list[bytes]:
        """The ids of each of some distinct parts. When room runs out, those that came again stay known."""
        found = list(map(self.get, parts))
        new = [part for part, ids in zip(parts, found) if ids is None]
        if len(self) + len(new) > KNOWN_PARTS:
            self.clear()
            self.update((part, ids) for part, ids in zip(parts, found) if ids)
        if self.cuts_as_usual:
            self.learn([part for part in new if _WORD.fullmatch(part) and "<|" not in part])
        return [ids or self.get(part) or self.encode(part) for part, ids in zip(parts, found)]

    def encode(self, text: str) -> bytes:
        if not self.cuts_as_usual or "<|" in text:
            return self.encode_whole(text)
        if len(self) > KNOWN_PARTS:
            self.clear()
        return b"".join(map(self.__getitem__, _PARTS.findall(text)))

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


_load = functools.lru_cache(maxsize=2)(_KnownParts)


def encode(text: str, tokenizer: str) -> bytes:
    """Token ids of `text` as little-endian 32-bit integers.

    `tokenizer` is the JSON definition of a tokenizer. One that cuts text as GPT-2 does never joins
    bytes across its cuts, so each distinct part is encoded once per worker. Others encode the whole text."""
    return _load(tokenizer).encode(text)


def encode_all(texts: list[bytes], tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Encode UTF-8 texts: where the ids of each text end, and the ids of all texts in a row.

    Gives the ids that `encode` gives, but looks up each distinct part of the texts once."""
    known, joined = _load(tokenizer), b"".join(texts)
    starts = np.cumsum([0, *map(len, texts)])
    cuts = _cuts(np.frombuffer(joined, np.uint8)) if known.cuts_as_usual else np.zeros(len(joined) + 1, bool)
    cuts[starts[1:] - 1] = False  # found by looking at the next text
    for i, text in enumerate(texts):
        if b"<|" in text:
            cuts[starts[i] : starts[i + 1]] = False
    cuts[starts] = True
    bounds = np.flatnonzero(cuts)
    parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(joined))
    parts = parts.dictionary_encode()
    found = known.look_up(parts.dictionary.to_pylist())
    counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
    ids = pa.LargeListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(counts)))), pa.array(np.frombuffer(b"".join(found), np.int32))
    )
    upto = np.concatenate(([0], np.cumsum(counts[np.asarray(parts.indices)])))
    return upto[np.searchsorted(bounds, starts[1:])], np.asarray(ids.take(parts.indices).flatten())


def _cuts(text: np.ndarray) -> np.ndarray:
    """For each byte of a UTF-8 text, and its end, whether a part surely starts there."""
    cuts = np.zeros(len(text) + 1, bool)
    before, after = text[:-1], text[1:]
    cuts[1:-1] = _ENDS_BEFORE[before.astype(np.uint16) << 8 | after]
    cuts[2:-1] |= _LETTER_LEAD[text[:-2]] & _LETTER_TAIL[text[1:-1]] & (_IS_SIGN | _IS_WHITE)[text[2:]]
    cuts[:-2] |= _IS_WHITE[before] & _STARTS_WORD[after]  # the last white space before a word stands apart or joins it
    return cuts


def write_tokens(docs: DataFrame, path: str, tokenizer: str, *, end_id: int = END_ID) -> None:
    """Encode the texts of `docs` and write them to a new folder at `path`.

    `tokenizer` is the JSON definition, not a path, because tasks may run on other machines. A
    null text counts as empty and has only the end id; a null doc_id comes first; equal ids
    follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, BATCH_BYTES):
            ends, ids = encode_all([t or b"" for t in batch.column(1).cast(pa.large_binary()).to_pylist()], tokenizer)
            offsets = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.insert(ids, ends, end_id)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), ids], ["doc_id", "n_tokens", "tokens"])

    # Sorted before encoding, so that the sample that finds the ranges encodes nothing.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    rows = rows.sortWithinPartitions("doc_id").mapInArrow(run, "doc_id long, n_tokens long, tokens array<int>")
    options = {"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size": PAGE_BYTES, "parquet.writer.version": "v2",
               "parquet.enable.dictionary": "true", "compression": "zstd"}
    rows.write.options(**options).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows: doc_id, n_tokens and tokens. Spark reads only the columns that are used."""
    return spark.read.schema("doc_id long, n_tokens long, tokens array<int>").parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of its
    ids as little-endian unsigned 32-bit integers).

    Positions are summed within each file and then shifted by the totals of the files before it;
    only those totals, one row per file, come together in one place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ids, ends = np.asarray(lists.flatten()).astype("<u4"), np.cumsum(np.asarray(lists.value_lengths()))
            crcs = [zlib.crc32(part.tobytes()) for part in np.split(ids, ends[:-1])] if len(ends) else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(crcs, pa.int64()), *batch.columns[3:]],
                                             ["doc_id", "n_tokens", "ids_crc32", "file", "place"])

    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    rows = read_tokens(spark, path).select("doc_id", "n_tokens", "tokens", name.alias("file"), F.col("_metadata.row_index").alias("place"))
    rows = rows.mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, file string, place long").checkpoint()
    totals = rows.groupBy(F.col("file").alias("of_file")).agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("of_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("of_file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    before = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return rows.join(offsets, F.col("file") == F.col("of_file")).select(
        "doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
