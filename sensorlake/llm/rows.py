"""Taking documents out of a table by what an operator found, and finding those of a list of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.sizes import BROADCAST_BYTES, broadcast_if_small

ID_ROW_BYTES = 32
SLOTS_AN_ID = 16
MOST_SLOTS = 1 << 27  # one bit each
_PIECE = 1 << 15  # bits in a bitmap of Spark's


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that are not in `found`.

    `found` has doc_id and text_key (`xxhash64` of the text), so that documents which share
    an id by mistake are told apart. Nulls equal nulls."""
    gone = found.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct().checkpoint()
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), own)
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_key"))
    return rows.join(broadcast_if_small(gone, 64), same, "left_anti").select("row.*")


def join_by_id(docs: DataFrame, found: DataFrame, key: str, *, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The rows of `docs` whose doc_id is in column `key` of `found`, with the columns of both.

    Most documents may have no partner, and their texts do not travel to find that out: `found` is
    broadcast, or if it would take more than `most_bytes`, only likely partners are shuffled."""
    same = F.col("doc_id") == F.col(key)
    if found.count() * ID_ROW_BYTES <= most_bytes:
        return docs.join(F.broadcast(found), same)
    return likely_among(docs, found, key).join(found, same)


def likely_among(docs: DataFrame, found: DataFrame, key: str, *, most_slots: int = MOST_SLOTS) -> DataFrame:
    """The rows of `docs` whose doc_id is in column `key` of `found`, and a few others, without a shuffle of `docs`.

    The ids of `found` set bits in a bitmap by their hash, and the bitmap is broadcast. Its size is
    bounded: with far more ids than bits, more of the others stay."""
    slots = min(most_slots, max(_PIECE, 1 << (SLOTS_AN_ID * found.count()).bit_length()))

    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(slots))

    bit = F.pmod(slot(key), F.lit(_PIECE))
    bits = found.groupBy(F.floor(slot(key) / _PIECE).alias("piece")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    at = F.pmod(slot("doc_id"), F.lit(_PIECE)).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    near = docs.join(F.broadcast(bits), F.floor(slot("doc_id") / _PIECE) == F.col("piece"))
    return near.filter(F.getbit(byte, at % 8) == 1).drop("piece", "bits")
