"""Mixing sources to target weights.

Every source gets a target number of words. The ratio of target to present words is its
repetition rate: each document is taken floor(rate) times, plus once more with a probability
equal to the fraction, decided by a seeded hash of the document, so that reruns agree. Each source
uses that of several seeds whose draw comes closest to its target, which matters for sources of few
documents. Only totals per source are gathered; documents are never sorted or grouped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.sizes import broadcast_if_small
from sensorlake.llm.words import split_words

SHARE = 1.5
MAX_REPEATS = 2.0
WEIGHTS = (5, 2, 1)
SEED = 17
DRAWS = 16


def document_size(text: Column) -> Column:
    """Number of words."""
    return F.size(split_words(text)).cast("long")


def cyclic_weights(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add column `weight` to a table of sources: the given weights in turn, in the order of the
    sources' code points with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))


def source_targets(totals: DataFrame, *, share: float = SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add column `target` to a table of source, source_size and weight, one row per source.

    Targets are proportional to the weights and add up to `share` times all words, but none
    exceeds `max_repeats` times its source; what that cuts off goes to the others by weight.
    With sources in the order in which they reach that limit, the level (words per unit of
    weight) is the highest of those reached by leaving ever more sources at their limits. The
    windows see one row per source, not per document."""
    limit = max_repeats * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = share * F.sum("source_size").over(everything)
    full = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = totals.withColumn("level", (budget - full) / rest)
    return levels.withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight"))).drop("level")


def mixing_plan(docs: DataFrame, *, share: float = SHARE, max_repeats: float = MAX_REPEATS,
                weights: tuple[int, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """Per row of `docs`: doc_id, source, size, source_size, target (both of its source) and copies.

    A null text has size 0; a null source is a source of its own. Repeated rows are decided
    alike."""
    sizes = _sizes(docs)
    return sizes.join(*_with_targets(sizes, share, max_repeats, weights, seed)).select(
        "doc_id", "source", "size", "source_size", "target", _copies(F.col("draw_seed")).alias("copies")
    )


def _sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", document_size(F.col("text")).alias("size")).checkpoint()


def _with_targets(sizes: DataFrame, share: float, max_repeats: float, weights: tuple[int, ...], seed: int):
    """What to join documents with, and on what: a row for each source, with its size, target and seed."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(totals, weights), share=share, max_repeats=max_repeats)
    targets = targets.select(F.col("source").alias("of_source"), "source_size", "target").checkpoint()
    same = F.col("source").eqNullSafe(F.col("of_source"))
    seeds = [F.lit(seed + n) for n in range(DRAWS)]
    drawn = sizes.join(broadcast_if_small(targets, 200), same).groupBy("of_source", "source_size", "target").agg(
        *[F.sum(_copies(s) * F.col("size")).alias(f"drawn{n}") for n, s in enumerate(seeds)])
    misses = [F.struct(F.abs(F.col(f"drawn{n}") - F.col("target")), s.alias("seed")) for n, s in enumerate(seeds)]
    chosen = drawn.select("of_source", "source_size", "target", F.least(*misses)["seed"].alias("draw_seed")).checkpoint()
    return broadcast_if_small(chosen, 200), same


def _copies(seed: Column) -> Column:
    """How often a document is taken, with `doc_id`, `size`, `target` and `source_size` at hand."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "size", seed), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")


def mix_sources(docs: DataFrame, *, share: float = SHARE, max_repeats: float = MAX_REPEATS,
                weights: tuple[int, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: the rows of `docs`, with all their columns, each as often as it is taken."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select("doc_id", "source", document_size(F.col("text")).alias("size"), own)
    rows = rows.join(*_with_targets(_sizes(docs), share, max_repeats, weights, seed))
    rows = rows.select("row", F.explode(F.array_repeat(F.lit(0), _copies(F.col("draw_seed")))))
    return rows.select("row.*")
