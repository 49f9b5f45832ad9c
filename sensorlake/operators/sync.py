"""Snapshot sync: deduplicate, guard, diff and merge a full snapshot into a keyed table.

The snapshot is a full copy of the upstream table. Merging it means: one row per key,
refuse a suspiciously small snapshot, then insert new keys, update changed rows and
delete keys gone upstream. On plain Parquet the merged state is written as a new table
version; the diff gives the counts and tells whether anything needs writing at all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import settings
from sensorlake.operators.rows import side_by_side


class SnapshotRefused(RuntimeError):
    """The snapshot failed the guard; nothing was written."""


def _ordered_struct(df: DataFrame, columns: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """One row per key: the first row when ordered by `order_by` (default: the other
    columns in table order), each ascending with NULLs first.

    Implemented as `min(struct(...))` per key, so the shuffle carries partial
    aggregates (map-side combine) rather than every duplicate, and no sort of whole
    partitions is needed. Struct comparison is field by field with NULLs first, and
    strings compare by code point.
    """
    others = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else others
    rest = [c for c in others if c not in order]
    packed = _ordered_struct(df, order + rest)
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


@dataclass(frozen=True)
class GuardVerdict:
    source_rows: int
    target_rows: int
    passed: bool


def guard_passes(source_rows: int, target_rows: int, min_ratio: float = settings.GUARD_MIN_RATIO) -> bool:
    """A snapshot may be merged when it has keys and at least `min_ratio` of the target's rows."""
    return source_rows > 0 and source_rows >= min_ratio * target_rows


def guard_frame(source: DataFrame, target: DataFrame, keys: list[str],
                min_ratio: float = settings.GUARD_MIN_RATIO) -> DataFrame:
    """One-row guard verdict: distinct non-NULL source keys against the target's row count.

    Both counts are global aggregates with partial aggregation, put side by side as two
    one-row frames, so the verdict is a single job whose shuffle carries only partial counts.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    distinct_keys = source.filter(not_null).select(*keys).distinct()
    s = distinct_keys.agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.agg(F.count(F.lit(1)).alias("target_rows"))
    return side_by_side(s, t).select(
        "source_rows",
        "target_rows",
        ((F.col("source_rows") > 0) & (F.col("source_rows") >= F.lit(min_ratio) * F.col("target_rows"))).alias("passed"),
    )


def snapshot_diff(source: DataFrame, target: DataFrame, keys: list[str], partition: Column | None = None) -> DataFrame:
    """Label each key 'insert', 'update', 'delete' or 'unchanged'.

    `source` must already hold one row per key. Keys match with '='; the other
    columns compare null-safely (NULL equals NULL, doubles exactly). One full outer
    join on the key; the source side is already partitioned by the key after the
    dedup, so only the target is shuffled. With `partition`, an expression over the
    tables' columns, each key also carries its value there: `new_partition` in the
    source and `old_partition` in the target.
    """
    def carried(name: str) -> list[Column]:
        return [] if partition is None else [partition.alias(name)]

    others = [c for c in source.columns if c not in keys]
    s = source.select(*keys, F.lit(True).alias("_in_s"), *[F.col(c).alias(f"_s_{c}") for c in others],
                      *carried("new_partition"))
    t = target.select(*keys, F.lit(True).alias("_in_t"), *[F.col(c).alias(f"_t_{c}") for c in others],
                      *carried("old_partition"))
    joined = s.join(t, on=keys, how="full_outer")
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"_s_{c}").eqNullSafe(F.col(f"_t_{c}"))
    change = (
        F.when(F.col("_in_t").isNull(), "insert")
        .when(F.col("_in_s").isNull(), "delete")
        .when(same, "unchanged")
        .otherwise("update")
    )
    return joined.select(*keys, change.alias("change"),
                         *([] if partition is None else ["new_partition", "old_partition"]))


MERGE_COUNTS = ["source_rows", "rows_before", "inserted", "updated", "deleted"]


def merge_counts() -> list[Column]:
    change = F.col("change")
    counted = [change != "delete", change != "insert", change == "insert", change == "update", change == "delete"]
    return [F.count_if(c).cast("bigint").alias(name) for name, c in zip(MERGE_COUNTS, counted)]


def merge_stats(diff: DataFrame) -> DataFrame:
    """Source rows, rows before, and inserted / updated / deleted counts, in one aggregate."""
    return diff.agg(*merge_counts())


@dataclass
class MergeResult:
    state: DataFrame
    stats: dict
    guard: GuardVerdict

    @property
    def changed(self) -> bool:
        return any(self.stats[k] for k in ("inserted", "updated", "deleted"))


def snapshot_merge(source: DataFrame, target: DataFrame, keys: list[str],
                   order_by: list[str] | None = None,
                   min_ratio: float = settings.GUARD_MIN_RATIO) -> MergeResult:
    """Deduplicate, guard and merge a full snapshot into a keyed table.

    Returns the new state (one row per source key: the source row; keys missing from
    the source are deleted) and the merge counts. The guard and the counts come from
    one aggregate over the diff (the target is a keyed table, one row per key), so the
    snapshot is scanned once before the decision. Raises `SnapshotRefused` when the
    guard fails; nothing has been written at that point. Rows with a NULL key can never
    match a target row and are left out of the source. The new state is kept on the executors'
    disks, so that writing it doesn't deduplicate the snapshot again; callers `unpersist` it.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    deduped = dedup_by_key(source.filter(not_null), keys, order_by).persist(StorageLevel.DISK_ONLY)
    diff = snapshot_diff(deduped, target, keys)
    stats = merge_stats(diff).first().asDict()
    verdict = GuardVerdict(int(stats["source_rows"]), int(stats["rows_before"]),
                           guard_passes(int(stats["source_rows"]), int(stats["rows_before"]), min_ratio))
    if not verdict.passed:
        deduped.unpersist()
        raise SnapshotRefused(
            f"snapshot refused: {verdict.source_rows} distinct keys against {verdict.target_rows} target rows"
        )
    return MergeResult(state=deduped, stats=stats, guard=verdict)


def guarded_state(source: DataFrame, target: DataFrame, keys: list[str], order_by: list[str] | None = None,
                  min_ratio: float = settings.GUARD_MIN_RATIO) -> DataFrame:
    """The state a snapshot merge would publish (one row per source key), after the
    guard alone. Readers of the merged table need no change counts, so this skips the
    diff: one job counts distinct source keys and target rows, then the state stays lazy.
    Raises `SnapshotRefused` like `snapshot_merge`."""
    row = guard_frame(source, target, keys, min_ratio).first()
    if not row["passed"]:
        raise SnapshotRefused(
            f"snapshot refused: {row['source_rows']} distinct keys against {row['target_rows']} target rows")
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return dedup_by_key(source.filter(not_null), keys, order_by)


def incremental_upsert(previous: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Replace rows of `previous` whose key is in `batch`, add new keys, never delete.

    Fails when the batch's columns or types differ from the previous state's.
    """
    from sensorlake.operators.quality import schema_problems

    problems = schema_problems(batch.schema, previous.schema)
    if problems:
        raise ValueError(f"schema change in incremental upsert: {problems}")
    keys = batch.select(key).distinct()
    kept = previous.join(keys, on=key, how="left_anti")
    return kept.unionByName(batch.select(*previous.columns))


def snapshot_merge_into(source: DataFrame, state, keys: list[str], order_by: list[str] | None = None,
                        min_ratio: float = settings.GUARD_MIN_RATIO, batch_id: int | None = None,
                        report: Callable[[dict], None] | None = None) -> dict:
    """Merge a full snapshot into a keyed table stored as a `PartitionedTable`, rewriting
    only the partitions that change.

    The new state is the deduplicated snapshot, so a partition changes only if it holds a
    key that is inserted, updated or deleted, on the snapshot side (its new partition) or
    the table side (its old one). One join of both tables, counted per partition value, gives
    the counts, the guard and the set of such partitions; those partitions are rewritten from
    the snapshot and every other one is kept by reference. An unchanged snapshot writes
    nothing. Returns the merge counts, with those of each partition value under `partitions`
    (a key that changes its partition counts in the new one); raises `SnapshotRefused` before
    writing when the guard fails. `report` gets the counts before anything is written, so a
    report that must exist for every merge can be stored first. The deduplicated snapshot is kept on
    the executors' disks meanwhile, so that writing it doesn't deduplicate it again."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    deduped = dedup_by_key(source.filter(not_null), keys, order_by).persist(StorageLevel.DISK_ONLY)
    try:
        return _merge_rows(deduped, state, keys, min_ratio, batch_id, report)
    finally:
        deduped.unpersist()


def _merge_rows(deduped: DataFrame, state, keys: list[str], min_ratio: float, batch_id: int | None,
                report: Callable[[dict], None] | None) -> dict:
    diff = snapshot_diff(deduped, state.read(), keys, state.partition_expr)
    counts = diff.groupBy(F.coalesce("new_partition", "old_partition").alias("partition")).agg(
        *merge_counts(), F.collect_set(F.when(F.col("change") != "unchanged", F.col("old_partition"))).alias("left")
    ).collect()
    partitions = {r["partition"]: {c: int(r[c]) for c in MERGE_COUNTS} for r in counts}
    stats = {c: sum(p[c] for p in partitions.values()) for c in MERGE_COUNTS}
    if not guard_passes(stats["source_rows"], stats["rows_before"], min_ratio):
        raise SnapshotRefused(
            f"snapshot refused: {stats['source_rows']} distinct keys against {stats['rows_before']} target rows")
    touched = sorted({v for v, p in partitions.items() if p["inserted"] + p["updated"] + p["deleted"]}
                     | {v for r in counts for v in r["left"]})
    if report is not None:
        report(stats)
    if touched:
        rows = deduped.filter(state.partition_expr.isin(touched))
        state.replace(rows, touched, batch_id)
    elif batch_id is not None:
        state.mark_batch(batch_id)
    return stats | {"partitions_rewritten": len(touched), "partitions": partitions}
