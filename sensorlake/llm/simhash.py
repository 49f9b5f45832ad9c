"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Links are found by a self-join of a binary trie over the distinct fingerprints. The walk
visits pairs of trie nodes together, adds up the bits in which their prefixes differ and drops
a pair once that exceeds the allowed distance.

To share the work between tasks, the trie is built once for each of (distance + 1) blocks of
bits, with that block on top. Two fingerprints within the distance agree in at least one whole
block, so each block's value is a subtree whose pairs can be walked alone. Copies collapse into
one fingerprint first, and a task reports its links as stars (each fingerprint to the smallest
one that it reaches), so large groups never become all their pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.rows import without
from sensorlake.llm.words import bytes_of_words

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
SEED = 42
LEAF = 8  # nodes with at most so many fingerprints are compared directly
SUBTREE = 1 << 20  # fingerprints that a task walks together; larger subtrees are divided
STEP = 1 << 20  # node pairs that are walked at once, which bounds a task's memory


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half the shingles' hashes.

    A-Z count as lower case. A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint 0."""
    words = bytes_of_words(text.lower() if text else None)  # bytes.lower changes only A-Z
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts.tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in pairs), np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc_id, text_key (`xxhash64` of the text) and fingerprint (the 64 bits as a signed
    long) of every row of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.column(2).to_pylist()]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], bits], ["doc_id", "text_key", "fingerprint"])

    text = F.col("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.cast("binary"))
    return rows.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def near_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE, most: int = SUBTREE) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most `max_distance` bits.

    `nodes` has the long columns node and fingerprint, each fingerprint once. Chains of the
    returned links connect exactly the nodes that chains of near pairs connect."""

    def walk(depth: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for top, bits, node in _whole_subtrees(batches):
                a, b = _link_stars(top, bits, node, depth, max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        return run

    found = []
    for rows, depth in subtrees(nodes, max_distance, most):
        sorted_rows = rows.repartition("turn", "top").sortWithinPartitions("turn", "top")
        found.append(sorted_rows.select("turn", "top", "bits", "node").mapInArrow(walk(depth), "a long, b long"))
    return reduce(DataFrame.unionAll, found)


def subtrees(nodes: DataFrame, max_distance: int = MAX_DISTANCE, most: int = SUBTREE) -> Iterator[tuple[DataFrame, int]]:
    """The subtrees that are walked alone: tables of turn, top, bits and node, with the depth of their roots.

    turn and top tell a subtree, and bits are the fingerprint with the subtree's prefix in front. A
    subtree with more than `most` fingerprints, such as a family of pages from one template, is divided
    by the same rule: near fingerprints also agree in one of (max_distance + 1) blocks of the bits
    below its root."""
    rows, depth = nodes.select("node", F.col("fingerprint").alias("bits"), F.lit(0).cast("long").alias("turn")), 0
    while True:
        left = BITS - depth
        width = left // (max_distance + 1)
        places = F.explode(F.array(*[F.lit(k) for k in range(max_distance + 1)]))
        rows = rows.select("node", "bits", "turn", places.alias("k")).select(
            "node", (F.col("turn") * (max_distance + 1) + F.col("k")).alias("turn"),
            F.expr(_turned(left, [k * width for k in range(max_distance + 1)])).alias("bits"))
        depth += width
        rows = rows.withColumn("top", F.shiftrightunsigned("bits", BITS - depth))
        large = rows.groupBy("turn", "top").count().filter(F.col("count") > most).drop("count").checkpoint()
        if large.isEmpty() or BITS - depth <= 8 * (max_distance + 1):
            yield rows, depth
            return
        # At most (max_distance + 1) / most of the fingerprints' number.
        yield rows.join(F.broadcast(large), ["turn", "top"], "left_anti"), depth
        rows = rows.join(F.broadcast(large), ["turn", "top"], "left_semi")


def _turned(left: int, shifts: list[int]) -> str:
    """SQL that turns the lowest `left` of `bits` to the left by the k-th of `shifts`."""
    mask = (1 << left) - 1
    low, high = f"(bits & {mask}L)" if left < BITS else "bits", f"(bits & {~mask}L)" if left < BITS else "0L"
    turned = lambda by: f"{high} | (shiftleft({low}, {by}){f' & {mask}L' if left < BITS else ''}) | shiftrightunsigned({low}, {left - by})"
    return "case k " + " ".join(f"when {k} then {turned(by) if by else 'bits'}" for k, by in enumerate(shifts)) + " end"


def _whole_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Regroup sorted rows so that each subtree (turn, top) lies in one piece: its number, bits and nodes."""
    held = np.empty((0, 4), np.int64)
    for batch in batches:
        rows = np.column_stack([np.asarray(c) for c in batch.columns])
        held = np.concatenate([held, rows]) if len(held) else rows
        last = held[-1, :2]
        cut = int(np.argmax((held[:, 0] == last[0]) & (held[:, 1] == last[1])))
        if cut >= 1 << 14:
            yield _numbered(held[:cut])
            held = held[cut:]
    if len(held):
        yield _numbered(held)


def _numbered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    new = np.any(rows[1:, :2] != rows[:-1, :2], axis=1)
    return np.concatenate(([0], np.cumsum(new))), rows[:, 2].view(np.uint64).copy(), rows[:, 3].copy()


def _link_stars(tree: np.ndarray, bits: np.ndarray, node: np.ndarray, depth: int, budget: int):
    """Links from each node to the smallest node that it reaches through near pairs of its subtree."""
    order = np.lexsort((bits, tree))
    tree, bits, node = tree[order], bits[order], node[order]
    root = np.arange(len(bits))
    starts = np.flatnonzero(np.concatenate(([True], tree[1:] != tree[:-1])))
    ends = np.append(starts[1:], len(bits))
    many = ends - starts > 1
    first = np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64)])
    todo = [(depth, first)]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > STEP:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a1, b0, b1, _ = pairs
        leaf = (a1 - a0 <= LEAF) & (b1 - b0 <= LEAF) | (depth == BITS)
        _join_leaves(bits, root, pairs[:, leaf], budget)
        if not leaf.all():
            todo.append((depth + 1, _children(bits, pairs[:, ~leaf], depth, budget)))
    root = _settled(root)
    smallest = np.full(len(root), np.iinfo(np.int64).max)
    np.minimum.at(smallest, root, node)
    low = smallest[root]
    linked = low != node
    return node[linked], low[linked]


def _children(bits: np.ndarray, pairs: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """Pairs of children, one level down, whose prefixes still differ in at most `budget` bits."""
    a0, a1, b0, b1, differing = pairs
    a, b = _middle(bits, a0, a1, depth), _middle(bits, b0, b1, depth)
    same = a0 == b0
    found = [
        np.stack([a0, a, b0, b, differing]),
        np.stack([a, a1, b, b1, differing]),
        np.stack([a0, a, b, b1, differing + 1]),
        np.stack([a, a1, b0, b, differing + 1])[:, ~same],
    ]
    out = np.concatenate(found, axis=1)
    return out[:, (out[0] < out[1]) & (out[2] < out[3]) & (out[4] <= budget)]


def _middle(bits: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: int) -> np.ndarray:
    """Where, in each sorted range of equal prefixes, the bit at `depth` turns to 1."""
    lo, hi, shift = lo.copy(), hi.copy(), np.uint64(BITS - 1 - depth)
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        one = (bits[np.minimum(mid, len(bits) - 1)] >> shift) & np.uint64(1) == 1
        hi = np.where(open_ & one, mid, hi)
        lo = np.where(open_ & ~one, mid + 1, lo)
    return lo


def _join_leaves(bits: np.ndarray, root: np.ndarray, pairs: np.ndarray, budget: int) -> None:
    """Compare all fingerprints of each pair of small nodes and join the near ones in `root`."""
    a0, a1, b0, b1, _ = pairs
    if not len(a0):
        return
    for i in range(int((a1 - a0).max())):
        for j in range(int((b1 - b0).max())):
            x, y = a0 + i, b0 + j
            there = (x < a1) & (y < b1) & (x != y)
            x, y = x[there], y[there]
            near = np.bitwise_count(bits[x] ^ bits[y]) <= budget
            _join(root, x[near], y[near])


def _join(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Union of the sets of x and y, for many pairs at once; roots only ever decrease."""
    while len(x):
        x, y = _find(root, x), _find(root, y)
        apart = x != y
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))


def _find(root: np.ndarray, x: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := root[x], x):
        x = up
    return x


def _settled(root: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := root[root], root):
        root = up
    return root


def near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Columns doc_id, text_key, fingerprint and component_id of every row of `docs`.

    component_id is the smallest doc_id that a chain of near fingerprints reaches, the
    document's own included. Repeated rows give repeated results. A null or empty text has
    fingerprint 0 and is linked like any other. A row without doc_id gets the component of
    its fingerprint, but links nothing: it is null if no other row has that fingerprint."""
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter("node is not null").checkpoint()
    parts = connected_components(near_links(nodes, max_distance)).select(F.col("node").alias("linked"), "component")
    named = nodes.join(parts, F.col("node") == F.col("linked"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, F.col("fingerprint") == F.col("of"), "left").drop("of")


def drop_near_duplicates(docs: DataFrame, **limits: int) -> DataFrame:
    """`docs` with one document of each component, that with the smallest doc_id.

    Rows that are equal in doc_id and text are one document, of which one row stays."""
    found = near_duplicates(docs, **limits).checkpoint()
    kept = without(docs, found.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))))
    repeated = found.groupBy("doc_id", "text_key").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
