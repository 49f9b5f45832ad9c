"""Compressing vectors to short codes (product quantization).

Vectors are cut into parts, and each part becomes the index of the nearest entry in the codebook
of its position. Lloyd's rounds improve the codebooks: every part goes to its nearest entry, then
each entry moves to the mean of its parts.

Each task arranges its vectors' parts in cover trees, once. A node has a centre, a radius that
covers all its parts, and children that cover them with half that radius. Running sums over the
tree's order give the sum of any node's parts at once. So a node whose centre is nearer to one
entry than to any other by more than its diameter is assigned whole; by the triangle inequality
none of its parts can be nearer to another. Only the other nodes are opened, and what is left at
the leaves is compared exactly. All arithmetic is in whole numbers, so results don't depend on
how the rows are spread."""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256  # steps in a unit; components are rounded down to whole steps
LEAF = 16  # a node with at most so many parts is not divided
MOST_CHILDREN = 128  # what these don't cover stays one leaf: in many dimensions nothing is near
BLOCK = 1 << 20  # components in the trees of one row
COMPARED = 1 << 14  # parts compared with all entries at once
EXACT = 1 << 53  # squared distances below this are exact as floats


class CoverTrees(NamedTuple):
    """One tree for each part position. Nodes cover consecutive `points`, and their children are consecutive nodes."""

    points: np.ndarray  # in tree order
    origin: np.ndarray  # of each point: position * vectors + vector
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    position: np.ndarray
    first_child: np.ndarray
    last_child: np.ndarray


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Columns vec_id, label and embedding of the rows whose embedding is not null or empty, and has no
    null or infinite component or NaN."""
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.select("vec_id", "label", F.col("embedding").cast("array<double>")).filter((F.size("embedding") > 0) & real)


def compress_vectors(rows: DataFrame, *, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Code the usable vectors of `rows` (vec_id, label, embedding).

    Returns a table of vec_id, label, codes (an index for each part) and error (the squared
    distance to what the codes stand for, in steps), and the codebooks as an array of whole
    numbers by part, entry and component. Codebooks start with the vectors of the smallest
    ids; fewer vectors than `entries` make shorter codebooks. Vectors whose length differs from
    that of the first are left out, and that length must be a multiple of `parts`."""
    usable = usable_vectors(rows)
    first = usable.orderBy("vec_id", "embedding").select("embedding").limit(entries).collect()
    length = len(first[0]["embedding"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    start = [r["embedding"] for r in first if len(r["embedding"]) == length]
    books = _steps(np.array(start, float).reshape(-1, parts, length // parts), scale).swapaxes(0, 1)
    blocks = _plant(usable.filter(F.size("embedding") == length), parts, scale).checkpoint()
    for _ in range(rounds):
        books = _moved(books, _gather(blocks, books))
    return _encode(blocks, books), books.astype(np.int64)


def _steps(values: np.ndarray, scale: int) -> np.ndarray:
    steps = np.floor(values * scale)
    if steps.size and 4 * np.abs(steps).max() ** 2 * steps.shape[-1] >= EXACT:
        raise ValueError("components are too large for exact distances; use a smaller scale")
    return steps


def _plant(usable: DataFrame, parts: int, scale: int) -> DataFrame:
    """Trees of all vectors; a row holds those of some of a task's vectors, with their ids and labels."""

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        values = np.asarray(pc.list_flatten(table.column(2).chunk(0))).reshape(table.num_rows, parts, -1)
        file = io.BytesIO()
        np.savez(file, *build_trees(_steps(values, scale).swapaxes(0, 1)))
        whole = [pa.ListArray.from_arrays(pa.array([0, table.num_rows], pa.int32()), table.column(i).chunk(0)) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*whole, pa.array([file.getvalue()], pa.binary())], ["vec_id", "label", "trees"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            width = len(batch.column(2)[0]) if batch.num_rows else 1
            step = max(1, BLOCK // width)
            for at in range(0, batch.num_rows, step):
                held.append(batch.slice(at, step))
                size += held[-1].num_rows * width
                if size >= BLOCK:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    kinds = dict(usable.dtypes)
    return usable.mapInArrow(run, f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, trees binary")


def build_trees(points: np.ndarray) -> CoverTrees:
    """Cover trees of an array of part positions, vectors and components."""
    positions, vectors, width = points.shape
    points = points.reshape(-1, width)
    order = np.arange(len(points))
    start = np.arange(positions) * vectors
    away = _squares(points - points[np.repeat(start, vectors)])
    level = [start, start + vectors, np.sqrt(np.maximum.reduceat(away, start)), np.arange(positions)]
    levels, made = [], positions
    while len(level[0]):
        start, end, radius, position = level
        opened = (end - start > LEAF) & (radius > 0)
        sizes = (end - start)[opened]
        node = np.repeat(np.arange(len(sizes)), sizes)
        places = np.arange(len(node)) + np.repeat(start[opened] - np.cumsum(sizes) + sizes, sizes)
        child, away = _nearby(points[order[places]], node, radius[opened] / 2)
        turn = np.lexsort((child, node))
        order[places] = order[places][turn]
        new = np.flatnonzero(np.diff(child[turn], prepend=-1) | np.diff(node[turn], prepend=-1))
        count = np.zeros(len(start), np.int64)
        count[opened] = np.bincount(node[turn][new], minlength=len(sizes))
        last = made + np.cumsum(count)
        levels.append([*level, last - count, last])
        made += len(new)
        begin, length = places[new], np.diff(np.append(new, len(turn)))
        reach = np.sqrt(np.maximum.reduceat(away[turn], new)) if len(new) else np.zeros(0)
        level = [begin, begin + length, reach, np.repeat(position[opened], count[opened])]
    return CoverTrees(points[order], order, *map(np.concatenate, zip(*levels)))


def _nearby(points: np.ndarray, node: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divide the points of each node among children, and tell each point's squared distance from its child's centre.

    The first point that no child has becomes the centre of a new one, which takes all within
    `reach`. Points that are still left in the end share a last child."""
    child, away = np.zeros(len(points), np.int64), np.zeros(len(points))
    left = np.arange(len(points))
    for number in range(MOST_CHILDREN + 1):
        if not len(left):
            break
        first = np.flatnonzero(np.diff(node[left], prepend=-1))
        centre = np.repeat(left[first], np.diff(np.append(first, len(left))))
        away[left] = _squares(points[left] - points[centre])
        child[left] = number
        left = left[away[left] > reach[node[left]] ** 2]
    return child, away


def _squares(difference: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", difference, difference)


def assign(trees: CoverTrees, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of points that go to one entry: start, end, position and entry."""
    found = []
    open_ = np.arange(len(books)) if len(trees.points) else np.zeros(0, np.int64)
    while len(open_):
        start, end, position, radius = (a[open_] for a in (trees.start, trees.end, trees.position, trees.radius))
        entry, lead = _nearest(trees.points[start], position, books)
        # The lead is a difference of roots, so a little more than the diameter is asked for.
        whole = (radius == 0) | (lead > 2 * radius * (1 + 1e-9) + 1e-6)
        found.append((start[whole], end[whole], position[whole], entry[whole]))
        leaf = ~whole & (trees.first_child[open_] == trees.last_child[open_])
        places, owner = _ranges(start[leaf], end[leaf])
        of = position[leaf][owner]
        found.append((places, places + 1, of, _nearest(trees.points[places], of, books)[0]))
        inner = open_[~whole & ~leaf]
        open_ = _ranges(trees.first_child[inner], trees.last_child[inner])[0]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range, and the range that each belongs to."""
    sizes = end - start
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + (start - np.cumsum(sizes) + sizes)[owner], owner


def _nearest(points: np.ndarray, position: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point, the first among equals, and how much farther the next one is."""
    entry, lead = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    for place, book in enumerate(books):
        own = np.flatnonzero(position == place)
        for at in range(0, len(own), COMPARED):
            some = own[at : at + COMPARED]
            # Without the point's own square, which all entries share, the order is the same.
            apart = np.einsum("ij,ij->i", book, book) - 2 * points[some] @ book.T
            best = np.argmin(apart, axis=1)
            rows = np.arange(len(some))
            square = _squares(points[some])
            near = np.sqrt(apart[rows, best] + square)
            apart[rows, best] = np.inf
            entry[some], lead[some] = best, np.sqrt(apart.min(axis=1) + square) - near
    return entry, lead


def _load(trees: pa.Scalar) -> CoverTrees:
    with np.load(io.BytesIO(trees.as_py())) as file:
        return CoverTrees(*(file[name] for name in file.files))


def _gather(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """For each part position and entry, the sum of its parts' components and, in the last place, their number."""
    shape = (*books.shape[:2], books.shape[2] + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((shape[0] * shape[1], shape[2]))
        for batch in batches:
            for packed in batch.column(0):
                trees = _load(packed)
                start, end, position, entry = assign(trees, books)
                counted = np.column_stack((trees.points, np.ones(len(trees.points))))
                sums = np.concatenate((np.zeros((1, shape[2])), np.cumsum(counted, axis=0)))
                np.add.at(total, position * shape[1] + entry, sums[end] - sums[start])
        flat = total.astype(np.int64).ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["place", "total"])

    sums = blocks.select("trees").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.zeros(int(np.prod(shape)), np.int64)
    table = sums.toArrow()  # as many rows as the codebooks have components
    found[np.asarray(table.column("place"))] = np.asarray(table.column("total"))
    return found.reshape(shape)


def _moved(books: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books).astype(float)


def _encode(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                trees = _load(batch.column(2)[row])
                start, end, position, entry = assign(trees, books)
                places, owner = _ranges(start, end)
                codes, errors = np.zeros(len(places), np.int32), np.zeros(len(places))
                codes[trees.origin[places]] = entry[owner]
                errors[trees.origin[places]] = _squares(trees.points[places] - books[position[owner], entry[owner]])
                vectors = len(places) // len(books)
                lists = pa.FixedSizeListArray.from_arrays(codes.reshape(-1, vectors).T.ravel(), len(books)).cast(pa.list_(pa.int32()))
                total = errors.reshape(-1, vectors).sum(axis=0).astype(np.int64)
                own = [pc.list_flatten(batch.column(i).slice(row, 1)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, lists, pa.array(total)], ["vec_id", "label", "codes", "error"])

    kinds = {k: v.removeprefix("array<").removesuffix(">") for k, v in blocks.dtypes}
    return blocks.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, codes array<int>, error long")
