"""Comparing two builds of a table, date by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.sources.partitioned import PartitionedTable


def row_hashes(columns: list[str]) -> list[Column]:
    """Two hashes over the values of a row, equal for equal rows."""
    values = [F.col(c) for c in columns]
    nulls = [v.isNull() for v in values]  # a hash passes over nulls, wherever they stand
    return [F.xxhash64(F.lit(seed), *values, *nulls) for seed in (1, 2)]


def _rows(table: PartitionedTable | DataFrame, date: Column, dates: list[str] | None = None) -> DataFrame:
    if isinstance(table, PartitionedTable):
        return table.read(dates)
    return table if dates is None else table.filter(date.isin(dates))


def differing_dates(a: PartitionedTable | DataFrame, b: PartitionedTable) -> list[str]:
    """Dates on which two tables of the same columns don't hold the same rows, by count and two checksums.

    The checksums are sums of row hashes, so the order of rows doesn't matter and repeated rows count."""
    def summed(table: PartitionedTable | DataFrame, sign: int) -> DataFrame:
        sums = [F.lit(1), *row_hashes(b.schema.names)]
        return _rows(table, b.partition_expr).groupBy(b.partition_expr.alias("date")).agg(
            *[(sign * F.sum(x.cast("decimal(38,0)"))).alias(f"sum{n}") for n, x in enumerate(sums)])

    surplus = summed(a, 1).unionByName(summed(b, -1)).groupBy("date").agg(*[F.sum(f"sum{n}").alias(f"sum{n}") for n in range(3)])
    return sorted(r["date"] for r in surplus.filter("sum0 <> 0 or sum1 <> 0 or sum2 <> 0").select("date").collect())


def differing_rows(a: PartitionedTable | DataFrame, b: PartitionedTable, side_a: str, side_b: str) -> DataFrame:
    """Rows that one table has more often than the other, with column `side`. Only dates that differ are compared,
    both ways in one grouping. `a` may be a stored table without dates of its own."""
    dates, columns = differing_dates(a, b), b.schema.names
    sides = [_rows(t, b.partition_expr, dates).select(*columns, F.lit(n).alias("_n")) for t, n in ((a, 1), (b, -1))]
    surplus = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0")
    side = F.when(F.col("_n") > 0, side_a).otherwise(side_b).alias("side")
    return surplus.select(side, *columns, F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_copy")).drop("_copy")
