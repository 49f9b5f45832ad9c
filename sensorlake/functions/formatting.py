"""Display texts and the order-independent row checksum."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.time import micros

# Dashboard formats (Java date-time patterns).
HEADLINE_TIME_FORMAT = "MMM d, h:mm a"          # e.g. 'Nov 3, 5:07 PM'
LOG_TIME_FORMAT = "yyyy-MM-dd hh:mm:ss a"        # e.g. '2026-11-01 01:30:00 AM'
SECOND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def headline_time(col: Column | str) -> Column:
    return F.date_format(_c(col), HEADLINE_TIME_FORMAT)


def log_time(col: Column | str) -> Column:
    return F.date_format(_c(col), LOG_TIME_FORMAT)


def page_time(col: Column | str, zone: str) -> Column:
    """Time to the minute with the name of its zone, e.g. '2026-11-30 17:05 CT'."""
    return F.concat(F.date_format(_c(col), "yyyy-MM-dd HH:mm"), F.lit(f" {zone}"))


def double_text(col: Column | str) -> Column:
    """Shortest round-trip decimal text of a double with at least one decimal (71.6, 1013.0)."""
    return _c(col).cast("string")


def percent_one_decimal(col: Column | str) -> Column:
    """x * 100 rounded half up to one decimal, from its shortest decimal form, as text ('70.0')."""
    return F.round(_c(col) * F.lit(100.0), 1).cast("string")


def timestamp_text(col: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss', plus '.' and the fraction without trailing zeros when it is not zero."""
    c = _c(col)
    frac = F.pmod(micros(c), F.lit(1_000_000))
    frac_text = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(
            F.date_format(c, SECOND_TIME_FORMAT),
            F.when(frac != 0, F.concat(F.lit("."), frac_text)).otherwise(F.lit("")),
        )
    )


def crc32_text(*parts: Column) -> Column:
    """CRC-32 (unsigned) of the UTF-8 text of the parts joined by '|'; NULL parts become empty text."""
    return F.crc32(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]).cast("binary"))
