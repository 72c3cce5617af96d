"""Epoch-microsecond integers and zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros_to_ntz(col: Column | str) -> Column:
    """1970-01-01 plus ``col`` microseconds, with no time zone applied; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", c, F.expr(EPOCH_NTZ))


def ntz_to_micros(col: Column | str) -> Column:
    """Microseconds from the epoch to a zone-less timestamp (inverse of micros_to_ntz).

    Built from the day and the time of day, since a difference of timestamps depends on the session's time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.unix_date(c.cast("date")).cast("long") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def bucket_start(micros: Column | str, interval_micros: int) -> Column:
    """Start of the epoch-aligned, left-closed bucket holding ``micros``, in microseconds."""
    c = F.col(micros) if isinstance(micros, str) else micros
    return c - F.pmod(c, F.lit(interval_micros))
