"""Instant expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of an ISO-8601 UTC instant: date, 'T', time to the second, optional fraction, 'Z'.
ISO_INSTANT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?Z\z"


def epoch() -> Column:
    """1970-01-01T00:00:00Z."""
    return F.timestamp_micros(F.lit(0))


def parse_iso_instant_millis(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.fraction]Z`` and cut it to milliseconds.

    Returns null when the text does not have that form or names no real instant
    (month 13, 30 February).  The fraction is cut, not rounded: ``.123900`` gives
    ``.123`` and, before 1970, the cut still moves to the earlier millisecond.
    One regular-expression test validates the form; the fields are then read at
    their fixed positions.
    """

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    fraction = F.substring_index(F.substring(text, 21, 1 << 20), "Z", 1)
    millis = F.rpad(F.substring(fraction, 1, 3), 3, "0").cast("int")
    seconds = (part(18, 2) * 1000 + millis).cast("decimal(10,3)") / 1000
    made = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds.cast("decimal(8,6)"), F.lit("UTC")
    )
    return F.when(text.rlike(ISO_INSTANT), made)


def iso_instant_text(ts: Column) -> Column:
    """ISO-8601 UTC text of an instant, milliseconds shown only when not zero.

    ``2024-01-02T10:00:00Z`` or ``2024-01-01T00:00:00.123Z``.  The text is built
    from the epoch microseconds, so the session time zone plays no part.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    in_day = micros - day.cast("long") * F.lit(86_400_000_000)
    millis = F.floor(in_day / 1000).cast("long")
    h = F.floor(millis / 3_600_000)
    m = F.floor(millis / 60_000) % 60
    s = F.floor(millis / 1000) % 60
    ms = millis % 1000

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(h), two(m), two(s))
    frac = F.when(ms == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(ms.cast("string"), 3, "0")))
    return F.concat(F.date_from_unix_date(day).cast("string"), F.lit("T"), clock, frac, F.lit("Z"))
