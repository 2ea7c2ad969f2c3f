"""Event time, ingest time and UTC text.

All three are built from JVM-side functions and are independent of the
session time zone: parsed text carries its own offset, and UTC text is made
by epoch arithmetic rather than by zone conversion.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.rules import DEFAULT_TIME_PATTERN, DEFAULT_TIME_SHAPE, TimeForm

ClockLike = Column | str | dt.datetime | None


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(column: Column | str, extra_forms: Sequence[TimeForm] = ()) -> Column:
    """Parse reading text into an instant; anything not in the accepted form is null.

    The default form is ``yyyy-MM-dd'T'HH:mm:ss`` followed by ``Z``, ``+HH`` or
    ``+HHMM``; impossible dates fail. ``try_to_timestamp`` is used so that a
    bad value never raises under ANSI mode, and the shape is checked first so
    the parser only ever sees text of the accepted form. Text of one of the
    ``extra_forms`` is parsed by that form's pattern.
    """
    text = _col(column)
    parsed = F.when(text.rlike(DEFAULT_TIME_SHAPE), F.try_to_timestamp(text, F.lit(DEFAULT_TIME_PATTERN)))
    for form in extra_forms:
        parsed = parsed.when(text.rlike(form.shape), F.try_to_timestamp(text, F.lit(form.pattern)))
    return parsed


def ingest_clock(clock: ClockLike = None) -> Column:
    """The ingest time: the batch's current time, or a given clock.

    ``None`` gives ``current_timestamp()``, which Spark fixes once per query
    run (once per micro-batch in a stream). A Column or column name is used as
    is; a timezone-aware ``datetime`` becomes a literal instant.
    """
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, dt.datetime):
        if clock.tzinfo is None:
            raise ValueError("clock datetime must be timezone-aware")
        return F.lit(clock.astimezone(dt.timezone.utc))
    return _col(clock)


def iso_utc(column: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-dd'T'HH:mm:ssZ`` in UTC, sub-seconds dropped.

    The whole seconds since the epoch are added to a zone-less epoch, which
    gives the UTC wall clock as ``timestamp_ntz``; the text of that value never
    consults the session time zone, so daylight-saving changes cannot shift it.
    """
    seconds = F.unix_seconds(_col(column))
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    wall_clock = F.timestamp_add("SECOND", seconds, epoch)
    return F.concat(F.translate(wall_clock.cast("string"), " ", "T"), F.lit("Z"))


def utc_date(column: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(column)) / 86_400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_month(column: Column | str) -> Column:
    """The first day of an instant's UTC month."""
    return F.trunc(utc_date(column), "month")
