"""Text rules for maintenance notes, technician names and record ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galeforce.functions.timefmt import utc_wall_clock

# Stand-in texts stored when maintenance text is missing or garbled, per export profile.
NOTES_DEFAULT = "Regular maintenance completed successfully"
NOTES_GARBLED = "Maintenance completed successfully"
NOTES_VARIED_DEFAULT = "Regular maintenance completed"
TECHNICIAN_PREFIX = "Technician_"
TECHNICIAN_VARIED_PREFIX = "Tech_"
# Text with more than this many '?' characters is treated as garbled by a lossy encoder.
GARBLED_QUESTION_MARKS = 3


def is_garbled(text: Column) -> Column:
    """True when the text has more than three '?' characters anywhere."""
    return F.regexp_count(text, F.lit(r"\?")) > GARBLED_QUESTION_MARKS


def last_char(turbine_id: Column) -> Column:
    """The last character of an id, as stored."""
    return F.substring(turbine_id, -1, 1)


def technician_stand_in(turbine_id: Column, prefix: str = TECHNICIAN_PREFIX) -> Column:
    return F.concat(F.lit(prefix), F.coalesce(last_char(turbine_id), F.lit("")))


def notes_full(notes: Column) -> Column:
    return (
        F.when(notes.isNull(), F.lit(NOTES_DEFAULT))
        .when(is_garbled(notes), F.lit(NOTES_GARBLED))
        .otherwise(notes)
    )


def technician_full(name: Column, turbine_id: Column) -> Column:
    return F.when(name.isNull() | is_garbled(name), technician_stand_in(turbine_id)).otherwise(name)


def notes_clean(_notes: Column) -> Column:
    return F.lit(NOTES_DEFAULT)


def technician_clean(_name: Column, turbine_id: Column) -> Column:
    return technician_stand_in(turbine_id)


def notes_varied(notes: Column) -> Column:
    return F.coalesce(notes, F.lit(NOTES_VARIED_DEFAULT))


def technician_varied(name: Column, turbine_id: Column) -> Column:
    return F.coalesce(name, technician_stand_in(turbine_id, TECHNICIAN_VARIED_PREFIX))


def record_id_basic(turbine_id: Column, ts: Column) -> Column:
    """``<id>_<yyyyMMdd_HHmmss>`` in UTC; ``unknown`` stands for a missing id."""
    return F.when(
        ts.isNotNull(),
        F.concat(F.coalesce(turbine_id, F.lit("unknown")), F.lit("_"), F.date_format(utc_wall_clock(ts), "yyyyMMdd_HHmmss")),
    )


def record_id_full(turbine_id: Column, ts: Column) -> Column:
    """The basic id plus ``_`` and truncated milliseconds."""
    return F.when(
        ts.isNotNull(),
        F.concat(F.coalesce(turbine_id, F.lit("unknown")), F.lit("_"), F.date_format(utc_wall_clock(ts), "yyyyMMdd_HHmmss_SSS")),
    )
