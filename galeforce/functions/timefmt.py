"""ISO-8601 rendering and parsing that does not depend on the session time zone.

Date-time patterns are applied after shifting to UTC explicitly, so the text is
the same whatever ``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS_OFFSET = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_ZONE_SUFFIX = r"(Z|z|[+-]\d{2}:?\d{2})$"
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}:?\d{2})?$"


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a zone-less (``timestamp_ntz``) value.

    Counted from 1970, because local time repeats an hour where a session's zone has summer time.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def iso_utc_micros(ts: Column, suffix: str = "+00:00") -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` plus a UTC suffix (``+00:00`` or ``Z``)."""
    return F.concat(F.date_format(utc_wall_clock(ts), ISO_MICROS_OFFSET), F.lit(suffix))


def iso_date_or_empty(d: Column) -> Column:
    """``yyyy-MM-dd`` or the empty string for a missing date."""
    return F.coalesce(F.date_format(d, "yyyy-MM-dd"), F.lit(""))


def parse_iso_utc(text: Column) -> Column:
    """Parse ISO-8601 text; a missing zone means UTC.  Unparsable text gives NULL."""
    trimmed = F.trim(text)
    zoned = F.when(trimmed.rlike(_ZONE_SUFFIX), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(trimmed.rlike(_ISO_SHAPE), zoned.try_cast("timestamp"))
