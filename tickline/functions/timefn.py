"""Time expressions that do not depend on the session time zone.

Every instant in the tick data is UTC.  Spark's ``to_date`` and
``date_trunc`` follow ``spark.sql.session.timeZone``, so a job started
with another zone would put ticks into the wrong day or chunk.  These
helpers derive days, hours, buckets and chunks from microseconds since
the epoch instead, which gives the same answer under any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

#: Default chunk width of the tick store, in days.
DEFAULT_CHUNK_DAYS = 7

# ISO-8601 date-time accepted in messages: date, 'T' or one space, HH:MM,
# optional :SS with an optional 1-6 digit fraction, optional 'Z' or +HH:MM/-HH:MM.
ISO_INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$"
)

# The same form with seconds and an offset, as most senders write it.  Spark's cast
# gives the same instants for it as the parse pattern below, in half the time.
FULL_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def floor_instant(ts: Column | str, width_micros: int) -> Column:
    """Start of the fixed-width bucket (aligned to 1970-01-01T00:00Z) holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / width_micros) * width_micros)


def time_bucket(ts: Column | str, width_micros: int) -> Column:
    """Number of the fixed-width bucket (aligned to the epoch) holding an instant."""
    return F.floor(F.unix_micros(_col(ts)) / width_micros)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    return floor_instant(ts, MICROS_PER_HOUR)


def chunk_of_date(d: Column | str, days: int = DEFAULT_CHUNK_DAYS) -> Column:
    """First day of the ``days``-wide chunk, aligned to 1970-01-01, holding date ``d``."""
    n = F.unix_date(_col(d))
    return F.date_from_unix_date(n - F.pmod(n, F.lit(days)))


def chunk_of(ts: Column | str, days: int = DEFAULT_CHUNK_DAYS) -> Column:
    """Chunk of an instant: its UTC date minus ((date - 1970-01-01) mod days) days."""
    return chunk_of_date(utc_date(ts), days)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


#: Parse pattern for text that passed ``ISO_INSTANT_PATTERN``, once an offset is present.
ISO_INSTANT_FORMAT = "yyyy-MM-dd[' ']['T']HH:mm[:ss[.SSSSSS]]XXX"


def normalize_event_time(text: Column | str) -> Column:
    """Parse ISO-8601 timestamp text with any UTC offset into an instant.

    Text that is not a full date-time in the accepted shape (epoch numbers,
    bare times, words, impossible dates, out-of-range times) gives null.
    Text without an offset is UTC: a 'Z' is appended before parsing, so the
    session time zone never leaks into the result.  ``try_cast`` and
    ``try_to_timestamp`` parse strictly (no 30 February, no hour 24) and give
    null instead of an error under ANSI mode.
    """
    t = _col(text)
    has_offset = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    with_offset = F.concat(t, F.when(has_offset, F.lit("")).otherwise(F.lit("Z")))
    parsed = F.when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(with_offset, F.lit(ISO_INSTANT_FORMAT)))
    return F.when(t.rlike(FULL_INSTANT_PATTERN), t.try_cast("timestamp")).otherwise(parsed)
