"""Turn raw topic records into ticks: decode, conform, validate.

Each function maps a DataFrame to a DataFrame with narrow transformations
only, so the same code serves a batch read of a topic and a streaming one,
and all of it stays inside whole-stage code generation.

The JSON parse and the timestamp parse are produced by a ``Generate``
(``inline`` of a one-element array).  Catalyst pushes filters through
projections by inlining the projected expressions, so a filter on the
reject reason would otherwise evaluate ``from_json`` and the timestamp
regular expressions many times per row; a filter cannot move below the
generator that produces the columns it reads, so each parse runs once.

* ``decode_ticks`` parses the JSON payload against the fixed message schema
  and flattens it, one output row per input row.
* ``conform_ticks`` maps decoded fields onto the stored tick columns.
* ``with_reject_reason`` says why a record cannot be stored, if it cannot.
* ``accepted_ticks`` chains the three for one topic and keeps what can be
  stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.codec import is_braced, is_json_object, parse_message, variant_present, variant_string
from tickline.functions.timefn import normalize_event_time
from tickline.schema import CHANGE_52W_FIELDS, CHANGE_52W_KEYS, MEASURES, TICK_TOPIC

#: Columns that identify one record of a topic.
RECORD_KEY = ["topic", "partition", "offset"]

#: Decoded message fields, in output order.
DECODED_FIELDS = ["symbol", "ts_text", "price", "volume", "high", "low", *CHANGE_52W_FIELDS]

_MSG = "_msg"
_BRACED = "_braced"
TS_PRESENT = "_ts_present"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    A landing connector may deliver a record twice; the copies are identical,
    so any one of them stands for the record.  Payloads that are equal but
    sit at different offsets are separate sends and are all kept.  Whole rows
    are compared, which Spark does by hashing alone, without sorting.
    """
    return records.distinct()


def of_topic(records: DataFrame, topic: str = TICK_TOPIC) -> DataFrame:
    """Records of one topic."""
    return records.where(F.col("topic") == F.lit(topic))


def is_empty_value(value: Column) -> Column:
    """True when a payload is null or has zero bytes."""
    return value.isNull() | (F.octet_length(value) == 0)


def decode_ticks(records: DataFrame) -> DataFrame:
    """Parse each payload against the fixed tick schema and flatten it.

    Adds ``symbol`` and ``ts_text`` (string values of keys ``symbol`` and
    ``timestamp``; null for any other JSON type), the doubles ``price``,
    ``volume``, ``high``, ``low``, ``w52_a``, ``w52_b`` and ``w52_c``
    (keys ``52week_change``, ``_52WeekChange`` and ``change_percent``) and
    ``malformed``.  Numbers convert exactly, NaN and infinities (bare or
    quoted) are kept, any other value of the wrong type gives null.  Keys
    match case-sensitively and unknown keys are ignored.  A payload that is
    null, empty or not one JSON object is malformed and has every field null.
    The input columns are kept, and ``_ts_present`` tells whether the
    ``timestamp`` key held a non-null value of any type.
    """
    text = F.col("value").cast("string")
    once = F.struct(parse_message(F.col("value")).alias(_MSG), is_braced(text).alias(_BRACED))
    parsed = records.select("*", F.inline(F.array(once)))
    msg = F.get(_MSG, F.lit(0))
    obj = F.coalesce(is_json_object(F.col(_BRACED), F.col(_MSG)), F.lit(False))

    def field(c: Column, name: str) -> Column:
        return F.when(obj, c).alias(name)

    decoded = [
        field(variant_string(msg["symbol"]), "symbol"),
        field(variant_string(msg["timestamp"]), "ts_text"),
        *[field(msg[m], m) for m in ["price", "volume", "high", "low"]],
        *[field(msg[k], f) for k, f in zip(CHANGE_52W_KEYS, CHANGE_52W_FIELDS)],
        (~obj).alias("malformed"),
        (obj & variant_present(msg["timestamp"])).alias(TS_PRESENT),
    ]
    keep = [c for c in records.columns if c not in DECODED_FIELDS and c not in ("malformed", TS_PRESENT)]
    return parsed.select(*keep, *decoded)


def conform_ticks(decoded: DataFrame) -> DataFrame:
    """Map decoded fields onto stored tick columns.

    ``time`` is the normalized instant of ``ts_text``; ``symbol`` stays as
    sent; ``change_52w`` is the first non-null of the three 52-week names.
    Nothing is range-checked, scaled or recomputed.
    """
    timed = decoded.select("*", F.inline(F.array(F.struct(normalize_event_time(F.col("ts_text")).alias("time")))))
    return timed.withColumn("change_52w", F.coalesce(*[F.col(f) for f in CHANGE_52W_FIELDS]))


def reject_reason(value: Column | None = None) -> Column:
    """Why a conformed record cannot be stored, or null when it can.

    The first that applies of: ``empty`` (no payload bytes), ``malformed``
    (not one JSON object), ``missing_time`` (no non-null ``timestamp``),
    ``bad_time`` (``timestamp`` not a valid date-time, numbers included) and
    ``missing_symbol`` (no string ``symbol``).  An empty symbol and null or
    odd measures are accepted.
    """
    value = F.col("value") if value is None else value
    return (
        F.when(is_empty_value(value), F.lit("empty"))
        .when(F.col("malformed"), F.lit("malformed"))
        .when(~F.col(TS_PRESENT), F.lit("missing_time"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
        .when(F.col("symbol").isNull(), F.lit("missing_symbol"))
    )


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Decode, conform and attach ``reject_reason`` to raw records."""
    return conform_ticks(decode_ticks(records)).withColumn("reject_reason", reject_reason())


def accepted_ticks(records: DataFrame, topic: str | None = TICK_TOPIC, distinct: bool = True,
                   extra: list[str] | None = None) -> DataFrame:
    """Storable ticks of a topic, one row per record.

    Returns ``partition``, ``offset``, ``timestamp`` (arrival), the tick
    columns and any ``extra`` input columns.  With ``distinct`` the records
    are first made unique by (topic, partition, offset); callers whose result
    does not change under exact repeats (latest value, existence) pass
    ``distinct=False`` and save the shuffle.
    """
    src = of_topic(records, topic) if topic is not None else records
    checked = with_reject_reason(src).where(F.col("reject_reason").isNull())
    cols = ["topic", "partition", "offset", "timestamp", "time", "symbol", *MEASURES, *(extra or [])]
    ticks = checked.select(*cols)
    return distinct_records(ticks) if distinct else ticks


class TickValidationError(RuntimeError):
    """Records that cannot be stored were found in mode ``fail``."""


def validate_ticks(records: DataFrame, mode: str = "fail", label: str = "batch") -> tuple[DataFrame, DataFrame]:
    """Split records into (accepted, rejected) by ``reject_reason``.

    Mode ``fail`` raises ``TickValidationError`` (with counts per reason)
    when any record is rejected, before the caller writes anything; mode
    ``quarantine`` returns both parts, which together are the input.  The
    input should be persisted by the caller when both parts are used.
    """
    if mode not in ("fail", "quarantine"):
        raise ValueError(f"mode must be 'fail' or 'quarantine', not {mode!r}")
    checked = records if "reject_reason" in records.columns else with_reject_reason(records)
    rejected = checked.where(F.col("reject_reason").isNotNull())
    accepted = checked.where(F.col("reject_reason").isNull())
    if mode == "fail":
        counts = rejected.groupBy("reject_reason").count().collect()
        if counts:
            detail = ", ".join(f"{r['reject_reason']}: {r['count']}" for r in sorted(counts, key=lambda r: r[0]))
            raise TickValidationError(f"{label} has records that cannot be stored ({detail})")
    return accepted, rejected
