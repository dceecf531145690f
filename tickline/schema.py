"""Column names and types shared by every stage of the tick pipeline.

One tick is a snapshot of one symbol's quote at the moment it was polled.
Only ``time`` and ``symbol`` are required; measures may be null and are
never range-checked.  ``high``, ``low`` and ``volume`` are running values
for the UTC day, so summing them across ticks is meaningless.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Measures of a tick in their stored order; also the tie-break order when
#: two ticks of a symbol share a time.
MEASURES = ["price", "volume", "high", "low", "change_52w"]

#: Stored tick columns.
TICK_COLUMNS = ["time", "symbol", *MEASURES]

TICK_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType(), False),
        T.StructField("symbol", T.StringType(), False),
        *[T.StructField(m, T.DoubleType(), True) for m in MEASURES],
    ]
)

#: The three names producers have used for the 52-week change, in the order
#: in which they are preferred when a message carries more than one.
CHANGE_52W_KEYS = ["52week_change", "_52WeekChange", "change_percent"]

#: Decoded field names for the three 52-week change keys, in the same order.
CHANGE_52W_FIELDS = ["w52_a", "w52_b", "w52_c"]

#: JSON keys of a message and the measure they carry.
MESSAGE_MEASURE_KEYS = {"price": "price", "volume": "volume", "high": "high", "low": "low"}

#: Parse schema of a message.  ``symbol`` and ``timestamp`` are variants so
#: that a value of the wrong JSON type can be told apart from an absent key.
MESSAGE_PARSE_SCHEMA = (
    "symbol: variant, timestamp: variant, price: double, volume: double, high: double, low: double, "
    "`52week_change`: double, `_52WeekChange`: double, change_percent: double"
)

#: Key of the object that closes a message while it is parsed, see ``parse_message``.
END_KEY = "_end_of_message"

#: Raw record of a message topic, as a broker source delivers it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("timestamp_type", T.IntegerType(), False),
    ]
)

#: Provider response for one symbol of one sweep.
QUOTE_POLL_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), False),
        T.StructField("poll_id", T.LongType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("observed_at", T.TimestampType(), True),
        T.StructField("last_price", T.DoubleType(), True),
        T.StructField("last_volume", T.DoubleType(), True),
        T.StructField("day_high", T.DoubleType(), True),
        T.StructField("day_low", T.DoubleType(), True),
        T.StructField("year_change", T.DoubleType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

#: Topic that current producers write ticks to.
TICK_TOPIC = "quote_ticks"

#: Reject reasons of ``validate_ticks``, in the order they are tested.
REJECT_REASONS = ["empty", "malformed", "missing_time", "bad_time", "missing_symbol"]
