"""Repair rejected topic records whose time or symbol can still be recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.codec import parse_message

#: The last second of the year 9999, beyond which a number is no plausible time.
LAST_SECOND = 253_402_300_799

#: Reasons that leave nothing to repair.
BEYOND_REPAIR = ["empty", "malformed"]


def repaired(rejected: DataFrame) -> DataFrame:
    """Rejected records (as ``with_reject_reason`` gives them) with ``time`` and ``symbol`` filled in where possible.

    A timestamp that is a whole JSON number counts seconds since 1970; a missing
    symbol is taken from the record's key.  ``recovered`` tells whether a record
    now has both.  Records are few by now, so their payload is parsed once more.
    """
    stamp = F.get(parse_message(F.col("value")), F.lit(0))["timestamp"]
    parsed = rejected.select("*", F.inline(F.array(F.struct(F.when(F.schema_of_variant(stamp) == "BIGINT", F.try_variant_get(stamp, "$", "bigint")).alias("_seconds")))))
    time = F.coalesce("time", F.when(F.col("_seconds").between(0, LAST_SECOND), F.timestamp_seconds("_seconds")))
    symbol = F.coalesce("symbol", F.col("key").cast("string"))
    usable = ~F.col("reject_reason").isin(BEYOND_REPAIR)
    filled = parsed.withColumns({"time": F.when(usable, time), "symbol": F.when(usable, symbol)}).drop("_seconds")
    return filled.withColumn("recovered", F.col("time").isNotNull() & F.col("symbol").isNotNull())
