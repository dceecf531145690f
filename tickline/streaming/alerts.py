"""Live price alerts: tell when a symbol has moved by a given share since its last alert.

Which tick alerts depends on the alert before it, so each symbol of a topic
partition has a state: the price it is measured against and the last offset seen.
A tick at or below that offset is a copy delivered again and is passed over.
Records of a partition must therefore arrive in the order of their offsets, as
brokers deliver them; how they are divided into micro-batches does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickline.functions.timefn import seconds_between
from tickline.operators.closes import is_finite
from tickline.operators.messages import with_reject_reason

STATE = "last_offset bigint, reference double"
MOVES = "partition int, offset bigint, symbol string, micros bigint, reference double, price double"


def price_alerts(records: DataFrame, threshold: float = 0.02, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """An alert for each tick whose price is ``threshold`` or more away from that of the symbol's last alert.

    The first tick of a symbol only sets the price to compare with.  Ticks without
    a finite price above 0, and those that arrived more than ``lateness`` after
    their own time, are left out.  A task holds a symbol's offsets, times and prices
    of one micro-batch, whose size the source's rate limit bounds.
    """
    ticks = with_reject_reason(records).where(F.col("reject_reason").isNull())
    timely = seconds_between("timestamp", "time") <= F.lit(lateness.total_seconds())
    priced = ticks.where(timely & is_finite(F.col("price")) & (F.col("price") > 0))
    # as numbers, since pandas has no times far from today
    plain = priced.select("partition", "symbol", "offset", F.unix_micros("time").alias("micros"), "price")

    def moves(key: tuple[int, str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, reference = state.get if state.exists else (-1, None)
        new = pd.concat([part[["offset", "micros", "price"]] for part in parts])
        new = new[new["offset"] > last].drop_duplicates("offset").sort_values("offset")
        found = []
        for offset, micros, price in new.itertuples(index=False, name=None):
            if reference is None:
                reference = price
            elif abs(price / reference - 1) >= threshold:
                found.append((key[0], offset, key[1], micros, reference, price))
                reference = price
        if len(new):
            state.update((int(new["offset"].iloc[-1]), float(reference)))
        if found:
            yield pd.DataFrame(found, columns=["partition", "offset", "symbol", "micros", "reference", "price"])

    found = plain.groupBy("partition", "symbol").applyInPandasWithState(moves, MOVES, STATE, "append", GroupStateTimeout.NoTimeout)
    return found.select("partition", "offset", "symbol", F.timestamp_micros("micros").alias("time"), "reference", "price",
                        (F.col("price") / F.col("reference") - 1).alias("change"))
