"""Column expressions that encode ticks as JSON messages and decode them back.

All of it is built-in Spark expressions, so encoding and decoding run inside
whole-stage code generation on the executors, for batches and streams alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickline.schema import END_KEY, MESSAGE_PARSE_SCHEMA

#: ``to_json`` options for messages: microsecond UTC timestamps with an
#: offset, and nulls written out rather than dropped.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
    "timeZone": "UTC",
}

# The word that closes a message while it is parsed, a new one in every process.
_END = uuid.uuid4().hex

# Characters JSON allows around a document.
_JSON_SPACE = " \t\n\r"


def encode_value(time: Column, symbol: Column, price: Column, volume: Column, high: Column,
                 low: Column, change_52w: Column) -> Column:
    """UTF-8 JSON message bytes for one tick, keyed the way producers write it."""
    body = F.struct(
        symbol.alias("symbol"),
        time.alias("timestamp"),
        price.alias("price"),
        volume.alias("volume"),
        high.alias("high"),
        low.alias("low"),
        change_52w.alias("52week_change"),
    )
    return F.to_json(body, JSON_WRITE_OPTIONS).cast("binary")


def parse_message(value: Column) -> Column:
    """Parse message bytes against the fixed message schema, as the first of two elements of an array.

    The second is an object with a word that no sender knows.  It is only found
    there if the text before it is one object and nothing else: a text with more
    in it adds elements, and one that closes the array itself hides the word.
    """
    end = F.lit(f',{{"{END_KEY}":"{_END}"}}]')
    listed = F.concat(F.lit("["), value.cast("string"), end)
    return F.from_json(listed, f"array<struct<{MESSAGE_PARSE_SCHEMA}, {END_KEY}: string>>", {"allowSingleQuotes": "false"})


def variant_string(v: Column) -> Column:
    """The text of a JSON string value; null for any other JSON type or when absent."""
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def variant_present(v: Column) -> Column:
    """True when a key is present with a value other than JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_braced(text: Column) -> Column:
    """True when text, trimmed of JSON white space, starts with '{' and ends with '}'."""
    trimmed = F.btrim(text, F.lit(_JSON_SPACE))
    return trimmed.startswith("{") & trimmed.endswith("}")


def is_json_object(braced: Column, parsed: Column) -> Column:
    """True when the text was exactly one JSON object.

    ``braced`` is ``is_braced`` of the text and ``parsed`` its ``parse_message``.
    """
    ended = F.get(parsed, F.lit(1))[END_KEY] == _END
    return braced & (F.size(parsed) == 2) & ended & F.get(parsed, F.lit(0)).isNotNull()
