"""JSON codec of the snapshot topic: one flat JSON object per snapshot row."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

# Times are written with microseconds and an explicit zone, so decoding gives the same instant.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_snapshot(columns: list[str] | None = None) -> Column:
    """One JSON object of the row's non-null snapshot fields (null fields are omitted)."""
    cols = columns or SNAPSHOT_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": JSON_TIME_FORMAT})


# The two fields that decide whether a message can be archived.
KEY_SCHEMA = T.StructType([T.StructField("stream_id", T.StringType()),
                           T.StructField("crawl_time", T.TimestampType())])


# A full date and time with a zone.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})\z"


# A field's name and its value, where that is a JSON number.
NUMBER_PATTERN = r'("(?:%s)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'


def decode_snapshot(text: str | Column, schema: T.StructType = SNAPSHOT_SCHEMA) -> Column:
    """Struct of the 16 snapshot fields parsed from a JSON message; null unless the text is exactly
    one JSON object.

    Field names match exactly; unknown fields are ignored; a JSON number in a text field keeps
    its digits; times with 'Z' or an offset become UTC instants, and crawl_time must be written
    in full with its zone; a value that does not fit its field's type leaves that field null and
    keeps the others.
    """
    text = F.col(text) if isinstance(text, str) else text
    names = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    quoted = F.regexp_replace(text, NUMBER_PATTERN % "|".join(names), '$1"$2"')
    # The message becomes the first of two elements. Text that ends its object or the list early, or adds
    # to them, gives another list: only this call knows the name that the last element must have.
    last = f"end_{uuid.uuid4().hex}"
    as_text = [T.StructField(f.name, T.StringType() if f.name == "crawl_time" else f.dataType) for f in schema]
    pair = F.from_json(F.concat(F.lit("["), quoted, F.lit(f',{{"{last}": 1}}]')), T.ArrayType(T.StructType([*as_text, T.StructField(last, T.IntegerType())])), {"allowSingleQuotes": "false"})

    def snapshot(pair: Column) -> Column:
        found, crawl_time = pair[0], pair[0]["crawl_time"]
        instant = F.when(crawl_time.rlike(INSTANT_PATTERN), crawl_time.try_cast("timestamp"))
        fields = F.struct(*[(instant if f.name == "crawl_time" else found[f.name]).alias(f.name) for f in schema])
        return F.when((F.size(pair) == 2) & found.isNotNull() & (F.get(pair, F.lit(1))[last] == 1), fields)

    # As the argument of a function the pair is parsed once, however often it is used.
    return F.when(F.is_valid_utf8(text) & text.rlike(r"^[ \t\r\n]*\{"), F.transform(F.array(pair), snapshot)[0])


def message_status(decoded: str | Column) -> Column:
    """Why a message cannot be archived, or null when it can.

    'not_object' when the text is not one complete JSON object (null, empty, cut short, followed by
    more text or another JSON value); 'missing_key' when the object lacks a stream_id or a valid
    crawl_time.
    """
    decoded = F.col(decoded) if isinstance(decoded, str) else decoded
    return (F.when(decoded.isNull(), F.lit("not_object"))
            .when(decoded["stream_id"].isNull() | decoded["crawl_time"].isNull(), F.lit("missing_key")))
