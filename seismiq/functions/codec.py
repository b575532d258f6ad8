"""Message codecs: event ids as key bytes, events as JSON values, and back.

The wire format is a keyed message whose value is a flat JSON object holding
the 28 event fields.  Decoding is permissive against the fixed field types:
a mismatched or out-of-range value nulls only its own field, and a value that
is not a JSON object decodes to all-null fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.schema import EVENT_COLUMNS, EVENT_SCHEMA

CORRUPT = "_corrupt_record"
_DECODE_SCHEMA = T.StructType(list(EVENT_SCHEMA.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                   "allowNonNumericNumbers": "true"}
_ENCODE_OPTIONS = {"ignoreNullFields": "false"}


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def key_text(key: Column | str = "key") -> Column:
    """Message key bytes as UTF-8 text."""
    return _col(key).cast("string")


def key_bytes(event_id: Column | str = "id") -> Column:
    """Event id as UTF-8 key bytes; an empty or null id gives a null key."""
    return F.nullif(_col(event_id), F.lit("")).cast("binary")


def decode_value(value: Column | str = "value") -> Column:
    """Parse a JSON value into a struct of the 28 typed event fields.

    The struct also carries the corrupt-record text, set when some field could
    not be converted or the value is not a JSON object at all.
    """
    return F.from_json(_col(value).cast("string"), _DECODE_SCHEMA, _DECODE_OPTIONS)


def is_json_object(value: Column | str, decoded: Column) -> Column:
    """True when the value text is a JSON object (even one with mismatched fields).

    The cheap path trusts a clean decode; only values flagged as corrupt are
    parsed again as a generic map to tell a JSON object from anything else.
    """
    clean = decoded.isNotNull() & decoded[CORRUPT].isNull()
    as_map = F.from_json(_col(value).cast("string"), T.MapType(T.StringType(), T.StringType()),
                         {"allowNonNumericNumbers": "true"})
    return F.when(_col(value).isNull(), F.lit(False)).when(clean, F.lit(True)) \
        .otherwise(as_map.isNotNull())


def encode_event(columns=EVENT_COLUMNS) -> Column:
    """The event fields as a UTF-8 JSON object, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), _ENCODE_OPTIONS).cast("binary")


def event_fields(decoded: Column) -> list[Column]:
    """The 28 fields of a decoded struct as top-level columns."""
    return [decoded[c].alias(c) for c in EVENT_COLUMNS]
