"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Event columns in their fixed order (the lake adds year, month and day).
EVENT_COLUMNS = [
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session",
]
DATE_PART_COLUMNS = ["year", "month", "day"]

# Delivered event lines: every event field is still text.
RAW_EVENT_SCHEMA = _struct(
    *[(c, S) for c in EVENT_COLUMNS], ("source_file", S), ("arrived_at", TS)
)

EVENT_SCHEMA = _struct(
    ("event_time", TS), ("event_type", S), ("product_id", S), ("category_id", S),
    ("category_code", S), ("brand", S), ("price", D), ("user_id", L), ("user_session", S),
)

LAKE_EVENT_SCHEMA = _struct(*[(f.name, f.dataType) for f in EVENT_SCHEMA.fields],
                            ("year", I), ("month", I), ("day", I))

ADDRESS = _struct(
    ("address", S), ("city", S), ("state", S), ("stateCode", S), ("postalCode", S),
    ("coordinates", _struct(("lat", D), ("lng", D))), ("country", S),
)

USER_SCHEMA = _struct(
    ("id", L), ("firstName", S), ("lastName", S), ("maidenName", S), ("age", L),
    ("gender", S), ("email", S), ("phone", S), ("username", S), ("password", S),
    ("birthDate", S), ("image", S), ("bloodGroup", S), ("height", D), ("weight", D),
    ("eyeColor", S), ("hair", _struct(("color", S), ("type", S))), ("ip", S),
    ("address", ADDRESS), ("macAddress", S), ("university", S),
    ("bank", _struct(("cardExpire", S), ("cardNumber", S), ("cardType", S),
                     ("currency", S), ("iban", S))),
    ("company", _struct(("department", S), ("name", S), ("title", S), ("address", ADDRESS))),
    ("ein", S), ("ssn", S), ("userAgent", S),
    ("crypto", _struct(("coin", S), ("wallet", S), ("network", S))), ("role", S),
)
USER_COLUMNS = [f.name for f in USER_SCHEMA.fields]

PRODUCT_SCHEMA = _struct(("product_id", S), ("category_code", S), ("brand", S), ("price", D))
CATALOG_SCHEMA = _struct(*[(f.name, f.dataType) for f in PRODUCT_SCHEMA.fields], ("listed_at", TS))

QUALITY_SCHEMA = _struct(("section", S), ("table", S), ("metric", S), ("value", L))
FUNNEL_SCHEMA = _struct(("reason", S), ("rows", L))
