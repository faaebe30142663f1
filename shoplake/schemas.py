"""Fixed schemas of the warehouse tables and the column lists the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_COLUMNS = ["event_time", "event_type", "product_id", "price", "user_id", "user_session"]
ITEM_ATTRS = ["category_id", "category_code", "brand"]
ITEM_COLUMNS = ["product_id"] + ITEM_ATTRS
FUSED_COLUMNS = EVENT_COLUMNS + ITEM_ATTRS

# Key of a backend repeat: price is deliberately not part of it.
EVENT_KEY = ["user_id", "user_session", "event_type", "product_id"]

KNOWN_EVENT_TYPES = ["view", "cart", "remove_from_cart", "purchase"]

PRICE_TYPE = T.DecimalType(8, 2)
MONEY_TYPE = T.DecimalType(18, 2)

EVENT = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

ITEM = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
])

FUSED = T.StructType(list(EVENT.fields) + list(ITEM.fields)[1:])

CATALOG_ROW = T.StructType([T.StructField("load_seq", T.LongType())] + list(ITEM.fields))
