"""Fixed schemas of the raw inputs and the value lists the jobs check against."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Raw web-analytics export: one row per tracked browser event.
PARAM_VALUE = StructType(
    [
        StructField("string_value", StringType()),
        StructField("int_value", LongType()),
        StructField("double_value", DoubleType()),
    ]
)

RAW_WEB_EVENTS = StructType(
    [
        StructField("event_date", StringType()),
        StructField("event_timestamp", LongType()),
        StructField("event_name", StringType()),
        StructField("user_pseudo_id", StringType()),
        StructField("user_first_touch_timestamp", LongType()),
        StructField(
            "device",
            StructType(
                [
                    StructField("category", StringType()),
                    StructField("operating_system", StringType()),
                    StructField(
                        "web_info", StructType([StructField("browser", StringType())])
                    ),
                ]
            ),
        ),
        StructField(
            "geo",
            StructType(
                [StructField("country", StringType()), StructField("city", StringType())]
            ),
        ),
        StructField(
            "traffic_source",
            StructType(
                [StructField("medium", StringType()), StructField("source", StringType())]
            ),
        ),
        StructField(
            "event_params",
            ArrayType(
                StructType(
                    [StructField("key", StringType()), StructField("value", PARAM_VALUE)]
                )
            ),
        ),
        StructField(
            "ecommerce",
            StructType(
                [
                    StructField("transaction_id", StringType()),
                    StructField("purchase_revenue", DoubleType()),
                    StructField("currency_note", StringType()),
                ]
            ),
        ),
        StructField(
            "items",
            ArrayType(
                StructType(
                    [
                        StructField("item_id", StringType()),
                        StructField("item_name", StringType()),
                        StructField("item_category", StringType()),
                        StructField("price", DoubleType()),
                    ]
                )
            ),
        ),
    ]
)

# Raw vendor ad spend: one row per day, channel and campaign.
RAW_AD_SPEND = StructType(
    [
        StructField("event_date", StringType()),
        StructField("channel", StringType()),
        StructField("campaign", StringType()),
        StructField("impressions", LongType()),
        StructField("clicks", LongType()),
        StructField("spend", DoubleType()),
        StructField("currency", StringType()),
    ]
)

# Reference table mapping each known channel label to Paid or Unpaid.
CHANNEL_GROUPS = StructType(
    [
        StructField("channel_name", StringType()),
        StructField("channel_type", StringType()),
    ]
)

# The eight steps of the shop's purchase funnel, in funnel order.
FUNNEL_EVENTS = (
    "session_start",
    "page_view",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "add_shipping_info",
    "add_payment_info",
    "purchase",
)

# The six channel labels the analytics property reports.
CHANNELS = ("Direct", "Organic Search", "Paid Search", "Referral", "Social", "Email")

# Channels that can carry ad spend (every channel but Direct).
SPEND_CHANNELS = ("Organic Search", "Paid Search", "Referral", "Social", "Email")

# Channel types allowed in the dimension.
CHANNEL_TYPES = ("Paid", "Unpaid")

# Attribution models, in report column order.
ATTRIBUTION_MODELS = ("first_touch", "last_touch", "linear", "position_based")

# Key of a staged event: one row survives per key.
EVENT_KEY = ("user_pseudo_id", "ga_session_id", "event_name", "event_timestamp")

# Key of a staged spend row.
SPEND_KEY = ("spend_date", "channel", "campaign")

# Column added by the readers that gives a row's position in delivery order.
ARRIVAL = "_arrival"
