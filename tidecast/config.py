"""Constants of the forecasting method, as named lists and defaults.

The values here define the feature names and selection rules that downstream
reports depend on, so they are stated once and shared by every module.
"""

from __future__ import annotations

import datetime as dt

# The two forecast targets and the lower-case stems used in feature names.
TARGETS = ("Revenue", "COGS")
TARGET_STEMS = {"Revenue": "revenue", "COGS": "cogs"}

# Row offsets of the target lag features.
LAG_ROWS = (1, 2, 3, 7, 14, 30, 365)

# Frame lengths, in rows, of the rolling target statistics.
ROLLING_ROWS = (7, 14, 30)

# Daily operational columns whose lag 1 and lag 7 enter the features when present.
OPERATIONAL_COLUMNS = (
    "order_count",
    "total_quantity",
    "total_payment_value",
    "total_shipping_fee",
    "total_discount",
    "total_sessions",
    "total_unique_visitors",
    "total_page_views",
    "new_customers_count",
    "return_quantity",
    "refund_amount",
    "total_reviews",
    "total_stock_on_hand",
    "total_units_received",
)

# Operational columns that also get 7- and 30-row rolling means of their lag 1.
OPERATIONAL_ROLLING_COLUMNS = ("order_count", "total_quantity", "total_payment_value")
OPERATIONAL_ROLLING_ROWS = (7, 30)

# Columns never used as model features.
BASE_EXCLUSIONS = ("date", "year", "Revenue", "COGS")

# Same-day product columns excluded from the model features.
SAME_DAY_EXCLUDED = (
    "avg_unit_price",
    "unique_items",
    "avg_product_price",
    "avg_product_cogs",
    "unique_colors",
)

# Name prefixes of same-day breakdown columns excluded from the model features.
BREAKDOWN_PREFIXES = (
    "orders_payment_",
    "orders_device_",
    "orders_source_",
    "orders_status_",
    "orders_region_",
    "returns_reason_",
    "new_cust_acq_",
    "new_cust_age_",
    "new_cust_gen_",
    "qty_category_",
    "qty_segment_",
    "promo_channel_",
    "max_discount_value",
)

# Redundant features dropped by the optional manual prune.
PRUNE_LIST = (
    "items_reorder",
    "unique_sizes",
    "promo_type_fixed",
    "is_weekend",
    "refund_amount_lag_1d",
    "cogs_momentum_7_14",
    "cogs_lag_14d",
    "cogs_lag_3d",
    "revenue_diff_1d_30d",
    "revenue_momentum_7_14",
    "cogs_rmean_7d",
    "items_stockout",
    "dow_sin",
    "return_quantity_lag_1d",
    "cogs_rmean_14d",
    "revenue_diff_1d_7d",
    "revenue_lag_30d",
)

# Calendar columns, in the order they are added to the feature table.
CALENDAR_COLUMNS = (
    "year",
    "month",
    "day_of_week",
    "day_of_month",
    "day_of_year",
    "week_of_year",
    "is_weekend",
    "month_sin",
    "month_cos",
    "dow_sin",
    "dow_x_month",
    "year_trend",
    "trend_sq",
)

# Order states in the feed.
ORDER_STATUSES = ("created", "paid", "shipped", "delivered", "cancelled", "returned")

SEED = 42
ORIGIN_YEAR = 2012
FIRST_COMPLETE_YEAR = 2013
LAST_COMPLETE_YEAR = 2022
BASE_YEAR = 2022
BASE_DAYS = 365
RECENCY_DECAY = 0.15
HORIZON_START = dt.date(2023, 1, 1)
HORIZON_END = dt.date(2024, 7, 1)
HISTORY_START = dt.date(2012, 7, 1)
HISTORY_END = dt.date(2022, 12, 31)
WEAK_CORRELATION = 0.05

# Category values that get their own daily breakdown column, per field.
STATUS_VALUES = ORDER_STATUSES
DEVICE_VALUES = ("desktop", "mobile", "tablet")
SOURCE_VALUES = ("direct", "email_campaign", "organic_search", "paid_search", "referral", "social_media")
PAYMENT_VALUES = ("apple_pay", "bank_transfer", "cod", "credit_card", "paypal")
REGION_VALUES = ("Central", "East", "West")
CATEGORY_VALUES = ("Casual", "GenZ", "Outdoor", "Streetwear")
SEGMENT_VALUES = ("Activewear", "All-weather", "Balanced", "Everyday", "Performance", "Premium", "Standard", "Trendy")
RETURN_REASONS = ("changed_mind", "defective", "late_delivery", "not_as_described", "wrong_size")
AGE_GROUPS = ("18-24", "25-34", "35-44", "45-54", "55+")
GENDERS = ("Female", "Male", "Non-binary")
PROMO_TYPES = ("fixed", "percentage")
PROMO_CHANNELS = ("online", "all_channels", "email", "social_media")
