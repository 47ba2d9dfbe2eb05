"""Schemas for the input data and warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
RATING = DecimalType(3, 1)
SCORE = DecimalType(5, 2)
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


# Required CSV export headers, mapped to their target column names and types.
EXPORT_HEADERS = {
    "Customer ID": ("customer_id", BIGINT),
    "Age": ("age", BIGINT),
    "Gender": ("gender", STRING),
    "Item Purchased": ("item_purchased", STRING),
    "Category": ("category", STRING),
    "Purchase Amount (USD)": ("purchase_amount_usd", BIGINT),
    "Location": ("location", STRING),
    "Size": ("size", STRING),
    "Color": ("color", STRING),
    "Season": ("season", STRING),
    "Review Rating": ("review_rating", DOUBLE),
    "Subscription Status": ("subscription_status", STRING),
    "Shipping Type": ("shipping_type", STRING),
    "Discount Applied": ("discount_applied", STRING),
    "Promo Code Used": ("promo_code_used", STRING),
    "Previous Purchases": ("previous_purchases", BIGINT),
    "Payment Method": ("payment_method", STRING),
    "Frequency of Purchases": ("frequency_of_purchases", STRING),
}

PURCHASE = struct(**dict(EXPORT_HEADERS.values()))
PURCHASE_COLUMNS = tuple(PURCHASE.names)
FLAG_COLUMNS = ("discount_applied", "promo_code_used", "subscription_status")
TEXT_COLUMNS = tuple(
    field.name
    for field in PURCHASE
    if field.dataType == STRING and field.name not in FLAG_COLUMNS
)
DERIVED = struct(age_group=STRING, region=STRING, freq_ordinal=INT)
CLEAN_PURCHASE = struct(
    struct(
        **{f.name: BOOLEAN if f.name in FLAG_COLUMNS else f.dataType for f in PURCHASE}
    ),
    DERIVED,
)

FEED = struct(
    struct(
        row_id=BIGINT, batch_id=BIGINT, exported_at=TIMESTAMP, purchased_at=TIMESTAMP
    ),
    PURCHASE,
)

# Source of a raw row: a feed batch or a CSV export record. Columns that don't apply are null.
LINEAGE = struct(
    batch_id=BIGINT,
    file_name=STRING,
    record_no=BIGINT,
    extra_columns=ArrayType(struct(header=STRING, value=STRING)),
)
RAW = struct(struct(row_id=BIGINT), PURCHASE, LINEAGE)
REJECTED = struct(RAW, reason=STRING)
EXPORT_VERDICTS = struct(
    file_name=STRING,
    missing_headers=STRING,
    bad_integers=BIGINT,
    verdict=STRING,
    data_records=BIGINT,
)
RUN_LOG = struct(
    run_no=INT,
    outcome=STRING,
    accepted_files=BIGINT,
    refused_files=BIGINT,
    raw_rows=BIGINT,
    fact_rows=BIGINT,
    feature_rows=BIGINT,
    fact_revenue=BIGINT,
)

CORRECTABLE_COLUMNS = ("item_purchased", "category", "location", *FLAG_COLUMNS)
CORRECTIONS = struct(
    correction_id=BIGINT, row_id=BIGINT, **dict.fromkeys(CORRECTABLE_COLUMNS, STRING)
)
ERASURE_REQUESTS = struct(request_id=BIGINT, customer_id=BIGINT, requested_at=TIMESTAMP)

# Running aggregates used to rescore customers; see ``plans/running_sums.py``.
RATING_COUNTS = struct(category=STRING, rating=DOUBLE, count=BIGINT)
CUSTOMER_SUMS = struct(
    customer_id=BIGINT,
    median_of=STRING,
    transaction_count=BIGINT,
    total_spend=BIGINT,
    promo_used_count=BIGINT,
    discount_used_count=BIGINT,
    coarse_ratings=DOUBLE,
    fine_ratings=DOUBLE,
    row_id=BIGINT,
    previous_purchases=BIGINT,
    subscription_status=BOOLEAN,
    frequency_row_id=BIGINT,
    freq_ordinal=INT,
)

DIM_CUSTOMER = struct(
    customer_sk=BIGINT,
    customer_id=BIGINT,
    age=BIGINT,
    age_group=STRING,
    gender=STRING,
    subscription_status=BOOLEAN,
    previous_purchases=BIGINT,
    frequency_of_purchases=STRING,
    freq_ordinal=INT,
)
DIM_PRODUCT = struct(product_sk=BIGINT, item_purchased=STRING, category=STRING)
DIM_LOCATION = struct(location_sk=BIGINT, state=STRING, region=STRING)
DIM_SEASON = struct(season_sk=BIGINT, season_name=STRING, sort_order=INT)
FACT = struct(
    transaction_sk=BIGINT,
    row_id=BIGINT,
    customer_sk=BIGINT,
    product_sk=BIGINT,
    location_sk=BIGINT,
    season_sk=BIGINT,
    purchase_amount_usd=BIGINT,
    review_rating=RATING,
    size=STRING,
    color=STRING,
    discount_applied=BOOLEAN,
    promo_code_used=BOOLEAN,
    shipping_type=STRING,
    payment_method=STRING,
)
FEATURES = struct(
    customer_id=BIGINT,
    clv_proxy=BIGINT,
    engagement_score=SCORE,
    loyalty_score=SCORE,
    promo_sensitivity_score=SCORE,
    engagement_tier=STRING,
    churn_risk_tier=STRING,
    frequency_bucket=STRING,
    rfm_segment=STRING,
)
PREDICTIONS = struct(
    customer_id=BIGINT,
    subscriber=BOOLEAN,
    churn_probability=DOUBLE,
    predicted_spend=DOUBLE,
    propensity=DOUBLE,
)

PRODUCT_KEY = ("item_purchased", "category")
FACT_KEYS = ("customer_sk", "product_sk", "location_sk", "season_sk")
