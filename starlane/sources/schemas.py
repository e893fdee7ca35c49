"""Declared schemas of the marketplace's exports.

Postal code prefixes are strings to preserve leading zeros, monetary amounts are decimals, and
timestamps have no time zone.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the nullable `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


ORDER_VERSION_SCHEMA = build_schema(
    order_id=STRING,
    customer_id=STRING,
    order_status=STRING,
    order_purchase_timestamp=TIMESTAMP_NTZ,
)
_CUSTOMER_SCHEMA = build_schema(
    customer_id=STRING,
    customer_unique_id=STRING,
    customer_zip_code_prefix=STRING,
    customer_city=STRING,
    customer_state=STRING,
)

SOURCE_SCHEMAS = {
    "shop_orders": build_schema(
        ORDER_VERSION_SCHEMA,
        order_approved_at=TIMESTAMP_NTZ,
        order_delivered_carrier_date=TIMESTAMP_NTZ,
        order_delivered_customer_date=TIMESTAMP_NTZ,
        order_estimated_delivery_date=TIMESTAMP_NTZ,
    ),
    "order_items": build_schema(
        order_id=STRING,
        order_item_no=INT,
        product_id=STRING,
        seller_id=STRING,
        shipping_limit_date=TIMESTAMP_NTZ,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    "order_payments": build_schema(
        order_id=STRING,
        payment_sequential=INT,
        payment_type=STRING,
        payment_installments=INT,
        payment_value=AMOUNT,
    ),
    "order_reviews": build_schema(
        review_id=STRING,
        order_id=STRING,
        review_score=INT,
        review_comment_title=STRING,
        review_comment_message=STRING,
        review_creation_date=TIMESTAMP_NTZ,
        review_answer_timestamp=TIMESTAMP_NTZ,
    ),
    "shop_customers": _CUSTOMER_SCHEMA,
    "products": build_schema(
        product_id=STRING,
        product_category_name=STRING,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    "sellers": build_schema(
        seller_id=STRING,
        seller_zip_code_prefix=STRING,
        seller_city=STRING,
        seller_state=STRING,
    ),
    "category_names": build_schema(
        product_category_name=STRING, product_category_name_english=STRING
    ),
    "geolocation": build_schema(
        geolocation_zip_code_prefix=STRING,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=STRING,
        geolocation_state=STRING,
    ),
}

# Change feeds contain the full updated row; `csv_records` contains raw records awaiting ingestion.
_CHANGE_SCHEMA = build_schema(update_id=LONG)
FEED_SCHEMAS = {
    "order_updates": build_schema(
        _CHANGE_SCHEMA,
        ORDER_VERSION_SCHEMA,
        updated_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
    ),
    "customer_updates": build_schema(
        _CHANGE_SCHEMA,
        _CUSTOMER_SCHEMA,
        updated_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
    ),
    "csv_records": build_schema(
        file_name=STRING, record_no=LONG, source_name=STRING, record_text=STRING
    ),
}

SCHEMAS = SOURCE_SCHEMAS | FEED_SCHEMAS
SOURCES = tuple(SOURCE_SCHEMAS)
STAR_SOURCES = tuple(
    name for name in SOURCES if name not in ("order_reviews", "geolocation")
)
