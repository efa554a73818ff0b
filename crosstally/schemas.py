"""Explicit schemas for the raw inputs, fact tables and dimension tables. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CW_REQUESTS = (
    StructType()
    .add("request_id", LongType(), nullable=False)
    .add("received_at", TimestampType(), nullable=False)
    .add("start_year", LongType())
    .add("end_year", LongType())
    .add("regions", ArrayType(StringType()))
)

CW_PAGES = (
    StructType()
    .add("page_id", LongType(), nullable=False)
    .add("request_id", LongType(), nullable=False)
    .add("page_no", LongType(), nullable=False)
    .add("body", StringType())
)

FAO_UPLOADS = (
    StructType()
    .add("upload_id", LongType(), nullable=False)
    .add("bucket_name", StringType(), nullable=False)
    .add("file_name", StringType(), nullable=False)
    .add("uploaded_at", TimestampType(), nullable=False)
    .add("csv_text", StringType(), nullable=False)
)

# FAO export columns as (CSV header, internal column name, data type).
EXPORT_COLUMNS = (
    ("Domain Code", "domain_code", StringType()),
    ("Domain", "domain_name", StringType()),
    ("Area Code (M49)", "area_code", LongType()),
    ("Area", "area_name", StringType()),
    ("Element Code", "element_code", LongType()),
    ("Element", "element_name", StringType()),
    ("Item Code", "item_code", LongType()),
    ("Item", "item_name", StringType()),
    ("Year Code", "year_code", LongType()),
    ("Year", "year", LongType()),
    ("Source Code", "source_code", LongType()),
    ("Source", "source_name", StringType()),
    ("Unit", "unit", StringType()),
    ("Value", "value", DoubleType()),
    ("Flag", "flag", StringType()),
    ("Flag Description", "flag_description", StringType()),
    ("Note", "note", StringType()),
)

FAO_ROWS = StructType(
    [
        StructField("file_id", LongType(), nullable=False),
        StructField("line_no", LongType(), nullable=False),
        StructField("uploaded_at", TimestampType(), nullable=False),
        *(StructField(name, data_type) for _, name, data_type in EXPORT_COLUMNS),
    ]
)

CW_DATA = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("iso_code3", StringType(), nullable=False)
    .add("sector", StringType(), nullable=False)
    .add("unit", StringType())
    .add("year", LongType(), nullable=False)
    .add("value", DoubleType(), nullable=False)
    .add("upload_timestamp_utc", TimestampType())
)

FAO_DATA = (
    StructType()
    .add("area_code", LongType(), nullable=False)
    .add("item_code", LongType(), nullable=False)
    .add("year", LongType(), nullable=False)
    .add("unit", StringType())
    .add("value", DoubleType())
    .add("flag", StringType())
    .add("note", StringType())
    .add("upload_timestamp_utc", TimestampType())
)

COUNTRIES = (
    StructType()
    .add("m49_code", LongType(), nullable=False)
    .add("iso_alpha3_code", StringType())
    .add("country_name", StringType())
)

CW_ITEMS = (
    StructType()
    .add("sector", StringType(), nullable=False)
    .add("ipcc_category_code", StringType())
    .add("ipcc_category_level", LongType())
)

FAO_ITEMS = (
    StructType()
    .add("item_code", LongType(), nullable=False)
    .add("item_name", StringType())
    .add("ipcc_category_code", StringType())
    .add("ipcc_category_level", LongType())
    .add("fao_category_code", StringType())
    .add("fao_category_level", LongType())
)

FAO_CATEGORIES = (
    StructType()
    .add("fao_category_code", StringType(), nullable=False)
    .add("fao_category_name", StringType())
    .add("top_level_category_code", StringType())
)

IPCC_CATEGORIES = (
    StructType()
    .add("ipcc_category_code", StringType(), nullable=False)
    .add("ipcc_category_name", StringType())
)
