"""CSV ingestion for clean exports and raw file deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.jobs.screening import load_files
from starlane.operators import ingest
from starlane.operators.audit import table_inventory
from starlane.plans.scratch import create_session_temp_dir
from starlane.queries import sql
from starlane.queries.audit import SOURCE_INVENTORY_SQL
from starlane.queries.shop import Shop
from starlane.sources.csv_files import (
    export_csv,
    export_sources,
    load_sources,
    read_csv,
)
from starlane.sources.frames import union_by_name
from starlane.sources.schemas import SCHEMAS

# The sources that are also delivered as raw files.
DELIVERED_SOURCES = ("shop_orders", "order_items", "order_reviews", "shop_customers")

CSV_INGEST_SQL = """
SELECT * REPLACE (
    nullif(review_id, '') AS review_id, nullif(order_id, '') AS order_id,
    nullif(review_comment_title, '') AS review_comment_title,
    nullif(review_comment_message, '') AS review_comment_message)
FROM order_reviews
"""


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the reviews through CSV, as their free-text fields are the hardest to parse."""
    export_dir = create_session_temp_dir(spark)
    table_name = "order_reviews"
    export_csv(Shop(spark, data_dir)[table_name], export_dir, table_name)
    return read_csv(spark, f"{export_dir}/{table_name}", SCHEMAS[table_name])


MANIFEST_INGEST_SQL = SOURCE_INVENTORY_SQL


def manifest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sources to CSV, reload them via the manifest and return row and column counts."""
    source_dir = create_session_temp_dir(spark)
    export_sources(spark, Shop(spark, data_dir).tables(), source_dir)
    return table_inventory(load_sources(spark, source_dir))


def _ingest_with_outcomes(
    spark: SparkSession, data_dir: str, rules: ingest.FileRules
) -> DataFrame:
    result = load_files(
        Shop(spark, data_dir)["csv_records"], rules, create_session_temp_dir(spark)
    )
    return union_by_name(
        [result.accepted.withColumn("outcome", F.lit(ingest.LOADED)), result.quarantine]
    )


INGEST_ORDER_FILES_SQL = f"""
WITH {sql.CSV_RECORDS_CTE}, {sql.ORDER_RECORDS_CTE}
SELECT file_name, record_no, order_id, customer_id, order_status,
       order_purchase_timestamp AS purchased_at, outcome
FROM order_records WHERE outcome = 'loaded'
UNION ALL BY NAME SELECT file_name, record_no, outcome FROM order_records WHERE outcome <> 'loaded'
"""


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw order files, mapping columns by header, and return each record with its outcome."""
    return _ingest_with_outcomes(spark, data_dir, ingest.ORDER_FILES).select(
        "file_name",
        "record_no",
        "order_id",
        "customer_id",
        "order_status",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        "outcome",
    )


INGEST_REVIEW_FILES_SQL = f"""
WITH {sql.CSV_RECORDS_CTE}, judged AS (
    SELECT *, CASE WHEN NOT well_shaped THEN 'bad_shape'
                   WHEN NOT regexp_full_match({sql.csv_field("review_score")}, '[0-9]{{1,9}}')
                   THEN 'bad_score' ELSE 'loaded' END AS outcome
    FROM csv_body WHERE source_name = 'order_reviews'
)
SELECT file_name, record_no, {sql.csv_field("review_id")} AS review_id,
       {sql.csv_field("order_id")} AS order_id,
       try_cast({sql.csv_field("review_score")} AS INT) AS review_score,
       {sql.csv_field("review_comment_title")} AS review_comment_title,
       {sql.csv_field("review_comment_message")} AS review_comment_message, outcome
FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME SELECT file_name, record_no, outcome FROM judged WHERE outcome <> 'loaded'
"""


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw review files, preserving free text, and return each record with its outcome."""
    return _ingest_with_outcomes(spark, data_dir, ingest.REVIEW_FILES).select(
        "file_name",
        "record_no",
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "outcome",
    )


INFER_FILE_SCHEMAS_SQL = rf"""
WITH {sql.CSV_RECORDS_CTE}, columns AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM csv_headers
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS v
    FROM csv_split JOIN csv_headers USING (file_name)
    WHERE record_no <> 0 AND len(fields) = len(names)
), tallies AS (
    SELECT file_name, c.column_no, column_name, count(v) AS n,
           count(try_cast(v AS INT)) FILTER (regexp_full_match(v, '-?[0-9]+')) AS ints,
           count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '-?[0-9]+')) AS bigints,
           count(*) FILTER (regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) AS doubles,
           count({sql.parse_timestamp("v")}) AS times, count(*) FILTER (v LIKE '0_%') AS zero_led
    FROM columns c LEFT JOIN cells USING (file_name, column_no) GROUP BY ALL
)
SELECT file_name, column_no, column_name, n AS value_count,
       CASE n WHEN 0 THEN 'string' WHEN ints THEN 'int' WHEN bigints THEN 'bigint'
              WHEN doubles THEN 'double' WHEN times THEN 'timestamp' ELSE 'string'
       END AS inferred_type,
       inferred_type IN ('int', 'bigint') AND zero_led > 0 AS loses_zeros
FROM tallies
"""


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each raw file, flagging columns that would lose leading zeros."""
    return ingest.infer_file_schemas(Shop(spark, data_dir)["csv_records"])


HEADER_DRIFT_REPORT_SQL = f"""
WITH {sql.CSV_RECORDS_CTE}, expected(source_name, wanted) AS (
    VALUES {", ".join(f"('{name}', {SCHEMAS[name].names})" for name in DELIVERED_SOURCES)}
), compared AS (
    SELECT *, coalesce(names, []) AS found,
           [list_position(found, w) FOR w IN wanted IF list_contains(found, w)] AS positions
    FROM csv_headers JOIN expected USING (source_name)
)
SELECT file_name, source_name,
       coalesce(array_to_string(
           list_sort([w FOR w IN wanted IF NOT list_contains(found, w)]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(
           list_sort(list_distinct([f FOR f IN found IF NOT list_contains(wanted, f)])), ','), '')
           AS extra_columns,
       positions <> list_sort(positions) AS reordered,
       (SELECT count(*) - 1 FROM csv_records r WHERE r.file_name = c.file_name) AS record_count
FROM compared c
"""


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw file's header with its target table to detect schema drift before loading."""
    shop = Shop(spark, data_dir)
    expected_cols = {
        name: table.columns for name, table in shop.tables(DELIVERED_SOURCES).items()
    }
    return ingest.header_drift(shop["csv_records"], expected_cols)
