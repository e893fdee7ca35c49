"""Data quality audits of the raw source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.jobs.screening import validate_orders
from starlane.operators import audit, reconciliation
from starlane.plans.scratch import create_session_temp_dir
from starlane.queries import sql
from starlane.queries.shop import Shop, report
from starlane.sources.schemas import SOURCE_SCHEMAS, STRING

SOURCE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {len(schema)} AS column_count "
    f"FROM {name}"
    for name, schema in SOURCE_SCHEMAS.items()
)


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts for each of the nine source tables."""
    return audit.table_inventory(Shop(spark, data_dir).tables())


STATUS_DISTRIBUTION_SQL = (
    "SELECT order_status, count(*) AS row_count FROM shop_orders GROUP BY 1"
)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status, most frequent first."""
    return audit.value_counts(Shop(spark, data_dir)["shop_orders"], "order_status")


NULL_PROFILE_SQL = "SELECT count(*) - count(COLUMNS(*)) FROM shop_orders"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the null count for each column of the orders table."""
    return audit.null_counts(Shop(spark, data_dir)["shop_orders"])


COLUMN_PROFILE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
       count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
       CASE WHEN {column.dataType == STRING} THEN count(*) FILTER (trim(v::TEXT, ' ') = '') END
           AS blank_count,
       CASE WHEN {column.dataType == STRING} THEN max(length(v::TEXT))::INT END AS max_length
FROM (SELECT {column.name} AS v FROM {name})"""
    for name, schema in SOURCE_SCHEMAS.items()
    for column in schema
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, exact distinct and blank counts and the maximum length per source column."""
    return audit.column_profile(Shop(spark, data_dir).tables())


VALUE_FREQUENCIES_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS table_name, '{column}' AS column_name, {column}::TEXT AS value,
       count(*) AS row_count, {sql.safe_divide("count(*)", "sum(count(*)) OVER ()")} AS share,
       row_number() OVER (ORDER BY count(*) DESC, {column}::TEXT NULLS LAST)::INT AS frequency_rank
FROM {name} GROUP BY {column}"""
    for name, columns in audit.CATEGORICAL_COLUMNS.items()
    for column in columns
)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of categorical columns by frequency to reveal inconsistent spellings."""
    return audit.value_frequencies(
        Shop(spark, data_dir).tables(tuple(audit.CATEGORICAL_COLUMNS))
    )


REPEATED_KEY_AUDIT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS key_count,
       count(*) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n - variants), 0)::BIGINT AS exact_copies,
       count(*) FILTER (variants > 1) AS conflicting_keys, coalesce(max(n), 0) AS max_rows_per_key
FROM (SELECT count(*) AS n, count(DISTINCT t) AS variants
      FROM {name} t GROUP BY {", ".join(key)})"""
    for name, key in audit.SOURCE_KEYS.items()
)


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact and conflicting duplicates of source keys the star schema assumes are unique."""
    return audit.count_duplicate_keys(
        Shop(spark, data_dir).tables(tuple(audit.SOURCE_KEYS))
    )


ORPHAN_KEY_AUDIT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{child}' AS child_table, '{column}' AS column_name, '{parent}' AS parent_table,
       count(*) AS row_count, count(*) - count(v) AS null_rows,
       count(v) FILTER (known IS NULL) AS orphan_rows,
       count(DISTINCT v) FILTER (known IS NULL) AS orphan_keys
FROM (SELECT {column} AS v FROM {child})
LEFT JOIN (SELECT DISTINCT {column} AS known FROM {parent}) ON v = known"""
    for child, column, parent in audit.SOURCE_FOREIGN_KEYS
)


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that reference a missing order, customer, product, seller or translation."""
    return audit.count_orphan_keys(
        Shop(spark, data_dir).tables(tuple(audit.SOURCE_KEYS))
    )


ORDER_VALIDATION_SQL = """
SELECT order_id, rule_name FROM (
    SELECT order_id, order_status IS NULL AS missing_status,
           regexp_matches(order_status, '[A-Z]|^ | $') AS status_spelling,
           bought IS NULL AS missing_purchase_time,
           order_status = 'delivered' AND received IS NULL AS delivered_without_date,
           approved < bought OR shipped < greatest(bought, approved)
               OR received < greatest(bought, approved, shipped) AS times_out_of_order,
           order_id NOT IN (SELECT order_id FROM order_items) AS no_lines,
           customer_id NOT IN (SELECT customer_id FROM shop_customers) AS unknown_customer
    FROM shop_orders AS o(order_id, customer_id, order_status, bought, approved, shipped, received)
) UNPIVOT (broken FOR rule_name IN (
    missing_status, status_spelling, missing_purchase_time, delivered_without_date,
    times_out_of_order, no_lines, unknown_customer))
WHERE broken
"""


def order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid orders, quarantine invalid ones and return one row per rule violation."""
    shop = Shop(spark, data_dir)
    result = validate_orders(
        shop["shop_orders"],
        shop["order_items"],
        shop["shop_customers"],
        create_session_temp_dir(spark),
    )
    return result.quarantine.select(
        "order_id", F.explode("broken_rules").alias("rule_name")
    )


FACT_EXCLUSION_REPORT_SQL = """
SELECT CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN order_status IS NULL THEN 'no_status'
            WHEN order_status = 'delivered' THEN 'kept' ELSE 'other_status' END AS outcome,
       order_status, count(*) AS line_count, count(DISTINCT i.order_id) AS order_count,
       sum(price)::DOUBLE AS price_total,
       count(*) / (SELECT count(*) FROM order_items) AS line_share
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1, 2
"""


@report
def fact_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of order lines excluded from the sales fact table, by reason."""
    shop = Shop(spark, data_dir)
    return reconciliation.fact_exclusions(shop["order_items"], shop["shop_orders"])


PAYMENT_RECONCILIATION_SQL = """
WITH due AS (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS due,
           bool_or(price IS NULL OR freight_value IS NULL) AS line_gap
    FROM order_items GROUP BY order_id
), paid AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS paid,
           bool_or(payment_value IS NULL) AS payment_gap
    FROM order_payments GROUP BY order_id
)
SELECT order_id, coalesce(due, 0)::DOUBLE AS amount_due, coalesce(paid, 0)::DOUBLE AS amount_paid,
       (coalesce(paid, 0) - coalesce(due, 0))::DOUBLE AS difference,
       CASE WHEN due IS NULL THEN 'no_lines' WHEN paid IS NULL THEN 'no_payment'
            WHEN line_gap OR payment_gap THEN 'incomplete' WHEN paid = due THEN 'matched'
            WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM shop_orders LEFT JOIN due USING (order_id) LEFT JOIN paid USING (order_id)
"""


@report
def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's amount due (price plus freight) against its payments."""
    shop = Shop(spark, data_dir)
    return reconciliation.reconcile_payments(
        shop["shop_orders"], shop["order_items"], shop["order_payments"]
    )
