"""Common table expressions and SQL helpers shared by the `..._SQL` statements."""


def divide_to_cents(amount: str, divisor: str) -> str:
    """Return integer-arithmetic SQL for `amount / divisor`, rounded half away from zero to cents."""
    cents = f"(({amount}) * 100)::HUGEINT"
    return f"(sign({cents}) * ((2 * abs({cents}) + {divisor}) // nullif(2 * {divisor}, 0)) * 0.01)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for `numerator / denominator` as a double; null if `denominator` is 0."""
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def csv_field(column_name: str) -> str:
    """Return SQL that extracts `column_name` from a `csv_body` row; null if empty or missing."""
    return f"nullif(fields[list_position(names, '{column_name}')], '')"


def parse_timestamp(expr: str) -> str:
    """Return SQL that strictly parses `expr` as YYYY-MM-DD HH:MM:SS; null if invalid."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    is_valid = (
        f"year({parsed}) > 0 AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr}"
    )
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def is_valid_amount(expr: str) -> str:
    """Return a SQL predicate that checks whether `expr` is null or a plain decimal amount."""
    return rf"coalesce(regexp_full_match({expr}, '-?[0-9]{{1,16}}(\.[0-9]{{1,2}})?'), true)"


def build_fact_sql(orders_table: str) -> str:
    """Return the sales fact query over `orders_table`. Requires `PAYMENT_TOTALS_CTE`."""
    return f"""
SELECT order_id, customer_id, product_id, seller_id, order_purchase_timestamp AS purchased_at,
       price::DOUBLE AS unit_price, freight_value::DOUBLE AS freight,
       order_paid_total::DOUBLE AS order_paid_total, max_installments, order_status,
       (price::DECIMAL(28, 2) + freight_value)::DOUBLE AS line_total
FROM order_items JOIN {orders_table} USING (order_id) LEFT JOIN paid USING (order_id)
WHERE order_status = 'delivered'"""


SALES_MEASURES = f"""count(*) AS item_count, sum(price)::DOUBLE AS revenue,
       {divide_to_cents("sum(price)", "count(price)")}::DOUBLE AS avg_item_price"""

PROFILE_COLUMNS = """frequency, total_value::DOUBLE AS total_value,
       avg_item_price::DOUBLE AS avg_item_price"""

SALES_CTE = """sales AS (
    SELECT order_items.*, customer_id, order_purchase_timestamp AS ts
    FROM order_items JOIN shop_orders USING (order_id) WHERE order_status = 'delivered'
)"""

CATALOGUE_CTE = """catalogue AS (
    SELECT products.*, coalesce(product_category_name_english, 'sin_categoria') AS category
    FROM products LEFT JOIN category_names USING (product_category_name)
)"""

CATEGORIZED_CTE = f"""{SALES_CTE}, {CATALOGUE_CTE}, categorized AS (
    SELECT sales.*, category FROM sales LEFT JOIN catalogue USING (product_id)
)"""

ACCOUNTS_CTE = """accounts AS (
    SELECT customer_id, customer_unique_id, customer_city AS city, customer_state AS state,
           customer_zip_code_prefix AS postal_code
    FROM shop_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST, customer_city NULLS LAST,
        customer_state NULLS LAST, customer_zip_code_prefix NULLS LAST) = 1
)"""

ACCOUNT_VERSIONS_CTE = f"""{ACCOUNTS_CTE}, account_versions AS (
    FROM accounts UNION ALL BY NAME
    SELECT customer_id, customer_unique_id, customer_city AS city, customer_state AS state,
           customer_zip_code_prefix AS postal_code, updated_at, update_id
    FROM customer_updates
)"""

PERSONS_CTE = """persons AS (
    SELECT customer_id, min(customer_unique_id) AS customer_unique_id
    FROM shop_customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_id
)"""

PAYMENT_TOTALS_CTE = """paid AS (
    SELECT order_id, sum(payment_value) AS order_paid_total,
           max(payment_installments) AS max_installments
    FROM order_payments GROUP BY order_id
)"""

CURRENT_ORDERS_CTE = """current_orders AS (
    SELECT * FROM (
        SELECT order_id, customer_id, order_status, order_purchase_timestamp FROM shop_orders
        UNION ALL BY NAME SELECT * FROM order_updates)
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
)"""

PROFILE_MEASURES = f"""count(*) AS frequency, sum(price) AS total_value,
           {divide_to_cents("sum(price)", "count(price)")} AS avg_item_price"""

PROFILES_CTE = f"""{SALES_CTE}, profiles AS (
    SELECT customer_id, {PROFILE_MEASURES} FROM sales GROUP BY customer_id
)"""

# Standardizes the `profiles` features into the z-score columns x, y and z.
SCALED_CTE = "scaled AS (SELECT *, {} FROM profiles WHERE total_value IS NOT NULL)".format(
    ", ".join(
        f"""
    CASE WHEN min({feature}) OVER () = max({feature}) OVER () THEN 0
         ELSE ({feature} - avg({feature}) OVER ()) / stddev_samp({feature}) OVER () END AS {axis}"""
        for feature, axis in zip(
            ("frequency", "total_value", "avg_item_price"), "xyz", strict=True
        )
    )
)

# Assigns each row of `scaled` to the nearest reference centroid.
SEGMENTED_CTE = """segmented AS (
    SELECT *, (list_position(squares, list_min(squares)) - 1)::INT AS segment,
           sqrt(list_min(squares)) AS distance
    FROM (SELECT *, [(x + 0.6) ** 2 + (y + 0.7) ** 2 + (z + 0.8) ** 2,
                     (x + 0.5) ** 2 + (y + 0.4) ** 2 + (z - 0.8) ** 2,
                     (x - 1.1) ** 2 + (y - 1.1) ** 2 + z ** 2] AS squares FROM scaled)
)"""

# `csv_body` holds each data record's fields and header names; null where quoting is malformed.
CSV_RECORDS_CTE = r"""csv_split AS (
    SELECT *, CASE WHEN regexp_full_match(text, '(,("([^"]|"")*"|[^",\r\n]*))+') THEN [
        CASE WHEN starts_with(part, ',"') THEN replace(part[3:-2], '""', '"') ELSE part[2:] END
        FOR part IN regexp_extract_all(text, ',("([^"]|"")*"|[^",\r\n]*)')] END AS fields
    FROM (SELECT *, ',' || CASE WHEN record_no = 0 AND starts_with(record_text, chr(65279))
                                THEN record_text[2:] ELSE record_text END AS text FROM csv_records)
), csv_headers AS (
    SELECT file_name, source_name, fields AS names FROM csv_split WHERE record_no = 0
), csv_body AS (
    SELECT *, coalesce(len(fields) = len(names), false) AS well_shaped
    FROM csv_split LEFT JOIN csv_headers USING (file_name, source_name) WHERE record_no <> 0
)"""

ORDER_RECORDS_CTE = f"""order_records AS (
    SELECT file_name, record_no, {csv_field("order_id")} AS order_id,
           {csv_field("customer_id")} AS customer_id, {csv_field("order_status")} AS order_status,
           {csv_field("order_purchase_timestamp")} AS time_text,
           {parse_timestamp("time_text")} AS order_purchase_timestamp,
           CASE WHEN NOT well_shaped THEN 'bad_shape' WHEN order_id IS NULL THEN 'missing_id'
                WHEN time_text IS NOT NULL AND order_purchase_timestamp IS NULL THEN 'bad_timestamp'
                ELSE 'loaded' END AS outcome
    FROM csv_body WHERE source_name = 'shop_orders'
)"""

ITEM_RECORDS_CTE = f"""item_records AS (
    SELECT file_name, {csv_field("order_id")} AS order_id,
           try_cast({csv_field("price")} AS DECIMAL(18, 2)) AS price,
           CASE WHEN NOT well_shaped THEN 'bad_shape'
                WHEN order_id IS NOT NULL AND {is_valid_amount(csv_field("price"))}
                     AND {is_valid_amount(csv_field("freight_value"))} THEN 'loaded'
                ELSE 'bad_value' END AS outcome
    FROM csv_body WHERE source_name = 'order_items'
)"""
