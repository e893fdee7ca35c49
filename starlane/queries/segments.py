"""Customer segment reports based on fixed reference centroids rather than a fitted model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.customers import PROFILE_FEATURES, customer_profiles
from starlane.operators.measures import filter_dated_sales, roll_up
from starlane.plans.scratch import materialize
from starlane.queries import sql
from starlane.queries.shop import Shop, report
from starlane.segmentation import reports
from starlane.segmentation.model import assign_to_centroids
from starlane.segmentation.scaling import standardize, z_score_names
from starlane.segmentation.silhouette import silhouette

_SEGMENTED = f"{sql.PROFILES_CTE}, {sql.SCALED_CTE}, {sql.SEGMENTED_CTE}"
_SUMMARY = f"""{_SEGMENTED}, summary AS (
    SELECT segment, count(*) AS customer_count,
           {sql.divide_to_cents("sum(frequency)", "count(*)")}::DOUBLE AS avg_frequency,
           {sql.divide_to_cents("sum(total_value)", "count(*)")}::DOUBLE AS avg_total_value,
           {sql.divide_to_cents("sum(avg_item_price)", "count(*)")}::DOUBLE AS avg_item_price,
           {sql.divide_to_cents("100 * count(*)", "sum(count(*)) OVER ()")}::DOUBLE AS customer_pct
    FROM segmented GROUP BY segment
)"""


def _get_segmented_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_to_centroids(Shop(spark, data_dir).profiles)


SCALED_FEATURES_SQL = f"""
WITH {sql.PROFILES_CTE}, {sql.SCALED_CTE}
SELECT customer_id, x AS z_frequency, y AS z_total_value, z AS z_avg_item_price FROM scaled
"""


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of the three profile features for each customer with price data."""
    scaled = standardize(Shop(spark, data_dir).profiles)
    return scaled.select("customer_id", *z_score_names(PROFILE_FEATURES))


SEGMENTS_FIXED_CENTROIDS_SQL = f"""
WITH {_SEGMENTED}
SELECT customer_id, {sql.PROFILE_COLUMNS}, segment, distance
FROM profiles LEFT JOIN (SELECT customer_id, segment, distance FROM segmented) USING (customer_id)
"""


@report
def segments_fixed_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest reference centroid and include the distance to it."""
    segmented = _get_segmented_profiles(spark, data_dir)
    return segmented.select("customer_id", *PROFILE_FEATURES, "segment", "distance")


SEGMENT_SILHOUETTE_SQL = f"""
WITH {_SEGMENTED}, sums AS (
    SELECT segment AS target, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz,
           sum(x * x + y * y + z * z) AS squares
    FROM segmented GROUP BY segment
), distances AS (
    SELECT customer_id, segment = s.target AS own, s.n,
           s.n * (x * x + y * y + z * z) - 2 * (x * s.sx + y * s.sy + z * s.sz) + s.squares
               AS summed
    FROM (SELECT *, unnest((SELECT list(sums) FROM sums)) AS s FROM segmented)
), means AS (
    SELECT max(summed / nullif(n - 1, 0)) FILTER (own) AS a, min(summed / n) FILTER (NOT own) AS b
    FROM distances GROUP BY customer_id
)
SELECT count(*) AS customer_count, (SELECT count(*)::INT FROM sums) AS segment_count,
       avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) FILTER (b IS NOT NULL) AS silhouette
FROM means
"""


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of the segments using squared Euclidean distance."""
    return silhouette(_get_segmented_profiles(spark, data_dir))


SEGMENT_SUMMARY_SQL = f"WITH {_SUMMARY} SELECT * EXCLUDE (customer_pct) FROM summary"


@report
def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count and mean frequency, total value and item price."""
    return reports.segment_summary(_get_segmented_profiles(spark, data_dir))


SEGMENT_SHARES_SQL = f"WITH {_SUMMARY} SELECT * FROM summary"


@report
def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment summary with each segment's percentage of customers."""
    return reports.with_segment_shares(
        reports.segment_summary(_get_segmented_profiles(spark, data_dir))
    )


SEGMENT_NAMES_SQL = f"""
WITH {_SUMMARY}, premium AS (
    SELECT segment FROM summary ORDER BY avg_item_price DESC, segment LIMIT 1
), frequent AS (
    SELECT segment FROM summary WHERE segment <> (FROM premium)
    ORDER BY avg_frequency DESC, segment LIMIT 1
)
SELECT segment,
       CASE WHEN count(*) OVER () < 3 THEN NULL WHEN segment = (FROM premium) THEN 'premium'
            WHEN segment = (FROM frequent) THEN 'recurring' ELSE 'occasional' END AS segment_name,
       customer_count, customer_pct
FROM summary
"""


@report
def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three segments with their business names and customer shares."""
    summary = reports.segment_summary(_get_segmented_profiles(spark, data_dir))
    named_segments = reports.with_segment_names(reports.with_segment_shares(summary))
    return named_segments.select(
        "segment", "segment_name", "customer_count", "customer_pct"
    )


SEGMENT_CATEGORY_MIX_SQL = f"""
WITH {_SEGMENTED}, {sql.CATALOGUE_CTE}
SELECT segment, category, count(*) AS item_count, sum(price)::DOUBLE AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY segment) AS item_share
FROM sales JOIN segmented USING (customer_id) LEFT JOIN catalogue USING (product_id)
GROUP BY segment, category
"""


@report
def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by segment and product category."""
    sales = Shop(spark, data_dir).order_categories
    purchases = materialize(roll_up(sales, ["customer_id", "category"]))
    return reports.compute_category_mix(
        purchases, assign_to_centroids(customer_profiles(purchases))
    )


SEGMENT_MIGRATION_SQL = f"""
WITH {sql.SALES_CTE}, profiles AS (
    SELECT customer_id, year(ts)::INT AS year, {sql.PROFILE_MEASURES}
    FROM sales WHERE ts IS NOT NULL GROUP BY 1, 2
), {sql.SCALED_CTE}, {sql.SEGMENTED_CTE}
SELECT a.year, a.segment AS from_segment, b.segment AS to_segment, count(*) AS customer_count
FROM segmented a LEFT JOIN segmented b ON a.customer_id = b.customer_id AND b.year = a.year + 1
GROUP BY 1, 2, 3
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year customer transitions between segments, including churn."""
    sales = filter_dated_sales(Shop(spark, data_dir).order_sales)
    yearly_profiles = customer_profiles(
        sales, ["customer_id", F.year("purchased_at").alias("year")]
    )
    return reports.compute_segment_migration(
        assign_to_centroids(materialize(yearly_profiles))
    )


SEGMENT_OUTLIERS_SQL = f"""
WITH {_SEGMENTED}
SELECT customer_id, {sql.PROFILE_COLUMNS}, segment, distance,
       avg(distance) OVER members + 3 * stddev_samp(distance) OVER members AS threshold
FROM segmented WINDOW members AS (PARTITION BY segment)
QUALIFY distance > threshold AND distance > min(distance) OVER members
"""


@report
def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers far from their segment's centroid, such as bulk buyers who skew a fit."""
    outliers = reports.find_segment_outliers(_get_segmented_profiles(spark, data_dir))
    return outliers.select(
        "customer_id", *PROFILE_FEATURES, "segment", "distance", "threshold"
    )
