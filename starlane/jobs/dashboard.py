"""CSV feeds for the dashboard's two pages and for ad-hoc reporting tools."""

from pyspark.sql import DataFrame

from starlane.operators.customers import PROFILE_FEATURES
from starlane.operators.geography import with_customer_place
from starlane.operators.sales import sales_cube
from starlane.operators.star import join_sale_lines
from starlane.plans.joins import lookup_join
from starlane.segmentation.fitting import fit_segments
from starlane.segmentation.reports import (
    with_segment_names,
    with_segment_shares,
    segment_summary,
)
from starlane.sources.csv_files import export_csv, read_export


def _publish(
    report: DataFrame, extract_dir: str, name: str, order_by: list[str]
) -> DataFrame:
    export_csv(report, extract_dir, name, order_by)
    return read_export(
        report.sparkSession, extract_dir, name, report.schema, keep_empty_text=True
    )


def publish_sales_feed(order_categories: DataFrame, extract_dir: str) -> DataFrame:
    """Write and return `sales_feed`, the month-by-category sales cube for the executive page."""
    cube = sales_cube(order_categories)
    return _publish(
        cube, extract_dir, "sales_feed", ["grain", "purchase_month", "category"]
    )


def publish_segment_feed(
    profiles: DataFrame, extract_dir: str, seed: int = 42
) -> DataFrame:
    """Fit three segments, write `segment_summary` and `segment_members`, and return the summary."""
    segmented = fit_segments(profiles, k=3, seed=seed).assign(profiles)
    summary = with_segment_names(
        with_segment_shares(segment_summary(segmented))
    ).select(
        "segment",
        "segment_name",
        "customer_count",
        "customer_pct",
        "avg_frequency",
        "avg_total_value",
        "avg_item_price",
    )
    summary = _publish(summary, extract_dir, "segment_summary", ["segment"])
    members = segmented.select("customer_id", *PROFILE_FEATURES, "segment")
    labelled_members = lookup_join(
        members, summary.select("segment", "segment_name"), "segment"
    )
    export_csv(labelled_members, extract_dir, "segment_members")
    return summary


def export_wide_sales(
    order_items: DataFrame,
    sold_orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    extract_dir: str,
) -> DataFrame:
    """Write and return `wide_sales`: sales denormalized with product, customer and seller data."""
    orders = with_customer_place(sold_orders, dim_customer)
    wide_sales = join_sale_lines(
        order_items, orders, product_id=dim_product, seller_id=dim_seller
    ).select(
        "order_id",
        "order_item_no",
        "purchased_at",
        "unit_price",
        "freight",
        "category",
        "customer_city",
        "customer_state",
        "seller_city",
        "seller_state",
    )
    export_csv(wide_sales, extract_dir, "wide_sales")
    return read_export(
        wide_sales.sparkSession, extract_dir, "wide_sales", wide_sales.schema
    )
