"""Sales fact table partitioned by purchase month, so each month can be read or rewritten alone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starlane.functions.dates import month_label
from starlane.functions.money import total
from starlane.operators.star import FACT_SCHEMA, build_sales_fact
from starlane.plans.narrowing import prefilter_by_keys
from starlane.sources import files
from starlane.sources.frames import create_literal_df
from starlane.sources.parquet_files import read_parquet, write_table
from starlane.sources.schemas import STRING, TIMESTAMP_NTZ, build_schema

MONTH = "purchase_month"
UNDATED = "unknown"
_TABLE = "fact_sales_by_month"


def _month_of(column: str) -> Column:
    return F.coalesce(month_label(column), F.lit(UNDATED))


def month_fact(
    month: str, order_items: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the sales fact for one month.

    The time range filter is pushed down to the scan, and other months are not shuffled.
    """
    purchased_at = F.col("order_purchase_timestamp")
    start = F.lit(f"{month}-01").try_cast(TIMESTAMP_NTZ)
    in_month = (purchased_at >= start) & (
        purchased_at < start + F.expr("INTERVAL 1 MONTH")
    )
    month_orders = orders.where(purchased_at.isNull() if month == UNDATED else in_month)
    order_ids = month_orders.select("order_id")
    return build_sales_fact(
        prefilter_by_keys(order_items, order_ids),
        month_orders,
        prefilter_by_keys(payments, order_ids),
    )


def _by_month(fact: DataFrame) -> DataFrame:
    """Add the month partition column and rebalance on it.

    Rebalancing coalesces small months into few files and splits skewed months across tasks.
    """
    return fact.withColumn(MONTH, _month_of("purchased_at")).hint("rebalance", MONTH)


@dataclass(frozen=True)
class MonthlyFactStore:
    """Reads and writes `fact_sales_by_month` in `model_dir`. Months are YYYY-MM or `unknown`."""

    spark: SparkSession
    model_dir: str

    @property
    def path(self) -> str:
        """The table's root directory."""
        return f"{self.model_dir}/{_TABLE}"

    def write(self, fact: DataFrame) -> None:
        """Write the full fact table, partitioned by month."""
        write_table(_by_month(fact), self.model_dir, _TABLE, partition_by=MONTH)

    def months(self) -> list[str]:
        """List the stored months in order, using only the partition directory names."""
        names = files.list_names(self.spark, self.path)
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{MONTH}=")
        ]

    def read(self, month: str | None = None) -> DataFrame:
        """Read the full table, or one month without listing files in the other partitions."""
        if month is None:
            return read_parquet(
                self.spark, build_schema(FACT_SCHEMA, purchase_month=STRING), self.path
            )
        partition_paths = (
            [f"{self.path}/{MONTH}={month}"] if month in self.months() else []
        )
        return read_parquet(self.spark, FACT_SCHEMA, *partition_paths).withColumn(
            MONTH, F.lit(month)
        )

    def rewrite_month(
        self, month: str, order_items: DataFrame, orders: DataFrame, payments: DataFrame
    ) -> None:
        """Rebuild one month from the sources and overwrite only that partition."""
        write_metrics = Observation()
        fact = _by_month(month_fact(month, order_items, orders, payments))
        writer = fact.observe(
            write_metrics, F.count("*").alias("rows")
        ).write.partitionBy(MONTH)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        # Dynamic overwrite skips a partition with no new rows, so clear its stale rows explicitly.
        if not write_metrics.get["rows"] and month in self.months():
            write_table(
                create_literal_df(self.spark, [], FACT_SCHEMA),
                self.path,
                f"{MONTH}={month}",
            )

    def control_totals(self) -> DataFrame:
        """Return the item count, revenue, order count and gross total for each stored month."""
        return (
            self.read()
            .groupBy(MONTH)
            .agg(
                F.count("*").alias("item_count"),
                total("unit_price").alias("revenue"),
                F.count_distinct("order_id").alias("order_count"),
                total("line_total").alias("gross_total"),
            )
        )
