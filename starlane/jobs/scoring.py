"""Train the segmentation model once and score customers later without refitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.operators.customers import as_profiles, customer_profiles
from starlane.operators.measures import per_order, roll_up
from starlane.plans.scratch import staged
from starlane.segmentation.fitting import fit_segments
from starlane.segmentation.model import SegmentModel


def _purchased_before(cutoff: str) -> Column:
    return F.col("purchased_at") < F.lit(cutoff).cast("timestamp_ntz")


def train_model(
    sales: DataFrame, cutoff: str, model_path: str, k: int = 3, seed: int = 42
) -> None:
    """Fit on sales before the `cutoff` date and save the scaling statistics and cluster centres."""
    with staged(customer_profiles(sales.where(_purchased_before(cutoff)))) as profiles:
        fit_segments(profiles, k=k, seed=seed).save(sales.sparkSession, model_path)


def score_customers(sales: DataFrame, cutoff: str, model_path: str) -> DataFrame:
    """Assign a segment to each customer with priced items, using the saved model.

    `in_training` flags customers in the training set. A model trained on no data returns no rows.
    """
    model = SegmentModel.load(sales.sparkSession, model_path)
    in_training = (
        F.count_if(_purchased_before(cutoff) & (F.col("priced_count") > 0)) > 0
    )
    totals = roll_up(
        per_order(sales), ["customer_id"], in_training.alias("in_training")
    )
    scored = model.assign(as_profiles(totals.where(F.col("priced_count") > 0)))
    scored = scored.select("customer_id", "in_training", *model.coordinates, "segment")
    return scored.withColumns(model.centre_columns("centre")).where(
        F.lit(bool(model.centres))
    )
