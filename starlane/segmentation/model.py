"""Segment model: scaling statistics and centroids, applied as native column expressions."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.geometry import nearest_centre
from starlane.operators.customers import PROFILE_FEATURES
from starlane.segmentation.scaling import Scaler, z_score_names
from starlane.sources import files

Centroids = tuple[tuple[float, ...], ...]

# Reference centroids, as standardised frequency, total value and average item price.
REFERENCE_CENTROIDS: Centroids = (
    (-0.6, -0.7, -0.8),
    (-0.5, -0.4, 0.8),
    (1.1, 1.1, 0.0),
)


@dataclass(frozen=True)
class SegmentModel:
    """Assigns each profile to its nearest centroid. Supports batch and streaming DataFrames."""

    scaler: Scaler
    centres: Centroids

    @property
    def coordinates(self) -> list[str]:
        """The column names of the standardised features."""
        return z_score_names(self.scaler.features)

    def segment(self) -> Column:
        """Return the segment ID expression. Requires the standardised feature columns."""
        return nearest_centre([F.col(name) for name in self.coordinates], self.centres)[
            0
        ]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the standardised features, `segment` and the `distance` to its centroid.

        `segment` and `distance` are null if any feature is null.
        """
        segment, squared_dist = nearest_centre(
            [F.col(name) for name in self.coordinates], self.centres
        )
        scaled_df = profiles.withColumns(self.scaler.columns())
        return scaled_df.withColumns(
            {"segment": segment, "distance": F.sqrt(squared_dist)}
        )

    def centre_columns(self, prefix: str) -> dict[str, Column]:
        """Return expressions for the standardised centroid coordinates of each row's `segment`."""
        return {
            f"{prefix}_{feature}": F.get(
                F.lit([centroid[i] for centroid in self.centres]).cast("array<double>"),
                "segment",
            )
            for i, feature in enumerate(self.scaler.features)
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by `save`."""
        payload = json.loads(files.read_text(spark, path))
        scaler_params = {
            k: tuple(v) if isinstance(v, list) else v
            for k, v in payload["scaler"].items()
        }
        return cls(Scaler(**scaler_params), to_centroids(payload["centres"]))


# Model for streaming inference: the reference centroids with fixed means and standard deviations.
PRETRAINED_MODEL = SegmentModel(
    Scaler(PROFILE_FEATURES, means=(3.6, 270.0, 100.0), deviations=(6.4, 390.0, 180.0)),
    REFERENCE_CENTROIDS,
)


def to_centroids(points: Sequence[Sequence[float]]) -> Centroids:
    """Convert array-like points to tuples of Python floats."""
    return tuple(tuple(float(value) for value in point) for point in points)


def assign_to_centroids(
    profiles: DataFrame, centroids: Centroids = REFERENCE_CENTROIDS
) -> DataFrame:
    """Standardise the profiles by their own statistics and assign each to the nearest centroid."""
    return SegmentModel(Scaler.fit(profiles), centroids).assign(profiles)
