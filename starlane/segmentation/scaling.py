"""Z-score standardisation, so that no feature dominates distances because of its scale."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.operators.customers import PROFILE_FEATURES


def z_score_names(features: Sequence[str]) -> list[str]:
    """Return the column names of the standardised features."""
    return [f"z_{feature}" for feature in features]


def feature_mean(feature: str) -> Column:
    """Return a mean aggregate that avoids the six-decimal limit of a decimal `avg`."""
    return F.try_divide(F.sum(feature).cast("double"), F.count(feature))


def feature_stddev(feature: str) -> Column:
    """Return a sample standard deviation aggregate that is exactly 0 for a constant feature.

    Merging partial aggregates can otherwise leave a tiny non-zero value that inflates z-scores.
    """
    return F.when(F.min(feature) < F.max(feature), F.stddev_samp(feature)).otherwise(
        0.0
    )


def z_score(feature: str, mean: Column, stddev: Column) -> Column:
    """Return the feature's z-score, or 0 if `stddev` is 0. Null values stay null."""
    value = F.col(feature).cast("double")
    return F.when(stddev > 0, (value - mean) / stddev).when(value.isNotNull(), 0.0)


@dataclass(frozen=True)
class Scaler:
    """The mean and sample standard deviation of each feature, along with the sample size."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    sample_size: int = 0

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> "Scaler":
        """Compute scaling statistics from the rows with no null features."""
        complete_df = df.dropna(subset=list(features))
        means, stddevs, sample_size = complete_df.agg(
            F.array(
                *[F.coalesce(feature_mean(feature), F.lit(0.0)) for feature in features]
            ),
            F.array(*[feature_stddev(feature) for feature in features]),
            F.count("*"),
        ).first()
        return cls(tuple(features), tuple(means), tuple(stddevs), sample_size)

    def repeatable(self) -> "Scaler":
        """Round the standard deviations, whose last digits vary with summation order."""
        return replace(
            self, deviations=tuple(float(f"{d:.12g}") for d in self.deviations)
        )

    def columns(self) -> dict[str, Column]:
        """Return the z-score expressions, keyed by output column name."""
        statistics = zip(self.features, self.means, self.deviations, strict=True)
        z_scores = [
            z_score(feature, F.lit(mean), F.lit(std))
            for feature, mean, std in statistics
        ]
        return dict(zip(z_score_names(self.features), z_scores, strict=True))


def standardize(df: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """Drop rows with null features and add a `z_` column per feature. Scans `df` twice."""
    return df.dropna(subset=list(features)).withColumns(
        Scaler.fit(df, features).columns()
    )
