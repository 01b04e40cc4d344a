"""Customer segmentation using k-means on recency, order count and lifetime value (RFM)."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from orderlake.sinks.versions import VersionLog

_RFM_COLUMNS = ("recency_days", "order_count", "lifetime_value")


@dataclass(frozen=True)
class SegmentModel:
    """Centroids of standardised log features, so no single feature or large account dominates."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, customers: DataFrame, num_segments: int = 5, seed: int = 0) -> Self:
        """Fit on rows from ``rfm_measures``. Segments are numbered by ascending lifetime value."""
        count, means, stddevs = customers.agg(
            F.count("*"),
            array(*(avg(feature) for feature in _log_features())),
            array(*(stddev_pop(feature) for feature in _log_features())),
        ).first()
        means, stddevs = [m or 0.0 for m in means], [s or 1.0 for s in stddevs]
        if not count:
            return cls(means, stddevs, [means])
        features = array_to_vector(array(*_standardise_features(means, stddevs)))
        training_df = customers.select(features.alias("features"))
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(
            training_df
        )
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()),
            key=_centroid_lifetime_value,
        )
        return cls(means, stddevs, centroids)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**VersionLog(spark, path).read())

    def save(self, spark: SparkSession, path: str) -> None:
        VersionLog(spark, path).publish(lambda _: asdict(self))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the nearest centroid's index as ``segment``. Also works for unseen customers."""
        features = _standardise_features(self.means, self.deviations)
        distances = array(
            *(_squared_distance(features, centroid) for centroid in self.centres)
        )
        nearest_index = array_position("distances", array_min("distances")) - 1
        with_distances = customers.withColumn("distances", distances)
        return with_distances.withColumn("segment", nearest_index.cast("int")).drop(
            "distances"
        )


def _log_features() -> list[Column]:
    return [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (x - m) / s for x, m, s in zip(_log_features(), means, stddevs, strict=True)
    ]


def _squared_distance(point: list[Column], centroid: list[float]) -> Column:
    return sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))


def _centroid_lifetime_value(centroid: list[float]) -> float:
    return centroid[_RFM_COLUMNS.index("lifetime_value")]
