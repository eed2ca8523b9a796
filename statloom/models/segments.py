"""K-Means segmentation of unscaled data, with standardisation handled internally."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.frames import create_local_df
from statloom.models.kmeans import KMeansModel, fit_kmeans
from statloom.operators.cleaning import drop_missing
from statloom.operators.features import Scaler


@dataclass(frozen=True)
class Segmentation:
    """A K-Means model and the scaler it was fitted with."""

    scaler: Scaler
    clusters: KMeansModel | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        k: int = 3,
        key: Sequence[str] | None = None,
        seed: int = 42,
    ) -> Segmentation:
        """Fit the best of ten runs on complete rows. ``clusters`` is None with fewer than ``k`` distinct points."""
        complete_df = drop_missing(df, columns)
        scaler = Scaler.fit(complete_df, columns)
        return cls(
            scaler,
            fit_kmeans(
                scaler.transform(complete_df),
                columns,
                [k],
                key,
                tolerance=1e-6,
                seed=seed,
            ).get(k),
        )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Segmentation:
        """Restore a segmentation from the output of ``dataclasses.asdict``."""
        return cls(
            Scaler(**data["scaler"]),
            data["clusters"] and KMeansModel(**data["clusters"]),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Return the complete rows, unscaled, with their ``segment`` and standardised ``distance`` from its mean."""
        complete_df = drop_missing(df, list(self.scaler.scales))
        if self.clusters is None:
            return complete_df.limit(0).withColumns(
                {"segment": F.lit(0), "distance": F.lit(0.0)}
            )
        return self.clusters.transform(complete_df, self.scaler.scores())


def elbow_curve(
    df: DataFrame,
    columns: Sequence[str],
    cluster_counts: Iterable[int] = range(1, 10),
    key: Sequence[str] | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return the complete row count ``n``, lowest within-cluster sum of squares and centres for each ``k``."""
    complete_df = drop_missing(df, columns)
    models = fit_kmeans(
        Scaler.fit(complete_df, columns).transform(complete_df),
        columns,
        cluster_counts,
        key,
        seed=seed,
    )
    curve = [
        (k, sum(model.sizes), model.cost, model.centres) for k, model in models.items()
    ]
    return create_local_df(
        df.sparkSession,
        curve,
        "k int, n bigint, wcss double, centres array<array<double>>",
    )
