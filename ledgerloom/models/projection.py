"""Two-dimensional PCA projection of company features for the market map."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.figures import COMPANY_FEATURES


@dataclass(frozen=True)
class Projection:
    """The first two principal components of the companies' features, which are centred but not scaled."""

    means: list[float]
    components: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(cls, features: DataFrame) -> "Projection":
        """Fit PCA, making each component's largest-magnitude loading positive so axes do not flip between runs."""
        n_rows, *means = features.selectExpr(
            "count(*)", *(f"avg({name})" for name in COMPANY_FEATURES)
        ).first()
        if n_rows < 2:
            return cls(means, np.zeros((2, len(means))), np.zeros(2))
        vectors = VectorAssembler(
            inputCols=list(COMPANY_FEATURES), outputCol="vector"
        ).transform(features)
        model = PCA(k=2, inputCol="vector").fit(vectors)
        components = [
            loadings * np.sign(max(loadings, key=abs))
            for loadings in model.pc.toArray().T
        ]
        return cls(
            means,
            np.array(components),
            np.nan_to_num(model.explainedVariance.toArray()),
        )

    def market_map(self, features: DataFrame, cluster_means: DataFrame) -> DataFrame:
        """Project companies and cluster centres onto the components, adding each axis's explained variance ratio."""
        companies = features.selectExpr(
            "'company' AS kind", "symbol AS point", *COMPANY_FEATURES
        )
        centres = cluster_means.selectExpr(
            "'centre' AS kind", "string(cluster) AS point", *COMPANY_FEATURES
        )
        return companies.union(centres).select(
            "kind",
            "point",
            *(
                self._coordinate(loadings).alias(f"pc{axis}")
                for axis, loadings in enumerate(self.components, 1)
            ),
            *(
                lit(float(ratio)).alias(f"explained_{axis}")
                for axis, ratio in enumerate(self.variance_shares, 1)
            ),
        )

    def _coordinate(self, loadings: np.ndarray) -> Column:
        terms = zip(COMPANY_FEATURES, self.means, loadings.tolist(), strict=True)
        return sum((col(name) - mean) * loading for name, mean, loading in terms)
