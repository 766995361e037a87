"""Column-wise z-score standardization, with statistics that can be persisted and reused."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.functions.reshape import melt


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its name (``feature``), ``mean`` and population standard ``deviation``.

    Constant columns are detected by min = max, because floating-point error can make their deviation nonzero.
    """
    moments_sql = "struct(avg({0}) AS mean, if(min({0}) = max({0}), 0, stddev_pop({0})) AS deviation) AS {0}"
    return (
        df.selectExpr(*(moments_sql.format(column) for column in columns))
        .select(melt(columns, "feature", "moments"))
        .select("feature", "moments.*")
    )


@dataclass(frozen=True)
class Standardizer:
    """Z-score scaler using the population stddev. MLlib's scaler uses the sample stddev and rejects nulls."""

    moments: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        """Compute each column's mean and standard deviation in a single pass, ignoring nulls."""
        return cls.from_statistics(column_statistics(df, columns))

    @classmethod
    def from_statistics(cls, statistics: DataFrame) -> "Standardizer":
        """Build a standardizer from the output of :func:`column_statistics` (one row per feature)."""
        return cls(
            {row.feature: (row.mean, row.deviation) for row in statistics.collect()}
        )

    def sql(self, column: str) -> str:
        """Return the SQL expression for the column's z-score. Nulls are preserved; zero variance yields 0."""
        mean, stddev = self.moments[column]
        if not stddev:
            return f"if({column} IS NULL, NULL, 0D)"
        return f"({column} - double('{mean!r}')) / double('{stddev!r}')"

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their z-scores."""
        return df.withColumns(
            {column: expr(self.sql(column)) for column in self.moments}
        )
