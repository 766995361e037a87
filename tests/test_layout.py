"""Tests that partition count scales with the training data so that partition size stays bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.models.layout import repartition_deterministically


@pytest.mark.parametrize("count", [2_700_000, 10_000_000])
def test_partition_size_is_capped_near_250k_rows(spark, count):
    repartitioned_df = repartition_deterministically(spark.range(count), "id", count)
    partition_sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == count and max(partition_sizes) < 255_000
