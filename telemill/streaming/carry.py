"""State carried over between micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from telemill.plans.joins import lookup_join
from telemill.session import materialize
from telemill.sources.buckets import BucketedTable
from telemill.sources.tables import TOMBSTONE_COLUMN, Table


def union_with_carryover(batch_df: DataFrame, carryover_table: Table) -> DataFrame:
    """Union a micro-batch with the rows that the previous one stored in `carryover_table`."""
    return (
        batch_df.unionByName(carryover_table.read().select(*batch_df.columns))
        if carryover_table.exists()
        else batch_df
    )


class CarryoverState(BucketedTable):
    """State rows identified by `key` and bucketed by a hash of the `owner` columns, such as the install or flow.

    A micro-batch reads only the buckets of its owners and writes only the rows that it upserts or deletes.
    """

    merge_every = 8

    def __init__(
        self, spark: SparkSession, path: str, owner: Sequence[str], key: Sequence[str]
    ):
        super().__init__(spark, path, owner)
        self.key = key

    def rows_of(self, owners_df: DataFrame, template_df: DataFrame) -> DataFrame:
        """Return the state rows stored for `owners_df`, with the columns of `template_df`."""
        owners_df = owners_df.select(*self.owner)
        buckets = self.buckets_of(owners_df) if self.exists() else []
        if not buckets:
            return template_df.limit(0)
        return materialize(
            self.read_buckets(buckets, owners_df).select(*template_df.columns)
        )

    def changes(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the upserts and tombstones that replace `old_df` with `new_df`."""
        upserts_df = lookup_join(new_df, old_df, new_df.columns, "left_anti")
        deletes_df = lookup_join(old_df, new_df, self.key, "left_anti")
        changes_df = upserts_df.withColumn(TOMBSTONE_COLUMN, lit(False)).unionByName(
            deletes_df.withColumn(TOMBSTONE_COLUMN, lit(True))
        )
        return self.with_bucket(changes_df)
