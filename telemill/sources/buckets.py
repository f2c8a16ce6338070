"""Hash-partitioned tables, so that processing a few installs or flows touches only their partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from telemill.sources.tables import AppendTable

MAX_BUCKETS = 1024

_BUCKET_COLUMN_PREFIX = "bucket_of_"


class BucketedTable(AppendTable):
    """A table partitioned by a hash of the `owner` columns. Pass rows through `with_bucket` before writing.

    As with Spark's state store, there is one bucket per shuffle partition of the session that first
    wrote the table. The bucket count is encoded in the name of the partition column.
    """

    def __init__(self, spark: SparkSession, path: str, owner: Sequence[str]):
        super().__init__(spark, path)
        self.owner = list(owner)
        columns = [
            field["name"]
            for field in (self.last_commit().schema or {}).get("fields", [])
        ]
        default_partition_col = f"{_BUCKET_COLUMN_PREFIX}{min(int(spark.conf.get('spark.sql.shuffle.partitions')), MAX_BUCKETS)}"
        self.split_by = next(
            (name for name in columns if name.startswith(_BUCKET_COLUMN_PREFIX)),
            default_partition_col,
        )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        num_buckets = int(self.split_by.removeprefix(_BUCKET_COLUMN_PREFIX))
        return df.withColumn(self.split_by, pmod(xxhash64(*self.owner), num_buckets))

    def buckets_of(self, keys_df: DataFrame) -> list[int]:
        return [
            bucket
            for (bucket,) in self.with_bucket(keys_df)
            .select(self.split_by)
            .distinct()
            .collect()
        ]

    def read_buckets(
        self, buckets: Collection[int], filter_df: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but scan only the given buckets and drop the partition column."""
        return self.read(
            filter_df, {f"{self.split_by}={bucket}" for bucket in buckets}
        ).drop(self.split_by)

    def replace_buckets(self, buckets: Collection[int], df: DataFrame) -> None:
        """Overwrite the given buckets with `df`, leaving the files of all other buckets untouched."""
        previous_commit = self.last_commit()
        df = self.with_bucket(df)
        retained_folders = [
            folder
            for folder in previous_commit.folders
            if int(folder.rpartition("=")[2]) not in buckets
        ]
        self._commit(
            previous_commit, df, retained_folders + self._stage(previous_commit, df)
        )
