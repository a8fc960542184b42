"""Snapshot tables that are fully overwritten, either individually or as a consistent set."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokework.frames import parallel_map, create_local_df, union_all
from spokework.storage import files
from spokework.storage.scratch import materialize_parquet
from spokework.storage.versions import VersionedDirectory

Validator = Callable[[DataFrame], None]


class SnapshotTable:
    """A table that is replaced atomically, so readers always see one complete snapshot."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.versions = VersionedDirectory(spark, root)
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.latest() is not None

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest snapshot."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        path = (
            self.versions.path(version_number)
            if version_number
            else self.versions.current_path()
        )
        return reader.parquet(path)

    def read_or_empty(self) -> DataFrame:
        """Return the latest snapshot if any, else an empty DataFrame with the declared schema."""
        return (
            self.read()
            if self.exists()
            else create_local_df(self.spark, [], self.schema)
        )

    def replace(
        self,
        df: DataFrame,
        check: Validator | None = None,
        facts: Mapping | None = None,
    ) -> DataFrame:
        """Write a new snapshot, which may depend on the previous one, and return the written rows.

        `check` validates the written rows before the commit and aborts it by raising.
        `facts` is metadata committed with the snapshot.
        """
        with self.versions.new() as version:
            written_df = materialize_parquet(df, version.path)
            if check:
                check(written_df)
            version.facts.update(facts or {})
            return written_df

    def derive(
        self, transform: Callable[[DataFrame], DataFrame], facts: Mapping | None = None
    ) -> DataFrame:
        """Apply `transform` to the latest non-derived snapshot and commit the result.

        Repeated calls start from the same source version, so transformations do not accumulate.
        """
        source_version = self.versions.facts().get("derived_from")
        if not (
            source_version
            and files.exists(self.spark, self.versions.path(source_version))
        ):
            source_version = self.exists() and self.versions.latest().number
        facts = {"derived_from": source_version, **(facts or {})}
        return self.replace(transform(self.read(source_version)), facts=facts)


class StagedTableSet:
    """An uncommitted version of a `TableSet`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write tables concurrently, and return the written DataFrames by name."""

        def write_table(name: str) -> tuple[str, DataFrame]:
            return name, materialize_parquet(builders[name](), f"{self.path}/{name}")

        return dict(parallel_map(self.spark, write_table, builders))


class TableSet:
    """Named tables that are committed together, such as all the tables for one report."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedDirectory(spark, root)

    def names(self) -> list[str]:
        """List the table names in the latest committed version."""
        entries = files.children(self.spark, self.versions.current_path())
        return [
            name for name in entries if name.isidentifier() and not name.startswith("_")
        ]

    def path(self, name: str) -> str:
        """Return the path of a table or file in the latest committed version."""
        return f"{self.versions.current_path()}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest committed version."""
        return self.spark.read.parquet(self.path(name))

    @contextmanager
    def new_edition(self) -> Iterator[StagedTableSet]:
        """Yield a staged version that replaces the current one if the context exits successfully."""
        with self.versions.new() as version:
            yield StagedTableSet(self.spark, version.path)


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` for each `table_name`, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = spark.range(1).select(
        F.explode(F.lit(list(tables))).alias("table_name"), F.lit(0).alias("rows")
    )
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), F.lit(1).alias("rows"))
        for name, df in tables.items()
    )
    return (
        union_all([zero_counts_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )
