"""Read stored tables as input for the analysis."""

from collections.abc import Iterable
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from spokework.frames import create_local_df
from spokework.schemas import HOLIDAYS_SCHEMA, TABLE_SCHEMAS
from spokework.storage import files
from spokework.storage.snapshots import TableSet
from spokework.store import TableStore


class TableSource(Protocol):
    """Interface for reading tables by name, implemented by `TableFolder`, `TableStore` and `TableSet`."""

    spark: SparkSession

    def names(self) -> list[str]:
        """Return the names of the available tables."""

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""


class TableFolder:
    """A folder with one `<name>.parquet` file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def names(self) -> list[str]:
        """Return the names of the tables in `TABLE_SCHEMAS` that exist in the folder."""
        child_names = files.children(self.spark, self.folder)
        return [name for name in TABLE_SCHEMAS if f"{name}.parquet" in child_names]

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return read_table(self.spark, name, f"{self.folder}/{name}.parquet")


def open_tables(spark: SparkSession, folder: str) -> TableSource:
    """Detect a folder's storage layout and return the matching `TableSource`."""
    child_names = files.children(spark, folder)
    if not child_names:
        raise FileNotFoundError(f"There are no tables under {folder}")
    if any(name.endswith(".parquet") for name in child_names):
        return TableFolder(spark, folder)
    if any(name.startswith("version=") for name in child_names):
        return TableSet(spark, folder)
    return TableStore(spark, folder)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a folder, in the given order."""
    tables = open_tables(spark, str(folder))
    return [tables.read(name) for name in names]


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet from `path` using the declared schema of the named table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def create_holiday_table(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Create a holiday table from the given dates, removing duplicates."""
    return create_local_df(spark, zip(sorted(set(dates))), HOLIDAYS_SCHEMA)
