"""Single-file CSV exports for inherently small datasets (one row per station or day)."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokework.storage import files

# Standard CSV: embedded quotes are doubled, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless `nullValue` is non-empty. With a random sentinel
# that appears in no file, unquoted empty fields are still null and quoted ones stay empty strings.
NULL_SENTINEL = uuid.uuid4().hex


def export_csv(df: DataFrame, path: str, sort_by: str, null_text: str = "") -> None:
    """Write a single sorted CSV file with a header, atomically replacing any previous export."""
    spark = df.sparkSession
    path = files.qualify_path(spark, path)
    with files.working_folder(spark, posixpath.dirname(path), "_export") as temp_dir:
        parts_dir = f"{temp_dir}/parts"
        writer = df.repartition(1).sortWithinPartitions(sort_by).write
        writer.csv(parts_dir, nullValue=null_text, lineSep="\n", **CSV_DIALECT)
        (part_file,) = (
            name
            for name in files.children(spark, parts_dir)
            if name.startswith("part-")
        )
        files.publish_file(f"{parts_dir}/{part_file}", path)


def read_export(
    spark: SparkSession, path: str, schema: StructType, null_text: str = ""
) -> DataFrame:
    """Read a CSV file written by `export_csv`."""
    return spark.read.schema(schema).csv(
        files.escape_glob(path),
        nullValue=null_text or NULL_SENTINEL,
        lineSep="\n",
        multiLine=True,
        mode="FAILFAST",
        **CSV_DIALECT,
    )
