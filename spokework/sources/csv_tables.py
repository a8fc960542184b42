"""Read standard CSV tables, allowing multiline quoted fields and failing on malformed records.

Spark's reader can either split a file across tasks or support multiline fields, but not both. This
module always splits files. A file with unbalanced quotes on any line is read as numbered lines,
and its multiline records are then reassembled.
"""

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokework.functions.csv_records import RECORD_END
from spokework.functions.joins import broadcast_if_small
from spokework.schemas import STRING, make_schema
from spokework.sources.text import NumberedTextFiles, decode_line, relative_path
from spokework.storage import files
from spokework.storage.csv_export import CSV_DIALECT, NULL_SENTINEL

_OPTIONS = CSV_DIALECT | {"mode": "FAILFAST", "nullValue": NULL_SENTINEL}
_LINES_PER_CHUNK = 10_000


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder, mapping columns by position. Each file must have a header."""
    folder = posixpath.dirname(files.qualify_path(spark, path))
    uri = F.col("_metadata.file_path")
    multiline_uris = (
        spark.read.text(path)
        .filter(_has_odd_quotes())
        .select(uri.alias("uri"))
        .distinct()
    )
    multiline_files = dict(
        multiline_uris.select("uri", relative_path(F.col("uri"), folder)).collect()
    )
    single_line_df = spark.read.schema(schema).csv(path, **_OPTIONS)
    if not multiline_files:
        return single_line_df
    records = _merge_multiline_records(
        NumberedTextFiles(spark, folder, list(multiline_files.values())).lines
    )
    return single_line_df.filter(~uri.isin(*multiline_files)).unionByName(
        _parse_records(records, schema)
    )


def read_lines_as_records(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[DataFrame, Observation]:
    """Read like `read_csv_table` in a single scan, assuming every line is a valid record.

    After an action has run, the observation's `broken` metric holds the number of malformed lines.
    The rows must not be used unless it is zero.
    """
    options = _OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"}
    df = spark.read.schema(StructType([*schema, *make_schema(_broken=STRING)])).csv(
        path, **options
    )
    observation = Observation()
    return (
        df.observe(observation, F.count("_broken").alias("broken")).drop("_broken"),
        observation,
    )


def _has_odd_quotes() -> Column:
    return F.col("value").contains('"') & (F.regexp_count("value", F.lit('"')) % 2 == 1)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one `value` per record.

    Lines with an odd number of quotes alternately start and end a multiline record.
    """
    chunk_keys = ["file_path", "run"]
    odd_flag = F.col("odd")
    running_odd_count = F.col("odd_so_far")
    lines = lines.filter("line_number > 1").select(
        "file_path",
        F.floor(F.col("line_number") / _LINES_PER_CHUNK).alias("run"),
        "line_number",
        "value",
        _has_odd_quotes().cast("long").alias("odd"),
    )
    prior_count = (
        F.sum(odd_flag).over(Window.partitionBy("file_path").orderBy("run")) - odd_flag
    )
    chunks = (
        lines.groupBy(*chunk_keys)
        .agg(F.sum(odd_flag).alias("odd"))
        .select(*chunk_keys, prior_count.alias("before"))
    )
    local_count = F.sum(odd_flag).over(
        Window.partitionBy(*chunk_keys).orderBy("line_number")
    )
    lines = lines.join(broadcast_if_small(chunks), chunk_keys).withColumn(
        "odd_so_far", F.col("before") + local_count
    )

    is_multiline = (odd_flag == 1) | (running_odd_count % 2 == 1)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_number", "value")))[
        "value"
    ]
    multiline_records = lines.filter(is_multiline).groupBy(
        "file_path", F.ceil(running_odd_count / 2)
    )
    multiline_records = multiline_records.agg(
        F.array_join(sorted_lines, "\n").alias("value")
    ).select("value")
    return (
        lines.filter(~is_multiline & ~F.col("value").isin("", "\r"))
        .select("value")
        .union(multiline_records)
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse records, masking `RECORD_END` with a random token because `from_csv` would stop at it."""
    record_end = F.lit(RECORD_END)
    placeholder = F.lit(uuid.uuid4().hex)
    masked = F.replace(decode_line(F.col("value")), record_end, placeholder)
    parsed = records.select(F.from_csv(masked, schema.toDDL(), _OPTIONS).alias("row"))
    string_columns = (field.name for field in schema if field.dataType == STRING)
    return parsed.select("row.*").withColumns(
        {c: F.replace(c, placeholder, record_end) for c in string_columns}
    )
