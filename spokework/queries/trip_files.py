"""Inventory and validation of raw trip files, read from a table with one row per line."""

from pyspark.sql import DataFrame, SparkSession

from spokework.sources import trip_files
from spokework.sources.tables import read_tables
from spokework.storage.scratch import scratch_path
from spokework.storage.snapshots import SnapshotTable


def trip_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each file in the data folder with its layout and status (load, duplicate or ignored)."""
    return trip_files.trip_file_manifest(*read_tables(spark, folder, "trip_lines"))


TRIP_FILE_MANIFEST_SQL = r"""
WITH files AS (
    SELECT file_path,
           try_cast(regexp_extract(file_path, '(\d{4})-?(\d\d)', 1) AS INT) AS file_year,
           try_cast(regexp_extract(file_path, '(\d{4})-?(\d\d)', 2) AS INT) AS file_month,
           string_split(file_path, '/') AS parts,
           count(*) FILTER (line_number > 1) AS data_lines
    FROM trip_lines GROUP BY file_path
)
SELECT file_path, file_year, file_month,
       CASE WHEN len(parts) = 1 AND parts[1] GLOB '2024*tripdata*.csv' THEN 'load'
            WHEN len(parts) = 3 AND parts[1] GLOB '20*tripdata' AND parts[3] GLOB '*.csv'
                 AND file_year IS NOT NULL THEN 'load'
            WHEN len(parts) = 2 AND parts[1] GLOB '201[38]-bikeshare-tripdata'
                 AND parts[2] GLOB (parts[1][:4] || '*-bikeshare-tripdata*.csv') THEN 'duplicate'
            ELSE 'ignored'
       END AS status,
       CASE WHEN status <> 'load' THEN NULL
            WHEN len(parts) = 3 AND (file_year, file_month) <= (2021, 1) THEN 'legacy'
            ELSE 'modern'
       END AS layout,
       data_lines
FROM files
"""

# Defines `judged` (all data lines of the loadable files) and `records` (valid lines as typed rows).
TRIP_RECORDS_CTE = rf"""
split AS (
    SELECT file_path, line_number, line_text, layout,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), nullif(f, '')), '\N')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM trip_lines JOIN ({TRIP_FILE_MANIFEST_SQL}) USING (file_path)
    WHERE status = 'load' AND line_number > 1
),
aligned AS (
    -- Both layouts in the column order of `records`. There is no field 99, so it gives null.
    SELECT *, if(layout = 'legacy', list_resize(fields, 17),
                 list_select(fields, [99, 3, 4, 6, 5, 9, 10, 8, 7, 11, 12, 99, 13, 99, 99, 1, 2])
              ) AS f
    FROM split
),
timed AS (
    SELECT *, [CASE WHEN t ~ '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?'
                    THEN try_cast(t AS TIMESTAMP)
                    WHEN t ~ '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d(:\d\d)?'
                    THEN try_strptime(t, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
               END FOR t IN f[2:3]] AS times
    FROM aligned
),
judged AS MATERIALIZED (
    SELECT *,
           CASE WHEN NOT well_quoted THEN 'quoting'
                WHEN len(fields) <> if(layout = 'legacy', 15, 13) THEN 'field_count'
                WHEN list_count(times) < list_count(f[2:3]) THEN 'time'
                WHEN NOT regexp_full_match(f[1], '-?\d+(\.\d+)?')
                  OR NOT regexp_full_match(f[12], '-?0*\d{{1,18}}')
                  OR list_bool_or([NOT regexp_full_match(n, '-?0*\d{{1,4}}(\.\d+)?')
                                   FOR n IN f[6:7] || f[10:11]])
                  OR list_bool_or([NOT regexp_full_match(n, '|NULL|-?0*\d{{1,9}}(\.\d+)?')
                                   FOR n IN f[14:15]]) THEN 'number'
           END AS reason
    FROM timed
),
records AS (
    SELECT file_path, try_cast(f[1] AS DOUBLE) AS trip_duration,
           times[1] AS start_time, times[2] AS stop_time,
           f[4] AS start_station_id, f[5] AS start_station_name,
           try_cast(f[6] AS DECIMAL(20, 16)) AS start_latitude,
           try_cast(f[7] AS DECIMAL(20, 16)) AS start_longitude,
           f[8] AS end_station_id, f[9] AS end_station_name,
           try_cast(f[10] AS DECIMAL(20, 16)) AS end_latitude,
           try_cast(f[11] AS DECIMAL(20, 16)) AS end_longitude,
           try_cast(f[12] AS BIGINT) AS bike_id, f[13] AS user_type,
           f[14] AS birth_year, f[15] AS gender, f[16] AS ride_id, f[17] AS rideable_type
    FROM judged WHERE reason IS NULL
)"""


def quarantine_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each trip line against its layout and quarantine rejected lines with a reason."""
    parsed_lines = trip_files.parse_trip_lines(
        *read_tables(spark, folder, "trip_lines")
    )
    quarantine_table = SnapshotTable(spark, scratch_path(spark, "quarantine"))
    return quarantine_table.replace(trip_files.rejected_lines(parsed_lines))


QUARANTINE_TRIP_LINES_SQL = f"""
WITH {TRIP_RECORDS_CTE}
SELECT file_path, line_number, reason, line_text FROM judged WHERE reason IS NOT NULL
"""
