"""Check the stored tables for duplicate keys, missing values and unknown stations."""

from pyspark.sql import DataFrame

from spokework.frames import parallel_map, union_all
from spokework.operators import integrity
from spokework.sources.tables import TableSource
from spokework.storage.scratch import pinned
from spokework.storage.snapshots import SnapshotTable


def check_constraints(tables: TableSource, output_folder: str) -> DataFrame:
    """Write each violating key with its rule and row count, and return the totals per rule."""
    tables_by_name = {name: tables.read(name) for name in integrity.RULES}
    # Materialize each check separately: in a single plan they would share one stage's tasks.
    check_results = parallel_map(
        tables.spark, pinned, integrity.build_all_checks(tables_by_name)
    )
    violations = SnapshotTable(tables.spark, output_folder).replace(
        union_all(check_results)
    )
    return integrity.count_violations_by_rule(tables_by_name, violations)
