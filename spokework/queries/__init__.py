"""Predefined queries over a store or a folder of Parquet tables, each taking (spark, folder).

Queries that depend on dates or rush hours also accept a `study`.

Queries that write output use a new folder under `spark.checkpoint.dir`; call the job in
`spokework.plans` to choose the output path. Where a query has a DuckDB SQL equivalent, it is
defined in the adjacent `<QUERY>_SQL` constant, and the tests verify that their results match.
"""
