"""Monitor the re-identification risk of incoming trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.operators import privacy
from spokework.schemas import DATE, DOUBLE, LONG, make_schema
from spokework.streaming.job import StreamJob
from spokework.streaming.tables import HistoryTable, UpsertTable, period_key

DAILY_UNIQUENESS_SCHEMA = make_schema(
    date=DATE, total=LONG, unique_trips=LONG, uniq_frac=DOUBLE
)


class DailyUniqueness(StreamJob):
    """Computes the daily fraction of subscriber trips unique by start hour and quasi-identifiers.

    There are nearly as many equivalence classes as trips, and a late trip can belong to any of
    them. Each micro-batch therefore persists its class sizes in a `HistoryTable` and recomputes
    the affected start dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = HistoryTable(spark, f"{folder}/history")
        self.table = UpsertTable(
            spark, f"{folder}/result", DAILY_UNIQUENESS_SCHEMA, ["date"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.history.includes(batch_id):
            return
        start_date = F.to_date("truncated_to_hour")
        classes_df = privacy.lookalike_groups_hourly(
            batch_df.dropna(subset="start_time")
        )
        with self.history.adding(
            classes_df.select("*", period_key(start_date)), batch_id
        ) as (new_df, affected_dates):
            class_sizes_df = (
                new_df.unionByName(self.history.read(affected_dates, new_df.schema))
                .groupBy("truncated_to_hour", *privacy.QUASI_IDENTIFIERS)
                .agg(F.sum("trips").alias("trips"))
            )
            self.table.apply(
                privacy.compute_uniqueness(class_sizes_df, start_date.alias("date"))
            )

    def read(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""
        return self.table.read()
