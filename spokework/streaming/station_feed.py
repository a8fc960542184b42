"""Update the station table from a stream of feed responses."""

from pyspark.sql import DataFrame

from spokework.operators.stations import (
    build_official_stations,
    upsert_stations,
    with_points,
)
from spokework.sources import station_feed as feed
from spokework.storage.snapshots import SnapshotTable
from spokework.store import TableStore
from spokework.streaming.job import StreamJob
from spokework.streaming.tables import UpsertTable


class StationFeedUpsert(StreamJob):
    """Upserts stations from the feed into a `TableStore`.

    The job stores the latest listing for each station and deduplicates each micro-batch against
    those listings, so a late or duplicate response never overwrites a newer one.

    Attributes:
        problems: The rejected entries and unusable responses seen so far.
    """

    def __init__(self, store: TableStore):
        super().__init__(store.spark, f"{store.root}/streams/station_feed")
        self.store = store
        self.listings = SnapshotTable(
            self.spark, f"{self.folder}/listings", feed.LISTINGS_SCHEMA
        )
        self.problems = UpsertTable(
            self.spark,
            f"{self.folder}/problems",
            feed.PROBLEMS_SCHEMA,
            ["response_id", "position"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feed.parse_feed(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_listings_df, problems_df = feed.split_listings_and_problems(batch_df)
        self.problems.apply(problems_df)
        all_listings_df = self.listings.read_or_empty().unionByName(new_listings_df)
        official_stations_df = build_official_stations(
            self.listings.replace(feed.get_latest_listings(all_listings_df))
        )
        merged_df = upsert_stations(
            self.store.read_or_empty("stations"), official_stations_df
        )
        self.store.replace("stations", with_points(merged_df.drop("action")))
