"""Data lake layout: the locations of zones, tables and job state under one root folder."""

from pyspark.sql import SparkSession

from hirelake.schemas import FEATURE_POSTINGS, PROCESSED_POSTINGS
from hirelake.sources.files import Location, PathArgument
from hirelake.sources.store import TableStore
from hirelake.sources.warehouse import Warehouse
from hirelake.sources.zones import CuratedZone, RawZone


class Lake:
    """The layout of a data lake. Folders are created on first write, and each store has a single writer job."""

    def __init__(self, spark: SparkSession, root: PathArgument):
        self.spark = spark
        self.root = Location.of(spark, root)
        self.raw = RawZone(spark, self.root / "raw")
        self.processed = CuratedZone(spark, self.root / "processed", PROCESSED_POSTINGS)
        self.features = CuratedZone(spark, self.root / "features", FEATURE_POSTINGS)
        self.sightings = CuratedZone(spark, self.root / "sightings", FEATURE_POSTINGS)
        self.warehouse = Warehouse(spark, self.root / "warehouse")
        self.reporting = TableStore(spark, self.root / "reporting")
        self.insights = TableStore(spark, self.root / "insights")
        self.trends = TableStore(spark, self.root / "trends")
        self.monitoring = TableStore(spark, self.root / "monitoring")
        self.run_metrics = self.root / "metrics"
        self.ingest_state = TableStore(spark, self.root / "state/ingest")
        self.transform_state = TableStore(spark, self.root / "state/transform")
        self.features_state = TableStore(spark, self.root / "state/features")

    def stores(self) -> list[TableStore]:
        """Return the table stores used by the lake's batch jobs."""
        return [value for value in vars(self).values() if isinstance(value, TableStore)]

    def obsolete_folders(self) -> list[str]:
        """List superseded table folders and folders orphaned by killed jobs. Only valid while no job is running."""
        zones = (self.raw, self.processed, self.features, self.sightings)
        stores = [*self.stores(), *map(self.live, (self.root / "live").children())]
        stores += map(self.backlog, (self.root / "backlogs").children())
        orphaned_folders = [
            folder.path for zone in zones for folder in zone.root.temporary_children()
        ]
        return orphaned_folders + [
            folder for store in stores for folder in store.obsolete_folders()
        ]

    def live(self, feed_name: str) -> TableStore:
        """Return the store for a table maintained by a stream."""
        return TableStore(self.spark, self.root / "live" / feed_name)

    def backlog(self, stream_name: str) -> TableStore:
        """Return the store of pending files for the given stream."""
        return TableStore(self.spark, self.root / "backlogs" / stream_name)

    def checkpoint(self, stream_name: str) -> Location:
        """Return the checkpoint location for the given stream."""
        return self.root / "checkpoints" / stream_name
