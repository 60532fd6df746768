"""Spells of session activity, kept while rows arrive in any order.

Each micro-batch adds the slots of its new rows and the ranges of their ``seq``.
A row that was delivered before, in whichever micro-batch, is in a range
and not counted again. Spells are put together from all slots when they are read, so a
late row that closes a gap simply joins the spells on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from podium.operators.id_ranges import RANGES, id_ranges, outside_ranges
from podium.operators.spells import GAP_SECONDS, activity_slots, spells_of_slots
from podium.streaming.activity import read_activity_stream
from podium.streaming.sinks import read_batches, write_batch

SLOTS = T.StructType([T.StructField("session_id", T.LongType()), T.StructField("slot", T.LongType()),
                      T.StructField("first_ts", T.TimestampType()), T.StructField("last_ts", T.TimestampType()),
                      T.StructField("n_events", T.LongType())])


class ActivitySpellsJob:
    """Started again with the same ``root`` and gap, the job goes on where it stopped."""

    def __init__(self, root: str, gap_seconds: int = GAP_SECONDS):
        self.root, self.gap = root.rstrip("/"), gap_seconds

    def process(self, batch: DataFrame, batch_id: int) -> None:
        seen = read_batches(batch.sparkSession, f"{self.root}/seen", RANGES).where(f"batch_id < {batch_id}").drop("batch_id")
        fresh = outside_ranges(batch.dropDuplicates(["seq"]), "seq", seen)
        write_batch(activity_slots(fresh, self.gap), f"{self.root}/slots", batch_id)
        write_batch(id_ranges(batch, "seq"), f"{self.root}/seen", batch_id)

    def run(self, spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> None:
        """Take in everything that has arrived at ``source`` since the last run."""
        stream = read_activity_stream(spark, source, max_files_per_trigger)
        (stream.writeStream.option("checkpointLocation", f"{self.root}/_checkpoint").foreachBatch(self.process)
         .trigger(availableNow=True).start().awaitTermination())

    def spells(self, spark: SparkSession) -> DataFrame:
        return spells_of_slots(read_batches(spark, f"{self.root}/slots", SLOTS), self.gap)
