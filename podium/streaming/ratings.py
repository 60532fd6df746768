"""Stored session rates kept current while votes arrive as a stream.

Spark's streaming aggregation keeps the running count and sum of votes per
session in its checkpointed state store, so a restart never counts a vote
twice. After each micro-batch the changed sessions' new means are written
to an update log (one folder per micro-batch); the sessions table is the
stored table with the latest logged mean per session applied by key
(merge on read). ``compact`` writes it out as a complete new version and
records the last micro-batch it covers, so later reads start from that
version and apply only newer micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from podium.operators.ratings import update_by_key
from podium.schemas import TABLES
from podium.sources.snapshots import append, read_or_empty, version_path, write_version
from podium.streaming.sinks import committed_batches, latest_per_key, read_batches, write_batch

COMPACTIONS = T.StructType([T.StructField("version", T.LongType()), T.StructField("upto_batch", T.LongType())])
RATE_UPDATES = T.StructType([T.StructField("session_id", T.LongType()), T.StructField("n_ratings", T.LongType()),
                             T.StructField("rating_sum", T.LongType()), T.StructField("session_rate", T.DoubleType())])


class StreamingRatingRefresh:
    def __init__(self, out_root: str):
        self.root = out_root.rstrip("/")

    def start(self, spark: SparkSession, votes_source: str, max_files_per_trigger: int | None = None):
        reader = spark.readStream.schema(TABLES["participant_session"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        totals = (reader.parquet(votes_source).where(F.col("rating").isNotNull())
                  .groupBy("session_id").agg(F.count("rating").alias("n_ratings"),
                                             F.sum("rating").cast("bigint").alias("rating_sum"))
                  .withColumn("session_rate", F.col("rating_sum") / F.col("n_ratings")))
        return (totals.writeStream.outputMode("update").option("checkpointLocation", f"{self.root}/_checkpoint")
                .foreachBatch(lambda df, batch_id: write_batch(df, f"{self.root}/rate_updates", batch_id))
                .trigger(availableNow=True).start())

    def _last_compaction(self, spark: SparkSession) -> tuple[str | None, int | None]:
        """Path of the latest compacted sessions version and the last micro-batch it covers."""
        log = read_or_empty(spark, f"{self.root}/compactions", COMPACTIONS)
        last = log.orderBy(F.desc("version")).first()
        if last is None:
            return None, None
        return version_path(f"{self.root}/sessions", last["version"]), last["upto_batch"]

    def current_rates(self, spark: SparkSession, after: int | None = None) -> DataFrame:
        updates = read_batches(spark, f"{self.root}/rate_updates", RATE_UPDATES, after=after)
        return latest_per_key(updates, ["session_id"])

    def sessions(self, spark: SparkSession, stored_sessions: DataFrame) -> DataFrame:
        """The sessions table: the latest compacted version (or the stored
        table) with the means logged after it applied by key."""
        path, upto = self._last_compaction(spark)
        base = spark.read.schema(TABLES["sessions"]).parquet(path) if path else stored_sessions
        return update_by_key(base, self.current_rates(spark, upto), "id", "session_id",
                             "session_rate", "session_rate")

    def compact(self, spark: SparkSession, stored_sessions: DataFrame) -> DataFrame:
        """Write the current sessions table as a complete new version, record the
        last micro-batch it covers, and read it back."""
        done = committed_batches(spark, f"{self.root}/rate_updates")
        upto = done[-1] if done else -1
        path = write_version(self.sessions(spark, stored_sessions), f"{self.root}/sessions")
        version = int(path.rsplit("=", 1)[1])
        append(spark.createDataFrame([(version, upto)], COMPACTIONS), f"{self.root}/compactions")
        return spark.read.schema(TABLES["sessions"]).parquet(path)
