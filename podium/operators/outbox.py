"""The outbox: outgoing messages stored once, whatever reruns or retries do.

A message's id is a SHA-256 over its kind, run key, recipient, address,
subject and body, so the same message gets the same id in every run. A
write keeps one row per id and appends only ids that the outbox does not
hold yet. The outbox is partitioned by kind and run key; a rerun can only
repeat ids of its own run key, so the existing-id check reads just that
partition. Delivery from the outbox is a separate, at-least-once step.

Messages of erased users leave the outbox by a new complete version next to it,
which all readers and writers use from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, functions as F, types as T

from podium.operators.shares import shares
from podium.sources.snapshots import append, complete_versions, path_exists, read_or_empty, version_path, write_version

OUTBOX_COLUMNS = ["message_id", "kind", "run_key", "user_id", "email", "subject", "body"]
# Declared, so that an empty outbox can be read and run keys such as 07 or a date stay text.
OUTBOX_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c == "user_id" else T.StringType()) for c in OUTBOX_COLUMNS])


def outbox_location(spark, outbox_path: str) -> str:
    """Where the outbox of this name now is: its latest version, if it has any."""
    versions = complete_versions(spark, f"{outbox_path}_versions")
    return version_path(f"{outbox_path}_versions", versions[-1]) if versions else outbox_path


def erase_messages(users: DataFrame, outbox_path: str) -> None:
    """Take all messages to ``users`` (user_id) out of the outbox.

    The older version stays on disk until its owner deletes it.
    """
    spark = users.sparkSession
    location = outbox_location(spark, outbox_path)
    if path_exists(spark, location):
        stored = spark.read.option("mergeSchema", "true").parquet(location)
        kept = stored.withColumns({c: F.col(c).cast("string") for c in ("kind", "run_key")}).join(users, "user_id", "left_anti")
        write_version(kept.select(stored.columns), f"{outbox_path}_versions", partition_by=["kind", "run_key"])


def message_id(kind: Column, run_key: Column, user_id: Column, email: Column,
               subject: Column, body: Column) -> Column:
    """Deterministic message id. JSON keeps fields apart, so no two different
    messages encode the same way."""
    payload = F.to_json(F.struct(kind.alias("kind"), run_key.alias("run_key"), user_id.alias("user_id"),
                                 email.alias("email"), subject.alias("subject"), body.alias("body")))
    return F.sha2(payload, 256)


def with_message_ids(messages: DataFrame, kind: str, run_key: str) -> DataFrame:
    """Add ``kind``, ``run_key`` and ``message_id`` in front of the message columns."""
    rows = messages.withColumn("kind", F.lit(kind)).withColumn("run_key", F.lit(run_key))
    mid = message_id(F.col("kind"), F.col("run_key"), F.col("user_id"), F.col("email"),
                     F.col("subject"), F.col("body"))
    rest = [c for c in messages.columns if c not in ("message_id", "kind", "run_key")]
    return rows.select(mid.alias("message_id"), "kind", "run_key", *rest)


def new_messages(messages: DataFrame, outbox_path: str) -> DataFrame:
    """The messages an append would add: one per id, none the outbox holds.

    The (kind, run key) pairs of a write are a handful of values; they are
    read once and become literal partition filters, so the existing-id
    check lists and reads only those outbox partitions.

    Messages are far larger than the rows they are made from, so they are
    counted and dealt out by id, a fixed share to each task, before a task sorts any.
    """
    spark = messages.sparkSession
    n_tasks = max(spark.sparkContext.defaultParallelism, shares(messages.count()))
    unique = messages.repartition(n_tasks, "message_id").dropDuplicates(["message_id"])
    if not path_exists(spark, outbox_path):
        return unique
    pairs = [(r["kind"], r["run_key"]) for r in messages.select("kind", "run_key").distinct().collect()]
    if not pairs:
        return unique
    wanted = F.lit(False)
    for kind, run_key in pairs:
        wanted = wanted | ((F.col("kind") == F.lit(kind)) & (F.col("run_key") == F.lit(run_key)))
    existing = read_outbox(spark, outbox_path).where(wanted).select("message_id")
    return unique.join(existing, "message_id", "left_anti")


def write_outbox(messages: DataFrame, outbox_path: str) -> int:
    """Append messages that the outbox does not hold yet; return how many.

    ``messages`` carries the outbox columns (``with_message_ids``) and may
    carry more; extra columns are kept in the stored rows. The count is
    observed on the write itself (``DataFrame.observe``), so it costs no
    second pass over the messages.
    """
    observed = Observation("outbox_append")
    new = new_messages(messages, outbox_path).observe(observed, F.count(F.lit(1)).alias("n"))
    append(new, outbox_location(messages.sparkSession, outbox_path), partition_by=["kind", "run_key"])
    return int(observed.get.get("n", 0))


def read_outbox(spark, outbox_path: str, kind: str | None = None, run_key: str | None = None,
                schema: T.StructType = OUTBOX_SCHEMA) -> DataFrame:
    """Read the outbox, optionally one kind and run key (partition-pruned).

    Pass the messages' own ``schema`` to read the columns they carry beyond
    the common ones.
    """
    df = spark.read.schema(schema).parquet(outbox_location(spark, outbox_path))
    if kind is not None:
        df = df.where(F.col("kind") == kind)
    if run_key is not None:
        df = df.where(F.col("run_key") == run_key)
    return df


DELIVERY_STATUS = "message_id string, delivered boolean, detail string"


def deliver(messages: DataFrame, transport) -> DataFrame:
    """Hand messages to a caller's transport in Arrow batches; one status per message.

    ``transport`` receives a pandas DataFrame of messages (``message_id``,
    ``email``, ``subject``, ``body``, ...) and returns a DataFrame with
    ``message_id``, ``delivered`` and ``detail``. It runs inside the tasks,
    so delivery is parallel and the Spark driver never holds the messages.
    Statuses are meant to be appended next to the outbox; a message without
    a delivered status is sent again by the next run (at least once).
    """
    def run(batches):
        for batch in batches:
            yield transport(batch)[["message_id", "delivered", "detail"]]
    return messages.mapInPandas(run, DELIVERY_STATUS)


MOST_OFFERS = 3


def delivery_state(messages: DataFrame, log_path: str, most_offers: int = MOST_OFFERS) -> DataFrame:
    """``messages`` with ``n_offers`` and ``status``, by the answers in the delivery log.

    ``sent`` and ``refused`` are final, and so is ``given_up`` after
    ``most_offers`` offers; all others are ``pending``.
    """
    log = read_or_empty(messages.sparkSession, log_path, DELIVERY_STATUS)
    offers = log.groupBy("message_id").agg(F.count("*").cast("int").alias("n_offers"), F.bool_or("delivered").alias("_sent"),
                                           F.bool_or(F.col("detail") == "refused").alias("_refused"))
    status = (F.when(F.col("_sent"), "sent").when(F.col("_refused"), "refused")
              .when(F.col("n_offers") >= most_offers, "given_up").otherwise("pending"))
    return (messages.join(offers, "message_id", "left").withColumn("status", status)
            .withColumn("n_offers", F.coalesce("n_offers", F.lit(0))).drop("_sent", "_refused"))


def deliver_pending(messages: DataFrame, log_path: str, transport, most_offers: int = MOST_OFFERS) -> None:
    """Offer every pending message once and append the answers to the delivery log.

    ``transport`` also sees ``n_offers``, the earlier offers of a message; it
    answers ``refused`` as detail where another offer is pointless.
    """
    pending = delivery_state(messages, log_path, most_offers).where("status = 'pending'")
    append(deliver(pending, transport), log_path)
