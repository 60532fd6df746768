"""Training shards in random order, by a two-pass external shuffle.

The first pass scatters rows uniformly over buckets, by a seeded hash; the
number of buckets follows from the size of the table, so that each fits in a
task's memory. The second pass takes one bucket at a time, puts its rows in
random order (Spark's ``shuffle``, a Fisher-Yates shuffle) and writes it. Every
order of the table is then about as likely as any other, yet no task ever holds
more than a few buckets. Shards are equal cuts of that order: their row
counts differ by one at most, however long single texts are.

Everything runs in Spark's own operators, without Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from podium.llm.storage import written

BUCKET_BYTES = 16 << 20
GROUP_BUCKETS = 1024


def text_bytes(text) -> F.Column:
    """UTF-8 bytes of a text, 0 for null, and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _first_places(sizes: DataFrame) -> DataFrame:
    """bucket, first_place: rows of all buckets before. Sums over groups of
    buckets come first, so no task sorts all of them."""
    grouped = sizes.withColumn("span", F.floor(F.col("bucket") / GROUP_BUCKETS))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    spans = grouped.groupBy("span").agg(F.sum("bucket_rows").alias("span_rows")).select(
        "span", F.coalesce(F.sum("span_rows").over(before.orderBy("span")), F.lit(0)).alias("span_start"))
    inside = F.coalesce(F.sum("bucket_rows").over(before.partitionBy("span").orderBy("bucket")), F.lit(0))
    return grouped.join(spans, "span").select("bucket", (F.col("span_start") + inside).alias("first_place"))


def write_shards(docs: DataFrame, target: str, shards: int = 8, seed: int = 0,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows of ``docs`` to ``target/shard=0`` and so on, in random order, and read them back.

    Adds ``shard`` and ``slot`` (the place in the shard, from 0); input columns
    of these names are left out, all others are kept. Shards hold equally many
    rows, or one more. Equal rows each get a slot; rows that are equal in
    ``doc_id`` and text share a bucket, so they should not fill one. Null ids and texts
    are allowed; an empty table gives empty shards. The same seed, table and
    Spark settings give the same order.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    total_bytes = docs.agg(F.sum(text_bytes("text"))).first()[0] or 0
    buckets = total_bytes // bucket_bytes + 1
    keyed = docs.select(F.pmod(key, F.lit(buckets)).alias("bucket"), key.alias("key"), F.struct(*columns).alias("row"))

    sizes = written(keyed.groupBy("bucket").agg(F.count("*").alias("bucket_rows")), "bucket-sizes")
    total_rows = sizes.agg(F.sum("bucket_rows")).first()[0] or 0
    places = _first_places(sizes).repartition(buckets, "bucket")
    scattered = keyed.repartition(buckets, "bucket").join(places, "bucket").sortWithinPartitions("bucket", "key")

    mixed = scattered.groupBy("bucket", "first_place").agg(F.collect_list("row").alias("rows")).select(
        "first_place", F.posexplode(F.shuffle("rows", seed)).alias("nth", "row"))
    dealt = mixed.selectExpr(
        "row", "first_place + nth as place", f"cast((first_place + nth) * {shards} div {max(total_rows, 1)} as int) as shard")
    first_slot = F.expr(f"(shard * {total_rows}L + {shards - 1}) div {shards}")
    dealt = dealt.select("row.*", (F.col("place") - first_slot).alias("slot"), "shard")
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(target)
    return docs.sparkSession.read.schema(dealt.schema).parquet(target)
