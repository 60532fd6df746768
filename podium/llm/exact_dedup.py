"""Exact deduplication by sorting contents.

Normalised texts are range-partitioned and sorted, so equal texts become
neighbours; each row is then compared in full with the one before it. The sort
key is a text's leading characters, its digest and its identifier: of fixed
size, and fine enough that a text with very many copies spreads over several
partitions. Copies on both sides of a partition border are brought together by
a table of at most two rows a partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from podium.llm.storage import TEXT_ROWS, written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LEAD_CHARS = 24


def _normalised(text: str):
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _sorted_by_content(docs: DataFrame, carried) -> DataFrame:
    """doc_id, text_sha256 and the column ``carried``, in order of normalised text. Nothing else of a row is shuffled."""
    content, order = _normalised("text"), ["lead", "text_sha256", "doc_id"]
    keyed = docs.select("doc_id", F.substring(content, 1, LEAD_CHARS).alias("lead"), F.sha2(content, 256).alias("text_sha256"), carried)
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("lead")


def _starts_run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.BooleanArray]]:
    """Each batch with a flag per row: its content differs from the row before."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        content = batch.column(1)
        head = before is None or content[0].as_py() != before
        rest = pc.not_equal(content[1:], content[:-1])
        yield batch, pa.concat_arrays([pa.array([head]), rest])
        before = content[-1].as_py()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row: the smallest identifier and size of its run of equal contents."""
    part, names = TaskContext.get().partitionId(), ["doc_id", "text_sha256", "keep_id", "run_size", "first", "border", "part"]

    def closed(ids: list[pa.Array], digest: str, border: bool) -> pa.RecordBatch:
        members = pa.concat_arrays(ids)
        same = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(members))
        first = pa.concat_arrays([pa.array([True]), pa.repeat(pa.scalar(False), len(members) - 1)])
        return pa.RecordBatch.from_arrays(
            [members, same(digest, pa.string()), same(members[0].as_py(), pa.int64()), same(len(members), pa.int64()),
             first, same(border, pa.bool_()), same(part, pa.int32())], names)

    held, digest, runs = [], None, 0
    ready: list[pa.RecordBatch] = []
    for batch, starts in _starts_run(batches):
        cuts = [*pc.indices_nonzero(starts).to_pylist(), batch.num_rows]
        held.append(batch.column(0).slice(0, cuts[0]))
        for at, until in zip(cuts, cuts[1:]):
            if digest is not None:
                ready.append(closed(held, digest, runs == 0))
                runs += 1
            held, digest = [batch.column(0).slice(at, until - at)], batch.column(2)[at].as_py()
        if ready:
            yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
            ready = []
    if digest is not None:
        yield closed(held, digest, True)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after replacing every run of ASCII white
    space by one space; a null text counts as empty. Of equal texts, the row
    with the smallest ``doc_id`` stays; of repeated rows with that identifier,
    one. An empty table gives an empty result; extra columns are ignored.
    """
    ordered = _sorted_by_content(docs, _normalised("text").alias("content")).select("doc_id", "content", "text_sha256")
    runs = written(ordered.mapInArrow(
        _runs, "doc_id long, text_sha256 string, keep_id long, run_size long, first boolean, border boolean, part int"),
        "content-runs")
    across = runs.filter("border and first").groupBy("text_sha256").agg(
        F.min(F.struct("keep_id", "part")).alias("owner"), F.sum("run_size").alias("total"))
    joined = runs.join(F.broadcast(across), "text_sha256", "left")  # at most two rows a partition
    return joined.select(
        "doc_id", F.coalesce("owner.keep_id", "keep_id").alias("keep_id"),
        F.coalesce("total", "run_size").alias("group_size"),
        (F.col("first") & (F.col("owner").isNull() | (F.col("part") == F.col("owner.part")))).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` marks as kept, all columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, opening = TaskContext.get().partitionId(), True
        for batch, starts in _starts_run(batches):
            kept = batch.filter(starts)
            if kept.num_rows:
                edge = pa.array([opening, *[False] * (kept.num_rows - 1)])
                opening = False
                yield pa.RecordBatch.from_arrays(
                    [kept.column(3), kept.column(2), edge, pa.repeat(pa.scalar(part, pa.int32()), kept.num_rows)],
                    ["row", "text_sha256", "opening", "part"])

    ordered = _sorted_by_content(docs, row).select(
        "doc_id", _normalised("row.text").alias("content"), "text_sha256", "row")
    schema = ordered.select("row", "text_sha256").schema.add("opening", "boolean").add("part", "integer")
    found = written(ordered.mapInArrow(firsts, schema), "distinct-contents", TEXT_ROWS)
    opening = found.filter("opening").select("text_sha256").distinct()
    owners = found.select("text_sha256", "part").join(F.broadcast(opening), "text_sha256").groupBy("text_sha256").agg(
        F.min("part").alias("owner"))  # one row a partition at most
    return found.join(F.broadcast(owners), "text_sha256", "left").filter("owner is null or owner = part").select("row.*")
