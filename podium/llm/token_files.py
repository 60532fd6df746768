"""Token ids in compressed files that decode in parallel.

The ids of all documents, in order of ``doc_id``, are cut into blocks of whole
documents. A block is coded with a range asymmetric numeral system: many
interleaved coders ("lanes") take one id each in turn, so numpy codes a row of
ids at once. All blocks share one table of frequencies, counted over the whole
corpus. Each block carries its own start states, checkpoints from which later
parts decode on their own, and a checksum.

Files: ``blocks`` (Parquet, one row a block) and ``frequencies`` (Parquet, one
row an id, out of 2**SCALE_BITS).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from podium.llm.bpe import ByteBpe, library_encoding, ship_file
from podium.session import fresh_work_dir

SCALE_BITS = 20
LANES = 1024
LOW = np.uint64(1 << 31)  # a state below this takes in the next 32-bit word
BLOCK_IDS = 1 << 19
CHECKPOINT_ROWS = 256


@dataclass
class FrequencyTable:
    """Frequency and running total of every id; an id for each slot of the scale."""

    frequency: np.ndarray
    before: np.ndarray
    id_at: np.ndarray

    @classmethod
    def from_frequencies(cls, frequency: np.ndarray) -> FrequencyTable:
        frequency = frequency.astype(np.uint64)
        return cls(frequency, np.cumsum(frequency) - frequency,
                   np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64)))


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a total of 2**SCALE_BITS; every id that occurs gets at least 1."""
    used = counts > 0
    if used.sum() > 1 << SCALE_BITS:
        raise ValueError("more different ids than the frequency scale can hold")
    if not used.any():
        return counts
    spare = (1 << SCALE_BITS) - int(used.sum())
    share = np.floor(counts * (spare / counts.sum())).astype(np.int64) + used
    share[np.argmax(counts)] += (1 << SCALE_BITS) - share.sum()
    return share


def encode_ids(ids: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, start states, checkpoints) of one block.

    A checkpoint row is the position in ``words`` followed by all states, taken
    before every CHECKPOINT_ROWS-th row of ids but the first.
    """
    states, words, checkpoints, written = np.full(LANES, LOW), [], [], 0
    for start in range((len(ids) - 1) // LANES * LANES if len(ids) else -1, -1, -LANES):
        row = ids[start:start + LANES]
        frequency, state = table.frequency[row], states[:len(row)]
        full = state >= frequency << np.uint64(63 - SCALE_BITS)
        out = state[full]
        words.append(out.astype(np.uint32))
        written += len(out)
        state[full] = out >> np.uint64(32)
        whole, rest = np.divmod(state, frequency)
        states[:len(row)] = (whole << np.uint64(SCALE_BITS)) + rest + table.before[row]
        if start and start // LANES % CHECKPOINT_ROWS == 0:
            checkpoints.append(np.concatenate([[np.uint64(written)], states]))
    points = np.array(checkpoints[::-1], np.uint64).reshape(-1, LANES + 1)
    points[:, 0] = written - points[:, 0]
    return np.concatenate([np.empty(0, np.uint32), *words[::-1]]), states, points


def decode_ids(words: np.ndarray, states: np.ndarray, count: int, table: FrequencyTable) -> np.ndarray:
    """``count`` ids from the states before the first of them and the words that follow."""
    states, ids, at = states.copy(), np.empty(count, np.uint32), 0
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for start in range(0, count, LANES):
        state = states[:min(LANES, count - start)]
        slot = state & mask
        row = table.id_at[slot]
        ids[start:start + len(row)] = row
        state = table.frequency[row] * (state >> np.uint64(SCALE_BITS)) + slot - table.before[row]
        low = np.flatnonzero(state < LOW)
        state[low] = state[low] << np.uint64(32) | words[at:at + len(low)]
        at += len(low)
        states[:len(state)] = state
    return ids


def decode_from(checkpoint: int, words: np.ndarray, checkpoints: np.ndarray, count: int,
                table: FrequencyTable) -> np.ndarray:
    """The ids from checkpoint number ``checkpoint`` to the end of a block of ``count`` ids."""
    point = checkpoints[checkpoint]
    return decode_ids(words[int(point[0]):], point[1:], count - (checkpoint + 1) * CHECKPOINT_ROWS * LANES, table)


@lru_cache(maxsize=2)
def worker_encoding(definition_file: str) -> tiktoken.Encoding:
    with open(SparkFiles.get(definition_file), encoding="utf-8") as file:
        return library_encoding(ByteBpe(file.read()))


def _tokenised(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """part, doc_id and ids (unsigned, 32 bits) of every text, in order of doc_id."""
    name = ship_file(docs, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = worker_encoding(name), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                ids = [np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32(end_id)).tobytes()
                       for text in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(part, pa.int32()), len(ids)), rows.column(0), pa.array(ids, pa.binary())],
                    ["part", "doc_id", "ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, "part int, doc_id long, ids binary")


def _counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs, over all documents; one sum an id reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                found = np.bincount(np.frombuffer(b"".join(batch.column(0)[at:at + 512].to_pylist()), np.uint32))
                totals, found = (totals, found) if len(totals) >= len(found) else (found, totals)
                totals = totals.astype(np.int64)
                totals[:len(found)] += found
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["id", "n"])

    sums = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = sums["id"].to_numpy()
    counts = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.int64)
    counts[ids] = sums["n"].to_numpy()
    return counts


BLOCK_SCHEMA = ("part int, number long, first_doc long, n_ids long, doc_ids binary, lengths binary, words binary, states binary, "
                "checkpoints binary, checksum long")


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to ``folder``.

    A null text counts as empty. A document longer than a block gets a block of
    its own; repeated rows are written as often as they occur.
    """
    spark = docs.sparkSession
    tokens_at = fresh_work_dir(spark, "token-ids")
    _tokenised(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(tokens_at)
    tokens = spark.read.schema("part int, doc_id long, ids binary").parquet(tokens_at)
    frequencies = scaled_frequencies(_counts(tokens))
    spark.createDataFrame(pa.table({"id": np.arange(len(frequencies)), "frequency": frequencies})).coalesce(1).write.parquet(
        f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)  # one number an id of the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable.from_frequencies(shared.value)
        part, held, size, number = None, [], 0, TaskContext.get().partitionId() << 32  # no two blocks share a number
        for batch in batches:
            for row_part, doc_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (row_part != part or size >= BLOCK_IDS or doc_id < held[-1][0]):
                    yield _block(part, number, held, table)
                    held, size, number = [], 0, number + 1
                part = row_part
                held.append((doc_id, ids))
                size += len(ids) // 4
        if held:
            yield _block(part, number, held, table)

    tokens.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks")


def _block(part: int, number: int, held: list[tuple[int, bytes]], table: FrequencyTable) -> pa.RecordBatch:
    packed = b"".join(ids for _, ids in held)
    ids = np.frombuffer(packed, np.uint32)
    words, states, checkpoints = encode_ids(ids, table)
    values = [part, number, held[0][0], len(ids), np.array([d for d, _ in held], np.int64).tobytes(),
              np.array([len(i) // 4 for _, i in held], np.int64).tobytes(), words.tobytes(), states.tobytes(),
              checkpoints.tobytes(), zlib.crc32(packed)]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * 5, pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                      [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and ids of every document in ``folder``.

    ``start`` counts the ids of all documents before it. ``with_ids=False``
    leaves out the ids themselves. A block whose checksum fails stops the read.
    """
    frequencies = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toArrow()["frequency"].to_numpy()
    shared = spark.sparkContext.broadcast(frequencies)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable.from_frequencies(shared.value)
        for batch in batches:
            for block in batch.to_pylist():
                array = lambda name, kind: np.frombuffer(block[name], kind)
                ids = decode_ids(array("words", np.uint32), array("states", np.uint64), block["n_ids"], table)
                packed = ids.tobytes()
                if zlib.crc32(packed) != block["checksum"]:
                    raise ValueError(f"token block {block['part']}/{block['first_doc']} is damaged")
                lengths = array("lengths", np.int64)
                ends = np.cumsum(lengths)
                each = [packed[4 * (end - size):4 * end] for end, size in zip(ends.tolist(), lengths.tolist())]
                fill = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(each))
                yield pa.RecordBatch.from_arrays(
                    [fill(block["number"], pa.int64()),
                     pa.array(array("doc_ids", np.int64)), pa.array(ends - lengths), pa.array(lengths),
                     pa.array([zlib.crc32(i) for i in each], pa.int64()),
                     pa.array(each if with_ids else [None] * len(each), pa.binary())],
                    ["number", "doc_id", "inside", "n_tokens", "ids_crc32", "ids"])

    decoded = blocks.mapInArrow(run, "number long, doc_id long, inside long, n_tokens long, ids_crc32 long, ids binary")
    sizes = blocks.select("part", "number", "first_doc", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each written partition, so the running total fits one task.
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    order = Window.partitionBy("part").orderBy("first_doc", "number")
    starts = sizes.join(parts, "part").select(
        "number",
        (F.col("part_start") + F.coalesce(F.sum("n_ids").over(earlier(order)), F.lit(0))).alias("block_start"))
    columns = ["doc_id", (F.col("block_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"]
    return decoded.join(starts, "number").select(*columns, *["ids"] * with_ids)
