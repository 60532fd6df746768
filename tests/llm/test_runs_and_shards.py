"""Periodic runs against a search over all stretches, and the laws of shuffled shards.

All texts are made up for these tests; some are odd on purpose.
"""

import random
import re
import zlib

import numpy as np
import pytest

from podium.llm import jobs, periodic_runs, shuffled_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """(start, length, period) by comparing words at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive(rng, size):
    words = []
    while len(words) < size:
        period = [rng.choice("abc") * rng.randint(1, 2) for _ in range(rng.choice([1, 2, 3, 7, 16, 17, 18, 33, 40, 70]))]
        words += (period * rng.randint(1, 7))[:rng.randint(1, 400)] + [rng.choice("abc") for _ in range(rng.randint(0, 3))]
    return words


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_a_plain_search(seed):
    rng = random.Random(seed)
    words = repetitive(rng, rng.choice([5, 60, 900, 1500]))
    numbers = np.array([zlib.crc32(w.encode()) for w in words], np.int64)
    got = periodic_runs.find_runs(numbers, len(words))
    assert [(s, e - s, q) for s, e, q in got.tolist()] == plain_runs(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    return [None, "", " \t ", "x", "a a a a a a", "\na b\ta b a b a  b\r", "é é é é é é é 中文", *[
        rng.choice(["", " "]) + rng.choice([" ", "\n"]).join(repetitive(rng, rng.randint(1, 700))) for _ in range(30)],
        "z " * 3000 + " ".join(map(str, range(50))) * 5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, `Slot` string, `a.b` int").repartition(3)


def test_runs_of_documents(docs, texts):
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (got[i].n_words, [tuple(r) for r in got[i].runs]) == (len(words), runs)
        assert got[i].collapsed_text == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_longest_run_of_a_document(spark):
    row = jobs.run_digests(spark.createDataFrame([(1, "b " + "a " * 6 + "b c b c b c b c d d d d d d d d"), (2, None)],
                                                 "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 7, 8, 2, 4000) and row[1][1:6] == (0, None, None, None, None)


def test_shards_hold_every_row_once(docs, texts, scratch):
    rows = shuffled_shards.write_shards(docs, scratch + "/a", shards=5, seed=3, bucket_bytes=2000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.text == texts[r.doc_id] and r["a.b"] == r.doc_id for r in rows)
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1


def test_order_is_random_and_repeatable(spark, scratch):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('x', cast(id % 50 as int)) as text")
    order = lambda rows: [r.doc_id for r in sorted(rows.collect(), key=lambda r: (r.shard, r.slot))]
    first = order(shuffled_shards.write_shards(docs, scratch + "/a", seed=1, bucket_bytes=20_000))
    assert first == order(shuffled_shards.write_shards(docs, scratch + "/b", seed=1, bucket_bytes=20_000))
    assert first != order(shuffled_shards.write_shards(docs, scratch + "/c", seed=2, bucket_bytes=20_000))
    # Neighbours and places say nothing about the order of before.
    assert abs(np.corrcoef(first, np.arange(4000))[0, 1]) < 0.08 and abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.08


def test_repeated_rows_and_empty_tables(spark, scratch):
    schema = "doc_id long, text string"
    same = spark.createDataFrame([(1, "a")] * 9 + [(None, None)] * 2, schema)
    rows = shuffled_shards.write_shards(same, scratch + "/a", shards=2).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(0, i) for i in range(6)] + [(1, i) for i in range(5)]
    empty = spark.createDataFrame([], schema)
    assert shuffled_shards.write_shards(empty, scratch + "/b").collect() == [] == periodic_runs.periodic_runs(empty).collect()
