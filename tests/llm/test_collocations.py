"""Collocations against counts of every phrase, on texts made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from podium.llm import collocations, phrase_trie


def plain_collocations(rows, max_words, min_count, covered, top):
    seen, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    seen[lang, tuple(words[i:i + size])] += 1
    often = {key: a for key, a in seen.items() if len(key[1]) > 1 and a >= min_count}
    hidden = {(lang, p[i:i + n]) for (lang, p), a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
              if 100 * a >= covered * seen[lang, p[i:i + n]]}
    found = {}
    for (lang, p), a in often.items():
        if (lang, p) not in hidden:
            cuts = [(1000000 * a * a // (seen[lang, p[:k]] * seen[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), seen[lang, p[:k]], seen[lang, p[k:]]))
    return [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for lang, rows in sorted(found.items())
            for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]


def made_up_rows():
    rng = random.Random(4)
    vocabulary = ["the", "The", "of", "a", "new", "york", "city", "é", "中文", "über", "x" * 60, "to be", "ny"]
    rows = [("en", None), (None, ""), (None, " \t,.!\n"), ("en", "word"), ("e\nn", "a b " * 20)]
    for i in range(120):
        words = [rng.choice(vocabulary) + rng.choice(["", "", "", "", ",", ".", "!\n", "\t", "  "]) for _ in range(rng.randint(1, 80))]
        rows.append((rng.choice(["en", "de", None, "und"]), " ".join(words)))
    return rows + [("en", "new york city " * 400)] * 2


@pytest.mark.parametrize("max_words, top, trie_bytes", [(3, 2000, 1 << 20), (4, 7, 300), (2, 5, 100)])
def test_collocations_equal_plain_counts(spark, max_words, top, trie_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, l, 1) for l, t in rows], "text string, lang string, phrase int").repartition(4)
    got = collocations.collocations(docs, max_words, 10, 50, top, trie_bytes).orderBy("lang", "rank").collect()
    want = plain_collocations(rows, max_words, 10, 50, top)
    assert len(want) > 10 and sorted(map(tuple, got)) == sorted(want)


def test_no_phrase(spark):
    docs = spark.createDataFrame([(1, "one two", "en")], "doc_id long, text string, lang string")
    assert collocations.collocations(docs).collect() == [] == collocations.collocations(docs.limit(0)).collect()


def test_trie_knows_its_keys_and_no_others():
    rng = random.Random(1)
    keys = sorted({bytes(rng.choices(range(1, 256) if i % 2 else b"ab", k=rng.randint(1, 9))) for i in range(5000)})
    bounds = np.append(0, np.cumsum([len(k) for k in keys]))
    trie = phrase_trie.build_trie(np.frombuffer(b"".join(keys), np.uint8), bounds)
    assert [trie.key[trie.state_after(k)] for k in keys] == list(range(len(keys)))
    for key in keys:
        other = key[:-1] + bytes([key[-1] ^ 1 or 7])
        state = trie.state_after(other)
        assert (other in keys) == (state != phrase_trie.NONE and trie.key[state] != phrase_trie.NONE)


def test_texts_are_read_as_often_for_many_phrases(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(f"w{i} v{i} u{i} " * 12, "en") for i in range(300)], "text string, lang string")
    found = collocations.collocations(docs.mapInArrow(counted, docs.schema), 3, 10, 50, 2000, 100).count()
    assert found == 900 and read.value == 3 * 300
