"""Byte-level BPE encoding and decoding as bounded-lookahead streams.

A merge list fixes how far text to the right can still change a token on the
left. ``sufficient_lookahead`` computes that distance; the encoder then emits
every token that ends at least so far before the end of what it has read, and
keeps only the rest. Memory therefore depends on the merge list, not on the
length of a word or text. Decoding turns token bytes into text with an
incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

# How byte-level vocabularies split text before merging: contractions, then
# letters, digits or other signs with one leading space, then white space.
PRETOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

CACHE_ENTRIES = 400_000
ROWS = 256


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes of right context after which a token can no longer change.

    Compare a text with a longer one that it begins. Their symbols agree up to
    some point, which moves left only when a merge (x, y) joins the agreed
    symbol x with a y that just one of the two has there; it then moves by
    len(x). Merges apply in list order, so these moves use ever later merges,
    and each y begins with the x of the move before. The longest such chain
    bounds how far the difference can travel.
    """
    farthest: dict[bytes, int] = {}
    longest = 0
    for left, right in merges:
        before = max((farthest.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach = before + len(left)
        longest = max(longest, reach)
        if reach > farthest.get(left, 0):
            farthest[left] = reach
    return longest


class ByteBpe:
    """A byte-level BPE vocabulary read from a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        vocabulary = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.token_bytes = {i: as_bytes(t) for t, i in vocabulary.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        ids = {b: i for i, b in self.token_bytes.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parsed["model"]["merges"]]
        merges = [(as_bytes(a), as_bytes(b)) for a, b in pairs]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.joined = [ids[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.window = 4 * self.lookahead

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of ``piece`` when nothing follows it."""
        parts = [self.byte_ids[b] for b in piece]
        rank_of, never = self.ranks.get, len(self.joined)
        ranks = [rank_of(pair, never) for pair in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == never:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [self.joined[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), never)
        return parts

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one pretoken that arrives in chunks.

        At most ``window`` bytes and one chunk are held at a time.
        """
        held = b""
        for chunk in chunks:
            held += chunk
            while len(held) > self.window:
                stable = self.window - self.lookahead
                done = 0
                for token in self.merge(held[:self.window]):
                    size = len(self.token_bytes[token])
                    if done + size > stable:
                        break
                    done += size
                    yield token
                held = held[done:]
        yield from self.merge(held)

    def encode_piece(self, pretoken: str) -> Iterable[int]:
        """Token ids of one pretoken of any length."""
        piece = pretoken.encode()
        if len(piece) <= self.window:
            return self.merge(piece)
        return self.stream(piece[at:at + self.window] for at in range(0, len(piece), self.window))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of a token stream, piece by piece.

        A character split over tokens is held until its last byte arrives;
        bytes that form no character become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for token in ids:
            yield machine.decode(self.token_bytes[token])
        yield machine.decode(b"", True)


class _Memo(dict):
    """Results of ``compute``, forgetting what was not asked for lately.

    When full, its entries become the old generation, and those met again move
    back. It never holds more than twice ``entries``.
    """

    def __init__(self, compute: Callable[[str], bytes], entries: int):
        super().__init__()
        self.compute, self.entries, self.old = compute, entries, {}

    def __missing__(self, key: str) -> bytes:
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) > 64:
            return value
        if len(self) >= self.entries:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """Encodes whole texts, remembering the ids of words met before.

    No pretoken spans a change from a sign to white space, so a text can be
    encoded word by word, each with its leading space. Only where white space
    runs on across such a cut is the text split by the full pattern instead.
    """

    PATTERN = regex.compile(PRETOKENS)
    RUNS_ON = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, encode_piece: Callable[[str], Iterable[int]], special: dict[str, int],
                 entries: int = CACHE_ENTRIES):
        self.pieces = _Memo(lambda piece: array("I", encode_piece(piece)).tobytes(), entries)
        self.spaced = _Memo(lambda word: self._split(" " + word), entries)
        self.special = special
        self.special_pattern = regex.compile("|".join(map(regex.escape, special))) if special else None

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return self._plain(text)
        packed, at = [], 0
        for match in self.special_pattern.finditer(text):
            packed += [self._plain(text[at:match.start()]), self.special[match[0]].to_bytes(4, sys.byteorder)]
            at = match.end()
        return b"".join([*packed, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        if not text or self.RUNS_ON.search(text):
            return self._split(text)
        first, *words = text.split(" ")
        return self._split(first) + b"".join(map(self.spaced.__getitem__, words))

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.PATTERN.findall(text)))


def text_encoder(bpe: ByteBpe) -> Callable[[str], bytes]:
    """A function from a text to its ids (little-endian, 32 bits) that keeps nothing of the texts it met."""
    encoding, patient = library_encoding(bpe), TextEncoder(bpe.encode_piece, bpe.special)

    def encode(text: str) -> bytes:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # the library gives up on very long white space
            return patient.encode(text)

    return encode


def library_encoding(bpe: ByteBpe) -> tiktoken.Encoding:
    special = set(bpe.special.values())
    return tiktoken.Encoding("corpus", pat_str=PRETOKENS, special_tokens=bpe.special, mergeable_ranks={
        token: i for i, token in bpe.token_bytes.items() if i not in special})


@lru_cache(maxsize=2)
def _worker_codec(definition_file: str) -> tuple[Callable[[str], bytes], list[bytes]]:
    """One encoder and the bytes of every token per worker process, shared by its tasks."""
    with open(SparkFiles.get(definition_file), encoding="utf-8") as file:
        bpe = ByteBpe(file.read())
    return text_encoder(bpe), [bpe.token_bytes.get(i, b"") for i in range(max(bpe.token_bytes) + 1)]


def ship_file(docs: DataFrame, path: str) -> str:
    """Send a vocabulary file to the executors; return its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id``, ``ids`` (token ids as little-endian unsigned 32-bit
    integers), ``decoded`` (text) and ``intact`` (the text came back as it was).
    A null text is an empty one: no ids, and
    an empty text back. Repeated rows each give a row; extra columns are
    ignored; an empty table gives an empty result. White space and special
    tokens written out in a text are encoded as the vocabulary file says.
    """
    name = ship_file(docs, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, table = _worker_codec(name)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                texts = [text or "" for text in rows.column(1).to_pylist()]
                ids = [encode(text) for text in texts]
                decoded = [decode_packed(packed, table) for packed in ids]
                intact = [a == b for a, b in zip(texts, decoded)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string()), pa.array(intact, pa.bool_())],
                    ["doc_id", "ids", "decoded", "intact"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string, intact boolean")


def decode_packed(packed: bytes, table: list[bytes], step: int = 1 << 16) -> str:
    """Text of packed token ids, decoded ``step`` tokens at a time."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    numbers = memoryview(packed).cast("I")
    pieces = [machine.decode(b"".join(map(table.__getitem__, numbers[at:at + step])))
              for at in range(0, len(numbers), step)]
    return "".join([*pieces, machine.decode(b"", True)])


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: number of tokens and SHA-256 of ids and decoded text."""
    coded = encode_documents(docs, tokenizer_file)
    return coded.select(
        "doc_id", F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
