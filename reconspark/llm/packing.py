"""Packing of documents into training sequences of fixed length by bounded-space best fit.

Documents become token ids, longer ones are cut into pieces of a sequence's
length, and each piece joins the open sequence that it fills best.  A packer
keeps a fixed number of sequences open; when one more is needed, the fullest
is closed.  Its memory is therefore fixed, however many pieces pass through.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconspark.llm.staging import staged

SEQUENCE_LENGTH = 2048
OPEN_SEQUENCES = 4096
# Pieces that arrive by falling length before the next such wave begins; their sequences fit among the open ones.
WAVE_PIECES = 8192
# Pieces that one packer takes; more pieces mean more packers, each leaving a few sequences unfilled.
PIECES_PER_PACKER = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit integers, remembering the ids of words.

    Sound for tokenizers that lower-case, treat white space as a word end and
    drop it, and keep letters apart from punctuation: there a text's ids are
    those of its words in a row, and ``Word,`` has the ids of ``word`` and ``,``.
    """

    def __init__(self, path: str, remembered: int = 1_000_000, longest: int = 64):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.remembered, self.longest = remembered, longest

    def _encode(self, text: str) -> bytes:
        return _packed_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn(self, word: bytes) -> bytes:
        core = word.rstrip(b".,;:!?")
        if core.isalpha():  # ASCII letters: the vocabulary can be asked directly
            ids = self.known.get(low := core.lower())
            if ids is None:
                ids = self.known[low] = _packed_ids([t.id for t in self.tokenizer.model.tokenize(low.decode())])
            if tail := word[len(core):]:
                ids += self.known.get(tail) or self.known.setdefault(tail, self._encode(tail.decode()))
        else:
            ids = self._encode(word.decode())
        self.known[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if len(self.known) > self.remembered:
            self.known.clear()
        words = text.encode().split()
        if max(map(len, words), default=0) > self.longest:
            return self._encode(text)
        known, learn = self.known.get, self._learn
        return b"".join([known(w) or learn(w) for w in words])


def _packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that they share what it remembers."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token ids, ended by ``end_id`` and cut into pieces of at most ``length`` ids.

    Columns ``doc_id, piece, start, length, ids``; ``ids`` are little-endian
    32-bit integers.  A null or empty text is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_path), _packed_ids([end_id])
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                rows += [(doc_id, i, at // 4, len(part := ids[at:at + 4 * length]) // 4, part)
                         for i, at in enumerate(range(0, len(ids), 4 * length))]
            for at in range(0, len(rows), 2000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + 2000]), schema, strict=True)], schema=schema)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(cut, PIECES)


class BestFit:
    """Bounded-space best fit: ``place(length)`` gives the piece's sequence number and offset."""

    def __init__(self, capacity: int, open_sequences: int):
        self.capacity, self.most = capacity, open_sequences
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.levels = 0  # bit s is set when an open sequence has s free places
        self.open = self.count = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.levels ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.levels >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.count
            self.count += 1
        left = space - length
        if left:
            if self.open == self.most:
                self._take((self.levels & -self.levels).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.levels |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def _packer(capacity: int, open_sequences: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = BestFit(capacity, open_sequences)
        for batch in batches:
            if not batch.num_rows:
                continue
            first = batch.column("packer")[0].as_py() << 40
            places = np.array([fit.place(n) for n in batch.column("length").to_pylist()], np.int64)
            kept = [n for n in batch.schema.names if n != "packer"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(places[:, 0] + first), pa.array(places[:, 1])],
                names=[*kept, "sequence_id", "offset"])

    return pack


def pack_pieces(pieces: DataFrame, n_pieces: int, capacity: int = SEQUENCE_LENGTH,
                open_sequences: int = OPEN_SEQUENCES, pieces_per_packer: int = PIECES_PER_PACKER) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence each piece is in, and where.

    Needs ``doc_id, piece, length`` with lengths of 1 to ``capacity``; other
    columns pass through.  A hash deals the pieces out to packers and waves,
    and each wave arrives longest piece first, so that short pieces fill what
    long ones left.  A repeated task sees the same order again.
    """
    packers = max(1, -(-n_pieces // pieces_per_packer))
    waves = max(1, n_pieces // (packers * WAVE_PIECES))
    dealt = (
        pieces.withColumn("_mixed", F.xxhash64("doc_id", "piece", "start"))
        .repartition(packers, "_mixed")
        .sortWithinPartitions(F.pmod(F.xxhash64("_mixed"), F.lit(waves)), F.desc("length"), "_mixed")
        .drop("_mixed")
        .withColumn("packer", F.spark_partition_id().cast("long"))
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(_packer(capacity, open_sequences), f"{schema}, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The word-piece vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Training sequences as rows of pieces: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    Packers see the lengths only; token ids, the bulk of the data, join the
    places found for them afterwards.
    """
    pieces = staged(token_pieces(docs, tokenizer_path or default_tokenizer())
                    .withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    places = staged(pack_pieces(pieces.drop("ids"), pieces.count()).select("row", "sequence_id", "offset"), "piece-places")
    return pieces.join(places, "row").drop("row")


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place and checksum of every piece of every document in the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs, tokenizer_path or default_tokenizer())
    summed = staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "piece-sums")
    return pack_pieces(summed, summed.count()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
