"""A corpus stored as token ids with direct access to every single token.

Ids are kept as directly addressable codes.  An id is cut into bytes, lowest
first; the first bytes of all ids lie in the first level, the second bytes of
the ids that need one in the second level, and so on.  A bitmap per level says
which ids continue, and a rank directory counts the continuing ids before each
block of 512, so the place of an id's next byte is a lookup.  Any token is read
in at most four such steps, whatever stands before it.

The store is a folder with two tables.  ``segments`` holds runs of whole
documents in ascending doc_id order, one row per run with its codes; it is
written uncompressed, so the codes lie on disk as they are used.  ``shards``
gives, per writing task, how many tokens lie before it.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.llm.cluster import ship_package
from lakemart.llm.tokens import slices, word_encoder

BLOCK_BITS = 512
_WORDS = BLOCK_BITS // 64
_STRETCH = 20  # log2 of the tokens in a stretch of the position lookup

SEGMENTS = pa.schema(
    [
        ("shard", pa.int32()),
        ("segment", pa.int32()),
        ("shard_offset", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_ends", pa.list_(pa.int64())),
        ("codes", pa.binary()),
    ]
)
SEGMENTS_DDL = (
    "shard int, segment int, shard_offset bigint, n_tokens bigint, "
    "doc_ids array<bigint>, doc_ends array<bigint>, codes binary"
)
DOCUMENTS_DDL = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids binary"


class AddressableCodes:
    """Unsigned 32-bit ids as levels of bytes with continuation bitmaps and rank directories."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def of(cls, ids: np.ndarray) -> AddressableCodes:
        levels, rest = [], ids.astype(np.uint32)
        while len(rest) or not levels:
            more = rest > 0xFF
            bits = np.zeros(-(-len(rest) // BLOCK_BITS) * BLOCK_BITS, bool)
            bits[: len(rest)] = more
            words = np.packbits(bits, bitorder="little").view("<u8")
            ones = np.bitwise_count(words).reshape(-1, _WORDS).sum(axis=1, dtype=np.uint32)
            levels.append((rest.astype(np.uint8), words, np.cumsum(ones, dtype=np.uint32) - ones))
            rest = rest[more] >> 8
        return cls(levels)

    def to_bytes(self) -> bytes:
        parts = [struct.pack("<I", len(self.levels))]
        for chunks, words, ranks in self.levels:
            parts += [struct.pack("<Q", len(chunks)), chunks.tobytes(), words.tobytes(), ranks.astype("<u4").tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> AddressableCodes:
        (depth,), at, levels = struct.unpack_from("<I", data), 4, []
        for _ in range(depth):
            (n,), at = struct.unpack_from("<Q", data, at), at + 8
            blocks = -(-n // BLOCK_BITS)
            chunks = np.frombuffer(data, np.uint8, n, at)
            words = np.frombuffer(data, "<u8", blocks * _WORDS, at + n)
            ranks = np.frombuffer(data, "<u4", blocks, at + n + blocks * _WORDS * 8)
            levels.append((chunks, words, ranks))
            at += n + blocks * (_WORDS * 8 + 4)
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The ids at any positions, each found without decoding its neighbours."""
        where = np.asarray(positions, np.int64)
        out, left = np.zeros(len(where), np.uint32), np.arange(len(where))
        for level, (chunks, words, ranks) in enumerate(self.levels):
            out[left] |= chunks[where].astype(np.uint32) << np.uint32(8 * level)
            word, bit = where >> 6, (where & 63).astype(np.uint64)
            more = (words[word] >> bit) & np.uint64(1) == 1
            left, where, word, bit = left[more], where[more], word[more], bit[more]
            if not len(left):
                break
            before = ranks[where // BLOCK_BITS].astype(np.int64)
            first = where // BLOCK_BITS * _WORDS
            for k in range(_WORDS):  # whole words of the block before the position's own word
                before += np.where(first + k < word, np.bitwise_count(words[first + k]), 0)
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            where = before + np.bitwise_count(below)
        return out

    def all(self) -> np.ndarray:
        """Every id in order."""
        out = np.zeros(0, np.uint32)
        for chunks, words, _ in reversed(self.levels):
            more = np.unpackbits(words.view(np.uint8), count=len(chunks), bitorder="little").astype(bool)
            ids = chunks.astype(np.uint32)
            ids[more] |= out << np.uint32(8)
            out = ids
        return out


def _encode_segments(tokenizer_file: str, end_id: int, segment_tokens: int):
    def run(batches):
        encoder, shard = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        segment, written = 0, 0
        doc_ids, lengths, pieces, held = [], [], [], 0

        def row():
            ids = np.concatenate(pieces)
            return pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "segment": segment,
                        "shard_offset": written,
                        "n_tokens": len(ids),
                        "doc_ids": doc_ids,
                        "doc_ends": np.cumsum(np.concatenate(lengths)).tolist(),
                        "codes": AddressableCodes.of(ids).to_bytes(),
                    }
                ],
                schema=SEGMENTS,
            )

        for batch in batches:
            for part in slices(batch, "text", most_bytes=2 * segment_tokens):
                ids, ends = encoder.encode(part.column("text"))
                pieces.append(np.insert(ids, ends, end_id))
                lengths.append(np.diff(ends, prepend=0) + 1)
                doc_ids += part.column("doc_id").to_pylist()
                held += len(pieces[-1])
                if held >= segment_tokens:
                    yield row()
                    segment, written = segment + 1, written + held
                    doc_ids, lengths, pieces, held = [], [], [], 0
        if held:
            yield row()

    return run


def write_token_store(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, segment_tokens: int = 1 << 20
) -> None:
    """Encode ``text`` and store the ids by ascending ``doc_id``, each document closed by ``end_id``.

    A null or empty text has the end id only.  Rows with one doc_id keep all
    their texts, in the order of the texts; a null doc_id comes first.  Other
    columns are not stored.  An empty frame gives an empty store.  A segment
    takes whole documents until it holds ``segment_tokens``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    segments = ordered.mapInArrow(_encode_segments(tokenizer_file, end_id, segment_tokens), SEGMENTS_DDL)
    segments.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(
        f"{folder}/segments"
    )
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    totals = read_segments(spark, folder).groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    totals.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start")).write.parquet(f"{folder}/shards")


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_DDL).parquet(f"{folder}/segments")


def _with_starts(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Replace the offset within a shard by the offset within the store."""
    shards = spark.read.schema("shard int, shard_start bigint").parquet(f"{folder}/shards")
    start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
    return rows.join(shards, "shard").select("doc_id", start, *[c for c in rows.columns[3:]])


def _read_documents(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = AddressableCodes.from_bytes(row["codes"]).all()
            ends = np.array(row["doc_ends"], np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(np.full(len(ends), row["shard"], np.int32)),
                    pa.array(starts + row["shard_offset"]),
                    pa.array(ends - starts),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ],
                names=["doc_id", "shard", "shard_offset", "n_tokens", "ids"],
            )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: doc_id, start (tokens before it), n_tokens and its ids (little-endian, 32 bits each)."""
    ship_package(spark)
    return _with_starts(spark, folder, read_segments(spark, folder).mapInArrow(_read_documents, DOCUMENTS_DDL))


def _read_tokens(batches):
    for batch in batches:
        for row in batch.to_pylist():
            positions = np.array(row["positions"], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(positions + row["first"]),
                    pa.array(AddressableCodes.from_bytes(row["codes"]).at(positions).astype(np.int64)),
                ],
                names=["position", "token_id"],
            )


def read_tokens(spark: SparkSession, folder: str, positions: DataFrame) -> DataFrame:
    """The token ids at the given store-wide ``position`` values; positions outside the store give no row.

    The wanted positions are gathered by segment, and each segment is asked for
    those tokens only.
    """
    ship_package(spark)
    shards = spark.read.schema("shard int, shard_start bigint").parquet(f"{folder}/shards")
    segments = read_segments(spark, folder).join(shards, "shard")
    segments = segments.withColumn("first", F.col("shard_start") + F.col("shard_offset"))
    # positions meet segments by stretches of equal size, of which a segment touches only a few
    last = F.col("first") + F.col("n_tokens") - 1
    touched = F.explode(F.sequence(F.shiftright("first", _STRETCH), F.shiftright(last, _STRETCH)))
    bounds = segments.select("shard", "segment", "first", "n_tokens", touched.alias("stretch"))
    wanted = positions.select(F.col("position").cast("bigint").alias("position")).distinct()
    wanted = wanted.withColumn("stretch", F.shiftright("position", _STRETCH))
    inside = (F.col("position") >= F.col("first")) & (F.col("position") < F.col("first") + F.col("n_tokens"))
    found = wanted.join(bounds, "stretch").where(inside).groupBy("shard", "segment").agg(
        F.collect_list(F.col("position") - F.col("first")).alias("positions")
    )
    rows = segments.join(found, ["shard", "segment"]).select("first", "positions", "codes")
    return rows.mapInArrow(_read_tokens, "position bigint, token_id bigint")
