"""Store documents as token ids in compact files, and read them back.

Ids are numbered anew by how often the corpus uses them, so frequent ones are small numbers.  A number takes one to four
bytes; the lengths of four numbers share a control byte, and control bytes lie apart from the data.  Reading looks the
lengths up in a table of all control bytes, so numpy decodes a whole block at once.

Files are Parquet, which Spark commits as a whole.  A folder holds ``blocks`` (documents in order of their ids, each block
with its ids, lengths, control and data bytes), ``parts`` (how many tokens come before each sorted part) and ``ranks``.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aistrail.config import scratch_path
from aistrail.llm.text import documents, text_column, tokenizer_file
from aistrail.llm.tokens import byte_letters, load_tokenizer
from aistrail.operators.joins import join_small
from aistrail.sources.tables import stored

END_ID = 2
BLOCK_TOKENS = 1_000_000
# White space in byte-level vocabularies' sense (the Unicode property); no token reaches across the start of a run of it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# A line break, common Latin letters and the ASCII marks after them are each split no further before they are merged.
PLAIN_PIECE = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
MOST_PIECES = 600_000  # about 100 MB
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1  # of four numbers, for every control byte


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit numbers."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack_numbers`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    numbers = np.zeros((count, 4), np.uint8)
    numbers[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return numbers.view("<u4").ravel()


def id_width(vocabulary: bytes) -> str:
    """The smallest number type that holds every id of a vocabulary."""
    return "<u2" if load_tokenizer(vocabulary).get_vocab_size() <= 2**16 else "<u4"


class PieceIds(dict):
    """The ids of each distinct piece as bytes, encoded when first met.

    When it holds too many, it starts anew, but keeps those held until then as ``before``, so that pieces in use are not
    encoded again.
    """

    def __init__(self, vocabulary: bytes, width: str):
        super().__init__()
        self.tokenizer, self.type, self.letters = load_tokenizer(vocabulary), np.dtype(width).char, byte_letters()
        self.merge, self.before = self.tokenizer.model.tokenize, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_PIECES:
            self.before = dict(self)
            self.clear()
        self[piece] = found = self.before.get(piece) or self.encoded(piece)
        return found

    def encoded(self, piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalpha() and piece[0] == " ":  # the most common kind
            return array(self.type, [token.id for token in self.merge(self.letters[32] + piece[1:])]).tobytes()
        if not (plain := PLAIN_PIECE.fullmatch(piece)):
            return array(self.type, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        line, word, marks = plain.groups()
        if not (found := self.get(word)):  # often met without marks before
            ids = [token.id for token in self.merge(word.encode().decode("latin-1").translate(self.letters))]
            found = array(self.type, ids).tobytes()
        return self[line] + found + self[marks] if line or marks else found


def encode_documents(docs: DataFrame, vocabulary: bytes, end_id: int, width: str) -> DataFrame:
    """``doc_id`` and ``tokens``, the ids of the text and the end id, each as a number of this width."""

    def setup():
        ids, end = PieceIds(vocabulary, width), np.array([end_id], width).tobytes()
        return lambda text: (b"".join([*map(ids.__getitem__, PIECE.findall(text)), end]),)

    tokens = text_column(setup, "tokens binary")
    return docs.select("doc_id", tokens("text").alias("encoded")).select("doc_id", "encoded.tokens")


def ranked_ids(encoded: DataFrame, width: str) -> list[int]:
    """All ids in use, most frequent first, ties by id; at most one per entry of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for tokens in batch.column(0):
                found = np.bincount(np.frombuffer(tokens.as_buffer(), width), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "uses"])

    counts = encoded.select("tokens").mapInArrow(count, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    return [row["id"] for row in counts.orderBy(F.desc("uses"), "id").collect()]


def packed_blocks(encoded: DataFrame, ranks: np.ndarray, width: str) -> DataFrame:
    """Sorted documents as blocks of about a million tokens; a longer document has a block of its own.

    ``part`` numbers the sorted parts in order, ``start`` counts the tokens before a block in its part.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, waiting, size = None, 0, [], 0

        def block() -> pa.RecordBatch:
            parts = [np.frombuffer(tokens.as_buffer(), width) for _, tokens in waiting]
            control, data = pack_numbers(ranks[np.concatenate(parts)])
            row = {"part": part, "start": start, "doc_ids": [doc_id.as_py() for doc_id, _ in waiting],
                   "lengths": list(map(len, parts)), "control": control, "data": data}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            schema = pa.schema([
                ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(batch.schema.field(1).type)),
                ("lengths", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])
            part = batch.column(0)[0].as_py() if len(batch) else part
            for doc_id, tokens in zip(batch.column(1), batch.column(2)):
                count = len(tokens.as_buffer()) // np.dtype(width).itemsize
                if waiting and size + count > BLOCK_TOKENS:
                    yield block()
                    start, waiting, size = start + size, [], 0
                waiting.append((doc_id, tokens))
                size += count
        if waiting:
            yield block()

    order = [F.col("doc_id"), F.xxhash64("tokens")]  # short keys, since Spark samples them to find the ranges
    in_order = encoded.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = in_order.select(F.spark_partition_id().alias("part"), "doc_id", "tokens")
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"part int, start long, doc_ids array<{id_type}>, lengths array<long>, control binary, data binary")


def write_token_files(docs: DataFrame, folder: str, vocabulary: bytes, end_id: int = END_ID) -> None:
    """Encode all documents and write them to a new folder in ascending order of ``doc_id``.

    ``end_id`` closes every document.  Special strings inside a text become their ids, as the library does by default.  A
    null text counts as empty.  Rows without id come first; rows that share an id follow each other.  Other columns are
    ignored.  No documents give empty files.
    """
    spark, width = docs.sparkSession, id_width(vocabulary)
    encoded = stored(encode_documents(docs, vocabulary, end_id, width), "encoded-documents")
    ids = ranked_ids(encoded, width)
    ranks = np.zeros(max(ids, default=0) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))
    packed_blocks(encoded, ranks, width).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    spark.createDataFrame([(ids,)], "ids array<int>").write.parquet(f"{folder}/ranks")
    parts = spark.read.parquet(f"{folder}/blocks").select("part", F.expr("aggregate(lengths, 0L, (a, b) -> a + b)").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per part
    parts = parts.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    parts.write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder: ``doc_id``, ``start`` (the tokens of all documents before it) and ``tokens``.

    ``tokens`` holds the ids as unsigned 32-bit numbers, lowest byte first.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    ids = np.array(spark.read.parquet(f"{folder}/ranks").first()["ids"], "<u4")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, lengths, control, data, start in zip(*batch.columns):
                ends = np.cumsum(lengths.values.to_numpy())
                tokens = ids[unpack_numbers(control.as_py(), data.as_py(), int(ends[-1]))]
                offsets = np.concatenate(([0], ends))
                places = pa.py_buffer((offsets * 4).astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), len(ends), [None, places, pa.py_buffer(tokens)])
                starts = pa.array(offsets[:-1] + start.as_py())
                yield pa.RecordBatch.from_arrays([doc_ids.values, starts, texts], names=["doc_id", "start", "tokens"])

    placed = join_small(blocks, spark.read.parquet(f"{folder}/parts"), "part")
    rows = placed.select("doc_ids", "lengths", "control", "data", F.col("start") + F.col("before"))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return rows.mapInArrow(unpack, f"doc_id {id_type}, start long, tokens binary")


def document_token_places(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the files written from the ``documents`` table, and their checksum."""
    folder = scratch_path(spark, "token-files")
    write_token_files(documents(spark, tables_dir), folder, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    tokens = F.col("tokens")
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length(tokens) / 4).cast("long").alias("n_tokens"), F.crc32(tokens).alias("ids_crc32"))
