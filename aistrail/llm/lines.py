"""Drop lines that other documents hold too, such as licences, menus and copied passages.

The distinct hashes of repeated lines are dealt into shards, one for each block of documents.  A shard is a minimal
perfect hash over its lines with plain arrays beside it: a fingerprint, the number of documents and the document that
keeps the line.  Documents probe the arrays of their shard; lines are never joined with lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aistrail.llm.blocks import with_block
from aistrail.llm.text import WHITE_SPACE, documents

LEAST_CHARS = 10
BLOCK_BYTES = 16_000_000


def line_hashes(text: str) -> np.ndarray:
    """A row of two 64-bit hashes for each line; zeros for lines too short to count.

    Lines are compared without white space at their ends and with A to Z in lower case.
    """
    keys = (line.strip(WHITE_SPACE) for line in text.split("\n"))
    short = bytes(16)
    found = [xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= LEAST_CHARS else short for key in keys]
    return np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2)


class PerfectHash:
    """Gives each of n distinct 128-bit keys its own number below n, in a few bits a key.

    Every level has two slots a key.  Keys alone in their slot settle there, the others go on to the next level;
    a key's number is the count of settled slots before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        settled = 0
        while len(keys):
            slots = self._slots(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(slots, minlength=2 * len(keys)) == 1
            self.levels.append((alone, (settled + np.cumsum(alone) - 1).astype(np.int32)))
            settled += int(alone.sum())
            keys = keys[~alone[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] + np.uint64(2 * level + 1) * keys[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys that were not among those hashed."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (alone, number) in enumerate(self.levels):
            slots = self._slots(keys[left], level, len(alone))
            found[left[alone[slots]]] = number[slots[alone[slots]]]
            left = left[~alone[slots]]
        return found


class LineShard:
    """The repeated lines of one block of documents, in arrays behind a perfect hash."""

    def __init__(self, keys: np.ndarray, documents: np.ndarray, keepers: np.ndarray):
        self.hash = PerfectHash(keys)
        order = np.argsort(self.hash.numbers(keys))
        self.fingerprints, self.documents, self.keepers = keys[order, 1], documents[order].astype(np.uint32), keepers[order]

    def repeated_elsewhere(self, keys: np.ndarray, document: int) -> np.ndarray:
        """Which of a document's lines another document keeps."""
        if not len(self.keepers):
            return np.zeros(len(keys), bool)
        number = self.hash.numbers(keys)
        known = (number >= 0) & (self.fingerprints[number] == keys[:, 1])
        return known & (self.documents[number] > 1) & (self.keepers[number] != document)


def _as_keys(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[name].to_numpy().view(np.uint64) for name in ("high", "low")])


def repeated_lines(docs: DataFrame, block: str) -> DataFrame:
    """Lines found in two documents or more, once for each block that holds them.

    Columns: the block, the line's hashes ``high`` and ``low``, ``documents`` and ``keeper``, the smallest id.
    """

    def distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, doc_id, texts = batch.columns
            keys = [np.unique(line_hashes(text or ""), axis=0) for text in texts.to_pylist()]
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            keys = np.concatenate(keys).view(np.int64) if keys else np.zeros((0, 2), np.int64)
            rows, keys = rows[keys.any(axis=1)], keys[keys.any(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [number.take(pa.array(rows)), doc_id.take(pa.array(rows)), pa.array(keys[:, 0]), pa.array(keys[:, 1])],
                names=["block", "doc_id", "high", "low"],
            )

    rows = docs.select(F.col(block).alias("block"), F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    lines = rows.mapInArrow(distinct_lines, "block int, doc_id long, high long, low long")
    in_block = lines.groupBy("high", "low", "block").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("documents")
    )
    everywhere = in_block.groupBy("high", "low").agg(
        F.min("first").alias("keeper"), F.max("last").alias("last"), F.sum("documents").alias("documents"),
        F.collect_list("block").alias("blocks"),
    )
    repeated = everywhere.where("keeper <> last")
    return repeated.select(F.explode("blocks").alias("block"), "high", "low", "documents", "keeper")


def drop_repeated_lines(docs: DataFrame, counts: bool = False) -> DataFrame:
    """The documents without the lines that a document with a smaller id holds too.

    Of each line of ten characters or more found in two documents or more, only the smallest ``doc_id`` keeps its
    copies; all other lines stay as they are.  All columns stay; with ``counts`` the columns ``n_lines`` (before)
    and ``n_dropped`` are added, in place of any that have these names.  A null text stays null and counts as one empty line.  Rows without id are left
    alone.  Repeated rows of one document count as one and are treated alike.
    """
    docs = docs.drop("n_lines", "n_dropped") if counts else docs
    blocked, block = with_block(docs, BLOCK_BYTES)
    place = docs.columns.index("text")

    def probe(texts: pa.Table, lines: pa.Table) -> pa.Table:
        shard = LineShard(_as_keys(lines), lines["documents"].to_numpy(), lines["keeper"].to_numpy())
        kept, n_lines, n_dropped = [], [], []
        for doc_id, text in zip(texts["doc_id"], texts["text"]):
            doc_id, text = doc_id.as_py(), text.as_py()
            keys = line_hashes(text or "")
            drop = shard.repeated_elsewhere(keys, doc_id) if doc_id is not None else np.zeros(len(keys), bool)
            if drop.any():
                text = "\n".join(line for line, gone in zip(text.split("\n"), drop) if not gone)
            kept.append(text)
            n_lines.append(len(keys))
            n_dropped.append(int(drop.sum()))
        table = texts.drop_columns([block]).set_column(place, "text", pa.array(kept, pa.string()))
        if counts:
            table = table.append_column("n_lines", pa.array(n_lines, pa.int64()))
            table = table.append_column("n_dropped", pa.array(n_dropped, pa.int64()))
        return table

    added = [T.StructField(name, T.LongType()) for name in ("n_lines", "n_dropped") if counts]
    schema = T.StructType([*docs.schema.fields, *added])
    lines = repeated_lines(blocked, block)
    return blocked.groupBy(block).cogroup(lines.groupBy("block")).applyInArrow(probe, schema)


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many lines it has, how many are dropped as repeats, and a digest of what stays."""
    kept = drop_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"), counts=True)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return kept.select("doc_id", "n_lines", "n_dropped", digest)
