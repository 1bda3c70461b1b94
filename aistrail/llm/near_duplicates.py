"""Group documents that are copies or near copies of each other.

Two texts are near copies if their sets of five-word shingles have a Jaccard similarity of 0.8 or more.  Signatures come
from DartMinHash: every shingle owns a region as wide as its weight, on which darts land at random times fixed by
hashing; each dart belongs to one coordinate, and a coordinate keeps its earliest dart.  Bands of coordinates put
similar texts into common buckets, and every pair taken from a bucket is compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aistrail.config import scratch_path
from aistrail.llm.text import documents
from aistrail.operators.components import components

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, ROWS = 30, 6  # a pair at the least similarity shares no bucket once in 9,000 times
STAR_ROUNDS = 2
TILE_ROWS = 400
EMPTY = np.uint64(2**64 - 1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 150_000:
            self.clear()
        self[word] = number = xxhash.xxh3_64_intdigest(word)
        return number


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one run, a text without words none."""
    numbers = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(SHINGLE_WORDS, len(numbers))
    if not length:
        return numbers
    runs = np.zeros(len(numbers) - length + 1, np.uint64)
    for start in range(length):
        runs = mixed(runs + numbers[start : start + len(runs)])
    return runs


def _dart_counts(chances: np.ndarray, mean: float) -> np.ndarray:
    """Poisson numbers with this mean, from chances between 0 and 1."""
    count = np.arange(1, int(mean + 12 * np.sqrt(mean) + 12))
    return np.searchsorted(np.cumsum(np.exp(-mean + np.concatenate(([0], np.cumsum(np.log(mean / count)))))), chances)


def dart_signatures(
    elements: np.ndarray, owners: np.ndarray, sets: int, size: int = BANDS * ROWS, weights: np.ndarray | None = None
) -> np.ndarray:
    """Weighted MinHash signatures, one row of ``size`` per set; sets without elements keep ``EMPTY``.

    ``elements`` are hashes, distinct within their set, and ``owners`` says which set each belongs to.  Two sets agree
    in a coordinate with the probability of their weighted Jaccard similarity.  Darts are thrown in periods that
    double in length, and only at sets that still have a free coordinate, so large sets see few darts per element.
    """
    if weights is not None:
        parts = np.ceil(weights).astype(np.int64)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        width = np.minimum(np.repeat(weights, parts) - part, 1.0)
        elements, owners = mixed(np.repeat(elements, parts) + part.astype(np.uint64)), np.repeat(owners, parts)
    signatures = np.full(sets * size, EMPTY)
    period, length = 0, 0.125
    while len(elements):
        seeds = mixed(elements + np.uint64(0x9E3779B97F4A7C15 * (period + 1) % 2**64))
        counts = _dart_counts((seeds >> np.uint64(11)) / 2.0**53, length)
        cell = np.repeat(np.arange(len(elements)), counts)
        serial = np.arange(len(cell)) - np.repeat(np.cumsum(counts) - counts, counts)
        times = mixed(seeds[cell] + serial.astype(np.uint64) + np.uint64(1))
        if weights is not None:
            hit = (mixed(times + np.uint64(2)) >> np.uint64(11)) / 2.0**53 < width[cell]
            cell, times = cell[hit], times[hit]
        place = owners[cell] * size + (mixed(times + np.uint64(1)) % np.uint64(size)).astype(np.int64)
        earliest = np.full(len(signatures), EMPTY)
        np.minimum.at(earliest, place, times)
        signatures = np.where(signatures == EMPTY, earliest, signatures)
        left = (signatures.reshape(sets, size) == EMPTY).any(axis=1)[owners]
        elements, owners = elements[left], owners[left]
        if weights is not None:
            width = width[left]
        length, period = length * (2 if period else 1), period + 1
    return signatures.reshape(sets, size)


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One hash per band of a signature, different for equal values in different bands."""
    bands = signatures.reshape(len(signatures), BANDS, ROWS)
    found = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        found = mixed(found + bands[:, :, row])
    return found.view(np.int64)


def signed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` of the words and ``buckets``, one per band, for every text with a word."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                words = [text.encode("utf-8", "replace").lower().split() for text in part.column(1).to_pylist()]
                shingles = [np.unique(shingle_hashes(own, hashes)) for own in words]
                owners = np.repeat(np.arange(len(words)), list(map(len, shingles)))
                buckets = band_hashes(dart_signatures(np.concatenate(shingles), owners, len(words)))
                digests = [xxhash.xxh3_128_digest(b" ".join(own)) for own in words]
                lists = pa.FixedSizeListArray.from_arrays(pa.array(buckets.ravel()), BANDS).cast(pa.list_(pa.int64()))
                signed = pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(digests, pa.binary()), lists], names=["doc_id", "text_hash", "buckets"]
                )
                yield signed.filter(pa.array([bool(own) for own in words]))

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return rows.mapInArrow(sign, "doc_id long, text_hash binary, buckets array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the distinct shingles of its text as 32-bit hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [
                np.unique(shingle_hashes(text.encode("utf-8", "replace").lower().split(), hashes).astype(np.uint32))
                for text in batch.column(1).to_pylist()
            ]
            lists = pa.array([own.view(np.int32) for own in sets], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "doc_id long, shingles array<int>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those pairs (``a``, ``b``) whose shingle sets are at least this similar."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    similarity = common / (F.size("of_a") + F.size("of_b") - common)
    return pairs.join(left, "a").join(right, "b").where(similarity >= least).select("a", "b")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets have in common, by products of 0/1 matrices over some elements at a time."""
    owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[columns] > 1
    owners, columns = owners[shared], (np.cumsum(uses > 1) - 1)[columns[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        part = slice(*np.searchsorted(columns, (start, start + 4096)))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owners[part], columns[part] - start] = 1
        common += held @ held.T
    return common


def tiles(buckets: DataFrame) -> DataFrame:
    """Every document of a bucket once per tile it is compared in: ``tile``, ``group``, ``doc_id`` and ``root``.

    A bucket's documents are dealt into parts, and every two parts meet in a tile.  Groups hold a few tiles each, however
    large a bucket is, as their number follows the rows that enter the tiles.
    """
    parts = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    rows = parts.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 0
    dealt = buckets.join(parts.drop("n"), "bucket").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tile = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    group = F.pmod(tile, F.lit(rows // (4 * TILE_ROWS) + 1))
    return dealt.select(tile.alias("tile"), group.alias("group"), "doc_id", "root")


def similar_across_classes(buckets: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """All similar pairs (``a``, ``b``) of documents that share a bucket but no class yet (``root``).

    All pairs of a tile are compared at once, and only similar ones leave it.  Small tiles are worked off many at a time.
    """

    def compare(tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by("tile").combine_chunks()
        doc_id, root, tile = (tiles[name].to_numpy() for name in ("doc_id", "root", "tile"))
        shingles = tiles["shingles"].combine_chunks()
        values, ends = shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())
        found = [np.zeros((0, 2), np.int64)]
        for rows in np.split(np.arange(len(tile)), np.flatnonzero(np.diff(tile)) + 1):
            own = [values[ends[row - 1] if row else 0 : ends[row]] for row in rows]
            sizes, common = np.array(list(map(len, own))), overlaps(own)
            similar = common >= least * (sizes[:, None] + sizes - common) - 1e-6
            a, b = np.nonzero(similar & (root[rows][:, None] < root[rows]))
            found.append(np.column_stack((doc_id[rows[a]], doc_id[rows[b]])))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return tiles(buckets).join(sets, "doc_id").groupBy("group").applyInArrow(compare, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the documents linked to it, one row per id.

    Texts with the same words are one text from the start.  In every bucket all texts are compared with one of them,
    the hub; a bucket whose texts all fall into one class is done, others lose their hub and get a new one.  What two
    such rounds leave open is searched exactly for similar pairs across classes.  So no bucket is cut short, and a large
    group of near copies costs a few comparisons a member, not one a pair.

    Texts without a word, null ones included, are in classes of their own.  Rows without id are left out.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    signed = stored(signed_documents(docs), "signatures")
    copies = signed.groupBy("text_hash").agg(F.min("doc_id").alias("first"))
    copies = stored(signed.select("doc_id", "text_hash").join(copies, "text_hash").select("doc_id", "first"), "copies")
    texts = copies.where("doc_id = first").select("doc_id").distinct()
    members = signed.join(texts, "doc_id").select(F.explode("buckets").alias("bucket"), "doc_id").distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(members.join(shared, "bucket"), "buckets")
    compared = members.select("doc_id").distinct()
    sets = stored(shingle_sets(docs.select("doc_id", "text").join(compared, "doc_id", "left_semi")), "shingles")

    classes = spark.createDataFrame([], "node long, root long")
    for round_ in range(STAR_ROUNDS + 1):
        labelled = members.join(classes, members["doc_id"] == classes["node"], "left")
        labelled = labelled.select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
        hubs = labelled.groupBy("bucket").agg(
            F.min(F.struct("root", "doc_id")).alias("hub"), F.max("root").alias("last")
        ).where("hub.root <> last").select("bucket", F.col("hub.doc_id").alias("hub"), F.col("hub.root").alias("hub_root"))
        open_ = stored(labelled.join(hubs, "bucket"), "open-buckets")
        if open_.isEmpty():
            break
        if round_ < STAR_ROUNDS:
            pairs = open_.where("root <> hub_root").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
            members = open_.where("doc_id <> hub").select("bucket", "doc_id")
            links = similar_pairs(pairs.distinct(), sets, least)
        else:
            links = similar_across_classes(open_.select("bucket", "doc_id", "root"), sets, least)
        links = stored(links, "links")
        classes = components(links.union(classes.select("node", "root")))

    found = copies.join(classes, copies["first"] == classes["node"], "left")
    found = found.select("doc_id", F.coalesce("root", "first").alias("class_id"))
    alone = docs.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").withColumn("class_id", F.col("doc_id"))
    return found.union(alone).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns, without those that are near copies of one with a smaller id."""
    dropped = group_near_duplicates(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def keep_one_without_words(docs: DataFrame) -> DataFrame:
    """The documents, all columns, where texts without a word count as copies: only the smallest id of them stays.

    Null texts and rows without id stay too.
    """
    wordless = ~F.col("text").rlike(r"[^ \t\n\x0B\f\r]")
    first = docs.where(wordless).agg(F.min("doc_id")).first()[0]
    return docs.where(F.coalesce(~wordless | (F.col("doc_id") == F.lit(first)), F.lit(True)))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return group_near_duplicates(documents(spark, tables_dir))
