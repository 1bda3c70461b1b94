"""Find benchmark items inside documents, so that a model is not trained on its own test.

Items are short and documents long, so the question is containment: how much of an item's five-word shingles a
document holds.  Each item is stood for by the smallest of its shingle hashes (a MinHash sketch), as many as its size
class needs so that a document holding enough of the item cannot miss them all.  Documents are looked up by these few
hashes; whatever they hit is then compared shingle by shingle.  Everything is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aistrail.llm.text import documents
from aistrail.sources.tables import stored

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8


def with_words(text: str, result: Callable[[Column], Column]) -> Column:
    """``result`` of the words of a text column; words are lower-case letters and digits.

    The words are bound to a name by a one-element array, so that no rewrite of the plan splits the text again
    for each shingle.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.get(F.transform(F.array(words), result), 0)


def run_hashes(words: Column, length: int) -> Column:
    """Hashes of all runs of so many words, in order."""
    last = F.size(words) - length
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(length))))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<bigint>"))


def shingles(text: str, lengths: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    """Hashes of all runs of five words of a text column, or of each of the given lengths."""
    return with_words(text, lambda words: F.concat(*(run_hashes(words, length) for length in lengths))).alias("shingles")


def item_shingles(text: str) -> Column:
    """Hashes of all runs of five words; a shorter text is one run as it is."""

    def own(words: Column) -> Column:
        found = run_hashes(words, SHINGLE_WORDS)
        for length in range(1, SHINGLE_WORDS):
            found = F.when(F.size(words) == length, run_hashes(words, length)).otherwise(found)
        return found

    return with_words(text, own).alias("shingles")


def sketch_size(size: Column, least: float) -> Column:
    """Hashes needed for an item of this size, from the largest item of its size class (sizes up to a power of two).

    A document holding the share ``least`` lacks at most ``(1 - least) * size`` shingles; one hash more must hit.
    """
    largest = F.pow(2.0, F.ceil(F.log2(size)))
    return F.least(size, (F.floor(largest * (1 - least) + 1e-9) + 1).cast("int"))


def find_contamination(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least the share ``least`` of shingles.

    Returns ``doc_id``, ``item_id`` and ``containment``, one row a pair, also where rows repeat.  An item under five words
    is found where a document has all its words in a row.  Texts that are null or have no word hold nothing and are found
    nowhere; rows without id are left out.  Whole texts are searched, however long.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sizes = items.select(with_words("text", F.size).alias("words")).where(f"words BETWEEN 1 AND {SHINGLE_WORDS - 1}").distinct()
    lengths = [*(row["words"] for row in sizes.collect()), SHINGLE_WORDS]
    items = items.where("item_id IS NOT NULL").select("item_id", item_shingles("text"))
    items = items.select("item_id", F.array_sort(F.array_distinct("shingles")).alias("item")).where("size(item) > 0")
    items = stored(items.distinct(), "benchmark-items")

    sketches = items.select("item_id", F.explode(F.slice("item", 1, sketch_size(F.size("item"), least))).alias("shingle"))
    sketches = stored(sketches, "benchmark-sketches")
    held = docs.select("doc_id", F.explode_outer(shingles("text", lengths)).alias("shingle"))
    hits = held.join(sketches, "shingle").groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))
    hits = stored(hits, "benchmark-hits")

    compared = docs.join(hits, "doc_id").select("doc_id", "items", shingles("text", lengths))
    compared = compared.select("doc_id", "shingles", F.explode_outer("items").alias("item_id")).join(items, "item_id")
    share = F.size(F.array_intersect("item", "shingles")) / F.size("item")
    pairs = compared.select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= least)
    return pairs.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without id stay."""
    found = find_contamination(docs, items).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that was found."""
    return find_contamination(documents(spark, tables_dir), benchmark(spark, tables_dir))
