"""Language identification by rank-order profiles of character n-grams (out-of-place distance)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aistrail.llm.text import documents, text_column

PROFILE_SIZE = 400
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """For each code point its own value if it is a letter, else 1, which stands for a gap between words."""
    return np.array([i if chr(i).isalpha() else 1 for i in range(0x110000)], np.int64)


def ngram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters over the lower-cased text, and how often each occurs.

    An n-gram is one integer, 21 bits a character.  Anything but letters counts as a gap; gaps are one character
    long and enclose the text.  A text without letters has no n-grams.
    """
    codes = letters[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")]
    codes = codes[np.concatenate(([True], (codes[1:] != 1) | (codes[:-1] != 1)))]
    if len(codes) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = (codes[:-1] << 21) | codes[1:]
    triples = (pairs[:-1] << 21) | codes[2:]
    return np.unique(np.concatenate((codes[codes != 1], pairs, triples)), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The n-grams by falling count, ties by their code, at most ``size``."""
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(examples: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Per language its most frequent n-grams in order, counted over all examples (``lang``, ``text``).

    Tasks add up their own counts first, so a language with most of the rows is no burden to one task.  Rows
    without text or language are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for start in range(0, len(texts), 500):
                    found = [ngram_counts(text, letters) for text in texts.iloc[start : start + 500]]
                    grams, counts = map(np.concatenate, zip(*found))
                    totals = pd.Series(counts).groupby(grams).sum()
                    yield pd.DataFrame({"lang": lang, "gram": totals.index, "n": totals.to_numpy()})

    rows = examples.select("lang", "text").dropna()
    totals = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda row: (row["lang"], row["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def language_column(profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
    """A column function giving a text's language ``lang_pred`` and how well its profile fits, ``score`` (0 to 1).

    The distance to a language sums, over the text's most frequent n-grams, how far each is out of place in the
    language's profile; an n-gram missing there costs the whole profile size.  A null text, or one without a
    letter, gets ``und`` and 0.  Equal distances go to the first language in alphabetical order.
    """
    names = sorted(profiles)

    def setup():
        letters = _letters()
        known = np.unique(np.array([gram for name in names for gram in profiles[name]], np.int64))
        places = np.full((len(known) + 1, len(names)), -1, np.int64)
        for i, name in enumerate(names):
            places[np.searchsorted(known, profiles[name]), i] = np.arange(len(profiles[name]))

        def row(text: str) -> tuple:
            grams = most_frequent(*ngram_counts(text, letters), size)
            if not len(grams) or not names:
                return UNKNOWN, 0.0
            at = np.searchsorted(known, grams)
            at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
            found = places[at]
            distance = np.where(found < 0, size, np.abs(found - np.arange(len(grams))[:, None])).sum(axis=0)
            best = int(distance.argmin())
            return names[best], float(1 - distance[best] / (size * len(grams)))

        return row

    return text_column(setup, "lang_pred string, score double")


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, on which the profiles are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per document with its predicted language, learned from the labelled documents not held out.

    Rows without text or label teach nothing.  With no labelled row at all every language is ``und``.  Repeated
    rows give repeated results; other columns are ignored.
    """
    identify = language_column(learn_profiles(docs.where(~held_out())))
    found = docs.select("doc_id", held_out().alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents, all columns, whose text has a language; those without a single letter go.

    With no labelled row to learn from, every text with a letter stays.
    """
    profiles = learn_profiles(docs.where(~held_out() & (F.col("lang") != UNKNOWN)))
    if not profiles:
        has_letter = text_column(lambda: lambda text: (any(map(str.isalpha, text)),), "found boolean")
        return docs.where(has_letter("text")["found"])
    return docs.where(language_column(profiles)("text")["lang_pred"] != UNKNOWN)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, to split or filter a corpus."""
    return identify_languages(documents(spark, tables_dir))
