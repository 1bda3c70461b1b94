"""Running a per-text function as a Spark column."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_ROWS = 500
WHITE_SPACE = " \t\n\v\f\r"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def text_column(setup: Callable[[], Callable[[str], tuple]], returns: str) -> Callable[..., Column]:
    """A column function that gives one struct per text; a null text counts as empty.

    ``setup`` runs once per task and returns the function applied to each text, so models are loaded once.
    ``returns`` names and types the struct's fields.
    """
    names = [field.split()[0] for field in returns.split(",")]

    @F.pandas_udf(returns)
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        row = setup()
        for texts in batches:
            for start in range(0, len(texts), CHUNK_ROWS):  # large results leave in small parts
                part = texts.iloc[start : start + CHUNK_ROWS]
                yield pd.DataFrame([row(text or "") for text in part], columns=names)

    return column


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read once on the driver and shipped to the tasks (a few MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordMemory(dict):
    """Results per distinct word, computed in batches and forgotten when they grow past a memory bound.

    The bound only decides when a word is computed again, never what the result is.
    """

    def __init__(self, compute: Callable[[list[str]], list], most_characters: int = 20_000_000):
        super().__init__()
        self.compute, self.most_characters, self.characters = compute, most_characters, 0

    def results(self, words: list[str]) -> list:
        if new := list({word for word in words if word not in self}):
            if self.characters > self.most_characters:
                self.clear()
                self.characters, new = 0, list(set(words))
            self.update(zip(new, self.compute(new)))
            self.characters += sum(map(len, new)) + 50 * len(new)
        return list(map(self.__getitem__, words))


def small_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python a thousand at a time, so that several text steps fit one executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
