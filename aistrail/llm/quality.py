"""Quality rules: text statistics, and a decision list of thresholds on them learned from labelled documents."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aistrail.llm.text import WHITE_SPACE, documents, text_column

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
SAMPLE_ROWS = 20_000

STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_digits long, n_capitals long, n_marks long, n_distinct long"
)
# What the rules may compare with a threshold, from the counts above.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct / greatest(n_words, 1)",
}

Condition = tuple[str, str, float]  # measure, ">=" or "<=", threshold


def repeated_words(numbers: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of words that the text holds at least twice.

    Windows double in length: two neighbouring windows make one of twice the length, numbered anew, so equal
    numbers mean equal words.  ``window`` is a power of two.
    """
    length, ids = 1, numbers.astype(np.int64)
    while length < window and len(ids) > length:
        pairs = ids[:-length] * (int(ids.max()) + 1) + ids[length:]
        distinct, ids = np.unique(pairs, return_inverse=True)
        length *= 2
        if len(distinct) == len(ids):
            return 0
    if length < window:
        return 0
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def _count(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def text_statistics(text: str) -> tuple:
    data = text.encode("utf-8", "replace")
    words = data.split()
    numbering: dict[bytes, int] = {}
    numbers = np.array([numbering.setdefault(word, len(numbering)) for word in words], np.int64)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - _count(data, WHITE_SPACE.encode()),
        _count(data, SYMBOLS.encode()),
        len(lines) - len(set(lines)),
        repeated_words(numbers),
        len(lines),
        _count(data, b"0123456789"),
        _count(data, bytes(range(65, 91))),
        _count(data, b"!?.,;:'\"()[]{}=/\\_~^@+-"),
        len(numbering),
    )


def _covers(data: pd.DataFrame, rule: list[Condition]) -> np.ndarray:
    """The rows for which every condition of the rule holds; a rule without conditions covers all."""
    tests = [data[name] >= limit if sign == ">=" else data[name] <= limit for name, sign, limit in rule]
    return reduce(np.logical_and, (test.to_numpy() for test in tests), np.ones(len(data), bool))


def _grow(data: pd.DataFrame, bad: np.ndarray, most_conditions: int) -> list[Condition]:
    """Add, while it helps, the condition with the largest information gain over the rows still covered."""
    rule: list[Condition] = []
    covered = np.ones(len(data), bool)
    while len(rule) < most_conditions and bad[covered].any() and not bad[covered].all():
        before = np.log2(bad[covered].mean())
        best, chosen = 1e-9, None
        for name in data:
            values = data[name].to_numpy()
            for limit in np.unique(np.quantile(values[covered & bad], np.linspace(0, 1, 33))):
                for sign in (">=", "<="):
                    kept = covered & (values >= limit if sign == ">=" else values <= limit)
                    hits = (kept & bad).sum()
                    gain = hits * (np.log2(hits / kept.sum()) - before) if hits else 0.0
                    if gain > best:
                        best, chosen, after = gain, (name, sign, float(limit)), kept
        if chosen is None:
            break
        rule.append(chosen)
        covered = after
    return rule


def _worth(data: pd.DataFrame, bad: np.ndarray, rule: list[Condition]) -> float:
    """Share of right answers minus wrong ones among the rows the rule covers."""
    covered = _covers(data, rule)
    return (2 * bad[covered].mean() - 1) if covered.any() else -1.0


def learn_rules(
    examples: pd.DataFrame, most_rules: int = 12, most_conditions: int = 4, least_precision: float = 0.97
) -> list[list[Condition]]:
    """An ordered list of rules, each a conjunction of thresholds that marks a text as bad.

    ``examples`` holds the measures and ``quality`` (1 good, 0 bad).  Each rule is grown on two thirds of the
    rows that no earlier rule covers, then loses its last conditions while that does not hurt on the other third.
    Learning ends when a rule is not precise enough there, so good texts are rarely dropped.
    """
    rules: list[list[Condition]] = []
    rest = examples.reset_index(drop=True)
    while len(rules) < most_rules and (rest["quality"] == 0).any():
        held = np.arange(len(rest)) % 3 == 2
        data, bad = rest[list(MEASURES)], (rest["quality"] == 0).to_numpy()
        rule = _grow(data[~held], bad[~held], most_conditions)
        while len(rule) > 1 and _worth(data[held], bad[held], rule[:-1]) >= _worth(data[held], bad[held], rule):
            rule.pop()
        if not rule or _worth(data[held], bad[held], rule) < 2 * least_precision - 1:
            break
        rules.append(rule)
        rest = rest[~_covers(data, rule)].reset_index(drop=True)
    return rules


def good_text(rules: list[list[Condition]]) -> Column:
    """The decision list as a Spark expression over the statistics: the first rule that holds decides."""
    verdict = None
    for rule in rules:
        holds = F.expr(" AND ".join(f"{MEASURES[name]} {sign} {limit!r}D" for name, sign, limit in rule))
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of ``STATISTICS`` for each document; a null text counts as empty."""
    statistics = text_column(lambda: text_statistics, STATISTICS)
    return docs.select("doc_id", statistics("text").alias("found")).select("doc_id", "found.*")


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """Measures and quality of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.select("doc_id", "quality").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measures = [F.expr(f"double({form})").alias(name) for name, form in MEASURES.items()]
    found = with_statistics(known).join(F.broadcast(chosen), "doc_id").select("doc_id", *measures, "quality")
    return found.toPandas().sort_values(["doc_id", "quality"]).drop(columns="doc_id")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its statistics, whether it fails the fixed limits, and whether to keep it.

    The fixed limits drop texts under 20 words and those with over 30 % of their words in repeated windows; the
    learned list judges the rest.  Without labels the fixed limits decide alone.  A null text counts as empty and
    is dropped; repeated rows are each judged; other columns are ignored.
    """
    rules = learn_rules(labelled_sample(docs, labels))
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return (
        with_statistics(docs)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & good_text(rules))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document, learned from the labels table."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return judge_quality(documents(spark, tables_dir), labels)
