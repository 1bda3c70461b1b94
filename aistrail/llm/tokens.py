"""Exact token counts of a text's prefixes, to answer budget questions without encoding the text again."""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from aistrail.llm.text import WordMemory, documents, text_column, tokenizer_file

TOKEN_LIMIT = 2048
WORD = re.compile(r"[^ \t\n\r]+")
# Words of common Latin letters, perhaps with one mark after them, need none of the tokenizer's text cleaning.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from U+0100 on."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printing]
    return {byte: chr(byte) for byte in printing} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def load_tokenizer(vocabulary: bytes):
    """The library's tokenizer, set to encode texts of any length."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def prefix_counter(vocabulary: bytes) -> Callable[[str], list[int]]:
    """A function giving the number of tokens in every prefix of a text that ends with a word.

    The count of a prefix is the count of the prefix one word shorter plus the last word's tokens.  This holds
    for vocabularies of lower-case words whose tokens never cross white space.  Distinct words are encoded once.
    """
    tokenizer = load_tokenizer(vocabulary)
    letters, merge = byte_letters(), tokenizer.model.tokenize

    def word_tokens(word: str) -> int:
        if plain := PLAIN_WORD.fullmatch(word):
            return len(merge(plain[1].lower().encode().decode("latin-1").translate(letters))) + len(plain[2])
        return len(tokenizer.encode(word, add_special_tokens=False))

    memory = WordMemory(lambda words: list(map(word_tokens, words)))
    return lambda text: list(accumulate(memory.results(WORD.findall(text))))


def fitting_part(tokenizer, word: str, most: int) -> int:
    """How many characters of a word of more than ``most`` tokens its first ``most`` tokens cover.

    A character whose bytes are spread over several tokens counts only with all of them.
    """
    end = tokenizer.encode(word, add_special_tokens=False).offsets[most][0]
    while end and len(tokenizer.encode(word[:end], add_special_tokens=False)) > most:
        end -= 1
    return end


def fitting_end(tokenizer, text: str, counts: list[int], limit: int) -> int:
    """Where the prefix within ``limit`` tokens ends, in code points, in a text that has more."""
    number, end = bisect_right(counts, limit), 0
    for place, match in enumerate(WORD.finditer(text)):
        if place == number:
            part = fitting_part(tokenizer, match[0], limit - (counts[number - 1] if number else 0))
            return match.start() + part if part else end
        end = match.end()
    return end


def count_tokens(docs: DataFrame, vocabulary: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: bytes, tokens, whether they exceed ``limit``, and the longest prefix that does not.

    ``fitting_chars`` is the length in code points of the text's first tokens up to the limit; it may end inside a word,
    so texts without white space are cut like others.  A null text counts as empty: no bytes, no tokens.  Repeated rows give
    repeated results; other columns are ignored.
    """

    def setup():
        counter, tokenizer = prefix_counter(vocabulary), load_tokenizer(vocabulary)

        def row(text: str) -> tuple:
            counts = counter(text)
            total = counts[-1] if counts else 0
            fits = len(text) if total <= limit else fitting_end(tokenizer, text, counts, limit)
            return len(text.encode()), total, total > limit, fits

        return row

    count = text_column(setup, "n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")
    return docs.select("doc_id", count("text").alias("count")).select("doc_id", "count.*")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, to plan budgets and find texts that need cutting."""
    return count_tokens(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
