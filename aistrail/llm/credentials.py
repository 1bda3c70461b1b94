"""Find credentials in text: known forms, and random-looking strings by sliding-window entropy."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from aistrail.llm.text import documents, text_column

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Character classes, narrowest first, each with the entropy in bits above which a window looks random.
CLASSES = (
    (re.compile(r"[0-9]+"), 3.1),
    (re.compile(r"[0-9a-fA-F]+"), 3.2),
    (re.compile(r"[A-Za-z0-9]+"), 3.7),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
# Strings that look random but are no secrets: words joined by separators or capitals, record ids, documentation
# placeholders, and runs of the alphabet.
_WORD = r"(?:[a-z]*+(?:[A-Z][a-z]++)++|[A-Z]?[a-z]++|[A-Z]++)"
ALLOWED = (
    re.compile(rf"[+/_=-]*+(?:{_WORD}[+/_=-]++)++{_WORD}?|[a-z]*+(?:[A-Z][a-z]++)++"),
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    re.compile(r".*(example|placeholder|changeme|abcdefgh|01234567|12345678).*", re.IGNORECASE),
)


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits per character, of any window of the text.

    Moving the window by one character changes two counts; the sum of ``c * log2(c)`` follows them.
    """
    size = min(window, len(text))
    if not size:
        return 0.0
    weight = [0.0] + [c * math.log2(c) for c in range(1, size + 2)]
    counts: dict[str, int] = {}
    total, least = 0.0, math.inf
    for i, character in enumerate(text):
        if i >= size:
            left = text[i - size]
            total += weight[counts[left] - 1] - weight[counts[left]]
            counts[left] -= 1
        count = counts.get(character, 0)
        total += weight[count + 1] - weight[count]
        counts[character] = count + 1
        if i >= size - 1:
            least = min(least, total)
    return math.log2(size) - least / size


def looks_random(text: str) -> bool:
    """Whether a candidate string passes its character class's entropy and is not on the allow list."""
    if any(form.fullmatch(text) for form in ALLOWED):
        return False
    limit = next(limit for form, limit in CLASSES if form.fullmatch(text))
    return highest_entropy(text) >= limit


def secret_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, end) of every secret; entropy spans never overlap the known forms."""
    known = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    known += [(m.start(), kind, m.end()) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    yield from known
    for m in CANDIDATE.finditer(text):
        if looks_random(m[0]) and not any(start < m.end() and m.start() < end for start, _, end in known):
            yield m.start(), 3, m.end()


def _row(text: str) -> tuple:
    spans = sorted(secret_spans(text))
    counts = [sum(kind == k for _, kind, _ in spans) for k in range(len(KINDS))]
    joined = [",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans if k <= most) for most in (2, 3)]
    return *counts, hashlib.sha256(joined[0].encode()).hexdigest(), joined[1]


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: how many secrets of each kind, and where they lie.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start; ``base_sha256`` is the digest of
    the same list without the entropy kind.  A null or empty text has no secrets; repeated rows are scanned
    each on their own; other columns are ignored.
    """
    scan = text_column(
        lambda: _row,
        "n_assign long, n_access long, n_hex long, n_entropy long, base_sha256 string, spans string",
    )
    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, to redact or drop them before training."""
    return find_secrets(documents(spark, tables_dir))
