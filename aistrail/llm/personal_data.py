"""Find personal data in text with Spark expressions alone.

Patterns propose spans, checksums (Luhn for cards, mod 97 for bank accounts) confirm them, and words just before a
span raise its score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aistrail.llm.text import documents


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``valid`` tests ``value`` and ``digits`` (the value without its separators); ``hint`` is a text that every
    match contains, so texts without it are not searched.  Loops in the patterns are possessive, which finds the
    same spans without running out of stack on very long texts.
    """

    name: str
    pattern: str
    valid: str
    score: float
    context: str
    hint: str = ""


_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Countries by the length of their bank account numbers, country code and check digits included.
_ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in _ACCOUNTS.items()
)
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true", 0.8, "mail|contact|write|address", "@",
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", rf"value rlike r'^{_PART}(?:\.{_PART}){{3}}$'",
        0.6, "ip|host|server|login|client",
    ),
    Kind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "length(digits) between 14 and 19 and luhn_check(digits)",
        0.7, "card|visa|credit|debit|pay",
    ),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "length(digits) between 10 and 15",
        0.6, "phone|call|tel|mobile|fax", "+",
    ),
    Kind(
        "iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])",
        """aggregate(
            split(concat(substr(digits, 5), substr(digits, 1, 4)), ''), 0L,
            (rest, c) -> (rest * if(c < 'A', 10, 100) + coalesce(cast(conv(c, 36, 10) as bigint), 0)) % 97
        ) = 1""",
        0.9, "iban|account|bank|transfer",
    ),
)
BASE_KINDS = 4
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.2


def _matches(kind: Kind) -> Column:
    """All matches of a kind's pattern in ``text``, in order."""
    searched = f"if(contains(text, '{kind.hint}'), text, '')" if kind.hint else "text"
    return F.expr(f"regexp_extract_all({searched}, r'{kind.pattern}', 0)").alias(f"{kind.name}_hits")


def _gaps(kind: Kind) -> Column:
    """The pieces of text before, between and after the matches."""
    gaps = f"if(size({kind.name}_hits) = 0, array(), split(text, r'{kind.pattern}', -1))"
    return F.expr(gaps).alias(f"{kind.name}_gaps")


def _spans(number: int, kind: Kind) -> Column:
    """The valid matches as an array of (start, kind, end, score).

    Gaps and matches, walked in order, give each match its place and the words before it.
    """
    gap, value = f"hit.{kind.name}_gaps", f"hit.{kind.name}_hits"
    valid = kind.valid.replace("digits", "translate(value, '+ ().-', '')").replace("value", value)
    return F.expr(f"""
        aggregate(
            arrays_zip({kind.name}_gaps, {kind.name}_hits),
            named_struct('at', 0, 'found', cast(array() as array<struct<start:int,kind:int,end:int,score:double>>)),
            (sofar, hit) -> named_struct(
                'at', sofar.at + length({gap}) + coalesce(length({value}), 0),
                'found', if({value} is not null and {valid}, concat(sofar.found, array(named_struct(
                    'start', sofar.at + length({gap}),
                    'kind', {number},
                    'end', sofar.at + length({gap}) + length({value}),
                    'score', {kind.score}D
                        + if(lower(right({gap}, {CONTEXT_CHARS})) rlike '{kind.context}', {CONTEXT_SCORE}D, 0D)
                ))), sofar.found)
            ),
            sofar -> sofar.found
        )""")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: every span of personal data as (start, kind, end, score), by start.

    Positions count code points, ends are exclusive, and ``kind`` is an index into ``KINDS``.  Spans of one kind
    never overlap.  A null or empty text has none; repeated rows are searched each on their own; other columns
    are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matches = texts.select("*", *map(_matches, KINDS)).select("*", *map(_gaps, KINDS))
    spans = [_spans(number, kind) for number, kind in enumerate(KINDS)]
    return matches.select("doc_id", F.array_sort(F.concat(*spans)).alias("found"))


def summarise(found: DataFrame) -> DataFrame:
    """Per document the number of spans of each kind, a digest of the basic kinds' spans, and all spans as text."""
    names = "array(" + ", ".join(f"'{kind.name}'" for kind in KINDS) + ")"
    as_text = f"array_join(transform({{}}, x -> concat({names}[x.kind], ':', x.start, ':', x.end)), ',')"
    counts = [F.expr(f"bigint(size(filter(found, x -> x.kind = {i})))").alias(f"n_{k.name}") for i, k in enumerate(KINDS)]
    return found.select(
        "doc_id",
        *counts[:BASE_KINDS],
        F.sha2(F.expr(as_text.format(f"filter(found, x -> x.kind < {BASE_KINDS})")), 256).alias("base_sha256"),
        F.expr(as_text.format("found")).alias("spans"),
        *counts[BASE_KINDS:],
        F.expr("array_max(transform(found, x -> x.score))").alias("highest_score"),
    )


def scan_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, to mask it or drop the document before training."""
    return summarise(find_personal_data(documents(spark, tables_dir)))
