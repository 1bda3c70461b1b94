"""Archive naming schemes.

Archives are named ``<P>_<...>`` where ``P`` is the download-year prefix.
The year and month always come from the name's own date part, never from
the prefix, and are not range-checked.  A digit is any Unicode decimal digit
and is kept as written.  Schemes are tried in this order; each must match
the whole name, case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = r"\p{Nd}"
# (scheme, pattern, group of the year, group of the month)
SCHEMES = [
    ("zst", rf"^{_D}{{4}}_ais_({_D}{{4}})-({_D}{{2}})-{_D}{{2}}\.csv\.zst\z", 1, 2),
    ("daily", rf"^{_D}{{4}}_AIS_({_D}{{4}})_({_D}{{2}})_{_D}{{2}}\.zip\z", 1, 2),
    ("gdb", rf"^{_D}{{4}}_Zone{_D}+_({_D}{{4}})_({_D}{{2}})\.gdb\.zip\z", 1, 2),
    ("zone", rf"^{_D}{{4}}_Zone{_D}+_({_D}{{4}})_({_D}{{2}})\.zip\z", 1, 2),
]


def _first_match(name: Column, pick) -> Column:
    expr = None
    for scheme, pattern, y, m in SCHEMES:
        value = pick(scheme, pattern, y, m)
        expr = F.when(name.rlike(pattern), value) if expr is None else expr.when(name.rlike(pattern), value)
    return expr


def archive_scheme(name: Column) -> Column:
    """The first scheme the name matches, or null."""
    return _first_match(name, lambda s, p, y, m: F.lit(s))


def archive_year(name: Column) -> Column:
    return _first_match(name, lambda s, p, y, m: F.regexp_extract(name, p, y))


def archive_month(name: Column) -> Column:
    return _first_match(name, lambda s, p, y, m: F.regexp_extract(name, p, m))


def is_archive_name(name: Column, suffixes=(".zip", ".zst")) -> Column:
    """True when the name ends with one of the suffixes (case-sensitive)."""
    cond = None
    for s in suffixes:
        c = name.endswith(s)
        cond = c if cond is None else cond | c
    return cond
