"""DuckDB spellings of the parsing rules, for the cross-check SQL of each job.

The jobs themselves run on Spark; these builders only produce SQL text that
states the same rules independently, so tests can compare the two engines.
"""

from __future__ import annotations

# Unicode white space plus U+001C..U+001F, as an RE2 character class.
WS_CLASS = (
    r"[\t-\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
TS_RE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
DEC_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INF_RE = r"^[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def num(expr: str) -> str:
    s = strip(expr)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{DEC_RE}') THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN regexp_full_match({s}, '{INF_RE}') THEN "
        f"(CASE WHEN starts_with({s}, '-') THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END) END)"
    )


def mmsi(expr: str) -> str:
    s = strip(expr)
    return f"(CASE WHEN regexp_full_match({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS BIGINT) END)"


def is_int(expr: str) -> str:
    return f"coalesce(regexp_full_match({strip(expr)}, '^[+-]?[0-9]+$'), false)"


def ts(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{TS_RE}') "
        f"AND CAST(regexp_extract({expr}, '{TS_RE}', 1) AS INT) >= 1 THEN "
        f"try_strptime({expr}, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']) END)"
    )


ATTRS = "vessel_name, imo, call_sign, vessel_type, status, length, width, draft, cargo, transceiver_class"


def typed_select(source: str = "position_reports") -> str:
    """SELECT of typed reports (before dropping unusable rows) from a raw table."""
    return (
        f"SELECT source_file, line_no, {mmsi('mmsi')} AS mmsi, {ts('base_date_time')} AS ts, "
        f"{num('lat')} AS lat, {num('lon')} AS lon, {num('sog')} AS sog, {num('cog')} AS cog, "
        f"{num('heading')} AS heading, {ATTRS} FROM {source}"
    )


TYPED_CTE = (
    "typed AS (SELECT * FROM (" + typed_select() + ") WHERE mmsi IS NOT NULL AND ts IS NOT NULL)"
)
FINITE = "isfinite(lon) AND isfinite(lat)"
POINTS_CTE = (
    TYPED_CTE + ", pts AS (SELECT source_file, mmsi, line_no, ts, lon, lat, "
    "epoch(ts) AS t FROM typed WHERE lon IS NOT NULL AND lat IS NOT NULL AND " + FINITE + ")"
)
NEIGHBOURS_CTE = (
    POINTS_CTE + ", nb AS (SELECT *, "
    "lag(lon) OVER w AS plon, lag(lat) OVER w AS plat, lag(t) OVER w AS pt, "
    "lead(lon) OVER w AS nlon, lead(lat) OVER w AS nlat, lead(t) OVER w AS nt "
    "FROM pts WINDOW w AS (PARTITION BY source_file, mmsi ORDER BY ts, line_no))"
)
# Synchronised distance of a point in nb (null at the ends and for equal times).
SYNC_DISTANCE = (
    "CASE WHEN nt <> pt THEN sqrt("
    "(lon - (plon + (nlon - plon) * ((t - pt) / (nt - pt)))) * (lon - (plon + (nlon - plon) * ((t - pt) / (nt - pt)))) + "
    "(lat - (plat + (nlat - plat) * ((t - pt) / (nt - pt)))) * (lat - (plat + (nlat - plat) * ((t - pt) / (nt - pt))))) END"
)


_D = r"\p{Nd}"
# (scheme, pattern) in the order they are tried; year is group 1, month group 2.
SCHEME_PATTERNS = [
    ("zst", rf"^{_D}{{4}}_ais_({_D}{{4}})-({_D}{{2}})-{_D}{{2}}\.csv\.zst$"),
    ("daily", rf"^{_D}{{4}}_AIS_({_D}{{4}})_({_D}{{2}})_{_D}{{2}}\.zip$"),
    ("gdb", rf"^{_D}{{4}}_Zone{_D}+_({_D}{{4}})_({_D}{{2}})\.gdb\.zip$"),
    ("zone", rf"^{_D}{{4}}_Zone{_D}+_({_D}{{4}})_({_D}{{2}})\.zip$"),
]


def scheme_case(name: str, what: str) -> str:
    """CASE over the schemes giving 'scheme', 'year' or 'month' of the first match."""
    parts = []
    for scheme, pattern in SCHEME_PATTERNS:
        value = {
            "scheme": f"'{scheme}'",
            "year": f"regexp_extract({name}, '{pattern}', 1)",
            "month": f"regexp_extract({name}, '{pattern}', 2)",
        }[what]
        parts.append(f"WHEN regexp_matches({name}, '{pattern}') THEN {value}")
    return "(CASE " + " ".join(parts) + " END)"


CLASSIFIED_CTE = (
    "classified AS (SELECT path, name, size, " + scheme_case("name", "scheme") + " AS scheme, "
    + scheme_case("name", "year") + " AS year, " + scheme_case("name", "month") + " AS month FROM archive_files)"
)
