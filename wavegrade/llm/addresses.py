"""Column expressions that parse URLs. A missing component is returned as the empty string.

URLs that a browser treats as equivalent normalize to the same components, so variants cannot bypass a blocklist.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the scheme, credentials, host (group 1), port and path (group 2).
_SCHEME = r"(?:(?i:https?):/*|[A-Za-z][A-Za-z0-9+.-]*://|//)?"
_URL_PATTERN = rf"^\s*{_SCHEME}(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#]*)?"
# A percent sign that starts an invalid escape or an encoded slash; decoding the slash would split a path segment.
_LITERAL_PERCENT = "%(?![0-9A-Fa-f]{2})|%(?=2[Ff])"
# Second-level labels that form a public suffix with a country-code TLD, as in co.uk.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|gov|net|org"


def _extract_url_part(url: Column, group: int) -> Column:
    """Extract and percent-decode a URL component. Backslashes become slashes; tabs and line breaks are removed."""
    part = F.rtrim(
        F.regexp_extract(F.translate(url, "\\\t\r\n", "/"), _URL_PATTERN, group)
    )
    escaped = F.replace(
        F.regexp_replace(part, _LITERAL_PERCENT, "%25"), F.lit("+"), F.lit("%2B")
    )
    return F.coalesce(F.url_decode(escaped), F.lit(""))


def extract_host(url: Column) -> Column:
    """Return the lowercase host, without the port, credentials or a trailing dot."""
    return F.btrim(F.lower(_extract_url_part(url, 1)), F.lit("."))


def extract_path_segments(url: Column) -> Column:
    """Return the non-empty path segments after resolving ``.`` and ``..``, preserving case."""

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    segments = F.array_remove(F.split(_extract_url_part(url, 2), "/"), ".")
    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    return F.array_remove(
        F.when(F.array_contains(segments, ".."), resolved).otherwise(segments), ""
    )


def extract_tld(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def extract_registered_domain(host: Column) -> Column:
    """Return the registered domain: the last two labels, or three for a suffix such as ``co.uk``."""
    has_two_part_suffix = host.rlike(rf"\.(?:{_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}$")
    return F.when(has_two_part_suffix, F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2)
    )
