"""URL column expressions: percent-decoding, hosts and the three domain rules.

All are native Spark expressions (regular expressions, ``try_url_decode``,
``try_parse_url``), so they run inside whole-stage code generation and never
raise on dirty input, with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A '%' that is not followed by two hexadecimal digits makes a URL undecodable.
MALFORMED_ESCAPE = r"%(?![0-9A-Fa-f]{2})"

# Schemes whose URLs carry a host for the category lookup (any letter case).
LOOKUP_SCHEMES = r"(?i:https?|ftp)"
# Any URL scheme, for URLs whose scheme has been checked already.
ANY_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*"
# The web schemes the click log keeps, matched case-sensitively.
WEB_SCHEMES = r"https?"


def host_pattern(schemes: str) -> str:
    """Regex whose group 1 is the host of an absolute URL.

    After ``<scheme>://`` an optional userinfo ends at the first '@' (before
    any '/', '?', '#'); the host runs up to the first '/', '?', '#', ':' or
    the end; a ':' must be followed only by digits (the port) up to '/', '?',
    '#' or the end. No match means the URL has no readable host.
    """
    return rf"^{schemes}://(?:[^/?#@]*+@)?+([^/?#:]+)(?::[0-9]*)?(?:[/?#]|\z)"


def percent_decode(url: Column) -> Column:
    """UTF-8 percent-decoding with '+' read as a space.

    Invalid byte sequences become U+FFFD; a URL with a malformed escape
    decodes to ''; NULL stays NULL. Decoding is applied once.
    """
    plain = ~url.contains("%") & ~url.contains("+")
    return (
        F.when(url.isNull(), F.lit(None).cast("string"))
        .when(plain, url)  # nothing to decode: most URLs skip the decoder
        .when(url.rlike(MALFORMED_ESCAPE), F.lit(""))
        .otherwise(F.coalesce(F.try_url_decode(url), F.lit("")))
    )


def is_web_url(url: Column) -> Column:
    """Case-sensitive test for an ``http://`` or ``https://`` prefix."""
    return url.startswith("http://") | url.startswith("https://")


def url_host(url: Column, schemes: str = ANY_SCHEME) -> Column:
    """Host of ``url`` (case kept) or NULL when it has none.

    One regex pass: the host group is never empty, so an empty extract means
    the pattern did not match.
    """
    return F.nullif(F.regexp_extract(url, host_pattern(schemes), 1), F.lit(""))


def strip_www(host: Column) -> Column:
    """Remove one leading, case-sensitive ``www.``; 'www.www.x' becomes 'www.x'."""
    return F.regexp_replace(host, r"^www\.", "")


def web_host_or_empty(decoded_url: Column) -> Column:
    """Host of an ``http://`` or ``https://`` URL (case-sensitive scheme), or
    '' when there is none: one regex pass, cheap to test with ``!= ''``."""
    return F.regexp_extract(decoded_url, host_pattern(WEB_SCHEMES), 1)


def log_domain(decoded_url: Column) -> Column:
    """Domain of a decoded click-log URL: the host of an ``http://`` or
    ``https://`` URL (case-sensitive scheme) without a leading ``www.``;
    NULL for other schemes or without a host."""
    return strip_www(url_host(decoded_url, WEB_SCHEMES))


def lookup_domain(url: Column) -> Column:
    """Domain for the category lookup: http, https or ftp host without a
    leading ``www.``, or the URL itself when no host can be read."""
    return F.coalesce(strip_www(url_host(url, LOOKUP_SCHEMES)), url)


def feature_domain(url: Column) -> Column:
    """Domain for feature vectors.

    The host of the URL parsed as an RFC 3986 URI (NULL when the URL is not a
    valid URI or the host is not a DNS name or IP literal), lower-cased, with
    every ``www`` plus the one character after it removed, left to right, so
    'awwwards.com' becomes 'ards.com'. This unanchored rule fixes the vector
    positions and is kept as it is.
    """
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    return F.regexp_replace(host, "www.", "")
