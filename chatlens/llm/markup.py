"""Column expressions for parsing HTML and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
)

# Tags, blocks and comments may also end at end of input, so unclosed markup causes no backtracking.
_INVISIBLE_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^>]*+>?|&#?\w{1,8};"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_HOST_PATTERN = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def visible_text(html: Column | str) -> Column:
    """Replace HTML tags, scripts, styles, comments and character references with spaces."""
    return regexp_replace(html, _INVISIBLE_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Return the `html` element's language code without the region subtag, or null."""
    return _extract(html, _HTML_LANG_PATTERN)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null. Also accepts a bare hostname."""
    return rtrim(_extract(url, _HOST_PATTERN), lit("."))


def extract_domain(host: Column) -> Column:
    """The registered part of a host, such as example.org or example.co.uk."""
    return coalesce(_extract(host, _DOMAIN_PATTERN), host)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or null for a single-label host."""
    return _extract(host, r"\.([^.]+)$")


def _extract(text: Column | str, pattern: str) -> Column:
    return nullif(lower(regexp_extract(text, pattern, 1)), lit(""))
