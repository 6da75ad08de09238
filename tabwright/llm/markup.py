"""Column expressions for parsing the HTML and URLs of web pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country-code TLDs with one clearly dominant language, keyed by ISO 639-1 language code.
COUNTRY_TLDS_BY_LANGUAGE = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
# Second-level labels under which countries register domains, as in example.co.uk.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|gov|net|org"
# HTML comments and code or navigation elements. If unclosed, they match to the end of the input.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
)
_TAG_OR_ENTITY_PATTERN = r"</?[a-zA-Z!][^<>]*+>|&#?\w{1,32};"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"(?i)<html\b[^<>]*?[\s:]lang\s*=\s*[\"']?([a-z]{2,3})(?![a-z])",
    r"(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*[\"']?([a-z]{2,3})(?![a-z])",
)


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Strip markup, code and navigation from HTML. Character entities are replaced with spaces."""
    return F.regexp_replace(
        html, f"{_BOILERPLATE_PATTERN}|{_TAG_OR_ENTITY_PATTERN}", " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the primary language declared by the ``html`` or a ``meta`` element, or null."""
    return F.lower(
        F.coalesce(
            *[
                _extract_or_null(html, pattern)
                for pattern in _LANGUAGE_DECLARATION_PATTERNS
            ]
        )
    )


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Parse a URL into ``host``, ``domain`` and ``suffix`` columns. Missing parts are null.

    A bare name, such as a source name, is parsed as a host with no domain.
    """
    host = _extract_or_null(
        F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    )
    return {
        "host": host,
        "domain": _extract_or_null(
            host,
            rf"(?:^|\.)([^.]++\.(?:(?:{_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}|[a-z][^.]*))$",
        ),
        "suffix": _extract_or_null(host, r"\.([a-z][^.]*)$"),
    }


def language_from_tld(tld: Column) -> Column:
    """Return the dominant language for a country-code TLD, or null."""
    pairs = [
        (code, language)
        for language, codes in COUNTRY_TLDS_BY_LANGUAGE.items()
        for code in codes.split()
    ]
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in pairs for item in pair]), tld
    )
