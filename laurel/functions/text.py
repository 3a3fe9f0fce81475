"""Text column expressions: trimming, collation, escaping and format tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by trimming: ASCII spaces, tabs and line breaks, and the
# Unicode space characters (no-break space, the U+2000 block, ideographic
# space, byte-order mark).  Spark's own trim() removes only the ASCII space.
WHITE_SPACE = r"[\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"

# Collation used to group and compare free text: ignores case and accents,
# keeps white space significant.
TEXT_COLLATION = "UNICODE_CI_AI"

# Patterns end in \z: $ would also match before a final line break.

# One address of the form local@domain.tld with no white space.
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"

# A web link: optional http or https scheme, a host of dot-separated labels
# ending in a top-level label of two or more letters, then an optional path,
# query or fragment; no white space anywhere.  The labels repeat possessively:
# otherwise a host of thousands of labels would exhaust the stack.
URL_PATTERN = (
    r"^(?:https?://)?(?:[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.)++[A-Za-z]{2,}"
    r"(:[0-9]{1,5})?([/?#][^\s]*)?\z"
)


def ws_trim(col: Column | str) -> Column:
    """Trim white space (including tabs, line breaks and Unicode spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def empty_to_null(col: Column | str) -> Column:
    """The value, or NULL when it is the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def folded(col: Column | str) -> Column:
    """The value under the case- and accent-insensitive text collation."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, TEXT_COLLATION)


def binary(col: Column | str) -> Column:
    """The value compared by code point (for 'smallest spelling')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, "UTF8_BINARY")


def normalised_email(col: Column | str) -> Column:
    """Email as the forms store it: trimmed and lower-cased."""
    return F.lower(ws_trim(col))


def is_email(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(EMAIL_PATTERN)


def is_url(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(URL_PATTERN)


def html_escape(col: Column | str) -> Column:
    """Escape &, <, >, double and single quotes (ampersand first)."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


# Characters that must not appear raw in escaped text: <, >, ", or an
# ampersand that does not begin an entity such as &amp; or &#x27;.
UNESCAPED_PATTERN = r'[<>"]|&(?![A-Za-z][A-Za-z0-9]*;|#[0-9]+;|#[xX][0-9A-Fa-f]+;)'


def has_unescaped_markup(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(UNESCAPED_PATTERN)


def url_path(col: Column | str) -> Column:
    """The path part of a request url (everything before '?')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split_part(c, F.lit("?"), F.lit(1))


def query_param(col: Column | str, name: str) -> Column:
    """Raw value of a query-string parameter of a url, NULL when absent."""
    c = F.col(col) if isinstance(col, str) else col
    after = F.substring(c, F.instr(c, "?") + 1, 1 << 30)
    query = F.concat(F.lit("&"), after)
    return F.when(
        (F.instr(c, "?") > 0) & query.rlike(f"&{name}="),
        F.regexp_extract(query, f"&{name}=([^&#]*)", 1),
    )


def split_scopes(col: Column | str) -> Column:
    """Comma-separated scopes as an array: pieces trimmed, empty ones dropped."""
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.transform(F.split(c, ","), lambda p: ws_trim(p))
    return F.filter(pieces, lambda p: p != F.lit(""))
