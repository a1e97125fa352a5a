"""Case-insensitive substring search terms with LIKE wildcards.

A term matches text that contains it, ignoring Unicode case.  ``%`` stands for
any run of characters and ``_`` for one character; a backslash makes the next
character literal.  A null or empty term sets no filter.  The term is rewritten
into a LIKE pattern whose escapes Spark accepts: an escaped ordinary character
loses its backslash and a trailing lone backslash matches itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of one escape or wildcard token inside a rewritten LIKE pattern.
_TOKEN = r"(?s)(\\[%_\\])|\\(.)|(\\)$"


def like_pattern(term: Column) -> Column:
    """LIKE pattern (lower case) for a search term; ``%`` for no filter."""
    cleaned = F.regexp_replace(term, _TOKEN, "$1$2$3$3")
    return F.when(term.isNull() | (term == ""), F.lit("%")).otherwise(
        F.concat(F.lit("%"), F.lower(cleaned), F.lit("%"))
    )


def matches(text: Column, pattern: Column) -> Column:
    """``lower(text) LIKE pattern`` for a pattern from :func:`like_pattern`."""
    return F.like(F.lower(text), pattern)


def pattern_text(term: str | None) -> str:
    """Driver-side twin of :func:`like_pattern` for a literal parameter."""
    if term is None or term == "":
        return "%"
    out = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 < len(term):
                nxt = term[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out).lower() + "%"


def matches_term(text: Column, term: str | None) -> Column:
    """Filter for a term given as a Python string."""
    if term is None or term == "":
        return F.lit(True)
    return F.lower(text).like(pattern_text(term))


def literal_runs(pattern: Column) -> Column:
    """Runs of literal characters in a rewritten pattern; some may be empty.

    Escaped wildcards become their literal character; unescaped ``%`` and
    ``_`` split the runs.  Each run is part of every text that matches.
    """
    # Tag each escaped character with U+0001, turn the remaining wildcards
    # into U+0000 separators, then drop the tags.
    tagged = F.regexp_replace(pattern, r"(?s)\\(.)", "\u0001$1")
    separated = F.regexp_replace(tagged, "(?<!\u0001)[%_]", "\u0000")
    return F.split(F.regexp_replace(separated, "\u0001", ""), "\u0000", -1)
