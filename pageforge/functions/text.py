"""Column expressions that clean text, prices, ratings, tags and duplicate keys.

All are native Spark expressions, so they run inside whole-stage codegen and
need no Python worker.  Character classes are spelled out because Java's
defaults differ from Python's: ``WS`` is exactly the set Python's
``str.split()`` treats as whitespace, and ``WORD`` is letters, digits and
underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode separators, the C0 whitespace controls, the information separators
# U+001C..U+001F and NEL: the characters Python's str.isspace() accepts.
WS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"
WORD = r"[\p{L}\p{N}_]"

# Quote marks stripped from both ends of quote text.
QUOTE_MARKS = "\"'“”‘’«»"

# Rating words, in rating order (one is 1 ... five is 5).
RATING_WORDS = ["one", "two", "three", "four", "five"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Collapse whitespace runs to one space and trim; empty becomes null."""
    collapsed = F.regexp_replace(_col(c), WS + "+", " ")
    return F.nullif(F.btrim(collapsed, F.lit(" ")), F.lit(""))


def is_blank(c) -> Column:
    """True when the value is null or holds only whitespace."""
    col = _col(c)
    return col.isNull() | col.rlike("^" + WS + "*$")


def ws_trim(c) -> Column:
    """Remove leading and trailing whitespace (in the WS sense), keep inner runs."""
    return F.regexp_replace(_col(c), "^" + WS + "+|" + WS + "+$", "")


def strip_quotes(c) -> Column:
    """Clean text, strip any run of quote marks from both ends, clean again."""
    marks = "[" + QUOTE_MARKS.replace("\\", "\\\\") + "]"
    stripped = F.regexp_replace(clean_text(c), "^" + marks + "+|" + marks + "+$", "")
    return clean_text(stripped)


def clean_price(c) -> Column:
    """First unsigned decimal of the text, commas removed, rounded half-even to 2 places.

    Signs and decimal commas are lost on purpose: ``-5`` gives 5.0 and
    ``12,50`` gives 1250.0.  Rounding happens on the exact decimal value.
    """
    digits = F.regexp_extract(F.regexp_replace(_col(c), ",", ""), r"([0-9]+(\.[0-9]+)?)", 1)
    digits = F.nullif(digits, F.lit(""))
    exact = F.bround(digits.try_cast("decimal(38,18)"), 2).cast("double")
    return F.coalesce(exact, F.bround(digits.try_cast("double"), 2))


def clean_rating(c) -> Column:
    """Integer 1..5 from the first whole ASCII word one..five, in any case."""
    word = F.regexp_extract(
        F.lower(_col(c)), r"(?<![a-z])(one|two|three|four|five)(?![a-z])", 1
    )
    position = F.array_position(F.array(*[F.lit(w) for w in RATING_WORDS]), word)
    return F.nullif(position, F.lit(0)).cast("int")


def clean_tags(c) -> Column:
    """Tag list to one string: cleaned, lower-cased, de-duplicated, sorted, ';'-joined."""
    cleaned = F.transform(_col(c), lambda x: F.lower(clean_text(x)))
    kept = F.array_sort(F.array_distinct(F.filter(cleaned, lambda x: x.isNotNull())))
    return F.nullif(F.array_join(kept, ";"), F.lit(""))


def normalize_key(c) -> Column:
    """Duplicate-key text: lower-case, drop all but word characters and whitespace,
    collapse whitespace, trim.  Null becomes ''."""
    lowered = F.lower(_col(c))
    kept = F.regexp_replace(lowered, "[^" + WORD[1:-1] + WS[1:-1] + "]", "")
    collapsed = F.regexp_replace(kept, WS + "+", " ")
    return F.coalesce(F.btrim(collapsed, F.lit(" ")), F.lit(""))


def fingerprint(*parts) -> Column:
    """Lower-case hex SHA-256 of the normalised parts joined by '|'."""
    return F.sha2(F.concat_ws("|", *[normalize_key(p) for p in parts]), 256)
