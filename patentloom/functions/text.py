"""Column expressions for normalizing names and tokenizing titles."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null values with 'Unknown'."""
    return F.coalesce(text, F.lit(UNKNOWN))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join first and last name with a space and trim whitespace. Return '' if both are null."""
    return F.btrim(F.concat_ws(" ", first_name, last_name), F.lit(WHITE_SPACE))


def spelling_key(name: Column | str) -> Column:
    """Lowercase ASCII letters and strip ASCII non-alphanumerics. Non-ASCII text is unchanged."""
    return _ascii_lower(F.regexp_replace(name, r"[\p{ASCII}&&[^A-Za-z0-9]]+", ""))


def folded(name: Column | str) -> Column:
    """Lowercase a person's name and strip accents, punctuation and whitespace.

    Returns null if the result is empty. Precomposed and decomposed accents give the same result.
    """
    unaccented = F.translate(F.lower(name), *_build_accent_mapping())
    normalized = F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", "")
    return F.nullif(normalized, F.lit(""))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return NFD-decomposable letters and their base letters, up to the end of the kana blocks."""
    nfd_forms = {
        chr(code): unicodedata.normalize("NFD", chr(code))
        for code in range(0x80, 0x3100)
    }
    base_letters = {
        letter: decomposed[0]
        for letter, decomposed in nfd_forms.items()
        if len(decomposed) > 1 and letter.isalpha() and not letter.isupper()
    }
    return "".join(base_letters), "".join(base_letters.values())


def title_terms(title: Column | str) -> Column:
    """Extract distinct lowercase terms of three or more ASCII letters. Return [] for null."""
    lowercase_title = _ascii_lower(F.coalesce(title, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercase_title, F.lit("[a-z]{3,}"), 0)
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
