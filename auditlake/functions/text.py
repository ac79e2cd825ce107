"""Text cleansing expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The Unicode space separators (general category Zs): space, no-break space,
# ogham space mark, en quad through hair space (U+2000-U+200A), narrow
# no-break space, medium mathematical space and ideographic space. Trimming
# removes these from both ends but keeps tabs and other control characters.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Blank detection also ignores tabs.
BLANK_CHARACTERS = SPACE_SEPARATORS + "\t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing space separators (not tabs)."""
    return F.btrim(_col(c), F.lit(SPACE_SEPARATORS))


def upper_code(c: Column | str) -> Column:
    """The lookup form of a category: trimmed and upper-cased."""
    return F.upper(trim_text(c))


def is_blank(c: Column | str) -> Column:
    """True for non-NULL text that is empty once spaces and tabs are removed."""
    return F.btrim(_col(c), F.lit(BLANK_CHARACTERS)) == F.lit("")


def word_tokens(c: Column | str) -> Column:
    """Lower-cased words of a text, split at every character that is not a
    letter or digit; empty pieces are dropped."""
    words = F.split(F.lower(_col(c)), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != F.lit(""))
