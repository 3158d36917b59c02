"""Text expressions: whitespace trimming, accent folding, address extraction, number text."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for every script.

    Built by rule: a character whose canonical decomposition is one character followed only by
    marks maps to that first one.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x20000):
        ch = chr(cp)
        base, *marks = unicodedata.normalize("NFD", ch)
        if marks and all(unicodedata.category(m).startswith("M") for m in marks):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def fold(c: Column) -> Column:
    """Lower case, without accents (within a letter or as marks of their own)."""
    plain = F.regexp_replace(F.translate(c, ACCENTED, UNACCENTED), r"\p{M}+", "")
    return F.lower(F.when(c.rlike(r"[^\x00-\x7F]"), plain).otherwise(c))  # most texts have nothing to look up


def words(c: Column) -> Column:
    """The words of a text, with repeats: longest runs of letters, marks and decimal digits, folded."""
    return F.regexp_extract_all(fold(c), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True for an empty or whitespace-only string."""
    return c.rlike(r"^\s*$")


def fold_city(c: Column) -> Column:
    """City key for matching spelling variants: trimmed, lower case, accents removed.

    'Montréal ', 'MONTREAL' and 'montreal' all fold to 'montreal'.
    """
    return fold(strip_whitespace(c))


def mailbox_address(part: Column) -> Column:
    """The address of one recipient: 'Name <addr>' gives addr, a bare address itself (trimmed)."""
    trimmed = strip_whitespace(part)
    return F.when(trimmed.rlike(r"<[^<>]*>$"), F.regexp_extract(trimmed, r"<([^<>]*)>$", 1)).otherwise(trimmed)


def _decimal_text_series(values: pd.Series) -> pd.Series:
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and np.isnan(v)):
            out.append(None if v is None else "NaN")
        else:
            out.append(np.format_float_positional(float(v), unique=True, trim="0"))
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.StringType())
def _decimal_text_udf(values: pd.Series) -> pd.Series:
    return _decimal_text_series(values)


def decimal_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form (2.0, 0.5625); null stays null.

    Arrow-batched; used only where the report renders its numbers.
    """
    return F.when(c.isNotNull(), _decimal_text_udf(c))
