"""Text cleaning: accent folding, category text, header styles and decoding.

Everything here is a native expression except :func:`unicode_fold`, which
needs Unicode decomposition and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Accented letters folded to plain ASCII by fold_accents, upper case then lower
# case: a and o with acute, grave, circumflex, tilde, diaeresis; e, i, u with
# acute, grave, circumflex, diaeresis; c with cedilla.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇáàâãäéèêëíìîïóòôõöúùûüç"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc"


def strip_white(c: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fold_accents(c: Column) -> Column:
    """Map the accented Portuguese letters to plain ASCII; others stay."""
    return F.translate(c, ACCENTED, PLAIN)


def clean_category_text(c: Column) -> Column:
    """Upper-case, fold accents, keep only A-Z, 0-9 and space, trim the ends."""
    kept = F.regexp_replace(fold_accents(F.upper(c)), r"[^A-Z0-9 ]", "")
    return F.regexp_replace(kept, r"^ +| +$", "")


def utf8_text(blob: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(blob.cast("string"))


def _fold_one(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).upper()


@pandas_udf(StringType())
def _fold_decomposed(values: pd.Series) -> pd.Series:
    return values.map(_fold_one, na_action="ignore")


def unicode_fold(c: Column) -> Column:
    """Compatibility-decompose, drop combining marks and upper-case (null-safe).

    Only texts with other than ASCII characters are sent to Python.
    """
    plain = c.rlike(r"\A[\x00-\x7F]*\z")
    return F.coalesce(F.when(plain, F.upper(c)), _fold_decomposed(F.when(~plain, c)))


def ascii_upper_header(name: str) -> str:
    """Fold accents, keep letters, digits and spaces, spaces to '_', upper-case."""
    folded = "".join(ch for ch in unicodedata.normalize("NFKD", name) if not unicodedata.combining(ch))
    kept = re.sub(r"[^A-Za-z0-9 _]", "", folded).strip()
    return kept.replace(" ", "_").upper()


def snake_header(name: str, collapse_underscores: bool = False) -> str:
    """Split at lower-to-upper case changes with '_' and lower-case."""
    out = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    out = re.sub(r"(?<=[A-Z])(?=[A-Z][a-z])", "_", out).lower()
    return re.sub(r"_+", "_", out) if collapse_underscores else out
