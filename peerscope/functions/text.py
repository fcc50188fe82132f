"""Text keys: white space, folding, slugs, region codes and natural order.

Spark has no Unicode NFKD function, so the two folds that need it run as
Arrow-batched pandas UDFs (``ascii_fold`` and ``search_fold``). Everything
else is built from native expressions. Callers apply the UDFs to distinct
values where the input is large, then join the keys back.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters Python's str.isspace() accepts, as a Java regex class.
WHITE_SPACE = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space of every Unicode kind."""
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def is_blank(c: Column) -> Column:
    """True for null, empty or all-white-space text."""
    return F.coalesce(trim_ws(c), F.lit("")) == ""


def has_text(c: Column) -> Column:
    return ~is_blank(c)


def _nfkd_ascii(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


def _nfkd_no_marks_casefold(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


@F.pandas_udf(T.StringType())
def ascii_fold(values: pd.Series) -> pd.Series:
    """NFKD decomposition with every non-ASCII character dropped."""
    return values.map(_nfkd_ascii, na_action="ignore")


@F.pandas_udf(T.StringType())
def search_fold(values: pd.Series) -> pd.Series:
    """NFKD, combining marks removed, full case folding (ß becomes ss)."""
    return values.map(_nfkd_no_marks_casefold, na_action="ignore")


# Ship this module's Python functions to the workers by value, so the UDFs
# run even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def slug_of_ascii(c: Column) -> Column:
    """Slug of text that is already ASCII-folded."""
    s = F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def slug(c: Column) -> Column:
    """Fold to ASCII, lower-case, runs of other characters to one ``_``, strip ``_``."""
    return slug_of_ascii(ascii_fold(c))


def sort_key(c: Column) -> Column:
    """NFKD, non-ASCII dropped, case-folded, trimmed: ``1º São—x`` gives ``1o saox``."""
    return trim_ws(F.lower(ascii_fold(c)))


def ascii_lower_trim(c: Column) -> Column:
    """The fold used for class texts: ASCII-folded, lower-cased and trimmed."""
    return trim_ws(F.lower(ascii_fold(c)))


def region_code(c: Column) -> Column:
    """Short code of a region label.

    ``rf 3 - Serra`` gives ``RF3``; a label without an RF code gives the text
    before the first em dash, then before the first hyphen, trimmed; null
    gives empty text.
    """
    t = trim_ws(c)
    code = F.regexp_extract(t, f"(?i)(RF{WHITE_SPACE}*\\d+)", 1)
    head = trim_ws(F.substring_index(F.substring_index(t, "—", 1), "-", 1))
    return F.when(c.isNull(), F.lit("")).when(code != "", F.upper(F.regexp_replace(code, WHITE_SPACE, ""))).otherwise(head)


def natural_key(c: Column) -> Column:
    """First run of digits as an integer (999 if none); sort by it, then the label."""
    digits = F.regexp_extract(c, "(\\d+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("long")), F.lit(999))
