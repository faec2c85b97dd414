"""Driver codes and name keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.times import is_missing_text, trim_space

# Letters that canonical decomposition does not split into a base letter and
# a combining mark, mapped to the base letter used in name keys.
_UNSPLIT_LETTERS = {"ø": "o", "Ø": "o", "ł": "l", "Ł": "l"}


def filled_code(code: Column, surname: Column) -> Column:
    """The stored code, trimmed, or the first three letters of the surname.

    A code is missing when null, blank or the text '\\N'. The fallback drops
    every character that is not a letter and upper-cases the rest, so
    'Väyrä' gives 'VÄY' and "O'Brien" gives 'OBR'.
    """
    from_surname = F.upper(F.substring(F.regexp_replace(surname, r"[^\p{L}]", ""), 1, 3))
    return F.when(is_missing_text(code), from_surname).otherwise(trim_space(code))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    folded = " ".join(text.split()).lower()
    decomposed = unicodedata.normalize("NFD", folded)
    return "".join(_UNSPLIT_LETTERS.get(ch, ch) for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _name_key_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold, na_action="ignore")


def name_key(c: Column) -> Column:
    """Comparison key of a name: trimmed, inner white space collapsed, lower
    case, diacritics removed (ø and ł fold to o and l).

    Spark has no Unicode normalization function, so the folding runs in an
    Arrow-batched pandas UDF.
    """
    return _name_key_udf(c)
