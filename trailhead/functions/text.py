"""Text cleaning: missing-value tokens and normal forms of keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-text tokens that CSV exports use for a missing value (the default
# missing-value list of pandas' CSV reader), compared case-sensitively.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
# The shorter list that the cleaned enrollment extract, as published, treats as missing.
ENROLLMENT_MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "null")


def null_if_token(c: Column, tokens=MISSING_TOKENS) -> Column:
    """Null where the whole text is one of ``tokens``; other values unchanged."""
    return F.when(~c.isin(*tokens), c)


def nullify_tokens(df: DataFrame, columns=None, tokens=MISSING_TOKENS) -> DataFrame:
    """Apply :func:`null_if_token` to string ``columns`` (all string columns by default)."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    targets = [c for c in (columns or df.columns) if c in string_cols]
    if not targets:
        return df
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in targets})


#: White space that is removed around emails and names.
AROUND = " \t\n\x0b\f\r"


def email_key(c: Column) -> Column:
    """Normal form of an email: surrounding white space removed, lower case."""
    return F.lower(F.btrim(c, F.lit(AROUND)))


def event_name_key(c: Column) -> Column:
    """Normal form of an event name: surrounding white space removed, lower case."""
    return F.lower(F.btrim(c, F.lit(AROUND)))
