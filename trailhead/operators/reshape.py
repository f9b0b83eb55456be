"""Wide and long report shapes: per-type count columns and melts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_columns(label: Column, domain, weight: Column | None = None, names=None) -> list[Column]:
    """One aggregate per value of ``domain``: rows (or summed ``weight``) whose ``label`` equals it.

    All columns come from a single aggregation, so a pivot of a fixed domain
    costs one exchange and always has every column, 0 when nothing matches.
    """
    names = names or list(domain)
    out = []
    for value, name in zip(domain, names):
        if weight is None:
            out.append(F.count_if(label == F.lit(value)).alias(name))
        else:
            out.append(F.coalesce(F.sum(F.when(label == F.lit(value), weight)), F.lit(0)).cast("bigint").alias(name))
    return out


def melt(df: DataFrame, ids, labelled: list[tuple[dict, str]], value_name: str) -> DataFrame:
    """Long form of ``df``: one row per input row and entry of ``labelled``.

    Each entry is ``({label_col: label_value, ...}, source_column)``; the
    labels become columns and the source column's value becomes
    ``value_name``. Nulls are kept.
    """
    label_cols = list(labelled[0][0].keys())
    entries = [
        F.struct(*[F.lit(labels[k]).alias(k) for k in label_cols], F.col(f"`{src}`").alias(value_name))
        for labels, src in labelled
    ]
    return df.select(*[F.col(f"`{c}`") for c in ids], F.inline(F.array(*entries)))


def project_available(df: DataFrame, wanted) -> DataFrame:
    """The columns of ``wanted`` that ``df`` has, in ``df``'s order; others are skipped silently."""
    keep = set(wanted)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in keep])


def split_label(c: Column, sep: str = " ") -> tuple[Column, Column]:
    """Split a combined label such as ``"Career_Fairs Senior"`` at its last ``sep``.

    Returns (head, tail): everything before the last separator, and the part after it.
    """
    tail = F.substring_index(c, sep, -1)
    head = F.when(F.instr(c, sep) > 0, F.substring(c, F.lit(1), F.length(c) - F.length(tail) - F.lit(len(sep))))
    return head, F.when(F.instr(c, sep) > 0, tail)
