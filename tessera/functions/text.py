"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_name(first, last, sep: str = " ") -> Column:
    """``first`` + sep + ``last`` where a null part counts as empty text.

    Unlike ``concat`` this never returns null, and unlike ``concat_ws`` it
    keeps the separator when a part is missing.
    """
    f = F.col(first) if isinstance(first, str) else first
    l_ = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(f, F.lit("")), F.lit(sep), F.coalesce(l_, F.lit("")))
