"""Plan shaping for expensive per-row parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The rows of ``df``, passed through a one-element generator.

    Catalyst pushes a filter on a derived column below the projection that
    derives it, substituting the expression into the filter. For a JSON or
    XML parse that means parsing again inside the filter -- and, when the
    filter lands below an exchange, in fewer tasks. A filter cannot move
    below a generator, so everything ``df`` projects is computed once per
    row, and filters on its columns run on the computed values.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
