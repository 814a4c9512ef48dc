"""Projections whose expressions are evaluated exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df.select(*columns)``, with each expression evaluated once per row.

    A filter on a computed column is normally pushed below the projection
    that computes it, with the column's expression substituted into the
    filter; an expensive parse then runs once for the filter, once more for
    the output, and once per reference.  The columns are computed in an
    ordinary projection (where common subexpressions are shared) and then
    passed through a one-row generator, which keeps later filters above
    them: parsing work is done once and filters test the computed values.
    """
    projected = df.select(*columns)
    return projected.select(F.inline(F.array(F.struct(*[projected[c] for c in projected.columns]))))
