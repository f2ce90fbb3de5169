"""Input preparation for the vector operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one row per non-null ``id``, with ``vector`` set to null if any component is null or not finite.

    Duplicate ids are resolved by keeping the lexicographically smallest valid vector.
    """
    is_finite = F.forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return (
        df.select(
            F.col(id_col).cast("long").alias("id"),
            F.when(is_finite, F.col(vector_col)).alias("vector"),
        )
        .dropna(subset="id")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``vector`` length (at least 1)."""
    return tuple(
        vectors.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    )
