"""Joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left side's key columns.

    No broadcast hint is applied; Spark broadcasts a side when it knows it is small. Otherwise a
    null-safe join reshuffles both sides, even one that was just grouped by the same keys. That plan
    shape lets adaptive query execution split a skewed key across several tasks.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Emit `times` copies of each row, or none if `times` is not positive.

    Copies are generated in chunks so that no array exceeds 2**16 elements.
    """
    chunks = F.explode(F.sequence(times, F.lit(1), F.lit(-(2**16)))).alias("_left")
    copies = F.explode(F.sequence(F.lit(1), F.least("_left", F.lit(2**16)))).alias(
        "_copy"
    )
    return (
        df.filter(times > 0)
        .select("*", chunks)
        .select("*", copies)
        .drop("_left", "_copy")
    )
