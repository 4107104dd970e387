"""Train/test split shared by the supervised models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

IS_TRAIN = "subset = 'train'"
IS_TEST = "subset = 'test'"


def subset(is_labelled: str) -> Column:
    """Return a column that assigns each film to 'train', 'test' or 'unlabelled'.

    Films matching the SQL predicate ``is_labelled`` are 'test' if their id is divisible by 5, otherwise 'train'.
    Splitting by id keeps assignments stable as the catalogue grows.
    """
    return expr(
        f"if({is_labelled}, if(id % 5 = 0, 'test', 'train'), 'unlabelled') AS subset"
    )
