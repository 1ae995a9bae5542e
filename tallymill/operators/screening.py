"""Split rows into valid and rejected sets using a validation rule from ``functions.validity``."""

from pyspark.sql import Column, DataFrame


def filter_valid_rows(df: DataFrame, rejection_reason: Column) -> DataFrame:
    """Return the rows with no rejection reason."""
    return df.filter(rejection_reason.isNull())


def filter_rejected_rows(df: DataFrame, rejection_reason: Column) -> DataFrame:
    """Return the rows that fail validation, with the rejection reason added as ``reason``."""
    return df.filter(rejection_reason.isNotNull()).withColumn(
        "reason", rejection_reason
    )
