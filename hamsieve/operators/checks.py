"""Fail-fast DataFrame checks with descriptive error messages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from hamsieve.errors import DataError


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise `DataError` if `df` is missing any of `columns`. No data is read."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise DataError(
            f"required columns are missing from {description}: {', '.join(missing)}"
        )


def require_rows(df: DataFrame, description: str) -> None:
    """Raise `DataError` if `df` is empty."""
    if df.isEmpty():
        raise DataError(f"{description} is empty")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising `DataError` if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataError(f"expected at most {limit:,} {description}, but there are more")
    return rows
