"""Sparse vectors as arrays of cells: `array<struct<idx int, val double>>`, ascending by `idx`.

Cells are plain SQL values, so scaling and linear scoring need no user-defined function and any
Parquet reader can open a stored matrix. They become ML vectors only where MLlib takes over.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hamsieve.functions.numeric import double_array


def sparse_entry(idx: Column, val: Column) -> Column:
    """One position of a vector with its value."""
    return F.struct(idx.cast("int").alias("idx"), val.cast("double").alias("val"))


def non_zero_entries(values: Sequence[Column], first_idx: int = 0) -> Column:
    """Cells for the values that are not 0, at consecutive positions from `first_idx`."""
    cells = F.array(
        *(
            sparse_entry(F.lit(idx), value)
            for idx, value in enumerate(values, first_idx)
        )
    )
    return F.filter(cells, lambda entry: entry["val"] != 0)


def map_values(cells: Column, change: Callable[[Column, Column], Column]) -> Column:
    """Replace every value by `change(idx, val)`; absent cells stay absent."""
    return F.transform(
        cells,
        lambda entry: sparse_entry(entry["idx"], change(entry["idx"], entry["val"])),
    )


def divide(cells: Column, divisors: Iterable[float]) -> Column:
    """Divide every value by the divisor of its position."""
    by_position = double_array(divisors)
    return map_values(cells, lambda idx, val: val / by_position[idx])


def dot(cells: Column, weights: Iterable[float]) -> Column:
    """The inner product with a constant dense vector."""
    by_position = double_array(weights)
    return F.aggregate(
        cells,
        F.lit(0.0),
        lambda total, entry: total + entry["val"] * by_position[entry["idx"]],
    )


def from_sparse_vector(vector: Column) -> Column:
    """The cells of an MLlib vector in sparse form."""
    parts = F.unwrap_udt(vector)
    return F.arrays_zip(parts["indices"].alias("idx"), parts["values"].alias("val"))


def to_sparse_vector(cells: Column, width: int) -> Column:
    """An MLlib vector of `width` positions that holds the cells."""
    parts = F.struct(
        F.lit(0).alias("type"),
        F.lit(width).alias("size"),
        cells["idx"].alias("indices"),
        cells["val"].alias("values"),
    )
    # SQL cannot cast a struct to the vector type, but it can parse one, without leaving the JVM.
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(parts.alias("vector"))), schema)["vector"]
