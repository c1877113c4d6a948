"""Distances between a row's coordinates and a small, fixed set of centroids."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Point = tuple[float, ...]


def squared_distance(coordinate_cols: Sequence[str], centroid: Point) -> Column:
    """Return the squared Euclidean distance to the centroid, using plain arithmetic that supports Spark codegen."""
    diffs = [
        f"(`{name}` - {float(value)!r}D)"
        for name, value in zip(coordinate_cols, centroid, strict=True)
    ]
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def squared_distances(
    coordinate_cols: Sequence[str], centroids: Iterable[Point]
) -> Column:
    """Return an array of squared distances to each centroid, in input order."""
    return F.array(
        *[squared_distance(coordinate_cols, centroid) for centroid in centroids]
    )


def value_at_argmin(distances: Column, values: Iterable) -> Column:
    """Return the element of `values` at the position of the minimum distance. Ties resolve to the first position."""
    min_position = F.array_position(distances, F.array_min(distances))
    return F.element_at(F.lit(list(values)), min_position.cast("int"))
