"""Feature scaling and Euclidean distances.

These expressions have one term per feature and centroid, so they are built as SQL strings.
With ``Column`` operators, each term would require several Py4J calls.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Points = Iterable[Sequence[float]]


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"


def point_array(points: Points) -> Column:
    """Build an array literal from points. Coordinates must be finite."""
    point_exprs = (
        f"array({', '.join(map(_double_literal, point))})" for point in points
    )
    return F.expr(f"array({', '.join(point_exprs)})").cast("array<array<double>>")


def scaled(column: str, scale: float) -> Column:
    """Divide a column by ``scale``, or return 0 if ``scale`` is 0."""
    return F.expr(
        f"{_quote_identifier(column)} * {_double_literal(1 / scale)}" if scale else "0D"
    )


def squared_distances(columns: Sequence[str], points: Points) -> Column:
    """Return an array of squared distances from the row's ``columns`` to each of ``points``."""

    def build_distance_sql(point: Sequence[float]) -> str:
        pairs = zip(columns, point, strict=True)
        return " + ".join(
            f"power({_quote_identifier(column)} - {_double_literal(coord)}, 2D)"
            for column, coord in pairs
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, points))})")


def array_argmin(column: str) -> Column:
    """Return the 0-based index of the first occurrence of an array column's minimum."""
    return F.expr(
        f"int(array_position({_quote_identifier(column)}, array_min({_quote_identifier(column)}))) - 1"
    )
