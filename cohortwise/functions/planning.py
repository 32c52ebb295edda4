"""An optimizer barrier that prevents expensive expressions from being duplicated or fused."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so it is evaluated once per row, without changing its value.

    Otherwise, predicate pushdown inlines a projected expression into every filter that uses it,
    re-parsing the line for each predicate. Adjacent projections are also fused into one method,
    which the JVM does not JIT-compile above 8 KB. Neither optimization crosses a generator.
    """
    return F.explode(F.array(expr))
