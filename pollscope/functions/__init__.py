"""Column expressions, all evaluated in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or SQL expression to a Column. An existing Column is returned unchanged."""
    return expr(column) if isinstance(column, str) else column


def alias_columns(**expressions: ColumnOrName) -> list[Column]:
    """Alias columns or SQL expressions, e.g. ``groupBy("hour").agg(*alias_columns(votes="sum(is_voted)"))``."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]
