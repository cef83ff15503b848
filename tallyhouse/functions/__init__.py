"""Column expressions for dates, numbers, text and labels, using Spark built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing expressions through unchanged."""
    return F.col(column) if isinstance(column, str) else column
