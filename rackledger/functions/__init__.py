"""Column expressions shared by the jobs. All use only Spark built-in functions and run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName | float) -> Column:
    """Convert a value to a Column, treating a string as a column name and a number as a literal."""
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)
