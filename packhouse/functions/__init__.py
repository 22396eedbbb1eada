"""Column expressions for parsing and formatting cells, using only built-in Spark functions."""

from pyspark.sql import Column

ColumnOrName = Column | str
