"""Column reference helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: Column | str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks. A ``Column`` is returned as is."""
    return (
        name if isinstance(name, Column) else F.col("`" + name.replace("`", "``") + "`")
    )
