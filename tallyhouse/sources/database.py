"""Persistent tables, views and SQL functions in the Spark catalog, which outlive the session that defines them.

With a metastore, they are available to later applications. Without one, they last until the application ends and can
be recreated from ``Database.script``, for example by using it as the ``spark-sql`` initialization file.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import as_struct


class SqlFunction(NamedTuple):
    """A scalar or table-valued SQL function that Spark inlines.

    In ``body``, prefix each reference to an object in the same database with ``{db}``.
    """

    name: str
    parameters: str
    returns: str
    body: str

    def definition(self, prefix: str = "") -> str:
        """Return the DDL after ``CREATE FUNCTION``, qualifying the function name and its references with ``prefix``."""
        return f"{prefix}{self.name}({self.parameters}) RETURNS {self.returns} RETURN {self.body.format(db=prefix)}"

    def register(self, spark: SparkSession) -> None:
        """Register a temporary function that resolves names against the session's temporary views and functions."""
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {self.definition()}")


class Database:
    """A catalog database, created if it doesn't exist. It stores only metadata, not table data.

    Definitions replace existing ones of the same name, so a partially failed run can be fixed by rerunning it. DDL runs
    in a separate session so that the caller's temporary views can't shadow tables.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = validate_identifier(name)
        self._session = spark.newSession()
        self._statements = []
        location_clause = (
            f" LOCATION {sql_literal(Folder(spark, location).uri())}"
            if location
            else ""
        )
        self._run(f"CREATE DATABASE IF NOT EXISTS {name}{location_clause}")
        self._run(f"USE {name}")

    def __contains__(self, name: str) -> bool:
        return self._session.catalog.tableExists(validate_identifier(name))

    def add_table(self, name: str, path: str, schema: StructType | str) -> None:
        """Register a Parquet file or folder as an external table.

        Raises ``ValueError`` if the name belongs to a view or a managed table. Replacing a managed table would delete
        its files.
        """
        if (
            name in self
            and self._session.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{self.name}.{name} exists and isn't an external table")
        uri = sql_literal(Folder(self.spark, path).uri())
        if name in self:
            self._session.sql(f"DROP TABLE {name}")
        self._run(
            f"CREATE TABLE IF NOT EXISTS {name} ({as_struct(schema).toDDL()}) USING parquet LOCATION {uri}"
        )
        self.spark.catalog.refreshTable(f"{self.name}.{name}")

    def add_view(self, name: str, query: str) -> None:
        """Create or replace a view. The query may reference this database's tables, views and functions unqualified."""
        self._run(f"CREATE OR REPLACE VIEW {validate_identifier(name)} AS {query}")

    def add_function(self, function: SqlFunction) -> None:
        """Create or replace a function.

        Spark resolves table-valued functions only in the current database, so ``USE`` this one before calling them.
        """
        self._run(f"CREATE OR REPLACE FUNCTION {function.definition(f'{self.name}.')}")

    def script(self) -> str:
        """Return the definitions so far as a SQL script that drops nothing and needs neither Python nor this library."""
        return "".join(f"{statement};\n\n" for statement in self._statements)

    def _run(self, statement: str) -> None:
        self._session.sql(statement)
        self._statements.append(statement)


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a valid unquoted SQL identifier. Raises ``ValueError`` otherwise."""
    if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} isn't a name of letters, digits and underscores")
    return name


def sql_literal(value: str | int | tuple | list) -> str:
    """Format a string or integer as a SQL literal, or a sequence of them as comma-separated literals.

    Dollar signs and semicolons are escaped along with quotes, since Spark substitutes ``${...}`` even inside a literal
    and scripts are split at semicolons.
    """
    if isinstance(value, (tuple, list)):
        return ", ".join(map(sql_literal, value))
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"[\\'$;\r\n]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return f"{value:d}"
