"""JDBC access to a SQL database, for BI tools that cannot read the data lake.

Executors write staging tables in parallel, and a single transaction then merges them all, so each
load is atomic for readers. The database must support ``MERGE`` (for example, PostgreSQL 15+).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from ticketlake.sources.store import Table
from ticketlake.sources.tables import conform_to_schema


def build_merge_statement(
    table: Table, columns: Sequence[str], staging_name: str
) -> str:
    """Build the SQL that upserts a staging table into ``table``, with the same merge semantics as the lake."""
    on_clause = " AND ".join(f't."{name}" = s."{name}"' for name in table.key)
    update_cols = (
        []
        if table.append_only
        else [name for name in columns if name not in (*table.key, *table.fixed)]
    )
    assignments = ", ".join(f'"{name}" = s."{name}"' for name in update_cols)
    update = f"WHEN MATCHED THEN UPDATE SET {assignments}" if update_cols else ""
    insert = (
        f"INSERT ({_quote_columns(columns)}) VALUES ({_quote_columns(columns, 's.')})"
    )
    return f"MERGE INTO {table.name} t USING {staging_name} s ON {on_clause} {update} WHEN NOT MATCHED THEN {insert}"


def _quote_columns(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in names)


@dataclass(frozen=True)
class Database:
    """A database at a JDBC URL, with connection ``properties`` such as the user and password."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 2_000
    max_connections: int = 8

    def read(self, table_name: str, predicates: Sequence[str] = ()) -> DataFrame:
        """Read a table, with one partition for each of the ``predicates``. Filters are pushed down."""
        return self.spark.read.jdbc(
            self.url,
            table_name,
            predicates=list(predicates) or None,
            properties=dict(self.properties),
        )

    def load(self, tables: Mapping[Table, DataFrame]) -> None:
        """Upsert each DataFrame into its table, creating missing tables and columns. Keys must be unique."""
        suffix = uuid.uuid4().hex[:12]
        staging_names = {table: f"{table.name}_staging_{suffix}" for table in tables}
        try:
            for table, df in tables.items():
                self._stage(
                    table, conform_to_schema(df, table.schema), staging_names[table]
                )
            with self._transaction() as statement:
                for table in tables:
                    self._merge(statement, table, staging_names[table])
        finally:
            for name in staging_names.values():
                # After a failure, some staging tables may not exist.
                with suppress(Py4JJavaError), self._transaction() as statement:
                    statement.execute(f"DROP TABLE {name}")

    def _stage(self, table: Table, df: DataFrame, staging_name: str) -> None:
        nested_cols = [
            column.name
            for column in df.schema
            if not isinstance(column.dataType, AtomicType)
        ]
        flat_df = df.withColumns(
            {
                name: F.to_json(name, {"ignoreNullFields": "false"})
                for name in nested_cols
            }
        )
        key_ddl = [
            f"{name} VARCHAR(255)"
            for name, dtype in flat_df.dtypes
            if name in table.key and dtype == "string"
        ]
        options = {
            **self.properties,
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.max_connections),
        }
        if key_ddl:
            options["createTableColumnTypes"] = ", ".join(key_ddl)
        flat_df.write.jdbc(self.url, staging_name, properties=options)
        if not self._exists(table.name):
            flat_df.limit(0).write.jdbc(self.url, table.name, properties=options)
            with self._transaction() as statement:
                statement.execute(
                    f"CREATE UNIQUE INDEX {table.name}_key ON {table.name} ({_quote_columns(table.key)})"
                )

    def _merge(self, statement: Any, table: Table, staging_name: str) -> None:
        source_cols = _get_column_types(statement, staging_name)
        target_cols = _get_column_types(statement, table.name)
        for name, sql_type in source_cols.items():
            if name not in target_cols:
                statement.execute(
                    f'ALTER TABLE {table.name} ADD COLUMN "{name}" {sql_type}'
                )
        statement.execute(build_merge_statement(table, list(source_cols), staging_name))

    def _exists(self, table_name: str) -> bool:
        with suppress(Py4JJavaError), self._transaction() as statement:
            return bool(_get_column_types(statement, table_name))
        return False

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()


def _get_column_types(statement: Any, table_name: str) -> dict[str, str]:
    with closing(
        statement.executeQuery(f"SELECT * FROM {table_name} WHERE 1 = 0")
    ) as result_set:
        metadata = result_set.getMetaData()
        positions = range(1, metadata.getColumnCount() + 1)
        return {
            metadata.getColumnName(position): metadata.getColumnTypeName(position)
            for position in positions
        }
