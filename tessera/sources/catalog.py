"""Catalog helpers: views, delimited text tables and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import unique_name


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def sql_view(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as session views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def global_view(df: DataFrame, name: str | None = None) -> str:
    """Register a view shared by every session of this application; returns
    its qualified name (``global_temp.<name>``)."""
    view = name or unique_name("shared")
    df.createOrReplaceGlobalTempView(view)
    return f"global_temp.{view}"


def create_delimited_table(spark: SparkSession, database: str, table: str, schema_ddl: str, sep: str = "\t",
                           location: str | None = None, null_marker: str = "\\N") -> str:
    """Create (or replace) a delimited text table and return its qualified name.

    Uses the CSV data source with ``sep`` as the field separator and
    ``null_marker`` for nulls, so null and empty text stay distinct.  With a
    ``location`` the table is external and its files live there.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")
    name = f"{database}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
    sep_lit = sep.replace("\\", "\\\\").replace("'", "\\'")
    null_lit = null_marker.replace("\\", "\\\\").replace("'", "\\'")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE {_ident(name)} ({schema_ddl}) USING csv "
        f"OPTIONS (sep '{sep_lit}', nullValue '{null_lit}', escape '\"', header 'false', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'){where}"
    )
    return name


def list_catalog(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Databases, or the tables of one database."""
    if database is None:
        return spark.sql("SHOW DATABASES")
    return spark.sql(f"SHOW TABLES IN {_ident(database)}")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables in ``database`` (a short list from the catalog)."""
    return [t.name for t in spark.catalog.listTables(database)]
