"""Relational database sink over JDBC.

Every connection setting comes from the caller; nothing is read from the
environment.  The JDBC driver jar must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_options(url: str, table: str, properties: dict | None = None) -> dict[str, str]:
    """The option map a JDBC write uses (URL, table and caller properties)."""
    if not url.startswith("jdbc:"):
        raise ValueError("a JDBC URL starts with 'jdbc:'")
    options = {"url": url, "dbtable": table}
    for key, value in (properties or {}).items():
        options[str(key)] = str(value)
    return options


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, num_partitions: int | None = None) -> None:
    """Write ``df`` to ``table``; ``num_partitions`` caps concurrent connections."""
    options = jdbc_options(url, table, properties)
    if num_partitions:
        options["numPartitions"] = str(num_partitions)
    df.write.mode(mode).format("jdbc").options(**options).save()
