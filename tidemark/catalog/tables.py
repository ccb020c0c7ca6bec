"""Catalog tables over lake folders.

External tables point the session catalog at files without copying them;
loads replace a table's rows from files; exports write a table out.  All
DDL goes through ``spark.sql`` with identifiers bound by ``IDENTIFIER``,
never spliced into the statement text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.catalog.formats import resolve_format


def quote_identifier(*parts: str) -> str:
    """A qualified name with every part back-quoted, safe for ``IDENTIFIER(...)``."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def _table_type(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return spark.catalog.getTable(name).tableType


def _drop_external(spark: SparkSession, name: str) -> None:
    kind = _table_type(spark, name)
    if kind is None:
        return
    if kind.upper() == "MANAGED":
        raise ValueError(f"{name} is a managed table; refusing to drop it and its data")
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})


def _schema_ddl(schema: StructType, partition_types: dict[str, str] | None = None) -> str:
    cols = []
    for f in schema.fields:
        col_type = (partition_types or {}).get(f.name, f.dataType.simpleString())
        cols.append(f"`{f.name.replace('`', '``')}` {col_type}")
    return ", ".join(cols)


def external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Create or replace the external table ``name`` over the files at ``location``.

    Only Parquet and Avro are accepted, checked before anything changes.  An
    existing external table of that name is dropped (its files stay); a
    managed table is never dropped.  Returns the table.
    """
    source = resolve_format(fmt)
    _drop_external(spark, name)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:t) USING {source} LOCATION :loc",
        args={"t": name, "loc": location},
    )
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql("ALTER TABLE IDENTIFIER(:t) RECOVER PARTITIONS", args={"t": name})
    return spark.table(name)


def wildcard_root(source_pattern: str) -> str:
    """The folder a source pattern starts from: the text before its first ``*``, cut back
    to the last whole folder (``root/key=*/*.parquet`` gives ``root``)."""
    head = source_pattern.split("*", 1)[0]
    if "*" in source_pattern and not head.endswith("/"):
        head = head.rsplit("/", 1)[0] + "/" if "/" in head else ""
    return head.rstrip("/") or head


def external_table_partitioned(
    spark: SparkSession,
    name: str,
    source_pattern: str,
    fmt: str = "parquet",
    partition_types: dict[str, str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Create or replace an external table over ``key=value`` folders.

    Partition columns are discovered in the folders below the text before
    the first ``*`` of ``source_pattern`` and typed as text, so stamps and
    zero-padded numbers stay as written (``partition_types`` may type named
    keys otherwise, e.g. ``{"ingestion_timestamp": "timestamp"}``).  Every
    existing partition is made visible right away; rerunning after new
    folders appear shows them too.  With ``schema`` (all columns, folder keys
    last, as named in ``partition_types``) nothing is discovered, so the
    folder may even be empty.
    """
    source = resolve_format(fmt)
    location = wildcard_root(source_pattern)
    _drop_external(spark, name)
    if schema is not None:
        partitions = [f.name for f in schema.fields if f.name in (partition_types or {})]
    else:
        # Discover the layout once (schema and which columns come from folders) ...
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:t) USING {source} LOCATION :loc",
            args={"t": name, "loc": location},
        )
        partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
        schema = spark.table(name).schema
        spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": name})
    # ... then declare it with the folder keys as text and register every folder.
    ddl = _schema_ddl(schema, {p: (partition_types or {}).get(p, "string") for p in partitions})
    partition_clause = ""
    if partitions:
        partition_clause = "PARTITIONED BY (" + ", ".join(f"`{p}`" for p in partitions) + ")"
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:t) ({ddl}) USING {source} {partition_clause} LOCATION :loc",
        args={"t": name, "loc": location},
    )
    if partitions:
        spark.sql("ALTER TABLE IDENTIFIER(:t) RECOVER PARTITIONS", args={"t": name})
    return spark.table(name)


def add_partitions(spark: SparkSession, name: str, column: str, values: list[str]) -> None:
    """Make the folders of these ``column`` values visible in the partitioned table ``name``; known ones stay."""
    for start in range(0, len(values), 200):
        specs = " ".join(f"PARTITION (`{column}` = '{v.replace(chr(39), chr(92) + chr(39))}')" for v in values[start : start + 200])
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) ADD IF NOT EXISTS {specs}", args={"t": name})


def truncate_load(
    spark: SparkSession,
    name: str,
    source_uris: list[str] | str,
    fmt: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Replace all rows of table ``name`` with the rows of the files at ``source_uris``.

    Files are found recursively, so ``key=value`` folder names add no
    partition columns.  Formats other than Parquet and Avro fail before the
    table changes.  ``location`` keeps the table's files at a chosen folder
    (an external table); without it the catalog's warehouse is used.
    """
    source = resolve_format(fmt)
    uris = [source_uris] if isinstance(source_uris, str) else list(source_uris)
    df = spark.read.format(source).option("recursiveFileLookup", "true").load(uris)
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)


def export_table(spark: SparkSession, name: str, destination: str, fmt: str = "parquet") -> None:
    """Write table ``name`` to ``destination`` as Snappy Parquet or Avro (format name case-insensitive).

    Any other format fails before anything is written.
    """
    source = resolve_format(fmt)
    writer = spark.table(name).write.format(source).mode("overwrite")
    writer = writer.option("compression", "snappy")
    writer.save(destination)


def read_export(spark: SparkSession, destination: str, fmt: str = "parquet") -> DataFrame:
    """Read files written by :func:`export_table` back in the same format."""
    return spark.read.format(resolve_format(fmt)).load(destination)


def replace_table_as(spark: SparkSession, name: str, query: DataFrame, location: str | None = None) -> DataFrame:
    """Create table ``name`` from ``query``, or replace its rows, columns and types if it exists."""
    writer = query.write.mode("overwrite").format("parquet").option("overwriteSchema", "true")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)


def bound_table_query(spark: SparkSession, query: str, **tables: str) -> DataFrame:
    """Run ``query`` with named markers bound to table names as identifiers.

    Write ``IDENTIFIER(:t)`` in the query and pass ``t="db.people"`` (or a
    name quoted with :func:`quote_identifier`).  Names are bound, never
    pasted into the text, so a name holding quotes or spaces cannot change
    what the query means.  Returns the result as a DataFrame.
    """
    for key, value in tables.items():
        if not isinstance(value, str):
            raise TypeError(f"table name for {key!r} must be text, got {value!r}")
    return spark.sql(query, args=dict(tables))
