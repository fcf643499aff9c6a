"""Catalog tables: create, append, overwrite, positional insert, views, functions.

Tables are plain Parquet tables in the session catalog.  Parquet has no
transaction log, so every job assumes a single writer per table, checks rows
before it writes (``operators.quality.label_contract``) and replaces a table
by writing a new location and re-pointing the table at it; the files of the
previous version are left where they are.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from stockledger import schemas
from stockledger.functions.numeric import SAFE_TO_DECIMAL_SQL
from stockledger.session import fresh_path


def qualified(namespace: str, name: str, catalog: str | None = None) -> str:
    parts = ([catalog] if catalog else []) + [namespace, name]
    return ".".join(f"`{p}`" for p in parts)


def scan_table(spark: SparkSession, namespace: str, name: str,
               catalog: str | None = None) -> DataFrame:
    """Read a catalog table whose catalog and schema are run parameters."""
    return spark.table(qualified(namespace, name, catalog))


def ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     + ("" if f.nullable else " NOT NULL") for f in schema.fields)


def _name(table: str) -> str:
    return table.replace("`", "")


def create_table(spark: SparkSession, table: str, schema: StructType,
                 location: str | None = None) -> bool:
    """Create a Parquet table if absent; returns True when it was created.

    Tables are created over an explicit location (a fresh folder under the
    work root unless one is given), so dropping or re-pointing them later
    never deletes files.
    """
    if spark.catalog.tableExists(_name(table)):
        return False
    location = location or fresh_path(spark, "table")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns(schema)}) USING parquet "
              f"LOCATION '{location}'")
    return True


def save_new_table(spark: SparkSession, df: DataFrame, table: str,
                   name_hint: str = "table") -> None:
    """Write ``df`` as a new table over a fresh location under the work root."""
    df.write.format("parquet").option("path", fresh_path(spark, name_hint)).saveAsTable(table)


def add_missing_columns(spark: SparkSession, table: str, df: DataFrame) -> list[str]:
    """Widen ``table`` with the columns of ``df`` it lacks; old rows read NULL there."""
    existing = set(spark.table(table).columns)
    extra = [f for f in df.schema.fields if f.name not in existing]
    if extra:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ("
                  + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra) + ")")
    return [f.name for f in extra]


def append_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append by column name, creating the table if absent and widening it for new columns."""
    if spark.catalog.tableExists(_name(table)):
        add_missing_columns(spark, table, df)
        cols = spark.table(table).columns
        aligned = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c)
                              for c in cols])
        aligned.write.insertInto(table)
    else:
        save_new_table(spark, df, table)


def table_location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def replace_table(spark: SparkSession, df: DataFrame, table: str, name_hint: str = "table",
                  schema: StructType | None = None) -> str:
    """Replace a table's rows (and schema) by writing a new location and re-pointing it.

    The new version never reads the location it replaces: it is written to
    a fresh folder first, then the table is defined over that folder.
    Returns the new location.
    """
    location = fresh_path(spark, name_hint)
    out = df if schema is None else df.select(*[F.col(f.name).cast(f.dataType)
                                                for f in schema.fields])
    out.write.mode("error").parquet(location)
    define_table_at(spark, table, schema or out.schema, location)
    return location


def define_table_at(spark: SparkSession, table: str, schema: StructType, location: str) -> None:
    """Point ``table`` at ``location`` with ``schema``, changing only catalog entries.

    A table whose columns stay the same is re-pointed in one step, so a stop at
    any moment leaves either its old or its new rows.  With other columns the
    table is defined anew: an external one is dropped, which keeps its files; a
    managed one, which owns its files, is renamed and stays beside the new one.
    """
    if spark.catalog.tableExists(_name(table)):
        current = [(f.name, f.dataType) for f in spark.table(table).schema.fields]
        if current == [(f.name, f.dataType) for f in schema.fields]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(_name(table))
            return
        if spark.catalog.getTable(_name(table)).tableType == "MANAGED":
            old = f"{_name(table)}_replaced_{uuid.uuid4().hex[:8]}"
            spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
        else:
            spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl_columns(schema)}) USING parquet LOCATION '{location}'")


def overwrite_table(spark: SparkSession, df: DataFrame, table: str,
                    name_hint: str = "table") -> str:
    """Replace every row of ``table`` with ``df``, merging schemas.

    The table keeps its columns (in order, NULL where ``df`` lacks them) and
    gains the new columns of ``df`` after them.  Returns the new location.
    """
    if not spark.catalog.tableExists(_name(table)):
        return replace_table(spark, df, table, name_hint)
    old = spark.table(table).schema
    have = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in have
            else F.lit(None).cast(f.dataType).alias(f.name) for f in old.fields]
    cols += [F.col(c) for c in df.columns if c not in set(old.names)]
    return replace_table(spark, df.select(*cols), table, name_hint)


def create_partitioned_table(spark: SparkSession, table: str, columns: str, column: str,
                             name_hint: str = "partitions") -> None:
    """Create a Parquet table partitioned by ``column`` if absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"PARTITIONED BY (`{column}`) LOCATION '{fresh_path(spark, name_hint)}'")


def _partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Values of ``column`` that have a subfolder ``column=value`` under ``folder``,
    taken from the file listing (no rows are read)."""
    try:
        files = spark.read.parquet(folder).inputFiles()
    except AnalysisException:
        return []
    found = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith(f"{column}="):
                found.add(unquote(part.split("=", 1)[1]))
    return sorted(found)


def replace_partitions(spark: SparkSession, df: DataFrame, table: str, column: str,
                       name_hint: str = "partitions") -> list[str]:
    """Write ``df`` partitioned by ``column`` into a new folder, then point each written
    partition of ``table`` (created if absent) at its new subfolder.

    Partitions not in ``df`` keep their rows; replaced partitions keep their old
    files, which no longer belong to the table.  Returns the values written.
    The rebalance hint lets adaptive execution split a large partition value
    over several tasks and files.
    """
    if not spark.catalog.tableExists(_name(table)):
        fields = [f for f in df.schema.fields if f.name != column]
        part = next(f for f in df.schema.fields if f.name == column)
        create_partitioned_table(spark, table, ddl_columns(StructType(fields + [part])), column,
                                 name_hint)
    version = fresh_path(spark, name_hint)
    df.hint("rebalance", column).write.mode("error").partitionBy(column).parquet(version)
    values = _partition_values(spark, version, column)
    existing = {row[0].split("=", 1)[1] for row in
                spark.sql(f"SHOW PARTITIONS {table}").collect()}
    specs = {v: (f"PARTITION (`{column}` = '{v}')", f"'{version}/{column}={quote(v)}'")
             for v in values}
    new = [v for v in values if v not in existing]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS "
                  + " ".join(f"{specs[v][0]} LOCATION {specs[v][1]}" for v in new))
    for v in values:
        if v in existing:
            spark.sql(f"ALTER TABLE {table} {specs[v][0]} SET LOCATION {specs[v][1]}")
    spark.catalog.refreshTable(_name(table))
    return values


def insert_by_position(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Insert rows by column position, casting the i-th value to the i-th column's type."""
    target = spark.table(table).schema
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{table} has {len(target.fields)} columns, rows have {len(df.columns)}")
    cast = df.select(*[F.col(f"`{src}`").cast(f.dataType).alias(f.name)
                       for src, f in zip(df.columns, target.fields)])
    cast.write.insertInto(table)


def as_text(df: DataFrame) -> DataFrame:
    """Every value as text, the way literal inserts arrive."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def create_inventory_tables(spark: SparkSession, namespace: str, header_schema: StructType,
                            txn_schema: StructType, calendar_schema: StructType,
                            catalog: str | None = None) -> dict[str, bool]:
    """Create the three typed inventory tables if absent (True where created)."""
    return {
        "inventory_header": create_table(spark, qualified(namespace, "inventory_header", catalog),
                                         header_schema),
        "inventory_transaction": create_table(
            spark, qualified(namespace, "inventory_transaction", catalog), txn_schema),
        "calendar_dim": create_table(spark, qualified(namespace, "calendar_dim", catalog),
                                     calendar_schema),
    }


def publish_views(spark: SparkSession, namespace: str, catalog: str | None = None) -> None:
    """Create or replace the transaction-header and transaction-calendar views."""
    t = qualified(namespace, "inventory_transaction", catalog)
    h = qualified(namespace, "inventory_header", catalog)
    c = qualified(namespace, "calendar_dim", catalog)
    spark.sql(f"""CREATE OR REPLACE VIEW {qualified(namespace, 'v_inventory_txn_header', catalog)} AS
        SELECT t.transaction_id, t.inventory_id, h.location_id, t.transaction_date, t.total_value
        FROM {t} t INNER JOIN {h} h ON t.inventory_id = h.inventory_id""")
    day = ("date_from_unix_date(CAST((unix_micros(t.transaction_date) - "
           "pmod(unix_micros(t.transaction_date), 86400000000)) / 86400000000 AS INT))")
    spark.sql(f"""CREATE OR REPLACE VIEW {qualified(namespace, 'v_inventory_txn_calendar', catalog)} AS
        SELECT t.transaction_id, c.calendar_date, c.fiscal_year, c.fiscal_month, c.fiscal_quarter
        FROM {t} t INNER JOIN {c} c ON {day} = c.calendar_date""")


def register_safe_to_decimal(spark: SparkSession, namespace: str,
                             catalog: str | None = None) -> None:
    """Register the numeric-text rule as the SQL function ``<namespace>.safe_to_decimal``."""
    spark.sql(f"CREATE OR REPLACE FUNCTION {qualified(namespace, 'safe_to_decimal', catalog)}"
              f"(s STRING) RETURNS DECIMAL(38,10) RETURN {SAFE_TO_DECIMAL_SQL}")


def deploy_inventory_objects(spark: SparkSession, header_schema: StructType,
                             txn_schema: StructType, catalog: str | None = None,
                             inventory_schema: str = "inventory",
                             masterdata_schema: str = "masterdata") -> DataFrame:
    """Create schemas and tables when absent, replace views and the function.

    Returns one row per object with CREATED, EXISTS (schema or table kept)
    or REPLACED (view or function redefined).  Safe to run again.
    """
    results = []
    prefix, within = (f"`{catalog}`.", f"{catalog}.") if catalog else ("", "")
    for ns in (inventory_schema, masterdata_schema):
        existed = spark.catalog.databaseExists(f"{within}{ns}")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}`{ns}`")
        results.append((ns, "SCHEMA", "EXISTS" if existed else "CREATED"))
    created = create_inventory_tables(spark, inventory_schema, header_schema, txn_schema,
                                      schemas.CALENDAR_DIM, catalog)
    for name, was_created in created.items():
        results.append((f"{inventory_schema}.{name}", "TABLE",
                        "CREATED" if was_created else "EXISTS"))
    views = ["v_inventory_txn_header", "v_inventory_txn_calendar"]
    view_existed = {v: spark.catalog.tableExists(f"{within}{inventory_schema}.{v}") for v in views}
    publish_views(spark, inventory_schema, catalog)
    for v in views:
        results.append((f"{inventory_schema}.{v}", "VIEW",
                        "REPLACED" if view_existed[v] else "CREATED"))
    fn_existed = spark.catalog.functionExists(
        f"{within}{masterdata_schema}.safe_to_decimal")
    register_safe_to_decimal(spark, masterdata_schema, catalog)
    results.append((f"{masterdata_schema}.safe_to_decimal", "FUNCTION",
                    "REPLACED" if fn_existed else "CREATED"))
    return spark.createDataFrame(results, "object_name string, object_type string, action string")
