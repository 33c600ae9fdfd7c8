"""Writers: partitioned snapshots, catalog tables, text records and growing tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str, partition_by: str | list[str] | None = None,
                   fmt: str = "parquet") -> None:
    """Replace everything under ``path`` with ``df``, partitioned by ``partition_by``.

    Overwrite is static, so earlier partitions are removed too, and the commit protocol
    publishes files only when the job completes: a rerun after a stop replaces, never
    appends.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)


def write_new_snapshot(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> DataFrame:
    """Write a new snapshot to ``path`` (a fresh location) and return it read back."""
    write_snapshot(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def extend_table(current: DataFrame, new: DataFrame, path: str, key: str = "id") -> DataFrame:
    """``current`` plus the rows of ``new`` whose ``key`` it lacks, written to a fresh ``path``.

    Nothing but the two tables decides the result. New rows carry stable ids, so extending the
    result again with the same rows adds no second copy.
    """
    added = new.join(current.select(key), key, "left_anti").select(*current.columns)
    return write_new_snapshot(current.unionByName(added), path)


def _quote(name: str) -> str:
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def publish_table(df: DataFrame, name: str, partition_by: str | list[str] | None = None,
                  fmt: str = "parquet", location: str | None = None) -> DataFrame:
    """Create the table's namespace if missing, then replace the table with ``df``.

    A file-based table is written in full to a new folder beside the old version, and only then is
    the table pointed to it: readers see the old rows or the new ones, and a run that stops midway
    leaves the old table as it was. Old versions stay until their owner removes them. The files live
    under ``location`` (a shared folder on a cluster), or else under the namespace's own. Formats
    that replace atomically themselves, such as Iceberg with its runtime on the classpath, do so.
    """
    spark = df.sparkSession
    namespace = name.rsplit(".", 1)[0] if "." in name else spark.catalog.currentDatabase()
    if "." in name:
        stmt = f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}"
        if location:
            stmt += f" LOCATION '{location.rstrip('/')}/{namespace.replace(chr(39), '')}.db'"
        spark.sql(stmt)
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    if fmt not in ("parquet", "orc"):
        writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*columns) if columns else writer).saveAsTable(name)
        return spark.table(name)
    root = location or spark.catalog.getDatabase(namespace).locationUri
    version = f"{root.rstrip('/')}/{name}/version={uuid.uuid4().hex}"
    writer = df.write.format(fmt)
    (writer.partitionBy(*columns) if columns else writer).save(version)
    _point_table(spark, name, df, columns, fmt, version)
    return spark.table(name)


def _point_table(spark, name: str, df: DataFrame, partition_by: list[str], fmt: str, path: str) -> None:
    """Make ``name`` show the files under ``path``; one catalog call if its columns stay the same."""
    fields = [f for f in df.schema if f.name not in partition_by] + [df.schema[c] for c in partition_by]
    place = path.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        now = [(f.name, f.dataType) for f in spark.table(name).schema]
        details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {_quote(name)}").collect()}
        if (now == [(f.name, f.dataType) for f in fields] and details.get("Type") == "EXTERNAL"
                and details.get("Provider", "").lower() == fmt and details.get("Partition Provider") != "Catalog"):
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{place}'")
            return
        spark.sql(f"DROP TABLE {_quote(name)}")
    # Partitions are found in the folder, not listed in the catalog, so one call switches them all.
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in fields)
        parts = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING {fmt}{parts} LOCATION '{place}'")
    finally:
        spark.conf.set(setting, before)


def preview_table(spark, name: str, n: int = 100) -> DataFrame:
    """Any ``n`` rows of a catalog table (a limit without ordering: no sort, no shuffle)."""
    if n < 0:
        raise ValueError("n must be non-negative")
    return spark.table(name).limit(n)


def write_text_records(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write one text record per row from ``column`` and return the records read back."""
    df.select(column).write.mode("overwrite").text(path)
    return df.sparkSession.read.schema("value string").text(path).withColumnRenamed("value", column)
