"""Versioned cell tables: bulk puts, row deletes, scans, lookups, row views.

A cell is (row_key, family, qualifier), compared exactly; each stored row is
one version of a cell. Every operation reads a snapshot and returns (or
writes) a new one -- parquet has no in-place update, and a snapshot being
read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir, use_utc
from ..sources.tables import read_table

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]


def cell_store(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "cell_store")


def cell_mutations(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "cell_mutations")


def latest_versions(cells: DataFrame) -> DataFrame:
    """The newest version of every cell (a partial max aggregate per cell)."""
    best = cells.groupBy(*CELL).agg(F.max(F.struct("version", "value")).alias("_b"))
    return best.select(*CELL, F.col("_b.version").alias("version"),
                       F.col("_b.value").alias("value"))


def _candidates(store: DataFrame, puts: DataFrame) -> DataFrame:
    """Stored versions and puts, ranked so that a put beats the store on an
    equal version and a later mutation beats an earlier one."""
    stored = store.select(*CELL_COLUMNS, F.lit(0).alias("_src"),
                          F.lit(None).cast("long").alias("mutation_id"))
    put = puts.select(*CELL_COLUMNS, F.lit(1).alias("_src"), "mutation_id")
    return stored.unionByName(put)


def _winners(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy(*CELL).agg(
        F.max(F.struct("version", "_src", "mutation_id", "value")).alias("_b"))
    return best.select(*CELL, F.col("_b.version").alias("version"),
                       F.col("_b.value").alias("value"))


def apply_puts(store: DataFrame, mutations: DataFrame) -> DataFrame:
    """Cells after applying every ``put``, keeping one version per cell."""
    puts = mutations.where(F.col("op") == "put")
    return _winners(_candidates(store, puts))


def delete_rows(store: DataFrame, mutations: DataFrame) -> DataFrame:
    """Every stored version of rows not named by a ``delete``."""
    keys = mutations.where(F.col("op") == "delete").select("row_key").distinct()
    return store.join(keys, "row_key", "left_anti").select(*CELL_COLUMNS)


def replay_mutations(store: DataFrame, mutations: DataFrame) -> DataFrame:
    """The current view after the whole log: puts, then row deletes by version.

    A delete of a row with version V removes every candidate of the row with
    version <= V, so per row only the largest delete version matters; it is
    one row per deleted key, joined to the candidates on row_key (adaptive
    execution splits a hot row's partition).
    """
    puts = mutations.where(F.col("op") == "put")
    cutoff = (mutations.where(F.col("op") == "delete")
              .groupBy("row_key").agg(F.max("version").alias("_deleted_upto")))
    candidates = _candidates(store, puts).join(cutoff, "row_key", "left")
    kept = candidates.where(F.col("_deleted_upto").isNull()
                            | (F.col("version") > F.col("_deleted_upto")))
    return _winners(kept.drop("_deleted_upto"))


def get_rows(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Latest version of each cell of the requested rows."""
    wanted = store.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return latest_versions(wanted)


def get_cells(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest version of each requested (row_key, family, qualifier)."""
    wanted = store.join(requests.select(*CELL).distinct(), CELL, "left_semi")
    return latest_versions(wanted)


def wide_rows(store: DataFrame) -> DataFrame:
    """One row per key: a map of 'family:qualifier' to its current value."""
    latest = latest_versions(store)
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    out = latest.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))
    return out.select("row_key", "cells", F.size("cells").cast("int").alias("n_cells"))


# --- jobs over the folder of tables --------------------------------------------------

def cell_scan_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_versions(cell_store(spark, base_dir))


def cell_apply_puts(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_puts(cell_store(spark, base_dir), cell_mutations(spark, base_dir))


def cell_delete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return delete_rows(cell_store(spark, base_dir), cell_mutations(spark, base_dir))


def cell_replay_mutations(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_mutations(cell_store(spark, base_dir), cell_mutations(spark, base_dir))


def cell_get_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return get_rows(cell_store(spark, base_dir), cell_mutations(spark, base_dir))


def cell_get_column(spark: SparkSession, base_dir: str) -> DataFrame:
    muts = cell_mutations(spark, base_dir).where(F.col("op") == "put")
    return get_cells(cell_store(spark, base_dir), muts)


def cell_wide_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return wide_rows(cell_store(spark, base_dir))


def write_snapshot(result: DataFrame, snapshot_path: str) -> None:
    """Write a new snapshot folder; callers pick a path not being read."""
    result.write.mode("errorifexists").parquet(snapshot_path)


def save_bucketed_snapshot(spark: SparkSession, cells: DataFrame, table: str, path: str,
                           buckets: int = 64) -> DataFrame:
    """Save a snapshot as a table bucketed and sorted by row key.

    Scans for the latest version per cell, row lookups and mutation replays
    all group or join on the row key first; reading a bucketed snapshot they
    find the store already hash-partitioned by it and skip its shuffle.
    """
    (cells.write.mode("errorifexists").format("parquet")
     .bucketBy(buckets, "row_key").sortBy("row_key", "family", "qualifier")
     .option("path", path).saveAsTable(table))
    return spark.table(table)


# --- namespaces and tables ---------------------------------------------------------------

def create_namespace(spark: SparkSession, name: str, properties: dict[str, str] | None = None,
                     location: str | None = None) -> bool:
    """Create a namespace; False when it already exists."""
    if spark.catalog.databaseExists(name):
        return False
    props = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
    stmt = f"CREATE NAMESPACE {name}"
    if location:
        stmt += f" LOCATION '{location}'"
    if props:
        stmt += f" WITH DBPROPERTIES ({props})"
    spark.sql(stmt)
    return True


def create_cell_table(spark: SparkSession, name: str, families: list[str], location: str,
                      max_versions: int = 1, compression: str = "snappy") -> bool:
    """Create a versioned cell table partitioned by family; False if it exists."""
    if spark.catalog.tableExists(name):
        return False
    spark.sql(f"""
        CREATE TABLE {name} (row_key STRING, qualifier STRING, version BIGINT, value STRING,
                             family STRING)
        USING parquet PARTITIONED BY (family) LOCATION '{location}'
        TBLPROPERTIES ('families' = '{",".join(families)}', 'max_versions' = '{max_versions}',
                       'compression' = '{compression}')""")
    return True


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def drop_cell_table(spark: SparkSession, name: str) -> bool:
    """Drop a table; False when there is nothing to drop."""
    if not spark.catalog.tableExists(name):
        return False
    spark.sql(f"DROP TABLE {name}")
    return True


def load_cells(spark: SparkSession, name: str, cells: DataFrame, max_versions: int = 1) -> None:
    """Append the newest ``max_versions`` versions of each cell to a (new) table."""
    from pyspark.sql import Window

    w = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    kept = cells.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_versions)
    kept.select("row_key", "qualifier", "version", "value", "family") \
        .write.mode("append").insertInto(name)


def cell_table_admin(spark: SparkSession, base_dir: str, namespace: str | None = None,
                     table: str = "store") -> DataFrame:
    """Create a namespace and a one-version cell table, load the store into it
    and report what the table holds per family, with its properties.

    The table lives in a fresh folder under the shared checkpoint root, by default in a
    namespace of its own; an existing table of the given name is an error.
    """
    root = new_work_dir(spark, "cell_tables")
    namespace = namespace or f"cells_{root.rsplit('/', 1)[-1]}"
    create_namespace(spark, namespace, {"purpose": "versioned cells"}, f"{root}/{namespace}.db")
    name = f"{namespace}.{table}"
    if not create_cell_table(spark, name, ["info", "stats"], f"{root}/{namespace}.db/{table}"):
        raise ValueError(f"the table {name} exists already")
    load_cells(spark, name, cell_store(spark, base_dir))
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    summary = spark.table(name).groupBy("family").agg(
        F.count(F.lit(1)).alias("cells"), F.countDistinct("row_key").alias("rows"))
    return summary.select(F.lit(name).alias("table"), "family", "cells", "rows",
                          F.lit(props.get("max_versions")).alias("max_versions"),
                          F.lit(table_exists(spark, name)).alias("exists"))


# --- independent SQL of the same results (DuckDB, raw tables by name) --------

CELL_SCAN_LATEST_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM cell_store GROUP BY ALL
"""

_CANDIDATES = """
SELECT row_key, family, qualifier, version, value, 0 AS src, NULL::BIGINT AS mutation_id FROM cell_store
UNION ALL
SELECT row_key, family, qualifier, version, value, 1 AS src, mutation_id FROM cell_mutations
WHERE op = 'put'
"""

CELL_APPLY_PUTS_SQL = f"""
SELECT row_key, family, qualifier, b.version AS version, b.value AS value FROM (
  SELECT row_key, family, qualifier,
         max(struct_pack(version := version, src := src, m := coalesce(mutation_id, -1),
                         value := value)) AS b
  FROM ({_CANDIDATES}) GROUP BY ALL)
"""

CELL_DELETE_ROWS_SQL = """
SELECT row_key, family, qualifier, version, value FROM cell_store
WHERE row_key NOT IN (SELECT row_key FROM cell_mutations WHERE op = 'delete')
"""

CELL_REPLAY_MUTATIONS_SQL = f"""
WITH d AS (SELECT row_key, max(version) AS upto FROM cell_mutations WHERE op = 'delete' GROUP BY ALL),
c AS (SELECT c.* FROM ({_CANDIDATES}) AS c LEFT JOIN d USING (row_key)
      WHERE d.upto IS NULL OR c.version > d.upto)
SELECT row_key, family, qualifier, b.version AS version, b.value AS value FROM (
  SELECT row_key, family, qualifier,
         max(struct_pack(version := version, src := src, m := coalesce(mutation_id, -1),
                         value := value)) AS b
  FROM c GROUP BY ALL)
"""

CELL_GET_ROWS_SQL = f"""
SELECT * FROM ({CELL_SCAN_LATEST_SQL})
WHERE row_key IN (SELECT row_key FROM cell_mutations)
"""

CELL_GET_COLUMN_SQL = f"""
SELECT l.* FROM ({CELL_SCAN_LATEST_SQL}) AS l
SEMI JOIN (SELECT DISTINCT row_key, family, qualifier FROM cell_mutations WHERE op = 'put') AS r
USING (row_key, family, qualifier)
"""

CELL_WIDE_ROWS_SQL = f"""
SELECT row_key, map_from_entries(list(struct_pack(k := family || ':' || qualifier, v := value)))
       AS cells, CAST(count(*) AS INTEGER) AS n_cells
FROM ({CELL_SCAN_LATEST_SQL}) GROUP BY row_key
"""
