"""Writers for published results: snapshot tables, the run manifest, SQL databases.

Storage is plain Parquet folders (one per table) or any JDBC database. A snapshot gets its
name only after all its rows are written; readers trust the manifest, and the manifest
gains a row only after that.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from countywise.operators.aggregates import same_rows

#: Empty file that marks a snapshot folder as written completely by ``write_snapshot``.
PUBLISHED = "_PUBLISHED"

MANIFEST_SCHEMA = StructType(
    [
        StructField("run_date", StringType(), False),
        StructField("run_time", StringType(), False),
        StructField("dbtable", StringType(), False),
        StructField("registered_at", TimestampNTZType(), True),
    ]
)


def _utc(run_at: dt.datetime) -> dt.datetime:
    """A run time as naive UTC; aware times are converted, naive ones are taken as UTC."""
    if run_at.tzinfo is not None:
        run_at = run_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return run_at


def run_stamp(run_at: dt.datetime) -> tuple[str, str, str]:
    """Zero-padded ('yyyy-MM-dd', 'HHmm', 'yyyyMMdd_HHmm') of a UTC run time.

    Computed from the value itself, so neither the session nor the machine time zone
    can change a snapshot name.
    """
    t = _utc(run_at)
    return t.strftime("%Y-%m-%d"), t.strftime("%H%M"), t.strftime("%Y%m%d_%H%M")


def snapshot_name(prefix: str, run_at: dt.datetime) -> str:
    return f"{prefix}_{run_stamp(run_at)[2]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Parquet folder holds the marker of a completed write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` whose writes completed (a folder listing, not a data read)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            sub = status.getPath().toString()
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sub + "/_SUCCESS")):
                out.append(sub)
    return sorted(out)


def write_snapshot(df: DataFrame, warehouse_dir: str, name: str) -> str:
    """Write ``df`` as a new table folder; an existing folder of that name is refused.

    The rows and the marker of a complete snapshot go to a folder of this call alone, which
    is then renamed. A write stopped at any point leaves either no snapshot or a whole one.
    """
    spark, warehouse = df.sparkSession, warehouse_dir.rstrip("/")
    path, draft = f"{warehouse}/{name}", f"{warehouse}/_drafts/{name}-{uuid.uuid4().hex}"
    if path_exists(spark, path):
        raise FileExistsError(f"a table folder {path} already exists")
    df.write.parquet(draft)
    fs, source = _fs(spark, draft)
    fs.create(_fs(spark, f"{draft}/{PUBLISHED}")[1]).close()
    if not fs.rename(source, _fs(spark, path)[1]):
        raise OSError(f"could not rename {draft} to {path}")
    return path


def read_snapshots(spark: SparkSession, warehouse_dir: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of all snapshot tables of a warehouse, read as one scan, and the tables' names.

    Both have the table's name as ``dbtable``. Names come from a folder listing, so a table
    without rows is listed too.
    """
    fs, p = _fs(spark, warehouse_dir)
    found = [s.getPath() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    names = {f.getName(): f.toString() for f in found if not f.getName().startswith(("_", "."))}
    present = spark.createDataFrame([(n,) for n in sorted(names)], "dbtable string")
    if not names:
        return spark.createDataFrame([], schema).withColumn("dbtable", F.lit("")), present
    # a file's path is a URI, in which a plus sign stands for itself
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    name = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    rows = spark.read.schema(schema).parquet(*names.values())
    return rows.select("*", name.alias("dbtable")), present


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    if not path_exists(spark, manifest_dir):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_dir)


def register_snapshot(
    spark: SparkSession,
    manifest_dir: str,
    dbtable: str,
    run_at: dt.datetime,
    registered_at: dt.datetime | None = None,
) -> DataFrame:
    """Append (run_date, run_time, dbtable, registered_at) unless ``dbtable`` is listed.

    The check is an exact, case-sensitive match on the name, so repeated calls leave the
    manifest unchanged. It assumes one registering writer at a time per manifest.
    """
    manifest = read_manifest(spark, manifest_dir)
    listed = manifest.where(F.col("dbtable") == F.lit(dbtable)).limit(1).count() > 0
    if not listed:
        run_row(spark, dbtable, run_at, registered_at).write.mode("append").parquet(manifest_dir)
    return read_manifest(spark, manifest_dir)


def run_row(
    spark: SparkSession, dbtable: str, run_at: dt.datetime, registered_at: dt.datetime | None = None
) -> DataFrame:
    """The manifest row of one run, registered now unless a time is given."""
    run_date, run_time, _ = run_stamp(run_at)
    when = _utc(registered_at or dt.datetime.now(dt.timezone.utc))
    return spark.createDataFrame([(run_date, run_time, dbtable, when)], MANIFEST_SCHEMA)


def publish_snapshot(
    spark: SparkSession,
    df: DataFrame,
    warehouse_dir: str,
    manifest_dir: str,
    run_at: dt.datetime,
    prefix: str = "dmv_trends",
) -> DataFrame:
    """Write ``df`` as the run-stamped snapshot and register it; return the manifest.

    Publishing the same ``run_at`` again writes nothing and adds no row. A snapshot that
    was written but never registered (the job stopped in between) is registered without
    rewriting. Any other folder of that name is refused. A failed write raises before the
    manifest is touched and can be tried again.
    """
    name = snapshot_name(prefix, run_at)
    path = f"{warehouse_dir.rstrip('/')}/{name}"
    manifest = read_manifest(spark, manifest_dir)
    if manifest.where(F.col("dbtable") == F.lit(name)).limit(1).count() > 0:
        return manifest
    if not path_exists(spark, f"{path}/{PUBLISHED}"):
        write_snapshot(df, warehouse_dir, name)
    return register_snapshot(spark, manifest_dir, name, run_at)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append rows to a SQL table over JDBC, creating it from the schema when absent.

    Each partition inserts over its own connection; ``num_partitions`` caps the number of
    concurrent connections the database sees.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    opts = {"batchsize": str(batch_size), **(properties or {})}
    out.write.mode("append").jdbc(url, table, properties=opts)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    split_by: str | None = None,
    bounds: tuple[int, int] | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read a SQL table; with ``split_by``, over several ``connections`` at once.

    The values of the whole-number column ``split_by`` are cut into equal ranges, one per
    connection. ``bounds`` (default: the column's own, found by reading only that column)
    say where to cut and leave out no row: the outer ranges are open and the first one
    also takes the rows without a value.
    """
    whole = spark.read.jdbc(url, table, properties=properties or {})
    if split_by is None or connections < 2:
        return whole
    if bounds is None:
        column = F.col(f"`{split_by}`")
        bounds = tuple(whole.agg(F.min(column), F.max(column)).first())
    if bounds[0] is None or bounds[1] <= bounds[0]:
        return whole
    return spark.read.jdbc(
        url, table, column=split_by, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
        numPartitions=connections, properties=properties or {},
    )


@dataclass(frozen=True)
class SqlTarget:
    """A SQL database and how to talk to it.

    ``properties`` are those of the connection (user, password, driver). At most
    ``connections`` write at once, sending ``batch_size`` rows at a time. ``rename_table`` is the
    database's statement for renaming a table; the default suits MySQL, MariaDB, Db2 and
    Derby, ``ALTER TABLE {old} RENAME TO {new}`` PostgreSQL and others.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    connections: int = 8
    batch_size: int = 10_000
    rename_table: str = "RENAME TABLE {old} TO {new}"


def _run_sql(spark: SparkSession, target: SqlTarget, statement: str) -> None:
    """Run one statement over a connection of its own."""
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for key, value in target.properties.items():
        settings.setProperty(key, value)
    if "driver" in target.properties:
        # loaded the way Spark loads it, so that a driver shipped with the job is found
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        driver = loader.loadClass(target.properties["driver"]).newInstance()
        connection = driver.connect(target.url, settings)
    else:
        connection = jvm.java.sql.DriverManager.getConnection(target.url, settings)
    try:
        command = connection.createStatement()
        command.execute(statement)
        command.close()
    finally:
        connection.close()


def sql_table_exists(spark: SparkSession, target: SqlTarget, table: str) -> bool:
    """Whether a table can be read; errors other than an unknown table are raised."""
    try:
        _run_sql(spark, target, f"SELECT 1 FROM {table} WHERE 1 = 0")
    except Py4JJavaError as error:
        state = getattr(error.java_exception, "getSQLState", lambda: None)()
        if state and state.startswith("42"):  # syntax error or access rule: there is no such table
            return False
        raise
    return True


def write_sql_table(rows: DataFrame, target: SqlTarget, table: str) -> None:
    """Create a SQL table that holds each of ``rows`` exactly once, or nothing of that name.

    ``rows`` must give the same result each time it is read. A database keeps what a task
    wrote before it was lost and repeated, so the rows go to a draft table of this call
    alone, which gets its name once it has been read back and found equal. A stopped write
    leaves a draft ``<table>_draft_...`` that can be dropped at any time.
    """
    spark = rows.sparkSession
    draft = f"{table}_draft_{uuid.uuid4().hex[:8]}"
    write_jdbc(rows, target.url, draft, target.properties, target.connections, target.batch_size)
    back = read_jdbc(spark, target.url, draft, target.properties).select(*rows.columns)
    if not same_rows(rows, back):
        raise OSError(f"table {draft} differs from the rows written to it; run the job again")
    _run_sql(spark, target, target.rename_table.format(old=draft, new=table))
