"""The stored price table and other written tables.

A table is a catalog table over Parquet files.  Its location holds one folder
per committed write (``commit-<id>``) and is read recursively, so:

* an append first writes its files into a hidden folder (``_staging-<id>``,
  which readers skip because of the leading underscore), then publishes them
  with one folder rename.  Readers see all of a write or none of it.
* the commit folder is also the durable record that the write happened: an
  append whose commit folder exists is skipped, so a restarted run never
  doubles its rows.  Each attempt stages into its own folder, so a stopped
  attempt's files are never reused or removed; they stay hidden.
* a rewrite of the whole table (dedupe, merge, compaction), or of some of its
  commits, writes a complete new version folder next to the current one and
  then points the catalog table at it, a single metadata change.

Old version folders are left in place for readers still on them; removing
them is an operations task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabuline.schemas import STOCKS
from kabuline.workspace import fresh_location


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    s, fs = _hadoop_path(spark, src)
    d, _ = _hadoop_path(spark, dst)
    return bool(fs.rename(s, d))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, name: str = "stocks", location: str | None = None,
                 schema: T.StructType = STOCKS) -> None:
    """Create table ``name`` with ``schema`` if absent; an existing table and
    its rows are left untouched.  ``location`` is the folder of a new table's
    first version, by default a new one in the session's shared folder."""
    if spark.catalog.tableExists(name):
        return
    location = location or fresh_location(spark, name.replace(".", "-"))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'"
    )


def table_location(spark: SparkSession, name: str) -> str:
    row = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .filter("col_name = 'Location'")
        .select("data_type")
        .first()
    )
    return row[0]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _commit_dir(location: str, commit_id: str) -> str:
    return f"{location.rstrip('/')}/commit-{commit_id}"


#: Commits that hold a whole version of the table.
REWRITE = "rewrite-"
#: Marks a commit whose rows a later whole version holds.
CARRIED = "_carried"


def commit_ids(spark: SparkSession, location: str) -> set[str]:
    """Ids of all commits published at ``location``."""
    path, fs = _hadoop_path(spark, location)
    if not fs.exists(path):
        return set()
    names = (entry.getPath().getName() for entry in fs.listStatus(path))
    return {name.removeprefix("commit-") for name in names if name.startswith("commit-")}


def commits(spark: SparkSession, name: str) -> set[str]:
    """Ids of all writes published to table ``name``."""
    return commit_ids(spark, table_location(spark, name))


def _touch(spark: SparkSession, path: str) -> None:
    """An empty file, hidden from readers by the underscore of its name."""
    p, fs = _hadoop_path(spark, path)
    fs.create(p, False).close()


def _staging_dir(location: str, commit_id: str) -> str:
    return f"{location.rstrip('/')}/_staging-{commit_id}-{uuid.uuid4().hex[:12]}"


def is_committed(spark: SparkSession, name: str, commit_id: str) -> bool:
    """Whether write ``commit_id`` has been published to table ``name``."""
    return path_exists(spark, _commit_dir(table_location(spark, name), commit_id))


def stage(df: DataFrame, name: str, commit_id: str) -> str:
    """Write ``df`` into a new hidden staging folder for ``commit_id`` and
    return its path.  Every attempt gets its own folder, so an attempt never
    touches files of an earlier, interrupted one; those stay hidden from
    readers.  Columns are matched to the table by name."""
    spark = df.sparkSession
    columns = spark.table(name).columns
    path = _staging_dir(table_location(spark, name), commit_id)
    df.select(*columns).write.mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, name: str, commit_id: str, staged: str) -> bool:
    """Make a staged write visible with one folder rename.  Returns False when
    the commit was already published (the staged folder then stays hidden)."""
    loc = table_location(spark, name)
    if path_exists(spark, _commit_dir(loc, commit_id)):
        return False
    if not _rename(spark, staged, _commit_dir(loc, commit_id)):
        raise RuntimeError(f"could not publish write {commit_id} of table {name}")
    spark.catalog.refreshTable(name)
    return True


def append(df: DataFrame, name: str = "stocks", commit_id: str | None = None) -> bool:
    """Append ``df`` to table ``name`` in one commit, without deduplication.

    With a ``commit_id`` the append happens at most once: if that commit is
    already published nothing is written and False is returned.  Without one
    every call appends, so appending the same rows twice doubles them.
    """
    spark = df.sparkSession
    commit_id = commit_id or uuid.uuid4().hex
    if is_committed(spark, name, commit_id):
        return False
    return publish(spark, name, commit_id, stage(df, name, commit_id))


def supersede(fresh: dict[str, DataFrame], name: str, earlier: set[str]) -> None:
    """Publish the writes in ``fresh``, by commit id, in place of the ``earlier``
    commits.

    Without earlier commits these are appends.  Otherwise a new version of the
    table gets copies of all other commits beside the new ones, and one catalog
    update switches readers over, so they see either the old rows or the new.
    An append that is published meanwhile stops it."""
    spark = next(iter(fresh.values())).sparkSession
    if not earlier:
        for commit_id, df in fresh.items():
            append(df, name, commit_id)
        return
    current = table_location(spark, name).rstrip("/")
    commits = commit_ids(spark, current)
    carried = {c for c in commits if path_exists(spark, f"{_commit_dir(current, c)}/{CARRIED}")}
    if carried & earlier:
        raise RuntimeError(f"the rows of writes {sorted(carried & earlier)} of table {name} can't be told apart since the table was rewritten")
    version = f"{current.rsplit('/', 1)[0]}/v-{uuid.uuid4().hex[:12]}"
    columns, kept = spark.table(name).columns, sorted(commits - earlier - carried)
    if kept:
        commit = F.regexp_extract("_metadata.file_path", "/commit-([^/]+)/", 1)
        rows = read_table(spark, name).select(*columns, commit.alias("_commit")).filter(F.col("_commit").isin(kept))
        rows.write.partitionBy("_commit").parquet(f"{version}/_copied")
    for commit_id in kept:
        copied = f"{version}/_copied/_commit={commit_id}"
        if path_exists(spark, copied):
            _rename(spark, copied, _commit_dir(version, commit_id))
        else:
            _touch(spark, f"{_commit_dir(version, commit_id)}/_empty")
    for commit_id in carried:
        _touch(spark, f"{_commit_dir(version, commit_id)}/{CARRIED}")
    for commit_id, df in fresh.items():
        df.select(*columns).write.mode("errorifexists").parquet(_commit_dir(version, commit_id))
    if commit_ids(spark, current) != commits:
        raise RuntimeError(f"table {name} was appended to while rows of it were replaced; replace them again")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)


def replace(df: DataFrame, name: str, sort_by: list[str] | None = None,
            partitions: int | None = None, holds: set[str] | None = None) -> str:
    """Rewrite table ``name`` with the rows of ``df`` and switch readers over
    in one catalog update.  Returns the new version folder.

    With ``sort_by`` the rows are range-partitioned and sorted on those
    columns, so each file covers a narrow key range and Parquet row-group
    statistics let readers of one code skip the rest.  Without ``partitions``
    the session's shuffle partitioning applies, which adaptive execution
    sizes to the data.

    The new version keeps the ids of all commits, so a run that was appended
    before is still skipped afterwards; ``holds`` names other ids that its rows
    stand for.  An append that is published while the
    rewrite runs stops it, as its rows would be lost.
    """
    spark = df.sparkSession
    current = table_location(spark, name).rstrip("/")
    parent = current.rsplit("/", 1)[0]
    version = f"{parent}/v-{uuid.uuid4().hex[:12]}"
    out = df.select(*spark.table(name).columns)
    if sort_by:
        ranged = out.repartitionByRange(partitions, *sort_by) if partitions else out.repartitionByRange(*sort_by)
        out = ranged.sortWithinPartitions(*sort_by)
    commits = commit_ids(spark, current)
    out.write.mode("errorifexists").parquet(_commit_dir(version, f"{REWRITE}{uuid.uuid4().hex[:12]}"))
    for commit_id in commits if holds is None else holds:
        if not commit_id.startswith(REWRITE):
            _touch(spark, f"{_commit_dir(version, commit_id)}/{CARRIED}")
    if commit_ids(spark, current) != commits:
        raise RuntimeError(f"table {name} was appended to while it was rewritten; rewrite it again")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)
    return version


def new_table(spark: SparkSession, name: str, root: str, schema: T.StructType = STOCKS) -> str:
    """Create table ``name`` with its first version folder under ``root``."""
    location = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}"
    ensure_table(spark, name, location, schema)
    return location


def save_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` as a new table ``name`` under ``root`` in one commit and
    return the table as read back."""
    spark = df.sparkSession
    new_table(spark, name, root, df.schema)
    append(df, name, commit_id="initial")
    return read_table(spark, name)


def save_split(df: DataFrame, by: str, tables: dict[str, tuple[str, list[str]]], root: str) -> None:
    """Write ``df`` once, split by the values of ``by``, and create a table over
    each part.  ``tables`` holds by value, as text, the table's name and columns."""
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/split-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(by).parquet(folder)
    for value, (name, columns) in tables.items():
        location = f"{folder}/{by}={value}"
        if not path_exists(spark, location):
            _touch(spark, f"{location}/_empty")
        ensure_table(spark, name, location, df.select(*columns).schema)
