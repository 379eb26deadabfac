"""Landing extracts in the lake as Parquet tables.

Layout: ``<lake>/<dataset>/<table>`` holds one Parquet table per extract.
A dataset is complete when its manifest (``<lake>/<dataset>/_manifest``) has
been committed; the manifest is written last, so a load that stopped half
way is simply redone, and a complete one is skipped. Folders starting with
'_' are invisible to Spark's readers, so the manifest and the landing area
never show up as tables.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, NumericType, StringType, StructField, StructType

from epistats.sources.csv import first_types, read_csv
from epistats.sources.files import checksums, copy_files, copy_stream, filesystem, list_files, spread

MANIFEST_SCHEMA = StructType(
    [
        StructField("member", StringType(), True),
        StructField("table", StringType(), True),
        StructField("status", StringType(), True),
        StructField("rows", LongType(), True),
        StructField("columns", IntegerType(), True),
    ]
)

MEMBER_SCHEMA = "archive string, member string, size long, unsafe boolean"


def path_exists(uri: str) -> bool:
    """Whether a file or folder exists at ``uri`` (metadata call on the driver)."""
    from pyarrow import fs

    filesys, path = filesystem(uri)
    return filesys.get_file_info(path).type != fs.FileType.NotFound


def subfolders(uri: str) -> list[str]:
    """Names of the direct subfolders of ``uri`` that do not start with '_' or '.'."""
    from pyarrow import fs

    filesys, path = filesystem(uri)
    infos = filesys.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(
        i.base_name
        for i in infos
        if i.type == fs.FileType.Directory and not i.base_name.startswith(("_", "."))
    )


def csv_table_name(member: str) -> str | None:
    """Table name for an archive member: its file name with a final '.csv' removed.

    Only a lower-case '.csv' suffix counts; anything else (including '.CSV')
    is not a CSV extract and is skipped.
    """
    name = posixpath.basename(member)
    if not name.endswith(".csv") or len(name) == len(".csv"):
        return None
    return name[: -len(".csv")]


def unsafe_member(member: str) -> bool:
    """True for member names that would escape the landing folder."""
    parts = member.replace("\\", "/").split("/")
    return member.startswith(("/", "\\")) or bool(re.match(r"^[A-Za-z]:", member)) or ".." in parts


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for uri in pdf["path"]:
            filesys, path = filesystem(uri)
            with filesys.open_input_file(path) as handle, zipfile.ZipFile(handle) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    rows.append((uri, info.filename, info.file_size, unsafe_member(info.filename)))
        yield pd.DataFrame(rows, columns=["archive", "member", "size", "unsafe"])


def archive_members(spark: SparkSession, archives: str) -> DataFrame:
    """(archive, member, size, unsafe) for every file inside the zip archive(s) at ``archives``.

    Each task opens its archives and reads only their central directories.
    """
    return list_files(spark, archives).select("path").mapInPandas(_list_members, MEMBER_SCHEMA)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sizes = []
        for uri, member, target in zip(pdf["archive"], pdf["member"], pdf["target"]):
            src_fs, src_path = filesystem(uri)
            dst_fs, dst_path = filesystem(target)
            dst_fs.create_dir(posixpath.dirname(dst_path), recursive=True)
            with src_fs.open_input_file(src_path) as handle, zipfile.ZipFile(handle) as archive:
                with archive.open(member) as src, dst_fs.open_output_stream(dst_path) as dst:
                    sizes.append(copy_stream(src, dst))
        yield pd.DataFrame({"member": pdf["member"], "target": pdf["target"], "bytes": sizes})


def expand_members(members: DataFrame, landing: str) -> DataFrame:
    """Stream each member to ``<landing>/<member>``; one member per task.

    Returns (member, target, bytes) when evaluated. Members are spread over
    tasks by target, so a large archive expands in parallel; each member
    streams in chunks and is never held whole in memory.
    """
    targets = members.select(
        "archive", "member", F.concat(F.lit(landing.rstrip("/") + "/"), F.col("member")).alias("target")
    )
    return spread(targets, "target").mapInPandas(_extract, "member string, target string, bytes long")


def check_table_names(members: list[str], names: Mapping[str, str] = {}) -> None:
    """Raise if two CSV members would land as the same table (one would replace the other)."""
    tables = [names.get(t, t) for t in map(csv_table_name, members) if t is not None]
    clashes = sorted({t for t in tables if tables.count(t) > 1})
    if clashes:
        raise ValueError(f"several CSV members land as the same table: {clashes}")


def _landed(spark: SparkSession, out: str) -> DataFrame | None:
    """The manifest of a complete load: itself written, and every table that it calls loaded."""
    if not path_exists(f"{out}/_manifest/_SUCCESS"):
        return None
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{out}/_manifest")
    loaded = manifest.where("status = 'loaded'").select("table").collect()
    return manifest if all(path_exists(f"{out}/{r['table']}/_SUCCESS") for r in loaded) else None


def _store_csv(spark: SparkSession, location: str, target: str, csv_options: Mapping) -> None:
    """Write the CSV file(s) at ``location`` as the Parquet table ``target``; types are inferred from all values only if those of the first lines don't fit."""
    if not csv_options and (types := first_types(spark, location)) is not None:
        try:
            read_csv(spark, location, schema=types).write.mode("overwrite").parquet(target)
            return
        except (PySparkException, Py4JJavaError):
            pass  # a later value needs a wider type; any other error comes again below
    read_csv(spark, location, **csv_options).write.mode("overwrite").parquet(target)


# Members that are landed at the same time. One task expands a member; meanwhile the others have the rest of the cluster.
MEMBERS_AT_ONCE = 4


def _land_members(
    spark: SparkSession, members: list[tuple[str, str]], out: str, names: Mapping[str, str], csv_options: Mapping, fetch: Callable[[str], None] | None = None
) -> DataFrame:
    """Convert each CSV member (name, landed URI) to ``<out>/<table>``, after ``fetch`` has put it there; write the manifest last."""
    check_table_names([m for m, _ in members], names)

    def land(member: str, uri: str) -> tuple:
        table = csv_table_name(member)
        table = names.get(table, table)
        if table is None:
            return member, None, "skipped", None, None
        if fetch is not None:
            fetch(member)
        target = f"{out}/{table}"
        _store_csv(spark, uri, target, csv_options)
        landed = spark.read.parquet(target)
        return member, table, "loaded", landed.count(), len(landed.columns)

    with ThreadPoolExecutor(MEMBERS_AT_ONCE) as pool:
        # Each call is wrapped on its own: it takes this thread's job settings along.
        landings = [pool.submit(inheritable_thread_target(spark)(land), *member) for member in sorted(members)]
        try:
            manifest = [landing.result() for landing in landings]
        finally:
            for landing in landings:
                landing.cancel()
    manifest_path = f"{out}/_manifest"
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        manifest_path
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)


def land_folder(spark: SparkSession, folder: str, lake: str, dataset: str, names: Mapping[str, str] = {}, **csv_options) -> DataFrame:
    """Land every CSV file of ``folder`` as its own Parquet table, once.

    Each CSV file becomes ``<lake>/<dataset>/<stem>`` with its own schema
    (the files are never read as one table: their columns differ). A subfolder
    counts as one file whose parts it holds, as Spark writes them. Other
    files are reported as skipped. The inputs are only read. ``names`` maps
    stems to other table names; ``csv_options`` go to ``read_csv``.
    """
    out = f"{lake.rstrip('/')}/{dataset}"
    if (landed := _landed(spark, out)) is not None:
        return landed
    members = [(r["name"], r["path"]) for r in list_files(spark, folder).select("path", "name").collect()]
    members += [(name, f"{folder.rstrip('/')}/{name}") for name in subfolders(folder)]
    return _land_members(spark, members, out, names, csv_options)


def _delivered(spark: SparkSession, folder: str) -> dict[str, str]:
    """The checksum of every file of ``folder``; a subfolder counts as one file, whose parts it holds."""
    inside = F.substring_index("path", f"{filesystem(folder)[1].rstrip('/')}/", -1)
    files = list_files(spark, folder, recursive=True).select("path", "length")
    parts = checksums(files).select(F.substring_index(inside, "/", 1).alias("file"), "path", "checksum")
    every = F.transform(F.sort_array(F.collect_list(F.struct("path", "checksum"))), lambda part: part["checksum"])
    return {r["file"]: r["checksum"] for r in parts.groupBy("file").agg(F.array_join(every, ",").alias("all")).select("file", F.sha2("all", 256).alias("checksum")).collect()}


def land_changes(spark: SparkSession, folder: str, lake: str, dataset: str, names: Mapping[str, str] = {}, **csv_options) -> DataFrame:
    """Land those CSV files of ``folder`` that are new, or whose bytes differ from what their table was landed from.

    Returns (file, state, loaded, rows) for every file delivered or landed
    before. States: 'new', 'changed', 'unchanged', 'missing' (not delivered
    this time; its table stays) and 'skipped' (no CSV file). rows is the row
    count of the file's table afterwards. Time stamps don't matter.

    Files become tables as in ``land_folder``. Each table keeps the name and
    checksum of its file inside its folder, written last. A load that stopped
    has none there, so the next run lands that file again and no other.
    """
    out = f"{lake.rstrip('/')}/{dataset}"
    delivered = _delivered(spark, folder)
    check_table_names(list(delivered), names)
    stamps = [f"{out}/{table}/{_SOURCE}" for table in subfolders(out) if path_exists(f"{out}/{table}/{_SOURCE}/_SUCCESS")]
    landed = {r["file"]: r for r in spark.read.schema(_SOURCE_SCHEMA).parquet(*stamps).collect()} if stamps else {}
    report = []
    for file in sorted({*delivered, *landed}):
        table = landed[file]["table"] if file in landed else csv_table_name(file)
        if table is None:
            report.append((file, "skipped", False, None))
            continue
        target = f"{out}/{names.get(table, table)}"
        before, now = landed[file]["checksum"] if file in landed else None, delivered.get(file)
        state = "missing" if now is None else "new" if before is None else "unchanged" if now == before else "changed"
        if state in ("new", "changed"):
            _store_csv(spark, f"{folder.rstrip('/')}/{file}", target, csv_options)
            spark.createDataFrame([(file, table, now)], _SOURCE_SCHEMA).coalesce(1).write.parquet(f"{target}/{_SOURCE}")
        report.append((file, state, state in ("new", "changed"), spark.read.parquet(target).count()))
    return spark.createDataFrame(report, "file string, state string, loaded boolean, rows long")


# Where a table keeps what it was landed from; readers don't see names with '_'.
_SOURCE = "_source"
_SOURCE_SCHEMA = "file string, table string, checksum string"


def declared_sources(manifest: DataFrame, declared: Sequence[str]) -> DataFrame:
    """(source, file, status, rows): what was landed or skipped, and 'missing' for each declared table that no file gave."""
    landed = manifest.select(F.col("table").alias("source"), F.col("member").alias("file"), "status", "rows")
    wanted = manifest.sparkSession.createDataFrame([(name,) for name in declared], "source string")
    missing = wanted.join(landed, "source", "left_anti")
    none = F.lit(None)
    return landed.union(missing.select("source", none.cast("string"), F.lit("missing"), none.cast("long")))


def land_archive(
    spark: SparkSession,
    archive: str,
    lake: str,
    dataset: str,
    names: Mapping[str, str] = {},
    **csv_options,
) -> DataFrame:
    """Land a zipped dataset of CSV extracts as one Parquet table per CSV member, once.

    Returns the manifest: one row per member with its table name, status
    ('loaded' or 'skipped'), rows and columns. If the dataset's manifest and all
    its tables are there the load is skipped and the stored manifest returned;
    otherwise every table is (re)written with overwrite, so a load that
    stopped part way is redone cleanly. The archive itself is only read.

    Member names that are absolute or contain '..', and CSV members that would
    land as the same table, are rejected before anything is written. ``names``
    maps stems to other table names; ``csv_options`` (schema, multiline,
    null_tokens) go to ``read_csv``.
    """
    out = f"{lake.rstrip('/')}/{dataset}"
    if (landed := _landed(spark, out)) is not None:
        return landed

    members = archive_members(spark, archive)
    listed = members.select("member", "unsafe").collect()
    unsafe = sorted(r["member"] for r in listed if r["unsafe"])
    if unsafe:
        raise ValueError(f"archive members escape the landing folder: {unsafe}")
    check_table_names([r["member"] for r in listed], names)

    landing = f"{out}/_landing"

    def expand(member: str) -> None:
        expand_members(members.where(F.col("member") == member), landing).agg(F.sum("bytes")).collect()

    return _land_members(spark, [(r["member"], f"{landing}/{r['member']}") for r in listed], out, names, csv_options, expand)


def land_csv(
    spark: SparkSession,
    csv_file: str,
    lake: str,
    name: str | None = None,
    **csv_options,
) -> tuple[str, str] | None:
    """Publish one CSV extract to the lake and convert it to Parquet (full refresh).

    The raw file is copied byte for byte to ``<lake>/raw/<name>.csv`` (blanks
    and all), then read in the extract format and written as Parquet to
    ``<lake>/parquet/<name>``, replacing any earlier load. Returns the raw and
    Parquet locations, or None for a file that doesn't end in '.csv', which is
    left alone. ``csv_options`` go to ``read_csv``.
    """
    stem = csv_table_name(csv_file)
    if stem is None:
        return None
    stem = name or stem
    base = lake.rstrip("/")
    raw = f"{base}/raw/{stem}.csv"
    parquet = f"{base}/parquet/{stem}"
    listing = list_files(spark, csv_file).select("path", F.lit(raw).alias("target"))
    copy_files(listing).agg(F.sum("bytes")).collect()
    _store_csv(spark, raw, parquet, csv_options)
    return raw, parquet


def rename_columns(df: DataFrame, old: str = ".", new: str = " ") -> DataFrame:
    """Replace every literal ``old`` in every column name with ``new``.

    ``old`` is a plain string, not a pattern: 'No. of countries' becomes
    'No  of countries' (two spaces). Columns are renamed by position, so
    dots in names are never read as struct access. Two results that differ
    only in case would clash in Spark's case-insensitive resolution, so that
    raises.
    """
    names = [c.replace(old, new) for c in df.columns]
    seen: dict[str, str] = {}
    for original, renamed in zip(df.columns, names):
        key = renamed.lower()
        if key in seen:
            raise ValueError(f"renamed columns clash: {seen[key]!r} and {original!r} -> {renamed!r}")
        seen[key] = original
    return df.toDF(*names)


def rewrite_renamed(spark: SparkSession, source: str, target: str, old: str = ".", new: str = " ") -> DataFrame:
    """Copy a Parquet table to ``target`` with renamed columns; the source is kept."""
    rename_columns(spark.read.parquet(source), old, new).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def load_once(df: DataFrame, location: str, partition_by=()) -> DataFrame:
    """Write ``df`` to ``location`` unless a complete table is already there.

    A folder without the ``_SUCCESS`` marker of a finished write (a load that
    stopped part way) is overwritten rather than kept.
    """
    if path_exists(f"{location.rstrip('/')}/_SUCCESS"):
        return df.sparkSession.read.parquet(location)
    return write_table(df, location, "overwrite", partition_by)


def write_table(df: DataFrame, location: str, mode: str = "overwrite", partition_by=()) -> DataFrame:
    """Write ``df`` as a Parquet lake table and return it read back.

    ``mode`` 'overwrite' is a full refresh; 'ignore' loads once (an existing
    table is kept). ``partition_by`` lays the table out in folders so later
    filters on those columns skip whole partitions.
    """
    if partition_by:  # few files in each folder, and none too large
        df = df.hint("rebalance", *partition_by)
    df.write.mode(mode).partitionBy(*partition_by).parquet(location)
    return df.sparkSession.read.parquet(location)


def store_load(df: DataFrame, table: str, load: str) -> None:
    """Store one load of a table whose columns may change from load to load; no other load is touched. Storing it again replaces it."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{load}")


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """All loads below ``table`` as one table, each file read with the columns and types that it has.

    Columns are matched by name, whatever their place or letter case. A load
    that lacks a column has NULL there. Numbers of different types become the
    wider one (whole numbers and fractions: double); other types must agree.
    Loads that stopped before their end are left out. Loads with equal columns are
    read together, so the plan grows with the changes, not with the loads.
    """
    alike: dict[str, list[str]] = {}
    types: dict[str, tuple[str, DataType]] = {}
    for load in subfolders(table):
        path = f"{table.rstrip('/')}/{load}"
        if not path_exists(f"{path}/_SUCCESS"):
            continue
        schema = spark.read.parquet(path).schema
        alike.setdefault(schema.json(), []).append(path)
        for field in schema:
            other, kind = types.setdefault(field.name.lower(), (load, field.dataType))
            if kind != field.dataType and not (isinstance(kind, NumericType) and isinstance(field.dataType, NumericType)):
                raise ValueError(f"{field.name} is {kind.simpleString()} in {other} and {field.dataType.simpleString()} in {load}")
    if not alike:
        raise ValueError(f"{table} holds no complete load")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (spark.read.parquet(*paths) for paths in alike.values()))
