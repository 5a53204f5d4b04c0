"""A layered warehouse of Parquet tables with atomic replace.

Tables live under ``<root>/<LAYER>/<TABLE>/``.  Every replace writes a new
version folder ``v=<n>``; an append adds a segment ``seg=<m>`` inside the
current version.  A version or segment becomes visible only when its
``_COMMITTED`` marker exists (optionally suffixed with a tag such as a
streaming batch id, ``_COMMITTED.b17``), and the marker is written after
Spark has committed all files, so readers never see a half-written table and a failed
write leaves the previous state readable.  Folder listing and markers go
through the Hadoop FileSystem API, so the same code works on HDFS, object
stores and local disks.

Old versions are kept (a reader may still be using them); pruning them is
left to the operator's retention tooling, but for
:meth:`Warehouse.drop_older_versions`.  One writer per table at a time is
assumed.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType, StructType

LAYERS = ("RAW", "STANDARDIZED", "CURATED")
WAREHOUSE_SETTING = "spark.sales_signals.warehouse"
MARKER = "_COMMITTED"
MODES = ("replace", "append", "fail")
#: Column metadata, kept in the Parquet files, that tells whether a value is required.
REQUIRED = "required"


class TableExistsError(RuntimeError):
    """Raised by a ``fail``-mode write to a table that already holds data."""


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder.

    ``spark.sales_signals.warehouse`` wins.  Without it a session on a single
    machine gets a fresh private folder, and a cluster a folder below
    ``spark.sql.warehouse.dir``, where its executors store tables anyway.
    """
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if root:
        return root
    if re.match(r"local(\[|$)", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="sales-signals-warehouse-")
        spark.conf.set(WAREHOUSE_SETTING, root)
        return root
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/sales_signals"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self._written: set[tuple[str, int]] = set()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- file system helpers -------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str, prefix: str) -> list[int]:
        if not self._exists(path):
            return []
        out = []
        for st in self._fs.listStatus(self._Path(path)):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix):
                try:
                    out.append(int(name[len(prefix):]))
                except ValueError:
                    continue
        return sorted(out)

    def _committed(self, path: str) -> bool:
        found = self._fs.globStatus(self._Path(f"{path}/{MARKER}*"))
        return found is not None and len(found) > 0

    def _mark(self, path: str, tag: str | None = None) -> None:
        name = MARKER if tag is None else f"{MARKER}.{tag}"
        self._fs.create(self._Path(f"{path}/{name}"), False).close()

    def has_tag(self, name: str, tag: str) -> bool:
        """True when a committed version or segment of the table carries ``tag``
        (used to skip a streaming batch that was already applied)."""
        base = self.table_path(name)
        for pattern in (f"{base}/v=*/{MARKER}.{tag}", f"{base}/v=*/seg=*/{MARKER}.{tag}"):
            found = self._fs.globStatus(self._Path(pattern))
            if found is not None and len(found) > 0:
                return True
        return False

    # -- layout --------------------------------------------------------
    def create_layers(self) -> None:
        """Create the RAW, STANDARDIZED and CURATED folders if missing."""
        for layer in LAYERS:
            self._fs.mkdirs(self._Path(f"{self.root}/{layer}"))

    def table_path(self, name: str) -> str:
        layer, table = name.split(".", 1)
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{table}"

    def _current_version(self, name: str) -> int | None:
        base = self.table_path(name)
        done = [v for v in self._children(base, "v=") if self._committed(f"{base}/v={v}")]
        return done[-1] if done else None

    def _segments(self, name: str, version: int) -> list[str]:
        vdir = f"{self.table_path(name)}/v={version}"
        return [f"{vdir}/seg={s}" for s in self._children(vdir, "seg=") if self._committed(f"{vdir}/seg={s}")]

    def exists(self, name: str) -> bool:
        return self._current_version(name) is not None

    def version(self, name: str) -> int | None:
        """Current committed version number of a table, or None."""
        return self._current_version(name)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The committed rows of table ``name`` (e.g. ``"RAW.BASE"``)."""
        v = self._current_version(name)
        if v is None:
            raise FileNotFoundError(f"table {name} does not exist")
        paths = self._segments(name, v)
        # Segments may have been appended with further columns.
        reader = self.spark.read.options(basePath=f"{self.table_path(name)}/v={v}", mergeSchema=len(paths) > 1)
        df = reader.parquet(*paths).drop("seg")
        return df if schema is None else df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def tables(self) -> list[str]:
        """Names of all stored tables, such as ``RAW.BASE``."""
        found = []
        for layer in LAYERS:
            for entry in self._fs.globStatus(self._Path(f"{self.root}/{layer}/*")) or []:
                name = f"{layer}.{entry.getPath().getName()}"
                if self.exists(name):
                    found.append(name)
        return sorted(found)

    # -- writes --------------------------------------------------------
    def create_table(self, name: str, schema: StructType) -> bool:
        """Store an empty table with the declared columns; False, changing nothing, if it exists."""
        if self.exists(name):
            return False
        self.write(self.spark.createDataFrame([], schema), name, mode="fail", schema=schema)
        return True

    def replace_partitions(self, df: DataFrame, name: str, partition_by: str) -> None:
        """Replace the partitions of which ``df`` has rows, in place; all others keep their files.

        The table must have been written whole with that partition column.
        Spark puts the new files in place when all are written, so a failed
        job leaves the table as it was.
        """
        version = self._current_version(name)
        (segment,) = self._segments(name, version)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(segment)

    def write(self, df: DataFrame, name: str, mode: str = "replace",
              schema: StructType | None = None, partition_by: list[str] | None = None,
              tag: str | None = None) -> int:
        """Write ``df`` to table ``name``; returns the committed version.

        A ``tag`` is recorded in the commit marker (see :meth:`has_tag`).

        With a ``schema`` the frame must hold its columns; they are cast to
        the declared types, and a null in a non-nullable column stops the
        write job before anything is committed.
        """
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        if schema is not None:
            df = conform_to_schema(df, schema)
        current = self._current_version(name)
        base = self.table_path(name)
        if mode == "fail" and current is not None:
            raise TableExistsError(f"table {name} already exists")
        if mode == "append" and current is not None:
            version = current
            vdir = f"{base}/v={version}"
            seg = (self._children(vdir, "seg=") or [-1])[-1] + 1
        else:
            version = (self._children(base, "v=") or [0])[-1] + 1
            vdir = f"{base}/v={version}"
            seg = 0
        target = f"{vdir}/seg={seg}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(target)
        except Exception:
            # Only the folder this call created is removed; the table's
            # committed state is untouched.
            self._fs.delete(self._Path(target), True)
            if seg == 0:
                self._fs.delete(self._Path(vdir), True)
            raise
        self._mark(target, tag)
        if seg == 0:
            self._mark(vdir, tag)
            self._written.add((name, version))
        return version

    def drop_older_versions(self, name: str) -> list[str]:
        """Delete the replaced versions that this object wrote; returns the folders of all others, which stay."""
        current, left = self._current_version(name), []
        for version in self._children(self.table_path(name), "v="):
            folder = f"{self.table_path(name)}/v={version}"
            if version >= current:
                continue
            if (name, version) in self._written:
                self._fs.delete(self._Path(folder), True)
            else:
                left.append(folder)
        return left


def _typed(column: Column, given: DataType, declared: DataType) -> Column:
    """A value in its declared type; a whole number that has a fraction or is too large stops the job."""
    if not isinstance(declared, IntegralType) or isinstance(given, IntegralType) and given.jsonValue() == declared.jsonValue():
        return column.cast(declared)
    exact = column.try_cast("decimal(38, 15)") if isinstance(given, (FractionalType, StringType)) else column
    whole = exact.try_cast(declared)
    lost = column.isNotNull() & (whole.isNull() | (whole != exact))
    return F.when(lost, F.raise_error(F.concat(F.lit("not a whole number of the declared type: "), column.cast("string")))).otherwise(whole)


def conform_to_schema(df: DataFrame, schema: StructType, *extra: str) -> DataFrame:
    """Select the schema's columns, in its types, and any ``extra`` ones.

    Nulls in required columns, and numbers that a whole-number column can't
    hold, raise inside the job.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    cols = []
    for f in schema.fields:
        c = _typed(F.col(f.name), df.schema[f.name].dataType, f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null in required column {f.name}"))).otherwise(c)
        # Parquet columns are read back as nullable, so the declaration says itself which are required.
        cols.append(c.alias(f.name, metadata={REQUIRED: not f.nullable}))
    return df.select(*cols, *extra)
