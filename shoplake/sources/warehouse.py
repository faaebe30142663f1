"""Warehouse tables: Parquet folders under one root, with append and safe replace.

A table is a folder `<root>/<name>` until it is first replaced, and then the
newest folder of `<root>/_versions/<name>`. Appends add files in one write (one
commit). A replace writes a staging folder and makes it the newest version by one
move, so readers find the old table or the new one at any time. The version
before stays for readers that began earlier, until the next replace.

Only what the same `Warehouse` object wrote is ever deleted; what earlier runs
wrote stays, under `_versions` or `_old_...`, for the warehouse's owner to remove.
The root lies in the shared folder the cluster names for checkpoints, so
executors on any machine see the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import checkpoint_dir, configure_tables


class Warehouse:
    """A set of named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_tables(spark)
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._made: set[str] = set()  # tables, versions and partitions that this object wrote, by path
        self._before: dict[str, str] = {}  # the version before the newest one of each table

    @classmethod
    def for_run(cls, spark: SparkSession, job: str, root: str | None = None) -> "Warehouse":
        """The warehouse at `root` (to resume a run), or a fresh one for one run of `job`
        inside the shared checkpoint folder."""
        if root:
            found = cls(spark, root)
            found.restore_backups()
            return found
        return cls(spark, f"{checkpoint_dir(spark)}/shoplake/{job}-{uuid.uuid4().hex[:12]}")

    def restore_backups(self) -> None:
        """Move back what a run that stopped within a swap had moved aside.

        A partition is restored only where nothing has taken its place; what is
        left of the backup is set aside under another name. So is a whole table,
        as earlier releases moved tables aside to replace them.
        """
        root = self._Path(self.root)
        for found in self._fs.listStatus(root) if self._fs.exists(root) else []:
            backup = found.getPath().getName()
            if backup.startswith("_backup_"):
                name = backup[len("_backup_"):-13]
                if not self.exists(name):
                    self._rename(backup, name)
                    continue
            elif backup.startswith("_partitions_"):
                name = backup[len("_partitions_"):-13]
                for part in self._fs.listStatus(found.getPath()):
                    part = part.getPath().getName()
                    if not self.exists(f"{name}/{part}"):
                        self._rename(f"{backup}/{part}", f"{name}/{part}")
            else:
                continue
            self._rename(backup, f"_old{backup}")

    def path(self, name: str) -> str:
        """Where a table, or a part of one (`table/column=value`), is now."""
        table, *part = name.split("/", 1)
        versions = self._versions(table)
        return "/".join([self.root, *(["_versions", table, versions[-1]] if versions else [table]), *part])

    def _versions(self, table: str) -> list[str]:
        """Names of the versions that replaced a table, oldest first."""
        return [] if table.startswith("_") else sorted(self._folders(f"_versions/{table}"))

    def _folders(self, name: str = "") -> list[str]:
        """Names of the folders inside `<root>/<name>`."""
        inside = self._Path(f"{self.root}/{name}")
        return [s.getPath().getName() for s in self._fs.listStatus(inside) if s.isDirectory()] if self._fs.exists(inside) else []

    def exists(self, name: str) -> bool:
        return bool(self._fs.exists(self._Path(self.path(name))))

    def tables(self) -> list[str]:
        """Names of the tables present, sorted."""
        return sorted({n for n in self._folders() if not n.startswith(("_", "."))} | set(self._folders("_versions")))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema

    def create(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table if it does not exist; True when it was created."""
        if self.exists(name):
            return False
        self.spark.createDataFrame([], schema).write.parquet(self.path(name))
        self._made.add(self.path(name))
        return True

    def stage(self, df: DataFrame, *columns: str) -> str:
        """Write rows to a new folder, with a subfolder per value of `columns`; returns its name."""
        name = self._scratch("staging", "rows")
        df.write.partitionBy(*columns).parquet(self.path(name))
        return name

    def move_in(self, staged: str, name: str) -> None:
        """Make a staged folder a table, or a part of one (`table/column=value`), in one step."""
        self._fs.mkdirs(self._Path(self.path(name)).getParent())
        self._rename(staged, name)

    def write_new(self, name: str, df: DataFrame) -> None:
        """Write a table, or a part of one, that must not exist yet; it appears only when complete."""
        if self.exists(name):
            raise FileExistsError(f"table {name} already exists")
        self.move_in(self.stage(df), name)
        self._made.add(self.path(name))

    def write_parts(self, name: str, df: DataFrame, column: str, values: list) -> None:
        """Write new parts `column` = each of `values` of a table in one job; they appear one after another, each complete."""
        staged = self.stage(df, column)
        for v in values:
            self.move_in(f"{staged}/{column}={v}", f"{name}/{column}={v}")
            self._made.add(self.path(f"{name}/{column}={v}"))
        self._delete(self.path(staged))

    def append(self, name: str, df: DataFrame, schema: T.StructType | None = None) -> None:
        """Append rows by position, creating the table if absent.

        Columns bind by position to the table's columns; trailing columns the
        rows lack are filled with NULL, as an INSERT of fewer columns does.
        """
        if not self.exists(name):
            target = schema or df.schema
            self.create(name, target)
        target = self.schema(name)
        if len(df.columns) > len(target.fields):
            raise ValueError(f"{len(df.columns)} columns do not fit table {name} with {len(target.fields)}")
        cols = [
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, target.fields)
        ]
        cols += [F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields[len(df.columns):]]
        df.select(*cols).write.mode("append").parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table with `df` (which may be derived from it) in one step.

        The old table stays the current one if writing fails or the run stops.
        """
        older = self._before.pop(name, None)
        if older in self._made:
            self._delete(older)
        staged, versions = self.stage(df), self._versions(name)
        if self.exists(name):
            self._before[name] = self.path(name)
        self.move_in(staged, f"_versions/{name}/{int(versions[-1]) + 1 if versions else 1:09d}")
        self._made.add(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, column: str, values: list) -> None:
        """Replace the partitions `column` = each of `values` of table `name` with the rows of `df`.

        `df` holds exactly the new rows of those partitions (it may read the
        table itself). It is written to a staging table first; then each listed
        partition is swapped in (the old one moved aside, and restored if a move
        fails), and listed partitions without new rows are removed. Other
        partitions are not touched.
        """
        staging, backup = self._scratch("staging", name), self._scratch("partitions", name)
        df.write.mode("errorifexists").partitionBy(column).parquet(self.path(staging))
        self._mkdirs(name)
        self._mkdirs(backup)
        moved: list[str] = []
        placed: list[str] = []
        try:
            for v in values:
                part = f"{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}"
                if self.exists(f"{name}/{part}"):
                    self._rename(f"{name}/{part}", f"{backup}/{part}")
                    moved.append(part)
                if self.exists(f"{staging}/{part}"):
                    self._rename(f"{staging}/{part}", f"{name}/{part}")
                    placed.append(part)
        except Exception:
            for part in placed:
                self._rename(f"{name}/{part}", f"{staging}/{part}")
            for part in moved:
                self._rename(f"{backup}/{part}", f"{name}/{part}")
            raise
        self._rename(backup, f"_old{backup}")  # from here on nothing is moved back
        for part in moved:
            if self.path(f"{name}/{part}") in self._made:
                self._delete(self.path(f"_old{backup}/{part}"))
        self._made.update(self.path(f"{name}/{part}") for part in placed)
        self._delete(self.path(staging))

    def _mkdirs(self, name: str) -> None:
        self._fs.mkdirs(self._Path(self.path(name)))

    @staticmethod
    def _scratch(kind: str, name: str) -> str:
        """A folder name no other call uses, for this call's staging or backup copy."""
        return f"_{kind}_{name}_{uuid.uuid4().hex[:12]}"

    def _rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._Path(self.path(src)), self._Path(self.path(dst))):
            raise OSError(f"could not move table {src} to {dst}")

    def _delete(self, path: str) -> None:
        self._fs.delete(self._Path(path), True)
