"""Reading staged tables and a run-safe store for later layers.

Staged tables are all-text Parquet (or the output of the CSV staging load).
Later layers are kept by :class:`TableStore` as plain Parquet folders.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.session import TABLE_COMPRESSION, fresh_folder
from supplyscope.sources.specs import SPECS_BY_NAME, TableSpec


class Staged:
    """The five staged tables of one load, read on first use.

    Build it from DataFrames (``Staged(suppliers=df, ...)``) or from a folder
    of Parquet files (:func:`read_staged`); a job touches only the tables it
    needs.
    """

    NAMES = ("suppliers", "departments", "contracts", "po_lines", "receipts_qc")

    def __init__(self, loader=None, **frames: DataFrame):
        unknown = set(frames) - set(self.NAMES)
        if unknown:
            raise ValueError(f"unknown staged tables: {sorted(unknown)}")
        self._frames = dict(frames)
        self._loader = loader

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"staged table {name} was not given")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Staged":
        out = Staged(self._loader, **self._frames)
        out._frames.update(frames)
        return out

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(n, self.get(n)) for n in self.NAMES]

    @property
    def suppliers(self) -> DataFrame:
        return self.get("suppliers")

    @property
    def departments(self) -> DataFrame:
        return self.get("departments")

    @property
    def contracts(self) -> DataFrame:
        return self.get("contracts")

    @property
    def po_lines(self) -> DataFrame:
        return self.get("po_lines")

    @property
    def receipts_qc(self) -> DataFrame:
        return self.get("receipts_qc")


def read_staged_table(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """One staged table from ``<tables_dir>/<name>.parquet``, columns in spec
    order.  The all-text schema is given, so no footer is read to infer it."""
    return spark.read.schema(spec.staging_schema).parquet(f"{tables_dir.rstrip('/')}/{spec.name}.parquet")


def read_staged(spark: SparkSession, tables_dir: str) -> Staged:
    """The five staged tables stored as Parquet in one folder."""
    return Staged(lambda name: read_staged_table(spark, tables_dir, SPECS_BY_NAME[name]))


class TableStore:
    """Named Parquet tables under one root folder, replaced without a moment in
    which a table is missing or half written.

    Every load writes its tables to ``<root>/<load>/<layer>/<table>`` and, once
    all of them are there, a marker ``<root>/<load>/_done``.  The marker is the
    one switch of the load: a table is read from the newest finished load that
    holds it, so a failed load changes nothing.  Nothing is ever deleted here.

    A table that grows batch by batch is one folder partitioned by batch,
    ``<root>/batches/<layer>/<table>/batch=<value>/load=<load>``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _find(self, pattern: str) -> list[str]:
        """Paths below the root that match, in order."""
        return sorted(f.getPath().toString() for f in self._files().globStatus(self._path(pattern)) or [])

    def folder_of(self, layer: str, table: str) -> str | None:
        """Where the live version of a table lies, or None if it was never written."""
        done = {p.rsplit("/", 2)[1] for p in self._find("*/_done")}
        versions = [p for p in self._find(f"*/{layer}/{table}") if p.rsplit("/", 3)[1] in done | {"batches"}]
        return versions[-1] if versions else None

    def exists(self, layer: str, table: str) -> bool:
        return self.folder_of(layer, table) is not None

    def read(self, layer: str, table: str, schema=None) -> DataFrame:
        """The live table; a known ``schema`` spares reading file footers."""
        folder = self.folder_of(layer, table)
        if folder is None:
            raise FileNotFoundError(f"table {layer}.{table} has never been written")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        found = reader.parquet(folder)
        return found.drop("batch", "load") if folder.rsplit("/", 3)[1] == "batches" else found

    def begin(self) -> "PendingWrites":
        """Start a group of writes that becomes live together."""
        return PendingWrites(self)

    def replace_layer(self, layer: str, tables: dict[str, DataFrame]) -> None:
        """Write every table of a layer, then make them live together.  If any
        write fails, the previous tables stay as they are."""
        pending = self.begin()
        pending.write_all(layer, tables)
        pending.commit()

    def ensure(self, layer: str, table: str, schema) -> None:
        """Create an empty table with ``schema`` if the table was never
        written; an existing table is left as it is."""
        if not self.exists(layer, table):
            self.replace_layer(layer, {table: self.spark.createDataFrame([], schema)})

    def append_batches(self, layer: str, table: str, df: DataFrame, batch: Column) -> list[str]:
        """Add the rows of one or more batches to a table that grows by batch.

        One job writes all batches apart from the table.  Each then goes live by
        a rename of its folder, in the order of ``batch`` as text, rows without a
        batch last; a run may stop after any of them.  Returns the batches."""
        load = new_load_id()
        keyed = df.withColumn("batch", F.coalesce(batch.cast("string"), F.lit("none")))
        keyed.repartition("batch", F.pmod(F.xxhash64(*df.columns), F.lit(8))).write.option("compression", TABLE_COMPRESSION).partitionBy("batch").parquet(f"{self.root}/{load}/{layer}/{table}")
        return self._add_batches(load, layer, table)

    def append_batch(self, layer: str, table: str, df: DataFrame, batch: int | str) -> DataFrame:
        """Add the rows of a single batch, written by the tasks that compute them
        however many they are; returns the rows as stored."""
        load = new_load_id()
        df.write.option("compression", TABLE_COMPRESSION).parquet(f"{self.root}/{load}/{layer}/{table}/batch={batch}")
        self._add_batches(load, layer, table)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/batches/{layer}/{table}/batch={batch}/load={load}")

    def _add_batches(self, load: str, layer: str, table: str) -> list[str]:
        """Move the batches that a load wrote into the table, in order."""
        found = [p.rsplit("/", 1)[1] for p in self._find(f"{load}/{layer}/{table}/batch=*")]
        files = self._files()
        for folder in found:
            files.mkdirs(self._path("batches", layer, table, folder))
            if not files.rename(self._path(load, layer, table, folder), self._path("batches", layer, table, folder, f"load={load}")):
                raise OSError(f"batch {folder} of {layer}.{table} could not be moved into place")
        return [folder.removeprefix("batch=") for folder in found]


def new_load_id() -> str:
    """Names of loads sort by their start."""
    return f"load-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def persist(spark: SparkSession, layer: str, name: str, df: DataFrame) -> DataFrame:
    """``df`` written as table ``layer.name`` of a store in a fresh folder of the
    session's shared work folder, and read back."""
    store = TableStore(spark, fresh_folder(spark, "tables"))
    store.replace_layer(layer, {name: df})
    return store.read(layer, name, schema=df.schema)


class PendingWrites:
    """Tables written by one load that are not live yet.

    Later steps of the load can read what earlier steps wrote; ``commit`` makes
    all of it live at the end."""

    def __init__(self, store: TableStore):
        self.store = store
        self.load = new_load_id()
        self.written: set[tuple[str, str]] = set()

    def _folder(self, layer: str, table: str) -> str:
        return f"{self.store.root}/{self.load}/{layer}/{table}"

    def write(self, layer: str, table: str, df: DataFrame) -> None:
        df.write.option("compression", TABLE_COMPRESSION).parquet(self._folder(layer, table))
        self.written.add((layer, table))

    def write_all(self, layer: str, tables: dict[str, DataFrame], parallel: int = 4) -> None:
        """Write independent tables of one layer as concurrent Spark jobs.

        Small tables leave most executors idle when written one after another;
        submitting their jobs together lets the scheduler overlap them.  Any
        failure is raised after all jobs have ended."""
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            writes = [pool.submit(self.write, layer, name, df) for name, df in tables.items()]
            wait(writes)
        for write in writes:
            write.result()

    def read(self, layer: str, table: str) -> DataFrame:
        """The table as this load wrote it, else the live one."""
        if (layer, table) not in self.written:
            return self.store.read(layer, table)
        return self.store.spark.read.parquet(self._folder(layer, table))

    def commit(self) -> None:
        if self.written:
            self.store._files().create(self.store._path(self.load, "_done"), False).close()
