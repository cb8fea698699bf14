"""The table store: one Parquet directory per table under a root folder.

The root lives on the cluster's shared file system (whatever Hadoop file
system the path names), so every executor and a restarted driver see the same
tables.  Writes go through Spark's output committer, so a table only ever
shows whole committed files; inserts skip keys that are already stored, which
makes every load step safe to re-run after a failure.

A table that is loaded once lies in plain files.  Merges keep the tables that they
change in blocks of neighbouring ids, so that each rewrites a few blocks alone.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.schemas import (
    BLOCK,
    BLOCK_DIGITS_CONF,
    DEFAULT_BLOCK_DIGITS,
    TABLE_BLOCKS,
    TABLE_KEYS,
    TABLE_SCHEMAS,
    struct_type,
)

STORE_DIR_CONF = "spark.courtline.store.dir"
#: Ids of a store whose first rows would need more blocks than this get larger blocks.
MOST_FIRST_BLOCKS = 200


def _schema(name: str, schema):
    if schema is None:
        return TABLE_SCHEMAS[name]
    return struct_type(schema) if isinstance(schema, str) else schema


def default_base_dir(spark: SparkSession) -> str:
    """Shared folder for stored tables: an explicit setting, else the cluster's
    checkpoint folder, else the SQL warehouse folder."""
    explicit = spark.conf.get(STORE_DIR_CONF, None)
    if explicit:
        return explicit
    checkpoint = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint
    return spark.conf.get("spark.sql.warehouse.dir")


def store_for_feeds(spark: SparkSession, feed_dir: str) -> "Store":
    """The store that holds the tables loaded from one feed folder."""
    place = feed_dir if "://" in feed_dir else os.path.abspath(feed_dir)
    tag = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:16]
    return Store(spark, f"{default_base_dir(spark).rstrip('/')}/courtline/{tag}")


def block_digits(spark: SparkSession) -> int:
    """How many last digits the ids of one block may differ in."""
    return int(spark.conf.get(BLOCK_DIGITS_CONF, str(DEFAULT_BLOCK_DIGITS)))


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.block_digits = block_digits(spark)
        self._key_digits: dict[str, int] = {}

    # -- file system helpers (Hadoop API, so any cluster file system works) --
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(self.path(name))
        return fs.exists(p)

    def read_text(self, name: str) -> str | None:
        fs, p = self._fs_path(self.path(name))
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file; it appears under its name only once it is whole."""
        fs, p = self._fs_path(self.path(name))
        part = self._fs_path(self.path(f"{name}.part"))[1]
        out = fs.create(part, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        self.delete(name)
        fs.rename(part, p)

    def delete(self, name: str) -> None:
        """Remove a file or table that this store wrote."""
        fs, p = self._fs_path(self.path(name))
        if fs.exists(p):
            fs.delete(p, True)

    # -- tables --
    def create_table(self, name: str) -> bool:
        """Create a missing table as an empty directory; True when it was created.

        Reads always pass the table's schema, so an empty directory is a valid
        empty Parquet table and creating one needs no Spark job.
        """
        fs, p = self._fs_path(self.path(name))
        if fs.exists(p):
            return False
        fs.mkdirs(p)
        return True

    def create_tables(self, names=None) -> list[str]:
        names = names or list(TABLE_SCHEMAS)
        return [n for n in names if self.create_table(n)]

    def _digits(self, key: str) -> int:
        """How many last digits the ids of this name may differ in within a block of this store."""
        if key not in self._key_digits:
            chosen = self.marker(f"block_digits_{key}")
            if chosen is None:
                return self.block_digits
            self._key_digits[key] = chosen
        return self._key_digits[key]

    def block_of(self, key: str) -> Column:
        """The block of an id column: the id without its last digits.

        It names a folder; Spark escapes whatever a folder name must not hold.
        """
        text = F.col(key).cast("string")
        head = F.substring(text, F.lit(1), F.greatest(F.length(text) - self._digits(key), F.lit(0)))
        return F.concat(F.lit("b"), F.coalesce(head, F.lit("")))

    def blocks(self, name: str, rows: DataFrame) -> list[str]:
        """The blocks of a table that these rows belong to: short names, one for a thousand ids or more.

        The first rows decide how large the blocks of their ids are, so that a large load does not end in countless small files.
        """
        key = TABLE_BLOCKS[name]
        found = {r[0] for r in rows.select(self.block_of(key)).distinct().collect()}
        if found and self.marker(f"block_digits_{key}") is None:
            digits = self.block_digits
            while len(found) > MOST_FIRST_BLOCKS:
                found, digits = {b[:-1] if len(b) > 1 else b for b in found}, digits + 1
            self.set_marker(f"block_digits_{key}", digits)
        return sorted(found)

    def read(self, name: str, schema=None, blocks: list[str] | None = None) -> DataFrame:
        """The table's rows, or those of some of its blocks, which leaves the other blocks' files unread."""
        schema = _schema(name, schema)
        stored = schema
        if name in TABLE_BLOCKS:
            stored = T.StructType([*schema.fields, T.StructField(BLOCK, T.StringType(), True)])
        rows = self.spark.read.schema(stored).parquet(self.path(name))
        if name in TABLE_BLOCKS:
            rows = rows.where(F.col(TABLE_BLOCKS[name]).isNotNull())  # others only mark a block as written
        if blocks is not None:
            rows = rows.where(F.col(BLOCK).isin(blocks))
        return rows.select(*schema.names)

    def _writer(self, name: str, df: DataFrame, mode: str, blocks: list[str] | None = None):
        """A writer of plain files, or one that lays out rows by block, each of the listed ones with a row without a key.

        The rebalance hint gathers each block's rows into few tasks (so a block gets few files) while
        adaptive execution splits a large one.
        """
        if blocks is None:
            return df.write.mode(mode)
        df = df.withColumn(BLOCK, self.block_of(TABLE_BLOCKS[name]))
        if blocks:
            marks = self.spark.createDataFrame([(b,) for b in blocks], f"{BLOCK} string")
            df = df.unionByName(marks, allowMissingColumns=True)
        return df.hint("rebalance", BLOCK).write.mode(mode).partitionBy(BLOCK)

    def overwrite(self, name: str, df: DataFrame) -> None:
        self._writer(name, df, "overwrite").parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        self._writer(name, df, "append").parquet(self.path(name))

    def append_to_blocks(self, name: str, df: DataFrame) -> None:
        self._writer(name, df, "append", []).parquet(self.path(name))

    def replace_blocks(self, name: str, rows: DataFrame, blocks: list[str]) -> None:
        """Makes the listed blocks hold exactly ``rows``, which must all lie within them; other blocks stay as they are."""
        writer = self._writer(name, rows, "overwrite", blocks)
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(name))

    def row_count(self, name: str) -> int:
        return self.read(name).count()

    def insert_if_absent(self, name: str, rows: DataFrame) -> int:
        """Append the rows whose key is not stored yet; stored rows never change.

        ``rows`` must hold one row per key.  The anti-join reads the file list fixed when the
        job is planned, so the append never sees its own output.  Returns the number of rows inserted.
        """
        key = list(TABLE_KEYS[name])
        self.create_table(name)
        before = self.row_count(name)
        self.append(name, rows.join(self.read(name).select(*key), key, "left_anti").select(*TABLE_SCHEMAS[name].names))
        return self.row_count(name) - before

    # -- completion markers --
    def marker(self, name: str):
        text = self.read_text(f"_{name}.json")
        return json.loads(text) if text else None

    def set_marker(self, name: str, value) -> None:
        self.write_text(f"_{name}.json", json.dumps(value, sort_keys=True))

    def clear_marker(self, name: str) -> None:
        self.delete(f"_{name}.json")


def path_fingerprint(spark: SparkSession, paths) -> dict:
    """Sizes and modification times of the files under each path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out[path] = None
            continue
        it = fs.listFiles(p, True)
        total, latest, files = 0, 0, 0
        while it.hasNext():
            st = it.next()
            total += st.getLen()
            latest = max(latest, st.getModificationTime())
            files += 1
        out[path] = [files, total, latest]
    return out
