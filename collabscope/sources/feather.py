"""Arrow IPC (Feather v2) files written and read on the executors.

``write_feather`` turns every partition into one compressed Arrow IPC file
with ``mapInArrow``; each task writes under a temporary name and renames the
file to ``part-<partition>.arrow`` at the end, so a retried or speculative task
replaces the same file instead of adding one. It returns a manifest of paths
and row counts. ``scan_feather`` reads the files listed in a manifest, one
task per file, again through ``mapInArrow``, without moving file bytes through
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST_SCHEMA = "path string, n_rows bigint"


def _filesystem(path: str):
    """The Arrow file system of ``path`` and the path within it.

    Plain paths and ``file:`` URIs (with one or three slashes, as Spark and
    Hadoop write them) are local; other URIs go to Arrow's URI resolution.
    """
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def write_feather(df: DataFrame, out_dir: str, codec: str = "zstd", level: int = 5) -> DataFrame:
    """Write each partition of ``df`` as one Arrow IPC file; return ``(path, n_rows)`` per file."""
    out_dir = out_dir.rstrip("/")

    def write_partition(batches: Iterator) -> Iterator:
        import uuid

        import pyarrow as pa
        from pyarrow import ipc
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        filesystem, root = _filesystem(out_dir)
        filesystem.create_dir(root, recursive=True)
        final = f"{root}/part-{part:05d}.arrow"
        tmp = f"{root}/.part-{part:05d}-{uuid.uuid4().hex}.tmp"
        options = ipc.IpcWriteOptions(compression=pa.Codec(codec, compression_level=level))
        writer = None
        n = 0
        sink = None
        for batch in batches:
            if writer is None:
                sink = filesystem.open_output_stream(tmp)
                writer = ipc.new_file(sink, batch.schema, options=options)
            writer.write_batch(batch)
            n += batch.num_rows
        if writer is None:
            return
        writer.close()
        sink.close()
        filesystem.move(tmp, final)
        yield pa.RecordBatch.from_pydict({"path": [final], "n_rows": [n]},
                                         schema=pa.schema([("path", pa.string()), ("n_rows", pa.int64())]))

    manifest = df.mapInArrow(write_partition, MANIFEST_SCHEMA)
    # Run the write once and keep the small manifest (one row per file).
    rows = manifest.collect()
    return df.sparkSession.createDataFrame(rows, MANIFEST_SCHEMA)


def scan_feather(spark: SparkSession, manifest: DataFrame, schema: StructType) -> DataFrame:
    """Read the Arrow IPC files listed in ``manifest.path`` with ``schema``, one task per file."""
    paths = manifest.select("path").distinct()
    n = max(1, paths.count())
    # range partitioning never splits one key and spreads distinct keys evenly,
    # so each task reads about one file
    paths = paths.repartitionByRange(n, "path")
    names = [f.name for f in schema.fields]

    def read_files(batches: Iterator) -> Iterator:
        from pyarrow import ipc

        for b in batches:
            for p in b.column("path").to_pylist():
                filesystem, local = _filesystem(p)
                with filesystem.open_input_file(local) as f:
                    reader = ipc.open_file(f)
                    for i in range(reader.num_record_batches):
                        yield reader.get_batch(i).select(names)

    return paths.mapInArrow(read_files, schema)


def list_feather(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of the ``part-*.arrow`` files in a folder, listed by Spark's file index."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.arrow").load(folder).select("path")
    return files.select(F.regexp_replace("path", "^file:", "").alias("path"), F.lit(None).cast("bigint").alias("n_rows"))
