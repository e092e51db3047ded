"""Intermediate tables, grouped Arrow batches and files that tasks write themselves.

Tasks write below a shared folder through ``pyarrow.fs``, so the folder may lie
on any file system it knows (local, HDFS, S3, GCS).  A file is written under a
temporary name and renamed when complete.  A task that runs again after a lost
executor writes new names; only the files named by the manifest, a Parquet
table made from the results of the tasks that counted, belong to the output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.sources.tables import new_run_folder


@contextmanager
def committed_file(folder: str, suffix: str):
    """Yield (name, stream); the file gets its final name when the block ends well."""
    files, root = pafs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with files.open_output_stream(f"{root}/_{name}.tmp", compression=None) as stream:
        yield name, stream
    files.move(f"{root}/_{name}.tmp", f"{root}/{name}")


def open_stream(folder: str, name: str, buffer_size: int = 1 << 20):
    files, root = pafs.FileSystem.from_uri(folder)
    return files.open_input_stream(f"{root}/{name}", buffer_size=buffer_size, compression=None)


def open_random(folder: str, name: str):
    files, root = pafs.FileSystem.from_uri(folder)
    return files.open_input_file(f"{root}/{name}")


def save_manifest(written: DataFrame, folder: str) -> DataFrame:
    """Run the writing tasks once and return the manifest of their files."""
    spark = written.sparkSession
    written.write.parquet(f"{folder}/manifest")
    return spark.read.schema(written.schema).parquet(f"{folder}/manifest")


def one_task_per_file(manifest: DataFrame, order_by: str) -> DataFrame:
    """Deal the manifest's rows out evenly; a fixed number of tasks is never merged."""
    return manifest.repartitionByRange(max(1, manifest.count()), F.col(order_by), F.col("file"))


def save(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared scratch folder and return it read back.

    This cuts the lineage: the result outlives lost executors, is not computed
    again, and the planner knows its size.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a table of short rows for broadcast if it has at most ``max_rows``, else join it by shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def sorted_groups(df: DataFrame, key: str) -> DataFrame:
    """Rows of a key together and in a row, ready for ``grouped`` inside ``mapInArrow``."""
    return df.repartition(key).sortWithinPartitions(key)


def grouped(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, an integer column, as one table; the rows come from ``sorted_groups``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in pairwise(cuts):
            if start == end:
                continue
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)
