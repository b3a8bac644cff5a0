"""Run NumPy and Arrow code inside Spark tasks, in batches of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

import starmart
from starmart.runtime.folders import Folder
from starmart.runtime.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 4 << 20
BATCH_BYTES = 2 * SLICE_BYTES

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the application's Python workers.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    package_dir = Path(starmart.__file__).parent
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = Folder(spark, create_scratch_folder(spark, "code"))
        folder.create_file("starmart-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.address}/starmart-tasks.zip")
        _shipped_to.add(spark.sparkContext.applicationId)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `BATCH_BYTES`, unless the session already has a limit.

    The executor and its Python worker hold several off-heap copies of each batch and its results.
    Spark reads the setting at query execution time, so it is not restored afterwards.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Ship this package to the workers and apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_texts(
    func: Callable[..., pa.Array], return_type: str, text: Column, *other_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF, processing one slice of the texts at a time."""
    ship_library(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(col[row_slice] for col in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_slices, return_type)(text, *other_cols)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices of at most `max_bytes`, not counting each first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return run_slices(end_offsets // max_bytes)


def run_slices(*columns: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows that are equal in all columns."""
    boundaries = [*run_starts(*columns).tolist(), len(columns[0])]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: 0 and every index where any column changes."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to Arrow-style offsets: each start, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def probe_shards(
    index: DataFrame,
    probes: DataFrame,
    search: Callable[[pa.Table, Batches], Batches],
    schema: pa.Schema,
) -> DataFrame:
    """Co-partition `index` and `probes` by `shard`, and call `search` on each shard and its probes.

    A task holds one shard in memory and streams its probes, so the number of probes is unbounded.
    Probes for a missing shard produce no output.
    """

    def get_group_key(batch: pa.RecordBatch) -> tuple[int, int]:
        return batch["shard"][0].as_py(), batch["is_probe"][0].as_py()

    def search_partition(batches: Batches) -> Batches:
        sub_batches = (
            batch[run]
            for batch in batches
            for run in run_slices(
                batch["shard"].to_numpy(), batch["is_probe"].to_numpy()
            )
        )
        current_shard, shard_table = None, None
        for (shard, is_probe), group in groupby(sub_batches, get_group_key):
            if not is_probe:
                current_shard = shard
                shard_table = pa.Table.from_batches(group)
            elif shard == current_shard:
                yield from search(shard_table, group)

    combined = index.withColumn("is_probe", F.lit(0)).unionByName(
        probes.withColumn("is_probe", F.lit(1)), allowMissingColumns=True
    )
    partitioned = combined.repartition("shard").sortWithinPartitions(
        "shard", "is_probe"
    )
    return map_batches(partitioned, search_partition, schema)
