"""Table reading, stored intermediate results and free column names."""

from __future__ import annotations

import ctypes
import functools
import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_kept: dict[Any, Any] = {}


def kept_in_worker(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept between the tasks of a worker process until another key needs the memory."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def forget_in_worker() -> None:
    """Free what operators keep in this worker process, and give the memory back to the system for other processes."""
    _kept.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library of Linux keeps freed memory otherwise
    if trim:
        trim(0)


def leaves_no_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task`` over the batches of a partition, by a worker that keeps no memory from before and leaves none taken.

    An executor has more worker processes than running tasks. Idle ones would
    otherwise hold what their last task needed while others need it.
    """
    @functools.wraps(task)
    def run(batches):
        forget_in_worker()
        yield from task(batches)
        forget_in_worker()

    return run


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder that all executors share, and read it back.

    Later steps then start from files, so a lost executor never costs more than
    the step that was running, and rows made by an order-dependent step stay as
    they are. The folder lies below ``spark.checkpoint.dir``; where that is unset
    a temporary folder serves a local session, and any other session is refused.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="logwell-")
        spark.conf.set("spark.checkpoint.dir", root)
    path = f"{root.rstrip('/')}/steps/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_text(col: str = "text"):
    """The text column with null as the empty string."""
    return F.coalesce(F.col(col), F.lit(""))
