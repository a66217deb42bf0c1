"""Helpers that limit Python worker memory usage on executors.

Spark reuses Python workers across tasks, several per core, and their allocators retain freed memory.
Over a chain of operators, each idle worker would otherwise hold the peak memory of its largest task.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crm_lake.llm.arrays import Batches


def release_memory() -> None:
    """Release unused memory to the OS from Arrow's allocator and the system allocator used by NumPy and tokenizers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, releasing unused worker memory before and after each task."""

    def run_task(batches: Batches) -> Batches:
        # Broadcasts from the worker's previous task are not dropped until this task starts.
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(run_task, schema)
