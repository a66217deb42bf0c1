import pyarrow as pa

from crm_lake.llm.frames import configure_python_workers
from crm_lake.llm.tasks import map_batches
from tests.support import rows


def test_map_batches_preserves_rows_and_uses_system_allocator(spark):
    def add_allocator_column(batches):
        for batch in batches:
            yield batch.append_column(
                "allocator",
                pa.repeat(pa.default_memory_pool().backend_name, len(batch)),
            )

    input_df = configure_python_workers(spark).range(2, numPartitions=3)
    assert rows(
        map_batches(input_df, add_allocator_column, "id long, allocator string")
    ) == [(0, "system"), (1, "system")]
