"""Process all pairs of a table's blocks without replicating a block for each pair.

Every block is serialized once into a single row, a *pack*. The cross join rereads the packs for
each pair and needs no shuffle, so reads and computation are quadratic but disk usage is not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinfold.runtime import checkpoint
from kinfold.session import limit_arrow_batches

TASKS_PER_CORE = 3


def pack_blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Serialize each block into a ``(block, pack)`` row, one per partition. ``block`` must be in ``[0, n_blocks)``."""
    blocks = rows.repartitionById(max(n_blocks, 1), "block").groupBy("block")
    return checkpoint(blocks.applyInArrow(_serialize_block, "block int, pack binary"))


def unpack_block(pack: pa.BinaryScalar) -> pa.Table:
    """Deserialize a packed block into an Arrow table."""
    return pa.ipc.open_stream(pack.as_buffer()).read_all()


def reduce_pairs(
    packs: DataFrame,
    reducer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *,
    with_itself: bool = False,
    wanted: int | None = None,
) -> DataFrame:
    """Apply ``reducer`` once to each unordered pair of blocks, including self-pairs if ``with_itself`` is set.

    If ``wanted`` is given, only pairs that include one of the first ``wanted`` blocks are processed.
    A fixed number of tasks processes the pairs sequentially. Spark aggregates within a task before it
    shuffles, so the per-row cost of grouping the result by row does not grow with the number of blocks.
    """
    spark = packs.sparkSession
    limit_arrow_batches(spark)
    # Unlike block < other, this distributes the pairs evenly across blocks, and therefore across tasks.
    join_condition = "(block < other) = ((block + other) % 2 = 1)" + (
        "" if with_itself else " AND block != other"
    )
    if wanted is not None:
        join_condition += f" AND least(block, other) < {wanted}"
    pairs = packs.join(
        packs.toDF("other", "other_pack").hint("shuffle_replicate_nl"),
        expr(join_condition),
    )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["pack"], batch["other_pack"], strict=True):
                yield from reducer(unpack_block(left), unpack_block(right)).to_batches()

    return pairs.coalesce(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    ).mapInArrow(reduce_partition, schema)


def _serialize_block(block: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema) as writer:
        writer.write_table(block.combine_chunks())
    return pa.table(
        {"block": block["block"][:1], "pack": [sink.getvalue().to_pybytes()]}
    )
