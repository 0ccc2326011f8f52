"""Hand texts to NumPy in chunks of bounded size, and pack what the chunks send through a shuffle."""

from __future__ import annotations

import math
import typing
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kinfold.llm.frames import select_id_and_text, text_or_empty, with_struct_fields
from kinfold.llm.words import mix64
from kinfold.runtime import group_by_index
from kinfold.session import limit_arrow_batches

# Work on a chunk takes up to forty times its text in memory.
SMALL_CHUNK_BYTES = 1 << 20
LARGE_CHUNK_BYTES = 3 << 20
MAX_FAN_OUT = 4096


def text_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows so that each chunk ends with the ``text`` that fills its ``size`` bytes.

    The cuts depend only on the rows and their order, not on how they were batched.
    """
    # Workers are reused, and what Arrow has kept from an earlier task would add to this one's peak.
    pa.default_memory_pool().release_unused()
    held, room = [], size
    for batch in batches:
        # Empty texts take room too.
        filled = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 16, dtype=np.int64
        )
        done, used = 0, 0
        while (last := int(np.searchsorted(filled, used + room))) < len(batch):
            yield pa.concat_batches([*held, batch[done : last + 1]])
            held = []
            room = size
            done = last + 1
            used = filled[last]
        if done < len(batch):
            held.append(batch[done:])
            room -= filled[-1] - used
    if held:
        yield pa.concat_batches(held)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[..., Mapping[str, object]],
    schema: str,
    *,
    chunk_bytes: int | None = None,
    **others: Column,
) -> DataFrame:
    """Add the columns of ``schema`` without a shuffle.

    ``compute`` gets a chunk of texts, and the ``others`` by keyword, and returns one value per row for each column.
    """
    limit_arrow_batches(docs.sparkSession)
    struct = StructType.fromDDL(schema)
    size = chunk_bytes or SMALL_CHUNK_BYTES
    fields = to_arrow_schema(struct)
    names = list(others)

    def compute_chunks(
        arguments: typing.Iterator[pa.Array],
    ) -> typing.Iterator[pa.Array]:
        for chunk in text_chunks(
            map(pa.RecordBatch.from_struct_array, arguments), size
        ):
            columns = compute(chunk["text"], **{name: chunk[name] for name in names})
            yield pa.RecordBatch.from_pydict(columns, fields).to_struct_array()

    # Declared nondeterministic so that a filter on the result is not given its own evaluation.
    function = arrow_udf(compute_chunks, struct).asNondeterministic()
    arguments = F.struct(
        text_or_empty().alias("text"),
        *(column.alias(name) for name, column in others.items()),
    )
    return with_struct_fields(docs, function(arguments))


def map_text_chunks(
    docs: DataFrame,
    process: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``process`` over the ``(doc_id, text)`` chunks of each partition, in order of id.

    The order makes a task that is run again see the same chunks, so that its output fits what
    other tasks have already read of the first attempt.
    """
    limit_arrow_batches(docs.sparkSession)
    size = LARGE_CHUNK_BYTES
    ordered = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(
        lambda batches: process(text_chunks(batches, size)), schema
    )


def group_by_shard(frame: DataFrame, shards: int) -> GroupedData:
    """Group by ``shard``, which runs from 0 to below ``shards``."""
    return group_by_index(frame, "shard", shards)


@dataclass(frozen=True)
class ShardRouter:
    """Bring equal keys to one shard in some ``hops``, in each of which a sender addresses ``fan_out`` shards.

    A chunk that sent straight to millions of shards would have nothing to pack into each parcel. A shard's
    number has one digit per hop, and each hop replaces one of the sender's digits by one of the key's.
    """

    fan_out: int
    hops: int

    @classmethod
    def to(cls, shards: int) -> ShardRouter:
        """The fewest hops that reach at least so many shards."""
        hops = math.ceil(math.log(max(shards, 2), MAX_FAN_OUT))
        return cls(math.ceil(shards ** (1 / hops)), hops)

    @property
    def shards(self) -> int:
        """How many shards there are."""
        return self.fan_out**self.hops

    def deal(self, keys: np.ndarray, sender: int, hop: int) -> dict[int, np.ndarray]:
        """For each shard, the positions of the 64-bit keys that go there next."""
        place = self.fan_out**hop
        digits = mix64(keys.view(np.uint64)) // place % self.fan_out
        others = sender % self.shards - sender // place % self.fan_out * place
        return {others + digit * place: positions for digit, positions in deal(digits)}


def deal(shard_of: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, with the ascending positions at which it does."""
    if len(shard_of):
        order = np.argsort(
            shard_of.astype(np.min_scalar_type(shard_of.max())), kind="stable"
        )
        for positions in np.split(order, np.flatnonzero(np.diff(shard_of[order])) + 1):
            yield int(shard_of[positions[0]]), positions


def pack_integers(*columns: np.ndarray) -> bytes:
    """Compress equally long columns of slowly changing integers to a byte or so per value."""
    steps = np.diff(np.array(columns, dtype=np.int64), prepend=0)
    unsigned = ((steps << 1) ^ (steps >> 63)).view(np.uint64)
    narrow = unsigned.astype(np.min_scalar_type(unsigned.max(initial=0)))
    planes = narrow.reshape(-1, 1).view(np.uint8).T
    return bytes([narrow.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def unpack_integers(packed: bytes, columns: int) -> np.ndarray:
    """The columns given to ``pack_integers``, as the rows of a matrix."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    unsigned = (
        np.ascontiguousarray(planes.T)
        .view(f"u{packed[0]}")
        .astype(np.uint64)
        .reshape(columns, -1)
    )
    return np.cumsum(
        (unsigned >> 1).view(np.int64) ^ -(unsigned & 1).view(np.int64), axis=1
    )
