"""Shuffle NumPy arrays as compressed payloads, with one row per sender and receiver pair.

A corpus has about as many n-grams as words, so one Spark row each would be several times the text size.
Batching only pays off for large payloads, so with very many receivers the shuffle takes multiple hops.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    least,
    lit,
    spark_partition_id,
    when,
)

from modelyard.llm.batches import run_offsets
from modelyard.llm.byte_planes import decode, encode
from modelyard.tasks import ship_package

# A message holds either a payload of encoded records (parcel) or opaque metadata forwarded as is (note).
MESSAGE_SCHEMA = "receiver int, parcel binary, note binary"
# Approximate maximum number of payloads per sender, which holds about a million records. The overhead
# of smaller payloads would exceed the cost of an extra shuffle.
FAN_OUT = 8192
# Beyond TASKS_PER_CORE tasks per core, each task processes up to RECEIVERS_PER_TASK receivers sequentially.
TASKS_PER_CORE = 32
RECEIVERS_PER_TASK = 16

_MESSAGE_ARROW_TYPE = pa.struct(
    {"receiver": pa.int32(), "parcel": pa.binary(), "note": pa.binary()}
)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def choose_num_receivers(spark: SparkSession, total: int, each: int) -> int:
    """Return the number of receivers needed for ``total`` at up to ``each`` apiece, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(total / each))


def apply_per_receiver(
    rows: DataFrame,
    n_receivers: int,
    handler: Callable[[pa.Table], pa.Table],
    schema: str,
    by: str = "receiver",
) -> DataFrame:
    """Partition by the zero-based integer column ``by`` and call ``handler`` once per group."""
    ship_package(rows.sparkSession)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_receivers, TASKS_PER_CORE * n_cores),
        math.ceil(n_receivers / RECEIVERS_PER_TASK),
    )
    return (
        rows.repartitionById(n_partitions, by)
        .groupBy(by)
        .applyInArrow(lambda group: handler(group), schema)
    )


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records, given as equal-length integer columns, to receivers with zero-based ids.

    Up to ``fan_out`` receivers are reached in a single shuffle. Beyond that, a sender builds one payload
    per span of consecutive receivers. Each span has as many relays as receivers, and each relay merges
    and repartitions the payloads from a subset of senders. This keeps task load and payload size
    constant as the corpus grows, at the cost of one extra shuffle per factor of ``fan_out``.
    """

    receivers: int
    fan_out: int

    @classmethod
    def to(cls, n_receivers: int) -> ShuffleRouter:
        return cls(n_receivers, FAN_OUT)

    def address(
        self,
        receiver_ids: np.ndarray,
        columns: Sequence[np.ndarray],
        metadata: Iterable[tuple[int, bytes | None]] = (),
        hop: int = 0,
    ) -> pa.Table:
        """Build messages from records and metadata. Records must be sorted by ``receiver_ids``."""
        offsets = receiver_ids % self._spans()[hop]
        span_starts = receiver_ids - offsets
        messages = [(receiver, None, value) for receiver, value in metadata]
        bounds = run_offsets(span_starts)
        payloads = zip(
            span_starts[bounds[:-1]].tolist(),
            encode([*columns, offsets], bounds.tolist()),
            strict=True,
        )
        messages += [(span_start, payload, None) for span_start, payload in payloads]
        return pa.Table.from_struct_array(pa.array(messages, _MESSAGE_ARROW_TYPE))

    def deliver(
        self,
        messages_df: DataFrame,
        handler: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle messages to their receivers and call ``handler`` once per non-empty receiver."""
        receiver = col("receiver")
        for hop, span in enumerate(self._spans()[:-1]):
            relay_offset = spark_partition_id() % least(
                lit(span), self.receivers - receiver
            )
            routed_df = messages_df.withColumn(
                "relay", receiver + when(isnull("parcel"), 0).otherwise(relay_offset)
            )
            messages_df = apply_per_receiver(
                routed_df,
                self.receivers,
                partial(self._relay, hop + 1),
                MESSAGE_SCHEMA,
                "relay",
            )
        return apply_per_receiver(messages_df, self.receivers, handler, schema)

    def in_waves(self, messages_df: DataFrame, n_waves: int) -> list[DataFrame]:
        """Split messages into waves with disjoint receivers, so each wave can be delivered separately."""
        wave = floor(col("receiver") / self._spans()[0]) % n_waves
        return [messages_df.filter(wave == index) for index in range(n_waves)]

    def _spans(self) -> list[int]:
        n_hops = max(1, math.ceil(math.log(self.receivers, self.fan_out)))
        branching_factor = math.ceil(self.receivers ** (1 / n_hops))
        return [branching_factor**power for power in reversed(range(n_hops))]

    def _relay(self, next_hop: int, messages: pa.Table) -> pa.Table:
        has_payload = messages["parcel"].is_valid().to_numpy()
        metadata = [
            (row["receiver"], row["note"])
            for row in messages.filter(~has_payload).to_pylist()
        ]
        if not has_payload.any():
            return self.address(np.zeros(0, np.uint64), [], metadata)
        records = decode(_extract_payloads(messages))
        *columns, offsets = records.take(np.argsort(records[-1], kind="stable"), axis=1)
        span_start = messages["receiver"][int(has_payload.argmax())].as_py()
        return self.address(span_start + offsets, columns, metadata, next_hop)


def decode_records(messages: pa.Table, width: int) -> np.ndarray:
    """Decode a receiver's messages into an array of shape ``(width, n_records)``."""
    payloads = _extract_payloads(messages)
    return decode(payloads)[:-1] if payloads else np.zeros((width, 0), np.uint64)


def extract_metadata(messages: pa.Table) -> list[bytes]:
    return messages["note"].drop_null().to_pylist()


def _extract_payloads(messages: pa.Table) -> list[bytes]:
    return messages["parcel"].drop_null().to_pylist()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, for steps that materialize their result."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
