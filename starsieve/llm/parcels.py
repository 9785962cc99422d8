"""Route n-gram windows to trie shards and return lookup results, with a row count linear in the input size.

A *message* is one row containing many windows. If every text block sent a message to every shard, the message
count would grow quadratically with the corpus. Each sender therefore addresses at most ``FAN_OUT`` groups of
adjacent shards. When a group has several shards, a relay batches messages from many senders, deduplicates their
windows, and forwards them to smaller groups. Responses follow the same hops in reverse. A model with at most
``FAN_OUT`` shards needs no relay.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.batches import (
    ROW_BYTES,
    from_binary,
    offsets,
    run_starts,
    run_slices,
    to_binary,
)
from starsieve.llm.ngram_trie import id_type
from starsieve.settings import ConfigLimit

# Maximum number of messages that one text block or relay batch is split into.
FAN_OUT = ConfigLimit("spark.starsieve.shardFanOut", 1 << 12)

# Maximum number of tasks receiving messages in one stage, and maximum number of files per model.
SHARD_TASKS = ConfigLimit("spark.starsieve.shardTasks", 1 << 16)

# Bytes of input text whose windows one task handles. Above this, a shard group is split across several tasks.
LOOKUP_BYTES = ConfigLimit("spark.starsieve.lookupBytes", 64 << 20)

# Batch size limit, measured on the word0 and layout columns. Layouts are weighted to approximate uncompressed size.
BUNDLE_BYTES = 6 << 20
_COLUMN_WEIGHTS = {"word0": 1, "layout": 3}

# State that a sender needs in order to process its responses.
MetadataValue = np.ndarray | bytes | int

SHARD_DTYPE = np.dtype("<u4")
RESPONSE_SCHEMA = "sender string, address int, layout binary, answers binary"
_RETURN_ADDRESS_SCHEMA = pa.schema(
    {"sender": pa.string(), "address": pa.int32(), "layout": pa.binary()}
)


def compute_hop_spans(n_shards: int, fan_out: int) -> list[int]:
    """Return the number of shards per address at each hop. The last span is always 1."""
    spans = [1]
    while (wider_span := spans[0] * max(fan_out, 2)) < n_shards:
        spans.insert(0, wider_span)
    return spans


def message_schema(order: int, payload_column: str) -> str:
    """Return the message schema, ending in ``payload_column``: ``counts`` for counts or ``layout`` for requests."""
    word_fields = (f"word{depth} binary" for depth in range(order))
    return ", ".join(
        [
            "address int",
            "shards binary",
            *word_fields,
            "sender string",
            f"{payload_column} binary",
        ]
    )


def unpack_windows(messages: pa.RecordBatch) -> list[np.ndarray]:
    """Return one array of word ids per window position."""
    word_columns = [name for name in messages.column_names if name.startswith("word")]
    return [
        from_binary(messages[name], id_type(depth))
        for depth, name in enumerate(word_columns)
    ]


def build_count_messages(
    windows: list[np.ndarray], shards: np.ndarray, counts: np.ndarray, span: int
) -> pa.RecordBatch:
    """Build one-way count messages. The sender is the partition id, so routing does not depend on row order."""
    columns, sort_indices, row_offsets = _group_by_address(windows, shards, span)
    sender = pa.repeat(str(TaskContext.get().partitionId()), len(row_offsets) - 1)
    return pa.record_batch(
        columns
        | {"sender": sender, "counts": to_binary(counts[sort_indices], row_offsets)}
    )


def build_request_messages(
    windows: list[np.ndarray],
    shards: np.ndarray,
    metadata: Sequence[MetadataValue],
    span: int,
    sender_index: int,
) -> pa.RecordBatch:
    """Build the requests for one of a task's senders. One request carries ``metadata`` for :func:`unpack_responses`."""
    columns, _, row_offsets = _group_by_address(windows, shards, span)
    layout = _serialize_layout([_downcast_addresses(shards // span), *metadata])
    digest = xxhash.xxh32_intdigest(layout)
    layouts = [None] * (len(row_offsets) - 1)
    layouts[digest % len(layouts)] = layout
    sender = pa.repeat(
        f"{TaskContext.get().partitionId()}-{sender_index}-{digest}", len(layouts)
    )
    return pa.record_batch(columns | {"sender": sender, "layout": pa.array(layouts)})


def build_responses(requests: pa.RecordBatch, results: np.ndarray) -> pa.RecordBatch:
    """Build one response row per request, given one fixed-width result per window."""
    return _encode_responses(
        requests.select(_RETURN_ADDRESS_SCHEMA.names),
        _window_offsets(requests),
        results,
    )


def unpack_responses(
    responses: pa.Table, result_dtype: np.dtype
) -> tuple[np.ndarray, list[MetadataValue]]:
    """Decode all responses to one sender into its per-window results, in the original order, and its metadata."""
    addresses, *metadata = _deserialize_layout(
        responses["layout"].drop_null()[0].as_buffer()
    )
    _, window_counts = np.unique(addresses, return_counts=True)
    if len(responses) != len(window_counts):
        raise RuntimeError("The input changed while it was being scored.")
    payloads = responses.select(["address", "answers"]).sort_by("address")["answers"]
    width = result_dtype.itemsize
    results = np.empty((len(addresses), width), np.uint8)
    positions = np.empty(len(addresses), np.int64)
    for payload, chunk in zip(payloads, np.split(results, np.cumsum(window_counts))):
        chunk[:] = (
            np.frombuffer(
                pa.decompress(payload.as_buffer(), chunk.size, "zstd"), np.uint8
            )
            .reshape(width, -1)
            .T
        )
    positions[np.argsort(addresses, kind="stable")] = np.arange(len(addresses))
    return results.take(positions, axis=0).view(result_dtype).ravel(), metadata


def route_counts(
    messages: DataFrame,
    n_shards: int,
    hop_spans: list[int],
    n_bytes: int,
    count_dtype: np.dtype,
) -> DataFrame:
    """Relay the count messages for ``n_bytes`` of text until each is addressed to a single shard."""

    def relay(span: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_address_batches(batches):
            windows, shards, inverse = _deduplicate_windows(batch)
            counts = np.bincount(
                inverse, from_binary(batch["counts"], count_dtype)
            ).astype(count_dtype)
            yield build_count_messages(windows, shards, counts, span)

    for span, next_span in pairwise(hop_spans):
        messages = partition_by_address(
            messages, -(-n_shards // span), n_bytes
        ).mapInArrow(partial(relay, next_span), messages.schema)
    return messages


def route_requests(
    requests: DataFrame,
    n_shards: int,
    hop_spans: list[int],
    n_bytes: int,
    lookup_fn: Callable[[DataFrame], DataFrame],
    result_dtype: np.dtype,
) -> DataFrame:
    """Return responses to the requests for ``n_bytes`` of text. ``lookup_fn`` handles single-shard requests."""
    span, *remaining_spans = hop_spans
    if not remaining_spans:
        return lookup_fn(requests)

    def relay_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sender_index, batch in enumerate(iter_address_batches(batches)):
            windows, shards, inverse = _deduplicate_windows(batch)
            address_bytes = (
                batch.select(_RETURN_ADDRESS_SCHEMA.names)
                .cast(_RETURN_ADDRESS_SCHEMA)
                .serialize()
                .to_pybytes()
            )
            yield build_request_messages(
                windows,
                shards,
                (address_bytes, _window_offsets(batch), inverse),
                remaining_spans[0],
                sender_index,
            )

    def relay_responses(sender_responses: pa.Table) -> pa.Table:
        results, (address_bytes, row_offsets, inverse) = unpack_responses(
            sender_responses, result_dtype
        )
        return_addresses = pa.ipc.read_record_batch(
            pa.py_buffer(address_bytes), _RETURN_ADDRESS_SCHEMA
        )
        return pa.Table.from_batches(
            [_encode_responses(return_addresses, row_offsets, results.take(inverse))]
        )

    forwarded = partition_by_address(
        requests, -(-n_shards // span), n_bytes
    ).mapInArrow(relay_requests, requests.schema)
    responses = route_requests(
        forwarded, n_shards, remaining_spans, n_bytes, lookup_fn, result_dtype
    )
    return responses.groupBy("sender").applyInArrow(relay_responses, RESPONSE_SCHEMA)


def partition_by_address(
    messages: DataFrame, n_groups: int, n_bytes: int = 0
) -> DataFrame:
    """Assign addresses round-robin to ``n_groups`` partitions, salting by sender if ``n_bytes`` of text needs more.

    Sorting ensures that a retried task forms the same batches, so its output matches the rows already delivered.
    """
    max_tasks = SHARD_TASKS.of(messages)
    n_groups = min(n_groups, max_tasks)
    tasks_per_group = min(
        n_bytes // (n_groups * LOOKUP_BYTES.of(messages)) + 1, max_tasks // n_groups
    )
    partition_id = F.expr(
        f"address % {n_groups} + {n_groups} * pmod(hash(sender), {tasks_per_group})"
    )
    return messages.repartitionById(
        n_groups * tasks_per_group, partition_id
    ).sortWithinPartitions("address", "sender")


def iter_address_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup partitioned messages into size-bounded batches that each have a single address."""
    pending, pending_bytes, last_address = [], 0, None
    for batch in batches:
        addresses = batch["address"].to_numpy()
        row_sizes = np.full(len(batch), ROW_BYTES, np.int64)
        for name in _COLUMN_WEIGHTS.keys() & batch.column_names:
            row_sizes += (
                _COLUMN_WEIGHTS[name]
                * pc.binary_length(batch[name]).fill_null(0).to_numpy()
            )
        for rows in run_slices(np.cumsum(row_sizes) // BUNDLE_BYTES << 32 | addresses):
            size = row_sizes[rows].sum()
            address = addresses[rows.start]
            if pending and (
                address != last_address or pending_bytes + size > BUNDLE_BYTES
            ):
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
            pending.append(batch[rows])
            pending_bytes = pending_bytes + size
            last_address = address
    if pending:
        yield pa.concat_batches(pending)


def _group_by_address(
    windows: list[np.ndarray], shards: np.ndarray, span: int
) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """Pack windows into one row per address. Return the columns, the windows' sort indices and the row offsets."""
    sort_indices = np.argsort(_downcast_addresses(shards // span), kind="stable")
    shards = shards[sort_indices]
    row_offsets = np.append(run_starts(shards // span), len(shards))
    columns = {
        "address": pa.array(shards[row_offsets[:-1]] // span, pa.int32()),
        "shards": (
            to_binary(shards, row_offsets)
            if span > 1
            else pa.repeat(b"", len(row_offsets) - 1)
        ),
    }
    columns |= {
        f"word{depth}": to_binary(words[sort_indices], row_offsets)
        for depth, words in enumerate(windows)
    }
    return columns, sort_indices, row_offsets


def _downcast_addresses(addresses: np.ndarray) -> np.ndarray:
    """Shift and downcast addresses to small integers, preserving order, so NumPy can sort them in linear time."""
    shifted = addresses - addresses.min()
    return shifted.astype(np.min_scalar_type(shifted.max()))


def _serialize_layout(metadata: Sequence[MetadataValue]) -> bytes:
    """Serialize metadata as one Parquet row. It crosses every shuffle, whose codec compresses numbers poorly."""
    table = pa.table({f"note{index}": [value] for index, value in enumerate(metadata)})
    list_fields = (field for field in table.schema if pa.types.is_list(field.type))
    int_columns = [
        f"{field.name}.list.element"
        for field in list_fields
        if pa.types.is_integer(field.type.value_type)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=int_columns,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_layout(layout: pa.Buffer) -> list[MetadataValue]:
    scalars = (
        column[0] for column in pq.ParquetFile(layout).read(use_threads=False).columns
    )
    return [
        np.asarray(scalar.values) if pa.types.is_list(scalar.type) else scalar.as_py()
        for scalar in scalars
    ]


def _deduplicate_windows(
    batch: pa.RecordBatch,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return a batch's distinct windows, their shards, and the inverse indices that reconstruct the input."""
    columns = [*unpack_windows(batch), from_binary(batch["shards"], SHARD_DTYPE)]
    sort_indices = np.lexsort(columns)
    is_first = np.zeros(len(sort_indices), bool)
    inverse = np.empty(len(sort_indices), np.uint32)
    for column in columns:
        is_first[run_starts(column[sort_indices])] = True
    inverse[sort_indices] = np.cumsum(is_first) - 1
    *windows, shards = (column[sort_indices[is_first]] for column in columns)
    return windows, shards, inverse


def _window_offsets(messages: pa.RecordBatch) -> np.ndarray:
    return (
        offsets(pc.binary_length(messages["word0"]).to_numpy()) // id_type(0).itemsize
    )


def _encode_responses(
    return_addresses: pa.RecordBatch, row_offsets: np.ndarray, results: np.ndarray
) -> pa.RecordBatch:
    """Byte-transpose and compress each response's results. This byte stream split compresses small counts well."""
    chunks = np.split(
        results.view(np.uint8).reshape(len(results), -1), row_offsets[1:-1]
    )
    compressed = [pa.compress(chunk.T.copy(), "zstd", asbytes=True) for chunk in chunks]
    return return_addresses.append_column("answers", pa.array(compressed, pa.binary()))
