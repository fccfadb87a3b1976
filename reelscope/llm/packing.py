"""Mixture-controlled sequence packing using deficit round-robin with one token queue per source.

Each round fills one window. A queue is credited with its share of the window and is allocated
whole tokens; the fractional remainder (its deficit) carries over to the next window. When a queue
is exhausted, its share is redistributed proportionally among the remaining queues.

The deficits at the start of any window can be computed from the number of tokens served so far.
Each task can therefore resume the schedule at the right position without waiting for other
partitions, and the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    grouping_id,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sort_array,
    struct,
)

from reelscope.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
)
from reelscope.llm.frames import map_partitions, iter_slices
from reelscope.llm.pair_merging import ID_TYPE
from reelscope.operators.lineage import materialize_to_storage
from reelscope.operators.ordered import running_totals

MAX_QUEUES = 64
# Fixed-point scale for quanta. Integer quanta keep deficits exact in 64 bits.
QUANTUM_PARTS = 1 << 30


class DeficitRoundRobin:
    """Deficit round-robin over a fixed set of queues.

    Queues are served in order. A queue offered ``capacity`` tokens gets ``capacity * quantum``
    credit, and its cost per token is the sum of its own and all later quanta. Unused capacity goes
    to the next queue. The last queue's cost equals its quantum, so every window is filled exactly.
    """

    def __init__(self, quanta: Sequence[int]):
        self._terms = [
            (quantum, sum(quanta[turn:])) for turn, quantum in enumerate(quanta)
        ]

    def turns(
        self, tokens_before: np.ndarray | int, capacity: np.ndarray | int
    ) -> Iterator[tuple]:
        """Allocate one round of ``capacity`` tokens, given ``tokens_before`` in earlier rounds.

        For each queue, yields its token count from earlier rounds, its offset in this round, and
        its allocation in this round. Array inputs compute many rounds at once.
        """
        offset = 0 * capacity
        for quantum, cost in self._terms:
            cycles, remainder = divmod(tokens_before, cost)
            served, deficit = divmod(remainder * quantum, cost)
            served = served + cycles * quantum
            allocated = (deficit + capacity * quantum) // cost
            yield served, offset, allocated
            tokens_before = tokens_before - served
            capacity = capacity - allocated
            offset = offset + allocated

    def tokens_until(self, turn: int, count: np.ndarray | int) -> np.ndarray | int:
        """Return the total tokens served once the queue at ``turn`` has received ``count``."""
        quantum, cost = self._terms[turn]
        cycles, remainder = divmod(count, quantum)
        total = cycles * cost + (remainder * cost + quantum - 1) // quantum
        for quantum, cost in reversed(self._terms[:turn]):
            cycles, remainder = divmod(total - 1, cost - quantum)
            total = cycles * cost + remainder * cost // (cost - quantum) + 1
        return total


class PackingSchedule:
    """Maps each queue's tokens to windows. A new phase starts whenever a queue is exhausted."""

    def __init__(self, sizes: Sequence[int], weights: Sequence[float], window: int):
        self._window = window
        self._rotations: list[tuple[DeficitRoundRobin, list[int]]] = []
        # Cumulative tokens served per queue before each phase, and after the last.
        served = [[0] * len(sizes)]
        while active_queues := [
            queue for queue, size in enumerate(sizes) if served[-1][queue] < size
        ]:
            remaining = {
                queue: sizes[queue] - served[-1][queue] for queue in active_queues
            }
            shares = {
                queue: weights[queue] for queue in active_queues if weights[queue] > 0
            } or remaining
            scale, queues = QUANTUM_PARTS / sum(shares.values()), list(shares)
            scheduler = DeficitRoundRobin(
                [max(1, round(share * scale)) for share in shares.values()]
            )
            phase_length = min(
                scheduler.tokens_until(turn, remaining[q])
                for turn, q in enumerate(queues)
            )
            served.append(list(served[-1]))
            for queue, (_, _, allocated) in zip(
                queues, scheduler.turns(0, phase_length)
            ):
                served[-1][queue] += allocated
            self._rotations.append((scheduler, queues))
        self._served = np.array(served, np.int64)
        self._starts = self._served.sum(axis=1).tolist()

    def cut(
        self, queue: int, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Split a queue's token spans at the boundaries of its allocations.

        Yields matrices with one column per piece. The rows are the span index, the start within
        the span, the length, the window index and the offset within the window.
        """
        for phase, (scheduler, queues) in enumerate(self._rotations):
            queue_start, queue_end = self._served[phase : phase + 2, queue]
            low = np.maximum(starts, queue_start) - queue_start
            high = np.minimum(ends, queue_end) - queue_start
            if (low >= high).all():
                continue
            turn, (phase_start, phase_end) = (
                queues.index(queue),
                self._starts[phase : phase + 2],
            )
            spans, windows = _candidate_windows(
                partial(self._window_of, phase, turn), low, high
            )
            round_starts = np.maximum(windows * self._window, phase_start)
            capacity = (
                np.minimum((windows + 1) * self._window, phase_end) - round_starts
            )
            served, turn_offsets, allocated = next(
                islice(
                    scheduler.turns(round_starts - phase_start, capacity), turn, None
                )
            )
            piece_starts = np.maximum(served, low[spans])
            piece_ends = np.minimum(served + allocated, high[spans])
            offsets = round_starts % self._window + turn_offsets + piece_starts - served
            pieces = np.stack(
                [
                    spans,
                    queue_start + piece_starts - starts[spans],
                    piece_ends - piece_starts,
                    windows,
                    offsets,
                ]
            )
            yield pieces[:, piece_starts < piece_ends]

    def _window_of(
        self, phase: int, turn: int, token_indices: np.ndarray
    ) -> np.ndarray:
        served = self._rotations[phase][0].tokens_until(turn, token_indices + 1)
        return (self._starts[phase] + served - 1) // self._window


def _candidate_windows(
    get_window: Callable[[np.ndarray], np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each token span with the windows it may overlap.

    A queue with less than one token per window skips most windows, so each token is looked up.
    """
    spans = np.flatnonzero(starts < ends)
    first_windows = get_window(starts[spans])
    token_counts = (ends - starts)[spans]
    window_counts = get_window(ends[spans] - 1) - first_windows + 1
    counts = np.minimum(window_counts, token_counts)
    idx = offsets_to_row_indices(lengths_to_offsets(counts))
    step = ranges(np.zeros_like(counts), counts)
    windows = np.where(
        (window_counts > token_counts)[idx],
        get_window(starts[spans][idx] + step),
        first_windows[idx] + step,
    )
    is_distinct = (step == 0) | (windows != np.roll(windows, 1))
    return spans[idx[is_distinct]], windows[is_distinct]


def _pieces(
    schedule: PackingSchedule, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        for doc_ids, sources, queues, starts, ids in iter_slices(
            batch.columns, 1 << 24
        ):
            data, offsets = flatten_bytes(ids)
            sizes = np.diff(offsets) // ID_TYPE.itemsize
            queues = queues.to_numpy()
            starts = starts.to_numpy()
            piece_chunks = []
            for queue in np.unique(queues):
                rows = np.flatnonzero(queues == queue)
                for pieces in schedule.cut(
                    queue, starts[rows], starts[rows] + sizes[rows]
                ):
                    pieces[0] = rows[pieces[0]]
                    piece_chunks.append(pieces)
            pieces = np.concatenate(piece_chunks, axis=1)
            # Sort by row and start, so the pieces are contiguous in the batch's existing id buffer.
            rows, start, length, window, offset = pieces[:, np.lexsort(pieces[1::-1])]
            piece_ids = to_binary_array(data.view(ID_TYPE), lengths_to_offsets(length))
            doc_columns = [doc_ids.take(rows), sources.take(rows), sizes[rows]]
            yield [*doc_columns, start, length, window, offset, piece_ids]


def _pack_token_id(token_id: int) -> Column:
    return lit(np.array(token_id, ID_TYPE).tobytes())


def _assign_queues(
    tokens: DataFrame, weights: Mapping[str | None, float] | None, max_queues: int
) -> tuple[Column, list[int], list[float]]:
    """Return the queue column, queue sizes and weights. Sources without a queue share queue 0."""
    totals = tokens.rollup("source").agg(
        F.sum("size").alias("size"), grouping_id().alias("all")
    )
    if weights is not None:
        has_weight = col("source").isin([name for name in weights if name is not None])
        totals = totals.filter(has_weight | col("source").isNull())
    sorted_totals = totals.orderBy(desc("all"), desc("size"), "source")
    rows = sorted_totals.take(max_queues + 1 if weights is None else len(weights) + 2)
    dedicated_sources = [
        row for row in rows[1:] if weights is None or row.source in weights
    ]
    sizes = [row.size for row in dedicated_sources]
    sizes.insert(0, rows[0].size - sum(sizes) if rows else 0)
    names = array(*(array(lit(row.source).cast("string")) for row in dedicated_sources))
    queue = array_position(names, array("source")) if dedicated_sources else lit(0)
    return (
        queue,
        sizes,
        (
            sizes
            if weights is None
            else [0, *(weights[row.source] for row in dedicated_sources)]
        ),
    )


def pack_mixture(
    docs: DataFrame,
    window: int,
    end_id: int,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Pack document token ids into windows that each hold the same mixture of sources.

    ``docs`` has ``doc_id``, ``source`` and ``ids`` in the encoders' binary format. ``end_id`` is
    appended to every document. Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``,
    ``start`` (within the document), ``length``, ``sequence_id``, ``offset`` (within the sequence)
    and ``ids``. Every token is in exactly one piece, and only the last window can be incomplete.

    ``weights`` gives the target share of each source; sources without a positive weight are packed
    after the others are exhausted. By default the shares match the corpus, and sources beyond the
    ``max_queues`` largest share one queue. Each queue is served in ``doc_id`` order.

    Null or empty ``ids`` produce a document containing only ``end_id``. Null is a valid source, and
    rows with null or duplicate ids are all packed. Other columns are ignored, and empty input gives
    empty output. A skewed source is never moved into one partition: queue positions come from
    running totals of the lengths, and token ids are shuffled once, by row.
    """
    if not 0 < window <= QUANTUM_PARTS:
        raise ValueError(
            f"the window must hold 1 to {QUANTUM_PARTS} tokens, not {window}"
        )
    if weights and not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    ids = concat(coalesce("ids", lit(b"")), _pack_token_id(end_id))
    docs_with_size = docs.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long"),
        make_valid_utf8(col("source").cast("string")).alias("source"),
        (octet_length(ids) / ID_TYPE.itemsize).cast("long").alias("size"),
        ids.alias("ids"),
    )
    tokens = materialize_to_storage(docs_with_size, compression="zstd")
    queue, sizes, queue_weights = _assign_queues(tokens, weights, max_queues)
    lengths = tokens.select("row", "doc_id", "size", queue.alias("queue"))
    queue_offsets = running_totals(
        lengths, ["queue"], ["doc_id", "size", "row"], ["size"]
    )
    tokens_with_offsets = tokens.join(
        queue_offsets.select("row", "queue", "size_before").hint("shuffle_hash"), "row"
    )
    return map_partitions(
        tokens_with_offsets.select("doc_id", "source", "queue", "size_before", "ids"),
        partial(_pieces, PackingSchedule(sizes, queue_weights, window)),
        "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long,"
        " offset long, ids binary",
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and padded ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("offsets"),
        rpad(concatenated_ids, window * ID_TYPE.itemsize, _pack_token_id(pad_id)).alias(
            "ids"
        ),
    )
