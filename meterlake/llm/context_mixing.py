"""A byte-level model that predicts one bit at a time using online logistic context mixing.

Five predictors look up how often a 0 and a 1 followed their context: the previous 1 to 5 bytes plus
the preceding bits of the current byte. A mixer sums their log-odds using weights gated on the bit
position and on how often the longest context was observed. An adaptive probability map (APM) then
refines the mixed prediction. The mixer and APM are trained online: predict, observe, update.

The model's only input for a byte is its *event*: that byte and the five before it. The corpus is
therefore aggregated into distinct events with counts, and both fitting steps run on that table.

:func:`compute_surprisals` uses exact counts, with as many shards as the events require. :func:`fit`
returns a fixed-size model that can score new text, but contexts whose hashes collide share counts.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays, batches
from meterlake.llm.words import Words
from meterlake.sources.workspace import Stage

# The hash table for each context order (1 to 5 bytes) has 2 ** bits eight-byte slots: 33 MB total.
TABLE_BITS = (17, 18, 19, 20, 21)

_ORDERS = len(TABLE_BITS)
# Contexts up to this many bytes have low enough cardinality to broadcast. Longer ones are sharded.
_SHORT_ORDERS = 2
_END_MARKER = "\n"
# An event occupies the upper six bytes of a uint64, newest first. The rest can hold a row index.
_ROW_BITS = np.uint64(16)
_CONFIDENCE_LEVELS = 8
# Log-odds are clipped to this limit, and the APM has a knot at each integer.
_LOGIT_LIMIT = 12
_NUM_KNOTS = 2 * _LOGIT_LIMIT + 2
_NUM_WEIGHTS = _ORDERS * _CONFIDENCE_LEVELS * 8
_NUM_PARAMETERS = _NUM_WEIGHTS + 256 * _NUM_KNOTS
_PRIOR = np.float32(0.2)
_LEARNING_RATE = 0.05
_EVENTS_PER_STEP = 256
_EVENTS_PER_LEARNER = 100_000
_EVENTS_AT_ONCE = 4096


@dataclasses.dataclass(frozen=True)
class Model:
    """A table of 0/1 counts per context order, plus the mixer weights and APM knots."""

    tables: tuple[np.ndarray, ...]
    parameters: np.ndarray

    def code_lengths(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its byte count, including the end marker."""
        events, counts, text_indices, n_bytes = _distinct_events(words)
        bits = np.concatenate([self.bits(chunk) for chunk in _split_chunks(events)])
        return np.bincount(text_indices, np.repeat(bits, counts), len(n_bytes)), n_bytes

    def bits(self, events: np.ndarray) -> np.ndarray:
        """Return the surprisal of each event's byte, given the preceding bytes."""
        return _Prediction(
            self.parameters, events, _hashed_counts(self.tables, events)
        ).surprise()


@dataclasses.dataclass(frozen=True)
class SurprisalTable:
    """A sorted subset of events with their surprisals, ending in a sentinel above all events."""

    events: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> SurprisalTable:
        """Collect a bounded subset of the :func:`compute_surprisals` output to the driver."""
        table = rows.select("event", "bits").toArrow()
        events = np.append(table["event"].to_numpy(), -1).view(np.uint64)
        sort_order = events.argsort()
        return cls(
            events[sort_order], np.append(table["bits"].to_numpy(), 0)[sort_order]
        )

    def code_lengths(self, words: Words) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's bits for matched events, total byte count and unmatched events."""
        events, counts, text_indices, n_bytes = _distinct_events(words)
        positions = self.events.searchsorted(events)
        is_unmatched = self.events[positions] != events
        bits = np.bincount(
            text_indices,
            np.repeat(self.bits[positions] * ~is_unmatched, counts),
            len(n_bytes),
        )
        unmatched_rows = text_indices[np.repeat(is_unmatched, counts)]
        unmatched = np.repeat(events[is_unmatched], counts[is_unmatched])[
            unmatched_rows.argsort(kind="stable")
        ]
        offsets = arrays.lengths_to_offsets(
            np.bincount(unmatched_rows, minlength=len(n_bytes))
        )
        return bits, n_bytes, arrays.to_list_array(unmatched.view(np.int64), offsets)


def compute_surprisals(texts: DataFrame, stage: Stage) -> DataFrame:
    """Return each distinct ``event`` with its count (``seen``) and surprisal (``bits``).

    ``text`` and ``is_training`` must be non-null. Only training rows contribute to the model's counts
    and parameters. Events are sharded by the hash of their three preceding bytes, so each shard has
    complete counts for its contexts of three to five bytes. One learner is trained per shard, and
    their parameters are averaged, weighted by training bytes.
    """

    def count_split_events(is_training: bool) -> DataFrame:
        split_df = texts.filter(F.col("is_training") == is_training).select("text")
        split_df = batches.transform(
            split_df, _count_events, "event bigint, seen bigint"
        )
        return split_df.withColumn("times", F.col("seen") * int(is_training))

    sum_exprs = [F.sum(name).alias(name) for name in ("times", "seen")]
    events = stage(
        count_split_events(True)
        .union(count_split_events(False))
        .groupBy("event")
        .agg(*sum_exprs)
    )
    suffix = F.col("event").bitwiseAND(-1 << (56 - 8 * _SHORT_ORDERS)).alias("event")
    suffix_counts = (
        events.filter("times > 0").groupBy(suffix).agg(sum_exprs[0]).toArrow()
    )
    short_counts = [
        _ContextCounts.of(suffix_counts, order) for order in range(1, _SHORT_ORDERS + 1)
    ]
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(short_counts)

    num_shards = max(1, math.ceil(events.count() / _EVENTS_PER_LEARNER))
    context = F.shiftrightunsigned(F.shiftleft("event", 8), 56 - 8 * _SHORT_ORDERS)
    shards = events.withColumn("shard", F.pmod(F.hash(context), num_shards))
    shards = shards.repartitionById(num_shards, "shard")

    def iter_shards_with_counts(rows: batches.Batches) -> Iterator[tuple]:
        for shard in batches.groups(rows, "shard"):
            shard_events = shard["event"].to_numpy().view(np.uint64)
            long_counts = [
                _ContextCounts.of(shard, order)
                for order in range(_SHORT_ORDERS + 1, _ORDERS + 1)
            ]
            lookups = [
                counts.look_up(shard_events)
                for counts in broadcast_counts.value + long_counts
            ]
            yield shard, shard_events, lambda idx: [
                counts.take(inverse[idx], axis=1) for counts, inverse in lookups
            ]

    def train_partition(totals: np.ndarray, rows: batches.Batches) -> None:
        for shard, shard_events, get_counts in iter_shards_with_counts(rows):
            frequencies = shard["times"].to_numpy()
            totals += (
                np.append(_train_online(get_counts, shard_events, frequencies), 1.0)
                * frequencies.sum()
            )

    training_df = shards.sortWithinPartitions("shard", F.xxhash64("event"))
    totals = batches.total(training_df, train_partition, (_NUM_PARAMETERS + 1,))
    parameters = (
        (totals[:-1] / totals[-1]).astype(np.float32)
        if totals[-1]
        else initial_parameters()
    )

    def score_partition(rows: batches.Batches) -> Iterator[batches.Columns]:
        for shard, shard_events, get_counts in iter_shards_with_counts(rows):
            chunks = _split_chunks(np.arange(len(shard_events)))
            bits = [
                _Prediction(parameters, shard_events[idx], get_counts(idx)).surprise()
                for idx in chunks
            ]
            yield shard["event"], shard["seen"], np.concatenate(bits)

    schema = "event bigint, seen bigint, bits double"
    result = stage(
        batches.transform(shards.sortWithinPartitions("shard"), score_partition, schema)
    )
    broadcast_counts.unpersist()
    return result


def fit(
    texts: DataFrame, stage: Stage, table_bits: tuple[int, ...] = TABLE_BITS
) -> Model:
    """Fit a model on every byte of a DataFrame with a single non-null ``text`` column.

    Each learner streams through one shard of the events in hash order, and the learners' parameters
    are averaged. This makes the model independent of how the input is partitioned.
    """
    partial_counts = batches.transform(
        texts, _count_events, "event bigint, times bigint"
    )
    events = stage(partial_counts.groupBy("event").agg(F.sum("times").alias("times")))
    table_offsets = arrays.lengths_to_offsets(1 << np.array(table_bits))

    def count_bits(counts: np.ndarray, rows: batches.Batches) -> None:
        tables = np.split(counts, table_offsets[1:-1])
        for batch in rows:
            batch_events = batch["event"].to_numpy().view(np.uint64)
            frequencies = batch["times"].to_numpy()
            bits, nodes = _bits_and_nodes(batch_events)
            weights = np.tile(frequencies.astype(float), 8)
            for order, table in enumerate(tables, 1):
                flat_indices = 2 * _slots(batch_events, nodes, order, len(table)) + bits
                np.add.at(table.ravel(), flat_indices.ravel(), weights)

    counts = batches.total(events, count_bits, (table_offsets[-1], 2)).astype(
        np.float32
    )
    tables = tuple(np.split(counts, table_offsets[1:-1]))
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(tables)
    num_learners = math.ceil(events.count() / _EVENTS_PER_LEARNER)
    if not num_learners:
        return Model(tables, initial_parameters())

    def train_partition(parameters: np.ndarray, rows: batches.Batches) -> None:
        for shard in batches.groups(rows, "learner"):
            shard_events = shard["event"].to_numpy().view(np.uint64)
            frequencies = shard["times"].to_numpy()
            shard_params = _train_online(
                lambda idx: _hashed_counts(broadcast_tables.value, shard_events[idx]),
                shard_events,
                frequencies,
            )
            parameters += shard_params / num_learners

    training_df = (
        events.withColumn("learner", F.pmod(F.hash("event"), num_learners))
        .repartitionById(num_learners, "learner")
        .sortWithinPartitions("learner", F.xxhash64("event"))
    )
    parameters = batches.total(training_df, train_partition, (_NUM_PARAMETERS,))
    broadcast_tables.unpersist()
    return Model(tables, parameters.astype(np.float32))


def tokenize(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split into words, which the model joins with single spaces."""
    return Words.between_spaces(pc.ascii_lower(texts))


@dataclasses.dataclass(frozen=True)
class _ContextCounts:
    """Exact counts for one context order: sorted ``keys`` and exclusive prefix sums (``before``).

    A key is a context followed by a byte, so bytes that share a bit prefix form a contiguous range.
    """

    order: int
    keys: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, order: int) -> _ContextCounts:
        keys = _keys(rows["event"].to_numpy().view(np.uint64), order)
        sort_order = keys.argsort()
        keys, first_indices = np.unique(keys[sort_order], return_index=True)
        prefix_sums = arrays.lengths_to_offsets(rows["times"].to_numpy()[sort_order])
        return cls(order, keys, prefix_sums[np.append(first_indices, -1)])

    def look_up(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the 0/1 counts, shaped (8 bits, distinct keys, 2), and each event's key index."""
        keys, inverse = np.unique(_keys(events, self.order), return_inverse=True)
        bit_counts = np.empty((8, len(keys), 2), np.float32)
        for bit_position in range(8):
            half_range = 128 >> bit_position
            bounds = (keys & -2 * half_range) + half_range * np.arange(3)[:, None]
            bit_counts[bit_position] = np.diff(
                self.before[self.keys.searchsorted(bounds)], axis=0
            ).T
        return bit_counts, inverse


class _Prediction:
    """The forward pass from counts to refined log-odds, as arrays of shape (8 bits, events)."""

    def __init__(
        self,
        parameters: np.ndarray,
        events: np.ndarray,
        counts: list,
        leave_out: bool = False,
    ) -> None:
        bits, nodes = _bits_and_nodes(events)
        self.bits = bits.astype(np.float32)
        self.inputs = []
        for bit_counts in counts:
            zeros = bit_counts[..., 0]
            ones = bit_counts[..., 1]
            if leave_out:
                zeros = zeros - (1 - self.bits)
                ones = ones - self.bits
            self.inputs.append(np.log((ones + _PRIOR) / (zeros + _PRIOR)))

        confidence = np.minimum(np.log(2 * (zeros + ones) + 1), _CONFIDENCE_LEVELS - 1)
        self.gates = confidence.astype(np.intp) * 8 + np.arange(8)[:, None]
        weights = parameters[:_NUM_WEIGHTS].reshape(_ORDERS, -1)
        logits = sum(
            row.take(self.gates) * log_odds
            for row, log_odds in zip(weights, self.inputs)
        )

        logits = np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT)
        lower_knot = np.floor(logits)
        self.knots = (
            nodes * _NUM_KNOTS
            + lower_knot.astype(np.intp)
            + (_NUM_WEIGHTS + _LOGIT_LIMIT)
        )
        self.past_knot = logits - lower_knot
        lower = parameters.take(self.knots)
        upper = parameters[1:].take(self.knots)
        self.refined = logits + lower + self.past_knot * (upper - lower)

    def surprise(self) -> np.ndarray:
        """Return the surprisal of each event's byte, in bits."""
        negative_margin = self.refined * (1 - 2 * self.bits)
        return np.log1p(np.exp(negative_margin)).sum(axis=0, dtype=float) / math.log(2)

    def gradient(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the parameter gradient of the events' frequency-weighted code length."""
        error = (1 / (1 + np.exp(-self.refined)) - self.bits) * frequencies
        param_indices = [
            self.gates + start
            for start in range(0, _NUM_WEIGHTS, _NUM_WEIGHTS // _ORDERS)
        ]
        param_indices += [self.knots, self.knots + 1]
        partials = error * np.stack([*self.inputs, 1 - self.past_knot, self.past_knot])
        return np.bincount(np.ravel(param_indices), partials.ravel(), _NUM_PARAMETERS)


def _train_online(
    get_counts: Callable, events: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Run one epoch of AdaGrad, using leave-one-out counts to treat each event as unseen text."""
    parameters = initial_parameters()
    squared_grad_sum = np.ones(_NUM_PARAMETERS)
    for idx in _split_chunks(np.flatnonzero(frequencies), _EVENTS_PER_STEP):
        prediction = _Prediction(
            parameters, events[idx], get_counts(idx), leave_out=True
        )
        gradient = prediction.gradient(frequencies[idx])
        squared_grad_sum += gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return parameters


def initial_parameters() -> np.ndarray:
    """Return uniform mixer weights and an identity APM."""
    return np.where(np.arange(_NUM_PARAMETERS) < _NUM_WEIGHTS, 1 / _ORDERS, 0).astype(
        np.float32
    )


def _count_events(rows: batches.Batches) -> Iterator[batches.Columns]:
    """Yield the distinct events of each batch with their counts."""
    for batch in rows:
        texts = batch["text"]
        partial_counts = [
            np.unique(_extract_events(tokenize(texts[chunk]))[0], return_counts=True)
            for chunk in batches.iter_slices(texts, 4 * batches.SLICE_SIZE)
        ]
        events, counts = map(np.concatenate, zip(*partial_counts))
        sort_order = events.argsort(kind="stable")
        run_offsets = arrays.run_offsets(events[sort_order])
        yield events[sort_order[run_offsets[:-1]]].view(np.int64), arrays.row_sums(
            counts[sort_order], run_offsets
        )


def _extract_events(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return one event per byte and each text's byte count, left-padding texts with end markers."""
    texts = pc.binary_join(arrays.to_list_array(words.strings(), words.offsets), " ")
    data, offsets = arrays.from_string_array(
        pc.binary_join_element_wise(_END_MARKER * _ORDERS, texts, _END_MARKER, "")
    )
    is_within_text = np.ones(len(data), bool)
    is_within_text[offsets[1:, None] - np.arange(1, _ORDERS + 1)] = False
    return (arrays.uint64_windows(data)[:-1] << _ROW_BITS)[is_within_text], np.diff(
        offsets
    ) - _ORDERS


def _distinct_events(words: Words) -> tuple[np.ndarray, ...]:
    """Return sorted distinct events, their counts, each occurrence's text index and bytes per text."""
    events, n_bytes = _extract_events(words)
    events |= np.repeat(np.arange(len(n_bytes), dtype=np.uint64), n_bytes)
    events.sort()
    text_indices = events.astype(np.uint16)
    events >>= _ROW_BITS
    run_offsets = arrays.run_offsets(events)
    return (
        events[run_offsets[:-1]] << _ROW_BITS,
        np.diff(run_offsets),
        text_indices,
        n_bytes,
    )


def _bits_and_nodes(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's bits, MSB first, and their tree nodes (a 1, then the preceding bits)."""
    prefixes = (arrays.hash_buckets(events, 8) | 256) >> np.arange(7, -1, -1)[:, None]
    return prefixes & 1, prefixes >> 1


def _contexts(events: np.ndarray, order: int) -> np.ndarray:
    return events << np.uint64(8) >> np.uint64(64 - 8 * order)


def _keys(events: np.ndarray, order: int) -> np.ndarray:
    return _contexts(events, order).view(np.int64) << 8 | arrays.hash_buckets(events, 8)


def _hashed_counts(tables: tuple, events: np.ndarray) -> list[np.ndarray]:
    """Look up the events' 0/1 counts in each order's hash table, shaped (8 bits, events, 2)."""
    _, nodes = _bits_and_nodes(events)
    return [
        table.take(_slots(events, nodes, order, len(table)), axis=0)
        for order, table in enumerate(tables, 1)
    ]


def _slots(
    events: np.ndarray, nodes: np.ndarray, order: int, table_size: int
) -> np.ndarray:
    """Return hash table slots, adjacent within a context so its first bits share a cache line."""
    return (
        arrays.hash_buckets(
            arrays.mix64(_contexts(events, order)), table_size.bit_length() - 1
        )
        ^ nodes
    )


def _split_chunks(
    values: np.ndarray, chunk_size: int = _EVENTS_AT_ONCE
) -> list[np.ndarray]:
    return np.split(values, range(chunk_size, len(values), chunk_size))
