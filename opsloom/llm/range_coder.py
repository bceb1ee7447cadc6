"""An adaptive context-mixing range coder for blocks of token ids.

Every block starts from an empty model and has its own checksum, so it can be decoded independently. Its layout is::

    header     number of ids, alphabet size in bytes, CRC-32 of the ids as little-endian 32-bit integers
    alphabet   the sorted distinct ids, delta-encoded; a byte of 255 is added to the next byte
    payload    the range coder's output, in little-endian 32-bit words

Coding is sequential within a block. To vectorize it with NumPy, many blocks advance in lockstep, one per lane. The
context tables of all lanes do not fit in the CPU cache, so only the decoder maintains them. The encoder knows a
block's ids in advance, and precomputes the table lookups one block at a time.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

HEADER_FORMAT = "<HII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
MAX_BLOCK_IDS = 2**14
MAX_ID = 2**24 - 1
# Maximum lanes times steps per batch. Bounds memory usage and keeps symbol indices within SYMBOL_BITS.
ID_BATCH_SIZE = 2**23
SYMBOL_BITS = 24

# These are part of the format: a block can only be decoded with the values that encoded it.
COUNT_BITS = 4
LEARNING_RATE = np.float32(1 / 32)
MIN_WEIGHT = np.float32(1 / 256)
ORDER_2_SLOTS = 2**11
ORDER_2_MULTIPLIER = 89
RECOUNT_STEPS = (0, 128, 512, 1_024, 2_048, 3_072, 4_096, 6_144, 8_192, 12_288)

STEPS = np.arange(MAX_BLOCK_IDS, dtype=np.int32)
LATEST_RECOUNT = np.searchsorted(RECOUNT_STEPS, STEPS, side="right") - 1
COLUMN_BATCH_SIZE = 32

# NumPy call overhead costs as much per step as the arithmetic. Calls are fastest on arrays of one dtype and shape,
# so the per-step code avoids mixed dtypes and broadcasting, and its constants are zero-dimensional arrays.
WORD, WORD_RANGE = (np.array(value, np.uint64) for value in (32, 2**32))
ONE, HALF, LOW_HALF, COUNT_SHIFT = (
    np.array(value, np.int32) for value in (1, 16, 0xFFFF, COUNT_BITS)
)
SLOT_FACTOR, SLOT_MASK = (
    np.array(value, np.int32) for value in (ORDER_2_MULTIPLIER, ORDER_2_SLOTS - 1)
)
TAG_SHIFT = np.array(SYMBOL_BITS, np.int32)
FIRST_TAG = np.array(2**SYMBOL_BITS, np.uint32)
FULL_RANGE = np.uint64(2**64 - 1)


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or its decoded ids do not match its checksum."""


class _Mixer:
    """Models the next symbol's distribution in each lane as a weighted sum of three predictions.

    Order 0 uses the symbol frequencies so far, refreshed at ``RECOUNT_STEPS``. Orders 1 and 2 each assign their weight
    to the symbol that last followed the same one- or two-symbol context. After every symbol, a gradient step updates
    the weights to reduce the code length. Each lane learns a separate pair of weights for every combination of orders
    that make a distinct prediction.
    """

    def __init__(self, alphabet_sizes: Sequence[int]):
        self._sizes = np.array(alphabet_sizes, np.int32)
        self._count_total = self._sizes << COUNT_BITS
        self._predicts = np.array([[[0, 1, 0, 1]], [[0, 0, 1, 1]]], np.float32)
        self._weights = self._predicts * (self._count_total[:, None] / 4).astype(
            np.float32
        )
        self._by_order, self._first_weight = self._weights.reshape(
            2, -1
        ), 4 * np.arange(len(self._sizes))

    def recount(self, step: int) -> None:
        """Rescale the weights to match order-0 counts that include all symbols before ``step``."""
        total = (self._sizes + step) << COUNT_BITS
        relative_weights = np.maximum(
            self._weights / self._count_total[:, None], self._predicts * MIN_WEIGHT
        )
        self._weights[:], self._count_total = relative_weights * total[:, None], total
        self._count_totals = np.stack([total, total])

    def weigh(self, active_orders: np.ndarray) -> np.ndarray:
        """Set the probability ``mass`` of the two predictions, and return the total mass."""
        self._chosen = active_orders.astype(np.intp)
        self._chosen += self._first_weight
        self._weight = self._by_order.take(self._chosen, axis=1, mode="wrap")
        self.mass = self._weight.astype(np.int32)
        return self._count_total + self.mass[0] + self.mass[1]

    def observe(
        self, interval: np.ndarray, is_lower: np.ndarray, is_match: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of a symbol's coding interval, computed before updating the weights.

        ``interval`` is the symbol's order-0 interval. The masks flag the predictions that are below and equal to it.
        """
        lower_mass = self.mass * is_lower
        match_mass = self.mass * is_match
        order0_mass = (interval & LOW_HALF) << COUNT_SHIFT
        start = (interval >> HALF << COUNT_SHIFT) + lower_mass[0] + lower_mass[1]
        width = order0_mass + match_mass[0] + match_mass[1]

        # Use only individual, correctly rounded operations, so that the weights are identical on every machine.
        rate = LEARNING_RATE / width.astype(np.float32)
        target_mass = self._count_totals * is_match
        for order in (0, 1):
            weight = self._weight[order]
            update = (target_mass[order] - order0_mass).astype(np.float32)
            update *= rate
            update *= weight
            update += weight
            self._by_order[order][self._chosen] = update
        return start.astype(np.uint64), width.astype(np.uint64)


class _ContextTables:
    """The order-0, order-1 and order-2 model state of each lane. Symbols are numbered from 1 across all lanes."""

    def __init__(self, alphabet_sizes: Sequence[int]):
        bounds = np.cumsum([1, *alphabet_sizes], dtype=np.int32)
        self._first = bounds[:-1]
        self._sizes = np.diff(bounds)
        self._counts = np.ones(bounds[-1], np.int32)
        self._counted = 0
        self._in_lane = (
            np.arange(1, bounds[-1]) - self._first.repeat(self._sizes)
        ).astype(np.int16)
        # Interleaved and indexed by 2 * symbol, so that a symbol's interval and successor share a cache line.
        self._intervals = np.zeros(2 * bounds[-1], np.int32)
        self._after_one = self._intervals[1:]
        self._after_two = np.zeros(len(self._first) * ORDER_2_SLOTS, np.int32)
        self._first_slot = np.arange(
            0, len(self._after_two), ORDER_2_SLOTS, dtype=np.int32
        )
        self._last = self._first
        self._enter(self._first)

    def recount(self, symbols: np.ndarray) -> None:
        """Refresh the order-0 counts from all ``symbols`` so far, given as one row per step."""
        for batch in _iter_columns(symbols[self._counted :]):
            np.add.at(self._counts, batch.ravel(), np.int32(1))
        self._counted, counts = len(symbols), self._counts[1:]
        cumulative_counts = np.cumsum(counts, dtype=np.int32) - counts
        self._origin = cumulative_counts[self._first - 1]
        self._intervals[2::2] = _pack_interval(
            cumulative_counts - self._origin.repeat(self._sizes), counts
        )
        self._occurrences = self._in_lane.repeat(counts)

    def guess(self) -> np.ndarray:
        """Return the order-1 and order-2 predictions for the next symbol."""
        order1 = self._after_one.take(self._row, mode="wrap")
        order2 = self._after_two.take(self._slot, mode="wrap")
        return _predict_symbols(order1, order2 ^ self._tag)

    def locate(
        self, target: np.ndarray, predictions: np.ndarray, mass: np.ndarray
    ) -> np.ndarray:
        """Return the symbol whose interval contains ``target``."""
        starts = self._intervals.take(
            (predictions + predictions).astype(np.intp), mode="wrap"
        )
        starts >>= HALF
        starts <<= COUNT_SHIFT
        order1_is_lower = (predictions[0] < predictions[1]).astype(np.int32)
        order1_start = starts[0] + mass[1] * (order1_is_lower ^ ONE)
        order2_start = starts[1] + mass[0] * order1_is_lower
        mass_below = np.minimum(
            np.maximum(target, order1_start) - order1_start, mass[0]
        )
        mass_below += np.minimum(
            np.maximum(target, order2_start) - order2_start, mass[1]
        )
        lookup_index = ((target - mass_below) >> COUNT_SHIFT) + self._origin
        return (
            self._occurrences.take(lookup_index.astype(np.intp), mode="wrap").astype(
                np.int32
            )
            + self._first
        )

    def observe(self, symbol: np.ndarray) -> np.ndarray:
        """Record the symbol in the context tables, and return its order-0 interval."""
        self._after_one[self._row], self._after_two[self._slot] = (
            symbol,
            symbol | self._tag,
        )
        self._enter(symbol)
        return self._intervals.take(self._row, mode="wrap")

    def _enter(self, symbol: np.ndarray) -> None:
        slot, self._tag = _hash_context(self._last, symbol)
        self._row, self._slot = (symbol + symbol).astype(np.intp), (
            slot + self._first_slot
        ).astype(np.intp)
        self._last = symbol


def _pack_interval(cumulative_counts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack the cumulative count of lower symbols into the high 16 bits and the symbol's count into the low 16."""
    return cumulative_counts << 16 | counts


def _hash_context(
    second_last: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the order-2 hash slot, and a tag that is stored in the entry's high bits to detect collisions."""
    return (second_last * SLOT_FACTOR + last) & SLOT_MASK, last << TAG_SHIFT


def _predict_symbols(order1: np.ndarray, order2: np.ndarray) -> np.ndarray:
    """Return the distinct order-1 and order-2 predictions from their table entries; 0 means no prediction."""
    predictions = np.empty((2, len(order1)), np.int32)
    np.multiply(order1, (order1 != order2).astype(np.int32), out=predictions[0])
    np.multiply(
        order2,
        (order2.view(np.uint32) < FIRST_TAG).astype(np.int32),
        out=predictions[1],
    )
    return predictions


def _pack_flags(flags: np.ndarray) -> np.ndarray:
    """Pack the boolean flags of the two predictions into a 2-bit value."""
    bits = flags.view(np.int8)
    return bits[0] + bits[1] + bits[1]


def _iter_columns(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the columns of ``matrix`` as contiguous rows, in batches small enough to transpose in the CPU cache."""
    for start in range(0, matrix.shape[1], COLUMN_BATCH_SIZE):
        yield matrix[:, start : start + COLUMN_BATCH_SIZE].copy().T.copy()


def _previous_value_by_context(contexts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each step, return the value at the most recent earlier step with the same context, or 0 if there is none."""
    keys = contexts * MAX_BLOCK_IDS | STEPS[: len(contexts)]
    keys.sort()
    steps = (keys & (MAX_BLOCK_IDS - 1)).astype(np.intp)
    previous = np.zeros(len(keys), np.int32)
    previous[steps[1:]] = values.take(steps[:-1], mode="wrap") * (
        (keys[1:] ^ keys[:-1]) < MAX_BLOCK_IDS
    )
    return previous


def _precompute_predictions(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Precompute the ``_ContextTables`` results for every step of one block, whose symbols are numbered from 1.

    Returns each symbol's order-0 interval, and two bits each for the predictions that exist, are lower and match.
    """
    history = np.concatenate([np.ones(2, np.int32), symbols[:-1]])
    slots, tags = _hash_context(history[:-1], history[1:])
    predictions = _predict_symbols(
        _previous_value_by_context(history[1:], symbols),
        _previous_value_by_context(slots, symbols | tags) ^ tags,
    )
    outcomes = (
        _pack_flags(predictions >= ONE)
        + 4 * _pack_flags(predictions < symbols)
        + 16 * _pack_flags(predictions == symbols)
    )

    recounts = LATEST_RECOUNT[: len(symbols)]
    flat_indices = recounts * alphabet_size + (symbols - 1)
    increments = np.bincount(
        flat_indices, minlength=(recounts[-1] + 1) * alphabet_size
    ).reshape(-1, alphabet_size)
    counts = np.ones(increments.shape, np.int64)
    for row in range(1, len(counts)):
        np.add(counts[row - 1], increments[row - 1], out=counts[row])
    return (
        _pack_interval(counts.cumsum(axis=1) - counts, counts).take(
            flat_indices, mode="wrap"
        ),
        outcomes,
    )


def _iter_unpacked_steps(
    intervals: np.ndarray, outcomes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each step's intervals, active orders, and four rows of flags for lower and matching predictions."""
    flags = outcomes[:, None] & np.array([[4], [8], [16], [32]], np.int8)
    return zip(intervals, outcomes & 3, flags > 0)


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode blocks of 1 to ``MAX_BLOCK_IDS`` ids each. Each block's output is independent of the other blocks."""
    if not all(
        0 < len(block) <= MAX_BLOCK_IDS and 0 <= block.min() and block.max() <= MAX_ID
        for block in blocks
    ):
        raise ValueError(
            f"A block holds 1 to {MAX_BLOCK_IDS} ids between 0 and {MAX_ID}"
        )
    num_lanes = ID_BATCH_SIZE // max([ORDER_2_SLOTS, *map(len, blocks)])
    return [
        encoded
        for start in range(0, len(blocks), num_lanes)
        for encoded in _encode(blocks[start : start + num_lanes])
    ]


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block into its ids, as little-endian unsigned 32-bit integers."""
    parsed = [_parse_block(block) for block in blocks]
    num_lanes = ID_BATCH_SIZE // max(
        [ORDER_2_SLOTS, *(length for length, *_ in parsed)]
    )
    return [
        ids
        for start in range(0, len(blocks), num_lanes)
        for ids in _decode(*zip(*parsed[start : start + num_lanes]))
    ]


def _encode(blocks: Sequence[np.ndarray]) -> list[bytes]:
    lengths = np.array([len(block) for block in blocks])
    num_steps = int(lengths.max())
    num_lanes = len(blocks)
    alphabets = [_build_alphabet(block) for block in blocks]
    model = _Mixer([len(alphabet) for alphabet in alphabets])
    # Short lanes are padded with symbols that have a count of 1 and no predictions; their output is discarded.
    intervals = np.ones((num_lanes, num_steps), np.int32)
    outcomes = np.zeros((num_lanes, num_steps), np.int8)
    id_to_symbol = np.empty(max(alphabet[-1] for alphabet in alphabets) + 1, np.int32)
    for lane, (block, alphabet) in enumerate(zip(blocks, alphabets)):
        id_to_symbol[alphabet] = STEPS[: len(alphabet)] + 1
        intervals[lane, : len(block)], outcomes[lane, : len(block)] = (
            _precompute_predictions(id_to_symbol.take(block), len(alphabet))
        )
    step_inputs = chain.from_iterable(
        map(_iter_unpacked_steps, _iter_columns(intervals), _iter_columns(outcomes))
    )

    low, range_size = np.zeros(num_lanes, np.uint64), np.full(num_lanes, FULL_RANGE)
    words = np.zeros(num_lanes * (num_steps + 2), "<u4")
    offsets = np.arange(num_lanes) * (num_steps + 2)
    cursor = offsets.copy()
    ends = offsets.copy()
    last_steps = set((lengths - 1).tolist())

    def emit_word(lanes: np.ndarray) -> None:
        position, value = cursor[lanes], low[lanes]
        words[position], cursor[lanes], low[lanes] = (
            value >> WORD,
            position + 1,
            value << WORD,
        )
        range_size[lanes] <<= WORD

    for step, (interval, active_orders, flags) in enumerate(step_inputs):
        if step in RECOUNT_STEPS:
            model.recount(step)
        scale = range_size // model.weigh(active_orders).astype(np.uint64)
        masks = flags.astype(np.int32)
        start, width = model.observe(interval, masks[:2], masks[2:])
        start *= scale
        low += start
        np.multiply(scale, width, out=range_size)
        carry_positions = cursor[(low < start).nonzero()[0]] - 1
        while len(carry_positions):
            words[carry_positions] = incremented = words[carry_positions] + 1
            carry_positions = carry_positions[incremented == 0] - 1
        emit_word((range_size < WORD_RANGE).nonzero()[0])
        if step in last_steps:
            finished_lanes = np.flatnonzero(lengths == step + 1)
            emit_word(finished_lanes)
            emit_word(finished_lanes)
            ends[finished_lanes], range_size[finished_lanes] = (
                cursor[finished_lanes],
                FULL_RANGE,
            )
    return [
        _serialize_block(*parts, words[offset:end])
        for *parts, offset, end in zip(blocks, alphabets, offsets, ends)
    ]


def _decode(
    lengths: Sequence[int],
    checksums: Sequence[int],
    alphabets: Sequence[np.ndarray],
    payloads: Sequence[np.ndarray],
) -> list[np.ndarray]:
    alphabet_sizes = [len(alphabet) for alphabet in alphabets]
    model = _Mixer(alphabet_sizes)
    tables = _ContextTables(alphabet_sizes)
    words = np.concatenate(payloads)
    cursor = np.cumsum([2, *map(len, payloads[:-1])])
    code = words[cursor - 2].astype(np.uint64) << WORD | words[cursor - 1]
    range_size = np.full(len(payloads), FULL_RANGE)
    symbols = np.empty((max(lengths), len(payloads)), np.int32)
    tiled_symbol = np.empty((2, len(payloads)), np.int32)
    for step in range(len(symbols)):
        if step in RECOUNT_STEPS:
            model.recount(step)
            tables.recount(symbols[:step])
        predictions = tables.guess()
        total = model.weigh(_pack_flags(predictions >= ONE))
        scale = range_size // total.astype(np.uint64)
        # The target can only be out of range in a lane that is corrupt or already finished.
        target = np.minimum(
            (code // scale).astype(np.uint32), (total - ONE).view(np.uint32)
        ).view(np.int32)
        symbols[step] = symbol = tables.locate(target, predictions, model.mass)
        tiled_symbol[:] = symbol
        is_lower = (predictions < tiled_symbol).astype(np.int32)
        is_match = (predictions == tiled_symbol).astype(np.int32)
        start, range_size = model.observe(tables.observe(symbol), is_lower, is_match)
        start *= scale
        code -= start
        range_size *= scale
        refill_lanes = (range_size < WORD_RANGE).nonzero()[0]
        position = cursor[refill_lanes]
        code[refill_lanes], cursor[refill_lanes] = (
            code[refill_lanes] << WORD | words.take(position, mode="clip"),
            position + 1,
        )
        range_size[refill_lanes] <<= WORD

    symbol_to_id = np.concatenate([np.zeros(1, "<u4"), *alphabets])
    blocks = [
        symbol_to_id.take(lane[:length])
        for lane, length in zip(chain.from_iterable(_iter_columns(symbols)), lengths)
    ]
    if any(zlib.crc32(block) != checksum for block, checksum in zip(blocks, checksums)):
        raise CorruptBlockError("A block of token ids does not match its checksum")
    return blocks


def _build_alphabet(block: np.ndarray) -> np.ndarray:
    # More CPUs support SIMD sorting for 32-bit integers than for narrower types.
    ids = np.sort(block.astype(np.int32))
    return np.concatenate([ids[:1], ids[1:][ids[1:] != ids[:-1]]], dtype=np.int64)


def _serialize_block(
    ids: np.ndarray, alphabet: np.ndarray, payload: np.ndarray
) -> bytes:
    overflows, remainders = np.divmod(
        alphabet - np.concatenate([[0], alphabet[:-1]]), 255
    )
    ends = np.cumsum(overflows + 1)
    deltas = np.full(ends[-1], 255, np.uint8)
    deltas[ends - 1] = remainders
    return (
        struct.pack(HEADER_FORMAT, len(ids), len(deltas), zlib.crc32(ids.astype("<u4")))
        + deltas.tobytes()
        + payload.tobytes()
    )


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    try:
        length, alphabet_bytes, checksum = struct.unpack_from(HEADER_FORMAT, block)
        deltas = np.frombuffer(block, np.uint8, alphabet_bytes, HEADER_BYTES)
        payload = np.frombuffer(block, "<u4", offset=HEADER_BYTES + alphabet_bytes)
    except (struct.error, ValueError) as error:
        raise CorruptBlockError("A block of token ids is cut short") from error
    alphabet = np.cumsum(deltas, dtype="<u4")[deltas != 255]
    if not 0 < len(alphabet) <= length <= MAX_BLOCK_IDS or len(payload) < 2:
        raise CorruptBlockError("A block of token ids has an impossible header")
    return length, checksum, alphabet, payload
