"""An adaptive context-mixing range coder that compresses token ids in independent blocks.

The distribution for the next id mixes three predictors: id frequencies (order 0), the most recent
successor of the previous id (order 1), and the most recent successor of the previous two ids
(order 2). Mixture weights are learned by online expectation-maximization. Every block starts with
a fresh model, so blocks decode independently and corruption in one does not affect the others.

Coding is sequential within a block, so it is vectorized across blocks, with one array lane per
block. All arithmetic is on integers, which makes the format portable across machines.

Block layout, with a little-endian header: id count (2 bytes), compressed alphabet size (2), CRC-32
of the ids (4), the alphabet, and the range-coded payload. The alphabet is the block's sorted
distinct ids, delta-encoded, split into byte planes and compressed with DEFLATE. The model operates
on symbols, where a symbol is an id's index in the alphabet.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from wakeline.llm.tokens import ID_TYPE

BLOCK_IDS = 4096

_HEADER_FORMAT = "<HHI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_WORD_DTYPE = np.dtype(">u4")
_ENTRY_DTYPE = np.dtype(
    [(name, np.uint16) for name in ("symbol", "slots_before", "slots", "follower")]
)
_NUM_CONTEXTS = 2048
# Tile size: the number of lanes or steps processed at a time, chosen to fit in the CPU cache.
_STRIP = 32
# The order-0 distribution is rebuilt when the number of coded ids reaches each of these values.
_RECOUNT_STEPS = frozenset({64, 256, 768, 1536, 2816})

# Stored as 0-d arrays so NumPy does not convert a Python scalar in each of many small operations.
_PROBABILITY_BITS = np.array(20)
_PROBABILITY_SCALE = np.array(1 << _PROBABILITY_BITS, np.int32)
# The range has at most 56 bits. When it shrinks to 24, the coder emits one word and renormalizes.
_WORD_BITS = np.array(32)
_FLOOR_BITS = np.array(24)
_FLOOR_MASK = np.array((1 << _FLOOR_BITS) - 1)
_PAIR_FACTOR = np.array(1237, np.uint16)
_CONTEXT_MASK = np.array(_NUM_CONTEXTS - 1, np.uint16)
# After each id, a weight moves 1/32 of the way toward its order's responsibility (its share of that
# id's probability). Responsibilities are computed with 10 extra bits of precision, and are scaled
# so that every order keeps a nonzero weight.
_STEP_BITS = np.array(5, np.int32)
_SHARE_BITS = np.array(10, np.int32)
_MAX_SHARE = np.array((_PROBABILITY_SCALE - (_PROBABILITY_SCALE >> 5)) << _SHARE_BITS)
_MIN_WEIGHT = np.array(_PROBABILITY_SCALE >> 8)


class CorruptBlockError(ValueError):
    """Raised when a block cannot be decoded or its decoded ids fail checksum validation."""


class _MixtureModel:
    """The context-mixing model, with independent state for each lane.

    The tables are accessed randomly, so for cache locality they use 16-bit values and store all of
    a symbol's fields contiguously in one `_ENTRY_DTYPE` record.
    """

    def __init__(self, alphabet_sizes: np.ndarray, history: np.ndarray):
        num_lanes = len(alphabet_sizes)
        num_symbols = alphabet_sizes.sum()
        self._history = history
        self._sizes = alphabet_sizes
        self._first_entry = np.cumsum(alphabet_sizes) - alphabet_sizes
        self._counts = np.ones(num_symbols, np.uint16)
        self._entries = np.zeros(num_symbols, _ENTRY_DTYPE)
        self._entries["symbol"] = self._earlier_in_lane(self._counts)
        self._counted = self._seen = 0
        self._recount()
        self._after_one = self._entries["follower"]
        self._after_two = np.zeros(num_lanes * _NUM_CONTEXTS, np.uint16)
        self._lane_contexts = np.arange(num_lanes) * _NUM_CONTEXTS
        self._context_one, self._context_two = self._first_entry, self._lane_contexts
        self._previous = np.zeros(num_lanes, np.uint16)
        # In both arrays, row 0 is for order 1 and row 1 is for order 2.
        self._guesses = np.zeros((2, num_lanes), np.uint16)
        self._weights = np.zeros((2, num_lanes), np.int32)
        self._mix()

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains `point` in each lane.

        A prediction's probability mass is placed at the start of the predicted symbol's interval.
        """
        if self._slot_symbols is None:
            self._slot_symbols = self._entries["symbol"].repeat(self._counts)
        predicted_indices = self._first_entry + self._guesses.astype(np.intp)
        starts = (
            self._slots_before.take(predicted_indices).astype(np.int32)
            * self._slot_mass
        )
        starts[1] += self._masses[0] * (self._guesses[0] < self._guesses[1])
        for order in (1, 0):
            point = np.maximum(
                point - self._masses[order], np.minimum(point, starts[order])
            )
        slot = np.minimum(self._first_slot + point // self._slot_mass, self._last_slot)
        return self._slot_symbols.take(slot)

    def advance(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of a symbol's interval, and update the model with it."""
        self._after_one[self._context_one] = self._after_two[self._context_two] = symbol
        index = self._first_entry + symbol
        entry = self._entries.take(index)
        mass_below = self._masses * (self._guesses < symbol)
        symbol_mass = self._masses * (self._guesses == symbol)
        start = entry["slots_before"] * self._slot_mass + mass_below[0] + mass_below[1]
        size = entry["slots"] * self._slot_mass + symbol_mass[0] + symbol_mass[1]

        responsibilities = symbol_mass * (_MAX_SHARE // size) >> _SHARE_BITS
        self._weights += (responsibilities - self._weights + _MIN_WEIGHT) >> _STEP_BITS
        context_hash = (self._previous * _PAIR_FACTOR + symbol) & _CONTEXT_MASK
        self._context_one, self._context_two = index, self._lane_contexts + context_hash
        self._guesses[0] = entry["follower"]
        self._guesses[1] = self._after_two.take(self._context_two)
        self._history[self._seen] = self._previous = symbol
        self._seen += 1
        if self._seen in _RECOUNT_STEPS:
            self._recount()
        self._mix()
        return start, size

    def _mix(self) -> None:
        # An unseen context predicts symbol 0, and that prediction gets no probability mass.
        self._masses = self._weights * self._guesses.astype(bool)
        self._slot_mass = (
            _PROBABILITY_SCALE - self._masses[0] - self._masses[1]
        ) // self._slots

    def _recount(self) -> None:
        """Rebuild the order-0 frequency table: one slot per symbol, plus one per occurrence."""
        for lane in range(0, len(self._sizes), _STRIP):
            offsets = self._first_entry[lane : lane + _STRIP]
            symbols = self._history[self._counted : self._seen, lane : lane + _STRIP]
            new_counts = np.bincount((symbols + (offsets - offsets[0])).ravel()).astype(
                np.uint16
            )
            self._counts[offsets[0] : offsets[0] + len(new_counts)] += new_counts
        self._counted = self._seen
        self._slots_before = self._earlier_in_lane(self._counts)
        self._entries["slots_before"], self._entries["slots"] = (
            self._slots_before,
            self._counts,
        )
        self._slots = (self._sizes + self._seen).astype(np.int32)
        self._last_slot = np.cumsum(self._slots, dtype=np.int32) - 1
        self._first_slot = self._last_slot + 1 - self._slots
        self._slot_symbols = None

    def _earlier_in_lane(self, counts: np.ndarray) -> np.ndarray:
        """Return per-lane exclusive prefix sums of `counts`. Sums across lanes may wrap around."""
        prefix_sums = np.cumsum(counts, dtype=np.uint16) - counts
        return prefix_sums - prefix_sums[self._first_entry].repeat(self._sizes)


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode arrays of 1 to `BLOCK_IDS` ids. Throughput is best with 1,000+ blocks per call."""
    num_lanes = len(blocks)
    lengths = np.array([len(ids) for ids in blocks])
    alphabets, history = _to_symbols(blocks)
    model = _MixtureModel(np.array([len(alphabet) for alphabet in alphabets]), history)
    low = np.zeros(num_lanes, np.int64)
    width = _full_range(num_lanes)
    # Output words are interleaved by lane, with a stride of `num_lanes`.
    words = np.zeros(history.size, np.int64)
    write_offsets = np.arange(num_lanes)
    codes = [b""] * num_lanes
    end_steps = set(lengths.tolist())
    for step, symbol in enumerate(history, 1):
        start, size = model.advance(symbol)
        unit = width >> _PROBABILITY_BITS
        low += unit * start
        width = unit * size
        (renorm_lanes,) = (width <= _FLOOR_MASK).nonzero()
        renorm_low = low[renorm_lanes]
        offsets = write_offsets[renorm_lanes]
        words[offsets], write_offsets[renorm_lanes] = (
            renorm_low >> _FLOOR_BITS,
            offsets + num_lanes,
        )
        low[renorm_lanes] = (renorm_low & _FLOOR_MASK) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
        for lane in np.flatnonzero(lengths == step) if step in end_steps else ():
            codes[lane] = _finalize_code(
                words[lane : write_offsets[lane] : num_lanes], low[lane]
            )
    return list(map(_packed, blocks, alphabets, codes))


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode blocks to token ids, raising `CorruptBlockError` if any block is corrupt."""
    lengths, checksums, alphabets, codes = zip(*map(_unpack_block, blocks))
    history = np.empty((max(lengths), len(blocks)), np.uint16)
    model = _MixtureModel(np.array([len(alphabet) for alphabet in alphabets]), history)
    # Prepend one byte so that the initial 56 bits of the range end on a word boundary.
    padded = [bytes(1) + code + bytes(7) for code in codes]
    words = np.frombuffer(b"".join(padded), _WORD_DTYPE).astype(np.uint32)
    read_offsets = np.cumsum([0, *map(len, padded[:-1])]) // _WORD_DTYPE.itemsize + 1
    code_value = (
        words[read_offsets - 1].astype(np.int64) << _WORD_BITS | words[read_offsets]
    )
    width = _full_range(len(blocks))
    # Only a lane that is corrupt or past its end can produce a point above this mask.
    point_mask = np.array(_PROBABILITY_SCALE - 1)
    for _ in history:
        unit = width >> _PROBABILITY_BITS
        point = (code_value // unit).astype(np.int32) & point_mask
        start, size = model.advance(model.symbol_at(point))
        code_value -= unit * start
        width = unit * size
        (renorm_lanes,) = (width <= _FLOOR_MASK).nonzero()
        read_offsets[renorm_lanes] = offsets = read_offsets[renorm_lanes] + 1
        code_value[renorm_lanes] = code_value[renorm_lanes] << _WORD_BITS | words.take(
            offsets, mode="clip"
        )
        width[renorm_lanes] <<= _WORD_BITS

    lanes = zip(alphabets, _transpose(history), lengths)
    decoded = [alphabet.take(symbols[:length]) for alphabet, symbols, length in lanes]
    if tuple(map(zlib.crc32, decoded)) != checksums:
        raise CorruptBlockError("A block's ids do not match its checksum")
    return decoded


def _to_symbols(blocks: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Dictionary-encode each block into an alphabet and a zero-padded column of symbols."""
    id_to_symbol = np.zeros(max(int(ids.max()) for ids in blocks) + 1, np.uint16)
    alphabets = []
    symbols = np.zeros((len(blocks), max(map(len, blocks))), np.uint16)
    indices = np.arange(BLOCK_IDS, dtype=np.uint16)
    for ids, row in zip(blocks, symbols):
        # Deduplicate ids: the lookup table retains exactly one position for each distinct id.
        ids, positions = ids.astype(np.intp), indices[: len(ids)]
        id_to_symbol[ids] = positions
        alphabets.append(
            alphabet := np.sort(ids.compress(id_to_symbol.take(ids) == positions))
        )
        id_to_symbol[alphabet] = indices[: len(alphabet)]
        row[: len(ids)] = id_to_symbol.take(ids)
    return alphabets, _transpose(symbols)


def _transpose(matrix: np.ndarray) -> np.ndarray:
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _STRIP):
        result[:, start : start + _STRIP] = matrix[start : start + _STRIP].T
    return result


def _full_range(num_lanes: int) -> np.ndarray:
    return np.full(num_lanes, 1 << (_WORD_BITS + _FLOOR_BITS), np.int64)


def _finalize_code(words: np.ndarray, low: int) -> bytes:
    """Flush the encoder by appending `low` rounded up to a whole word, then propagate carries."""
    words = np.append(words, -(-low >> _FLOOR_BITS))
    digits, carries = (
        int.from_bytes(part.astype(_WORD_DTYPE).tobytes(), "big")
        for part in (words, words >> _WORD_BITS)
    )
    return (digits + (carries << int(_WORD_BITS))).to_bytes(
        _WORD_DTYPE.itemsize * len(words), "big"
    )


def _packed(ids: np.ndarray, alphabet: np.ndarray, code: bytes) -> bytes:
    deltas = np.append(alphabet[:1], alphabet[1:] - alphabet[:-1]).astype(ID_TYPE)
    compressor = zlib.compressobj(wbits=-9, memLevel=5, strategy=zlib.Z_RLE)
    planes = deltas.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T.tobytes()
    compressed_alphabet = compressor.compress(planes) + compressor.flush()
    header = struct.pack(
        _HEADER_FORMAT,
        len(ids),
        len(compressed_alphabet),
        zlib.crc32(ids.astype(ID_TYPE)),
    )
    return header + compressed_alphabet + code


def _unpack_block(block: bytes) -> tuple[int, int, np.ndarray, bytes]:
    try:
        length, alphabet_nbytes, checksum = struct.unpack_from(_HEADER_FORMAT, block)
        planes = zlib.decompress(
            block[_HEADER_BYTES : _HEADER_BYTES + alphabet_nbytes], wbits=-9
        )
        deltas = (
            np.frombuffer(planes, np.uint8).reshape(ID_TYPE.itemsize, -1).T.tobytes()
        )
    except (struct.error, zlib.error, ValueError) as error:
        raise CorruptBlockError("A block's header or alphabet is unreadable") from error
    alphabet = np.cumsum(np.frombuffer(deltas, ID_TYPE), dtype=ID_TYPE)
    code = block[_HEADER_BYTES + alphabet_nbytes :]
    if not 0 < len(alphabet) <= length <= BLOCK_IDS or len(code) % _WORD_DTYPE.itemsize:
        raise CorruptBlockError("A block's lengths contradict each other")
    return length, checksum, alphabet, code
