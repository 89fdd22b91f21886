"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are split into blocks of 256. Each block's minimum is subtracted, and the residuals are bit-packed at a width
that covers a given percentile of the block. The high bits of outliers are stored in an exception list. All fields are
little-endian:

    header       "PFR1", value count (u32), exception count (u32), bytes per exception value (u8)
    block index  per block: minimum (u32), bit width (u8), first plane (u32), first exception (u32)
    bit planes   per block: one 32-byte plane for each bit of its width, least significant bit first
    exceptions   positions within their blocks (u8), followed by their high bits (1, 2 or 4 bytes each)
"""

import math
import struct

import numpy as np

from wakeline.llm.characters import lengths_to_offsets

BLOCK_SIZE = 256
DEFAULT_PERCENTILE = 95

_MAGIC = b"PFR1"
_HEADER = struct.Struct("<4sIIB")
_INDEX_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("first_plane", "<u4"),
        ("first_exception", "<u4"),
    ]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = DEFAULT_PERCENTILE) -> bytes:
    """Encode ``values`` so that at least ``percentile`` per cent of each block fits without an exception."""
    padding = np.full(
        -len(values) % BLOCK_SIZE, values[-1] if len(values) else 0, np.uint32
    )
    blocks = np.concatenate([values.astype(np.uint32, copy=False), padding]).reshape(
        -1, BLOCK_SIZE
    )
    index = np.zeros(len(blocks), _INDEX_DTYPE)
    index["minimum"] = blocks.min(axis=1)
    blocks -= index["minimum"][:, None]

    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    index["width"] = widths = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])[1]
    planes = np.empty((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            (blocks & (1 << bit)) != 0, axis=1, bitorder="little"
        )

    high_bits = blocks >> index["width"][:, None]
    block_ids, positions = np.nonzero(high_bits)
    exception_dtype = np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")
    index["first_plane"] = lengths_to_offsets(widths)[:-1]
    index["first_exception"] = np.searchsorted(block_ids, np.arange(len(blocks)))
    sections = (
        index,
        planes[np.arange(planes.shape[1]) < widths[:, None]],
        positions.astype(np.uint8),
        high_bits[block_ids, positions].astype(exception_dtype),
    )
    header = _HEADER.pack(_MAGIC, len(values), len(positions), exception_dtype.itemsize)
    return b"".join([header, *(section.tobytes() for section in sections)])


def decode(packed: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, using the index to unpack only the blocks that contain them."""
    count, index, all_planes, positions, high_bits = _parse_sections(packed)
    start, stop, _ = slice(start, stop).indices(count)
    if start >= stop:
        return np.zeros(0, np.uint32)
    start_block = start // BLOCK_SIZE
    stop_block = math.ceil(stop / BLOCK_SIZE)
    exception_bounds = np.append(index["first_exception"], len(positions))[
        start_block : stop_block + 1
    ]
    index = index[start_block:stop_block]

    widths = index["width"]
    planes = np.zeros((len(index), widths.max(), _PLANE_BYTES), np.uint8)
    planes[np.arange(planes.shape[1]) < widths[:, None]] = all_planes[
        index["first_plane"][0] :
    ][: widths.sum()]
    blocks = np.zeros((len(index), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(planes.shape[1])):
        blocks <<= 1
        blocks |= np.unpackbits(planes[:, bit], axis=1, bitorder="little")

    exception_slice = slice(exception_bounds[0], exception_bounds[-1])
    block_ids = np.repeat(np.arange(len(index)), np.diff(exception_bounds))
    blocks[block_ids, positions[exception_slice]] |= (
        high_bits[exception_slice].astype(np.uint32) << widths[block_ids]
    )
    blocks += index["minimum"][:, None]
    return blocks.ravel()[
        start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE
    ]


def _parse_sections(
    packed: bytes,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    magic, count, exception_count, exception_bytes = _HEADER.unpack_from(packed)
    if magic != _MAGIC:
        raise ValueError("not patched frame-of-reference data")
    index = np.frombuffer(
        packed, _INDEX_DTYPE, math.ceil(count / BLOCK_SIZE), _HEADER.size
    )
    payload = memoryview(packed)[_HEADER.size + index.nbytes :]
    planes = np.frombuffer(
        payload, np.uint8, int(index["width"].sum()) * _PLANE_BYTES
    ).reshape(-1, _PLANE_BYTES)
    positions = np.frombuffer(payload, np.uint8, exception_count, planes.nbytes)
    high_bits = np.frombuffer(
        payload,
        f"<u{exception_bytes}",
        exception_count,
        planes.nbytes + exception_count,
    )
    return count, index, planes, positions, high_bits
