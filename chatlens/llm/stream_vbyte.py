"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): one to four bytes per 32-bit integer.

Lengths are stored separately from the data as two-bit codes, four per control byte, starting at the
least significant bits. Decoding is branchless: a lookup table maps each control byte to a mask of
which of its four integers' sixteen bytes were stored.
"""

import numpy as np

from chatlens.llm.arrays import ID_TYPE

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_EXTRA_BYTES = (np.arange(256)[:, None] >> _SHIFTS) & 3
_STORED_BYTE_MASK = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def count_control_bytes(num_values: np.ndarray | int) -> np.ndarray | int:
    """Return the number of control bytes needed for `num_values` integers."""
    return (num_values + 3) // 4


def count_data_bytes(control: np.ndarray) -> np.ndarray:
    """Return the number of data bytes described by each control byte."""
    return _STORED_BYTE_MASK.sum(axis=1).take(control)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as (control bytes, data bytes), zero-padding the last group of four."""
    groups = np.zeros((count_control_bytes(len(values)), 4), ID_TYPE)
    groups.ravel()[: len(values)] = values
    length_codes = sum((groups >= 2**bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, groups.view(np.uint8).ravel()[_stored_byte_indices(control)]


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode four integers per control byte, including any padding."""
    byte_indices = _stored_byte_indices(control)
    if len(byte_indices) != len(data):
        raise ValueError(
            f"the control bytes announce {len(byte_indices)} data bytes, not {len(data)}"
        )
    values = np.zeros(4 * len(control), ID_TYPE)
    values.view(np.uint8)[byte_indices] = data
    return values


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))
