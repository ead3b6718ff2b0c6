"""The word rule that all text jobs share: words are runs of characters other
than space, tab, line feed, vertical tab, form feed and carriage return."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
SPACE_BYTES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Share of letters among a text's characters, 0 for an empty one."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.coalesce(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.0))


_STEP = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the step and of its inverse, 0 to n, modulo 2**64."""
    if len(_powers[0]) <= n:
        size = 1 << n.bit_length()
        for k, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            factors = np.full(size + 1, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def rolling_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes modulo 2**64 of ``values[start:end]`` for all spans at once.

    One running sum serves all spans: a span's hash is the difference of the sum at its
    ends, shifted by a power of the step.  The result is mixed so that any of its bits
    can serve as a key."""
    power, inverse = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * power[:len(values)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * inverse[starts]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


_PRIME = 2**31 - 1
_prime_powers = [np.ones(1, np.uint32), np.ones(1, np.uint32)]


def prime_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes modulo the prime 2**31 - 1 of ``values[start:end]`` for all spans at once.

    Values must be below the prime.  Sequences that ``rolling_hash`` takes for equal, as it does with
    some regular ones of over a thousand values, are told apart here."""
    for k, base in enumerate((48271, pow(48271, -1, _PRIME))):
        while len(_prime_powers[k]) <= len(values):
            known = _prime_powers[k].astype(np.uint64)
            more = known * np.uint64(pow(base, len(known), _PRIME)) % np.uint64(_PRIME)
            _prime_powers[k] = np.concatenate([known, more]).astype(np.uint32)
    power, inverse = _prime_powers
    terms = np.multiply(values, power[:len(values)], dtype=np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((terms & np.uint64(_PRIME)) + (terms >> np.uint64(31)), out=sums[1:])
    return (sums[ends] - sums[starts]) % np.uint64(_PRIME) * inverse[starts] % np.uint64(_PRIME)


def word_spans(data: np.ndarray, offsets: np.ndarray, is_space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in a buffer of joined texts, and the number of the first
    word of each text (with the total at the end).

    ``offsets`` cuts the buffer into texts; ``is_space`` tells for each byte value whether it
    separates words."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~is_space[data]
    before = np.concatenate(([False], inside[:-1]))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def text_blocks(texts: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A binary array in blocks of about ``most`` bytes (at least one text): first row, end row,
    the joined bytes and the offset of each text in them.  Null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    row = 0
    while row < len(texts):
        sums = np.cumsum(lengths[row:row + 65536])
        end = row + max(1, int(np.searchsorted(sums, most, side="right")))
        offsets = np.concatenate(([0], sums[:end - row])).astype(np.int64)
        yield row, end, np.frombuffer(b"".join(texts[row:end].to_pylist()), np.uint8), offsets
        row = end
