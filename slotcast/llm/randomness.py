"""Vectorized statistical tests of whether strings were drawn at random from an alphabet.

The suite consists of chi-squared uniformity tests on symbols and on character classes, the Wald-Wolfowitz runs
test on the upper and lower halves of the alphabet, and a serial correlation test on adjacent symbols.
Fisher's method combines their p-values.
"""

import math
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

from slotcast.llm.arrays import list_sums, sizes_to_offsets

# The symbols of each encoding, ordered by value. A string is assigned the first matching encoding.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
NUM_TESTS = 4
# Words, names and paths add at least this much to Fisher's statistic per symbol; lower-case words add about 1.5.
_TEXT_EFFECT_SIZE = 1.0


def _build_symbol_lookup(alphabet: str) -> np.ndarray:
    """Build a lookup table from each byte to its index in the alphabet, or -1 if absent."""
    lookup = np.full(256, -1, np.int8)
    lookup[list(alphabet.encode())] = range(len(alphabet))
    return lookup


def infer_encodings(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the ``ALPHABETS`` index of each string concatenated in ``data``, or -1 if it has no match or no letters.

    Single-case alphabets also require a digit, since ordinary words would otherwise match them.
    """
    offsets = sizes_to_offsets(sizes)

    def count_symbols(alphabet: str) -> np.ndarray:
        return list_sums(_build_symbol_lookup(alphabet)[data] >= 0, offsets)

    has_digit = count_symbols(digits) > 0
    has_letter = count_symbols(ascii_letters) > 0
    matches = [
        (count_symbols(alphabet) == sizes) & (has_digit | (len(alphabet) > 36))
        for alphabet in ALPHABETS.values()
    ]
    return np.where(has_letter, np.select(matches, range(len(ALPHABETS)), -1), -1)


def run_randomness_tests(
    data: np.ndarray, sizes: np.ndarray, alphabet: str
) -> np.ndarray:
    """Return one row of p-values per test. Strings must consist of two or more symbols from ``alphabet``."""
    values = _build_symbol_lookup(alphabet)[data].astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    n_symbols = len(alphabet)
    string_idx = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(
        string_idx * n_symbols + values, minlength=len(sizes) * n_symbols
    ).reshape(-1, n_symbols)
    char_classes = np.array(
        [
            (char.isdigit(), char.isupper(), char.islower(), not char.isalnum())
            for char in alphabet
        ]
    )
    char_classes = char_classes[:, char_classes.any(axis=0)].astype(float)
    has_next = np.diff(string_idx, append=-1) == 0

    in_upper_half = values >= n_symbols / 2
    transitions = list_sums(
        (in_upper_half != np.roll(in_upper_half, -1)) & has_next, offsets
    )
    mixed_pairs = (
        2.0 * list_sums(in_upper_half, offsets) * list_sums(~in_upper_half, offsets)
    )
    runs_std = np.sqrt(
        np.maximum(mixed_pairs * (mixed_pairs - sizes) / sizes**2.0 / (sizes - 1), 1e-9)
    )
    runs_z = (transitions - mixed_pairs / sizes) / runs_std

    scaled = (values - (n_symbols - 1) / 2) / math.sqrt((n_symbols**2 - 1) / 12)
    correlation_z = list_sums(
        scaled * np.roll(scaled, -1) * has_next, offsets
    ) / np.sqrt(sizes - 1)
    return np.stack(
        [
            _uniformity_p_value(counts, np.full(n_symbols, 1 / n_symbols)),
            _uniformity_p_value(counts @ char_classes, char_classes.mean(axis=0)),
            2 * _normal_tail(np.abs(runs_z)),
            2 * _normal_tail(np.abs(correlation_z)),
        ]
    )


def combine_p_values(
    p_values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two p-values per string: one under the hypothesis that it is random, and one that it is text.

    For text, Fisher's statistic is non-central and grows with the length. A short string can therefore never be strong
    evidence against text, however random it looks.
    """
    statistic = -2 * np.log(np.maximum(p_values, 1e-300)).sum(axis=0)
    dof = 2 * NUM_TESTS
    noncentrality = _TEXT_EFFECT_SIZE * sizes
    # Patnaik's approximation of the non-central distribution by a scaled central one.
    scale = (dof + 2 * noncentrality) / (dof + noncentrality)
    p_text = _normal_tail(
        -_chi_squared_to_z_score(statistic / scale, (dof + noncentrality) / scale)
    )
    return _normal_tail(_chi_squared_to_z_score(statistic, dof)), p_text


def _uniformity_p_value(counts: np.ndarray, probs: np.ndarray) -> np.ndarray:
    expected = counts.sum(axis=1, keepdims=True) * probs
    return _normal_tail(
        _chi_squared_to_z_score(
            ((counts - expected) ** 2 / expected).sum(axis=1), len(probs) - 1
        )
    )


def _chi_squared_to_z_score(statistic: np.ndarray, dof: np.ndarray | int) -> np.ndarray:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(variance)


def _normal_tail(z_score: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erfc, otypes=[float])(z_score / math.sqrt(2)) / 2
