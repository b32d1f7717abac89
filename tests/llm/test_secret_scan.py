"""All credentials in this file are fake test values."""

import hashlib
import random
import re

import numpy as np
import pytest

from slotcast.llm import randomness
from tests.support import rows_of

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
EDGE_CASE_TEXTS = [
    '👩 é Api_Key" : "0123456789abcdef0" and AKIAMADEUPMADEUP12, but not AKIAMADEUPMADEUP1',
    "token=short secret=token=madeupvalue password\t= madeupmadeupmadeup paſſword=madeupmadeupmadeup",
    "token=token:madeupmadeupmadeup xxabcdefabcdefabcdxx abcdefabcdefabc",
]
NON_SECRET_TEXTS = [
    "internationalisation",
    "DONAUDAMPFSCHIFFFAHRT",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications",
    "max_records_per_batch_2026",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3",
]


def find_regex_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_random_keys(alphabet: str, key_length: int, count: int) -> list[str]:
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=key_length)) for _ in range(count)]


def p_values(keys: list[str], alphabet: str) -> np.ndarray:
    return randomness.run_randomness_tests(
        np.frombuffer("".join(keys).encode(), np.uint8),
        np.array(list(map(len, keys))),
        alphabet,
    )


@pytest.mark.parametrize("alphabet", randomness.ALPHABETS.values())
def test_random_key_rejection_rates_approximate_significance_level(alphabet):
    rejection_rates = (
        p_values(make_random_keys(alphabet, 64, 4000), alphabet) < 0.05
    ).mean(axis=1)
    assert ((0.025 < rejection_rates) & (rejection_rates < 0.08)).all()


@pytest.mark.parametrize(
    "key, test",
    [("0a1b" * 16, 0), ("abcdef" * 10, 1), ("08192a3b4c5d6e7f" * 4, 2), ("0f" * 30, 3)],
)
def test_each_randomness_test_detects_its_target_pattern(key, test):
    assert p_values([key], randomness.ALPHABETS["hex"])[test, 0] < 1e-6
