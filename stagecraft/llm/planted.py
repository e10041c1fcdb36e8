"""Labelled findings made from known formats, to train the secret scan where a corpus has no labels.

Credentials and harmless look-alikes are generated at random and put where real
findings stand: between their neighbouring words and at their paths. So the
forest learns from many kinds of values, not only from those of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

DIGITS, HEX, LOWER = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
CAPS = LOWER.upper() + DIGITS
ALNUM = LOWER + CAPS

#: Credentials: how they begin, the characters that follow, and the least and most of them.
CREDENTIALS = [
    ("AKIA", CAPS, 16, 16),
    ("AIza", ALNUM + "-_", 35, 35),
    ("ghp_", ALNUM, 36, 36),
    ("glpat-", ALNUM + "-_", 20, 20),
    ("npm_", ALNUM, 36, 36),
    ("sk_live_", ALNUM, 24, 40),
    ("xoxb-", ALNUM + "-", 40, 52),
    ("", ALNUM + "+/", 40, 44),
    ("", ALNUM, 16, 64),
    ("", LOWER + DIGITS, 20, 40),
    ("", LOWER, 24, 40),
]
#: Harmless values: the word that often stands before them, their characters and how many of them.
HARMLESS = [
    ("commit", HEX, 40),
    ("revision", HEX, 12),
    ("md5", HEX, 32),
    ("sha1", HEX, 40),
    ("sha256", HEX, 64),
    ("checksum", HEX, 64),
    ("digest", HEX, 64),
    ("order", DIGITS, 12),
    ("card", DIGITS, 16),
]
NAMES = ["password", "secret", "token", "api_key", "access_key"]


class Finding(NamedTuple):
    value: str
    before: str
    after: str
    joint: str
    path: str | None
    secret: int


def planted(found: Sequence, words: Sequence[str], count: int, seed: int = 0) -> list[Finding]:
    """``count`` findings, half of them secrets, in the places of those `found`; `words` make up harmless names."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[int(rng.integers(len(options)))]
    drawn = lambda letters, size: "".join(letters[k] for k in rng.integers(len(letters), size=size))
    # Words that name a credential would give away what is planted after them.
    places = [f for f in found if not any(f.before.endswith(name) for name in NAMES)] or [Finding("", "", "", "", None, 0)]

    def name() -> str:
        parts = [pick(words) for _ in range(rng.integers(2, 5))]
        joined = "".join(map(str.capitalize, parts)) if rng.random() < 0.4 else pick("_-/").join(parts)
        return joined + drawn(DIGITS, int(rng.integers(0, 5)))

    out = []
    for n in range(count):
        place = pick(places)
        before, joint = place.before, place.joint
        if n % 2:
            start, letters, least, most = pick(CREDENTIALS)
            value = start + drawn(letters, int(rng.integers(least, most + 1)))
            if rng.random() < 0.3:  # a name makes a secret of any value
                before, joint = pick(NAMES), pick("=:\"'")
                value = pick([value, drawn(HEX, 32), drawn(ALNUM, 8)])
        elif words and rng.random() < 0.4:
            value = name()
        else:
            usual, letters, size = pick(HARMLESS)
            value = drawn(letters, size)
            if size == 32 and rng.random() < 0.5:
                value = "-".join([value[:8], value[8:12], value[12:16], value[16:20], value[20:]])
            if rng.random() < 0.5:
                before, joint = usual, pick(" :=")
        out.append(Finding(value, before, place.after, joint, place.path, n % 2))
    return out
