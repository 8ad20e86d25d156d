"""Feature hashing for text: words, stems, punctuation and document-level statistics."""

import string
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

_PUNCTUATION = string.punctuation.encode()
_WORDS_ONLY_TABLE = bytes(
    32 if byte in _PUNCTUATION else byte for byte in bytes(range(256)).lower()
)
_PUNCTUATION_ONLY_TABLE = bytes(
    byte if byte in _PUNCTUATION else 32 for byte in range(256)
)
_UPPER = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()

# Word prefixes are also features, so inflected forms do not need their own labeled examples.
_STEM_BYTES = (5, 7)
# A ratio produces one feature for each threshold it reaches.
_RATIO_THRESHOLDS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
# Smoothing term added to each denominator so that small counts cannot reach high thresholds.
_DAMPING = 8


def extract_hashed_features(text: bytes) -> set[int]:
    """Return the 32-bit hashes of the features extracted from the full text."""
    words = text.translate(_WORDS_ONLY_TABLE).split()
    punct_counts = Counter(text.translate(_PUNCTUATION_ONLY_TABLE).split())
    unique_words = set(words)
    lines = [line for line in text.splitlines() if line]
    ratios = {
        b"upper case": (len(text) - len(text.translate(None, _UPPER)), len(text)),
        b"digits": (len(text) - len(text.translate(None, _DIGITS)), len(text)),
        b"punctuation": (
            len(text) - len(text.translate(None, _PUNCTUATION)),
            len(text),
        ),
        b"word starts": (len(words), len(text)),
        b"line starts": (len(lines), len(words)),
        b"repeated words": (len(words) - len(unique_words), len(words)),
        b"doubled words": (sum(map(eq, words, words[1:])), len(words)),
        b"repeated lines": (len(lines) - len(set(lines)), len(lines)),
        b"shortness": (_DAMPING, len(words)),
    } | {punct: (count, len(words)) for punct, count in punct_counts.items()}
    stems = [
        word[:size] for size in _STEM_BYTES for word in unique_words if len(word) > size
    ]
    return set(
        map(
            zlib.crc32,
            unique_words.union(stems, punct_counts, _ratio_threshold_features(ratios)),
        )
    )


def _ratio_threshold_features(ratios: dict[bytes, tuple[int, int]]) -> Iterator[bytes]:
    for name, (numerator, denominator) in ratios.items():
        for threshold in _RATIO_THRESHOLDS:
            if numerator < threshold * (denominator + _DAMPING):
                break
            yield b"%s from %g" % (name, threshold)
