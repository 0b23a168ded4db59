"""The rule statistics against a plain count of each text's words and lines."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from quarry.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        again += bool(WORD.search(line)) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_statistics_equal_a_plain_count():
    rng = np.random.default_rng(11)
    parts = ["a", "b", "é", "😀x", "#", "a*b", "<", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x85", " ", "\x00", "a b a b c a b a b c "]
    texts = [None, "", *("".join(rng.choice(parts, rng.integers(1, 60))) for _ in range(5000))]
    stats = quality._statistics(pa.array(texts, pa.string()))
    got = list(zip(*(stats[c].tolist() for c in quality.COUNTS), strict=True))
    for text, have in zip(texts, got, strict=True):
        assert have == counted(text), repr(text)
