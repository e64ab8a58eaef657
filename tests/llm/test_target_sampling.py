"""Drawing documents that resemble a target, against a plain version of the same rules."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from liftwise.llm.target_sampling import draw_for_target
from tests.llm.conftest import TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 1000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_follows_its_rules(spark, docs, longest):
    target = ["The CAT sat on a mat, twice: cat, cat", None, "page lines numberé 9"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    found = draw_for_target(docs, table, percent=50, seed=3, longest=longest, buckets=1000, least_words=5).collect()
    rows = [(i, *runs(t, longest)) for i, t, *_ in TEXTS]
    corpus, wanted = Counter(b for *_, r in rows for b in r), Counter(b for t in target for b in runs(t, longest)[1])
    s, t = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 1000) / ((corpus[b] + 1) * (t + 1000)))) for b in corpus}
    expected = []
    for i, n, r in rows:
        weight = sum(gain[b] for b in r) // len(r) if r else 0
        h = int(hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append([n, i, len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = sorted((row for row in expected if row[0] >= 5), key=lambda row: (-row[4], row[1] is None, row[1]))
    for rank, row in enumerate(fit[: len(fit) // 2]):
        row[5] = rank + 1
    assert sorted(map(tuple, found), key=str) == sorted((tuple(row[1:]) for row in expected), key=str)


def test_draw_from_nothing_or_for_nothing(docs, empty):
    assert draw_for_target(empty, docs, percent=10, seed=1).count() == 0
    assert draw_for_target(docs, empty, percent=10, seed=1).count() == len(TEXTS)
