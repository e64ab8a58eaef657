"""Removal of repeated byte strings, against a search through all strings in order."""

import random

import pytest

from liftwise.llm.repeated_strings import drop_repeated_strings
from tests.llm.conftest import TEXTS


def expected(rows, length):
    seen, out = set(), []
    for i, text in sorted(((i, (t or "").encode()) for i, t in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        gone = [False] * len(text)
        for start in range(len(text) - length + 1):
            string = text[start : start + length]
            if string in seen:
                gone[start : start + length] = [True] * length
            seen.add(string)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out.append((i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return sorted(out, key=str)


def found(table, **kind):
    return sorted(((*r[:4], bytes(r[4])) for r in drop_repeated_strings(table, **kind).collect()), key=str)


def spliced_texts():
    """Texts put together from a few shared pieces, so that repeats begin and end at any place."""
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choice("abcé ") for _ in range(n))
    pieces = [letters(draw.randint(40, 260)) for _ in range(12)] + ["z" * 300]
    return ["".join(draw.choice(pieces)[draw.randint(0, 30) :] + letters(draw.randint(0, 40)) for _ in range(draw.randint(0, 5))) for _ in range(120)]


@pytest.mark.parametrize(("length", "block_bytes"), [(100, 1 << 23), (100, 2000), (46, 5000), (64, 3000)])
def test_spliced_texts(spark, length, block_bytes):
    rows = list(enumerate(spliced_texts()))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert found(table, length=length, block_bytes=block_bytes) == expected(rows, length)


def test_odd_rows(docs, empty):
    assert found(docs, block_bytes=10_000) == expected([(i, t) for i, t, *_ in TEXTS], 100)
    assert drop_repeated_strings(empty).count() == 0
