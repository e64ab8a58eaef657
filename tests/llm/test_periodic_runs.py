"""Runs found on grammars, against a search over all periods."""

import hashlib
import random

from liftwise.llm.periodic_runs import periodic_runs, run_report, text_runs
from tests.llm.conftest import TEXTS


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(draw):
    words = [b"%d" % draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(0, 90))]
    if words and draw.random() < 0.6:
        start = draw.randrange(len(words))
        period = 1 + (len(words) - start) // draw.randint(3, 9)
        words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
    return words


def test_runs_equal_those_of_a_search_over_all_periods():
    draw = random.Random(4)
    texts = [random_words(draw) for _ in range(1500)]
    assert text_runs(texts) == [all_runs(words) for words in texts]
    assert text_runs([]) == []


def test_long_text_with_a_long_period():
    words = [b"%d" % i for i in range(50_000)]
    assert text_runs([words + words[-9000:] * 4]) == [[(41_000, 45_000, 9000)]]


def test_report(spark, docs, empty):
    # Made up for the test: a text that starts to repeat itself, as a faulty generator's would.
    stuck = "so it said\t" + "no and\nno or " * 5 + "no end end end end end end"
    rows = {(r[0], r[-1], r[1]) for r in run_report(docs).collect()}
    assert rows == {(i, hashlib.sha256(" ".join((t or "").split()).encode()).hexdigest(), 0) for i, t, *_ in TEXTS}
    table = spark.createDataFrame([(1, stuck, "x")], "doc_id long, text string, runs string")
    one = periodic_runs(table).first()
    assert [tuple(r) for r in one.runs] == [(3, 21, 4), (24, 6, 1)]
    assert one.collapsed == "so it said no and no or end"
    digest = [hashlib.sha256(t).hexdigest() for t in (b"3,21,4\n24,6,1\n", one.collapsed.encode())]
    assert tuple(run_report(table).first()) == (1, 2, 3, 21, 4, 5250, *digest)
    assert run_report(empty).count() == 0
