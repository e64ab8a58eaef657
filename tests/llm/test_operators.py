"""The operators against brute-force versions, round trips and held-out likelihood."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftwise.llm import hidden_markov as hmm
from liftwise.llm import jobs, licenses, line_chunks, near_copies, packing, quality, token_counts, token_files
from liftwise.llm.components import components
from liftwise.llm.exact_copies import drop_exact_copies, exact_copies
from liftwise.llm.tokens import TokenIds, tokenizer_definition
from tests.llm.conftest import TEXTS

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"


def random_texts(n, seed=5):
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdehilnorst'  \n,.!_019é漢İ́") for _ in range(draw.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_token_ids_equal_the_library(name):
    definition = tokenizer_definition(name)
    texts = [t for _, t, *_ in TEXTS if t] + random_texts(1500)
    whole = Tokenizer.from_str(definition)
    expected = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert TokenIds(definition, keep=50).of(texts) == expected


def test_long_words_are_counted_across_chunks(monkeypatch):
    # Made up for the test: words longer than many chunks, which chunks have to hand on to each other.
    definition = tokenizer_definition(BYTE_BPE)
    draw = random.Random(3)
    texts = ["".join(draw.choice("etaoinshrdlu") for _ in range(4000)), "a" * 3000, "ab" * 2000, " " * 2000, "=-" * 1500, "é漢" * 1000,
             "the cat's " * 500 + "<|endoftext|>" + "x" * 700]
    expected = [len(Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids) for t in texts]
    for together in (token_counts.TOGETHER, 700):
        monkeypatch.setattr(token_counts, "TOGETHER", together)
        assert token_counts.TokenCounter(definition, max_states=5000).count([*texts, None]).tolist() == [*expected, 0]


def test_token_counts_equal_the_library(docs, empty):
    definition = tokenizer_definition(BYTE_BPE)
    whole = Tokenizer.from_str(definition)
    texts = random_texts(1500)
    counter = token_counts.TokenCounter(definition, max_states=50)
    for part in (texts[:700], texts[700:]):
        assert counter.count(part).tolist() == [len(whole.encode(t, add_special_tokens=False).ids) for t in part]
    found = sorted(map(tuple, token_counts.token_counts(docs, definition).collect()), key=str)
    size = lambda t: len(whole.encode(t or "", add_special_tokens=False).ids)
    assert found == sorted([(i, len((t or "").encode()), size(t), size(t) > 1024) for i, t, *_ in TEXTS], key=str)
    assert token_counts.token_counts(empty, definition).count() == 0


@pytest.mark.parametrize("memory", [1, 1 << 20])
def test_exact_copies(docs, empty, memory):
    groups = defaultdict(list)
    for i, t, *_ in TEXTS:
        groups[t or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [(i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""], hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in TEXTS]
    assert sorted(map(tuple, exact_copies(docs, memory_bytes=memory).collect()), key=str) == sorted(expected, key=str)
    left = drop_exact_copies(docs, memory_bytes=memory)
    assert left.schema == docs.schema
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted((i or 0, t) for t, i in keep.items())
    assert drop_exact_copies(empty).count() == exact_copies(empty).count() == 0


@pytest.mark.parametrize("block", [1000, 3])
def test_near_copies_match_brute_force(spark, block):
    draw = random.Random(2)
    texts = {}
    for i in range(40):
        words = [f"w{draw.randrange(400)}" for _ in range(60)]
        for j in range(5):
            own = [w if draw.random() > 0.02 * j else f"x{draw.randrange(10**6)}" for w in words]
            texts[i + 40 * j] = " ".join(own)
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_copies.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2, block_documents=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_near_copies_stay_linked_among_documents_that_share_single_keys(spark):
    draw = random.Random(5)
    words = [f"w{draw.randrange(10**6)}" for _ in range(1500)]
    shingles = [f"{a} {b}" for a, b in zip(words, words[1:])]
    hashes = np.concatenate([near_copies.shingle_set(s, 2) for s in shingles])
    least = (hashes[:, None] * near_copies._FACTORS).argmin(axis=0).reshape(2, near_copies.BANDS, near_copies.ROWS)
    # Each short text holds what decides one band of either collection, and has a smaller id than the copies.
    texts = [" ".join(shingles[i] for i in [*a, *b]) for a in least[0] for b in least[1]]
    copies = [" ".join(words), " ".join(words[:700] + ["other"] + words[701:])]
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in found}[len(texts) + 1] == len(texts)


def test_near_copies_of_odd_rows(docs, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, 2).collect()}
    assert found[2] == (5, 1) and found[8][1] == 7 and found[10] == (1, 9)
    assert found[3] == (0, 3) and found[4] == (0, 4) and found[None] == (2, None)
    assert near_copies.near_copies(empty).count() == 0
    assert near_copies.drop_near_copies(docs).schema == docs.schema


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (50, 45), (45, 44)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 31)} | {44: 40, 45: 40, 50: 40}


def test_quality_statistics_match_brute_force(docs):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated)

    found = quality.text_statistics(docs, keep=["doc_id"]).collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted(((i, *count(t)) for i, t, *_ in TEXTS), key=str)


def test_quality_report_takes_other_column_names(docs):
    renamed = docs.withColumnsRenamed({"lang": "language", "source": "site"})
    found = quality.quality_report(renamed, lang_column="language", source_column="site", least_documents=3)
    assert sorted(map(str, found.select("doc_id", "kept").collect())) == sorted(
        map(str, quality.quality_report(docs, least_documents=3).select("doc_id", "kept").collect()))


def test_quality_rules_reject_only_outliers(spark, empty):
    draw = random.Random(3)
    text = lambda mark: " ".join("".join(draw.choice("abcdefg") for _ in range(draw.randint(2, 8))) + mark for _ in range(120))
    rows = [(i, text("" if i % 10 else "%%%"), "en", "hot" if i % 3 else None) for i in range(600)]
    left = quality.drop_low_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in left.collect()} == {i for i in range(600) if i % 10}
    assert quality.drop_low_quality(empty).count() == 0


def test_quality_rules_run_on_stored_documents(spark, docs, tmp_path):
    path = str(tmp_path / "documents")
    docs.filter("doc_id is not null").write.parquet(path)
    stored = spark.read.parquet(path)
    report = quality.quality_report(stored, least_documents=3).filter("kept").select("doc_id").collect()
    left = quality.drop_low_quality(stored, least_documents=3)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in report)


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    definition = tokenizer_definition(WORD_BPE)
    token_files.write_token_files(docs, str(tmp_path / "a"), definition, end_id=1)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    ordered = sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0))
    expected = TokenIds(definition).of([t for _, t, *_ in ordered])
    assert [(r.doc_id, bytes(r.ids)) for r in found] == [(i, x + b"\1\0\0\0") for (i, *_), x in zip(ordered, expected)]
    token_files.write_token_files(empty, str(tmp_path / "b"), definition, end_id=1)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_blocks_decode_from_checkpoints_and_detect_damage():
    tokens = np.minimum(np.random.default_rng(1).zipf(1.3, 1_100_000), 49_000).astype(np.uint32)
    ids, frequencies = token_files.frequency_table(tokens)
    block = token_files.encode_block(tokens, ids, frequencies)
    assert (token_files.decode_block(block, ids, frequencies) == tokens).all()
    assert (token_files.decode_block(block, ids, frequencies, 600_000, 600_100) == tokens[600_000:600_100]).all()
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_block(block | {"words": b"\0" * len(block["words"])}, ids, frequencies)


def test_packing_places_each_token_once(docs, empty):
    definition = tokenizer_definition(BYTE_BPE)
    pieces = packing.token_pieces(docs, definition, 0, 64)
    rows = packing.pack(pieces, 64, ranked_together=5).collect()
    sizes = Counter()
    for (i, t, *_), ids in zip(TEXTS, TokenIds(definition).of([t for _, t, *_ in TEXTS])):
        ids += b"\0\0\0\0"
        sizes[i] += len(ids) // 4
        own = [r for r in rows if r.doc_id == i and r.piece == 0]
        n = len(ids) // 4 % 64 or 64
        assert any((r.start, r.length, r.ids_crc32) == (0, n, zlib.crc32(ids[: 4 * n])) for r in own)
    held = defaultdict(list)
    for r in rows:
        sizes[r.doc_id] -= r.length
        held[r.sequence_id].append((r.offset, r.length))
    assert not any(sizes.values())
    for places in held.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist() and sum(n for _, n in places) <= 64
    assert packing.pack(packing.token_pieces(empty, definition, 0, 64), 64).count() == 0


def test_plans_use_few_sequences():
    draw = np.random.default_rng(4)
    histogram = Counter(np.minimum(draw.lognormal(5, 0.8, 20_000).astype(int) + 1, 512).tolist())
    plan = packing.plan_sequences(histogram, 512)
    used = Counter()
    for config, n in plan:
        assert sum(length * times for length, times in config) <= 512
        for length, times in config:
            used[length] += n * times
    assert used == histogram
    assert sum(n for _, n in plan) < 1.01 * sum(a * b for a, b in histogram.items()) / 512


def test_repeated_chunks_go_but_for_the_first(docs, empty):
    for t in [t for _, t, *_ in TEXTS if t] + random_texts(300):
        assert "".join(line_chunks.line_chunks(t)) == t
    found = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(docs).collect()}
    texts = {i: t or "" for i, t, *_ in TEXTS}
    assert all(found[i].text == texts[i] for i in texts if i != 12 and i != 8)
    assert found[12].n_removed > 0 and len(found[12].text) < len(texts[12]) - 200
    assert found[12].text.startswith("Another start.") and found[12].text.endswith("Bye.")
    assert line_chunks.drop_repeated_chunks(empty).count() == 0


def test_all_lines_of_short_repeated_passages_go(spark):
    # Made up for the test: pages of lines of their own around passages of two to four short lines.
    draw = random.Random(6)
    shared = [[f"Passage {p} has line {i} here." for i in range(2 + p % 3)] for p in range(40)]
    pages = {}
    for page in range(120):
        own = lambda n: [f"Only page {page} says {draw.random()}." for _ in range(n)]
        pages[page] = own(draw.randint(1, 3)) + shared[page % 40] + own(draw.randint(1, 3))
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in pages.items()], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert found == {i: "\n".join(x for x in lines if i < 40 or x not in shared[i % 40]) for i, lines in pages.items()}


def test_passages_repeat_across_the_end_of_a_text(spark):
    long = " ".join(f"word{i}" for i in range(60))
    pair = "One line has five words.\nTwo lines have ten words."
    rows = [(1, f"Start.\n{long}"), (2, f"{long}\nMiddle."), (3, pair), (4, f"{pair}\n\nMore.")]
    found = line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "Middle.", 3: rows[2][1], 4: "More."}


def test_repeated_passages_match_brute_force_and_stay_whole_somewhere(spark):
    # Made up for the test: few different lines, so that passages overlap in all ways.
    draw = random.Random(7)
    kinds = [f"Line {i} " + "and more " * (i % 4) + "}" for i in range(25)]
    pages = [[draw.choice(kinds) for _ in range(draw.randint(0, 9))] for _ in range(150)]
    seen, goes = {}, set()
    for page, lines in enumerate(pages):
        for i, pair in enumerate(zip(lines, lines[1:])):
            if pair in seen:
                goes |= {(page, i), (page, i + 1)}
            seen.setdefault(pair, []).append((page, i))
    stays = {(page, i + j) for (page, i), *more in seen.values() if more for j in (0, 1)}
    expected = {}
    for page, lines in enumerate(pages):
        kept, run = [], []
        for i, line in enumerate([*lines, None]):
            if (page, i) in goes - stays:
                run.append(line)
                continue
            kept += run if len(" ".join(run).split()) < line_chunks.LEAST_WORDS else []
            run = []
            kept += [line] if line else []
        expected[page] = kept
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(pages)], "doc_id long, text string")
    found = {r.doc_id: r.text.rstrip("\n").split("\n") if r.text else [] for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert found == expected and found != dict(enumerate(pages))
    assert {pair for pair, places in seen.items() if len(places) > 1} <= {pair for lines in found.values() for pair in zip(lines, lines[1:])}


def test_closing_lines_of_different_functions_stay(spark):
    # Made up for the test.
    rows = [(i, f"int f{i}() {{\n  if (x) {{\n    return {i};\n  }}\n}}") for i in range(3)]
    found = line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == rows


def test_licenses_are_found_anywhere(spark, empty):
    filler = " ".join(f"the terms of use {i} under the" for i in range(200))
    rows = [(i, f"{filler[: 37 * i]} {notice.upper()} {filler[: 11 * i]}") for i, notice in enumerate(licenses.NOTICES.values())]
    docs = spark.createDataFrame([*rows, (90, filler), (91, None), (92, "")], "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.license_templates(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == set(enumerate(licenses.NOTICES))
    assert licenses.find_licenses(empty, licenses.license_templates(spark)).count() == 0


def test_whole_licenses_headers_and_short_wordings(spark):
    # Made up for the test: notices amid other words.
    whole = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    header = lambda name, version: licenses.GNU_HEADER.format(name=name, version=version)
    cases = [*whole.items(), ("MIT", "Licensed under the MIT License"), ("GPL-2.0", header("General", "2")), ("LGPL-3.0", header("Lesser General", "3")),
             ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."), ("GPL-3.0", header("General", "3")),
             ("CC-BY-SA-4.0", "shared under a Creative Commons Attribution-ShareAlike 4.0 International License"), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
             ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0")]
    docs = spark.createDataFrame([(i, f"Some words before. {text}\nAnd some after it.") for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = defaultdict(set)
    for r in licenses.find_licenses(docs, licenses.license_templates(spark)).collect():
        found[r.doc_id].add(r.license)
    shared = lambda text: {"BSD"} if licenses.BSD in text else set()
    assert dict(found) == {i: {name} | shared(text) for i, (name, text) in enumerate(cases)}


def test_forward_recursion_and_counts_match_all_paths():
    draw = np.random.default_rng(2)
    share = lambda *shape: (x := draw.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = hmm.HiddenMarkov(share(2), share(2, 2), share(2, hmm.CLASSES))
    texts = [np.array([3, 5, 3]), np.array([7])]
    totals, emits = [], np.zeros((2, hmm.CLASSES))
    for text in texts:
        paths = {}
        for code in range(2 ** len(text)):
            path = [code >> i & 1 for i in range(len(text))]
            p = model.first[path[0]] * math.prod(model.moves[a, b] for a, b in zip(path, path[1:]))
            paths[tuple(path)] = p * math.prod(model.emits[s, w] for w, s in zip(text, path))
        totals.append(math.log(sum(paths.values())))
        for path, p in paths.items():
            for w, s in zip(text, path):
                emits[s, w] += p / sum(paths.values())
    assert np.allclose(model.log_likelihoods(texts), totals)
    first, moves, counted = model.expected_counts(texts)
    assert np.allclose(counted, emits) and np.isclose(first.sum(), 2) and np.isclose(moves.sum(), 2)


def test_model_beats_word_frequencies_on_held_out_texts(spark, docs, empty):
    draw = random.Random(1)
    words = [[f"{a}{i}" for i in range(60)] for a in "xyz"]
    rows = [(i, " ".join(draw.choice(words[i % 3]) for _ in range(80))) for i in range(300)]
    found = hmm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 1).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 300 and sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert hmm.score_texts(docs, F.col("doc_id") % 5 == 1).count() == len(TEXTS)
    assert hmm.score_texts(empty, F.lit(False)).count() == 0


def test_new_pieces_of_many_texts_are_encoded_together(monkeypatch):
    tokens, library, calls = TokenIds(tokenizer_definition(WORD_BPE)), Tokenizer.from_str(tokenizer_definition(WORD_BPE)), []
    learn = tokens._learn
    monkeypatch.setattr(tokens, "_learn", lambda pieces: (calls.append(len(pieces)), learn(pieces)))
    texts = [None, *random_texts(300), "a" * 50]
    found = tokens.of(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(calls) == 1


def test_each_document_is_segmented(spark, sf0001):
    found = jobs.run_piece_sampling(spark, sf0001).filter("size(ids) > 0").select("doc_id").distinct()
    texts = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).filter("text != ''")
    assert texts.count() > 0 and texts.join(found, "doc_id", "left_anti").count() == 0
