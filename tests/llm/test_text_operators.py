"""Text operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fincairn.llm import (
    byte_bpe,
    decontamination,
    license_texts,
    licenses,
    near_duplicates,
    order_fingerprints,
    quality,
    repeated_chunks,
    repeated_strings,
    text_likelihood,
    token_counts,
)
from fincairn.llm.tables import components

SPACED = re.compile(rb"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [(900, None), (901, ""), (902, " \n"), (903, "word"), (904, "a  b\n\n c\t"), (905, "é ß 日本 Ü\0x"), (906, "ab " * 9000), (907, "x" * 3000), (908, "word")]
SCHEMA = "doc_id long, text string, n_tokens string, score string, n_removed string"


def made_up_texts(seed: int, n: int = 120) -> list[tuple[int, str | None]]:
    """Texts of random words; some share passages, some are copies with a few words changed."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(900)]
    passage = " ".join(draw.choices(words, k=60))
    base = draw.choices(words, k=150)
    rows = []
    for i in range(n):
        text = draw.choices(words, k=draw.randint(1, 120))
        if i % 4 == 1:
            text.insert(draw.randint(0, len(text)), passage)
        if i % 4 == 2:
            text = list(base)
            for _ in range(draw.choice([0, 1, 2, 3, 6, 9])):
                text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((i, " ".join(text)))
    return rows + ODD


@pytest.fixture(scope="module")
def rows():
    return made_up_texts(5)


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with columns whose names the operators give to their own results."""
    return spark.createDataFrame([(*x, "own", "own", "own") for x in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(pattern: re.Pattern, text: str | None) -> list[bytes]:
    return pattern.findall((text or "").encode().lower())


def collected(table, *columns: str) -> list[tuple]:
    return sorted(tuple(x) for x in table.select(*columns).collect())


def test_token_counts_equal_the_library(rows, docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.WORD_VOCABULARY))
    expected = [(i, len((x or "").encode()), len(tokenizer.encode(x or "", add_special_tokens=False).ids)) for i, x in rows]
    assert collected(token_counts.count_tokens(docs), "doc_id", "n_bytes", "n_tokens") == expected
    assert token_counts.count_tokens(empty).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(rows, docs, empty):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.BYTE_VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for i, text in rows:
        ids = encoding.encode_ordinary(text or "")
        expected.append((i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert collected(byte_bpe.coded(docs), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected
    assert byte_bpe.encoded(docs).where("not exact").count() == 0
    assert byte_bpe.coded(empty).count() == 0


@pytest.mark.parametrize("length,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(rows, docs, length, percent):
    sets = {}
    for i, text in rows:
        words = words_of(SPACED, text)
        size = min(length, len(words))
        sets[i] = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    result = near_duplicates.near_duplicates(docs, near_duplicates.Similarity(length, percent))
    assert collected(result, "doc_id", "n_shingles", "component_id", "kept") == [(i, len(x), group[i], group[i] == i) for i, x in sets.items()]


def test_near_duplicates_of_an_empty_table(empty):
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (100, 100)], "a long, b long")
    assert collected(components(links), "node", "component") == [(i, 1) for i in range(1, 61)] + [(100, 100), (101, 100)]


def test_passages_of_earlier_documents_go(rows, docs, empty):
    result = repeated_chunks.without_repeats(docs)
    assert result.columns == ["doc_id", "n_tokens", "score", "text", "n_removed", "n_spans"]
    kept = {x.doc_id: x for x in result.collect()}
    assert kept[1].n_removed == 0 and all(kept[i].n_removed > 100 for i in range(5, 120, 4))
    assert all(kept[i].n_removed == 0 and kept[i].text == rows[i][1] for i in range(0, 120, 4))
    assert kept[900].text is None and kept[901].text == ""
    assert repeated_chunks.without_repeats(empty).count() == 0


def test_phrases_from_several_documents_are_no_passage(spark):
    draw = random.Random(9)

    def some(n: int) -> str:
        return "".join(draw.choices("abcdefgh ", k=n))

    text = some(600)
    edges = repeated_chunks.cuts(np.frombuffer(text.encode(), np.uint8)).tolist()
    pieces = [some(90) + text[max(0, a - 40) : b] + some(90) for a, b in zip(edges, edges[1:]) if b - a < 80]
    assert len(pieces) == len(edges) - 1
    docs = spark.createDataFrame([*enumerate(pieces), (1000, text), (1001, some(50) + text)], "doc_id long, text string")
    removed = {x.doc_id: x.n_removed for x in repeated_chunks.without_repeats(docs).collect()}
    assert removed[1000] == 0 and removed[1001] > 500


def test_benchmark_hits_equal_a_plain_search(spark, rows, docs, empty):
    items = [(1, rows[1][1]), (2, rows[2][1][:90]), (3, "WORD"), (4, None), (5, "?!"), (6, "ab ab"), (7, "not in any text")]
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = words_of(ALPHANUMERIC, text)
        size = min(10, len(words))
        for j in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[j : j + size]), set()).add(str(item))
    expected = []
    for i, text in rows:
        words, hit, found = words_of(ALPHANUMERIC, text), set(), set()
        for size in {len(x) for x in windows}:
            for j in range(len(words) - size + 1):
                if here := windows.get(tuple(words[j : j + size])):
                    hit.update(range(j, j + size))
                    found |= here
        expected.append((i, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    table = spark.createDataFrame(items, "item_id long, text string")
    columns = "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    assert collected(decontamination.benchmark_hits(docs, table), *columns) == expected
    assert decontamination.benchmark_hits(docs, table.limit(0)).where("contaminated").count() == 0
    assert decontamination.benchmark_hits(empty, table).count() == 0


def test_likelihood_counts_and_gain(rows, docs):
    counts: Counter = Counter()
    texts = {i: [*words_of(SPACED, text), None] for i, text in rows}
    for i, words in texts.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update(words)
    total = sum(counts.values())
    result = text_likelihood.text_likelihood(docs).collect()
    assert len(result) == len(rows)
    for row in result:
        words = texts[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(x in counts for x in words), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in words), rel_tol=1e-9)
    assert sum(x.score for x in result) > sum(x.base_score for x in result)


def without_strings_seen(rows: list[tuple[int, str | None]]) -> list[tuple]:
    seen, expected = set(), []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 99):
            if data[j : j + 100] in seen:
                gone[j : j + 100] = b"\1" * 100
            seen.add(data[j : j + 100])
        expected.append((i, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(bytes(x for x, y in zip(data, gone) if not y)).hexdigest()))
    return expected


def test_repeated_strings_equal_a_plain_search(rows, docs, empty):
    result = repeated_strings.without_repeated_strings(docs)
    assert collected(result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == without_strings_seen(rows)
    assert repeated_strings.without_repeated_strings(empty).count() == 0


def test_a_passage_in_very_many_texts_is_not_compared_in_one_task(spark, monkeypatch):
    draw = random.Random(4)
    passage = "".join(draw.choices("abcdefgh ", k=300))
    rows = [(i, "".join(draw.choices("abcdefgh ", k=150)) + passage[draw.choice([0, 0, 0, 7]) :] + "".join(draw.choices("abcdefgh ", k=150))) for i in range(1000)]
    monkeypatch.setattr(repeated_strings, "LARGE_BUCKET", 1 << 12)
    sizes = []
    halves = repeated_strings.halves
    monkeypatch.setattr(repeated_strings, "halves", lambda pieces, width: sizes.append(pieces.count()) or halves(pieces, width))
    result = repeated_strings.without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collected(result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == without_strings_seen(rows)
    assert sizes[0] > 1000 and len(sizes) > 2


def test_repeated_strings_in_periodic_texts(spark):
    texts = ["x" * 700, "abcdefg" * 60 + "!" + "abcdefg" * 50, "y" * 99, "y" * 100, "y" * 101, "x" * 300 + "abcdefg" * 40, ("q" * 40 + "r" * 30) * 20, ("q" * 40 + "r" * 30) * 5]
    rows = list(enumerate(texts))
    result = repeated_strings.without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collected(result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == without_strings_seen(rows)


def test_repeated_strings_of_texts_that_share_an_id(spark):
    rows = [(1, "ab" * 400), (1, "cd" * 60), (1, None), (None, "ab" * 400), (2, "ab" * 90)]
    result = repeated_strings.without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(result) == 5
    assert [x.n_removed for x in result if x.doc_id is None] == [0] and [x.n_removed for x in result if x.doc_id == 2] == [180]


def test_quality_on_held_out_texts(spark):
    draw = random.Random(2)
    good = [" ".join("".join(draw.choices("abcdeilnorst", k=6)) for _ in range(80)) for _ in range(300)]
    texts = [(i, x if i % 3 else x.upper().replace(" ", "!! ")) for i, x in enumerate(good)]
    docs = spark.createDataFrame([*texts, (None, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in texts] + [(None, 1), (5000, None)], "doc_id long, quality int")
    result = [x for x in quality.scored(docs, labels).collect()]
    assert len(result) == 302 and all(0 <= x.score <= 1 for x in result)
    held_out = [x for x in result if x.held_out and x.doc_id < 300]
    assert sum(x.predicted == int(x.doc_id % 3 > 0) for x in held_out) >= 0.95 * len(held_out)
    assert {x.score for x in quality.scored(docs, labels.limit(0)).collect()} == {0.5}


def test_fingerprints_and_edited_texts(rows, docs, empty):
    texts = [(i, x or "") for i, x in reversed(rows)]
    edited = {}
    for at, (i, text) in enumerate(texts):
        half = len(text) // 2
        edited[i] = hashlib.sha256((text[: len(text) - half] + texts[(at + 1) % len(texts)][1][:half]).encode()).hexdigest()
    result = {x.doc_id: x for x in order_fingerprints.edit_fingerprints(docs).collect()}
    assert {i: x.edited_sha256 for i, x in result.items()} == edited
    assert result[903].fingerprint == result[908].fingerprint and result[900].fingerprint == ""
    assert all(0 <= y <= 1 for x in result.values() for y in (x.near_edited, x.near_next))
    assert sum(x.near_edited for x in result.values()) > sum(x.near_next for x in result.values())
    assert order_fingerprints.edit_fingerprints(empty).count() == 0


def test_licences_are_matched_and_inherited(spark):
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n" \
          "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n"
    bsd = license_texts.BSD_TWO_CLAUSES + "\n\n" + license_texts.BSD_DISCLAIMER
    files = [
        (1, "a/LICENSE", "Copyright 2024 Example Inc. Released under the MIT License."), (2, "a/b/c.py", "x = 1"),
        (3, "a/b/d.py", "# Licensed under the\n# Apache License, Version 2.0.\nx"), (4, "z/q.py", None), (5, None, ""),
        (6, "a/b/e/LICENSE.txt", "Licensed under CC BY-NC 4.0."), (7, "a/b/e/f/g", "under the version"), (8, "LICENSE", "Copyright (c) 2020, Someone\n" + bsd),
        (9, "src/x.py", gpl + "import os\n" * 50), (10, "src/y.py", "licensed under the Foo License, Version 2.0"),
    ]
    result = licenses.licenses(spark.createDataFrame(files, "file long, path string, text string"))
    found = {x.file: (x.license, x.inherited_from) for x in result.collect()}
    assert found == {
        1: ("MIT", None), 2: ("MIT", "a"), 3: ("Apache-2.0", None), 4: ("BSD-2-Clause", ""), 5: (None, None), 6: ("CC-BY-NC-4.0", None),
        7: ("CC-BY-NC-4.0", "a/b/e"), 8: ("BSD-2-Clause", None), 9: ("GPL-3.0", None), 10: ("BSD-2-Clause", ""),
    }
    assert licenses.licenses(spark.createDataFrame([], "file long, path string, text string")).count() == 0


def test_licence_similarity_equals_the_cosine_of_all_stretches(spark):
    """No match is better than the best of all stretches, and whole licence texts are always found (made-up words)."""
    texts = [("A", "", "one two three four five six"), ("B", "", "six seven eight two nine ten one")]
    draw = random.Random(3)
    known = "one two three four five six seven eight nine ten".split()
    files = [(i, f"f{i}", " ".join(draw.choices([*known, "other", "word"], k=5) + draw.choice(texts)[2].split()[draw.randint(0, 1) :] + draw.choices(known, k=4))) for i in range(60)]
    holding = Counter(word for _, _, text in files for word in set(text.split()) & set(known))
    weight = {x: math.log(61 / (holding[x] + 1)) + 1 for x in known}

    def vector(words: list[str]) -> dict[str, float]:
        return {x: n * weight.get(x, math.log(61) + 1) for x, n in Counter(words).items()}

    def cosine(a: dict, b: dict) -> float:
        return sum(a[x] * b.get(x, 0) for x in a) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    result = {x.file: x.similarity for x in licenses.own_licenses(spark.createDataFrame(files, "file long, path string, text string"), texts).collect()}
    for i, _, text in files:
        words, best = text.split(), 0.0
        for _, _, template in texts:
            size = len(template.split())
            best = max([best, *(cosine(vector(words[j : j + size]), vector(template.split())) for j in range(len(words) - size + 1))])
        assert result.get(i, 0) <= best + 1e-6
        assert result.get(i) == 1 or not any(template in text for _, _, template in texts)


def test_unknown_words_count_as_rare_ones(spark):
    """A word outside the training texts scores near its frequency, also where few words are known."""
    texts = [(i, "the cat sat on the mat and the dog ran") for i in range(60)]
    texts.append((next(i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 7 == 2), "unseen words only"))
    row = text_likelihood.text_likelihood(spark.createDataFrame(texts, "doc_id long, text string")).where("doc_id >= 100").first()
    assert row.held_out and row.n_known == 1 and row.score > 1.5 * row.base_score


def test_scores_are_probabilities_of_whole_texts():
    """Over all words that can follow, the model's probabilities add up to one; windows don't change a text's score."""
    from fincairn.llm import recurrent_model

    model = recurrent_model.RecurrentModel(np.arange(recurrent_model.HEAD, 0, -1), 50)
    start = [5, 9, 4096]
    texts = [np.array([*start, i]) for i in range(recurrent_model.HEAD + 1)]
    totals = np.zeros(len(texts))
    for some, sums in model.run([*texts]):
        totals[some] = sums
    (_, before), = model.run([np.array(start)])
    assert math.isclose(np.exp(totals - before[0]).sum(), 1, rel_tol=1e-3)
    long = np.random.default_rng(0).integers(0, 4097, 3000)
    (_, alone), = model.run([long])
    together = np.zeros(41)
    for some, sums in model.run([long, *[long[: 50 * i + 1] for i in range(40)]]):
        together[some] = sums
    assert math.isclose(alone[0], together[0], rel_tol=1e-4)


def test_fingerprint_of_text_without_spaces_changes_little_with_one_character(spark):
    letters = "".join(chr(0x4E00 + i * 7 % 3000) for i in range(400))
    docs = spark.createDataFrame([(2, letters), (1, letters[:100] + "x" + letters[100:])], "doc_id long, text string")
    assert order_fingerprints.edit_fingerprints(docs).where("doc_id = 2").first().near_next > 0.5


def test_only_passages_of_earlier_texts_are_cut(spark):
    """What goes from a text stands as a whole in an earlier one; texts that share nothing stay."""
    draw = random.Random(8)
    line = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    passages = [line(400) for _ in range(5)]
    texts = {i: line(200) + (passages[i % 5] if i % 3 else "") + line(200) for i in range(60)}
    result = repeated_chunks.without_repeats(spark.createDataFrame([*texts.items()], "doc_id long, text string"))
    seen = set()
    for row in sorted(result.collect()):
        text, at = texts[row.doc_id], len(os.path.commonprefix([texts[row.doc_id], row.text]))
        gone = text[at : at + row.n_removed]
        assert text[:at] + text[at + row.n_removed :] == row.text
        if row.doc_id % 3 and row.doc_id % 5 in seen:
            # The cuts lie at chunk edges, or a few equal letters beside them.
            assert row.n_spans == 1 and len(gone) > 200 and gone[8:-8] in passages[row.doc_id % 5]
        else:
            assert row.n_removed == 0
        if row.doc_id % 3:
            seen.add(row.doc_id % 5)
