"""The stages of the corpus pipeline over one folder, each judged by a plain search on its own input."""

from __future__ import annotations

import re
from itertools import pairwise

import corpus_pipeline
from fincairn.llm.tables import stored

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def windows(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = WORDS.findall((text or "").lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_every_stage_does_its_work_and_keeps_the_rest(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    columns, seen = docs.columns, [{x.doc_id: x.text for x in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf_tiny))
        if name != "token ids":
            assert docs.columns == columns, name
            seen.append({x.doc_id: x.text for x in docs.collect()})
    for before, after in pairwise(seen):
        assert after and after.keys() <= before.keys()
    _, good, single, cut, clean = seen
    assert all(single[i] == good[i] for i in single)
    # A document went as a near copy only where one that stayed shares much of it.
    shingles = {i: windows(x, 5) for i, x in good.items()}
    for i in good.keys() - single.keys():
        assert any(len(shingles[i] & shingles[j]) >= 0.5 * len(shingles[i] | shingles[j]) for j in single), i
    for i, text in cut.items():
        assert len(text or "") <= len(single[i] or "")
    items = set().union(*(windows(x.text, 10) for x in spark.read.parquet(f"{sf_tiny}/benchmark.parquet").collect()))
    assert {i for i, x in cut.items() if not windows(x, 10) & items} >= clean.keys()
    assert {x.doc_id for x in docs.collect()} == clean.keys()
