"""Fill-in-the-middle forms against a plain Python version, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random

from fincairn.llm import fill_in_middle


def plain_version(doc_id: int | None, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_forms_equal_a_plain_version_and_restore(spark):
    draw = random.Random(8)
    letters = "abc é日😀<PSM>\n"
    passage = "".join(draw.choices("abcé日 ", k=3000))
    texts = ["".join(draw.choices(letters[:8], k=draw.randint(0, 900))) + passage[draw.randint(0, 2000) :] for _ in range(150)]
    texts += ["".join(draw.choices(letters, k=draw.randint(0, 12))) for _ in range(300)]
    texts += ["a" * i + "<P>" + "b" * 200 for i in range(60, 70)] + ["<", "<P", "x" * 400_000, "", "é" * 100_001]
    rows = [*enumerate(texts), (5000, None), (None, "no id"), (7, "same id")]
    docs = spark.createDataFrame([(*x, "own", "own") for x in rows], "doc_id long, text string, form string, output string")
    result = fill_in_middle.fill_in_middle(docs)
    whole = result.withColumn("back", fill_in_middle.restored(result.output, result.form)).collect()
    assert sorted(map(str, (tuple(x)[:6] for x in whole))) == sorted(str(plain_version(i, x or "")) for i, x in rows)
    assert sorted(x.back for x in whole) == sorted(x or "" for _, x in rows)
    assert {x.form for x in whole} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_markers_across_chunk_edges_are_seen():
    data = b"".join(random.Random(1).randbytes(3).hex().encode() + b" " for _ in range(3000))
    for edge in fill_in_middle.edges(data)[1:-1]:
        for shift in range(4):
            changed = data[: edge - shift] + b"<M>" + data[edge - shift + 3 :]
            assert fill_in_middle.MeasuredText(changed).marked
    assert not fill_in_middle.MeasuredText(data).marked
