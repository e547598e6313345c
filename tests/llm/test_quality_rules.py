"""Quality rules against plain counts, and their verdict on made-up good and bad documents."""

from __future__ import annotations

import re
from collections import Counter

from shoplake.llm.quality_rules import judged, quality_report
from tests.llm.rows import documents, prose, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id bigint, quality int, toxic int"


def plain_measures(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    times = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if times[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    texts = [
        None, "", " \n\t", "one", "a b c d e a b c d e", "x y z x y z x y z x y z", "é € 𝄞 | # <b>\n\n \n|\n|\né",
        "same line\nsame line \nsame line\n\n\n", "a b c d", "e f g h i\na b c d e f", prose(1, 300), (prose(2, 40) + "\n") * 2000,
        "w" * 3_000_000,
    ]
    docs = documents(spark, texts + texts)
    rows = judged(docs, spark.createDataFrame([], LABELS)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        found = plain_measures(texts[row["doc_id"] % len(texts)] or "")
        assert tuple(row[n] for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == found
        assert row["base_failed"] == (found[0] < 10 or 100 * found[4] > 20 * found[0])
        assert row["kept"] == (not row["base_failed"]) and row["score"] == 0


def test_unseen_documents_are_told_apart(spark, tmp_path):
    good = [prose(i, 120) for i in range(300)]
    bad = [re.sub(r"\d+", "$$$ ###", prose(1000 + i, 120)).upper() for i in range(100)]
    labels = [(i, 1, 0) for i in range(150)] + [(i, 0, 0) for i in range(300, 320)] + [(None, 1, 0), (5, None, None)]
    stored(spark.createDataFrame([(*r, "x") for r in labels], LABELS + ", text string"), tmp_path, "labels")
    kept = {r["doc_id"]: r["kept"] for r in quality_report(spark, stored(documents(spark, good + bad), tmp_path)).collect()}
    assert sum(kept[i] for i in range(150, 300)) >= 145
    assert not any(kept[i] for i in range(320, 400))


def test_no_documents(spark):
    assert judged(documents(spark, []), spark.createDataFrame([], LABELS)).collect() == []
