"""Repeated passages: equals a brute-force search, whatever the packs and ranges."""

from __future__ import annotations

import hashlib
import random

import pytest

from shoplake.llm import substring_dedup
from tests.llm.rows import documents, prose, stored


def brute_force(texts: list[str | None], window: int) -> list[tuple[int, int, int, str]]:
    seen, result = set(), []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = set()
        for start in range(len(words) - window + 1):
            run = tuple(words[start : start + window])
            if run in seen:
                covered.update(range(start, start + window))
            seen.add(run)
        kept = b" ".join(w for j, w in enumerate(words) if j not in covered)
        result.append((i, len(words), len(covered), hashlib.sha256(kept).hexdigest()))
    return result


def texts_with_repeats() -> list[str | None]:
    rng = random.Random(3)
    passages = [prose(900 + i, 60) for i in range(5)]
    texts: list[str | None] = []
    for i in range(150):
        parts = [prose(i, rng.randrange(60)), rng.choice([*passages, ""]), prose(1000 + i, rng.randrange(30))]
        texts.append("\n".join(parts))
    same = "so it goes " * 30
    return texts + texts[:20] + [None, "", prose(0, 19), passages[0] * 3, same, same, "a\x0bb c " * 25]


@pytest.mark.parametrize("pack_bytes", [200, 8 << 20])
def test_report_equals_brute_force(spark, tmp_path, monkeypatch, pack_bytes):
    monkeypatch.setattr(substring_dedup, "PACK_BYTES", pack_bytes)
    texts = texts_with_repeats()
    base = stored(documents(spark, texts).repartition(5), tmp_path)
    rows = sorted(map(tuple, substring_dedup.repeat_report(spark, base).collect()))
    assert rows == brute_force(texts, 20)


def test_repeated_and_missing_ids(spark):
    long = prose(1, 40)
    rows = [(1, long), (1, long), (2, long), (2, "other"), (None, long), (3, long), (-5, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in substring_dedup.remove_repeats(df).collect())
    assert found == [(-5, 0, 0), (0, 40, 0), (1, 40, 0), (1, 40, 0), (2, 1, 0), (2, 40, 0), (3, 40, 40)]


def test_empty_table(spark, tmp_path):
    assert substring_dedup.repeat_report(spark, stored(documents(spark, []), tmp_path)).count() == 0
