"""The bigram model equals one written out with dictionaries, and odd rows have defined scores."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest

from shoplake.llm import lm_scoring
from tests.llm.rows import documents, prose, stored


def brute_force(train: list[str]):
    """Functions for the add-one unigram and the smoothed bigram log10 probability of a text."""
    pairs, words = Counter(), Counter()
    for text in train:
        tokens = ["<s>", *text.lower().split(), "</s>"]
        words.update(tokens[1:])
        pairs.update(zip(tokens, tokens[1:], strict=False))
    follows = Counter(w for _, w in pairs)
    total, kinds = Counter(), defaultdict(Counter)
    for (v, _), n in pairs.items():
        total[v] += n
        kinds[v][min(n, 3)] += 1

    def off(counts: Counter) -> list[float]:
        return list(lm_scoring.discounts([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]))

    d2, d1 = off(pairs), off(follows)
    rest = sum(d1[min(n, 3)] for n in follows.values()) / len(pairs)

    def p1(w: str) -> float:
        return max(follows[w] - d1[min(follows[w], 3)], 0) / len(pairs) + rest / (len(words) + 1)

    def p2(v: str, w: str) -> float:
        if not total[v]:
            return p1(w)
        n = pairs[v, w]
        return max(n - d2[min(n, 3)], 0) / total[v] + sum(d2[k] * c for k, c in kinds[v].items()) / total[v] * p1(w)

    def scores(text: str) -> tuple[float, float, int]:
        tokens = ["<s>", *text.lower().split(), "</s>"]
        base = sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in tokens[1:])
        return base, sum(math.log10(p2(v, w)) for v, w in zip(tokens, tokens[1:], strict=False)), sum(words[w] > 0 for w in tokens[1:])

    assert sum(p2("<s>", w) for w in [*words, "?"]) == pytest.approx(1)
    return scores, words.total()


def test_scores_equal_brute_force(spark, tmp_path):
    texts = [prose(i % 90, 5 + i % 30).title() for i in range(200)] + ["", None, " \n", "never seen", "the " * 3000]
    rows = {r.doc_id: r for r in lm_scoring.score_report(spark, stored(documents(spark, texts), tmp_path)).collect()}
    assert len(rows) == len(texts)
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in rows}
    scores, total = brute_force([t or "" for i, t in enumerate(texts) if not out[i]])
    for i, text in enumerate(texts):
        base, score, known = scores(text or "")
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known) == (out[i], len((text or "").split()) + 1, known)
        assert rows[i].train_tokens == total
        assert (rows[i].base_score, rows[i].score) == (pytest.approx(base), pytest.approx(score))
    unseen = [i for i in rows if out[i] and i < 200]
    assert sum(rows[i].score for i in unseen) > sum(rows[i].base_score for i in unseen)


def test_empty_table(spark, tmp_path):
    assert lm_scoring.score_report(spark, stored(documents(spark, []), tmp_path)).count() == 0
