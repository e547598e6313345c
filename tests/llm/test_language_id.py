"""Language identification: held-out accuracy, a brute-force model, rejection, odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from shoplake.llm import language_id
from tests.llm.rows import documents, stored

# Made-up syllables: two invented languages.
SYLLABLES = {"xa": ["ba", "do", "ki", "lu"], "xb": ["bo", "da", "ku", "li", "é"]}


def text(lang: str, seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark, tmp_path):
    langs = ["xa", "xb"] * 150
    texts = [text(lang, i, 5 + i % 40) for i, lang in enumerate(langs)] + [None, "", "123 !!", "\U0001f642", "\x00\x01", "д" * 500]
    base = stored(documents(spark, texts, lang=langs + [None] * 6), tmp_path)
    rows = {r.doc_id: r for r in language_id.language_report(spark, base).collect()}
    assert len(rows) == len(texts)
    unseen = [rows[i].lang_pred == lang for i, lang in enumerate(langs) if rows[i].held_out]
    assert len(unseen) > 40 and np.mean(unseen) > 0.97
    assert not any(rows[i].rejected for i in range(300))
    for i in range(300, 305):
        assert (rows[i].lang_pred, rows[i].score, rows[i].rejected) == ("und", 0.0, True)
    assert rows[305].lang_pred in SYLLABLES and rows[305].rejected
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_few_labels_do_not_reject_unseen_texts(spark):
    """Made-up words of random letters: a model knows the few texts that it has counted far better than others."""

    def varied(seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghijklmnopqrst", k=5)) for _ in range(150))

    models = language_id.train(documents(spark, [varied(i) for i in range(8)], lang=["xc"] * 8))
    assert not models.identify([varied(100 + i) for i in range(20)])["rejected"].any()


def test_no_labels(spark, tmp_path):
    base = stored(documents(spark, ["some text"], lang=[None]), tmp_path)
    assert language_id.language_report(spark, base).first().lang_pred == "und"
    assert language_id.language_report(spark, stored(documents(spark, []), tmp_path)).count() == 0


def brute_force(train: str, history: str, last: str) -> float:
    """Interpolated Kneser-Ney probability of ``last`` after ``history``, written out with dictionaries."""
    order = language_id.ORDER
    padded = "\x01" * (order - 1) + train
    tables = {order: Counter(padded[i - order + 1 : i + 1] for i in range(order - 1, len(padded)))}
    for n in range(order - 1, 0, -1):
        tables[n] = Counter(gram[1:] for gram in tables[n + 1])
    p = 2.0**-16
    for n in range(1, order + 1):
        once, twice = (sum(v == k for v in tables[n].values()) for k in (1, 2))
        discount = min(0.9, max(0.1, once / max(once + 2 * twice, 1)))
        context = history[len(history) - n + 1 :]
        after = {g: v for g, v in tables[n].items() if g[:-1] == context}
        if total := sum(after.values()):
            p = max(after.get(context + last, 0) - discount, 0) / total + discount * len(after) / total * p
    return p


@pytest.mark.parametrize("sample", ["badoki lu", "kiki zz ba", "b"])
def test_model_equals_brute_force(sample):
    train = text("xa", 1, 60)
    codes, _ = language_id.text_codes([train])
    keys, n = np.unique(language_id.ngram_keys(codes, language_id.ORDER)[codes != language_id.EDGE], return_counts=True)
    models = language_id._kneser_ney([pd.DataFrame({"key": keys, "n": n})], ["xa"])
    bits, lengths = models.bits([sample])
    padded = "\x01" * 3 + sample
    expected = -sum(math.log2(brute_force(train, padded[:i], padded[i])) for i in range(3, len(padded))) / len(sample)
    assert lengths[0] == len(sample)
    assert bits[0, 0] == pytest.approx(expected, rel=1e-4)


def test_blocks_do_not_change_scores(monkeypatch):
    texts = [text("xa", i, i * 7 % 50) for i in range(30)] + [""]
    codes, _ = language_id.text_codes(texts)
    keys, n = np.unique(language_id.ngram_keys(codes, language_id.ORDER)[codes != language_id.EDGE], return_counts=True)
    models = language_id._kneser_ney([pd.DataFrame({"key": keys, "n": n})], ["xa"])
    whole, _ = models.bits(texts)
    monkeypatch.setattr(language_id, "BLOCK_CHARS", 17)
    assert models.bits(texts)[0] == pytest.approx(whole)


def test_every_labelled_document_is_learnt(spark):
    # Each text has a letter that no other text has.
    letters = range(0x4E00, 0x4E00 + 3000)
    models = language_id.train(documents(spark, [f"word {chr(c)}" for c in letters], lang=["xa"] * len(letters)))
    assert set(letters) <= set(models.levels[0].keys.tolist())
