"""Token counts equal the tokenizer's own on whole texts, however they are cut."""

from __future__ import annotations

import os
import random

import pytest

from shoplake.llm import token_counts
from tests.llm.rows import documents, prose, stored

PIECES = ["<|endoftext|>", "<|startoftext|>", "  \n\n ", "it's ", "é", "́", "!!!???", "a" * 90, "123 ", "　", " ", "\x1c", "ß", "中文", "🙂"]


@pytest.fixture(scope="module")
def spec() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def odd_text(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(PIECES) if rng.random() < 0.5 else prose(rng.randrange(99), 3) for _ in range(rng.randrange(50)))


def test_chunks_and_words_equal_whole_texts(spec):
    tokenizer = token_counts.load_tokenizer(spec)
    short = token_counts.ShortTexts(tokenizer)
    assert short.drops_space
    for seed in range(300):
        text = odd_text(seed)
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        assert short.count([text]) == [whole]
        for chunk, overlap in ((5, 1), (40, 4), (200, 16)):
            assert token_counts.count_in_chunks(tokenizer, text, chunk, overlap) == whole


def test_report(spark, tmp_path, spec):
    texts = [None, "", " ", prose(1, 12_000), "x" * 70_000, odd_text(5), odd_text(5)]
    rows = {r.doc_id: r for r in token_counts.token_report(spark, stored(documents(spark, texts), tmp_path)).collect()}
    tokenizer = token_counts.load_tokenizer(spec)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert tuple(rows[i]) == (i, len((text or "").encode()), n, n > 2048)
    assert token_counts.token_report(spark, stored(documents(spark, []), tmp_path)).count() == 0
