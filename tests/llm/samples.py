"""Made-up documents for the tests, with the odd texts that every operator must take."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_words string, lines string, row bigint"

# Invented texts: white space of several kinds, unusual letters, markup and control characters.
ODD_TEXTS = [
    None, "", " ", "\n", "\n\n \n", "word", "Two\twords", "a b c　d", "é é ﬁ ① ½ ٣٤", "日本語のテキスト。中文文本",
    "tabs\t\tand  spaces   \n  end ", "x" * 3000, "don't it's we'LL I'd  they've", "<|endoftext|> a<|endoftext|>", "<s>hi</s> <unk>",
    "▁a ▁▁ b▁", "nul \x00 and \x1c \x1f \x85 marks", "🙂🙂 👩‍👩‍👧 flags 🇫🇷", "\r\nline\r\nends\r\n", "# * $ % & | < >",
]


def made_texts(n: int, seed: int = 0) -> list[str]:
    """Texts of common words with shared lines, repeated passages and near copies."""
    rng = random.Random(seed)
    words = ["the", "of", "River", "stone", "and", "Light", "old", "garden", "under", "seven", "paths", "élan", "wir", "gehen"]
    lines = [" ".join(rng.choices(words, k=rng.randint(3, 12))) for _ in range(12)]
    out = []
    for _ in range(n):
        own = [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(rng.randint(1, 6))]
        own += rng.sample(lines, rng.randint(0, 4))
        own += own[:1] * rng.randint(0, 2)
        rng.shuffle(own)
        out.append("\n".join(own))
        if rng.random() < 0.3:
            out.append(out[-1].replace("stone", "STONE", 1) + rng.choice(["", " ", " more"]))
    return out


def tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
