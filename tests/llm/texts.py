"""Texts made up for the tests, with odd rows and columns whose names clash with those of the operators."""

from __future__ import annotations

import random

WORDS = "the a river stone Äpfel naïve über 42 don't e-mail lamp green of and in quiet wind x".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_documents(seed: int = 3) -> list[tuple]:
    """(doc_id, text, row, kept, n): copies, near copies, nulls, blanks, short and long texts, a repeated row."""
    rng = random.Random(seed)
    base = [prose(rng, n) for n in (60, 90, 120, 40)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", "é", "É", "1234 !!", prose(rng, 6000)]
    for text in base:
        words = text.split(" ")
        texts += [text, text.upper(), text + " ", text.replace(" ", "\n")]
        for changes in (1, 2, 3, 5, 9):
            changed = list(words)
            for at in rng.sample(range(len(words)), changes):
                changed[at] = "changed"
            texts.append(" ".join(changed))
        texts.append(" ".join(words[: len(words) * 9 // 10]))
    rows = [(i * 7 % 101, t, "row", True, None) for i, t in enumerate(texts)]
    return [*rows, rows[12]]


SCHEMA = "doc_id long, text string, row string, kept boolean, n int"


def lower(text: str | None) -> str:
    """A-Z as a-z and nothing else."""
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
