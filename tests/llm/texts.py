"""Small texts for tests, all of them made up."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"

# odd texts: null, empty, spaces only, one word, other white space, several scripts, control characters
ODD = [None, "", " \n\t ", "word", "a b  c\x1fd \x85 e", "ß É 你好 \U0001f600 Ünïcode", "x\x00y", "\r\n line \r\n line \r\n"]


def sentence(rng: random.Random, words: int) -> str:
    """Words of random syllables with a full stop now and then."""
    parts = ["ba", "ko", "ri", "tu", "mel", "san", "dor", "vi"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(made))


def rows(texts: list[str | None]) -> list[tuple]:
    """Document rows with ids from 0, every third without a source."""
    return [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
