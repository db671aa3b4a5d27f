"""DuckDB statements that state what some jobs return, used to test them.

Each file is named for what it computes and reads the input tables as views of
the same names.  Exact half-up rounding of a mean is written with integer
arithmetic on ten-decimal units because DuckDB divides decimals in floating
point.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of ``<name>.sql`` with each ``{{other}}`` replaced by ``(<other>.sql)``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    while "{{" in text:
        start = text.index("{{")
        stop = text.index("}}", start)
        inner = text[start + 2 : stop].strip()
        text = text[:start] + "(\n" + statement(inner) + "\n)" + text[stop + 2 :]
    return text
