"""Small tables and plain-Python models that the tests of text operators share."""

from __future__ import annotations

import re

PLAIN_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def documents(spark, rows, extra: str = ""):
    """(doc_id, text) rows as a DataFrame, with more columns if ``extra`` declares them."""
    return spark.createDataFrame(rows, "doc_id long, text string" + extra)


def odd_texts() -> list[str | None]:
    """Made up for tests: missing, blank, non-ASCII, control characters, one very long text."""
    return [None, "", " \n\t ", "a", "É é ß 日本語 😀", "x\x1c\x85\xa0y", "Tab\tand\r\nbreaks\n\n", "word " * 30_000]
