"""Made-up texts for the tests: every odd case that an operator must take."""

from __future__ import annotations

import random
import re

WORDS = "river stone light market window garden paper silver morning teacher bottle engine forest island letter".split()


def prose(seed: int, n: int, words=WORDS) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(60)) * (draw.random() < 0.4) for _ in range(n))


LONG = prose(1, 300)
ODD_TEXTS = [
    LONG, LONG, LONG.upper(), LONG + " tail", prose(2, 300), None, "", " \n\t ", "one", "one two", "One  two\n", "é ñ ß 字 😀 x",
    "line\n" * 40, "word " * 60, prose(3, 6000), "a" * 30000, "\x00 \x1c odd\x0b\x0cspaces\r\n", "1 2 3", "x y",
]


def documents(spark, texts=ODD_TEXTS, **more):
    """A table of texts with ids from 0, more columns whose names could clash, and a few NULLs in them."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, n long, words string, rank int"
    rows = [
        (i, x, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 2}", len(x or ""), None, "w", i) for i, x in enumerate(texts)
    ]
    return spark.createDataFrame(rows, schema)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
