"""Literals for Spark SQL expression strings."""

from __future__ import annotations


def double_literal(value: float) -> str:
    """A Spark SQL double literal that reads back as exactly ``value``.

    ``repr`` gives the shortest text that round-trips; an exponent is added
    when missing, because a plain ``2.5`` would be read as a decimal.
    """
    text = repr(float(value))
    if "e" not in text and "inf" not in text and "nan" not in text:
        text += "e0"
    return f"({text})"
