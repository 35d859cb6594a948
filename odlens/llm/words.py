"""The definition of a word that the text operators share."""

from __future__ import annotations

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; none for a null text."""
    return text.encode().split() if text else []
