"""Token ids of whole texts with a tokenizer file, each distinct word encoded once.

White space always ends a token's word in the supported tokenizers, so a text's
ids are those of its words, each with the white space before it, in a row. Tasks
remember the ids of words they have met, which saves most of the encoding.
"""

from __future__ import annotations

import gc
import re
from array import array
from functools import lru_cache

#: Unicode white space, as the tokenizers' own split patterns use it.
SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
_UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Texts without any of these have single blanks and line feeds only, which are faster to cut at.
_UNEVEN = (*(c for c in SPACE if c not in " \n"), "  ", " \n", "\n ", "\n\n", *"\0\x1c\x1d\x1e\x1f")
#: A Latin word after at most one white space and before at most one punctuation mark. Split patterns
#: cut it in these places only, so the tokenizer's model can encode the word directly.
_PLAIN = re.compile("([ \n]?)([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([,.;:!?]?)")
KEPT_UNITS = 400_000
LONGEST_KEPT = 64


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; special tokens in a text are plain text.

    As a dictionary it holds the ids of words met so far, and finds those of others when asked.
    """

    def __init__(self, path: str, kept: int = KEPT_UNITS):
        from tokenizers import Tokenizer
        super().__init__()
        self.kept = kept
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        normalizer, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.space = split(" a")[0][0][:-1]
        self.letters = {ord(c): split(c)[0][0] for c in map(chr, range(192, 592)) if c not in "×÷"}

    def __missing__(self, unit: str) -> bytes:
        plain = _PLAIN.fullmatch(unit)
        if plain:
            before, word, after = plain.groups()
            word = word.lower() if self.lowers else word
            word = word if word.isascii() else word.translate(self.letters)
            ids = array("I", [t.id for t in self.tokenize(self.space + word if before == " " else word)]).tobytes()
            ids = (self["\n"] if before == "\n" else b"") + ids + (self[after] if after else b"")
        else:
            ids = array("I", self.tokenizer.encode(unit, add_special_tokens=False).ids).tobytes()
        if len(unit) <= LONGEST_KEPT:
            self[unit] = ids
        return ids

    def units(self, text: str) -> list[str]:
        """The text cut before every run of white space, or at it if the tokenizer ignores white space."""
        if any(map(text.__contains__, _UNEVEN)):
            return _UNITS.findall(text)
        if not self.space:
            return text.split()
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text, four bytes each; none for a null text."""
        if len(self) > self.kept:
            self.clear()
        gc.disable()  # millions of short-lived strings and no cycles
        try:
            return [b"".join(map(self.__getitem__, self.units(t))) if t else b"" for t in texts]
        finally:
            gc.enable()


@lru_cache(maxsize=2)
def encoder(path: str, kept: int = KEPT_UNITS) -> TextEncoder:
    """The encoder of a tokenizer file, shared by the tasks of one Python worker, which remembers ``kept`` words."""
    import os
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path, kept)
