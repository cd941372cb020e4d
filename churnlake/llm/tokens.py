"""Token ids of whole texts, looked up word by word."""

from __future__ import annotations

import os
from array import array

from tokenizers import Tokenizer

KEPT_WORDS = 500_000
KEPT_WORD_CHARS = 64
ENDINGS = ".,;:!?"


class WordTokenizer(dict):
    """Encodes texts with a tokenizer that never joins tokens across white space.

    The tokenizer must also ignore case and keep letters apart from punctuation. The ids of
    a text are then those of its words one after the other, so words seen before need no
    second encoding. They are kept here; ``KEPT_WORDS`` bounds the memory of each worker and
    does not change any result.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.normalise = self.tokenizer.normalizer.normalize_str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        # How the model writes the Latin letters beyond a-z.
        self.letters = {code: self.split(chr(code))[0][0] for code in range(0xC0, 0x100) if chr(code).isalpha()}

    def ids(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers; null counts as empty."""
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(ENDINGS)
        if stem.isalpha() and (stem.isascii() or "\xc0" <= max(stem) <= "\xff" and not {"\xaa", "\xb5", "\xba"} & {*stem}):
            ids = array("I", [token.id for token in self.merge(stem.lower().translate(self.letters))]).tobytes()
            if stem != word:
                ids += self[word[len(stem):]]
        elif "<|" in word:  # may hold a special token, which only the whole tokenizer knows
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            parts = self.split(self.normalise(word))
            ids = array("I", [token.id for part, _ in parts for token in self.merge(part)]).tobytes()
        if len(word) <= KEPT_WORD_CHARS:
            self[word] = ids
        return ids


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
