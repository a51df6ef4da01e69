"""Token ids of whole texts, put together from the ids of their words.

Byte-level BPE first splits a text with a pattern of which no match crosses
a single space between two visible characters, apart from starting with it.
Such a space is therefore always a token boundary, and the ids of a text
are the ids of the pieces between those spaces, in order. Words repeat, so
most pieces come from a table of known ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: Pieces in each of the two tables of one Python worker, if not told otherwise; bounds its memory.
KNOWN_PIECES = 300_000
#: Longer pieces are encoded each time they occur.
LONGEST_KNOWN = 60

_BEFORE_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")


class PieceEncoder:
    """Encodes texts through ``encode``, a function from pieces to packed ids.

    ``specials`` are the texts of added tokens, which may hold spaces and
    are matched before anything else; a text that holds one goes to
    ``encode`` as a whole. ``encode_words``, if given, is a faster way to the ids
    of words that each follow a space.

    Known pieces live in a recent and an older table. When the recent one is
    full it becomes the older one, and pieces found there move back, so
    common words stay known while rare ones are forgotten.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], specials: tuple[str, ...] = (),
        encode_words: Callable[[list[str]], list[bytes]] | None = None, known_pieces: int = KNOWN_PIECES,
    ):
        self._encode = encode
        self._encode_words = encode_words or (lambda words: encode([" " + w for w in words]))
        self._specials = specials
        self._known_pieces = known_pieces
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        unknown = words.difference(self._older)
        self._recent.update({word: self._older[word] for word in words.difference(unknown)})
        new = [word for word in unknown if 0 < len(word) <= LONGEST_KNOWN and word == word.strip()]
        self._recent.update(zip(new, self._encode_words(new), strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self._recent) > self._known_pieces:
            self._older, self._recent = self._recent, {}
        split = [t.split(" ") for t in texts]
        rest = [words[1:] for words in split]
        self._learn(set().union(*rest).difference(self._recent))
        firsts = self._encode([words[0] for words in split])
        return [self._join(text, words[0], *each) for text, words, *each in zip(texts, split, firsts, rest, strict=True)]

    def _join(self, text: str, first_word: str, first: bytes, rest: list[str]) -> bytes:
        if any(s in text for s in self._specials):
            return self._encode([text])[0]
        try:
            if rest and not first_word or first_word[-1:].isspace():
                raise KeyError(first_word)
            return first + b"".join(map(self._recent.__getitem__, rest))
        except KeyError:  # white space beside a space, or a very long word
            return b"".join(self._encode(_BEFORE_SINGLE_SPACE.split(text)))
