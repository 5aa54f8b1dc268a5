"""Encode whole texts through a bounded cache of their pieces.

Byte-level BPE never merges across the words of its split pattern.  A single
space or line break between visible characters always separates two words, and
so does the place between a letter or digit and a full stop or comma.  A text
is cut there first; most pieces are words already, the others are split, and
each distinct piece is encoded only once.  Many texts are encoded at once:
Arrow cuts them and finds their distinct pieces, so that only those become
Python strings.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import regex

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level BPE splits a text before merging."""

MOST_PIECES = 1_000_000
"""Bound of the cache; a full cache starts anew."""

_CUT = "\0"
"""Marks where a text is cut; a text that holds this character stays whole."""

_SIGN_AFTER_WORD = re.compile(r"[.,](?<=[^\W_].)")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\n "]
_WORDS = regex.compile(SPLIT_PATTERN)


def byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in the vocabulary file: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _marked(text: str) -> str:
    """The text with a mark wherever it is cut."""
    text = _SIGN_AFTER_WORD.sub(_CUT + r"\g<0>", text)
    if "  " in text or "\n\n" in text or " \n" in text or "\n " in text or any(space in text for space in _OTHER_SPACES):
        return _BETWEEN.sub(_CUT + " ", text)
    return text.replace(" ", _CUT + " ").replace("\n", _CUT + "\n")


class PieceEncoder:
    """Encode texts to little-endian 32-bit ids.

    ``encode_words`` gives the ids, as bytes, of each of some words of the split
    pattern.  ``special`` maps strings that stand for one id of their own,
    wherever they occur, to that id.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], special: dict[str, int]) -> None:
        self.encode_words = encode_words
        self.pieces: dict[str, bytes] = {}
        self.special = {text: struct.pack("<I", token) for text, token in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text."""
        parts = [self.cut.split(text) if any(s in text for s in self.special) else [text] for text in texts]
        if all(len(own) == 1 for own in parts):
            return self._plain(texts)
        plain = iter(self._plain([part for own in parts for part in own[::2]]))
        return [b"".join([self.special[part] if i % 2 else next(plain) for i, part in enumerate(own)]) for own in parts]

    def _plain(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of texts without special strings."""
        whole = {i: text for i, text in enumerate(texts) if _CUT in text}
        cut = pc.split_pattern(pa.array(["" if i in whole else _marked(text) for i, text in enumerate(texts)], pa.string()), _CUT)
        pieces = cut.flatten().dictionary_encode()
        ids = pa.array(self._known(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(pieces.indices)
        found = pc.binary_join(pa.ListArray.from_arrays(cut.offsets, ids), b"").to_pylist()
        if whole:
            for i, encoded in zip(whole, self._new(list(whole.values())), strict=True):
                found[i] = encoded
        return found

    def _known(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces, from the cache where it has them."""
        found = list(map(self.pieces.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if len(self.pieces) + len(missing) > MOST_PIECES:
            self.pieces.clear()
        for i, ids in zip(missing, self._new([pieces[i] for i in missing]), strict=True):
            found[i] = self.pieces[pieces[i]] = ids
        return found

    def _new(self, pieces: list[str]) -> list[bytes]:
        several = {piece: _WORDS.findall(piece) for piece in pieces if not piece.removeprefix(" ").isalpha()}
        words = [piece for piece in pieces if piece not in several] if several else pieces
        single = iter(self.encode_words(words))
        words = list(dict.fromkeys(chain.from_iterable(several.values())))
        ids = dict(zip(words, self.encode_words(words), strict=True))
        return [b"".join([ids[word] for word in several[piece]]) if piece in several else next(single) for piece in pieces]
