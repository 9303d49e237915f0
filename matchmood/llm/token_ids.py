"""Token ids of whole texts by a byte-level BPE tokenizer file, much faster than one call a text.

Byte-level BPE never merges across a change from other characters to a space, so a text may be cut there and its
parts encoded apart.  Most parts are words seen before; their ids are remembered while there is room.  Texts that hold
one of the tokenizer's added tokens, such as an end-of-text mark, are left to the tokenizer itself.
"""

from __future__ import annotations

import re
from array import array

import regex

from matchmood.llm.memory import remembered

#: A process remembers the ids of at most twice as many parts: those seen lately, and those seen before them.
KEPT_PARTS = 200_000
#: White space followed by a space: only there the cut before a space isn't safe.
DOUBLE = re.compile(r"[\s᠎] ")
SAFE_CUT = re.compile(r"(?<![\s᠎]) ")
#: Commas and full stops begin a piece too, unless another sign or a blank stands before one.
SIGN_BEFORE_MARK = re.compile(r"[\W_][,.]")
#: Line breaks stand alone, unless another blank is next to one.
BLANK_AT_BREAK = re.compile(r"[\s\u180e]\n|\n[\s\u180e]")
#: Marks where a text is cut.
CUT = "\0"
#: Byte-level BPE's own cut into words, numbers, signs and blanks; used for Latin text, on whose letters all
#: versions of Unicode agree.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LATIN = re.compile(r"[\n\x20-\x7e\xa1-\u024f]*")


class TokenIds(dict):
    """Maps a part of a text to its ids, as little-endian 32-bit bytes."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        signs = sorted(ByteLevel.alphabet())  # printable bytes stand for themselves, in order the others for the rest
        own, others = [c for c in signs if ord(c) < 256], [c for c in signs if ord(c) >= 256]
        self.signs = {ord(c): c for c in own} | dict(zip([b for b in range(256) if chr(b) not in own], others))
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.model = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.space = self.signs[ord(" ")]

    def ids_of(self, signs: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(signs)]).tobytes()

    def encode(self, part: str) -> bytes:
        found = []
        plain = LATIN.fullmatch(part)
        pieces = PIECES.findall(part) if plain else self.tokenizer.pre_tokenizer.pre_tokenize_str(part)
        keep = plain and len(pieces) > 1  # a part of one piece is remembered as a part
        for piece in pieces:
            key = piece if plain else piece[0]
            ids = self.pieces.get(key) if plain else None
            if ids is None:
                signs = key.encode().decode("latin-1").translate(self.signs) if plain else key
                ids = self.ids_of(signs)
                if keep:
                    if len(self.pieces) >= KEPT_PARTS:
                        self.pieces.clear()
                    self.pieces[key] = ids
            found.append(ids)
        return b"".join(found)

    def __missing__(self, part: str) -> bytes:
        if len(self) >= KEPT_PARTS:  # parts that are used again come back from ``before``; the others are forgotten next time
            self.before = dict(self)
            self.clear()
        ids = self.before.get(part)
        if ids is None:
            word = part[1:]
            if part[:1] == " " and word.isalpha() and LATIN.fullmatch(word):  # one piece, which needs no search
                ids = self.ids_of(self.space + (word if word.isascii() else word.encode().decode("latin-1").translate(self.signs)))
            else:
                ids = self.encode(part)
        self[part] = ids
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a whole text; none for an empty one."""
        if not text:
            return b""
        if self.added.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if CUT in text:
            return self.encode(text)
        parts = SAFE_CUT.sub(CUT + " ", text) if DOUBLE.search(text) else text.replace(" ", CUT + " ")
        if not SIGN_BEFORE_MARK.search(text):
            parts = parts.replace(",", CUT + ",").replace(".", CUT + ".")
        if not BLANK_AT_BREAK.search(text):
            parts = parts.replace("\n", f"{CUT}\n{CUT}")
        return b"".join(map(self.__getitem__, parts.split(CUT)))


def token_ids(tokenizer_file: str) -> TokenIds:
    """The encoder of a tokenizer file, kept while the process has no other work."""
    return remembered(("token ids", tokenizer_file), lambda: TokenIds(tokenizer_file))
