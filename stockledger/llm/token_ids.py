"""Token ids of whole texts, computed word by word from a vocabulary file.

Training text repeats its words, and a word that stands between single spaces is
encoded alike wherever it occurs.  So each worker remembers the ids of the words it
has met, and a text becomes a join of remembered byte strings.  Whatever doesn't fit
that rule is encoded by the tokenizer as a whole, so ids always equal the tokenizer's.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# Words, runs of ASCII punctuation and single line breaks: between these, both
# supported split rules always cut, and no normalization joins them.  The apostrophe
# is left out, for it starts contractions.
PARTS = regex.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+|\n(?!\n)")
# What most pieces are: one such word, perhaps with marks behind it.
COMMON = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
INNER_SPACE = regex.compile(r"(?<=\S) (?=\S)")
MAX_WORDS = 300_000


def packed(ids: list[int]) -> bytes:
    """``ids`` as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class NotAlone(Exception):
    """A piece next to more than one white space, whose ids depend on its surroundings."""


def byte_letters() -> dict[int, str]:
    """The letter that a byte-level vocabulary writes for each byte: printable
    Latin-1 characters stand for themselves, the others follow from code 256."""
    table, spare = {}, 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 255 and byte != 173:
            table[byte] = chr(byte)
        else:
            table[byte], spare = chr(spare), spare + 1
    return table


class WordIds(dict):
    """Ids, as little-endian 32-bit integers, of pieces that follow ``before``."""

    def __init__(self, encoder: TextEncoder, before: str):
        super().__init__()
        self.encoder, self.before = encoder, before

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise NotAlone
        if len(self) >= MAX_WORDS:
            self.clear()
        ids = self[piece] = self.encoder.piece_ids(piece, self.before)
        return ids


class TextEncoder:
    """Encodes texts by a ``tokenizers`` vocabulary file, special strings included: as in the
    library, one that stands in a text has its own id."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.special = [token["content"] for token in rules["added_tokens"]]
        # A vocabulary with word ends lower-cases texts and drops white space; one
        # without them joins a single space to the word behind it.
        self.word_ends = bool(rules["model"].get("end_of_word_suffix"))
        self.letters = byte_letters()
        self.tokenize = self.tokenizer.model.tokenize
        self.first = WordIds(self, "")
        self.rest = self.first if self.word_ends else WordIds(self, " ")

    def direct(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def part_ids(self, part: str) -> bytes:
        """Ids of one part as :data:`PARTS` cuts them, perhaps behind a space."""
        if part == "\n" and self.word_ends:
            return b""
        written = part.lower() if self.word_ends else part
        if written[0] == " " and written.isascii() and written[1:].isalpha():
            written = self.letters[32] + written[1:]
        elif not (written.isascii() and written.isalpha()):
            written = written.encode().decode("latin-1").translate(self.letters)
        return packed([token.id for token in self.tokenize(written)])

    def piece_ids(self, piece: str, before: str) -> bytes:
        common = COMMON.fullmatch(piece)
        if common and len(piece) <= 200:
            word, marks = common.groups()
            if not marks:
                return self.part_ids(before + word)
            known = self.rest if before else self.first
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self.part_ids(before + word)
            return ids + self.first[marks]
        parts = PARTS.findall(piece)
        if sum(map(len, parts)) != len(piece) or len(piece) > 200:
            return self.direct(before + piece)
        if len(parts) == 1:
            return self.part_ids(before + piece)
        return self.rest_of(parts[0], before) + b"".join(
            self.first[part] if part != "\n" else self.part_ids(part) for part in parts[1:])

    def rest_of(self, part: str, before: str) -> bytes:
        return (self.rest if before else self.first)[part]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if not text:
            return b""
        if any(map(text.__contains__, self.special)):
            return self.direct(text)
        try:
            start, *others = text.split(" ")
            return self.first[start] + b"".join(map(self.rest.__getitem__, others))
        except NotAlone:
            pass
        # Cut only where one space stands between two words; the pieces may then hold
        # any white space inside, and only the text's own ends lie open.
        start, *others = INNER_SPACE.split(text)
        if not others:
            return self.direct(text)
        before = "" if self.word_ends else " "
        last = others.pop()
        return b"".join([
            self.direct(start), *map(self.rest.__getitem__, others), self.direct(before + last)])


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's own encoder for ``path``; what it remembers outlives a task."""
    return TextEncoder(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
