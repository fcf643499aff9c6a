"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary's pieces reads each word once.  At every
position its output links name the pieces that end there, and each is tried as the last piece
of the best split of the text so far.

* In a unigram vocabulary the best split has the highest sum of piece scores.
* In a merge (BPE) vocabulary scores only rank the merges.  There the split of a beginning is
  the one whose neighbouring pieces are all left as they are by the merge rules, and exactly one
  last piece fits.

Both give the ids that the vocabulary's own library gives.  Characters without a piece become
byte pieces where the vocabulary has them, else the unknown piece.  Null texts count as empty
and have no ids.  An empty table gives an empty result; repeated rows get equal ids.
"""

from __future__ import annotations

import re
import struct
import zlib
from functools import cache, lru_cache

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from stockledger.llm.tables import map_columns, read_table, utf8
from stockledger.llm.token_ids import vocabulary_path

SPACE = "▁"  # stands for a space inside pieces
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
MAX_WORDS = 300_000


class PieceEncoder(dict):
    """Maps words, with the spaces before them, to their ids as little-endian integers."""

    def __init__(self, path: str):
        super().__init__()
        # The library reads the vocabulary file and normalizes texts by its rules.
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        self.written: list[bytes] = []
        self.automaton = ahocorasick.Automaton()
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                self.bytes[int(piece[3:5], 16)] = number
                self.written.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
                self.written.append(b" \xe2\x81\x87 " if model.is_unknown(number) else b"")
            else:
                self.ids[piece], self.scores[piece] = number, model.get_score(number)
                self.automaton.add_word(piece, piece)
                self.written.append(piece.replace(SPACE, " ").encode())
        self.automaton.make_automaton()
        # Merge vocabularies score pieces by their rank; unigram scores are log-probabilities.
        self.merges = all(score == int(score) for score in self.scores.values())
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        self.across = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.left_alone = cache(self.is_left_alone)

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges, best first and of equals the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -float("inf")), -i)
                            for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -float("inf"):
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def is_left_alone(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def split(self, word: str) -> list[str]:
        """The word's pieces; a character without a piece stands alone."""
        ends: list[list[str]] = [[] for _ in range(len(word) + 1)]
        for last, piece in self.automaton.iter(word):
            ends[last + 1].append(piece)
        best: list[tuple[float, str] | None] = [(0.0, "")] + [None] * len(word)
        for end in range(1, len(word) + 1):
            char = word[end - 1]
            if char not in self.ids:
                ends[end].append(char)
            for piece in ends[end]:
                before = best[end - len(piece)]
                if before is None:
                    continue
                if self.merges:
                    if not before[1] or self.left_alone(before[1], piece):
                        best[end] = (0.0, piece)
                        break
                else:
                    score = before[0] + self.scores.get(piece, self.unknown_score)
                    if best[end] is None or score > best[end][0]:
                        best[end] = (score, piece)
        pieces, end = [], len(word)
        while end:
            pieces.append(best[end][1])
            end -= len(pieces[-1])
        return pieces[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        ids: list[int] = []
        for piece in self.split(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
            elif not ids or ids[-1] != self.model.unk_id():
                ids.append(self.model.unk_id())
        encoded = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return encoded

    def encode(self, text: str) -> bytes:
        text = self.model.normalize(text)
        words = [text] if self.across and text else WORDS.findall(text)
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        numbers = struct.unpack(f"<{len(ids) // 4}I", ids)
        text = b"".join(map(self.written.__getitem__, numbers)).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's own encoder for ``path``; what it remembers outlives a task."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers) of each document."""

    def encode(ids: list, texts: list[str]) -> dict:
        return {"doc_id": ids, "ids": list(map(piece_encoder(vocabulary).encode, texts))}

    return map_columns(docs.select("doc_id", utf8()), encode, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``text`` of ids that :func:`encode_pieces` made."""

    def decode(ids: list, encoded: list[bytes]) -> dict:
        return {"doc_id": ids, "text": list(map(piece_encoder(vocabulary).decode, encoded))}

    return map_columns(encoded.select("doc_id", "ids"), decode, "doc_id long, text string")


def pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: its number of ids, their checksum, and
    the length and checksum of the decoded text."""
    vocabulary = vocabulary_path("piece_bpe_32k.model")

    def digest(ids: list, texts: list[str]) -> dict:
        encoder = piece_encoder(vocabulary)
        encoded = list(map(encoder.encode, texts))
        decoded = list(map(encoder.decode, encoded))
        return {"doc_id": ids, "n_pieces": [len(e) // 4 for e in encoded],
                "ids_crc32": list(map(zlib.crc32, encoded)), "n_chars": list(map(len, decoded)),
                "same_text": [a == b for a, b in zip(texts, decoded, strict=True)]}

    return map_columns(read_table(spark, data_dir, "documents").select("doc_id", utf8()), digest,
                       "doc_id long, n_pieces long, ids_crc32 long, n_chars long, "
                       "same_text boolean")
