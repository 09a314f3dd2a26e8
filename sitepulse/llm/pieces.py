"""SentencePiece encoding and decoding of whole documents.

A byte-pair model merges neighbouring pieces in order of score. Instead of
replaying every merge, the encoder walks a text from left to right:

* an Aho-Corasick automaton finds the longest piece that starts at each position;
* a piece may follow the piece before it only if merging the two pieces' text
  from single characters gives back exactly those two pieces;
* if it may not, the next shorter piece is tried; if none is left, the walk goes
  back one piece and marks the position as failed in a bit field, so no position
  is tried twice.

A sequence whose neighbours are all compatible is the one that the merges give,
so the ids equal the SentencePiece library's. No piece spans the start of a word,
so words are encoded on their own and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from sitepulse.llm.batches import add_columns, map_rows, read_documents
from sitepulse.llm.remembered import Remembered

SPACE = "▁"  # stands for a space in pieces
REMEMBERED_WORDS = 1_000_000


class PieceEncoder:
    """Encodes text as the SentencePiece library does with the same byte-pair model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = {i for i in range(self.library.vocab_size())
                   if self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)}
        self.ids = {self.library.id_to_piece(i): i for i in range(self.library.vocab_size()) if i not in special}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)
                        for piece in self.ids}
        spans_words = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.words = re.compile(".+" if spans_words else f"{SPACE}+[^{SPACE}]*", re.DOTALL)
        self.joined = {pair for piece in self.ids for pair in zip(piece, piece[1:], strict=False)}
        self.after = Remembered(lambda before: Remembered(lambda piece: self.follows(before, piece), len(self.ids)),
                                 len(self.ids))

    def merged(self, text: str) -> list[str]:
        """The pieces that merging gives: best score first, then leftmost."""
        parts = list(text)
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves the boundary between two neighbouring pieces."""
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def known_run(self, text: str) -> list[int]:
        """Ids of a text whose characters all are pieces."""
        size = len(text)
        longest = [""] * size
        for end, piece in self.automaton.iter(text):
            longest[end - len(piece) + 1] = piece  # ends rise, so the longest comes last
        failed = bytearray(size // 8 + 1)
        chosen: list[str] = []
        at, piece, after = 0, longest[0], self.after[""]
        while at < size:
            while piece:
                if after[piece]:
                    end = at + len(piece)
                    if not failed[end >> 3] >> (end & 7) & 1:
                        break
                piece = self.shorter[piece]
            if piece:
                chosen.append(piece)
                at, after = end, self.after[piece]
                piece = longest[at] if at < size else ""
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = chosen.pop()
                at, after = at - len(piece), self.after[chosen[-1] if chosen else ""]
                piece = self.shorter[piece]
        return [self.ids[piece] for piece in chosen]

    def encode_word(self, text: str) -> list[int]:
        """Characters that are no pieces become the pieces of their UTF-8 bytes."""
        if self.characters.issuperset(text):
            return self.known_run(text)
        out: list[int] = []
        start = 0
        for at, character in enumerate(text):
            if character not in self.characters:
                if start < at:
                    out += self.known_run(text[start:at])
                out += [self.byte_ids[byte] for byte in character.encode()]
                start = at + 1
        return out + (self.known_run(text[start:]) if start < len(text) else [])

    def split(self, text: str) -> list[str]:
        return self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for word in self.split(text) for i in self.encode_word(word)]

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


class WordMemory(Remembered):
    """Encodes texts word by word; a word's ids are kept as packed bytes."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__(self.packed, REMEMBERED_WORDS)
        self.encoder = encoder

    def packed(self, word: str) -> bytes:
        if len(word) > 1 and (word[-2], word[-1]) not in self.encoder.joined:
            # no piece holds the last two characters side by side, so the last stands alone
            known = self.get(word[:-1])
            if known:
                return known + array("i", self.encoder.encode_word(word[-1])).tobytes()
        return array("i", self.encoder.encode_word(word)).tobytes()

    def ids(self, text: str) -> list[int]:
        return array("i", b"".join([self[word] for word in self.encoder.split(text)])).tolist()


def read_model(path: str | None = None) -> bytes:
    """The model's bytes; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with two more columns: ``piece_ids`` (array of int) and ``decoded`` text.

    A null text counts as empty: no ids and an empty decoded text. Rows are
    independent, so repeated rows are encoded alike. Columns that already have one of
    the two names are replaced.
    """
    def make():
        encoder = PieceEncoder(model)
        words = WordMemory(encoder)

        def encode(text):
            ids = words.ids(text or "")
            return ids, encoder.decode(ids)
        return encode

    return add_columns(docs, make, "piece_ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document the number of ids, and SHA-256 digests of the ids and of the decoded text.

    The ids are written as decimals joined by commas. Null texts count as empty.
    """
    def make():
        encoder = PieceEncoder(model)
        words = WordMemory(encoder)
        decimal = [str(i) for i in range(encoder.library.vocab_size())]

        def digest(doc_id, text):
            ids = words.ids(text or "")
            written = ",".join([decimal[i] for i in ids])
            return (doc_id, len(ids), hashlib.sha256(written.encode()).hexdigest(),
                    hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
        return digest

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), make,
                    f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; see ``encoding_digests``."""
    return encoding_digests(read_documents(spark, tables_dir), read_model())
