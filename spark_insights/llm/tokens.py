"""Exact tokenisation with public vocabulary files, fast where words repeat.

A text is cut where every such tokenizer cuts too, at white space and between a letter
and a full stop or comma. Each distinct piece is encoded by the tokenizer library once per
worker process; the text's result is put together from its pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

#: Unicode's white-space characters, as a regular-expression class.
SPACES = r"\t-\r \x85\xa0  -     　"
#: Pieces with the white space before them, for byte-level vocabularies.
SPACED = re.compile(f"[{SPACES}]*(?:[^\\W_]+(?=[.,])|[^{SPACES}]+)|[{SPACES}]+")
#: A piece that is cut once more, between a letter or digit and a full stop or comma.
STOPPED = re.compile(r"([^\W_]+)([.,].*)", re.DOTALL)
#: Latin letters, each a single code point in composed text.
LATIN = re.compile("[A-Za-zªµºÀ-ÖØ-öø-ɏ]+")
#: Control characters that Python takes for white space and the tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: Pieces remembered per process, about 200 bytes each, and the longest that is worth remembering.
MOST_PIECES, LONGEST_PIECE = 1_000_000, 64


class Pieces(dict):
    """Value of each piece's token ids, computed when first asked for."""

    def __init__(self, tokenizer_json: str, value: Callable[[list[int]], object]):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.value = Tokenizer.from_str(tokenizer_json), value
        self.model, self.lower_cases = self.tokenizer.model, self.tokenizer.normalizer is not None

    def _ids(self, piece: str) -> list[int]:
        word = piece[1:] if piece[0] == " " else piece
        if LATIN.fullmatch(word) and (not self.lower_cases or word == word.lower()):
            # a word of letters is one unit of the model, with the space before it
            signs = piece if piece.isascii() and word is piece else piece.encode().decode("latin-1").translate(BYTE_SIGNS)
            return [t.id for t in self.model.tokenize(signs)]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def __missing__(self, piece: str):
        stopped = STOPPED.fullmatch(piece)
        result = self[stopped[1]] + self[stopped[2]] if stopped else self.value(self._ids(piece))
        if len(piece) <= LONGEST_PIECE:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = result
        return result


def _little_endian(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


@lru_cache(maxsize=2)
def _lengths(tokenizer_json: str) -> Pieces:
    return Pieces(tokenizer_json, len)


@lru_cache(maxsize=2)
def _bytes(tokenizer_json: str) -> Pieces:
    return Pieces(tokenizer_json, _little_endian)


def token_counter(tokenizer_json: str) -> Callable[[str], int]:
    """A function from a text to its number of tokens under a byte-level vocabulary."""
    count = _lengths(tokenizer_json).__getitem__
    return lambda text: sum(map(count, SPACED.findall(text)))


def token_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, 4 little-endian bytes each, under a lower-casing vocabulary that drops white space."""
    pieces = _bytes(tokenizer_json)
    special = re.compile("|".join(re.escape(t["content"].lower()) for t in json.loads(tokenizer_json).get("added_tokens") or []) or r"(?!)")

    def encode(text: str) -> bytes:
        lowered = text.lower()
        # Python lower-cases these two letters by their neighbours or into two, and the tokenizer looks for special strings before it
        # lower-cases; such texts go to it whole
        if "Σ" in text or "İ" in text or special.search(lowered):
            return pieces.value(pieces.tokenizer.encode(text, add_special_tokens=False).ids)
        cut = re.findall(f"[^{SPACES}]+", lowered) if any(c in text for c in SEPARATORS) else lowered.split()
        return b"".join(map(pieces.__getitem__, cut))

    return encode


def read_tokenizer(folder: str | None, name: str) -> str:
    """The tokenizer file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
