"""Token ids of texts, encoded once per distinct chunk between single spaces."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: A single space with text on both sides. No merge of a byte-pair tokenizer crosses one.
_GAP = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r"\s |^ | $| \s")
#: Western European letters, then perhaps punctuation: two pieces to any word-splitting tokenizer.
_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#*$%&]*)")
#: Distinct chunks that one task remembers; rarer ones beyond it are encoded again.
REMEMBERED = 800_000


class Remembered(dict):
    """Ids of strings: new ones are encoded when they are first looked up, and kept while there is room."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__({"": b""})
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(self) < REMEMBERED:
            self[text] = ids
        return ids


class ChunkEncoder:
    """Encodes texts with a ``tokenizers`` file, giving the ids of the whole-text call as uint16 or uint32.

    Texts repeat their words, so each chunk's ids are remembered as bytes and joined. Plain
    words go straight to the file's merge model; all other chunks through the whole tokenizer.
    A special token's string in a text gives that token, as in the library's own call.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        #: Byte-level files keep white space, so a chunk inside a text starts with its space.
        self.keeps_space = len(self._ids([" "])[0]) > 0
        self.lowers = self._ids(["A"]) == self._ids(["a"])
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        #: How the tokenizer spells a letter to its model.
        self.spelling = {c: split(chr(c))[0][0] for c in (32, *range(192, 256)) if _WORD.fullmatch(chr(c)) or self.keeps_space}
        self.marks = Remembered(lambda mark: self._ids([mark])[0])
        self.inner = Remembered(lambda chunk: self._chunk(chunk, self.inner, " " if self.keeps_space else ""))
        self.first = Remembered(lambda chunk: self._chunk(chunk, self.first, ""))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, text: str, lead: str) -> bytes:
        """Ids of one piece that the tokenizer does not split, such as a word or its punctuation."""
        spelled = lead + (text.lower() if self.lowers else text)
        if lead or not spelled.isascii():
            spelled = spelled.translate(self.spelling)
        return array(self.dtype.char, [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def _chunk(self, chunk: str, known: Remembered, lead: str) -> bytes:
        """Ids of a chunk with ``lead`` before it."""
        one, two = _WORD.fullmatch(chunk), None
        if not one:
            # a line may end inside a chunk; the word after it has no space before it
            head, line, tail = chunk.partition("\n")
            one, two = _WORD.fullmatch(head), _WORD.fullmatch(tail)
            if not (line and one and two):
                return self._ids([lead + chunk])[0]
        word, end = one.groups()
        if self.lowers:
            word = word.lower()
        ids = self._word(word, lead) if word == chunk else known[word]
        if end:
            ids += self.marks[end]
        return ids + self.marks["\n"] + self._word(two[1], "") + self.marks[two[2]] if two else ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian bytes of ``dtype``; NULL counts as empty."""
        if self.keeps_space:
            split = [_GAP.split(t) if _ODD_SPACE.search(t) else t.split(" ") for t in (t or "" for t in texts)]
            return [self.first[chunks.pop(0)] + b"".join(map(self.inner.__getitem__, chunks)) for chunks in split]
        # to these files a line feed is a space like any other
        return [b"".join(map(self.inner.__getitem__, (t or "").replace("\n", " ").split(" "))) for t in texts]


@lru_cache(maxsize=1)
def encoder(path: str) -> ChunkEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return ChunkEncoder(path)
