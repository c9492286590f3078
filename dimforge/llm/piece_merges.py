"""SentencePiece ids of texts, found by merging many words at once, and texts of such ids."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.rows import packed_rows, unpacked_rows

#: A word with the space marks before it, or a line break. No piece of a model has a mark or a
#: break after another character.
_WORD = re.compile("▁+[^▁\n]*|[^▁\n]+|\n")
#: Distinct words that one worker remembers; rarer ones beyond it are merged again.
REMEMBERED = 400_000
#: Characters whose words are merged together, so that helper arrays stay small; one longer word goes alone.
BLOCK_CHARS = 1 << 20
#: Texts encoded at once.
STEP = 200
#: Symbols from here on are characters that the model lacks.
_UNKNOWN = 1 << 24
#: A text with a longer run without a space goes to the library's own merges: the rounds would be too many.
LONG_WORD = 20_000
_NONE = np.iinfo(np.int32).max


class PieceEncoder:
    """Byte-pair pieces of a SentencePiece model file with byte fallback, exactly as the library finds them.

    The library merges the best-ranked pair of neighbours in a text, the leftmost of equals,
    until no pair of neighbours makes a piece. Here all words of a block lie in one flat array
    of symbols, and each round does this in every word that is still open.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = self.model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = np.array([i for i in ids if model.is_byte(i)], np.uint32)
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = {model.id_to_piece(i): i for i in normal}
        if len(self.bytes) != 256 or any(map(model.is_unused, ids)) or any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError(f"{path} must have all byte pieces, no unused ones, no line breaks, and space marks only at the start of a piece")
        self.symbols = np.arange(_UNKNOWN, _UNKNOWN + 0x110000, dtype=np.int64)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.ranked = np.array(sorted(normal, key=model.get_score, reverse=True))
        part = lambda text: int(self.symbols[ord(text)]) if len(text) == 1 else pieces.get(text)
        pairs = {(a << 32) + b: rank for rank, i in enumerate(self.ranked.tolist()) for piece in [model.id_to_piece(i)]
                 for k in range(1, len(piece)) if (a := part(piece[:k])) is not None and (b := part(piece[k:])) is not None}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair of symbols makes; 0 is the best, ``_NONE`` stands for no piece."""
        pair = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NONE)

    def _merged(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Merge ``symbols`` in place inside each ``word`` (ascending numbers); returns which places remain."""
        remain = np.ones(len(symbols), bool)
        at = np.arange(len(symbols))
        rank = np.append(np.where(word[1:] == word[:-1], self._rank(symbols[:-1], symbols[1:]), _NONE), _NONE)
        while True:
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(at))
            best = np.minimum.reduceat(rank, starts)
            live = np.repeat(best < _NONE, sizes)
            if not live.any():
                return remain
            at, word, rank, best = at[live], word[live], rank[live], np.repeat(best, sizes)[live]
            # of overlapping equal pairs, as in "aaaa", every second one from the left
            hits = np.flatnonzero(rank == best)
            order = np.arange(len(hits))
            hits = hits[(order - np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, order, 0))) % 2 == 0]
            piece, owner = self.ranked[rank[hits]], word[hits]
            # a new pair that ranks before this merge must go before the word's later merges
            sides = np.full((2, len(hits)), _NONE)
            has_left = np.flatnonzero((hits > 0) & (word[hits - 1] == owner))
            before = hits[has_left] - 1
            touching = (has_left > 0) & (hits[has_left - 1] + 1 == before)  # the left neighbour is merged by then
            sides[0, has_left] = self._rank(np.where(touching, piece[has_left - 1], symbols[at[before]]), piece[has_left])
            after = np.minimum(hits + 2, len(at) - 1)
            has_right = np.flatnonzero((hits + 2 < len(at)) & (word[after] == owner))
            sides[1, has_right] = self._rank(piece[has_right], symbols[at[after[has_right]]])
            overtaken = sides.min(axis=0) < rank[hits]
            if overtaken.any():
                earlier = np.cumsum(overtaken) - overtaken
                firsts = np.flatnonzero(np.diff(owner, prepend=-1))
                stay = earlier == np.repeat(earlier[firsts], np.diff(firsts, append=len(hits)))
                hits, piece = hits[stay], piece[stay]
            symbols[at[hits]] = piece
            remain[at[hits + 1]] = False
            at, word, rank = (np.delete(x, hits + 1) for x in (at, word, rank))
            hits -= np.arange(len(hits))
            changed = np.concatenate([hits, np.maximum(hits - 1, 0)])
            right = np.minimum(changed + 1, len(at) - 1)
            paired = (right > changed) & (word[right] == word[changed])
            rank[changed] = np.where(paired, self._rank(symbols[at[changed]], symbols[at[right]]), _NONE)

    def _merge_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols, word = self.symbols[codes], np.repeat(np.arange(len(words)), list(map(len, words)))
        remain = self._merged(symbols, word)
        symbols, word = symbols[remain], word[remain]
        unknown = symbols >= _UNKNOWN
        if unknown.any():  # characters that the model lacks become their bytes
            text = "".join(map(chr, (symbols[unknown] - _UNKNOWN).tolist()))
            sizes = np.ones(len(symbols), np.int64)
            sizes[unknown] = [len(c.encode("utf-8", "replace")) for c in text]
            symbols, word, unknown = (np.repeat(x, sizes) for x in (symbols, word, unknown))
            symbols[unknown] = self.bytes[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        data = symbols.astype("<u4").tobytes()
        return map(data.__getitem__, map(slice, [0, *ends], ends))

    def _learn(self, words: Iterator[str]) -> dict[str, bytes]:
        """Ids of words that are not remembered; as many as there is room for are, from now on."""
        found: dict[str, bytes] = {}
        block, size = [], 0
        for word in words:
            if block and size + len(word) > BLOCK_CHARS:
                found.update(zip(block, self._merge_words(block)))
                block, size = [], 0
            block.append(word)
            size += len(word)
        if block:
            found.update(zip(block, self._merge_words(block)))
        self.known.update(islice(((w, i) for w, i in found.items() if len(w) < 64), max(0, REMEMBERED - len(self.known))))
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text between the begin and end ids, as little-endian unsigned 32-bit integers; NULL counts as empty."""
        whole = lambda text: np.array(self.model.encode(text or ""), "<u4").tobytes()
        begin, end = (i.to_bytes(4, "little") for i in (self.model.bos_id(), self.model.eos_id()))
        split = [_WORD.findall(self.model.normalize(text or "")) for text in texts]
        giant = [len(max(words, key=len, default="")) > LONG_WORD for words in split]
        split = [[] if long else words for words, long in zip(split, giant)]
        new = self._learn(iter(dict.fromkeys(w for words in split for w in words if w not in self.known)))
        joined = (b"".join([self.known.get(w) or new[w] for w in words]) for words in split)
        return [begin + (whole(text) if long else ids) + end for text, long, ids in zip(texts, giant, joined)]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return PieceEncoder(path)


def _with_column(df: DataFrame, source: str, name: str, kind: str, make) -> DataFrame:
    """``df`` with a column ``name`` that ``make`` computes from lists of ``source``; one of that name is replaced."""
    arrow = {"binary": pa.binary(), "string": pa.string()}[kind]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, STEP):
                rows = batch.slice(low, STEP)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(make(rows.column(1).to_pylist()), arrow)], names=["row", name])

    rows = packed_rows(df, [name], source=F.col(source))
    schema = rows.select("row", F.lit(None).cast(kind).alias(name)).schema
    return unpacked_rows(rows.mapInArrow(added, schema), [name])


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of each text, with begin and end ids, as a binary column of little-endian unsigned 32-bit integers.

    ``model`` is the path of a SentencePiece byte-pair model that every executor can open. The
    ids are those of the library's own ``encode``. Rows are handled one by one without a
    shuffle: repeated rows get equal ids, NULL and empty texts only the begin and end ids, and
    an empty table stays empty. A column already named ``ids_col`` is replaced; others pass.
    """
    return _with_column(docs, text_col, ids_col, "binary", lambda texts: piece_encoder(model).encode(texts))


def decode_pieces(docs: DataFrame, model: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids, a binary column as ``encode_pieces`` makes it; NULL ids give an empty text.

    A column already named ``text_col`` is replaced; others pass.
    """
    def texts(rows: list[bytes | None]) -> list[str]:
        decode = piece_encoder(model).model.decode
        return [decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in rows]

    return _with_column(docs, ids_col, text_col, "string", texts)


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids = encode_pieces(docs, model).select("doc_id", "ids")
    return decode_pieces(ids, model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
