"""Encode text to the ids of a SentencePiece BPE vocabulary and back.

The merge work is vectorised: the distinct words of a batch lie in one flat
symbol array, every round finds the best-ranked pair of each word at once and
merges it at its leftmost place, and words without a pair left leave the
array.  Texts are then assembled from the words' ids.

Null and empty texts give an empty id list, which decodes to an empty text.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.llm.workers import release_memory

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
# Words kept between batches before the store is emptied.
WORD_STORE_SIZE = 100_000
# Words longer than this merge all places of their best pair in one round.
LONG_WORD = 32

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def read_model(path: str | None = None) -> bytes:
    """The vocabulary file's bytes; by default ``piece_bpe_32k.model`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceVocabulary:
    """The vocabulary as lookup arrays, and the words encoded so far."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = len(sp)
        pieces = [sp.id_to_piece(i) for i in range(self.size)]
        byte_ids = {int(p[3:5], 16): i for i, p in enumerate(pieces) if sp.is_byte(i)}
        ordinary = {p: i for i, p in enumerate(pieces)
                    if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
        self.byte_ids = np.array([byte_ids.get(b, sp.unk_id()) for b in range(256)], np.int32)
        # Symbols: piece ids, then one number for each character without a piece.
        self.char_symbols = np.arange(0x110000, dtype=np.int32) + self.size
        self.char_symbols[:128] = self.byte_ids[:128]
        for p, i in ordinary.items():
            if len(p) == 1:
                self.char_symbols[ord(p)] = i
        scores = [-sp.get_score(i) for i in range(self.size)]
        ranks = np.unique(scores, return_inverse=True)[1]
        symbol = lambda s: int(self.char_symbols[ord(s)]) if len(s) == 1 else ordinary.get(s)
        pairs = {}
        for p, i in ordinary.items():
            for k in range(1, len(p)):
                left, right = symbol(p[:k]), symbol(p[k:])
                if left is not None and right is not None:
                    pairs[left << 21 | right] = i
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_pieces = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self.pair_ranks = ranks[self.pair_pieces].astype(np.int32)
        inside = {ord(a) << 21 | ord(b) for p in ordinary for a, b in zip(p, p[1:])}
        self.inside = np.array(sorted(inside), np.int64)
        texts = [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i)
                 else b" \xe2\x81\x87 " if sp.is_unknown(i) else p.replace(SPACE, " ").encode()
                 for i, p in enumerate(pieces)]
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.text_sizes = np.array([len(t) for t in texts], np.int64)
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.word_ids = np.empty(0, np.int32)
        self.word_starts = np.zeros(1, np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of symbols; NO_PAIR where the
        pair makes no piece."""
        key = left.astype(np.int64) << 21 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        hit = self.pair_keys[at] == key
        return np.where(hit, self.pair_ranks[at], NO_PAIR), self.pair_pieces[at]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word until no pair is left.  Returns the
        remaining symbols with the place of each one's first character."""
        place = np.arange(len(symbols))
        done_symbols, done_places = [], []
        rank, piece = self._pairs(symbols, np.append(symbols[1:], 0))
        rank[np.append(word[1:] != word[:-1], True)] = NO_PAIR
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            alive = np.repeat(best < NO_PAIR, sizes)
            if not alive.all():
                done_symbols.append(symbols[~alive])
                done_places.append(place[~alive])
                symbols, word, place, rank, piece = (x[alive] for x in (symbols, word, place, rank, piece))
                best, sizes = best[best < NO_PAIR], sizes[best < NO_PAIR]
                if not len(symbols):
                    break
            candidates = np.flatnonzero(rank == np.repeat(best, sizes))
            owner = word[candidates]
            first = np.append(True, owner[1:] != owner[:-1])
            at = candidates[first]
            if sizes.max() > LONG_WORD:
                at = self._all_places(symbols, word, rank, piece, candidates, first, at)
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, word, place, rank, piece = (x[keep] for x in (symbols, word, place, rank, piece))
            changed = np.zeros(len(symbols), bool)
            changed[moved[at]] = changed[np.maximum(moved[at] - 1, 0)] = True
            touched = np.flatnonzero(changed)
            following = np.minimum(touched + 1, len(symbols) - 1)
            rank[touched], piece[touched] = self._pairs(symbols[touched], symbols[following])
            rank[touched[(word[touched] != word[following]) | (touched == following)]] = NO_PAIR
        order = np.argsort(np.concatenate(done_places), kind="stable")
        return np.concatenate(done_symbols)[order], np.concatenate(done_places)[order]

    def _all_places(self, symbols, word, rank, piece, candidates, first, leftmost):
        """All places where a word's leftmost best pair occurs, without
        overlaps, for words in which no pair that a merge creates would come
        before the remaining merges; otherwise just the leftmost place."""
        group = np.cumsum(first) - 1
        merged = piece[leftmost][group]
        same = candidates[piece[candidates] == merged]
        group = group[piece[candidates] == merged]
        run_start = np.append(True, np.diff(same) != 1)
        index = np.arange(len(same))
        even = (index - np.maximum.accumulate(np.where(run_start, index, 0))) % 2 == 0
        same, group = same[even], group[even]
        new, limit, last = piece[same], rank[same], len(symbols) - 1
        after = np.minimum(same + 2, last)
        before = np.maximum(same - 1, 0)
        early = self._pairs(new, new)[0] <= limit
        early |= (word[after] == word[same]) & (self._pairs(new, symbols[after])[0] <= limit)
        early |= (word[before] == word[same]) & (self._pairs(symbols[before], new)[0] <= limit)
        single = np.zeros(len(leftmost), bool)
        single[group[early]] = True
        return np.union1d(leftmost, same[~single[group]])

    def _learn(self, words: list[str]) -> None:
        """Encode words that are not in the store yet and add them."""
        text = SPACE + SPACE.join(words)
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        word = np.repeat(np.arange(len(words)), sizes)
        joint = chars[:-1] << 21 | chars[1:]
        at = np.minimum(np.searchsorted(self.inside, joint), len(self.inside) - 1)
        cut = np.append(True, (self.inside[at] != joint) | (word[1:] != word[:-1]))
        symbols, places = self._merge(self.char_symbols[chars], np.cumsum(cut))
        word = word[places]
        foreign = np.flatnonzero(symbols >= self.size)
        if len(foreign):
            raw = [chr(c).encode() for c in (symbols[foreign] - self.size).tolist()]
            counts = np.ones(len(symbols), np.int64)
            counts[foreign] = [len(b) for b in raw]
            is_foreign = np.repeat(symbols >= self.size, counts)
            symbols, word = np.repeat(symbols, counts), np.repeat(word, counts)
            symbols[is_foreign] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        ends = np.cumsum(np.bincount(word, minlength=len(words)))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.word_starts = np.concatenate([self.word_starts, ends + self.word_starts[-1]])
        self.word_ids = np.concatenate([self.word_ids, symbols.astype(np.int32)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after the other, and the offsets at
        which each text's ids begin (one more than texts)."""
        if len(self.known) > WORD_STORE_SIZE:
            self._forget()
        split = []
        for text in texts:
            if not text:
                split.append([])
            elif SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
                split.append(_runs(text))
            else:
                split.append(text.split(" "))
        new = set()
        for words in split:
            new.update(words)
        new = [w for w in new if w not in self.known]
        if new:
            self._learn(new)
        find = self.known.__getitem__
        index = np.array([i for words in split for i in map(find, words)], np.int64)
        starts = self.word_starts[index]
        sizes = self.word_starts[index + 1] - starts
        ends = np.append(0, np.cumsum(sizes))
        ids = self.word_ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        words_until = np.append(0, np.cumsum([len(words) for words in split], dtype=np.int64))
        return ids, ends[words_until]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts whose ids lie between consecutive offsets."""
        sizes = self.text_sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        raw = self.text_bytes[np.repeat(self.text_starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        bounds = ends[offsets].tolist()
        texts = [raw[a:b].decode("utf-8", "each_byte") for a, b in zip(bounds, bounds[1:])]
        # The first piece's leading space stands for the start of the text.
        return [t[1:] if t.startswith(" ") else t for t in texts]


def _runs(text: str) -> list[str]:
    """Words of a text with repeated spaces: a word begins with all spaces
    before it, of which the first is left out."""
    words, spaces = [], 0
    for part in text.replace(SPACE, " ").split(" "):
        if part:
            words.append(SPACE * spaces + part)
            spaces = 0
        else:
            spaces += 1
    return words + [SPACE * (spaces - 1)] if spaces else words


def _slices(texts: pa.Array, limit: int = 500_000) -> Iterator[list]:
    """Consecutive texts of about ``limit`` characters together."""
    part, size = [], 0
    for t in texts:
        t = t.as_py()
        part.append(t)
        size += len(t) if t is not None else 0
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def _encoded(vocabulary: PieceVocabulary, texts: pa.Array) -> pa.Array:
    parts = [pa.array([], pa.list_(pa.int32()))]
    for some in _slices(texts):
        ids, offsets = vocabulary.encode(some)
        parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)))
    return pa.concat_arrays(parts)


def _decoded(vocabulary: PieceVocabulary, ids: pa.Array) -> pa.Array:
    texts = [pa.array([], pa.string())]
    for start in range(0, len(ids), 250):
        part = ids.slice(start, 250).fill_null([]) if ids.null_count else ids.slice(start, 250)
        offsets = part.offsets.to_numpy().astype(np.int64)
        texts.append(pa.array(vocabulary.decode(part.flatten().to_numpy(), offsets - offsets[0]), pa.string()))
    return pa.concat_arrays(texts)


def _column(work: Callable[[PieceVocabulary, pa.Array], pa.Array], kind: str, model: bytes,
            argument: str | Column) -> Column:
    """Apply ``work`` to the batches of a column, with one vocabulary a task."""

    def over(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        vocabulary = PieceVocabulary(model)
        for batch in batches:
            yield work(vocabulary, batch)

    over.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(over, kind)(argument)


def encode_pieces(text: str | Column, model: bytes) -> Column:
    """The text's piece ids, without begin or end ids, as ``array<int>``."""
    return _column(_encoded, "array<int>", model, text)


def decode_pieces(ids: str | Column, model: bytes) -> Column:
    """The text that a list of piece ids stands for; a null list gives an
    empty text."""
    return _column(_decoded, "string", model, ids)


def encode_and_decode(text: str | Column, model: bytes) -> Column:
    """The text's piece ids and the text they decode to, as a struct of
    ``ids`` and ``decoded``.  One Python worker does both, so a task holds one
    vocabulary instead of two."""

    def both(vocabulary: PieceVocabulary, texts: pa.Array) -> pa.Array:
        ids = _encoded(vocabulary, texts)
        return pa.StructArray.from_arrays([ids, _decoded(vocabulary, ids)], names=["ids", "decoded"])

    return _column(both, "ids array<int>, decoded string", model, text)
