"""Document quality as perplexity under an n-gram model of trusted text.

The model is an interpolated Kneser-Ney model with three discounts over words
and runs of punctuation.  Counts are never gathered in one place: blocks of
documents send their n-grams to buckets by hash and ask there for the counts
they need; each bucket hands what it knows on to the next shorter n-grams.
Trusted documents are scored as if the model had never seen them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import written

ORDER = 3
BLOCK_BYTES = 16 << 20
# Characters of text read at a time.
TOGETHER = 1 << 20
# A document is kept between these quantiles of its language's trusted documents.
RANGE = (0.01, 0.99)
# Few trusted documents don't show a language's range: those of all languages
# count as much as this many of its own where they widen it.
COMMON_WEIGHT = 100
NO_LANGUAGE = "unknown"
START = 1  # stands before the first word
WORD_BITS, KEY_BITS = 40, 48

SPACE, LETTER, OTHER = range(3)
KINDS = np.array([SPACE if chr(c).isspace() else LETTER if chr(c).isalnum() else OTHER for c in range(1 << 16)], np.uint8)
# Scripts without spaces between words: each character counts as a word.
ALONE = np.zeros(1 << 16, bool)
for first, last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xABFF)):
    ALONE[first:last + 1] = True


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def _key(words: np.ndarray) -> np.ndarray:
    """A number for each n-gram; ``words`` has a row for each place in it."""
    h = np.full(words.shape[1], len(words), np.uint64)
    for w in words:
        h = _mixed(h * np.uint64(0x9E3779B97F4A7C15) + w.astype(np.uint64))
    return (h >> np.uint64(64 - KEY_BITS)).astype(np.int64)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each word, as hashes of its words in lower case
    (one row for each place), and the number of the text it lies in."""
    coded = [t.lower().encode("utf-16-le", "surrogatepass") for t in texts]
    chars = np.frombuffer(b"".join(coded), "<u2")
    if not len(chars):
        return np.empty((ORDER, 0), np.int64), np.empty(0, np.int64)
    ends = np.cumsum([len(c) // 2 for c in coded])
    kinds = KINDS[chars]
    new = ALONE[chars]
    new[1:] |= kinds[1:] != kinds[:-1]
    new[0] = True
    new[ends[ends < len(chars)]] = True
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(chars)))
    powers = np.multiply.accumulate(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(chars)) - np.repeat(starts, sizes)
    words = _mixed(np.add.reduceat((chars.astype(np.uint64) + np.uint64(1)) * powers[place], starts))
    real = kinds[starts] != SPACE
    words = (words[real] >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    text = np.searchsorted(ends, starts[real], "right")
    grams = np.full((ORDER, len(words)), START, np.int64)
    grams[-1] = words
    for back in range(1, ORDER):
        grams[-1 - back, back:] = np.where(text[back:] == text[:-back], words[:-back], START)
    return grams, text


def _some(ids: list, texts: pa.ChunkedArray) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of consecutive rows, about TOGETHER characters at a time."""
    some, size, begin = [], 0, 0
    for at, text in enumerate(texts, 1):
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size >= TOGETHER or at - begin == 1 << 63 - KEY_BITS or at == len(ids):
            yield ids[begin:at], some
            some, size, begin = [], 0, at


def _summed(words: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams in the order of their keys, with the sums of their numbers."""
    keys = _key(words)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    if not len(starts):
        return keys, words, numbers
    return keys[order[starts]], words[:, order[starts]], np.add.reduceat(numbers[:, order], starts, axis=1)


def _pack(columns: np.ndarray) -> bytes:
    """Whole numbers, with bytes of equal weight side by side."""
    planes = np.ascontiguousarray(columns, "<i8").view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: list[bytes], rows: int) -> np.ndarray:
    parts = [np.frombuffer(zstandard.decompress(p), np.uint8).reshape(rows, 8, -1).transpose(0, 2, 1) for p in packed]
    return np.concatenate([np.empty((rows, 0), np.int64), *(np.ascontiguousarray(p).view("<i8")[:, :, 0] for p in parts)], axis=1)


# Kinds of messages: n-grams with numbers to add up, keys that a block asks for,
# what is known of them, and how many n-grams have each small count.
ADD, ASK, KNOWN, RARE = range(4)
MESSAGES = "kind int, size int, bucket int, block int, packed binary"
# Of an n-gram: its count; of what follows it: the sum of counts, and how many
# different words have a count of one, two, or more.
NUMBERS = 5


def _messages(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32()] * 4 + [pa.binary()]
    return pa.table({f.split()[0]: pa.array([r[i] for r in rows], kinds[i]) for i, f in enumerate(MESSAGES.split(", "))})


def _dealt(kind: int, size: int, block: int | None, buckets: int, keys: np.ndarray, columns: np.ndarray) -> Iterator[tuple]:
    """Messages that bring each bucket its columns."""
    bucket = keys % buckets
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for part in np.split(order, cuts[1:]) if len(order) else []:
        yield kind, size, int(bucket[part[0]]), block, _pack(columns[:, part])


def _answer(size: int, buckets: int):
    """What a bucket does with its n-grams of ``size`` words: add them up,
    answer the blocks and tell the n-grams that are a word shorter."""

    def answer(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table[c].to_pylist() for c in table.column_names)))
        out = [r for r in rows if r[1] < size]
        adds = [r for r in rows if r[0] == ADD and r[1] == size]
        parts = [_unpack([r[4]], size + NUMBERS) for r in adds]
        both = np.concatenate([np.empty((size + NUMBERS, 0), np.int64), *parts], axis=1)
        keys, words, numbers = _summed(both[:size], both[size:])
        # The longest n-grams come from blocks, which need their counts back.
        asked = [(r[3], _key(p[:size])) for r, p in zip(adds, parts) if r[3] is not None]
        asked += [(r[3], _unpack([r[4]], 1)[0]) for r in rows if r[0] == ASK and r[1] == size]
        for block, wanted in asked:
            at = np.searchsorted(keys, wanted)
            at = at[keys[np.minimum(at, len(keys) - 1)] == wanted] if len(keys) else at[:0]
            if len(at):
                out.append((KNOWN, size, None, block, _pack(np.concatenate([keys[None, at], numbers[:, at]]))))
        seen = numbers[0] > 0
        words, n = words[:, seen], numbers[0, seen]
        few = np.minimum(n, 3)
        follow = np.stack([0 * n, n, *(few == k for k in (1, 2, 3))])
        out.append((RARE, size, None, None, _pack(np.array([[(n == k).sum() for k in range(1, 5)] + follow.sum(axis=1).tolist()]))))
        if size > 1:
            end = np.zeros_like(follow)
            end[0] = 1
            keys, words, numbers = _summed(np.concatenate([words[:-1], words[1:]], axis=1), np.concatenate([follow, end], axis=1))
            out += _dealt(ADD, size - 1, None, buckets, keys, np.concatenate([words, numbers]))
        return _messages(out)

    return answer


class Model:
    """Chances of n-grams, from what is known of them and their beginnings."""

    def __init__(self, known: np.ndarray, discounts: dict[int, np.ndarray], root: np.ndarray):
        # Keys of different sizes differ, so one table holds them all.
        self.known = known[:, np.argsort(known[0])]
        self.discounts, self.root = discounts, root

    def _look(self, keys: np.ndarray) -> np.ndarray:
        if not self.known.shape[1]:
            return np.zeros((NUMBERS, len(keys)), np.int64)
        at = np.minimum(np.searchsorted(self.known[0], keys), self.known.shape[1] - 1)
        return np.where(self.known[0, at] == keys, self.known[1:, at], 0)

    def chances(self, words: np.ndarray, text: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The chance of each n-gram's last word after the others, for the
        distinct n-grams of each text; ``own`` of their counts come from the
        text itself and are taken out."""
        size = len(words)
        if not size:
            return np.full(len(text), 1 / (1 + self.root[2:].sum()))  # any word, or an unknown one
        n = self._look(_key(words))[0]
        rest = n - own
        if size > 1:
            before = _key(words[:-1])
            _, first, group = np.unique(text << KEY_BITS | before, return_index=True, return_inverse=True)
            follow = self._look(before[first])[1:]
        else:
            group = text
            follow = np.repeat(self.root[1:, None], text.max(initial=-1) + 1, axis=1)
        changed = own > 0
        total = follow[0] - np.bincount(group, own, follow.shape[1])
        discount = self.discounts[size]
        left = np.zeros(follow.shape[1])
        for k in (1, 2, 3):
            less = np.bincount(group, changed & (np.minimum(n, 3) == k), follow.shape[1])
            more = np.bincount(group, changed & (np.minimum(rest, 3) == k), follow.shape[1])
            left += discount[k] * (follow[k] - less + more)
        _, first, shorter = np.unique(text << KEY_BITS | _key(words[1:]), return_index=True, return_inverse=True)
        gone = np.bincount(shorter, changed & (rest == 0), len(first)).astype(np.int64)
        lower = self.chances(words[1:, first], text[first], gone)[shorter]
        total, left = total[group], left[group]
        return np.where(total > 0, (rest - discount[np.minimum(rest, 3)] + left * lower) / np.maximum(total, 1), lower)

    def perplexities(self, texts: list[str], learned: np.ndarray) -> list[float | None]:
        """Perplexity of each text; ``learned`` marks those the model has counted."""
        words, text = ngrams(texts)
        _, first, n = np.unique(text << KEY_BITS | _key(words), return_index=True, return_counts=True)
        text = text[first]
        cost = -np.log(self.chances(words[:, first], text, n * learned[text]))
        sizes = np.bincount(text, n, len(texts))
        sums = np.bincount(text, n * cost, len(texts))
        return [float(np.exp(s / k)) if k else None for s, k in zip(sums, sizes)]


def _discounts(rare: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from the numbers of
    n-grams with counts of 1 to 4."""
    n = np.maximum(rare, 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(max(0.1, min(k - 0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))])


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` and ``kept`` of each document.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; texts that ``labels``
    gives ``quality`` 1 are trusted.  Texts without words have no perplexity
    and aren't kept.  The fewer trusted documents a language has, the more those
    of all languages widen its range; without any, all texts with words are kept.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    buckets = 4 * blocks
    block = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(blocks)).cast("int").alias("block")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), block)
    trusted = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    texts = texts.join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left").withColumn(
        "trusted", F.coalesce("trusted", F.lit(False))).repartition("block")

    def count(table: pa.Table) -> pa.Table:
        """The n-grams of the block's trusted texts, and what it asks for."""
        block = table["block"][0].as_py()
        good, asked = [], {k: [] for k in range(1, ORDER + 1)}
        for learned, some in _some(table["trusted"].to_pylist(), table["text"]):
            words, text = ngrams(some)
            learned = np.array(learned, bool)[text]
            good.append(_summed(words[:, learned], np.ones((1, learned.sum()), np.int64))[1:])
            asked[ORDER].append(np.unique(_key(words[:, ~learned])))
            for k in range(1, ORDER):
                asked[k].append(np.unique(np.concatenate([_key(words[-k:]), _key(words[-k - 1:-1])])))
        keys, words, n = _summed(*(np.concatenate(p, axis=1) for p in zip(*good)))
        numbers = np.concatenate([n, np.zeros((NUMBERS - 1, len(keys)), np.int64)])
        out = list(_dealt(ADD, ORDER, block, buckets, keys, np.concatenate([words, numbers])))
        for k, parts in asked.items():
            wanted = np.unique(np.concatenate(parts))
            if k == ORDER:
                wanted = np.setdiff1d(wanted, keys, assume_unique=True)
            out += _dealt(ASK, k, block, buckets, wanted, wanted[None])
        return _messages(out)

    messages = texts.groupBy("block").applyInArrow(count, MESSAGES)
    answers = []
    for k in range(ORDER, 0, -1):
        messages = written(messages.groupBy("bucket").applyInArrow(_answer(k, buckets), MESSAGES), "ngrams")
        answers.append(messages.where((F.col("kind") == KNOWN) & (F.col("size") == k)).select("block", "packed"))
        if k == ORDER:
            rare = {}
        # One small row from each bucket.
        rows = messages.where((F.col("kind") == RARE) & (F.col("size") == k)).select("packed").toLocalIterator()
        rare[k] = sum((_unpack([bytes(r.packed)], 1)[0] for r in rows), np.zeros(4 + NUMBERS, np.int64))
        messages = messages.where(F.col("bucket").isNotNull())
    discounts = {k: _discounts(r[:4]) for k, r in rare.items()}
    root = rare[1][4:]
    known = answers[0]
    for more in answers[1:]:
        known = known.union(more)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        """Perplexity of the block's documents."""
        model = Model(_unpack(right["packed"].to_pylist(), 1 + NUMBERS), discounts, root)
        found = [p for learned, some in _some(left["trusted"].to_pylist(), left["text"])
                 for p in model.perplexities(some, np.array(learned, np.int64))]
        return pa.table({"doc_id": left["doc_id"], "lang": left["lang"], "trusted": left["trusted"],
                         "perplexity": pa.array(found, pa.float64())})

    scores = written(texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, "doc_id long, lang string, trusted boolean, perplexity double"), "perplexity")
    ends = [F.percentile_approx("perplexity", q, 10_000).alias(name) for q, name in zip(RANGE, ("low", "high"))]
    measured = scores.where("trusted and perplexity is not null")
    limits = measured.groupBy("lang").agg(F.count("*").alias("n"), *ends)
    overall = measured.agg(*[e.alias(f"any_{name}") for e, name in zip(ends, ("low", "high"))])
    own = F.coalesce("n", F.lit(0))

    def weighted(limit: str, wider: Column) -> Column:
        return wider + (F.coalesce(limit, wider) - wider) * own / (own + COMMON_WEIGHT)

    low, high = weighted("low", F.least("low", "any_low")), weighted("high", F.greatest("high", "any_high"))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity").between(low, high), F.lit(True))
    return scores.join(limits, "lang", "left").join(F.broadcast(overall)).select("doc_id", "lang", "perplexity", kept.alias("kept"))
