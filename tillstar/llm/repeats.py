"""Find long byte strings that occur in several documents, and remove repeats.

A string of ``width`` bytes that starts in two documents contains the same
anchor in both: the k-gram with the smallest hash inside it.  So documents
are cut into passages, one per anchor, and only passages whose anchor occurs
in two documents are compared.  Equal passages of a block of documents are
merged first, so a group of copies costs one passage per block.  The passages
then meet by anchor, and a suffix array over their text, built by two-stage
sorting, brings equal strings side by side; adjacent common prefixes of at
least ``width`` bytes are repeats.  Passages of an anchor that very many
documents have, each with other text around it, would be too much for one
task; their windows meet by their whole content instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

WIDTH = 50
GRAM = 25
STEP = 8  # bytes compared at a time
# Bytes of text that one block of documents holds, about.
BLOCK_BYTES = 16 << 20
# Bytes of text hashed at a time: few enough for a processor's cache.
TOGETHER = 256 << 10
# Passages at one anchor from which on their windows are dealt out singly.
COMMON = 50_000
NOBODY = np.iinfo(np.int64).max


# Suffix array ---------------------------------------------------------------

def _words(text: np.ndarray, depth: int) -> np.ndarray:
    """For each position, the next eight bytes as one big-endian number; zeros
    follow the text, so positions up to ``depth`` behind it can be read."""
    padded = np.concatenate([text, np.zeros(depth + STEP, np.uint8)]).astype(np.uint64)
    pair = padded[:-1] << np.uint64(8) | padded[1:]
    four = pair[:-2] << np.uint64(16) | pair[2:]
    return four[:-4] << np.uint64(32) | four[4:]


def _sort_directly(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, eight bytes at a time;
    each step sorts only those that are still equal to a neighbour."""
    order = suffixes[np.argsort(words[suffixes], kind="stable")]
    if not len(order):
        return order
    at = np.arange(len(order))
    group = np.zeros(len(order), np.int64)
    for offset in range(0, depth - STEP, STEP):
        key = words[order[at] + offset]
        new = np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))
        tied = ~(new & np.append(new[1:], True))
        group, at = np.cumsum(new)[tied], at[tied]
        if not len(at):
            break
        following = words[order[at] + offset + STEP]
        resorted = np.lexsort((following, group))
        order[at] = order[at][resorted]
    return order


def suffix_array(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Positions of a byte array in the order of their first ``depth`` bytes;
    with a mask ``wanted``, only the positions that it marks.

    Only suffixes smaller than their successor are sorted directly.  A scan
    over the first-byte buckets in ascending order places every other suffix:
    a suffix larger than its successor comes after it, so when the scan
    reaches the successor, the suffix takes the next free place of its bucket.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    # Larger than its successor: first unequal byte to the right is smaller.
    change = np.append(text[1:] != text[:-1], True)
    next_change = np.flatnonzero(change)
    falls = np.append(text[next_change[:-1] + 1] < text[next_change[:-1]], True)
    larger = np.repeat(falls, np.diff(np.append(-1, next_change)))
    smaller = ~larger
    if wanted is not None:
        # A larger suffix is placed by its successor, so the suffixes from a
        # wanted one up to the next that is sorted directly are needed.
        at = np.arange(n)
        behind_smaller = np.append(0, np.maximum.accumulate(np.where(smaller, at, -1))[:-1] + 1)
        needed = np.maximum.accumulate(np.where(wanted, at, -1)) >= behind_smaller
        larger &= needed
        smaller &= needed
    direct = _sort_directly(_words(text, depth), np.flatnonzero(smaller), depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if larger[-1]:
        induced[text[-1]].append(np.array([n - 1]))  # the end of the text is smaller than all
    out = [np.empty(0, np.int64)]
    for byte in range(256):
        waiting = induced[byte]
        while waiting:
            part = np.concatenate(waiting)
            out.append(part)
            waiting = _induce(text, larger, part, byte, induced)
        part = direct[cuts[byte]:cuts[byte + 1]]
        if len(part):
            out.append(part)
            _induce(text, larger, part, byte, induced)
        induced[byte] = []
    order = np.concatenate(out)
    return order if wanted is None else order[wanted[order]]


def _induce(text, larger, scanned, byte, induced) -> list[np.ndarray]:
    """Place the larger suffixes that precede the scanned ones.  Returns those
    of the scanned bucket itself, which the scan meets next."""
    before = scanned[scanned > 0] - 1
    before = before[larger[before]]
    first = text[before]
    own = before[first == byte]
    before, first = before[first != byte], first[first != byte]
    if len(before):
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        for b, part in zip(first[starts].tolist(), np.split(before, starts[1:])):
            induced[b].append(part)
    return [own] if len(own) else []


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it in
    the order, counted up to ``limit``; 0 for the first."""
    words = _words(text, limit)
    length = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    for offset in range(0, limit, STEP):
        differing = words[order[alive] + offset] ^ words[order[alive - 1] + offset]
        same = differing == 0
        length[alive[same]] += STEP
        rest, at = differing[~same], alive[~same]
        equal = np.zeros(len(rest), np.uint8)
        for k in range(1, STEP):
            equal += rest < np.uint64(1 << 8 * (STEP - k))
        length[at] += equal
        alive = alive[same]
    return np.minimum(length, limit)


# Anchors and passages -------------------------------------------------------

def _gram_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes at every position."""
    # The eight bytes at every position, read as overlapping numbers.
    words = np.ndarray((len(text) - STEP + 1,), "<u8", text, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(32)
    double = words[:-STEP] * np.uint64(0xBF58476D1CE4E5B9)
    double += words[STEP:]
    # Two strings of sixteen bytes cover a gram; they overlap.
    rest = GRAM - 2 * STEP
    h = double[:-rest] * np.uint64(0x94D049BB133111EB)
    h += double[rest:]
    h ^= h >> np.uint64(31)
    return h


def _slide_min(h: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        h = np.minimum(h[:-step], h[step:])
        size += step
    return h


class Passages:
    """The passages of some documents: for each anchor, the run of windows of
    ``width`` bytes of a document whose smallest gram hash it is.

    ``first`` and ``last`` are the starts of a passage's first and last window
    in the joined ``text``; ``document`` says which document it lies in, and
    ``begins`` where each document begins.
    """

    def __init__(self, texts: list[bytes], salts: np.ndarray, width: int):
        self.text = b"".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        self.begins = ends - sizes
        long = sizes >= width
        if not long.any():
            self.first = self.last = self.anchor = self.document = np.empty(0, np.int64)
            return
        h = _gram_hashes(self.text)
        low = _slide_min(h, width - GRAM + 1)
        new = np.empty(len(low) + 1, bool)
        new[0] = True
        np.not_equal(low[1:], low[:-1], out=new[1:-1])
        # Windows that reach into the next document form runs of their own.
        new[self.begins[long]] = new[ends[long] - width + 1] = True
        new[-1] = False
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(low)) - 1
        document = np.searchsorted(ends, first, "right")
        inside = last + width <= ends[document]
        first, last, document = first[inside], last[inside], document[inside]
        # No run is longer than the windows that can share one gram.
        longest = width - GRAM + 1
        runs = last - first + 1
        if runs.max() > longest:
            pieces = -(-runs // longest)
            index = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = np.repeat(first, pieces) + index * longest
            last = np.minimum(first + longest - 1, np.repeat(last, pieces))
            document = np.repeat(document, pieces)
        self.first, self.last, self.document = first, last, document
        self.salt = salts[document]
        self.anchor = low[first].view(np.int64) ^ self.salt
        self._hashes, self._width = h, width

    def prints(self, which: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hashes that tell the texts of passages apart."""
        if not len(self.first):
            return self.first
        return self._prints(self.first[which], self.last[which], self.salt[which])

    def windows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All windows of some passages: the index in ``which``, the place in
        the passage, and a hash of the window's text."""
        count = self.last[which] - self.first[which] + 1
        index = np.repeat(np.arange(len(which)), count)
        place = np.arange(len(index)) - np.repeat(np.cumsum(count) - count, count)
        start = self.first[which][index] + place
        return index, place, self._prints(start, start, self.salt[which][index])

    def _prints(self, first: np.ndarray, last: np.ndarray, salt: np.ndarray) -> np.ndarray:
        mix, final = np.uint64(0xD6E8FEB86659FD93), self._width - GRAM
        p = self._hashes[first]
        # Every byte of a passage lies in one of these grams.
        for at in (np.minimum(first + GRAM, first + final), first + final, last + final):
            p = (p ^ p >> np.uint64(32)) * mix + self._hashes[at]
        return (p * mix + (last - first).astype(np.uint64)).view(np.int64) ^ salt


def _bucketed(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The bucket numbers with the packed values of each column."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    if not len(bucket):
        return
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    columns = [np.split(c[order], starts[1:]) for c in columns]
    yield from zip(bucket[starts].tolist(), *columns)


def _short(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """What tells a bucket's anchors apart, as five bytes each.  Two anchors
    taken for one only cause a comparison of passages that differ."""
    return (anchors // buckets).astype("<i8").view(np.uint8).reshape(-1, 8)[:, :5]


def _name(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """The five bytes and the bucket of each anchor as one number."""
    return (anchors // buckets & (1 << 40) - 1) * buckets + anchors % buckets


def _unpack_short(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    raw, row = _unpack(column, np.uint8)
    whole = np.zeros((len(raw) // 5, 8), np.uint8)
    whole[:, :5] = raw.reshape(-1, 5)
    return whole.view("<i8").ravel(), row[::5]


def _unpack(column: pa.ChunkedArray, kind=np.int64) -> tuple[np.ndarray, np.ndarray]:
    """All packed values of a binary column, and the row of each."""
    sizes = [len(v.as_buffer()) // np.dtype(kind).itemsize for v in column]
    return _values(column, kind), np.repeat(np.arange(len(sizes)), sizes)


def _values(column: pa.ChunkedArray, kind=np.int64) -> np.ndarray:
    """All packed values of a binary column."""
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(v.as_buffer(), kind) for v in column)])


def _or_zeros(column: pa.ChunkedArray, row: np.ndarray, kind) -> np.ndarray:
    """All packed values of a binary column, where an empty row stands for
    zeros; ``row`` has the row of each value."""
    out = np.zeros(len(row), kind)
    filled = np.array([len(v.as_buffer()) > 0 for v in column], bool)
    out[filled[row]] = _values(column, kind)
    return out


def _some_rows(table: pa.Table) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Ids, contents and salts of consecutive rows that hold about
    ``TOGETHER`` bytes of text.  A null id counts as larger than all others."""
    ids = table["id"].fill_null(NOBODY).to_numpy()
    salts = table["salt"].to_numpy()
    texts, size, begin = [], 0, 0
    for at, text in enumerate(table["content"], 1):
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= TOGETHER or at == len(table):
            yield ids[begin:at], texts, salts[begin:at]
            texts, size, begin = [], 0, at


def repeated_windows(documents: DataFrame, width: int = WIDTH, earlier_only: bool = True,
                     block_bytes: int = BLOCK_BYTES, whole_characters: bool = False,
                     common: int = COMMON) -> DataFrame:
    """Which bytes of each document lie in a string of ``width`` bytes that
    also starts in another document of its group.

    ``documents`` has ``id`` long, ``content`` binary, ``salt`` long (a number
    for the document's group) and ``carried``, which is returned as it is.
    With ``earlier_only``, the other document must have a smaller id.  Returns
    ``id``, ``carried``, ``n_bytes``, ``kept`` (the content without such bytes)
    and ``starts`` and ``ends`` of their maximal runs.  Null contents count as
    empty; rows with equal ids count as one document, but each is returned.
    With ``whole_characters``, UTF-8 characters of which only a part is left
    are taken out of ``kept``.  From about ``common`` passages at one anchor
    on, their windows are compared in tasks of their own.
    """
    if width < 2 * GRAM:
        raise ValueError(f"width must be at least {2 * GRAM}")
    size = documents.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    # Sorting takes a hundred times a bucket's text in memory, so buckets are small.
    buckets = 16 * blocks
    documents = documents.select(
        "id", F.coalesce("content", F.lit(b"")).alias("content"), "salt", "carried",
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).repartition("block")

    def anchors(table: pa.Table) -> pa.Table:
        """The block's distinct anchors by bucket; ``often`` is 0 for those of
        one document, else the bits of the number of passages."""
        found, owners = [], []
        for ids, texts, salts in _some_rows(table):
            p = Passages(texts, salts, width)
            found.append(p.anchor)
            owners.append(ids[p.document])
        found, owners = np.concatenate(found), np.concatenate(owners)
        if not len(found):
            return _table([], ANCHORS)
        order = np.argsort(found)
        found, owners = found[order], owners[order]
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        twice = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
        often = np.where(twice, np.frexp(np.diff(np.append(starts, len(found))))[1], 0).astype(np.uint8)
        found = found[starts]
        block = table["block"][0].as_py()
        rows = [(b, block, a.tobytes(), t.tobytes())
                for b, a, t in _bucketed(found % buckets, _short(found, buckets), often)]
        return _table(rows, ANCHORS)

    def shared(table: pa.Table) -> pa.Table:
        """The bucket's anchors that occur in two documents, by block;
        ``many`` marks the common ones."""
        found, row = _unpack_short(table["anchors"])
        often = _values(table["often"], np.uint8)
        order = np.argsort(found, kind="stable")
        ordered = found[order]
        equal = ordered[1:] == ordered[:-1]
        two = np.empty(len(found), bool)
        two[order] = np.append(False, equal) | np.append(equal, False)
        two |= often > 0
        starts = np.flatnonzero(np.append(True, ~equal))
        passages = np.add.reduceat(np.left_shift(1, np.maximum(often[order], 1).astype(np.int64) - 1), starts)
        many = np.empty(len(found), bool)
        many[order] = np.repeat(passages >= common, np.diff(np.append(starts, len(found))))
        block = table["block"].to_numpy()[row[two]]
        bucket = table["bucket"][0].as_py()
        return _table([(b, bucket, a.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes(),
                        m.tobytes() if m.any() else b"") for b, a, m in _bucketed(block, found[two], many[two])], SHARED)

    def passages(left: pa.Table, right: pa.Table) -> pa.Table:
        """The block's distinct passages at shared anchors, with the smallest
        and largest id that has each."""
        if not (len(left) and len(right)):
            return _table([], PASSAGES)
        short, row = _unpack_short(right["anchors"])
        wanted = short * buckets + right["bucket"].to_numpy()[row]
        order = np.argsort(wanted)
        wanted, many = wanted[order], _or_zeros(right["many"], row, np.bool_)[order]
        found, texts, behind = [], [], 0
        for ids, some, salts in _some_rows(left):
            p = Passages(some, salts, width)
            name = _name(p.anchor, buckets)
            at = np.minimum(np.searchsorted(wanted, name), len(wanted) - 1)
            hits = np.flatnonzero(wanted[at] == name)
            if len(hits):
                first, dealt = p.first[hits], many[at[hits]]
                part = np.stack([p.prints(hits), p.anchor[hits], first + behind, p.last[hits] - first + width,
                                 ids[p.document[hits]], p.salt[hits], np.zeros_like(hits)])
                found.append(part[:, ~dealt])
                if dealt.any():
                    index, place, content = p.windows(hits[dealt])
                    part = part[:, dealt][:, index]
                    part[1], part[2], part[3], part[6] = content, part[2] + place, width, place
                    found.append(part)
                texts.append(p.text)
                behind += len(p.text)
        if not found:
            return _table([], PASSAGES)
        prints, anchor, start, size, ids, salts, places = np.concatenate(found, axis=1)
        joined = np.frombuffer(b"".join(texts), np.uint8)
        names = prints ^ places
        order = np.argsort(names, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(names[order]) != 0))
        low, high = (least.reduceat(ids[order], starts) for least in (np.minimum, np.maximum))
        which = order[starts]
        block = left["block"][0].as_py()
        rows = []
        for b, begin, n, lo, hi, pr, sa, pl in _bucketed(anchor[which] % buckets, start[which], size[which], low, high,
                                                     prints[which], salts[which], places[which]):
            content = joined[np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            rows.append((b, block, zstandard.compress(content.tobytes(), 1),
                         *(x.tobytes() for x in (n.astype(np.uint16), lo, hi - lo, pr, sa)),
                         pl.astype(np.uint16).tobytes() if pl.any() else b""))
        return _table(rows, PASSAGES)

    def sort_passages(table: pa.Table) -> pa.Table:
        """For each passage of the bucket, the smallest and largest id that
        has each of its windows; windows that no other document has are left
        out.  They go back to the blocks that have the passage."""
        sizes, row = _unpack(table["sizes"], np.uint16)
        sizes = sizes.astype(np.int64)
        low, more, prints = (_values(table[c]) for c in ("low", "more", "prints"))
        high = low + more
        salts = _values(table["salts"], np.uint64)
        text = np.frombuffer(b"".join(map(zstandard.decompress, table["texts"].to_pylist())), np.uint8)
        ends = np.cumsum(sizes)
        places = _or_zeros(table["places"], row, np.uint16).astype(np.int64)
        distinct, which, number = np.unique(prints ^ places, return_index=True, return_inverse=True)
        least, most = np.full(len(distinct), NOBODY), np.full(len(distinct), -NOBODY)
        np.minimum.at(least, number, low)
        np.maximum.at(most, number, high)
        # One copy of each distinct passage, each followed by a zero byte.
        size = sizes[which]
        start = np.cumsum(size + 1) - size - 1
        joined = np.zeros(int((size + 1).sum()), np.uint8)
        source = np.repeat((ends - sizes)[which] - start, size)
        target = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
        joined[target] = text[target + source] + 1
        # Windows: suffixes that do not reach beyond their passage.
        windows = np.repeat(np.tile([True, False], len(distinct)),
                            np.stack([size - width + 1, np.full(len(size), width)], axis=1).ravel())
        order = suffix_array(joined, width, windows)
        run = np.cumsum(common_prefixes(joined, order, width) < width)
        owner = np.repeat(np.arange(len(distinct)), size + 1)[order]
        place = order - start[owner]
        # Windows of different groups never match.
        _, run = np.unique(np.stack([run.astype(np.uint64), salts[which][owner]]), axis=1, return_inverse=True) \
            if len(np.unique(salts)) > 1 else (None, run)
        smallest, largest = np.full(int(run.max(initial=0)) + 1, NOBODY), np.full(int(run.max(initial=0)) + 1, -NOBODY)
        np.minimum.at(smallest, run, least[owner])
        np.maximum.at(largest, run, most[owner])
        smallest, largest = smallest[run], largest[run]
        # Runs of windows of a passage with the same ids become one entry; the
        # largest id only matters where a later document counts too.
        ids = [smallest] if earlier_only else [smallest, largest]
        found = np.stack([owner, place, *ids])[:, smallest < largest]
        found = found[:, np.lexsort((found[1], found[0]))]
        steps = np.diff(found, axis=1)
        cut = np.append(True, (steps[0] != 0) | (steps[1] != 1) | (steps[2:] != 0).any(axis=0))[:found.shape[1]]
        first = np.flatnonzero(cut)
        last = np.append(first[1:], found.shape[1])[:len(first)] - 1
        entries = found[:, first]
        # Windows dealt out singly have their place in the whole passage.
        entries[1] = (entries[1] << 16 | found[1, last]) + places[which][entries[0]] * (1 << 16 | 1)
        starts = np.searchsorted(entries[0], np.arange(len(distinct) + 1))
        blocks_of = table["block"].to_numpy()[row]
        counts = (starts[1:] - starts[:-1])[number]
        pick = np.repeat(starts[:-1][number] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        chosen = entries[:, pick]
        chosen[0] = (distinct ^ places[which])[chosen[0]]
        return _table([(b, part.tobytes()) for b, part in
                       _bucketed(np.repeat(blocks_of, counts), chosen.T)], MATCHES)

    def mark(left: pa.Table, right: pa.Table) -> pa.Table:
        """Join the matches to the block's documents and merge their spans."""
        columns = 3 if earlier_only else 4
        matches = (_values(right["matches"]) if len(right) else np.empty(0, np.int64)).reshape(-1, columns)
        matches = matches[np.argsort(matches[:, 0], kind="stable")]
        keys, first_match, n_matches = np.unique(matches[:, 0], return_index=True, return_counts=True)
        kept, counted, starts, ends = [], [], [], []
        for ids, texts, salts in _some_rows(left):
            if not len(matches):
                kept += texts
                continue
            p = Passages(texts, salts, width)
            prints = p.prints()
            at = np.minimum(np.searchsorted(keys, prints), len(keys) - 1)
            matched = np.flatnonzero(keys[at] == prints)
            at = at[matched]
            counts = n_matches[at]
            pick = np.repeat(first_match[at] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            found, passage = matches[pick], np.repeat(matched, counts)
            base, document = p.first[passage], p.document[passage]
            other = found[:, 2] < ids[document]
            if not earlier_only:
                other |= found[:, 3] > ids[document]
            start = (base + (found[:, 1] >> 16))[other]
            end = (base + (found[:, 1] & 0xFFFF))[other] + width
            order = np.argsort(start, kind="stable")
            start, reach, document = start[order], np.maximum.accumulate(end[order]), document[other][order]
            new = np.append(True, (start[1:] > reach[:-1]) | (document[1:] != document[:-1]))[:len(start)]
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(start))[:len(first)] - 1
            document = document[first]
            start, end = start[first] - p.begins[document], reach[last] - p.begins[document]
            counted.append(np.bincount(document, minlength=len(texts)))
            starts.append(start)
            ends.append(end)
            bounds = np.append(0, np.cumsum(counted[-1]))
            for k in np.flatnonzero(counted[-1]).tolist():
                a, b = start[bounds[k]:bounds[k + 1]].tolist(), end[bounds[k]:bounds[k + 1]].tolist()
                rest = b"".join(texts[k][i:j] for i, j in zip([0, *b], [*a, len(texts[k])]))
                texts[k] = rest.decode("utf-8", "ignore").encode() if whole_characters else rest
            kept += texts
        offsets = np.append(0, np.cumsum(np.concatenate(counted))) if counted else np.zeros(len(left) + 1)
        starts, ends = (pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(
            np.concatenate([np.empty(0, np.int64), *x]))) for x in (starts, ends))
        return pa.table({"id": left["id"], "carried": left["carried"],
                         "n_bytes": pc.binary_length(left["content"]).cast(pa.int64()),
                         "kept": pa.array(kept, pa.binary()), "starts": starts, "ends": ends})

    found = documents.groupBy("block").applyInArrow(anchors, ANCHORS)
    repeated = found.groupBy("bucket").applyInArrow(shared, SHARED)
    texts = documents.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(passages, PASSAGES)
    matches = texts.groupBy("bucket").applyInArrow(sort_passages, MATCHES)
    return (documents.groupBy("block").cogroup(matches.groupBy("block"))
            .applyInArrow(mark, StructType([
                StructField("id", LongType()), documents.schema["carried"],
                StructField("n_bytes", LongType()), StructField("kept", BinaryType()),
                StructField("starts", ArrayType(LongType())), StructField("ends", ArrayType(LongType()))])))


ANCHORS = "bucket long, block int, anchors binary, often binary"
SHARED = "block int, bucket long, anchors binary, many binary"
PASSAGES = ("bucket long, block int, texts binary, sizes binary, low binary, more binary, "
            "prints binary, salts binary, places binary")
MATCHES = "block int, matches binary"
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows as an Arrow table with the columns of a simple schema text."""
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(values, ARROW_TYPES[kind])
                     for (name, kind), values in zip(fields, columns)})


def remove_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut from each document's ``text`` every byte covered by a string of
    ``width`` bytes that also starts in a document with a smaller ``doc_id``.

    Adds nothing to the rows: all columns of ``documents`` are returned, with
    ``text`` shortened.  Characters of which only a part remains are dropped.
    Null texts stay null.
    """
    others = [c for c in documents.columns if c != "text"]
    found = repeated_windows(documents.select(
        F.col("doc_id").cast("long").alias("id"), F.encode("text", "utf-8").alias("content"),
        F.lit(0).cast("long").alias("salt"),
        F.struct(*others, F.col("text").isNull().alias("had no text")).alias("carried")), width, whole_characters=True)
    return found.select(*[
        F.col("carried").getField(c).alias(c) if c != "text" else
        F.when(~F.col("carried").getField("had no text"), F.col("kept").cast("string")).alias("text")
        for c in documents.columns])
