"""Find passages of benchmark items in documents.

One Aho-Corasick automaton holds every window of the items' words.  Each text
is normalised and scanned once; matches are mapped back to words, and the
words to places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tillstar.llm.workers import release_memory

WINDOW = 10
# Windows in one automaton; more windows are scanned for in further passes.
WINDOWS_A_PASS = 500_000

# ASCII letters and digits and all other characters beyond ASCII make words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_WORD_BYTES = {*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)}
_NORMAL = bytes(b if (b := _LOWER.get(c, c)) in _WORD_BYTES else 32 for c in range(256))


def normal_words(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, with A-Z as lower case."""
    return (text or "").encode().translate(_NORMAL).split()


@F.udf(ArrayType(BinaryType()), useArrow=False)
def item_windows(text: str | None) -> list[bytes]:
    """Each run of WINDOW words of an item, or all of a shorter item's."""
    words = normal_words(text)
    return [b" ".join(words[k:k + WINDOW]) for k in range(max(1, len(words) - WINDOW + 1))] if words else []


def _automaton(windows: list[tuple[bytes, list[str]]]) -> ahocorasick.Automaton:
    """Maps ' word word ' to its number of words and its items."""
    found = ahocorasick.Automaton()
    for window, items in windows:
        # Latin-1 gives one character for each byte.
        found.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, items))
    found.make_automaton()
    return found


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, merged runs of matched words as (first, end), items."""
    words = normal_words(text)
    line = f" {b' '.join(words).decode('latin-1')} "
    runs: list[list[int]] = []
    items: set[str] = set()
    counted, at = 0, 0
    for end, (size, owners) in automaton.iter(line):
        # The match ends with the space after its last word.
        counted += line.count(" ", at, end)
        at = end
        first = counted - size
        items.update(owners)
        while runs and runs[-1][1] >= first:
            first = min(first, runs.pop()[0])
        runs.append([first, counted])
    return len(words), [(a, b) for a, b in runs], items


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``text``): ``n_words``, ``n_hit``
    (words inside a benchmark window), ``items`` (sorted ids, as text, of items
    with a window in the text) and ``spans`` (the matched places as start and
    end character).  All columns but ``text`` are kept in ``carried``.

    ``benchmark`` has ``item_id`` and ``text``; null texts have no words.  Its
    windows are handed to every task in parts of at most WINDOWS_A_PASS, and
    the documents pass through one scan for each part.
    """
    windows = (benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(item_windows("text")).alias("w"))
               .where("item is not null").groupBy("w").agg(F.array_sort(F.collect_set("item")).alias("items")))
    result = documents.select(
        "text", F.struct(*[c for c in documents.columns if c != "text"]).alias("carried"),
        F.lit(None).cast("long").alias("n_words"), F.array().cast("array<array<long>>").alias("runs"),
        F.array().cast("array<string>").alias("items"))
    part: list[tuple[bytes, list[str]]] = []
    for row in windows.toLocalIterator():
        part.append((bytes(row["w"]), row["items"]))
        if len(part) == WINDOWS_A_PASS:
            result, part = _pass(result, part), []
    result = _pass(result, part)
    return result.select("carried", "text", "n_words", F.aggregate(
        "runs", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0]).alias("n_hit"), "items",
        places("text", "runs").alias("spans"))


def _pass(documents: DataFrame, windows: list[tuple[bytes, list[str]]]) -> DataFrame:
    """Scan for some of the windows and add what they match to the rows."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        automaton = _automaton(windows) if windows else None
        for batch in batches:
            words, runs, items = [], [], []
            for text, known, owners in zip(batch["text"], batch["runs"].to_pylist(), batch["items"].to_pylist()):
                text = text.as_py()
                n, new, more = scan(text, automaton) if automaton else (len(normal_words(text)), [], set())
                words.append(n)
                runs.append(_merged([*map(tuple, known), *new]) if known else new)
                items.append(sorted({*owners, *more}))
            yield pa.RecordBatch.from_arrays(
                [batch["text"], batch["carried"], pa.array(words, pa.int64()),
                 pa.array(runs, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))],
                names=["text", "carried", "n_words", "runs", "items"])

    return documents.mapInArrow(match, documents.schema)


def _merged(runs: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, end in sorted(runs):
        if out and out[-1][1] >= first:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


@F.udf(ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())])), useArrow=False)
def places(text: str | None, runs: list[list[int]]) -> list[tuple[int, int]]:
    """The characters that runs of words cover in the original text."""
    if not runs:
        return []
    words = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
    return [(words[first][0], words[end - 1][1]) for first, end in runs]
