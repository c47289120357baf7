"""Near-duplicate documents by circulant MinHash.

A document's set holds its distinct shingles, runs of a few words.  Two permutations of
the 32-bit numbers give the whole signature: the first scatters the shingles,
the second, shifted by one place for each coordinate, ranks them.  Documents
that agree on all coordinates of a band are candidates, and candidates are
linked when the exact Jaccard similarity of their full sets is high enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tillstar.llm.components import connected_components, written

SHINGLE = 4
BANDS, ROWS = 24, 4  # finds a pair of similarity 0.8 with probability 0.999997
PERCENT = 80


def _word_hashes(text: str) -> np.ndarray:
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words.  A shorter
    text is one run; without words the set is empty.  Words are separated by
    ASCII white space, and A-Z count as lower case."""
    words = _word_hashes(text or "")
    if not len(words):
        return words
    run = min(size, len(words))
    mixed = np.zeros(len(words) - run + 1, np.uint64)
    for k in range(run):
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + words[k:k + len(mixed)]
    return np.unique(mixed * np.uint64(0x94D049BB133111EB) + np.uint64(run))


def _permute(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = (x ^ x >> np.uint32(16)) * np.uint32(first)
    x = (x ^ x >> np.uint32(15)) * np.uint32(second)
    return x ^ x >> np.uint32(16)


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of a set that isn't empty."""
    scattered = _permute((shingles >> np.uint64(32)).astype(np.uint32), 0x21F0AAAD, 0x735A2D97)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    out = np.full(size, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(scattered), 4096):
        shifted = scattered[None, start:start + 4096] + shifts
        out = np.minimum(out, _permute(shifted, 0x7FEB352D, 0x846CA68B).min(axis=1))
    return out


SKETCH = pa.struct([("n_shingles", pa.int64()), ("fingerprint", pa.binary()), ("bands", pa.list_(pa.int64()))])


@F.arrow_udf(StructType([StructField("n_shingles", LongType()), StructField("fingerprint", BinaryType()),
                         StructField("bands", ArrayType(LongType()))]))
def sketch(text: pa.Array, shingle: pa.Array) -> pa.Array:
    """Size of the text's set, a 128-bit hash of it and a hash of each band."""
    rows = []
    for value, size in zip(text, shingle):
        shingles = shingle_set(value.as_py(), size.as_py())
        bands = []
        if len(shingles):
            coordinates = signature(shingles, BANDS * ROWS).reshape(BANDS, ROWS)
            bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) - (1 << 63)
                     for k, band in enumerate(coordinates)]
        rows.append({"n_shingles": len(shingles), "fingerprint": xxhash.xxh3_128_digest(shingles.tobytes()),
                     "bands": bands})
    return pa.array(rows, SKETCH)


@F.arrow_udf(BinaryType())
def packed_set(text: pa.Array, shingle: pa.Array) -> pa.Array:
    """The text's shingle hashes as packed 64-bit numbers."""
    return pa.array([shingle_set(t.as_py(), size.as_py()).tobytes() for t, size in zip(text, shingle)], pa.binary())


def links_within(table: pa.Table) -> pa.Table:
    """Link the documents of a block whose sets are similar enough.  Of the
    links, a forest that connects the same documents is returned."""
    ids = table["id"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    every, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[number]
    owner, column = owner[shared[number]], column[shared[number]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    # Count common shingles a few thousand columns at a time.
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        present = np.zeros((len(ids), 4096), np.float32)
        present[owner[a:b], column[a:b] - start] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common >= PERCENT * union
    label = np.full(len(ids), -1)
    roots, leaves = [], []
    for i in range(len(ids)):
        if label[i] >= 0:
            continue
        label[i] = i
        front = [i]
        while front:
            found = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
            label[found] = i
            roots += [ids[i]] * len(found)
            leaves += ids[found].tolist()
            front = found.tolist()
    return pa.table({"a": pa.array(leaves, pa.int64()), "b": pa.array(roots, pa.int64())})


def near_duplicates(documents: DataFrame, block: int = 1000, shingle: int = SHINGLE) -> DataFrame:
    """The near-duplicate component of each document.

    Takes ``doc_id`` long and ``text``; returns ``doc_id``, ``n_shingles`` and
    ``component_id``: the smallest id that can be reached over links between
    documents of which ``PERCENT`` of all their shingles, runs of ``shingle``
    words, are common.  Texts
    that are null or have no words are linked with nothing.

    Documents with equal sets form a class, compared once.  Classes that share
    a band form a candidate group, found without listing pairs.  A group's
    sets are compared ``block`` against ``block``, so that no task holds a
    whole large group, and only links leave a task.
    """
    sketches = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), sketch("text", F.lit(shingle)).alias("s"))
                       .select("doc_id", "s.*"), "sketches")
    classes = (sketches.where("n_shingles > 0").groupBy("fingerprint")
               .agg(F.min("doc_id").alias("class"), F.first("bands").alias("bands")))
    bands = classes.select("class", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("class").alias("leader"), F.max("class").alias("last"))
    candidates = (bands.join(leaders.where("leader < last"), "band").where("class != leader")
                  .select(F.col("class").alias("a"), F.col("leader").alias("b")))
    groups = connected_components(candidates)
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / block).alias("blocks"))
    members = (groups.join(blocks, "component")
               .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks"))))
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").dropDuplicates(["id"])
    sets = members.join(texts, "id").withColumn("shingles", packed_set("text", F.lit(shingle))).drop("text")
    # Each block meets every other block of its group once.
    met = (sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("component", "id", "shingles", F.least("own", "other").alias("first"),
                   F.greatest("own", "other").alias("second")))
    links = met.groupBy("component", "first", "second").applyInArrow(links_within, "a long, b long")
    found = connected_components(links)
    component = classes.join(found, classes["class"] == found["id"], "left").select(
        "fingerprint", F.coalesce("component", "class").alias("component_id"))
    return (sketches.join(component, "fingerprint", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
