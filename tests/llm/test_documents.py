"""Operators on documents, compared with plain versions over small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.decontaminate import contamination
from tillstar.llm.near_duplicates import near_duplicates
from tillstar.llm.order_minhash import GRAM, SKETCHES, TUPLE, likeness, order_minhash
from tillstar.llm.pieces import decode_pieces, encode_and_decode, encode_pieces, read_model
from tillstar.llm.quality import score_quality
from tillstar.llm.repeats import common_prefixes, remove_repeats, repeated_windows, suffix_array
from tillstar.llm.toxicity import (ADDRESSED, NEGATED, NOTHING_FOUND, REPORTED, TARGETED, Grammar, learn_grammar,
                                   score_toxicity)

SCHEMA = "doc_id long, text string, lang string, block string"
ODD_TEXTS = [None, "", " ", "\n", "word", "Two  words ", "é😀 中文", "a\u0000b", "x" * 3000, "la " * 2000]


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents: odd texts, copies, near copies and shared passages."""
    base, shared = words(1, 120), words(2, 30)
    texts = [*ODD_TEXTS, base, base, base.replace(" ", "\t", 5), base + " more", base.upper(), shared,
             words(3, 20) + " " + shared, shared + "\n" + words(4, 50), *(words(k, 40) for k in range(5, 20))]
    return [(7 * i, t, ["en", "de", None][i % 3], "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_pieces_equal_the_librarys(spark, documents, rows):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = documents.select("doc_id", encode_pieces("text", model).alias("ids")).withColumn(
        "text", decode_pieces("ids", model)).collect()
    expected = {i: library.encode(t or "") for i, t, *_ in rows}
    assert {r.doc_id: r.ids for r in found} == expected
    decoded = {i: library.decode(ids) for i, ids in expected.items()}
    assert {r.doc_id: r.text for r in found} == decoded
    both = documents.select("doc_id", encode_and_decode("text", model).alias("pieces")).select("doc_id", "pieces.*")
    assert {r.doc_id: (r.ids, r.decoded) for r in both.collect()} == {i: (expected[i], decoded[i]) for i in expected}


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_sorts_all_suffixes(seed):
    r = np.random.default_rng(seed)
    text = r.integers(1, 2 + seed % 4, 200).astype(np.uint8)
    raw, depth = text.tobytes(), 32
    order = suffix_array(text, depth)
    starts = [raw[i:i + depth] for i in order]
    assert sorted(order.tolist()) == list(range(200)) and starts == sorted(starts)
    for a, b, n in zip(starts, starts[1:], common_prefixes(text, order, depth)[1:]):
        assert a[:n] == b[:n] and (a[n:n + 1] != b[n:n + 1] or n >= min(len(a), len(b)))
    wanted = r.random(200) < 0.2
    some = suffix_array(text, depth, wanted)
    assert sorted(some.tolist()) == np.flatnonzero(wanted).tolist()
    assert [raw[i:i + depth] for i in some] == sorted(raw[i:i + depth] for i in some)


def plain_repeats(rows: list[tuple]) -> dict[int, bytes]:
    """What remains of each text, by looking up every 50-byte string."""
    first: dict[bytes, int] = {}
    for i, t, *_ in sorted(rows):
        raw = (t or "").encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k:k + 50], i)
    kept = {}
    for i, t, *_ in rows:
        raw = (t or "").encode()
        gone = {p for k in range(len(raw) - 49) if first[raw[k:k + 50]] < i for p in range(k, k + 50)}
        kept[i] = bytes(b for k, b in enumerate(raw) if k not in gone)
    return kept


def test_repeats_are_cut_from_later_documents(documents, rows):
    found = repeated_windows(documents.select(
        F.col("doc_id").alias("id"), F.encode("text", "utf-8").alias("content"), F.lit(0).cast("long").alias("salt"),
        F.struct("block").alias("carried")), block_bytes=2000).collect()
    expected = plain_repeats(rows)
    assert {r.id: bytes(r.kept) for r in found} == expected
    assert all(r.n_bytes - len(r.kept) == sum(r.ends) - sum(r.starts) for r in found)
    cut = remove_repeats(documents)
    assert cut.columns == documents.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {
        i: None if t is None else expected[i].decode("utf-8", "ignore") for i, t, *_ in rows}


def test_windows_of_common_anchors_are_compared_in_separate_tasks(spark, rows):
    """A string of 49 bytes with other text around it in every document, and
    with the same text in a few."""
    string = words(70, 20)[:49]
    rows = rows + [(1000 + i, f"{words(100 + i % 55, 8)} {string} {words(200 + i % 50, 8)}", "en", "extra") for i in range(60)]
    more = spark.createDataFrame(rows, SCHEMA).select(
        F.col("doc_id").alias("id"), F.encode("text", "utf-8").alias("content"), F.lit(0).cast("long").alias("salt"),
        F.struct("block").alias("carried"))
    expected = plain_repeats(rows)
    for common in (1, 20, 1000):
        found = repeated_windows(more, block_bytes=2000, common=common).collect()
        assert {r.id: bytes(r.kept) for r in found} == expected, common


def test_near_duplicates_equal_all_pairs(documents, rows):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
    for block in (2, 1000):
        found = near_duplicates(documents, block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_benchmark_windows_are_found(spark, documents, rows):
    item = words(2, 30)
    benchmark = spark.createDataFrame([("q1", item[:120]), ("q1", item[:120]), ("q2", "WORD!"), ("q3", None), (None, "two")],
                                      "item_id string, text string")
    found = {r.carried.doc_id: r for r in contamination(documents, benchmark).collect()}
    texts = {i: t for i, t, *_ in rows}
    assert {i for i, r in found.items() if "q2" in r["items"]} == {i for i, t in texts.items() if t == "word"}
    hit = [i for i, t in texts.items() if t and item in t]
    assert {i for i, r in found.items() if "q1" in r["items"]} == set(hit)
    for i in hit:
        (span,) = found[i].spans
        assert texts[i][span.start:span.end] in item[:120] and found[i].n_hit == len(texts[i][span.start:span.end].split())


def plain_fingerprint(text: str) -> list[int]:
    """Order MinHash with lists and loops instead of arrays."""
    def mix(x):
        x = (x ^ x >> 16) * 0x7FEB352D % 2**32
        x = (x ^ x >> 15) * 0x846CA68B % 2**32
        return x ^ x >> 16

    size = min(GRAM, len(text))
    keys, seen = [], Counter()
    for start in range(len(text) - size + 1):
        gram = text[start:start + size]
        h = 0
        for k, c in enumerate(gram, 1):
            h = (mix((h + ord(c)) % 2**32) + k) % 2**32
        keys.append(mix((h + seen[gram] * 0x9E3779B1) % 2**32))
        seen[gram] += 1
    out = []
    for s in range(1, SKETCHES + 1):
        odd = s * 0x9E3779B97F4A7C15 % 2**64 >> 32 | 1
        chosen = sorted(sorted(range(len(keys)), key=lambda i: (keys[i] * odd % 2**32, i))[:TUPLE])
        h = 0
        for k, i in enumerate(chosen):
            h = mix((h * 31 + keys[i] + k) % 2**32)
        out.append(h)
    return out


def test_fingerprints_equal_a_plain_version(documents, rows):
    texts = {i: t or "" for i, t, *_ in rows}
    found = {r.doc_id: r.f for r in documents.select("doc_id", order_minhash("text").alias("f")).collect()}
    for i, text in texts.items():
        assert [int(found[i][k:k + 8], 16) for k in range(0, 8 * SKETCHES, 8)] == plain_fingerprint(text)


def test_fingerprints_follow_edits_and_order(spark):
    text = words(60, 400)
    half = len(text) // 2
    edits = [text, text[:-40] + words(61, 8), text[half:] + text[:half], words(62, 400)]
    pairs = spark.createDataFrame([(text, e) for e in edits], "a string, b string")
    near = [r.n for r in pairs.select(order_minhash("a").alias("a"), order_minhash("b").alias("b")).select(
        likeness("a", "b").alias("n")).collect()]
    assert near[0] == 1 > near[1] > near[2] > near[3] and near[1] > 0.7 and near[3] < 0.1


def test_toxicity_is_learned_from_labels(spark):
    # Invented insults; "gromp" takes endings.
    rows = [(i, f"{words(i, 30)}. You {['grompel', 'grompish', 'zork'][i % 3]} {words(i + 500, 5)}" if i % 4 == 0
             else words(i, 40), int(i % 4 == 0)) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = learn_grammar(data.where("doc_id < 300"), data.select("doc_id", "toxic"))
    scored = data.where("doc_id >= 300").select("toxic", score_toxicity("text", grammar).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.toxic == 1) for r in scored)
    assert grammar.score(None) == grammar.score("") == pytest.approx(NOTHING_FOUND)
    nothing = learn_grammar(data, data.select("doc_id", "toxic").limit(0))
    assert nothing.insults == [] and nothing.score("you zork") == pytest.approx(NOTHING_FOUND)


def found(grammar: Grammar, text: str) -> list[str]:
    return [kind for kind, _ in grammar.found(text)]


def test_clauses_change_what_an_insult_means():
    grammar = Grammar(["gromp"], ["smash you"])  # invented insults and threats
    assert found(grammar, "He said: fine. You gromp! Not a gromp. They called it gromp. Gromp, you!") == [
        "insult at someone", "negated insult", "reported insult", "insult", "insult at someone"]
    assert found(grammar, "I smash you. I never smash you, gromp; he wrote: smash you") == ["threat", "negated threat", "insult at someone", "threat"]
    assert grammar.score("you gromp") > 0.5 > grammar.score("not a gromp")
    long = "and so on " * 100
    assert found(grammar, f"You. Not {long} a gromp. They called {long} it gromp") == ["negated insult", "reported insult"]


def test_signs_that_are_partly_letters_bound_no_word():
    grammar = Grammar(["gromp"])
    assert grammar.score("5 m²gromp") == grammar.score("½gromp agromp") == pytest.approx(NOTHING_FOUND)
    assert found(grammar, "5 m² gromp. 7gromp") == ["insult", "insult"]


def test_composed_machine_equals_its_parts():
    r = random.Random(11)
    parts = [REPORTED, NEGATED, TARGETED, ADDRESSED]
    whole = REPORTED.then(NEGATED).then(TARGETED).then(ADDRESSED)
    for _ in range(500):
        states, state = [p.start for p in parts], whole.start
        for symbol in r.choices(["insult", "threat", "target", "negation", "report"], k=12):
            state, out, _ = whole.arcs[state, symbol]
            for k, part in enumerate(parts):
                states[k], symbol, _ = part.step(states[k], symbol)
            assert out == symbol


def test_threats_are_learned(spark):
    rows = [(i, f"{words(i, 20)} will smash you {words(i + 500, 5)}" if i % 4 == 0 else f"{words(i, 20)} smash it, thank you", int(i % 4 == 0))
            for i in range(200)]  # invented
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = learn_grammar(data, data.select("doc_id", "toxic"))
    assert grammar.threats == ["smash you"] and grammar.insults == ["will"]


def test_quality_tells_junk_from_prose(spark):
    r = random.Random(5)
    junk = ["".join(r.choice("#*%$&|") for _ in range(80)) for _ in range(5)]
    rows = [(i, words(i, 60), "en") for i in range(200)] + [(900 + i, t, "en") for i, t in enumerate(junk)] + [
        (990, None, None), (991, "", "en")]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200, 2)] + [(None, 1), (900, 0)], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert len(found) == len(rows)
    assert not any(found[i].kept for i in (900, 901, 902, 903, 904, 990, 991))
    assert sum(found[i].kept for i in range(200)) >= 170


def test_quality_sees_word_order(spark):
    """Words that begin and end alike: only their order tells prose from junk."""
    r = random.Random(8)
    ring = [f"naa{c}naa" for c in "bcdfghjklmpqrstvwxyz"]
    prose = [" ".join(ring[(start + k) % 20] for k in range(40)) for start in (r.randrange(20) for _ in range(150))]
    junk = [" ".join(r.sample(ring * 2, 40)) for _ in range(5)]
    rows = [(i, t, "en") for i, t in enumerate(prose + junk)]
    labels = spark.createDataFrame([(i, 1) for i in range(120)], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert not any(found[150 + i] for i in range(5))
    assert sum(found[i] for i in range(150)) >= 140


def test_quality_limits_for_languages_with_little_trusted_text(spark):
    r = random.Random(9)
    known = words(1, 100).split()
    junk = "".join(r.choice("#*%$&| ") for _ in range(300))
    rows = [(i, " ".join(r.choices(known, k=60)), "de" if i in (200, 201) else "fr" if i == 203 else "en") for i in range(204)]
    rows += [(300, junk, "de"), (301, junk, "fr")]
    labels = spark.createDataFrame([(i, 1) for i in [*range(150), 200]], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert [found[i] for i in (200, 201, 203, 300, 301)] == [True, True, True, False, False]


def test_quality_of_a_trusted_text_equals_that_of_a_model_without_it(spark):
    """Counts taken out one text at a time, compared with counting the others."""
    r = random.Random(10)
    rows = [(i, " ".join(r.choice("abcdefghijklmnopqrst") for _ in range(60)), "en") for i in range(100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    def perplexity(trusted):
        labels = spark.createDataFrame([(i, 1) for i in trusted], "doc_id long, quality int")
        return {r.doc_id: r.perplexity for r in score_quality(documents, labels).collect()}[0]

    # Only the discounts, which come from all trusted texts, may differ a little.
    assert perplexity(range(100)) == pytest.approx(perplexity(range(1, 100)), rel=0.03)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert near_duplicates(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert contamination(none, benchmark).count() == 0
    assert none.select(order_minhash("text")).count() == 0
    assert score_quality(none, labels).count() == 0
    assert learn_grammar(none, labels).insults == []
