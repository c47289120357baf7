"""Periodic runs, secrets and reordered texts, compared with plain versions.

All texts, passwords and keys here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tillstar.llm.fill_in_middle import CODE_POINT, cut, fill_in_middle, restored
from tillstar.llm.periodic_runs import periodic_runs, runs, strongest
from tillstar.llm.secret_scan import BASE_RULES, Rule, Scanner, find_secrets

ODD_TEXTS = [None, "", " \n", "word", "é😀 中文", "a\u0000b", "la " * 3000, "x" * 5000]


def plain_runs(words: list) -> list[tuple]:
    """All runs, by comparing the words with themselves at every distance."""
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("seed", range(300))
def test_runs_equal_a_plain_search(seed):
    r = random.Random(seed)
    words = [r.randrange(1 + seed % 5) for _ in range(r.randint(0, 120))]
    for _ in range(seed % 4):
        start, period = r.randint(0, len(words)), r.randint(1, 9)
        root = words[start:start + period]
        words[start:start + period] = (root * r.randint(2, 8))[:60]
    assert sorted(map(tuple, runs(words).tolist())) == plain_runs(words)


def test_repeated_words_are_collapsed(spark):
    rows = [(0, "so  no no no no\tno no end"), (1, " a b" * 5 + " x x x x x x")] + [(10 + i, t) for i, t in enumerate(ODD_TEXTS)]
    found = {r.id: r for r in spark.createDataFrame(rows, "id long, text string").select("id", periodic_runs("text").alias("f"))
             .select("id", "f.*", strongest("f.runs").alias("best")).collect()}
    assert [tuple(x) for x in found[0].runs] == [(1, 6, 1)] and found[0].collapsed == "so no end"
    assert [tuple(x) for x in found[1].runs] == [(0, 10, 2), (10, 6, 1)] and found[1].collapsed == "a b x"
    assert tuple(found[1].best) == (10, 6, 1) and found[10].best is None
    assert [found[10 + i].collapsed for i in range(len(ODD_TEXTS))] == ["", "", "", "word", "é😀 中文", "a\u0000b", "la", "x" * 5000]


PLAIN_RULES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": ("(AKIA)([A-Z0-9]+)", 16),
    "hex": ("()([0-9a-f]+)", 24),
}


def plain_secrets(text: str) -> list[tuple]:
    found = [(m.start(), k, m.end()) for k, (kind, (pattern, least)) in enumerate(PLAIN_RULES.items())
             for m in re.finditer(pattern, text, re.A | re.I * (kind == "assign")) if len(m[2]) >= least]
    return [(list(PLAIN_RULES)[k], start, end) for start, k, end in sorted(found)]


def test_secrets_equal_those_of_each_rule_alone(spark):
    parts = ["password", "Token", "secret", "api_key", "APIKEY", "pass", ":", "=", " ", "  ", '"', "'", "AKIA", "AKIAB", "é",
             "ABCD1234EFGH", "0a1b2c3d", "deadbeef00", "token:token=hunter22", "secret=ab.token: hunter22", "-", "\n"]
    r = random.Random(3)
    texts = ["".join(r.choices(parts, k=r.randint(0, 14))) for _ in range(5000)] + ODD_TEXTS
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: [tuple(s) for s in r.found] for r in rows.select("id", find_secrets("text", BASE_RULES).alias("found")).collect()}
    assert found == {i: plain_secrets(t or "") for i, t in enumerate(texts)}


def test_service_tokens_and_own_rules():
    token = "ghp_" + "aB3" * 12
    assert Scanner((Rule("github", "gh[opsur]_", "[A-Za-z0-9]", 36),)).find(f"é {token}.") == [("github", 2, 42)]
    scan = Scanner((Rule("pin", "(pin|code)+ ", "[0-9]", 4),))
    assert scan.find("codepin 12 pincode 1234, pin 56789") == [("pin", 11, 23), ("pin", 25, 34)]
    with pytest.raises(ValueError):
        Scanner((Rule("broken", "(a", "b", 1),))


def test_reordered_texts_can_be_restored(spark):
    texts = [f"text {i} with <S>" if i % 50 == 0 else f"text {i}\né😀 " * (i % 7) for i in range(1000)] + ODD_TEXTS
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id long, text string, form string")
    found = rows.select("id", "text", fill_in_middle("text", "id").alias("cut")).select(
        "id", "text", "cut.*", restored("cut.output", "cut.form").alias("again")).collect()
    forms = {"psm": 0, "spm": 0, "plain": 0}
    for r in found:
        text = r.text or ""
        assert r.again == text and r.n == len(text)
        assert r.form == "plain" or not ("<S>" in text or not text)
        if r.form == "psm":
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            assert r.output == f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        forms[r.form] += bool(text) and "<S>" not in text
    assert 0.85 < 1 - forms["plain"] / sum(forms.values()) < 0.95 and 0.1 < forms["spm"] / (forms["psm"] + forms["spm"]) < 0.3


def test_texts_are_cut_between_units():
    words = r"\S+\s*"
    assert cut("one two three four", [1, 3, 0, 99], words) == {
        "n": 4, "form": "psm", "prefix_chars": 4, "middle_chars": 10, "output": "<P>one <S>four<M>two three "}
    assert cut("ab", [0, 2, 0, 0], CODE_POINT)["output"] == "<S><P><M>ab"
    with pytest.raises(ValueError):
        cut(" begins with a space", [0, 0, 0, 0], words)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert none.select(periodic_runs("text"), find_secrets("text"), fill_in_middle("text", "id")).count() == 0
    assert none.select(F.explode(find_secrets("text"))).collect() == []
