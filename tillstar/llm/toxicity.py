"""Score toxicity by a weighted grammar of clauses instead of single words.

Each word of a clause has a class: insult, threat, target, negation or reported
speech.  Small transducers read the classes one after another and change what
follows: an insult after a negation becomes a negated insult, one after a target
an insult at someone.  They are composed to a single machine, whose last part
gives each thing found a weight.  Insults, threats and weights are learned from
labelled documents; inflected insults are learned as stems, threats as a word
before a target.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# At most so many labelled documents are learned from, taken by hash of the id.
LABELLED_DOCUMENTS = 20_000
STEM_SIZES = range(3, 11)
# How unlikely chance must make a stem's toxic documents: about one in e**16.
EVIDENCE = 16.0

# Function words of the four languages that the clause grammar reads.
TARGETS = "you your youre he she they them du ihr euch dich er sie ihn tu toi vous il elle ils eux tú usted ellos ella"
NEGATIONS = "not never no nobody isnt arent dont nicht kein keine nie niemals ne jamais aucun nunca ningún jamás"
REPORTS = "said says wrote called quoted claims sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó"
CLASSES = {w: c for c, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words.split()}

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_ENDS = ".!?;:\n"
CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")

# Toxic and harmless documents assumed to hold each thing before any is seen.
ASSUMED = {"insult": (3, 1), "insult at someone": (4, 1), "negated insult": (1, 2), "reported insult": (1, 2),
           "threat": (5, 1), "negated threat": (1, 2), "reported threat": (1, 2)}
SYMBOLS = ["target", "negation", "report", *ASSUMED]
# The score of a document in which nothing is found.
NOTHING_FOUND = 0.02


@dataclass
class Transducer:
    """Arcs from a state over a symbol to the next state, with the symbol put in
    its place and a weight.  Without an arc, a symbol is passed on unchanged."""

    arcs: dict[tuple, tuple]
    start: object = 0

    def step(self, state: object, symbol: str) -> tuple[object, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 0.0))

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""
        start = self.start, other.start
        arcs, states = {}, [start]
        for a, b in states:
            for symbol in SYMBOLS:
                next_a, written, weight = self.step(a, symbol)
                next_b, out, more = other.step(b, written)
                arcs[(a, b), symbol] = (next_a, next_b), out, weight + more
                if (next_a, next_b) not in states:
                    states.append((next_a, next_b))
        return Transducer(arcs, start)


def after(mark: str, changes: dict[str, str], once: bool = False) -> Transducer:
    """Change symbols that follow ``mark``, or only the next of them."""
    return Transducer({(0, mark): (1, mark, 0.0)} | {(1, a): (0 if once else 1, b, 0.0) for a, b in changes.items()})


REPORTED = after("report", {"insult": "reported insult", "threat": "reported threat"})
NEGATED = after("negation", {"insult": "negated insult", "threat": "negated threat"}, once=True)
TARGETED = after("target", {"insult": "insult at someone"})
# "Idiot, you": the target comes last.
ADDRESSED = after("insult", {"target": "insult at someone"}, once=True)


@dataclass
class Grammar:
    """Learned insults and threats, and the chance that a document is toxic if
    the only thing found in it is the one named."""

    insults: list[str]
    threats: list[str] = field(default_factory=list)
    chances: dict[str, float] = field(default_factory=lambda: {k: a / (a + b) for k, (a, b) in ASSUMED.items()})

    def __post_init__(self) -> None:
        weights = Transducer({(0, k): (0, k, -math.log(1 - c)) for k, c in self.chances.items()})
        self.machine = REPORTED.then(NEGATED).then(TARGETED).then(ADDRESSED).then(weights)
        self.finder = ahocorasick.Automaton()
        for kind, phrases in (("insult", self.insults), ("threat", self.threats)):
            for s in phrases:
                self.finder.add_word(s, (kind, len(s)))
        self.finder.make_automaton()

    def __reduce__(self):
        return Grammar, (self.insults, self.threats, self.chances)

    def found(self, text: str | None) -> Iterator[tuple[str, float]]:
        """The insults and threats of the text as the machine sees them, with
        their weights.  Only clauses that hold some are read."""
        text = (text or "").lower()
        hits: dict[int, str] = {}
        # An automaton without phrases can't be searched.
        for end, (kind, size) in self.finder.iter(text) if self.insults or self.threats else ():
            start = end + 1 - size
            if not start or not WORD.match(text, start - 1):
                hits[start] = kind
        done = 0
        for start in sorted(hits):
            if start < done:
                continue
            begin = max(done, *(text.rfind(c, done, start) + 1 for c in CLAUSE_ENDS))
            mark = CLAUSE_END.search(text, start)
            done = mark.end() if mark else len(text)
            state = self.machine.start
            for word in WORD.finditer(text, begin, done):
                kind = hits.get(word.start()) or CLASSES.get(word[0])
                if kind:
                    state, out, weight = self.machine.arcs[state, kind]
                    if weight:
                        yield out, weight

    def score(self, text: str | None) -> float:
        """The chance that at least one thing found makes the text toxic."""
        return 1 - (1 - NOTHING_FOUND) * math.exp(-sum(weight for _, weight in self.found(text)))


def _phrases(text: str | None) -> set[str]:
    """The stems of a text's words, and its words that stand before a target."""
    text = (text or "").lower()
    found, last = set(), None
    for word in WORD.finditer(text):
        if last and CLASSES.get(word[0]) == "target" and text[last.end():word.start()] == " ":
            found.add(f"{last[0]} {word[0]}")
        last = word
    return found | {w[:k] for w in set(WORD.findall(text)) for k in STEM_SIZES if k <= len(w)}


def _phrase_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and harmless documents of each batch that have each phrase."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            counts[toxic].update(_phrases(text.as_py()))
        phrases = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(phrases, pa.string()), *(pa.array([counts[k][s] for s in phrases], pa.int64()) for k in (1, 0))],
            names=["phrase", "toxic", "harmless"])


def _choose(telling: dict[str, int]) -> tuple[list[str], list[str]]:
    """Insults and threats among phrases and their numbers of toxic documents.
    A stem is as long as it can be without losing documents."""
    insults: list[str] = []
    for s in sorted((s for s in telling if " " not in s), key=len):
        if s.startswith(tuple(insults)) or any(i.startswith(s) for i in insults):
            continue
        longer = s
        while more := [x for x in telling if len(x) == len(longer) + 1 and x.startswith(longer) and " " not in x
                       and telling[x] >= 0.98 * telling[s]]:
            longer = more[0]
        insults.append(longer)
    return insults, [s for s in telling if " " in s and not s.startswith(tuple(insults))]


def learn_grammar(documents: DataFrame, labels: DataFrame) -> Grammar:
    """Learn from ``documents`` (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``toxic`` 0 or 1) covers, up to LABELLED_DOCUMENTS of them.
    Without labels the grammar knows no insults and threats."""
    known = (labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(LABELLED_DOCUMENTS))
    # The bound above is also the bound of what is broadcast.
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")
    totals = dict(known.groupBy("toxic").count().collect())
    share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
    evidence = -math.log(share) * F.col("toxic") + (3 * math.log(1 - share) - 2) * F.col("harmless")
    # Only phrases that toxic documents have and others hardly reach the driver.
    telling = (texts.mapInArrow(_phrase_counts, "phrase string, toxic long, harmless long").groupBy("phrase")
               .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
               .where((evidence > EVIDENCE) & F.expr("toxic >= 4 and harmless <= 0.05 * toxic")).select("phrase", "toxic").collect())
    insults, threats = _choose(dict(sorted(map(tuple, telling))))
    grammar = Grammar(insults, threats)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each thing found."""
        seen: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                seen.update((kind, toxic) for kind in {k for k, _ in grammar.found(text.as_py())})
        yield pa.RecordBatch.from_pylist([{"kind": k, "toxic": t, "n": n} for (k, t), n in seen.items()],
                                         pa.schema([("kind", pa.string()), ("toxic", pa.int32()), ("n", pa.int64())]))

    seen = {(r[0], r[1]): r[2] for r in texts.mapInArrow(count, "kind string, toxic int, n long")
            .groupBy("kind", "toxic").agg(F.sum("n")).collect()}
    chances = {k: (a + seen.get((k, 1), 0)) / (a + b + seen.get((k, 1), 0) + seen.get((k, 0), 0))
               for k, (a, b) in ASSUMED.items()}
    return Grammar(insults, threats, chances)


def score_toxicity(text: str | Column, grammar: Grammar) -> Column:
    """Toxicity from 0 to 1; null and empty texts score NOTHING_FOUND."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(t.as_py()) for t in texts], pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, DoubleType())(text)
