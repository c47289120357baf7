"""Clean a corpus of documents and encode it for training.

Each stage takes the documents that the stage before it kept, is written as a
table and read again.  ``run`` applies all stages to the ``documents`` table of
a folder that also holds ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import written
from tillstar.llm.decontaminate import contamination
from tillstar.llm.near_duplicates import near_duplicates
from tillstar.llm.pieces import encode_and_decode, read_model
from tillstar.llm.queries import is_held_out, table
from tillstar.llm.repeats import remove_repeats
from tillstar.llm.toxicity import learn_grammar, score_toxicity

# Words in the runs by which documents are compared.
SHINGLE = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject."""
    grammar = learn_grammar(docs, table(spark, sf_dir, "labels").where(~is_held_out("doc_id")))
    return docs.where(score_toxicity("text", grammar) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, and all
    documents without an id."""
    copies = near_duplicates(docs, shingle=SHINGLE).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which
    nothing remains are dropped.  Texts that were null or empty before stay.
    A column ``n_chars`` follows the texts."""
    had_text = "had text"
    while had_text in docs.columns:
        had_text += "?"
    cut = remove_repeats(docs.withColumn(had_text, F.col("text") != "")).where(
        F.col("text").isNull() | (F.col("text") != "") | ~F.col(had_text)).drop(had_text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    found = contamination(docs, table(spark, sf_dir, "benchmark")).where("n_hit = 0")
    return found.select(*["text" if c == "text" else F.col("carried").getField(c).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' piece ids, beside the text to which they decode."""
    others = [c for c in docs.columns if c not in ("text", "piece_ids")]
    encoded = docs.select(F.struct(*others).alias("carried"), encode_and_decode("text", read_model()).alias("pieces"))
    return encoded.select(*[F.col("pieces.decoded").alias(c) if c == "text" else F.col("carried").getField(c).alias(c)
                            for c in docs.columns if c != "piece_ids"], F.col("pieces.ids").alias("piece_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs
