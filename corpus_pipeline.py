"""Preparing a training corpus: five stages from raw documents to packed sequences.

Each stage is a function of (spark, docs, sf_dir) and works on all that the one before kept.
``run`` writes every stage's result to the cluster's shared folder and reads it again, so that
a lost executor costs no earlier stage. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.benchmarks import contaminated
from tessera.llm.common import read_corpus, staged
from tessera.llm.language import identify, learn_languages
from tessera.llm.lines import LONG_LINE, delete_repeated_lines
from tessera.llm.packing import pack
from tessera.llm.simhash import near_duplicates
from tessera.llm.tokenizing import tokenizer_file


def bundled(docs: DataFrame) -> DataFrame:
    """``docs`` with all but id and text in one column, so that no name of theirs meets one that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def unbundled(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns])


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts with a main language: one that covers at least half of their letters."""
    labelled = identify(bundled(docs), learn_languages(docs))
    return unbundled(labelled.where("lang_pred != 'und' and score >= 0.5"), docs)


def without_copied_lines(docs: DataFrame, leaving: str | None = None) -> DataFrame:
    """Delete later copies of lines. A document goes as a whole if nothing is left or nearly all of it came from one other.

    Documents whose column ``leaving`` is true come last, and go as soon as they lose a line.
    Adds ``others``, with the columns besides id and text, and ``lines_removed``.
    """
    leaves = F.col("others")[leaving] if leaving else F.lit(False)
    left = delete_repeated_lines(bundled(docs), long_line=LONG_LINE, last=leaves)
    kept = left.where((F.col("lines_removed") == 0) | (~leaves & (F.col("lines_removed") < F.col("n_lines")) & (F.col("copied_share") < 0.8)))
    size = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))
    return kept.withColumn("others", F.col("others").withField("n_chars", size))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete copied lines among all documents, and keep the first copy where later stages keep it.

    Were the first copy of a passage in a document that goes later, no copy would be left. So
    documents with a benchmark item, and near duplicates of an earlier document, come last here.
    Those that lose lines go at once, as what is left might no longer show why they should. So
    does a near duplicate if the document it repeats lost lines: the two would no longer be alike.
    """
    leaked = staged(contaminated(docs, read_corpus(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaked")
    clean = docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
    copies = staged(near_duplicates(clean).where("doc_id != component_id").select("doc_id", "component_id").distinct(), "near_copies")
    leaving = leaked.unionByName(copies.select("doc_id")).distinct().withColumn("_leaving", F.lit(True))
    marked = docs.join(leaving, "doc_id", "left").select(*docs.columns, F.coalesce("_leaving", F.lit(False)).alias("_leaving"))
    kept = without_copied_lines(marked, "_leaving")
    unchanged = kept.where("lines_removed = 0").select(F.col("doc_id").alias("component_id"))
    alone = copies.join(unchanged, "component_id", "left_anti").select("doc_id")
    return unbundled(kept, docs).join(alone, "doc_id", "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class. Documents without an id stay."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contaminated(docs, read_corpus(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens at the corpus's own mixture of sources."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", identified),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
