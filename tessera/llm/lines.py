"""Removing repeated runs of lines, wherever in the corpus they were first.

Every line gets a place in one long sequence: its document's number times 2**32, plus its own. Prefix doubling
ranks the suffixes of that sequence: the rank of a run of 2k lines is the rank of the pair
(first k lines, next k lines), given out in sorted order. Suffixes of equal rank at depth k
form the common-prefix interval at that depth. A run that occurs once can't be part of a
longer repeated run, so only members of intervals with two or more suffixes go on, and the
loop ends when none are left, after about log2(longest repeated run) turns.

In each interval the smallest place is the original; every other member is a later copy, and
the lines it covers are deleted. Runs shorter than ``min_lines`` stay, so that stock lines do,
unless a single line is a long passage of its own.

Order is by document id. Lines are compared without surrounding white space; blank lines take
no part and stay. Null and empty texts have no lines. The first copy of every line survives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import read_corpus, running_total, staged

LONG_LINE = 50  # words
COPIES = T.StructType([T.StructField("lines_removed", T.IntegerType()), T.StructField("n_lines", T.IntegerType()), T.StructField("copied_share", T.DoubleType()),
                       T.StructField("copied_runs", T.ArrayType(T.StructType([
                           T.StructField("line", T.IntegerType()), T.StructField("lines", T.IntegerType()), T.StructField("original", T.LongType())])))])


def _intervals(rows: DataFrame, keys: list[str], *others: str) -> DataFrame:
    """Members of intervals of equal ``keys`` with two or more: (place, rank, first, *others), ranked in the order of ``keys``."""
    groups = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min("place").alias("first")).where("n > 1")
    ranked = running_total(groups, keys, "n", "rank").select(*keys, "rank", "first")
    return staged(rows.join(ranked, keys).select("place", "rank", "first", *others), "line_ranks")


def _deeper(now: DataFrame, shift: int) -> DataFrame:
    """Intervals of runs that go on for ``shift`` more lines."""
    head = now.select("place", F.col("rank").alias("head"))
    tail = now.select((F.col("place") - shift).alias("place"), F.col("rank").alias("tail"))
    return _intervals(head.join(tail, "place"), ["head", "tail"])


def repeated_runs(lines: DataFrame, min_lines: int) -> DataFrame:
    """Later copies among ``lines`` (place, key, long): (place, length, first), at every depth that was ranked.

    Runs of fewer than ``min_lines`` lines count only if they are one ``long`` line.
    """
    now, depth = _intervals(lines, ["key"], "long"), 1
    found = None
    while not now.isEmpty():
        if depth >= min_lines or depth == 1:
            copies = now.where("place != first" if depth >= min_lines else "place != first and long")
            copies = copies.select("place", F.lit(depth).alias("length"), "first")
            found = copies if found is None else found.unionByName(copies)
        shift = depth if depth >= min_lines else min(depth, min_lines - depth)
        now, depth = _deeper(now, shift), depth + shift
    return found if found is not None else now.select("place", F.lit(depth).alias("length"), "first")


def _is_long(line: Column, words: int) -> Column:
    """Whether a line has ``words`` words, or as many characters as these usually take: not all scripts put spaces between words."""
    return (F.length(line) >= 6 * words) | ((F.length(line) >= 2 * words - 1) & (F.size(F.split(line, r"(?U)\s+")) >= words))


def delete_repeated_lines(docs: DataFrame, min_lines: int = 2, text_col: str = "text", id_col: str = "doc_id",
                          long_line: int | None = None, last: Column | None = None) -> DataFrame:
    """``docs`` without later copies of runs of ``min_lines`` lines or more, and of single lines of ``long_line`` words or more.

    Adds ``n_lines`` (non-blank), ``lines_removed``, ``copied_share``, the largest share of the
    characters that was copied from one other document, and ``copied_runs``: first line, number
    of lines and the place of the original. Columns of these names are replaced.

    Documents for which ``last`` is true come after all others, so none of their lines is the original of another's.
    """
    kept = docs.drop(*COPIES.names)
    # written once: another scan could be split, and so numbered, in another way
    texts = staged(kept.withColumn("_row", F.monotonically_increasing_id()), "numbered_texts")
    split = F.filter(F.transform(F.split(text_col, "\n"), lambda x: F.trim(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))), lambda x: x != "")
    key = lambda x: F.struct(F.unhex(F.md5(x)).alias("key"), (_is_long(x, long_line) if long_line else F.lit(False)).alias("long"))
    rows = texts.select("_row", F.col(id_col).alias("_id"), (F.lit(False) if last is None else last).alias("_last"), F.transform(split, key).alias("keys")).where(F.size("keys") > 0)
    rows = staged(rows, "line_keys")
    begin = running_total(rows.select("_last", "_id", "_row", F.lit(1).alias("one")), ["_last", "_id", "_row"], "one", "number").select("_row", F.shiftleft("number", 32).alias("begin"))
    begin = staged(begin, "line_begin")
    lines = rows.join(begin, "_row").select("begin", F.posexplode("keys").alias("at", "line")).select((F.col("begin") + F.col("at")).alias("place"), "line.*")
    runs = repeated_runs(lines, min_lines)

    at = F.col("place").bitwiseAND((1 << 32) - 1)
    found = runs.select((F.col("place") - at).alias("begin"), F.struct(at.alias("at"), "length", "first").alias("run"))
    copies = found.groupBy("begin").agg(F.collect_list("run").alias("_runs")).join(begin, "begin").select("_row", "begin", "_runs")
    names, position = kept.columns, kept.columns.index(text_col)
    schema = T.StructType([*kept.schema.fields, *COPIES.fields])

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, begins, found = (batch.column(c).to_pylist() for c in (text_col, "begin", "_runs"))
            results = [without_copies(t, b, r or []) for t, b, r in zip(texts, begins, found)]
            columns = [batch.column(c) for c in names]
            columns[position] = pa.array([r[0] for r in results], pa.string())
            kind = pa.list_(pa.struct([("line", pa.int32()), ("lines", pa.int32()), ("original", pa.int64())]))
            new = [pa.array([r[1] for r in results], pa.int32()), pa.array([r[2] for r in results], pa.int32()), pa.array([r[3] for r in results], pa.float64()),
                   pa.array([r[4] for r in results], kind)]
            yield pa.RecordBatch.from_arrays(columns + new, names=schema.names)

    return texts.join(copies.hint("shuffle_hash"), "_row", "left").drop("_row").mapInArrow(delete, schema)


def without_copies(text: str | None, begin: int | None, runs: list[dict]) -> tuple[str | None, int, int, float, list[dict]]:
    """The text without the lines that ``runs`` cover, and where they were copied from. ``begin``: place of its first line."""
    if text is None:
        return None, 0, 0, 0.0, []
    lines = text.split("\n")
    filled = [i for i, x in enumerate(lines) if x.strip()]
    if not runs:
        return text, 0, len(filled), 0.0, []
    runs = sorted(runs, key=lambda r: (r["at"], -r["length"]))
    gone, out = np.zeros(len(filled), bool), []
    for r in runs:
        gone[r["at"]:r["at"] + r["length"]] = True
        if out and out[-1]["original"] - out[-1]["line"] == r["first"] - r["at"] and r["at"] <= out[-1]["line"] + out[-1]["lines"]:
            out[-1]["lines"] = max(out[-1]["lines"], r["at"] + r["length"] - out[-1]["line"])
        elif not out or r["at"] + r["length"] > out[-1]["line"] + out[-1]["lines"]:
            out.append({"line": r["at"], "lines": r["length"], "original": r["first"]})
    source = np.full(len(filled), begin >> 32)
    for r in sorted(runs, key=lambda r: r["length"]):  # the longest run that has a line tells its source
        source[r["at"]:r["at"] + r["length"]] = r["first"] >> 32
    size = np.array([len(lines[i].strip()) for i in filled])
    _, owner = np.unique(source, return_inverse=True)
    share = np.bincount(owner, size * (source != begin >> 32)).max() / size.sum()
    drop = {filled[i] for i in np.flatnonzero(gone)}
    return "\n".join(x for i, x in enumerate(lines) if i not in drop), len(drop), len(filled), float(share), out


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of runs of two or more lines and of single long lines."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return delete_repeated_lines(docs, long_line=LONG_LINE)
