"""Language identification of whole texts, with spans for mixed-language text.

The writing system of a word narrows the candidate languages to those seen in it. Each word
then gets a score per candidate from letter triples, and the Viterbi path through the words,
with a penalty for every switch, labels spans. A text's language is the one that covers most
of its letters; ``score`` is that share of its letters.

Null texts and texts without letters are ``und`` with score 0 and no spans, as is every text
when nothing was learned. Ties go to the language that sorts first. Rows are never merged.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import crc_fold, in_bytes, read_corpus, texts_of

#: First code points of the Unicode ranges in which one writing system ends and another begins.
SCRIPTS = [(0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
           (0x900, "devanagari"), (0x980, "indic"), (0xE00, "thai"), (0xE80, "asian"), (0x10A0, "georgian"), (0x1100, "hangul"),
           (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
           (0x3130, "hangul"), (0x3190, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
           (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x40000, "other")]
NAMES = sorted({name for _, name in SCRIPTS})
BUCKETS = 1 << 16
SWITCH = 12.0  # natural-log units that a change of language must gain
RULED_OUT = -30.0
MIN_SHARE = 0.01  # of a language's letters in a writing system, to be a candidate there


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case letter or 0, and its writing system."""
    lower = np.zeros(0x110000, np.uint32)
    for c in range(0x40000):
        if (t := chr(c)).isalpha():
            lower[c] = ord(t.lower()) if len(t.lower()) == 1 else c
    first = np.array([s for s, _ in SCRIPTS])
    script = np.array([NAMES.index(n) for _, n in SCRIPTS], np.uint8)
    return lower, script[np.searchsorted(first, np.arange(0x110000), "right") - 1]


def word_features(texts: list[str]) -> dict[str, np.ndarray]:
    """Letter triples and words of several texts at once.

    ``triples``: a hash per letter with its neighbours; ``begin``: each word's first place in
    it; ``doc``, ``start``, ``end``, ``script``: each word's text, character offsets and
    writing system.
    """
    lower, script = _letters()
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
    low = lower[points]
    at = np.flatnonzero(low)
    with np.errstate(over="ignore"):
        mixed = low[at - 1] * np.uint32(0x9E3779B1) + low[at] * np.uint32(0x85EBCA77) + low[np.minimum(at + 1, len(low) - 1)] * np.uint32(0xC2B2AE3D)
        triples = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16)).astype(np.int64)
    begin = np.flatnonzero(np.diff(at, prepend=-9) > 1)
    first, last = at[begin], np.append(at[begin[1:] - 1], at[-1:])
    bounds = np.cumsum([1] + [len(t) + 1 for t in texts])
    doc = np.searchsorted(bounds, first, "right") - 1
    return {"triples": triples, "begin": begin, "doc": doc, "start": first - bounds[doc], "end": last + 1 - bounds[doc],
            "script": script[points[first]]}


class LanguageModel:
    """Log-probabilities of letter triples per language; its size depends on the number of languages only."""

    def __init__(self, counts: pd.DataFrame, scripts: pd.DataFrame):
        self.languages = sorted(set(counts["lang"]))
        n = len(self.languages)
        table = np.zeros((n, BUCKETS))
        place = {x: i for i, x in enumerate(self.languages)}
        table[counts["lang"].map(place).to_numpy(int), counts["bucket"].to_numpy(int)] = counts["n"]
        self.table = (np.log(table + 0.1) - np.log(table.sum(1, keepdims=True) + 0.1 * BUCKETS)).astype(np.float32)
        seen = np.zeros((n, len(NAMES)))
        seen[scripts["lang"].map(place).to_numpy(int), scripts["script"].to_numpy(int)] = scripts["n"]
        self.candidates = seen / np.maximum(seen.sum(1, keepdims=True), 1) >= MIN_SHARE

    def word_scores(self, f: dict[str, np.ndarray]) -> np.ndarray:
        scores = np.stack([np.add.reduceat(t[f["triples"]], f["begin"]) for t in self.table], 1).astype(np.float64)
        allowed = self.candidates.T[f["script"]]
        return np.where(allowed, scores - scores.max(1, keepdims=True), np.where(allowed.any(1, keepdims=True), RULED_OUT, 0.0))

    def label(self, texts: list[str]) -> Iterator[tuple[str, float, list[dict]]]:
        f = word_features(texts) if self.languages else {"doc": np.zeros(0, int)}
        words = np.bincount(f["doc"], minlength=len(texts))
        if not len(f["doc"]):
            yield from (("und", 0.0, []) for _ in texts)
            return
        path = best_path(self.word_scores(f), words[words > 0])
        ends = np.cumsum(words)
        size = np.diff(np.append(f["begin"], len(f["triples"])))
        for last, n in zip(ends, words):
            if not n:
                yield "und", 0.0, []
                continue
            own = slice(last - n, last)
            labels, start, end = path[own], f["start"][own], f["end"][own]
            share = np.bincount(labels, size[own], len(self.languages))
            cut = np.flatnonzero(np.diff(labels, prepend=-1))
            stop = np.append(cut[1:], n) - 1
            yield (self.languages[int(share.argmax())], float(share.max() / share.sum()),
                   [{"lang": self.languages[labels[a]], "start": int(start[a]), "end": int(end[b])} for a, b in zip(cut, stop)])


def best_path(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The best label per word: sum of scores less SWITCH per change, for texts laid end to end.

    Most texts have one language, and for them the path is proven constant without a walk: if
    no run of words gains more than SWITCH / 2 in another language, then no detour pays.
    """
    first = np.cumsum(lengths) - lengths
    single = np.add.reduceat(scores, first).argmax(1)
    path = np.repeat(single, lengths)
    gain = scores - scores[np.arange(len(path)), path][:, None]
    # each text starts far below the one before, so that a running minimum never reaches back
    fall = np.repeat(np.arange(len(lengths)) * -1e7, lengths)[:, None]
    total = np.cumsum(gain, 0)
    total = total - np.repeat(total[first] - gain[first], lengths, 0) + fall
    best = np.maximum.reduceat(total - np.minimum.accumulate(np.minimum(total - gain, fall), 0), first).max(1)
    mixed = np.flatnonzero(best > SWITCH / 2)
    mixed = mixed[np.argsort(-lengths[mixed], kind="stable")]
    while len(mixed):
        some, mixed = np.split(mixed, [max(1, 20_000_000 // int(lengths[mixed[0]] * scores.shape[1]))])
        _walk(scores, first[some], lengths[some], path)
    return path


def _walk(scores: np.ndarray, first: np.ndarray, lengths: np.ndarray, path: np.ndarray) -> None:
    """Viterbi over texts side by side, longest first, one word of each at a time."""
    value = scores[first]
    back = np.zeros((int(lengths[0]), *value.shape), np.int16)
    still = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts longer than t words
    for t in range(1, int(lengths[0])):
        n = still[t]
        now = value[:n]
        top = now.argmax(1)
        other = now[np.arange(n), top][:, None] - SWITCH
        stay = now >= other
        back[t, :n] = np.where(stay, np.arange(now.shape[1]), top[:, None])
        value[:n] = np.where(stay, now, other) + scores[first[:n] + t]
    label = value.argmax(1)
    for t in range(int(lengths[0]) - 1, -1, -1):
        n = still[t]
        path[first[:n] + t] = label[:n]
        label[:n] = back[t, np.arange(n), label[:n]] if t else label[:n]


def learn_languages(docs: DataFrame, per_language: int = 4000, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``per_language`` random labelled texts of each language (all, if fewer)."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    sample = known.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(texts_of(batch.column("text")), object)
            for lang in set(langs):
                held = totals.setdefault(lang, np.zeros(BUCKETS + len(NAMES), np.int64))
                for part in in_bytes(texts[langs == lang], len, 1 << 20):
                    f = word_features(part)
                    held[:BUCKETS] += np.bincount(f["triples"], minlength=BUCKETS)
                    held[BUCKETS:] += np.bincount(f["script"], minlength=len(NAMES))
        for lang, held in totals.items():
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(held[at])], ["lang", "bucket", "n"])

    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    scripts = counts[counts["bucket"] >= BUCKETS].assign(script=lambda x: x["bucket"] - BUCKETS)
    return LanguageModel(counts[counts["bucket"] < BUCKETS], scripts)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_spans``; columns of these names are replaced."""
    kept = docs.drop("lang_pred", "score", "lang_spans")
    added = "lang_pred string, score double, lang_spans array<struct<lang: string, start: int, end: int>>"
    schema = docs.sparkSession.createDataFrame([], added).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred kilobytes per language
    spans = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(text_col))
            found = [x for part in in_bytes(texts, len, 1 << 20) for x in shared.value.label(part)]
            lang, score, parts = zip(*found) if found else ((), (), ())
            new = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(parts, spans)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *schema.names])

    return kept.mapInArrow(label, type(schema)([*kept.schema.fields, *schema.fields]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds; the fourth is held out."""
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", crc_fold("doc_id", 4) == 2)
    model = learn_languages(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text", "lang_spans")
