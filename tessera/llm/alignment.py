"""Aligning the tokens that two tokenizers give the same text.

Tokenizer A is a byte-level BPE (``.json``) that reads a space and the text; B is a
SentencePiece model that puts this space there itself. Where a token of A and one of B end at
the same byte, the text is cut; the tokens between two cuts form a group, and every A-B pair
of token occurrences inside a group is a link. How many documents hold a pair of ids linked
tells which id of B stands for an id of A.

Token ends of A and B are merged along their merge path: binary searches on equally spaced
diagonals find where each piece of the merge starts, so all pieces have the same work and are
merged side by side, one step of every piece at a time. Each piece numbers the groups it
meets from zero; adding up the pieces before it makes the numbers whole again, also for
groups that span pieces. A long text without spaces is spread over pieces like any other.

Neither tokenizer merges across a space or line feed between two words, so each word is
encoded and merged once per bucket of documents. A bucket is bounded by its words, and keeps
documents as lists of word numbers until the counts of the whole corpus are known; then only
the distinct pairs of each bucket are looked up, not those of each document.

A text that is null, empty, or that either tokenizer does not give back byte for byte has no
tokens: zeros and an empty ``groups``. Repeated rows and ids count as documents of their own.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.llm.common import discard, read_corpus, staged
from tessera.llm.tokenizing import gathered, tokenizer_file

#: A space or line feed between two characters that aren't white space: both tokenizers start anew there.
WORD_START = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: Texts with white space of another kind than this, or none at all.
IRREGULAR = (r"^$|^[ \n]|[ \n]$|[ \n][ \n]|[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
#: A letter with a full stop or comma at the end of a word: the stop is encoded apart, as it has the same ids after any word.
STOPPED = r"[A-Za-zÀ-ÖØ-öø-ɏ][.,]$"
STOPS = ((".",), (",",))  # keys that no word can have
#: How byte-level tokenizers cut a text before merging.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters beyond Latin, Greek and Cyrillic: libraries may know them by different versions of Unicode.
LATER = re.compile("[^\0-\u052f]")
SIDE = 20  # bits of a pair's number that hold the id of B
BUCKET_WORDS, BUCKET_DISTINCT = 8_000_000, 400_000


def merged_groups(a: np.ndarray, b: np.ndarray, work: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of B, from the ascending byte offsets where they end.

    Both must end at the same last offset. ``work`` is the number of merge steps in a piece.
    """
    n, m = len(a), len(b)
    diagonal = np.arange(0, n + m, work)
    low, high = np.maximum(diagonal - m, 0), np.minimum(diagonal, n)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(low), bool)
        first[open_] = a[middle[open_]] <= b[diagonal[open_] - 1 - middle[open_]]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, diagonal - low
    sizes_a, sizes_b = np.diff(i, append=n), np.diff(j, append=m)
    beyond = np.full(work + 1, np.iinfo(np.int64).max)  # lets the last piece run past the end
    a, b = np.append(a, beyond), np.append(b, beyond)
    group_a, group_b, cuts = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), np.zeros(len(i), np.int64)
    for _ in range(work):
        next_b = b[j]
        from_a = a[i] <= next_b
        group_a[i[from_a]] = cuts[from_a]
        from_b = ~from_a
        group_b[j[from_b]] = cuts[from_b]
        cuts += from_b & (a[i - 1] == next_b) & (i > 0)  # both tokens end here
        i, j = i + from_a, j + from_b
    before = np.cumsum(cuts) - cuts
    return group_a[:n] + np.repeat(before, sizes_a), group_b[:m] + np.repeat(before, sizes_b)


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """Ids of words under both tokenizers, and the bytes of each id."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        alphabet = _byte_alphabet()
        entries = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, number in entries.items():
            self.a_bytes[number] = bytes(alphabet[c] for c in entry) if all(c in alphabet for c in entry) else entry.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self.a_bytes, self.b_bytes))
        with open(a_path, encoding="utf-8") as file:
            config = json.load(file)
        before = config.get("pre_tokenizer") or {}
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                        and not config.get("normalizer") and not any("\n" in p or "▁" in p.lstrip("▁") or re.search(STOPPED[:-1], p) for p in pieces))
        # ids in the order of merging are ranks, which a faster library of the same algorithm reads
        merged = [entries["".join(m if isinstance(m, list) else m.split(" "))] for m in config["model"]["merges"]]
        self.ranked = None
        if self.by_word and merged == sorted(merged):
            import tiktoken

            set_of = set(merged)
            special = {entry: number for entry, number in entries.items() if number not in set_of and len(self.a_bytes[number]) > 1}
            ranks = {self.a_bytes[number]: number for entry, number in entries.items() if entry not in special}
            self.ranked = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})

    def words(self, text: str) -> list[str]:
        """What to encode apart: words without the space before them, or with the line feed before them.

        A word that starts with other white space keeps its space, so that it can't be taken for one of these.
        """
        if not text:
            return []
        parts = WORD_START.split(" " + text) if self.by_word else [" " + text]
        return [w[1:] if w[0] == " " and not w[1:2].isspace() and self.by_word else w for w in parts]

    def _ids_of_a(self, text: str) -> list[int]:
        if self.ranked and not LATER.search(text):
            return self.ranked.encode_ordinary(text)
        return self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids

    @staticmethod
    def _written(word: str) -> str:
        return word if word[:1] in (" ", "\n") else " " + word

    def _together(self, parts: list[str]) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Ids of parts that can stand in one text, and how many each has; None if the text doesn't come back."""
        spaced = [" a", *parts]  # a first word, whose space B adds
        text = "".join(spaced)
        whole = text.encode()
        ends = np.cumsum(pc.binary_length(pa.array(spaced)).to_numpy(), dtype=np.int64)
        out = []
        for table, sizes, ids in ((self.a_bytes, self.a_sizes, self._ids_of_a(text)),
                                  (self.b_bytes, self.b_sizes, self.b.encode(text[1:]))):
            if table is self.b_bytes and b"".join(map(table.__getitem__, ids)) != whole:
                return None
            ids = np.asarray(ids, np.int64)
            reached = np.cumsum(sizes[ids])
            if reached[-1] != len(whole):  # a byte-level tokenizer can only leave bytes out
                return None
            places = np.searchsorted(reached, ends) + 1
            out.append((ids[places[0]:], np.diff(places)))
        return out

    def encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and for B: ids of all words, and how many each word has; none where the bytes don't come back."""
        found = []
        apart = [k for k, w in enumerate(words) if w in STOPS or w[:1] == " " or w[-1:].isspace() or "▁" in w]
        order = np.concatenate([np.setdiff1d(np.arange(len(words)), apart), apart]).astype(np.int64)
        plain = len(words) - len(apart)
        for at in range(0, plain, 250):
            part = [words[k] for k in order[at:min(at + 250, plain)]]
            found += [x] if (x := self._together(list(map(self._written, part)))) else map(self._alone, part)
        found += [self._alone(words[k]) for k in apart]
        back, out = np.argsort(order), []
        for ids, counts in ([np.concatenate([np.zeros(0, np.int64), *(f[side][part] for f in found)]) for part in (0, 1)] for side in (0, 1)):
            starts = np.cumsum(counts) - counts
            out.append((ids[gathered(starts[back], counts[back])], counts[back]))
        return out

    def _alone(self, word: str) -> list[tuple[np.ndarray, np.ndarray]]:
        nothing = (np.zeros(0, np.int64), np.zeros(1, np.int64))
        if word in STOPS:
            return self._together([*word])
        if word[:1] != " " or self.by_word and not word[1:2].isspace():
            return self._together([self._written(word)]) or [nothing, nothing]
        a, b = self._ids_of_a(word), self.b.encode(word[1:])
        if any(b"".join(map(table.__getitem__, ids)) != word.encode() for table, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            return [nothing, nothing]
        return [(np.asarray(ids, np.int64), np.array([len(ids)])) for ids in (a, b)]


@functools.lru_cache(maxsize=1)
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    return TokenizerPair(a_path, b_path)


class _Numbers(dict):
    """Numbers words in the order they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Bucket:
    """Documents as lists of word numbers, and what each distinct word aligns to."""

    def __init__(self, pair: TokenizerPair):
        self.pair, self.numbers, self.known, self.size = pair, _Numbers(), 0, 0
        self.documents: list[tuple] = []  # id, word numbers, totals, groups
        self.texts: list[bytes] = []
        self.totals = np.zeros((0, 4), np.int64)  # per word: tokens of A and of B, groups, links
        self.sizes, self.pairs, self.times = [], [], []  # distinct links of the words
        self.endings = [f"{i}{end}".encode() for end in ",|;" for i in range(max(len(pair.a_bytes), len(pair.b_bytes)))]

    def _learn(self, words: list[str]) -> None:
        (a, n_a), (b, n_b) = self.pair.encode(words)
        group_a, group_b = merged_groups(np.cumsum(self.pair.a_sizes[a]), np.cumsum(self.pair.b_sizes[b]))
        groups = int(group_a[-1]) + 1 if len(a) else 0
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        word_of = np.zeros(groups, np.int64)
        word_of[group_a] = np.repeat(np.arange(len(words)), n_a)
        count = lambda weights=None: np.bincount(word_of, weights, len(words)).astype(np.int64)
        self.totals = np.concatenate([self.totals, np.stack([n_a, n_b, count(), count(in_a * in_b)], 1)])
        # groups as text: the ids of A, then those of B, each with the sign that follows it
        width, last_a, last_b = len(self.endings) // 3, np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        line = np.zeros(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a + width * last_a
        line[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b + 2 * width * last_b
        signs, ends = list(map(self.endings.__getitem__, line.tolist())), np.cumsum(n_a + n_b).tolist()
        self.texts += [b"".join(signs[s:e]) for s, e in zip([0, *ends], ends)]
        # distinct ids of each group before pairing them, so that a group of many equal tokens stays small
        (a, times_a), (b, times_b) = (np.unique(g << 32 | x, return_counts=True) for g, x in ((group_a, a), (group_b, b)))
        of_b = np.bincount(b >> 32, minlength=groups)
        partners, mine = of_b[a >> 32], np.cumsum(of_b) - of_b
        other, id_ = gathered(mine[a >> 32], partners), (1 << 32) - 1
        self.pairs.append(np.repeat(a & id_, partners) << SIDE | b[other] & id_)
        self.times.append(np.repeat(times_a, partners) * times_b[other])
        self.sizes.append(np.bincount(np.repeat(word_of[a >> 32], partners), minlength=len(words)))

    def _numbers(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The numbers of each text's words. Arrow splits most texts, so that only distinct words become Python strings."""
        odd = pc.match_substring_regex(texts, IRREGULAR).to_numpy(zero_copy_only=False) | (not self.pair.by_word)
        parts = pc.split_pattern(pc.replace_substring(texts.filter(pa.array(~odd)), "\n", " \n"), " ")
        coded = parts.flatten().dictionary_encode()
        stopped = pc.match_substring_regex(coded.dictionary, STOPPED)
        words = pc.if_else(stopped, pc.utf8_slice_codeunits(coded.dictionary, 0, -1), coded.dictionary).to_pylist()
        stop = np.where(pc.ends_with(coded.dictionary, "."), *(self.numbers[s] for s in STOPS))
        both = np.stack([np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)), np.where(stopped, stop, -1)], 1, dtype=np.int32)
        numbers = both[coded.indices.to_numpy()].ravel()
        held = numbers >= 0
        ends = np.append(0, np.cumsum(held))[2 * np.cumsum(parts.value_lengths().to_numpy())]
        numbers = numbers[held]
        regular = iter(np.split(numbers, ends)[:len(ends)])
        out = []
        for text, is_odd in zip(texts if odd.any() else itertools.repeat(None), odd):
            words = self.pair.words(text.as_py()) if is_odd else ()
            out.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)) if is_odd else next(regular))
        return out

    def add(self, ids: list, texts: pa.StringArray, keep_groups: bool) -> None:
        numbers = self._numbers(texts)
        new = list(itertools.islice(self.numbers, self.known, None))
        for at in range(0, len(new), 50_000):
            self._learn(new[at:at + 50_000])
        self.known = len(self.numbers)
        for key, n in zip(ids, numbers):
            totals = self.totals[n]
            if not len(n) or not totals[:, 0].all():
                self.documents.append((key, n[:0], [0] * 4, "", ""))
                continue
            text = b"".join(map(self.texts.__getitem__, n.tolist()))[:-1]
            self.documents.append((key, n, totals.sum(0).tolist(), text.decode() if keep_groups else None, hashlib.sha256(text).hexdigest()))
            self.size += len(n)

    def full(self) -> bool:
        return self.size > BUCKET_WORDS or self.known > BUCKET_DISTINCT

    def rows(self, number: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """The bucket's documents, its words' links, and its distinct pairs with their number of documents."""
        def batch(rows: int, **columns) -> pa.RecordBatch:
            columns["bucket"] = np.full(rows, number)
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema],
                                              schema=schema)

        self.numbers, self.texts = _Numbers(), []  # not needed any more
        joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        pairs, places = np.unique(joined(self.pairs), return_inverse=True)
        sizes, held, seen = joined(self.sizes), np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        starts = np.cumsum(sizes) - sizes
        for _, n, *_ in self.documents:
            here = places[gathered(starts[n], sizes[n])]
            order = np.arange(len(here))
            seen[here] = order  # the last place of each pair stands for the document
            held[here[seen[here] == order]] += 1
        for at in range(0, len(self.documents), 5_000):
            keys, words, totals, groups, digests = zip(*self.documents[at:at + 5_000])
            n_a, n_b, n_groups, n_links = zip(*totals)
            yield batch(len(keys), id=keys, words=[w.tobytes() for w in words], n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=n_links,
                        groups=groups, digest=digests)
        yield batch(1, words=[sizes.astype("<i4").tobytes()], places=[places.astype("<i4").tobytes()], times=[joined(self.times).astype("<i8").tobytes()])
        for at in range(0, len(pairs), 100_000):
            part = slice(at, at + 100_000)
            yield batch(len(pairs[part]), pair=pairs[part], place=np.arange(len(pairs))[part], held=held[part])


def aligned(docs: DataFrame, a_path: str, b_path: str, text_col: str = "text", id_col: str = "doc_id", keep_groups: bool = False) -> DataFrame:
    """One row per row of ``docs``: how its tokens of A and B line up.

    ``n_a`` and ``n_b`` count its tokens, ``n_groups`` and ``n_links`` its groups and links.
    ``count_sum`` adds up, over its links, how many documents hold the link's pair of ids;
    ``n_best`` counts the links whose pair is held by as many as any pair of the same id of A.
    ``digest`` is the SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``; ``keep_groups``
    returns that text too, in ``groups``, which takes several times the room of the documents.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    totals = ["n_a", "n_b", "n_groups", "n_links"]
    schema = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("id", rows.schema["id"].dataType),
                           *(T.StructField(c, T.LongType()) for c in [*totals, "pair", "held"]), T.StructField("place", T.IntegerType()),
                           *(T.StructField(c, T.StringType()) for c in ("groups", "digest")),
                           *(T.StructField(c, T.BinaryType()) for c in ("words", "places", "times"))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        pair, number = tokenizer_pair(a_path, b_path), TaskContext.get().partitionId() << 32
        bucket, arrow = Bucket(pair), to_arrow_schema(schema)
        for batch in batches:
            for at in range(0, batch.num_rows, 4_000):
                part = batch.slice(at, 4_000)
                bucket.add(part.column("id").to_pylist(), part.column("text").fill_null(""), keep_groups)
                if bucket.full():
                    yield from bucket.rows(number, arrow)
                    bucket, number = Bucket(pair), number + 1
        if bucket.documents:
            yield from bucket.rows(number, arrow)

    found = staged(rows.mapInArrow(align, schema), "alignments")
    held = found.where("pair is not null").select("bucket", "pair", "place", "held")
    counts = held.groupBy("pair").agg(F.sum("held").alias("held"))
    best = F.col("held") == F.max("held").over(Window.partitionBy(F.shiftright("pair", SIDE)))
    counts = staged(counts.withColumn("best", best), "pair_counts")
    looked_up = held.select("bucket", "pair", "place").join(counts, "pair").select(F.col("bucket").alias("from_bucket"), "place", "held", "best")
    out = T.StructType([schema["id"], *(T.StructField(c, T.LongType()) for c in [*totals, "n_best", "count_sum"]), schema["groups"], schema["digest"]])

    def total(left: pa.Table, right: pa.Table) -> pa.Table:
        held, best = np.zeros(right.num_rows, np.int64), np.zeros(right.num_rows, np.int64)
        place = right.column("place").to_numpy()
        held[place], best[place] = right.column("held").to_numpy(), right.column("best").to_numpy()
        own = pc.is_null(left.column("places"))
        words = left.filter(pc.invert(own)).to_pylist()[0]
        sizes, places, times = np.frombuffer(words["words"], "<i4"), np.frombuffer(words["places"], "<i4"), np.frombuffer(words["times"], "<i8")
        ends = np.cumsum(sizes)
        sums = [np.append(0, np.cumsum(times * x[places])) for x in (best, held)]
        per_word = np.stack([s[ends] - s[ends - sizes] for s in sums], 1)
        rows = left.filter(own)
        scores = np.array([per_word[np.frombuffer(w.as_py(), "<i4")].sum(0) for w in rows.column("words")]).reshape(-1, 2)
        columns = {"n_best": pa.array(scores[:, 0]), "count_sum": pa.array(scores[:, 1])}
        return pa.table({f.name: columns.get(f.name, rows.column(f.name) if f.name in rows.column_names else None) for f in out})

    documents = found.where("pair is null").drop("pair", "held", "place")
    summed = documents.groupBy("bucket").cogroup(looked_up.groupBy("from_bucket")).applyInArrow(total, out)
    return summed.withColumnRenamed("id", id_col) if keep_groups else summed.drop("groups").withColumnRenamed("id", id_col)


def document_alignments(spark: SparkSession, data_dir: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How the tokens of every document line up between the byte-level and the piece tokenizer."""
    found = aligned(read_corpus(spark, data_dir, "documents"), a_path or tokenizer_file("byte_bpe_50k.json"), b_path or tokenizer_file("piece_bpe_32k.model"))
    return found.withColumnRenamed("digest", "groups_sha256")
