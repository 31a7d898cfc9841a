"""Encoding whole texts with public tokenizer files, remembering the words already seen.

A tokenizer's own library encodes about 1 MB of prose a second. Natural text repeats its
words, so each Python worker keeps a bounded table from word to ids and sends only new words
to the library. This is exact for tokenizers that never merge across white space, which
``WordEncoder`` reads from the tokenizer's own settings; texts or tokenizers where it cannot
be sure go to the library whole.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata

import numpy as np

MOST_WORDS = 1_000_000  # entries kept per worker before the table starts afresh


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def version_digest(path: str) -> str:
    """Digest of everything that decides a text's ids: the file and the library's version."""
    import sentencepiece
    import tokenizers

    library = f"sentencepiece {sentencepiece.__version__}" if path.endswith(".model") else f"tokenizers {tokenizers.__version__}"
    with open(path, "rb") as file:
        return hashlib.sha256(library.encode() + b"\0" + file.read()).hexdigest()


def _word_mode(config: dict) -> str | None:
    """How words can be encoded one by one: "spaced" if a word takes the space before it,
    "bare" if white space vanishes, None if neither is certain."""
    if config.get("truncation") or config.get("padding") or config.get("model", {}).get("type") != "BPE":
        return None
    before, normal = config.get("pre_tokenizer") or {}, config.get("normalizer")
    if before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not normal:
        return "spaced"
    steps = before.get("pretokenizers", [])
    kinds = [n.get("type") for n in (normal or {}).get("normalizers", [])]
    if ([s.get("type") for s in steps] == ["Split", "ByteLevel"] and steps[0].get("behavior") == "Removed"
            and steps[0].get("invert") and not steps[1].get("add_prefix_space") and not steps[1].get("use_regex", True)
            and set(kinds) <= {"NFC", "Replace", "Lowercase"}):
        return "bare"
    return None


class _Words(dict):
    """Numbers words in the order they are first looked up and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)  # word i: ids[starts[i]:starts[i + 1]]

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


def gathered(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Places of several stretches, one stretch after another."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


class WordEncoder:
    """Ids or counts of texts, as the library gives them without added special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.pieces, self.mode = None, None
        if path.endswith(".model"):
            import sentencepiece

            self.pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            size = self.pieces.get_piece_size()
        else:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(path)
            with open(path, encoding="utf-8") as file:
                self.mode = _word_mode(json.load(file))
            self.mark = "\n" if self.mode == "spaced" else " \x01 "  # stands between new words sent in one text
            mark = self._encode([self.mark])[0]
            special = [t.content for t in self.library.get_added_tokens_decoder().values()]
            if len(mark) != 1 or any(c.isspace() for t in special for c in t):
                self.mode = None
            self.mark_id = mark[0]
            # tokens that begin (spaced) or end (bare) a word, and the tokens of stops after a word
            vocabulary = self.library.get_vocab(with_added_tokens=False)
            edge = {"spaced": lambda t: t.startswith("Ġ"), "bare": lambda t: t.endswith(self.library.model.end_of_word_suffix or "\0")}.get(self.mode)
            self.edge = np.zeros(max(vocabulary.values()) + 3, bool)
            self.edge[[i for t, i in vocabulary.items() if edge and edge(t)]] = True
            self.edge = self.edge if self.edge.any() else None
            self.stops = {c: ids[0] for c in ".," if len(ids := self._encode([c])[0]) == 1 and ids[0]}
            size = self.library.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        self.forget()

    def forget(self) -> None:
        """Let go of the words seen so far. They can take hundreds of megabytes, and Spark keeps a worker for later tasks."""
        self.words = {"": _Words(), " ": _Words()}  # by what stands before the word

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if self.pieces is not None:
            return self.pieces.encode(texts, num_threads=1)
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _numbers(self, text: str) -> list[tuple[str, np.ndarray]] | None:
        """The numbers of a text's words, or None where cutting it into words isn't certain to be exact."""
        if not text or self.mode is None or "\x01" in text:
            return None
        words = text.replace("\n", " ").split(" ")
        if self.mode == "bare":
            return [("", np.fromiter(map(self.words[""].__getitem__, words), np.int64, len(words)))]
        if words != text.split():  # other white space, or several in a row
            return None
        lines = text.split("\n")
        first, rest = [], []
        for line in lines:
            head, *tail = line.split(" ")
            first.append(head)
            rest += tail
        return [("", np.fromiter(map(self.words[""].__getitem__, first), np.int64, len(first))),
                (" ", np.fromiter(map(self.words[" "].__getitem__, rest), np.int64, len(rest)))]

    def _plain(self, word: str) -> bool:
        """Whether a word is one piece for the tokenizer: letters only, before and after its normalisation."""
        return word.isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word) and word.lower().isalpha())

    def _joined(self, words: list[str], before: str, plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several words sent as one text, and where each word's ids start.

        Plain words are told apart by their first or last token; others need a mark between them.
        """
        starts, ids = [np.zeros(1, np.int64)], [np.zeros(0, np.uint32)]
        for at in range(0, len(words), 5_000):
            part = words[at:at + 5_000]
            text = (before or " ").join(["", *part]) if plain else self.mark.join(before + w for w in part) + self.mark
            got = np.asarray(self._encode([text])[0], np.uint32)
            if not plain:
                marks = np.flatnonzero(got == self.mark_id)
                ends = marks + 1 - np.arange(1, len(part) + 1)
                got = got[got != self.mark_id]
            elif self.mode == "spaced":
                ends = np.append(np.flatnonzero(self.edge[got])[1:], len(got))
            else:
                ends = np.flatnonzero(self.edge[got]) + 1
            assert len(ends) == len(part)
            starts.append(starts[-1][-1] + ends)
            ids.append(got)
        return np.concatenate(starts), np.concatenate(ids)

    def _learn(self) -> None:
        for before, table in self.words.items():
            if not table.new:
                continue
            # a full stop or comma after a plain word is a token of its own
            stems, others, place, tail = _Words(), [], [], []
            for w in table.new:
                stem, end = (w[:-1], self.stops[w[-1]]) if w[-1:] in self.stops and len(w) > 1 else (w, 0)
                if self.edge is not None and (before or self.mode == "bare") and self._plain(stem):
                    place.append(stems[stem])
                    tail.append(end)
                else:
                    place.append(-1 - len(others))
                    tail.append(0)
                    others.append(w)
            starts, ids = self._joined(stems.new, before, True)
            more, rest = self._joined(others, before, False)
            starts, ids = np.append(starts, more[1:] + starts[-1]), np.concatenate([ids, rest])
            place, tail = np.array(place), np.array(tail, np.uint32)
            place = np.where(place < 0, len(stems) - 1 - place, place)
            size = starts[place + 1] - starts[place]
            ends = np.cumsum(size + (tail > 0))
            out = np.repeat(tail, size + (tail > 0))
            inside = np.ones(len(out), bool)
            inside[ends[tail > 0] - 1] = False
            out[inside] = ids[gathered(starts[place], size)]
            table.starts = np.append(table.starts, table.starts[-1] + ends)
            table.ids, table.new = np.append(table.ids, out), []

    def _prepare(self, texts: list[str]) -> list:
        if sum(map(len, self.words.values())) > MOST_WORDS:
            self.forget()
        numbers = [self._numbers(t) for t in texts]
        self._learn()
        return numbers

    def count(self, texts: list[str]) -> list[int]:
        out = []
        for text, parts in zip(texts, self._prepare(texts)):
            if parts is None:
                out.append(len(self._encode([text])[0]) if text else 0)
                continue
            total = text.count("\n") if self.mode == "spaced" else 0
            for before, n in parts:
                starts = self.words[before].starts
                total += int((starts[n + 1] - starts[n]).sum())
            out.append(total)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian integers of ``self.dtype``."""
        out = []
        for text, parts in zip(texts, self._prepare(texts)):
            if parts is None or self.mode == "spaced":
                out.append(np.asarray(self._encode([text])[0] if text else [], self.dtype).tobytes())
                continue
            table, n = self.words[""], parts[0][1]
            out.append(table.ids[gathered(table.starts[n], table.starts[n + 1] - table.starts[n])].astype(self.dtype).tobytes())
        return out


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
