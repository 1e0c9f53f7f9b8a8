"""Turn columns of texts into token ids with a given tokenizer, a batch at a time."""

from __future__ import annotations

import json
import os
from itertools import repeat
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A control character that stands between words while they are encoded together.
MARK = "\x01"
#: Words encoded in one call; the tokenizer slows down on long inputs.
TOGETHER = 64
#: Words whose ids a worker remembers between batches before it starts anew.
REMEMBERED = 1_000_000
#: The split pattern of tokenizers that keep runs of letters apart from all else.
LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_encoders: dict[int, "Encoder"] = {}


def read_tokenizer(path: str) -> str:
    """The tokenizer file as text, to be sent along with a job's functions."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(spec: str) -> "Encoder":
    """This worker's encoder of a tokenizer, made once."""
    key = hash(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(spec)
    return _encoders[key]


def flat(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class Encoder:
    """Encodes texts; for a tokenizer that drops white space, each distinct word once.

    Such a tokenizer never looks across white space, so a text's ids are the
    ids of its words in order.  Corpora repeat their words, which makes this
    several times faster than encoding whole texts.  If it also lower-cases and
    splits at ``LETTER_RUNS``, words in lower-case letters skip both steps, and
    a full stop or comma after letters is looked up by itself.  Other
    tokenizers get whole texts.
    """

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already share out the cores
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(spec)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        mark = ids(MARK)
        self.by_word = not ids(" \t\n\v\f\r") and len(mark) == 1 and ids(f"Ab, \n{MARK} c") == [*ids("Ab,"), *mark, *ids("c")]
        self.mark = mark[0] if mark else 0
        steps = json.loads(spec)
        cases = {x["type"] for x in (steps["normalizer"] or {}).get("normalizers", [])}
        splits = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.by_letters = self.by_word and cases == {"NFC", "Replace", "Lowercase"} and [x["type"] for x in splits] == ["Split", "ByteLevel"] and splits[0]["pattern"] == {"Regex": LETTER_RUNS}
        if self.by_letters:
            self.stops = {end: ids(end)[0] for end in ",."}
            self.letters = Tokenizer.from_str(spec)
            self.letters.normalizer = normalizers.Sequence([])
            self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0
        self.starts = np.zeros(1 << 17, np.int64)
        self.counts = np.zeros(1 << 17, np.int64)

    def remember(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        n, new = len(self.known), len(words)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + new > len(self.starts):
            self.starts, self.counts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.counts))
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[n : n + new] = self.used + np.cumsum(counts) - counts
        self.counts[n : n + new] = counts
        self.used += len(ids)
        self.known.update(zip(words, range(n, n + new), strict=True))

    def learn_joined(self, tokenizer, words: list[str]) -> None:
        """Encode words without the mark in them, many in one call."""
        joined = [f" {MARK} ".join(words[i : i + TOGETHER]) + f" {MARK}" for i in range(0, len(words), TOGETHER)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(joined, add_special_tokens=False))])
        at = np.flatnonzero(ids == self.mark)
        self.remember(words, ids[ids != self.mark], np.diff(at, prepend=-1) - 1)

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember their ids."""
        ended = []
        if self.by_letters:
            ended = [w for w in words if w[-1:] in self.stops and w[:-1].isalpha()]
            words = [*{*words, *(w[:-1] for w in ended)}.difference(self.known, ended)]
            simple = [w for w in words if w.isalpha() and w.islower() and is_normalized("NFC", w)]
            self.learn_joined(self.letters, simple)
            words = [*set(words).difference(simple)]
        self.learn_joined(self.tokenizer, [w for w in words if MARK not in w])
        for w in words:
            if MARK in w:
                ids = self.tokenizer.encode(w, add_special_tokens=False).ids
                self.remember([w], np.array(ids, np.uint32), np.array([len(ids)]))
        if ended:
            slots = np.array([self.known[w[:-1]] for w in ended])
            counts = self.counts[slots] + 1
            ids = self.ids[flat(counts, self.starts[slots])]
            ids[np.cumsum(counts) - 1] = [self.stops[w[-1]] for w in ended]
            self.remember(ended, ids, counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            parts = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate([np.zeros(0, np.uint32), *parts]), np.array([len(p) for p in parts], np.int64)
        texts = texts.take(pa.array(np.arange(len(texts))))  # a copy, as ascii_lower misreads slices
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if self.by_letters else texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist
        if len(self.known) > REMEMBERED:
            self.forget()
        slots = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(slots < 0)
        if len(new):
            unknown = [words[i] for i in new]
            self.learn(unknown)
            slots[new] = [self.known[w] for w in unknown]
        slots = slots[coded.indices.to_numpy(zero_copy_only=False)]
        counts = self.counts[slots]
        ids = self.ids[flat(counts, self.starts[slots])]
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(before[split.offsets.to_numpy() - split.offsets[0].as_py()])


def encoded_slices(spec: str, texts: pa.Array, end_id: int, size: int = 1 << 22):
    """Encode texts a few megabytes at a time, each followed by an end id.

    Yields the row numbers of a slice, all its ids in a row, and where each
    text's ids end.
    """
    work = encoder(spec)
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    slices = np.cumsum(lengths) // size
    for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(slices)) + 1):
        if len(rows):
            ids, counts = work.encode(texts[rows[0] : rows[-1] + 1])
            yield rows, np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32), np.cumsum(counts + 1)
