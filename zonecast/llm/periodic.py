"""Find stretches of text that repeat with a fixed period, and keep one period of each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Texts are taken together up to this many bytes; a longer one is taken alone.
BLOCK_BYTES = 4 << 20

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeated(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions ``at`` whose key occurs again, in order of key and position, and a number for each distinct key."""
    order = np.argsort(keys)
    keys, at = keys[order], at[order]
    same = keys[1:] == keys[:-1]
    again = np.zeros(len(keys), bool)
    again[1:] |= same
    again[:-1] |= same
    keys, at = keys[again], at[again]
    number = np.cumsum(np.diff(keys, prepend=keys[:1] - 1) != 0)
    order = np.argsort(number * (at.max(initial=0) + 1) + at)
    return at[order], number[order]


def joined(n: int, grams: tuple[np.ndarray, np.ndarray], tails: tuple[np.ndarray, np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Longer grams that occur again: each of ``grams`` followed, ``gap`` words on, by one of ``tails``."""
    numbers = np.zeros(n + gap, np.int64)
    numbers[tails[0]] = tails[1]
    at, number = grams
    tail = numbers[at + gap]
    return repeated((number * (n + 1) + tail)[tail > 0], at[tail > 0])


def seeds(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions, in order, and lags of grams that occur again within their own period.

    A run of period q holds q + k words for every gram of k words that recurs
    q words on, so grams of 5 words find all periods up to 5, and grams of 15,
    45 and so on each find the periods up to their own length.  A gram no
    shorter than the period can't recur earlier than one period on, so only
    neighbouring occurrences are paired, not all.
    """
    n = len(words)
    one = repeated(words, np.arange(n))
    two = joined(n, one, one, 1)
    grams, size, shorter = joined(n, joined(n, two, two, 2), one, 4), 5, 0
    while len(grams[0]) and LEAST_PERIODS * (shorter + 1) <= longest:
        at, number = grams
        lag = np.diff(at)
        near = (np.diff(number) == 0) & (lag > shorter) & (lag <= size)
        order = np.argsort(at[:-1][near])
        yield at[:-1][near][order], lag[near][order]
        grams, size, shorter = joined(n, joined(n, grams, grams, size), grams, 2 * size), 3 * size, size


def reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal those one lag later."""
    found, width = 0, 16
    while True:
        first = at + found * step
        span = slice(first, first + width) if step > 0 else slice(max(first - width + 1, 0), first + 1)
        here, there = words[span], words[span.start + lag : span.stop + lag]
        differ = np.flatnonzero(here[: len(there)] != there)
        if len(differ):
            return found + int(differ[0] if step > 0 else len(here) - 1 - differ[-1])
        if len(there) < width:
            return found + len(there)
        found, width = found + width, width * 2


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs (start, period, length) in an array of word numbers, sorted.

    Numbers must differ between texts, and a number of its own must end each text.
    """
    runs = []
    for at, lags in seeds(words, longest):
        covered: dict[int, int] = {}  # for each lag, up to where its runs are known
        for i, lag in zip(at.tolist(), lags.tolist(), strict=True):
            if i < covered.get(lag, 0):
                continue
            start = i - reach(words, i - 1, lag, -1) if i else 0
            end = i + reach(words, i, lag, 1)
            covered[lag] = end
            if end + lag - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((start, lag, end + lag - start))
    return sorted(runs)


def collapse(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without what repeats, joined by spaces."""
    split = [t.split() for t in texts]
    sizes = np.array([len(s) + 1 for s in split])
    ends = np.cumsum(sizes)
    flat = pa.array([w for s in split for w in (*s, b"")], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(split)), sizes)
    flat += owner * (flat.max(initial=0) + 1)
    runs: list[list[dict]] = [[] for _ in split]
    drop = np.zeros(len(flat) + 1, np.int64)
    for start, period, length in find_runs(flat, int(sizes.max(initial=1)) - 1):
        text = owner[start]
        runs[text].append({"start": int(start - ends[text] + sizes[text]), "length": length, "period": period})
        drop[start + period] += 1
        drop[start + length] -= 1
    keep = np.cumsum(drop) == 0
    kept = []
    for words, end in zip(split, ends.tolist(), strict=True):
        mask = keep[end - len(words) - 1 : end - 1]
        kept.append(b" ".join(words if mask.all() else [w for w, k in zip(words, mask.tolist(), strict=True) if k]))
    return runs, kept


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to the doc_id of each row.

    A run is a stretch of at least 6 words and 4 periods in which each word
    equals the one a period later, as long as it can be, with its smallest
    period.  ``runs`` lists start, length and period in words, by start and
    period; ``collapsed`` holds the words left, joined by spaces, once only the
    first period of each run is kept.  Words stand between ASCII spaces, tabs
    and line ends.  Null and empty texts have no runs and become empty.  Rows
    that repeat stay apart; other columns are left out.  A task holds a few
    megabytes of text, or one longer text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            blocks = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
            for block in np.unique(blocks):
                first, end = np.searchsorted(blocks, [block, block + 1]).tolist()
                runs, kept = collapse(texts[first:end])
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(runs, RUNS), pa.array(kept, pa.binary())], ["doc_id", "runs", "collapsed"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    found = docs.select("doc_id", text.alias("text")).mapInArrow(each, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
