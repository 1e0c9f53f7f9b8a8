"""A language model over words and their letters, kept as probabilistic suffix trees.

A word's state is the word before it, if that one changes what follows, and
else the empty context.  There, the letters' own tree stands in for rare words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.session import cut_lineage, store_by_key

#: Stands before and after each word.
EDGE = 0x20
#: Bytes of text whose words share one list.
BLOCK = 1 << 23
#: Blocks, about, that one task takes when they meet their totals.
BUCKET_BLOCKS = 8
#: Blocks for which one more group counts words.
GROUP_BLOCKS = 4
#: Training words for which one more group counts followers.
GROUP_WORDS = 1 << 21
#: Bits that number a leading word; the other bits of 64 hold the next word's hash.
LEADING_BITS = 17


class SuffixTree:
    """Next-byte distributions for contexts of up to ``depth`` bytes within a word.

    ``counts`` maps a context (the bytes before, the oldest first) to how often
    each byte followed.  A context is kept if its distribution diverges from
    that of the context without its oldest byte by more than ``divergence``
    nats (Kullback-Leibler), or if a longer kept one ends with it.  A
    distribution is smoothed towards that of the next shorter context.
    """

    def __init__(self, counts: dict[bytes, dict[int, int]], divergence: float = 0.01, weight: float = 4.0) -> None:
        self.symbols = sorted({s for n in counts.values() for s in n} | {EDGE})
        a = len(self.symbols)
        column = {s: i for i, s in enumerate(self.symbols)}
        dense = {}
        for context in sorted(counts, key=len):
            n = np.zeros(a + 1)
            for s, k in counts[context].items():
                n[column[s]] = k
            above = dense[context[1:]] if context else None
            if context:
                dense[context] = (n + weight * above) / (n.sum() + weight)
            else:
                # Bytes never seen share the last column, each with half a count.
                n += 0.5
                n[-1] = 0.5 * max(1, 256 - a)
                dense[context] = n / n.sum()
        dense.setdefault(b"", np.full(a + 1, 1 / (a + 1)))
        kept = {b""}
        for context, p in dense.items():
            if context and (p * np.log(p / dense[context[1:]])).sum() > divergence:
                kept.update(context[i:] for i in range(len(context)))
        # A state for each beginning of a kept context, so that the next state follows from the last.
        states = sorted({c[:i] for c in kept for i in range(len(c) + 1)} | {bytes([EDGE])}, key=lambda c: (len(c), c))
        number = {c: i for i, c in enumerate(states)}
        longest = lambda c, of: next(c[i:] for i in range(len(c) + 1) if c[i:] in of)
        self.log10 = np.log10(np.array([dense[longest(c, kept)] for c in states]))
        self.log10[:, -1] -= log10(max(1, 256 - a))
        self.next = np.zeros((len(states), a + 1), np.int32)
        for i, c in enumerate(states):
            for j, s in enumerate(self.symbols):
                self.next[i, j] = number[longest(c + bytes([s]), number)]
        self.columns = np.full(256, a, np.int32)
        self.columns[self.symbols] = np.arange(a)
        self.start = number[bytes([EDGE])]

    def score(self, words: pa.Array) -> np.ndarray:
        """log10 of the probability of each word with its end, by the longest kept suffix at each byte."""
        words = words.cast(pa.large_binary())
        starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][: len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"\0", np.uint8)
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        states, found = np.full(len(words), self.start), np.zeros(len(words))
        long = np.searchsorted(-lengths[order], -np.arange(lengths.max() + 1 if len(words) else 0), side="left")
        for at, n in enumerate(long):  # the first n in order have a byte here
            now = order[:n]
            column = self.columns[data[starts[now] + at]]
            found[now] += self.log10[states[now], column]
            states[now] = self.next[states[now], column]
        return found + self.log10[states, self.columns[EDGE]]


def word_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Blocks of documents: each lists its distinct words, their counts in training texts, and each text's words by number."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False)) // BLOCK
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(sizes)) + 1):
                if len(rows):
                    yield block(batch.take(pa.array(rows)), number)
                    number += 1

    def block(batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
        split = pc.ascii_split_whitespace(pc.ascii_lower(batch.column(2).cast(pa.large_string())))
        coded = split.flatten().dictionary_encode()
        codes, filled = coded.indices.to_numpy(zero_copy_only=False), pc.binary_length(coded.dictionary).to_numpy() > 0
        owner = np.repeat(np.arange(len(batch)), np.diff(split.offsets.to_numpy()))
        real = filled[codes]
        codes, owner = (np.cumsum(filled) - 1)[codes[real]], owner[real]
        training = ~batch.column(1).to_numpy(zero_copy_only=False)
        trained = np.bincount(codes[training[owner]], minlength=filled.sum())
        counts = np.bincount(owner, minlength=len(batch))
        row = {"block": number, "doc_ids": batch.column(0), "training": training, "counts": counts, "codes": packed(codes.astype("<u4")), "words": coded.dictionary.filter(pa.array(filled)), "trained": trained}
        return pa.RecordBatch.from_arrays([pa.array([v], t) if k in ("block", "codes") else pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v).cast(t)) for (k, v), t in zip(row.items(), [pa.int64(), batch.schema.field(0).type, pa.bool_(), pa.int64(), pa.binary(), pa.string(), pa.int64()], strict=True)], [*row])

    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(blocks, f"block long, doc_ids array<{kind}>, training array<boolean>, counts array<long>, codes binary, words array<string>, trained array<long>")


def fit_suffix_tree(words: DataFrame, depth: int = 4, least_share: float = 5e-5, divergence: float = 0.01) -> SuffixTree:
    """Fit the tree to all words (columns word and count).

    Only contexts that hold at least ``least_share`` of all bytes are looked
    at, so at most ``depth / least_share`` distributions reach the driver,
    whatever the size of the corpus.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edge = pa.scalar(" ", pa.large_string())
            text = pc.binary_join_element_wise(edge, batch.column(0).cast(pa.large_string()), edge, pa.scalar("", pa.large_string()))
            ends = np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1]
            data = np.frombuffer(text.buffers()[2], np.uint8)[: ends[-1]].astype(np.uint64)
            place = np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))
            codes = data.copy()
            for back in range(1, depth + 1):
                codes[back:] |= np.where(place[back:] >= back, data[:-back] << np.uint64(8 * back), np.uint64(0))
            inner = place > 0
            codes, at = np.unique(codes[inner], return_inverse=True)
            n = np.bincount(at, np.repeat(batch.column(1).to_numpy(), np.diff(ends))[inner])
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])

    full = cut_lineage(words.select("word", "count").mapInArrow(grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    total = full.agg(F.sum("n")).first()[0] or 0
    counts: dict[bytes, dict[int, int]] = defaultdict(dict)
    for d in range(depth + 1):
        mask = (1 << 8 * (d + 1)) - 1
        level = full.withColumn("gram", F.col("gram").bitwiseAND(F.lit(mask))).where(F.lit(d == 0) | (F.shiftrightunsigned("gram", 8 * d) > 0)).groupBy("gram").agg(F.sum("n").alias("n"))
        followed = level.groupBy(F.shiftrightunsigned("gram", 8).alias("context")).agg(F.sum("n").alias("held"), F.collect_list(F.struct(F.col("gram").bitwiseAND(F.lit(255)).alias("next"), "n")).alias("after"))
        for row in followed.where(F.col("held") >= least_share * total).collect():
            counts[row["context"].to_bytes(d, "big")] = {x["next"]: x["n"] for x in row["after"]}
    return SuffixTree({c: n for c, n in counts.items() if all(c[i:] in counts for i in range(len(c)))}, divergence)


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones and so on, which compress far better."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    """The numbers that ``packed`` made into bytes."""
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def by_group(numbers: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal words or pairs, given as numbers, out to the groups that count them.

    Returns the groups that get any, an order of the numbers by group, and
    where each group ends in it.
    """
    group = ((numbers * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(group[order])) + 1, len(group)) if len(group) else np.zeros(0, int)
    return group[order][ends - 1], order, ends


def from_groups(numbers: np.ndarray, groups: int, totals: pa.Scalar) -> np.ndarray:
    """The total of each number, from the lists that the groups gave back."""
    found = np.zeros(len(numbers), np.int64)
    if len(numbers):
        found[by_group(numbers, groups)[1]] = np.frombuffer(b"".join(x[1] for x in sorted((x["group"], x["totals"]) for x in totals.as_py())), "<u8")
    return found


def following(leading: np.ndarray, codes: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a word follows a leading one in its text, and a number for the two words at each.

    ``leading`` holds the ascending hashes of the leading words, ``codes`` the
    texts' words by number, ``sizes`` how many each text has, and ``hashes``
    those of the words.
    """
    slots = np.minimum(np.searchsorted(leading, hashes), max(0, len(leading) - 1))
    leads = leading[slots] == hashes if len(leading) else np.zeros(len(hashes), bool)
    inner = np.ones(len(codes), bool)
    inner[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    places = np.flatnonzero(inner[1:] & leads[codes[:-1]]) + 1
    return places, slots[codes[places - 1]].astype(np.uint64) << np.uint64(64 - LEADING_BITS) | hashes[codes[places]].view(np.uint64) >> np.uint64(LEADING_BITS)


def sums_by_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of the last axis over consecutive runs of the given sizes."""
    sums, filled = np.zeros((*values.shape[:-1], len(sizes))), sizes > 0
    if filled.any():
        sums[..., filled] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[filled], axis=-1)
    return sums


def slices(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of consecutive runs of numbers, one value for each run."""
    offsets = (np.concatenate([[0], ends]) * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def count_words(rows: pa.Table) -> pa.Table:
    """Add up one group's words over all blocks.

    Gives each block its words' totals, and lists each word once, in the row
    of the first block that has it.
    """
    coded = rows["words"].combine_chunks().flatten().dictionary_encode()
    at, ends = coded.indices.to_numpy(), np.cumsum(pc.list_value_length(rows["words"]).to_numpy())
    n = np.bincount(at, rows["trained"].combine_chunks().flatten().to_numpy()).astype(np.int64)
    # The dictionary has the words in the order in which they first occur.
    listed = pa.array(np.append(0, np.maximum.accumulate(at)[ends - 1] + 1).astype(np.int32))
    columns = [rows["block"], rows["group"], slices(n[at].astype("<u8"), ends), pa.ListArray.from_arrays(listed, coded.dictionary), pa.ListArray.from_arrays(listed, pa.array(n))]
    return pa.table(columns, ["block", "group", "totals", "word", "count"])


def count_followers(rows: pa.Table) -> pa.Table:
    """Add up one group's pairs over all blocks, and what follows each leading word.

    Gives each block its pairs' totals.  The first row also lists, for each
    leading word, its followers, the distinct ones, and the sum of
    n * ln(n).
    """
    joined = lambda name, kind: np.concatenate([unpacked(x, kind) for x in rows[name].to_pylist()])
    sizes = pc.binary_length(rows["pairs"]).to_numpy() // 8
    pairs, at = np.unique(joined("pairs", "<u8"), return_inverse=True)
    n = np.bincount(at, joined("n", "<u4"), minlength=len(pairs))
    seen = n > 0
    repeats = n[seen] * np.log(n[seen])
    leads, lead = np.unique((pairs[seen] >> np.uint64(64 - LEADING_BITS)).astype(np.int64), return_inverse=True)
    sums = [{"lead": a, "n": b, "kinds": c, "repeats": d} for a, b, c, d in zip(leads.tolist(), *(np.bincount(lead, w, minlength=len(leads)).tolist() for w in (n[seen], None, repeats)), strict=True)]
    kind = pa.list_(pa.struct([("lead", pa.int64()), ("n", pa.float64()), ("kinds", pa.int64()), ("repeats", pa.float64())]))
    totals = slices(n[at].astype("<u8"), np.cumsum(sizes))
    return pa.table([rows["block"], rows["group"], totals, pa.array([sums] + [None] * (len(rows) - 1), kind)], ["block", "group", "totals", "sums"])


def score_documents(docs: DataFrame, held_out: Column, least_share: float = 1e-5, divergence: float = 0.01) -> DataFrame:
    """Score all documents by a model of those not held out, beside a plain word-count model.

    ``docs`` has doc_id and text; other columns are ignored.  Words are runs of
    anything but ASCII white space, with A-Z in lower case; a text is its words
    and an end.  Null and empty texts are an end alone, repeated rows count and
    come back as often as they occur, a null ``held_out`` means false, and an
    empty table gives no rows.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training texts
    have), train_tokens, base_score (word counts plus one) and score: log10 of
    the text's probability.  In the empty context, a word's probability is its
    share of the training words, smoothed by the suffix tree's probability of
    its letters, which weighs as much as there are distinct words.  The word
    before is a context of its own if it makes up ``least_share`` of the
    training words (1e-5 or more, so there are at most 100,000) and its followers
    diverge from the empty context by more than ``divergence`` nats, less what
    chance explains.  There, the empty context weighs four times as much as the
    context has distinct followers.  An end's probability is its share of the training
    tokens.

    Blocks of documents share lists of distinct words and pairs, and only these
    are shuffled, to count them over all blocks and to bring the results back;
    the blocks themselves are stored in buckets and stay where they are.  Each
    is a group of its own there, so that a task hands over one at a time.
    Pairs are told apart by 47 bits of the second word's hash.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    buckets = 1 + (docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0) // (BUCKET_BLOCKS * BLOCK)
    blocks, blocks_to_join = store_by_key(word_blocks(docs, held_out), "block", "word-blocks", buckets)
    texts, n_blocks = blocks.agg(F.coalesce(F.sum(F.size(F.filter("training", lambda x: x))), F.lit(0)), F.count("*")).first()
    word_groups = 1 + n_blocks // GROUP_BLOCKS
    hashes = F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *lists in zip(*batch.columns, strict=True):
                words, trained, hashed = (x.values for x in lists)
                group, order, ends = by_group(hashed.to_numpy().view(np.uint64), word_groups)
                offsets = pa.array(np.append(0, ends).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(np.full(len(ends), block.as_py())), *(pa.ListArray.from_arrays(offsets, v.take(pa.array(order))) for v in (words, trained))], ["group", "block", "words", "trained"])

    listed = blocks.select("block", "words", "trained", hashes).mapInArrow(send_words, "group long, block long, words array<string>, trained array<long>").groupBy("group")
    listed = cut_lineage(listed.applyInArrow(count_words, "block long, group long, totals binary, word array<string>, count array<long>"), "words")
    once = listed.select(F.inline(F.arrays_zip("word", "count"))).where("count > 0")
    tokens, distinct = once.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # Each distinct word counts once, as the letters only matter for words hardly seen.
    tree, seen, new = fit_suffix_tree(once.withColumn("count", F.lit(1).cast("long"))), tokens, max(1, distinct)
    total, distinct = tokens + texts, distinct + (texts > 0)
    end = (texts + 0.5) / (total + 1)
    leading = np.unique(np.array([r[0] for r in once.where(F.col("count") >= max(least_share, 1e-5) * tokens).select(F.xxhash64("word")).collect()], np.int64))
    groups = 1 + tokens // GROUP_WORDS

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's texts with their sums in the empty context, and the distinct pairs in them."""
        for batch in batches:
            for i in range(len(batch)):
                row = dict(zip(batch.schema.names, (c[i] for c in batch.columns), strict=True))
                hashes = row["hashes"].values.to_numpy()
                count = from_groups(hashes.view(np.uint64), word_groups, row["totals"])
                alone = np.log10((count + new * 10 ** tree.score(row["words"].values) + 1e-300) / (seen + new))
                sizes, codes = row["counts"].values.to_numpy(), unpacked(row["codes"].as_py(), "<u4")
                training = row["training"].values.to_numpy(zero_copy_only=False)
                base, own, known = (sums_by_text(x[codes], sizes) for x in (np.log10((count + 1) / (total + distinct + 1)), alone, (count > 0).astype(float)))
                places, pairs = following(leading, codes, sizes, hashes)
                pairs, first, at = np.unique(pairs, return_index=True, return_inverse=True)
                owner = np.repeat(np.arange(len(sizes)), sizes)[places]
                trained = np.bincount(at, training[owner], minlength=len(pairs))
                lists = [row["doc_ids"].values, pa.array(~training), pa.array(sizes), pa.array(known.astype(np.int64)), pa.array(base), pa.array(own), pa.array(np.bincount(owner, minlength=len(sizes)))]
                alone = alone[codes[places[first]]].astype("<f4")
                leads, lead = np.unique((pairs >> np.uint64(64 - LEADING_BITS)).astype(np.int64), return_inverse=True)
                lists += [pa.array(leads), pa.array(np.bincount(lead, trained * (log(10) * alone), len(leads)), pa.float64())]
                numbers = [at.astype("<u4"), pairs, trained.astype("<u4"), alone]
                yield pa.RecordBatch.from_arrays([pa.array([row["block"].as_py()]), *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists), *(pa.array([packed(v)]) for v in numbers)], paired_names)

    def send_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                pairs, n = unpacked(pairs, "<u8"), unpacked(n, "<u4")
                group, order, ends = by_group(pairs, groups)
                lists = ([packed(v[a:b]) for a, b in pairwise([0, *ends])] for v in (pairs[order], n[order]))
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(np.full(len(ends), block)), *(pa.array(v, pa.binary()) for v in lists)], ["group", "block", "pairs", "n"])

    def to_blocks(counted: DataFrame) -> DataFrame:
        return counted.groupBy("block").agg(F.collect_list(F.struct("group", "totals")).alias("totals"))

    paired_names = ["block", "doc_ids", "held_out", "sizes", "known", "base", "own", "followed", "leads", "expected", "at", "pairs", "n", "alone"]
    paired = blocks_to_join.drop("trained").join(to_blocks(listed), "block", "left").select("*", hashes)
    paired, paired_to_join = store_by_key(paired.groupBy("block").applyInArrow(pair_up, f"block long, doc_ids array<{kind}>, held_out array<boolean>, sizes array<long>, known array<long>, base array<double>, own array<double>, followed array<long>, leads array<long>, expected array<double>, at binary, pairs binary, n binary, alone binary"), "block", "pairs", buckets)
    counted = paired.select("block", "pairs", "n").mapInArrow(send_pairs, "group long, block long, pairs binary, n binary").groupBy("group")
    counted = cut_lineage(counted.applyInArrow(count_followers, "block long, group long, totals binary, sums array<struct<lead: long, n: double, kinds: long, repeats: double>>"), "followers")

    # One row for each leading word: what follows it, and whether that differs enough.
    held, weight = np.zeros(len(leading)), np.zeros(len(leading))
    sums = counted.select(F.inline("sums")).groupBy("lead").agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds"), F.sum("repeats").alias("repeats"))
    expected = paired.select(F.inline(F.arrays_zip(F.col("leads").alias("lead"), "expected"))).groupBy("lead").agg(F.sum("expected").alias("expected"))
    shift = (F.col("repeats") - F.col("expected")) / F.col("n") - F.log("n") - F.col("kinds") / (2 * F.col("n"))
    for lead, n, kinds in sums.join(expected, "lead").where(shift > divergence).select("lead", "n", "kinds").collect():
        held[lead], weight[lead] = n, 4 * kinds

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                doc_ids, held_out, sizes, known, base, own, followed = (batch.column(k)[i].values for k in range(7))
                at, pairs, alone = (unpacked(batch.column(k)[i].as_py(), t) for k, t in ((7, "<u4"), (8, "<u8"), (9, "<f4")))
                gain = np.zeros(len(pairs))
                if len(pairs):
                    n = from_groups(pairs, groups, batch.column(10)[i])
                    lead = (pairs >> np.uint64(64 - LEADING_BITS)).astype(np.int64)
                    kept = weight[lead] > 0
                    w = weight[lead[kept]]
                    gain[kept] = np.log10((n[kept] * 10 ** np.minimum(-alone[kept].astype(float), 300) + w) / (held[lead[kept]] + w))
                n = sizes.to_numpy()
                scores = own.to_numpy() + sums_by_text(gain[at], followed.to_numpy()) + n * log10(1 - end) + log10(end)
                columns = [doc_ids, held_out, pa.array(n + 1), pa.array(known.to_numpy() + (texts > 0)), pa.array(np.full(len(n), total)), pa.array(base.to_numpy() + log10((texts + 1) / (total + distinct + 1))), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    joined = paired_to_join.join(to_blocks(counted), "block", "left").select("doc_ids", "held_out", "sizes", "known", "base", "own", "followed", "at", "pairs", "alone", "totals", "block")
    return joined.groupBy("block").applyInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
