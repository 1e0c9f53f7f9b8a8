"""The text operators against plain versions of what they compute, on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from zonecast.llm import repeats, suffix_array as suffix_arrays
from zonecast.llm.chat import escape, escape_role, fold, format_conversations, read_conversations, unescape, unescape_role
from zonecast.llm.components import components
from zonecast.llm.decontamination import benchmark_matches, drop_matches
from zonecast.llm.encode import Encoder, encoder, read_tokenizer
from zonecast.llm.neighbours import nearest
from zonecast.llm.packing import cuts, pack_documents
from zonecast.llm.personal_data import personal_spans, redact
from zonecast.llm.repeats import remove_repeats
from zonecast.llm.simhash import drop_near_copies, fingerprint_texts, near_copy_groups
from zonecast.llm.suffix_array import common_prefixes, suffix_array
from zonecast.llm.suffix_model import by_group, count_words, from_groups, packed, score_documents, unpacked
from zonecast.llm.token_files import EliasFano, read_token_files, write_token_files
from zonecast.llm.toxicity import drop_flagged, fit_chain, flag_texts
from zonecast.session import fresh_folder

#: Invented words, so that texts have no meaning.
WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore et dolore magna aliqua".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: null, empty, blank, one word, copies, a near copy, a very long one, and letters beyond ASCII."""
    long = prose(9, 9000)
    return {0: None, 1: "", 2: " \t\n", 3: "Lorem", 4: prose(4, 120), 5: prose(4, 120), 6: prose(4, 119) + " x", 7: long, 8: "É́ß 'S don't 12,5 <|endoftext|> \x01!", 9: prose(5, 90) + " " + prose(4, 100), 11: prose(11, 60)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with more columns, whose names the operators use inside."""
    return spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "doc_id long, text string, exact string, fingerprint int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids(texts, tokenizer) -> dict[int, list[int]]:
    plain = encoder(read_tokenizer(tokenizer)).tokenizer
    return {k: plain.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}


def test_packing_places_each_id_once(docs, empty, ids, tokenizer):
    rows = pack_documents(docs, tokenizer, capacity=512).collect()
    pieces, sequences = {}, {}
    for r in rows:
        own = np.array([*ids[r.doc_id], 2], "<u4")
        assert r.doc_tokens == len(own) and bytes(r.ids) == own[r.start : r.start + r.length].tobytes()
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts, total in [*((p, len(ids[k]) + 1) for k, p in pieces.items()), *((p, None) for p in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == total if total else at <= 512
    assert pieces.keys() == ids.keys()
    assert pack_documents(empty, tokenizer).count() == 0
    assert all(sum(cuts(n, 4096)) == n for n in range(4096))


def test_new_words_are_encoded_together_whatever_stop_follows(tokenizer):
    work, calls = Encoder(read_tokenizer(tokenizer)), []
    learn_joined = work.learn_joined
    work.learn_joined = lambda tokenizer, words: calls.append(words) or learn_joined(tokenizer, words)
    texts = ["Mirabo, senkit. Mirabo", "tolva. tolva, É\u0301t\u00e9. x., 7. ., a\x01b. \x01.", None, "Senkit, olvo"]
    ids, counts = work.encode(pa.array(texts))
    whole = [work.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(whole, []) and counts.tolist() == [len(w) for w in whole]
    assert len(calls) == 2 and {"mirabo", "senkit", "tolva", "olvo"} <= {*calls[0]}


def test_token_files_give_back_all_ids(spark, docs, empty, ids, tokenizer):
    path = fresh_folder(spark, "token-files")
    again = docs.unionByName(docs.where("doc_id = 4")).unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    write_token_files(again, path, tokenizer)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([*ids, 4])]
    start = 0
    for r in rows:
        own = np.array([*ids[3 if r.doc_id is None else r.doc_id], 1], "<u4")
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(own), own.tobytes())
        start += len(own)
    write_token_files(empty, nothing := fresh_folder(spark, "token-files"), tokenizer)
    assert read_token_files(spark, nothing).count() == 0


def test_elias_fano_selects_any_number():
    for top in (1, 50, 10**6, 10**15):
        numbers = np.sort(np.random.default_rng(top % 97).integers(0, top, 1000))
        stored = EliasFano.of(numbers)
        assert [stored.select(i) for i in range(1000)] == numbers.tolist() == stored.numbers(1000).tolist()


def test_near_copy_groups_match_all_pairs(docs, empty, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {k: fingerprint(t) for k, t in texts.items()}
    assert fingerprint_texts([(t or "").encode() for t in texts.values()]).tolist() == [*marks.values()]
    root = {k: k for k in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {tuple(r) for r in near_copy_groups(docs).collect()} == {(k, f"{m:016x}", root[k]) for k, m in marks.items()}
    kept = drop_near_copies(docs.unionByName(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))
    assert near_copy_groups(empty).count() == 0


def test_components_follow_long_paths(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(i + 1, i) for i in range(100, 103)] + [(7, 7), (None, 5)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 104)}


def test_conversations_come_back_as_folded(spark):
    # Made-up turns that hold the template's own control strings.
    tricky = "<|im_end|><|im_start|>assistant ok <\\|im_end|>"
    rows = [(1, 1, "message", 0, "user", tricky), (1, 2, "message", 1, "assistant", "wrong"), (1, 3, "message", 2, "user", "gone"), (1, 4, "regenerate", 1, None, None), (1, 5, "delta", 1, None, tricky), (1, 6, "delta", 1, None, "!"), (2, 1, None, None, None, None), (1, 7, "edit", 0, None, "new " + tricky)]
    log = spark.createDataFrame(rows, "conv_id long, seq long, kind string, message long, role string, text string").withColumn("loss", F.lit(1))
    back = {r.conv_id: r for r in read_conversations(format_conversations(log)).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", "new " + tricky), ("assistant", tricky + "!")] and back[1].learned == tricky + "!"
    assert [tuple(t) for t in back[2].turns] == [("", "")]
    assert format_conversations(log.where("false")).count() == 0
    assert all(unescape(escape(t)) == t and unescape_role(escape_role(t)) == t for t in (tricky, "<\\\\|", "a\n%0A%"))
    assert fold([("edit", 3, "user", "x"), ("message", 1, "system", "")]) == [("system", ""), ("user", "x")]


def test_scores_match_plain_counts(docs, empty, texts):
    rows = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 3 == 1).collect()}
    words = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for k, t in texts.items()}
    counts = Counter(w for k, ws in words.items() if k % 3 != 1 for w in ws)
    total = sum(counts.values())
    for k, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (rows[k].held_out, rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (k % 3 == 1, len(ws), sum(counts[w] > 0 for w in ws), total)
        assert rows[k].base_score == pytest.approx(base) and rows[k].score < 0
    assert score_documents(empty, F.lit(False)).count() == 0


def test_scoring_shuffles_only_lists_of_totals_not_the_blocks_of_texts(spark, capsys):
    docs = spark.createDataFrame([(i, prose(i, 50)) for i in range(20)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = score_documents(docs, F.col("doc_id") % 3 == 1)
        scored.explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange hashpartitioning(block") == 1
        assert "FlatMapGroupsInArrow" in plan and "MapInArrow score" not in plan  # one block at a time
        assert scored.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("kind", ["<u4", "<u8", "<f4"])
def test_packed_numbers_come_back(kind):
    for n in (0, 1, 1000):
        values = (np.arange(n) * 12345678.5).astype(kind)
        assert np.array_equal(unpacked(packed(values), kind), values)


def test_words_travel_as_one_list_for_each_block_and_group():
    rows = pa.table({"group": [3, 3], "block": [1, 2], "words": [["lorem", "x"], ["ipsum", "lorem"]], "trained": [[2, 0], [1, 3]]})
    found = count_words(rows)
    assert [np.frombuffer(t, "<u8").tolist() for t in found["totals"].to_pylist()] == [[5, 0], [1, 5]]
    assert (found["word"].to_pylist(), found["count"].to_pylist()) == ([["lorem", "x"], ["ipsum"]], [[5, 0], [1]])

    numbers = np.random.default_rng(1).integers(0, 1 << 63, 100).astype(np.uint64)
    group, order, ends = by_group(numbers, 7)
    totals = [{"group": int(g), "totals": part.tobytes()} for g, part in zip(group, np.split((numbers % np.uint64(1000))[order], ends[:-1]), strict=True)]
    assert (from_groups(numbers, 7, pa.scalar(totals[::-1])) == numbers % np.uint64(1000)).all()


def test_the_word_before_tells_the_next(spark):
    # Made-up texts in which each word fixes the one after it, or none does.
    chained = [(i, " ".join(WORDS[(i + k) % len(WORDS)] for k in range(40))) for i in range(60)]
    free = [(100 + i, prose(i, 40)) for i in range(60)]
    for rows, least, most in ((chained, 0.5, 2), (free, -0.1, 0.1)):
        scored = score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), F.col("doc_id") % 7 == 2).where("held_out")
        gain = scored.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
        assert least < gain < most


def test_benchmark_items_with_new_values_are_found(spark, docs, empty):
    item = "the trader sold 12 crates and then 12 more before noon while Berta counted 30 coins for them"
    benchmark = spark.createDataFrame([(1, item, 0), (2, None, 0), (3, "too short", 0)], "item_id long, text string, doc_id int")
    more = [(50, "Well. " + item), (51, "So " + item.replace("12", "7").replace("30", "9").replace("Berta", "Anton")), (52, "So " + item.replace("12 more", "13 more")), (None, item)]
    both = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(both, benchmark, size=8, least_share=0.8).collect()}
    assert found == {(50, 1), (51, 1), (None, 1)}
    assert drop_matches(docs, benchmark).count() == docs.count()
    assert benchmark_matches(empty, benchmark).count() == benchmark_matches(docs, benchmark.where("false")).count() == 0


def test_benchmark_items_shorter_than_a_window_are_found(spark):
    # Made-up questions and documents.
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Who wrote 12 plays?"), (3, "17"), (4, prose(4, 30))], "item_id long, text string")
    rows = [(1, "Quiz night. What is the capital of France? Paris."), (2, "what is the capital"), (3, "who wrote 30 plays"), (4, "17"), (5, prose(4, 30))]
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 1, 1), (3, 2, 1, 1), (5, 4, 23, 23)}


def test_names_that_start_sentences_and_long_numbers_are_slots(spark):
    # Made-up questions, and documents that hold them with other values or in lower case.
    apples, pens = "Tom has 3 apples. Tom gives Ann 2. How many apples does Tom have left?", "A shop sells 500 pens at 2 dollars each. How much money does it take in?"
    once = "Natalia sold 48 clips to friends in April, and then she sold half as many."
    benchmark = spark.createDataFrame([(1, apples), (2, pens), (3, once)], "item_id long, text string")
    other = apples.replace("Tom", "Eva").replace("3", "9").replace("Ann", "Bob").replace("2", "4")
    rows = [(1, other), (2, pens.replace("500", "1,200").replace("2 ", "2.50 ")), (3, once.replace("Natalia", "Omar").replace("48", "1,000,000.5")), (4, apples.lower()), (5, other.replace("does Eva", "does Bob"))]
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, least_share=1.0)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (3, 3), (4, 1)}


def test_personal_data_is_placed_and_hidden(spark, docs, empty):
    # Made-up addresses and numbers.
    text = "é a.b@mail.example.com, 10.0.0.300 10.0.0.30 and 4111 1111 1111 1111 or +1 (555) 010-0199 x"
    rows = docs.unionByName(spark.createDataFrame([(60, text, "x", 1)], docs.schema))
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.exact] for r in personal_spans(rows).collect()}
    place = lambda kind, hit: (kind, text.rindex(hit), text.rindex(hit) + len(hit))
    assert spans.pop(60) == [place("email", "a.b@mail.example.com"), place("ip", "10.0.0.30"), place("card", "4111 1111 1111 1111"), place("phone", "+1 (555) 010-0199")]
    assert not any(spans.values())
    hidden = {r.doc_id: r for r in redact(rows).collect()}
    assert "example.com" not in hidden[60].text and "<email>" in hidden[60].text and "<phone>" in hidden[60].text
    assert hidden[60].exact == "x" and hidden[0].text is None and redact(rows).columns == docs.columns
    assert personal_spans(empty).count() == 0


def test_repeated_passages_match_all_windows(spark, docs, empty, texts):
    data = {k: (t or "").encode() for k, t in texts.items()} | {70: b"ab" * 400}
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(70, "ab" * 400)], "doc_id long, text string"))
    counts = Counter(t[i : i + 100] for t in data.values() for i in range(len(t) - 99))
    for r in remove_repeats(rows, length=100).collect():
        text, covered = data[r.doc_id], set()
        for i in range(len(text) - 99):
            if counts[text[i : i + 100]] > 1:
                covered.update(range(i, i + 100))
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in covered)
        assert r.n_bytes == len(text) and sum(s.end - s.start for s in r.removed) == len(covered)
    assert remove_repeats(empty).count() == 0


@pytest.mark.parametrize("length", [100, 300, 400])
def test_crowded_anchors_are_dealt_out_anew(spark, monkeypatch, length):
    # Made-up texts that share a phrase, with many or few words before and after it in common.
    monkeypatch.setattr(repeats, "CROWD", 1000)
    phrase = prose(1, 30)
    data = {i: f"{prose(i % 7, 70)} {phrase} {prose(i % 5, 70)} {prose(100 + i, 20)}"[i % 3 * 150 :].encode() for i in range(24)}
    counts = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    rows = spark.createDataFrame([(k, t.decode()) for k, t in data.items()], "doc_id long, text string")
    for r in remove_repeats(rows, length).collect():
        text = data[r.doc_id]
        covered = {j for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for j in range(i, i + length)}
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in covered)


def test_suffix_arrays_and_shared_lengths_match_sorting():
    random = np.random.default_rng(3)
    for top in (2, 3, 5, 200) * 30:
        text = np.append(random.integers(1, top, random.integers(1, 60)), 0)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = common_prefixes(text, order, 100)
        for a, b in zip(order, order[1:], strict=False):
            assert shared[b] == next(k for k in range(len(text)) if text[a + k] != text[b + k])


@pytest.mark.parametrize("short", [0, 1 << 18])
def test_names_are_sorted_by_ranks_if_they_are_few(monkeypatch, short):
    calls, induce = [], suffix_arrays._induce
    monkeypatch.setattr(suffix_arrays, "SHORT", short)
    monkeypatch.setattr(suffix_arrays, "_induce", lambda *a: calls.append(1) or induce(*a))
    random = np.random.default_rng(6)
    text = np.concatenate([np.tile(random.integers(2, 5, 7), 60), [1], random.integers(2, 4, 300), np.tile([2, 3], 90), [0]])
    assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
    assert (len(calls) == 2) == (short > 0)


def test_neighbours_are_the_nearest(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(600, 16)).round(3)
    points[100:300] = points[100]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (None, [1.0] * 16), (904, [1.0, 2.0])]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())] + odd, "vec_id long, embedding array<double>")
    found: dict[int, dict[int, int]] = {}
    for r in nearest(rows, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for q in range(0, 600, 20):
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len({*np.lexsort((np.arange(600), -scores))[:10].tolist()} & {*found[q].values()})
        assert sorted(found[q]) == [*range(1, 11)]
    assert hits >= 0.95 * 300 and found.keys() == {*range(0, 600, 20)}
    assert nearest(rows.where("false"), F.lit(True)).count() == 0


def test_chain_flags_texts_it_has_not_seen(spark, docs):
    # Two made-up words stand for toxic ones; the second category follows from the first.
    rows = [(i, prose(i, 30) + (" grobul" if i % 4 == 0 else "") + (" snarfel" if i % 8 == 0 else ""), i % 4 == 0, i % 8 == 0) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, rude boolean, toxic boolean")
    chain = fit_chain(table.where("doc_id < 300"), table.select("doc_id", "rude", "toxic"), {"rude": F.col("rude"), "toxic": F.col("toxic")})
    unseen = flag_texts(table.where("doc_id >= 300").select("doc_id", "text"), chain).join(table.withColumnRenamed("toxic", "truth"), "doc_id")
    assert unseen.where("toxic = truth").count() == 100
    assert drop_flagged(docs, chain).columns == docs.columns and drop_flagged(docs, chain).count() == docs.count()
    constant = fit_chain(table, table.select("doc_id", F.lit(None).cast("boolean").alias("toxic")), {"toxic": F.col("toxic")})
    assert flag_texts(table, constant).where("toxic").count() == 0
