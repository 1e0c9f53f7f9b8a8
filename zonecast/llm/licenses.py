"""Find licence notices in texts by an index of their rarest words and these words' places."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Index words of a notice, its rarest ones; every phrase it must hold adds its own rarest.
RARE_WORDS = 8


@dataclass(frozen=True)
class Notice:
    """A licence's name, the opening words of its notice, and phrases in them that no copy lacks."""

    label: str
    text: str
    phrases: tuple[str, ...]

    @property
    def exact(self) -> bool:
        """Whether the notice is one phrase and nothing else."""
        return self.phrases == (self.text,)


def phrase(label: str, text: str) -> Notice:
    return Notice(label, text, (text,))


#: Names by which texts call the licences they are under.
NAMES = (
    phrase("gpl", "gnu general public license"),
    phrase("apache", "apache license"),
    phrase("cc-by", "cc by"),
    phrase("mit", "mit license"),
)
#: Opening words of the licences' own notices, and names of further licences.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted", "free of charge")),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("distribute this software", "without fee")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms",)),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", ("in compliance with the license", "www apache org licenses")),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("gnu general public license",)),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution",)),
    Notice("cc0", "to the extent possible under law the person who associated cc0 with this work has waived all copyright and related or neighboring rights to this work", ("cc0 with this work",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered software",)),
    phrase("lgpl", "gnu lesser general public license"),
    phrase("agpl", "gnu affero general public license"),
    phrase("mpl", "mozilla public license"),
    phrase("bsd", "bsd license"),
    phrase("isc", "isc license"),
    phrase("epl", "eclipse public license"),
    phrase("boost", "boost software license"),
)


def words_of(text: Column) -> Column:
    """Words of ASCII letters and digits and all characters beyond ASCII; A-Z in lower case."""
    text = F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def word_weights(docs: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """How rare each word of the notices is among all texts: log((texts + 1) / (texts that hold it + 1)) + 1."""
    vocabulary = sorted({w for n in notices for w in n.text.split()})
    held = F.array_distinct(F.filter(words_of(docs["text"]), lambda w: w.isin(vocabulary)))
    counts = docs.select(F.explode(F.array_append(held, "")).alias("word")).groupBy("word").count()
    found = dict(counts.collect())
    return {w: math.log((found.get("", 0) + 1) / (found.get(w, 0) + 1)) + 1 for w in vocabulary}


def build_index(spark: SparkSession, notices: tuple[Notice, ...], weights: dict[str, float]) -> DataFrame:
    """Postings of the notices' rarest words.

    Columns: word, notice (its number), place, weight, and for words that stand
    for a phrase the phrase, the word's place in it, and how many phrases the
    notice must hold.
    """
    rows = []
    for number, notice in enumerate(notices):
        words = notice.text.split()
        rarest = sorted(set(words), key=lambda w: (-weights[w], w))[:RARE_WORDS]
        postings = {} if notice.exact else {i: (None, None) for i, w in enumerate(words) if w in rarest}
        for text in notice.phrases:
            part = text.split()
            start = next(i for i in range(len(words)) if words[i : i + len(part)] == part)
            at = max(range(len(part)), key=lambda i: (weights[part[i]], -i))
            postings[start + at] = (part, at)
        total = sum(weights[words[i]] for i in postings)
        rows += [(words[i], number, i, weights[words[i]] / total, *of, len(notice.phrases)) for i, of in postings.items()]
    return spark.createDataFrame(rows, "word string, notice int, place int, weight double, phrase array<string>, phrase_at int, n_phrases long")


def license_notices(docs: DataFrame, names: tuple[Notice, ...] = NAMES, notices: tuple[Notice, ...] = NOTICES, least_share: float = 0.6) -> DataFrame:
    """Where texts name licences, and which licences' notices they hold.

    The rarest words of each notice among all texts form an index.  Each text's
    words are looked up there; words that agree on where the notice starts
    count together, by their rarity.  A notice is found where they reach
    ``least_share`` and all its mandatory phrases stand in their places, word
    for word.  Names are single phrases, so every place of theirs is found.

    One row for each row of ``docs``, with doc_id, n_words, places (of names),
    first_word, last_word (of their starts, from 0), name_labels, labels (of
    names and notices; both sorted) and score (the best share; 0 if nothing is
    found).  Null and empty texts have no words.  Other columns are left out.
    """
    every = (*names, *notices)
    reach = max(len(p.split()) for n in every for p in n.phrases) - 1
    index = build_index(docs.sparkSession, every, word_weights(docs, every))
    indexed = [r.word for r in index.select("word").distinct().collect()]

    texts = docs.select("doc_id", words_of(docs["text"]).alias("words"))
    # Each hit takes the words around it along, so that no later step needs the whole text.
    near = lambda i: F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1)
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(indexed), i)), lambda i: i.isNotNull())
    hits = F.transform(places, lambda i: F.struct(i.alias("at"), F.element_at("words", i + 1).alias("word"), near(i).alias("near"), F.least(i, F.lit(reach)).alias("before")))
    texts = texts.select("doc_id", F.size("words").cast("long").alias("n_words"), hits.alias("hits"), F.monotonically_increasing_id().alias("row"))
    found = texts.select("row", "doc_id", "n_words", F.explode_outer("hits").alias("hit")).select("row", "doc_id", "n_words", "hit.*")
    found = found.join(F.broadcast(index), "word", "left")

    stands = (F.col("before") >= F.col("phrase_at")) & (F.slice("near", F.greatest(F.col("before") - F.col("phrase_at"), F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    start = (F.col("at") - F.col("place")).alias("start")
    placed = found.groupBy("row", "doc_id", "n_words", "notice", start).agg(
        F.sum(F.when(F.col("phrase").isNull() | stands, F.col("weight"))).alias("share"), F.count_if(stands).alias("phrases"), F.first("n_phrases").alias("n_phrases")
    )
    ok = (F.col("phrases") == F.col("n_phrases")) & (F.col("share") >= least_share)
    named = ok & (F.col("notice") < len(names))
    label = F.element_at(F.array(*(F.lit(n.label) for n in every)), F.col("notice") + 1)
    return placed.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(named).alias("places"),
        F.min(F.when(named, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("start"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(named, label))).alias("name_labels"),
        F.array_sort(F.collect_set(F.when(ok, label))).alias("labels"),
        F.least(F.coalesce(F.max(F.when(ok, F.col("share"))), F.lit(0.0)), F.lit(1.0)).alias("score"),
    ).drop("row")
