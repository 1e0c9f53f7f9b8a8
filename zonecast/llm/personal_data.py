"""Find personal data in texts: exact patterns, and weaker ones judged by a model of votes."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What always counts, by kind, in order of report.  Repeats are possessive, which changes no match here but keeps long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Weaker shapes that votes decide on.
CANDIDATES = {
    "hidden_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
    "local_phone": r"(?<![0-9+.)-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
}
#: What must be in a text for a pattern to be tried.
HINTS = {"email": "@", "ip": ".", "phone": "+", "hidden_email": "at"}
#: Words before personal data, which the context labeler looks for.
CONTEXT = r"(?i)\b(?:e-?mail|mail|contact|phone|tel|telephone|call|mobile|fax|card|visa|account|iban|bank|address|ip|host)\b"
#: The gazetteer: common ends of mail domains, countries' dialling codes, countries of bank accounts, first digits of cards, and private networks.
GAZETTEER = r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu)$|^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|^(?:DE|FR|ES|GB|IT|NL|BE|AT|CH|PL)[0-9]|^(?:4[0-9]{3}|5[1-5][0-9]{2}|3[47][0-9]{2})[ -]?[0-9]{4}|^(?:10|127|172|192)\."
#: Letters before a match that count as its context.
NEAR = 40
LABELERS = ("shape", "listed", "context")


def _passes(kind: str, hit: Column) -> Column:
    """Whether a match of a pattern is of its kind."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _found(text: Column, kind: str, pattern: str) -> Column:
    """All spans of one kind, with the labelers' votes: places are code points, ends exclusive.

    Splitting at the pattern gives what lies between matches, and so their places.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    span = "struct<kind: string, start: int, end: int, votes: array<boolean>>"

    def add(held: Column, piece: Column) -> Column:
        gap, hit = piece["gap"], piece["hit"]
        start = held["at"] + F.length(gap)
        end = start + F.coalesce(F.length(hit), F.lit(0))
        strict = kind in PATTERNS or kind == "iban"
        votes = F.array(F.lit(strict), hit.rlike(GAZETTEER), F.right(gap, F.lit(NEAR)).rlike(CONTEXT))
        new = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), votes.alias("votes")).cast(span))
        return F.struct(end.alias("at"), F.when(hit.isNotNull() & _passes(kind, hit), F.concat(held["spans"], new)).otherwise(held["spans"]).alias("spans"))

    none = F.array().cast(f"array<{span}>")
    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda held: held["spans"])
    worth = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
    return F.when(worth, spans).otherwise(none)


def exact_spans(text: Column) -> Column:
    """Spans of the exact patterns, by kind as listed, then by place; null texts have none."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.concat(*(_found(text, kind, pattern) for kind, pattern in PATTERNS.items()))


def weak_spans(text: Column) -> Column:
    """Spans of the weaker shapes, which votes decide on."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.concat(*(_found(text, kind, pattern) for kind, pattern in CANDIDATES.items()))


@dataclass
class SpanModel:
    """Log odds that a span is personal data: a base, and one weight for each vote and kind."""

    base: float
    votes: list[tuple[float, float]]
    kinds: dict[str, float]

    def accepts(self, span: Column) -> Column:
        total = F.lit(self.base)
        for i, (no, yes) in enumerate(self.votes):
            total = total + F.when(span["votes"][i], F.lit(yes)).otherwise(F.lit(no))
        for kind, weight in self.kinds.items():
            total = total + F.when(span["kind"] == kind, F.lit(weight)).otherwise(F.lit(0.0))
        return total > 0


def fit_span_model(spans: DataFrame, rounds: int = 50) -> SpanModel:
    """Fit the span classifier to unlabelled spans (columns exact and weak).

    Expectation-maximisation estimates how often each labeler votes for
    personal data and for other spans; the classifier then learns, from the
    resulting probabilities of all spans, how votes and kinds bear on them.
    Only counts of each combination of kind and votes reach the driver: 8 for
    each kind at most.
    """
    each = spans.select(F.explode(F.concat("exact", "weak")).alias("s"))
    counts = [(r["kind"], tuple(map(bool, r["votes"])), r["count"]) for r in each.groupBy(F.col("s.kind").alias("kind"), F.col("s.votes").alias("votes")).count().collect()]
    share, yes, no = 0.5, [0.8] * len(LABELERS), [0.2] * len(LABELERS)
    sure: dict[tuple, float] = {}
    for _ in range(rounds):
        for votes in {v for _, v, _ in counts}:
            a, b = share, 1 - share
            for v, p, q in zip(votes, yes, no, strict=True):
                a, b = a * (p if v else 1 - p), b * (q if v else 1 - q)
            sure[votes] = a / (a + b)
        total = sum(n for *_, n in counts)
        held = sum(n * sure[v] for _, v, n in counts)
        share = (held + 1) / (total + 2)
        for i in range(len(LABELERS)):
            yes[i] = (sum(n * sure[v] for _, v, n in counts if v[i]) + 4) / (held + 5)
            no[i] = (sum(n * (1 - sure[v]) for _, v, n in counts if v[i]) + 1) / (total - held + 5)
    odds = lambda p, q: log(max(p, 1e-9) / max(q, 1e-9))
    base = odds(share, 1 - share)
    kinds = {}
    for kind in sorted({k for k, _, _ in counts}):
        own = [(n, sure[v]) for k, v, n in counts if k == kind]
        kinds[kind] = odds(sum(n * s for n, s in own) + share, sum(n * (1 - s) for n, s in own) + 1 - share) - base
    return SpanModel(base, [(odds(1 - p, 1 - q), odds(p, q)) for p, q in zip(yes, no, strict=True)], kinds)


def personal_spans(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` beside exact and added: spans of the exact patterns, and weaker ones that the model accepts.

    Added spans overlap no exact one.  Null and empty texts have none; repeated
    rows are treated alike; an empty table gives no rows.  Columns of ``docs``
    named exact or added are replaced.
    """
    found = docs.withColumn("exact", exact_spans(docs["text"])).withColumn("added", weak_spans(docs["text"]))
    model = fit_span_model(found.select("exact", F.col("added").alias("weak")))
    apart = lambda s: ~F.exists("exact", lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"]))
    return found.withColumn("added", F.filter("added", lambda s: model.accepts(s) & apart(s)))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets; overlapping spans become one."""
    spans = F.array_sort(F.transform(F.concat("exact", "added"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.col("text").cast("string")

    def cut(held: Column, span: Column) -> Column:
        fresh = span["start"] >= held["at"]
        parts = F.concat(held["parts"], F.array(F.substring(text, held["at"] + 1, span["start"] - held["at"]), F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        return F.struct(F.greatest(held["at"], span["end"]).alias("at"), F.when(fresh, parts).otherwise(held["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda held: F.concat(F.array_join(held["parts"], ""), F.substring(text, held["at"] + 1, F.length(text)))
    clean = F.when(F.size("exact") + F.size("added") > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("exact", "added")]
    if len(own) == len(docs.columns):
        return personal_spans(docs).withColumn("text", clean).select(*docs.columns)
    kept = docs.withColumnsRenamed({c: f"{c} of docs" for c in ("exact", "added") if c in docs.columns})
    return redact(kept).toDF(*docs.columns)
