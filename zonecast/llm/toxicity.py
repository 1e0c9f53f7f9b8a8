"""Classifier chains that flag toxic texts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import exp

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.session import cut_lineage

_letters = re.compile(r"[^\W\d_]+")
#: Letters of a word that stand for its family of longer words.
STEM = 5
#: Parts of the bounded sample that models are fitted to.
PARTS = 4


def text_features(text: str | None) -> set[str]:
    """The distinct lower-case words of a text and the beginnings, marked with *, of its longer ones."""
    words = set(_letters.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


@dataclass
class Chain:
    """Linear models of categories in order; each also weighs the earlier ones' probabilities."""

    categories: list[str]
    biases: list[float]
    weights: dict[str, list[float]]
    links: list[list[float]]

    def probabilities(self, text: str | None) -> list[float]:
        sums = list(self.biases)
        for feature in text_features(text) & self.weights.keys():
            sums = [a + b for a, b in zip(sums, self.weights[feature], strict=True)]
        found: list[float] = []
        for total, links in zip(sums, self.links, strict=True):
            total += sum(a * b for a, b in zip(links, found, strict=True))
            found.append(1 / (1 + exp(-max(-50.0, min(50.0, total)))))
        return found

    def score(self, text: Column) -> Column:
        """The probabilities of all categories, in order, as an array."""

        @F.arrow_udf("array<double>")
        def probabilities(texts: pa.Array) -> pa.Array:
            return pa.array([self.probabilities(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

        return probabilities(text.cast("string"))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], max_rows: int = 20_000, features: int = 2_000, folds: int = 4, penalty: float = 0.002) -> Chain:
    """Fit a chain of logistic regressions on labelled texts.

    ``categories`` names them in order and tells from the columns of ``labels``
    whether one holds.  Fitting takes at most about ``max_rows`` labelled
    documents, chosen by a hash of doc_id; that bounds what is broadcast and
    fitted.  Words whose shares differ most between the classes, ``features``
    for each category, become inputs.  A later model learns from earlier
    probabilities that were predicted for rows left out of the fit, as it will
    meet them in new texts.

    Labels that are null count as false; labels of unknown documents are
    ignored; rows that repeat a doc_id count as often as they occur.  A
    category that only holds or never holds gets a constant probability.
    """
    names = [*categories]
    share = max_rows / max(1, labels.count())
    chosen = labels.where(F.col("doc_id").isNotNull()).select("doc_id", *(F.coalesce(c.cast("int"), F.lit(0)).cast("double").alias(f"y{i}") for i, c in enumerate(categories.values())))
    chosen = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(text_features(t)) for t in texts.to_pylist()], pa.list_(pa.string()))

    rows = docs.select("doc_id", docs["text"].cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = cut_lineage(rows.select(*(f"y{i}" for i in range(len(names))), F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(folds)).alias("fold"), found("text").alias("found")), "labelled")
    totals = rows.agg(F.count("*"), *(F.sum(f"y{i}") for i in range(len(names)))).first()
    n, held = totals[0], [x or 0.0 for x in totals[1:]]
    constant = lambda i: (1.0 if held[i] else 0.0) if held[i] in (0, n) else None
    fitted = [i for i in range(len(names)) if constant(i) is None]
    biases = [{None: 0.0, 0.0: -50.0, 1.0: 50.0}[constant(i)] for i in range(len(names))]
    links = [[0.0] * i for i in range(len(names))]
    if not fitted:
        return Chain(names, biases, {}, links)

    each = rows.select(*(f"y{i}" for i in fitted), F.explode("found").alias("word")).groupBy("word").agg(F.count("*").alias("n"), *(F.sum(f"y{i}").alias(f"y{i}") for i in fitted)).where("n >= 5")
    words: set[str] = set()
    for i in fitted:
        share = held[i] / n
        far = F.abs(F.col(f"y{i}") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
        words.update(r["word"] for r in each.orderBy(far.desc(), "word").limit(features).select("word").collect())
    vocabulary = sorted(words) or ["-"]
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="found", outputCol="words")
    rows = cut_lineage(vectors.setBinary(True).transform(rows).drop("found").coalesce(PARTS), "vectors")

    weights = {w: [0.0] * len(names) for w in vocabulary}
    earlier: list[int] = []
    for i in fitted:
        rows = VectorAssembler(inputCols=["words", *(f"p{k}" for k in earlier)], outputCol="inputs").transform(rows.drop("inputs"))
        regression = LogisticRegression(featuresCol="inputs", labelCol=f"y{i}", regParam=penalty, maxIter=25, probabilityCol="both", rawPredictionCol="raw", predictionCol="said")
        model = regression.fit(rows)
        biases[i] = model.intercept
        for word, weight in zip(vocabulary, model.coefficients, strict=False):
            weights[word][i] = float(weight)
        for k, weight in zip(earlier, model.coefficients[len(vocabulary) :], strict=True):
            links[i][k] = float(weight)
        if i != fitted[-1]:
            parts = [regression.fit(rows.where(F.col("fold") != f)).transform(rows.where(F.col("fold") == f)) for f in range(folds)]
            left_out = parts[0]
            for part in parts[1:]:
                left_out = left_out.unionByName(part)
            rows = cut_lineage(left_out.withColumn(f"p{i}", vector_to_array("both")[1]).drop("both", "raw", "said", "inputs").coalesce(PARTS), "chained")
            earlier.append(i)
    return Chain(names, biases, {w: x for w, x in weights.items() if any(x)}, links)


def flag_texts(docs: DataFrame, chain: Chain, limit: float = 0.4) -> DataFrame:
    """doc_id, each category's probability, and whether the last category's is over the limit, for all rows.

    Null and empty texts have no words, so they get the models' base rates.
    """
    scored = docs.select("doc_id", chain.score(docs["text"]).alias("p"))
    return scored.select("doc_id", *(F.col("p")[i].alias(f"{c}_probability") for i, c in enumerate(chain.categories)), (F.col("p")[len(chain.categories) - 1] > limit).alias(chain.categories[-1]))


def drop_flagged(docs: DataFrame, chain: Chain, limit: float = 0.4) -> DataFrame:
    """The rows whose last category isn't over the limit, with all their columns."""
    return docs.where(F.element_at(chain.score(docs["text"]), -1) <= limit)
