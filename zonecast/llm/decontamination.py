"""Find benchmark questions in documents, also with other numbers, names or units in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Private-use characters that mark a number, a name or a unit.
NUMBER, NAME, UNIT, LAST = "\uE000", "\uE001", "\uE002", "\uE003"
#: Units that count as a slot after a number.
UNITS = "percent|dollars?|euros?|cents?|pounds?|km|cm|mm|kg|mg|ml|meters?|metres?|miles?|feet|inches|grams?|liters?|litres?|seconds?|minutes?|hours?|days?|weeks?|months?|years?"
#: A number with commas between its thousands and with decimals.
DIGITS = r"(?=[0-9])(?:[0-9]{1,3}(?:,[0-9]{3})+(?![0-9])|[0-9]+)(?:\.[0-9]+)*"
#: Words that are capitalised where a sentence or a title starts, not as names.
PLAIN = (
    "The|An|This|That|These|Those|There|Here|It|Its|He|She|They|We|You|My|Your|His|Her|Their|Our|Who|Whom|Whose|What|Which|When|Where|Why|How|"
    "If|In|On|At|By|For|From|To|Of|Off|Out|Up|Down|Over|Under|With|Without|Within|After|Before|During|Until|Since|While|Between|Among|Through|About|Into|"
    "And|Or|But|Nor|So|Yet|As|Than|Then|Thus|Hence|Because|Although|Though|However|Therefore|Also|Again|Now|Later|Finally|First|Second|Third|Next|Last|"
    "Is|Are|Was|Were|Be|Been|Do|Does|Did|Has|Have|Had|Can|Could|Would|Should|Must|Might|Shall|Not|No|Yes|"
    "All|Any|Both|Each|Every|Either|Neither|Some|Many|Much|More|Most|Few|Several|Other|Another|Such|Only|Just|Even|"
    "One|Two|Three|Four|Five|Six|Seven|Eight|Nine|Ten|Half|Twice|"
    "Answer|Question|Calculate|Choose|Compute|Consider|Describe|Determine|Estimate|Evaluate|Explain|Express|Find|Give|Given|Let|List|Name|Prove|Round|Select|Show|Simplify|Solve|State|Suppose|Use|Using|Write"
)
#: Benchmark windows that are sent whole to every task; larger benchmarks are joined by a shuffle.
SMALL = 1_000_000


def marked_words(text: Column) -> Column:
    """Lower-case words of a text; numbers, names and units keep their value after a mark.

    A name is a capitalised word, wherever it stands, that isn't a common one.
    A number is one word, with its separators and decimals.
    """
    text = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), f"[{NUMBER}-{LAST}]", " ")
    text = F.regexp_replace(text, rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}\p{{M}}])(?!(?:{PLAIN}|\p{{L}}+n['’]t)(?![\p{{L}}\p{{M}}]))", NAME)
    text = F.regexp_replace(text, DIGITS, f" {NUMBER}$0 ")
    text = F.regexp_replace(text, rf"({NUMBER}[0-9.,]+\s+)(?=(?i:{UNITS})\b)", f"$1{UNIT}")
    # Numbers have spaces around them by now, so a point or comma before a digit is within one.
    return F.filter(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}\p{{M}}{NUMBER}-{LAST}.,]+|[.,](?![0-9])"), lambda w: w != "")


def is_slot(word: Column) -> Column:
    return (word >= NUMBER) & (word < LAST)


def with_windows(texts: DataFrame, key: str, lengths: Column) -> DataFrame:
    """A row for each run of template words: key, words (of the whole text), length, place and the run's hash.

    ``lengths`` lists the runs' lengths, and can refer to the column words.
    The template is a column of its own, so that it isn't made anew for each run.
    """
    texts = texts.select(key, marked_words(texts["text"]).alias("words"))
    texts = texts.withColumn("template", F.transform("words", lambda w: F.when(is_slot(w), F.substring(w, 1, 1)).otherwise(w)))
    texts = texts.select(key, "words", "template", F.explode(lengths).alias("length"))
    starts = F.when(F.size("template") >= F.col("length"), F.sequence(F.lit(1), F.size("template") - F.col("length") + 1))
    return texts.select(key, "words", "length", F.posexplode(F.transform(starts, lambda i: F.xxhash64(F.slice("template", i, F.col("length"))))).alias("place", "hash"))


def slots(words: Column) -> Column:
    """For each slot, where its value first stands among these words; 0 for plain words."""
    return F.transform(words, lambda w: F.when(is_slot(w), F.array_position(words, w)).otherwise(F.lit(0)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = 8, least_share: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, matched and item_windows.

    Texts become templates, in which numbers, names and units are typed
    placeholders.  Windows of ``size`` template words are joined by hash; an
    item with fewer words is one window of its own length.  A match stands if slots with one value in the item also share one in the
    document, and slots that differ there differ here, as they do if a
    question was only given new values.  A document holds an item if at least
    ``least_share`` of the item's windows match.

    Items also count as written in lower case and with a capital at their
    start, since documents may hold them so.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Texts without words hold and match nothing, nor do windows of
    slots alone.  Rows that repeat a doc_id or
    item_id count as one.  If either table is empty, so is the result.
    """
    text = F.trim(benchmark["text"].cast("string"))
    cases = F.array(text, F.lower(text), F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 30)))
    items = with_windows(benchmark.select("item_id", F.explode(cases).alias("text")), "item_id", F.array(F.least(F.size("words"), F.lit(size))))
    items = items.withColumn("words", F.slice("words", F.col("place") + 1, F.col("length"))).where(F.exists("words", lambda w: ~is_slot(w)))
    items = items.select("item_id", "length", "place", "hash", slots(F.col("words")).alias("item_slots")).distinct()
    lengths = items.groupBy("item_id").agg(F.countDistinct("place").alias("item_windows"))
    counts = dict(items.groupBy("length").count().collect())
    small = sum(counts.values()) <= SMALL
    found = with_windows(docs, "doc_id", F.array(*map(F.lit, sorted(counts))).cast("array<int>")).withColumnRenamed("place", "at")
    found = found.join(F.broadcast(items) if small else items, ["length", "hash"])
    same = F.when(F.exists("item_slots", lambda s: s > 0), slots(F.slice("words", F.col("at") + 1, F.col("length"))) == F.col("item_slots")).otherwise(True)
    matched = found.where(same).groupBy("doc_id", "item_id").agg(F.countDistinct("place").alias("matched"))
    return matched.join(F.broadcast(lengths) if small else lengths, "item_id").where(F.col("matched") >= least_share * F.col("item_windows")).select("doc_id", "item_id", "matched", "item_windows")


def drop_matches(docs: DataFrame, benchmark: DataFrame, size: int = 8, least_share: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without doc_id stay."""
    return docs.join(benchmark_matches(docs, benchmark, size, least_share).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
