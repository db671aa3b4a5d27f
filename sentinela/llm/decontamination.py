"""Find documents that hold benchmark questions, re-parameterised ones included.

Texts become templates: numbers, units and names turn into typed placeholders.
Benchmark windows of ``(min_run + 1) / 2`` template words start at every word,
document windows end to end, so any run of ``min_run`` shared words holds a
whole document window and a hash join finds it.  A capitalised word that may only
start a sentence is tried as a name and as a word.  Windows are also joined by
their own words, so copies are found however few words are left of a template.
Only then are texts compared word by word: the run must be long enough, and
within it each value of the question must be replaced by one value.

Only built-in column expressions and joins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.sources.tables import read_table, scratch_path

MIN_RUN = 13
MIN_LITERAL = 3
BROADCAST_ROWS = 1_000_000

# units of measure and currencies that a question may be restated with
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms tonne tonnes"
    " ounce ounces pound pounds ml l litre litres liter liters gallon gallons second seconds minute minutes hour"
    " hours day days week weeks month months year years cent cents dollar dollars euro euros % $ € £ °"
).split()

_NAME = "\x01"
_MAYBE = "\x02"  # a capitalised word where a sentence may start


def words_of(text: Column) -> Column:
    """Lower-case words, numbers and unit signs; names and capitalised words that may be names start with a mark."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;] )(?=\p{Lu}\p{Ll})", _NAME)
    named = F.regexp_replace(named, r"(?<![\x01\p{L}\p{M}])(?=\p{Lu}\p{Ll})", _MAYBE)
    return F.regexp_extract_all(F.lower(named), F.lit(r"[\x01\x02]?\p{L}[\p{L}\p{M}]*|\p{N}+(?:[.,]\p{N}+)*|[%$€£°]"), F.lit(0))


def template_of(words: Column) -> Column:
    """Words with typed placeholders for names, numbers and units; possible names keep their mark."""
    return F.transform(
        words,
        lambda w: F.when(w.startswith(_NAME), F.lit("<name>"))
        .when(w.rlike(r"^\p{N}"), F.lit("<number>"))
        .when(w.isin(*UNITS, *(_MAYBE + u for u in UNITS)), F.lit("<unit>"))
        .otherwise(w),
    )


def _plain(word: Column) -> Column:
    return F.translate(word, _NAME + _MAYBE, "")


def _readings(template: Column) -> Column:
    """The window as text, once for each way to read its possible names."""

    def add(texts: Column, w: Column) -> Column:
        as_word = F.transform(texts, lambda t: F.concat(t, F.lit(" "), _plain(w)))
        return F.when(w.startswith(_MAYBE), F.concat(as_word, F.transform(texts, lambda t: F.concat(t, F.lit(" <name>"))))).otherwise(as_word)

    several = F.aggregate(template, F.array(F.lit("")), add)
    once = F.array(F.concat(F.lit(" "), F.array_join(template, " ")))
    return F.when(F.exists(template, lambda w: w.startswith(_MAYBE)), several).otherwise(once)


def _windows(length: Column | int, step: int, least: Column | int = 0) -> Column:
    """(start, hash) of windows of ``length`` words, ``step`` apart, from the first word on.

    Each has a hash of its own words and those of its templates with at least
    ``least`` literal words.
    """
    starts = F.sequence(F.lit(1), F.size("words") - length + 1, F.lit(step))

    def hashes(i: Column) -> Column:
        own = _plain(F.array_join(F.slice("words", i, length), " "))
        texts = _readings(F.slice("template", i, length))
        if not isinstance(least, int):
            texts = F.filter(texts, lambda t: F.regexp_count(t, F.lit(" [^<]")) >= least)
        return F.transform(F.array_append(texts, own), lambda t: F.struct(i.alias("start"), F.xxhash64(t).alias("hash")))

    return F.explode(F.when(F.size("words") >= length, F.flatten(F.transform(starts, hashes))))


def _longest_run(places: Column) -> Column:
    """(run, end) of the longest run of matching places in which each value of the item has one value here."""

    def barrier(x: Column, i: Column) -> Column:
        # places up to this one cannot be in a run with place i
        clash = F.transform(places, lambda y, j: F.when((j < i) & y["slot"] & (y["there"] == x["there"]) & (y["here"] != x["here"]), j + 1).otherwise(0))
        return F.when(~x["match"], i + 1).when(x["slot"], F.array_max(clash)).otherwise(0)

    def step(state: Column, limit: Column) -> Column:
        at, start = state["at"] + 1, F.greatest(state["start"], limit)
        longer = at - start > state["run"]
        return F.struct(
            at.alias("at"),
            start.alias("start"),
            F.when(longer, at - start).otherwise(state["run"]).alias("run"),
            F.when(longer, at).otherwise(state["end"]).alias("end"),
        )

    zero = F.struct(*(F.lit(0).alias(c) for c in ("at", "start", "run", "end")))
    return F.aggregate(F.transform(places, barrier), zero, step)


def _place(x: Column) -> Column:
    """What the document has (here) beside a word of the item (there), and whether the two match."""
    here, there = F.coalesce(_plain(x["part"]), F.lit("")), _plain(x["item_words"])
    kinds = [F.when(t.startswith(_MAYBE), "<name>").otherwise(t) for t in (x["part_template"], x["item_template"])]
    match = (here == there) | F.coalesce(kinds[0] == kinds[1], F.lit(False))
    return F.struct(here.alias("here"), there.alias("there"), match.alias("match"), kinds[1].startswith("<").alias("slot"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """One row for each document and benchmark item that share a long run of template words.

    Returns doc_id, item_id, run (words) and n_replaced (words that differ).
    The run is ``min_run`` words or the whole item, if that is shorter; items
    of fewer than five words match nothing.  Runs with fewer than three literal
    words match only as exact copies.  Null texts match nothing.  Rows that share a doc_id
    are compared one by one and reported once; a null doc_id is reported as
    null.  Benchmark rows that share an item_id are items of their own.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "contamination")
    items = benchmark.where("text IS NOT NULL").select("item_id", words_of(F.col("text")).alias("words"))
    items = items.withColumn("template", template_of(F.col("words"))).where(F.size("template") >= 5)
    # a window length that a whole run is sure to hold, for short items a shorter one
    items = items.withColumn("length", F.floor((F.least(F.size("template"), F.lit(min_run)) + 1) / 2).cast("int"))
    items = items.withColumn("item", F.xxhash64("item_id", "words"))
    items.write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")

    lengths = [r[0] for r in items.select("length").distinct().orderBy("length").collect()]
    known = items.select("item", "length", _windows(F.col("length"), 1, F.least("length", F.lit(MIN_LITERAL))).alias("w"))
    known = known.select("item", "length", F.col("w.start").alias("item_start"), F.col("w.hash").alias("hash"))
    known.write.parquet(f"{folder}/windows")
    known = spark.read.parquet(f"{folder}/windows")
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)

    templates = docs.where("text IS NOT NULL").select("doc_id", words_of(F.col("text")).alias("words"))
    templates = templates.withColumn("template", template_of(F.col("words")))
    found = None
    for length in lengths:  # at most (min_run + 1) / 2 of them
        windows = templates.select("doc_id", _windows(length, length).alias("w")).select("doc_id", "w.*")
        hits = windows.join(known.where(F.col("length") == length), "hash")
        hits = hits.select("doc_id", "item", (F.col("start") - F.col("item_start")).alias("shift"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.select("doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(0).alias("run"), F.lit(0).alias("n_replaced")).where("false")
    found.distinct().write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits").withColumnRenamed("doc_id", "hit_id")

    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    pairs = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id"))).join(
        items.select("item", "item_id", F.col("words").alias("item_words"), F.col("template").alias("item_template")), "item"
    )
    pairs = pairs.withColumn("words", words_of(F.col("text"))).drop("text", "hit_id", "item")
    # the part of the document beside the item; where the item starts before the document, nothing is there
    nothing = F.array_repeat(F.lit(None).cast("string"), F.greatest(-F.col("shift"), F.lit(0)))
    beside = F.slice("words", F.greatest(F.col("shift"), F.lit(0)) + 1, F.size("item_words"))
    pairs = pairs.withColumn("part", F.slice(F.concat(nothing, beside), F.lit(1), F.size("item_words"))).drop("words")
    pairs = pairs.withColumn("part_template", template_of(F.col("part")))
    pairs = pairs.withColumn("places", F.transform(F.arrays_zip("part", "item_words", "part_template", "item_template"), _place))
    # written, as the comparison reads all places for each place
    pairs.select("doc_id", "item_id", "item_template", "places").write.parquet(f"{folder}/places")
    pairs = spark.read.parquet(f"{folder}/places")
    pairs = pairs.withColumn("found", _longest_run(F.col("places"))).withColumn("run", F.col("found.run"))
    inside = F.slice("places", F.col("found.end") - F.col("run") + 1, F.col("run"))
    replaced = F.size(F.filter(inside, lambda x: x["here"] != x["there"]))
    literal = F.size(F.filter(inside, lambda x: ~x["slot"]))
    equal = F.array_join(F.transform("places", lambda x: F.when(x["here"] == x["there"], "=").otherwise(" ")), "")
    exact = F.array_max(F.transform(F.split(equal, " "), F.length))
    needed = F.least(F.size("item_template"), F.lit(min_run))
    matched = pairs.withColumn("n_replaced", replaced).where((F.col("run") >= needed) & ((literal >= MIN_LITERAL) | (exact >= needed)))
    best = F.max(F.struct("run", (-F.col("n_replaced")).alias("same")))
    return matched.groupBy("doc_id", "item_id").agg(best.alias("m")).select(
        "doc_id", "item_id", F.col("m.run").alias("run"), (-F.col("m.same")).alias("n_replaced")
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns."""
    found = find_contamination(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
