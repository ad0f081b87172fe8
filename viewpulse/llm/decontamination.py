"""Benchmark decontamination by question templates, in built-in functions.

Numbers, names and units are values that a question can be asked with again. They become typed
placeholders, so that windows of words match whatever the values are. A document leaks an item if it
holds most of the item's windows word for word, or most of its template in one place with every value
of the item replaced in one way throughout that place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.broadcast import broadcast_if_small

WORDS = 5  # in a window
NAME, NUMBER, UNIT = "", "", ""  # placeholders: private characters, in no real word
START = ""  # marks a capitalised word that starts a sentence
UNITS = "km|m|cm|mm|mi|miles?|ft|feet|inch(?:es)?|kg|g|mg|lbs?|pounds?|oz|l|ml|litres?|liters?|s|sec(?:onds?)?|min(?:utes?)?|h|hours?|days?|weeks?|months?|years?|euros?|dollars?|cents?|percent|degrees?"


def template_windows(texts: DataFrame, *keys: str, text: str = "text") -> DataFrame:
    """One row for each window of every text: the keys, ``n`` (windows of the text), ``at`` (the
    window's position), ``window`` (hash of its words), ``reading`` and ``slots``. Reading 0 is literal.
    Templates follow where they differ: in reading 1, capitalised words in the middle of a sentence are
    names, in reading 2 those that start one are too. Their ``slots`` are the words and placeholders of
    the window. Case and punctuation do not count otherwise. A text of fewer words is one window; one
    without words has none."""
    once = lambda df, *columns: df.select(F.inline(F.array(F.struct(*columns))))  # computes each column once per row
    named = F.regexp_replace(F.col(text), r"(?<=[\p{Ll},;] )(\p{Lu}\p{Ll}+)", f"{NAME}$1")
    named = F.regexp_replace(named, rf"(?<![\p{{L}}\p{{N}}{NAME}])(\p{{Lu}}\p{{Ll}}+)", f"{START}$1")
    plain = F.trim(F.regexp_replace(F.lower(named), rf"[^\p{{L}}\p{{N}}{NAME}{START}]+", " "))
    plainly = once(texts, *keys, plain.alias("marked")).where("marked != ''")
    numbered = F.regexp_replace(F.regexp_replace("marked", r"(?<![^ ])\p{N}+(?![^ ])", NUMBER), rf"(?<={NUMBER} )(?:{UNITS})(?![^ ])", UNIT)
    # Most texts have no numbers, and need no search for units.
    split = once(plainly, *keys, "marked", F.when(F.col("marked").rlike(r"\p{N}"), numbered).otherwise(F.col("marked")).alias("numbered"))
    inside = F.regexp_replace(F.replace("numbered", F.lit(START), F.lit("")), rf"{NAME}\p{{L}}*", NAME)
    split = once(split, *keys, F.split(F.translate("marked", NAME + START, ""), " ").alias("words"),
                 F.split(F.when(F.col("numbered").rlike(f"[{NAME}{NUMBER}]"), inside), " ").alias("template"),
                 F.split(F.when(F.contains("numbered", F.lit(START)), F.regexp_replace("numbered", rf"[{NAME}{START}]\p{{L}}*", NAME)), " ").alias("starts"))
    # Windows are rows before they are hashed: word by word, without a copy of each window's words.
    n = F.greatest(F.size("words") - WORDS + 1, F.lit(1))
    placed = split.select(*keys, "words", "template", "starts", n.alias("n"), F.explode(F.sequence(F.lit(0), n - 1)).alias("at"))
    hashed = lambda words: F.when(F.col(words).isNotNull(), F.xxhash64(*[F.get(words, F.col("at") + i) for i in range(WORDS)]))
    rest = [*keys, "words", "template", "starts", "n", "at"]
    read = once(placed, *rest, hashed("words").alias("plain"), hashed("template").alias("inside"), hashed("starts").alias("open"))
    # A window that reads the same with fewer placeholders is not repeated.
    fewer = F.coalesce("inside", "plain")
    readings = F.array("plain", F.when(F.col("inside") != F.col("plain"), F.col("inside")), F.when(F.col("open") != fewer, F.col("open")))
    windows = read.select(*rest, F.posexplode(readings).alias("reading", "window")).where("window is not null")
    part = lambda words: F.slice(words, F.col("at") + 1, WORDS)
    template = F.when(F.col("reading") == 1, part("template")).otherwise(part("starts"))
    slots = F.when(F.col("reading") > 0, F.struct(part("words").alias("words"), template.alias("template")))
    return windows.select(*keys, "n", "at", "window", "reading", slots.alias("slots"))


def occurrences(place: Column, at: Column, n: Column) -> Column:
    """Groups that a match belongs to, by its offset: where the item would begin in the document. An
    inserted or missing word moves the offset, so there are groups of one offset and of ever more
    neighbouring ones, up to the item's length; each width has two rows of groups that overlap by half."""
    start = place - at
    widths = F.transform(F.sequence(F.lit(1), F.ceil(F.log2(n + 1)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("long"))
    group = lambda width, shift: F.struct(width.alias("width"), F.lit(shift).alias("shift"), F.floor((start + width * shift / 2) / width).alias("group"))
    return F.concat(F.array(group(F.lit(1).cast("long"), 0)), F.transform(widths, lambda w: group(w, 0)), F.transform(widths, lambda w: group(w, 1)))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", share: float = 0.8) -> DataFrame:
    """Documents that hold ``share`` or more of the windows of a benchmark item.

    Returns one row per document key and item: ``n_windows`` of the item, how many of them the
    document has in any way (``n_template``) and word for word (``n_exact``), and ``slots_agree``:
    whether some place of the document, or the document as a whole, has enough of them with one value
    for each value of the item. Keys and items may repeat or be null; rows with the same key count as
    one document, those with a null key each as their own. The item table is broadcast only when its
    size allows; a larger one is joined by shuffling hashes.
    """
    items = template_windows(benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")), "item")
    items = items.select("item", "window", F.col("n").alias("n_windows"), "at", F.col("slots").alias("asked"), F.col("reading").alias("read"))
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))
    found = template_windows(rows, "key", "row").select("key", "row", "window", "reading", F.col("at").alias("place"), F.col("slots.words").alias("words"))
    enough = lambda n: F.col(n) >= share * F.col("n_windows")
    document = ["key", "item", F.when(F.col("key").isNull(), F.col("row")).alias("own")]
    held = (found.join(broadcast_if_small(items), "window").groupBy(*document)
            .agg(F.max("n_windows").alias("n_windows"), F.collect_set(F.struct("row", "place", "at", F.greatest("reading", "read").alias("reading"), "asked", "words")).alias("matches")))
    distinct = lambda matches: F.size(F.array_distinct(F.transform(matches, lambda m: m.at)))
    held = held.select("key", "item", "own", "n_windows", distinct(F.col("matches")).alias("n_template"), distinct(F.filter("matches", lambda m: m.reading == 0)).alias("n_exact"), "matches")
    # Few documents get here; their matches are looked at place by place.
    plain = ["key", "item", "own", "n_windows", "n_template", "n_exact"]
    matches = held.where(enough("n_template")).select(*plain, F.inline("matches"))
    is_slot = lambda p: p.template.isin(NAME, NUMBER, UNIT)
    values = F.transform(F.filter(F.arrays_zip(F.col("asked.words").alias("asked"), F.col("asked.template").alias("template"), F.col("words").alias("found")), is_slot), lambda p: F.struct(p.asked.alias("asked"), p.found.alias("found")))
    whole = F.struct(F.lit(None).cast("long").alias("row"), F.lit(None).cast("struct<width: bigint, shift: int, group: bigint>").alias("offsets"))
    places = F.transform(occurrences(F.col("place"), F.col("at"), F.col("n_windows")), lambda g: F.struct(F.col("row").alias("row"), g.alias("offsets")))
    placed = matches.select(*plain, "at", "reading", values.alias("slots"), F.explode(F.concat(F.array(whole), places)).alias("place"))
    # An ordinary word that starts a sentence may change freely: such slots can add matches, not spoil others.
    placed = placed.withColumn("names", F.explode(F.when(F.col("reading") == 2, F.array(F.lit(2))).otherwise(F.array(F.lit(1), F.lit(2)))))
    judged = placed.groupBy(*plain, "place", "names").agg(F.size(F.collect_set("at")).alias("n_here"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    agree = enough("n_here") & (F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda p: p.asked))))
    return (judged.groupBy("key", "item").agg(*[F.max(c).alias(c) for c in plain[3:]], F.bool_or(agree).alias("slots_agree"))
            .where(enough("n_exact") | F.col("slots_agree")).select(F.col("key").alias(key), F.col("item").alias(item), "n_windows", "n_template", "n_exact", "slots_agree"))
