"""Find benchmark questions in documents, also with other numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.plans.sizing import materialize

WINDOW = 5
# Share of a question's words that a document must hold, and share of its slots that must be filled consistently.
LEAST_SHARE = 0.8
# Or so many windows at one offset: a quoted part of 20 words.
LEAST_WINDOWS = 16
# A document is compared word by word once it holds this share of a question's windows at one offset.
LIKELY_SHARE = 0.1
UNITS = "mm cm m km mg g kg t ml l s sec seconds min minutes h hours days weeks months years miles feet inches pounds dollars euros cents percent % $ € £".split()
_MARKS = ".,;:!?()[]\"'*"
# Shorter items are everyday phrases: only a document that says nothing else holds them.
LEAST_QUOTED_WORDS, LEAST_QUOTED_LENGTH = 3, 10
# Thai to Khmer, Japanese syllables and Chinese characters: scripts that put no blanks between words.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]"


def words(text: Column) -> Column:
    """The words of a text, as white space separates them; neighbouring names are one.

    In scripts without blanks every character is a word.
    """
    text = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, f"({_UNSPACED})", " $1 ")).otherwise(F.coalesce(text, F.lit("")))
    joined = F.regexp_replace(text, r"(?<!\S)(\p{Lu}[^\s.,;:!?\p{Ll}]*+\p{Ll}[^\s.,;:!?]*)\s+(?=\p{Lu}[^\s\p{Ll}]*+\p{Ll})", "$1_")
    return F.filter(F.split(F.translate(joined, "\n\t\r\f\v", "     "), " "), lambda w: w != "")


def template_word(word: Column) -> Column:
    """The word without marks at its ends and in lower case, or the type of slot that it fills.

    A word that starts with a digit is a number, with a capital a name wherever it
    stands: a question quoted within a sentence keeps its template. A word all in
    capitals is an ordinary one, as a whole question may be written so.
    """
    bare = F.btrim(word, F.lit(_MARKS))
    first = F.substring(bare, 1, 1)
    return (
        F.when(first.between("0", "9"), "<number>")
        .when(bare.isin(UNITS), "<unit>")
        .when(first != F.lower(first), F.when(bare != F.upper(bare), "<name>").otherwise(F.lower(bare)))
        .otherwise(bare)
    )


def template_windows(codes: Column, size: int = WINDOW) -> Column:
    """A hash of each ``size`` neighbouring words, given their hashes."""
    last = F.size(codes) - size
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(size))))
    return F.when(last >= 0, windows).otherwise(F.array().cast("array<long>"))


def _windows(rows: DataFrame, key: str, place: str) -> DataFrame:
    codes = rows.select(key, F.transform(words(F.col("text")), lambda w: F.xxhash64(template_word(w))).alias("_codes"))
    return codes.select(key, F.posexplode(template_windows(F.col("_codes"))).alias(place, "window"))


def _short_leaks(documents: DataFrame, items: DataFrame) -> DataFrame | None:
    """Items of fewer than WINDOW words, each searched as one window of the words themselves: so few slots would fit any text."""
    plain = lambda rows, key, *more: rows.select(key, F.transform(words(F.col("text")), lambda w: F.xxhash64(F.lower(F.btrim(w, F.lit(_MARKS))))).alias("_codes"), *more)
    short = materialize(plain(items, "item_id", (F.length("text") < LEAST_QUOTED_LENGTH).alias("_brief")).where(F.size("_codes").between(1, WINDOW - 1)))
    found = None
    for (size,) in short.select(F.size("_codes")).distinct().collect():
        window = lambda rows, *kept: rows.select(*kept, F.explode(F.array_distinct(template_windows(F.col("_codes"), size))).alias("window"))
        texts = window(plain(documents, "doc_id"), "doc_id", (F.size("_codes") == size).alias("_whole"))
        asked = window(short.where(F.size("_codes") == size), "item_id", (F.col("_brief") | F.lit(size < LEAST_QUOTED_WORDS)).alias("_brief"))
        held = texts.join(asked, "window").where("_whole or not _brief").select("doc_id", "item_id").distinct()
        found = held if found is None else found.union(held)
    if found is None:
        return None
    slots = F.size(F.filter(words(F.col("text")), lambda w: template_word(w).startswith("<")))
    return found.join(items.select("item_id", slots.alias("n_slots")), "item_id").select("doc_id", "item_id", F.lit(1.0).alias("share"), "n_slots", F.lit(0).alias("n_changed"))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The documents that hold a benchmark item, as (``doc_id``, ``item_id``, ``share``, ``n_slots``, ``n_changed``).

    Texts become templates: numbers, names and units are typed slots. Windows of
    five template words, joined by hash, find the likely documents and the offsets at
    which an item may stand there; words put in or left out move the offset. A document
    holds an item if ``least_share`` of its words stand at these offsets, or a part as
    long as LEAST_WINDOWS windows. One value of the item must always stand for one value
    of the document, else the likeness is chance. ``n_changed`` slots hold another value
    than the item's: 0 is a plain copy. Items of fewer than five words must be held word
    for word, and those of one or two words, or under ten characters, as the whole
    document; texts of any length are searched whole; null and empty texts hold nothing; repeated rows are one document.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null").dropDuplicates(["item_id"])
    asked = materialize(_windows(items, "item_id", "_at"))
    sizes = asked.groupBy("item_id").agg(F.count(F.lit(1)).alias("_size"))
    hits = _windows(documents, "doc_id", "_in").join(asked, "window")
    # Matches at one offset first: there are few per document and item.
    lined = hits.groupBy("doc_id", "item_id", (F.col("_in") - F.col("_at")).alias("_shift")).agg(F.count_distinct("_at").alias("_found"))
    best_first = F.reverse(F.array_sort(F.collect_list(F.struct("_found", (-F.col("_shift")).alias("_back")))))
    likely = lined.groupBy("doc_id", "item_id").agg(best_first.alias("_lines")).join(sizes, "item_id")
    likely = materialize(likely.where(F.col("_lines")[0]["_found"] >= LIKELY_SHARE * F.col("_size")))
    parts = lambda rows, key, name: rows.select(key, F.transform(words(F.col("text")), lambda w: F.struct(F.btrim(w, F.lit(_MARKS)).alias("word"), template_word(w).alias("kind"))).alias(name))
    texts = materialize(parts(documents.join(likely.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "doc_id", "_doc"))
    pairs = likely.join(texts, "doc_id").join(materialize(parts(items, "item_id", "_item")), "item_id")
    # Offsets further away belong to another copy.
    near = F.filter("_lines", lambda s: F.abs(s["_back"] - F.col("_lines")[0]["_back"]) <= WINDOW + F.col("_size") / WINDOW)
    pairs = materialize(pairs.select("doc_id", "item_id", "_doc", "_item", F.col("_lines")[0]["_found"].alias("_run"), F.transform(near, lambda s: (-s["_back"]).cast("int")).alias("_shifts")))

    def held(word: Column, i: Column) -> Column:
        there = F.transform("_shifts", lambda s: F.when(i + s >= 0, F.get("_doc", i + s)))
        return F.struct(word["word"].alias("asked"), word["kind"].alias("kind"), F.get(F.filter(there, lambda d: d["kind"] == word["kind"]), F.lit(0))["word"].alias("held"))

    aligned = materialize(pairs.select("doc_id", "item_id", "_run", F.size("_item").alias("_words"), F.filter(F.transform("_item", held), lambda s: s["held"].isNotNull()).alias("_held")))
    slots = aligned.withColumn("share", F.size("_held") / F.col("_words")).withColumn("_slots", F.filter("_held", lambda s: s["kind"].startswith("<")))
    names = F.size(F.array_distinct(F.transform("_slots", lambda s: s["asked"])))
    ways = F.size(F.array_distinct(F.transform("_slots", lambda s: F.struct(s["asked"], s["held"]))))
    long = slots.where(((F.col("share") >= least_share) | (F.col("_run") >= LEAST_WINDOWS)) & (names >= least_share * ways)).select(
        "doc_id", "item_id", "share", F.size("_slots").alias("n_slots"), F.size(F.filter("_slots", lambda s: s["asked"] != s["held"])).alias("n_changed")
    )
    short = _short_leaks(documents, items)
    return long if short is None else long.union(short)
