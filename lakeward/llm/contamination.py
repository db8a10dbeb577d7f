"""Find benchmark passages in documents: a prefix-filtered join of word windows.

Every item is cut into windows of ``window`` words.  A document holds a window only if it
holds the window's rarest word, so that word alone (the prefix that full containment needs)
is joined with the documents' words.  The word's place in the window gives the place where
the window would start; what would not fit is dropped, and the rest is compared word by word.

Texts are handled in parts of ``PART`` words that overlap by a window, so that a very long
text needs no more memory than a short one.  Only DataFrame functions are used; arrays are
opened with the outer variants, for which Spark adds no filters that would split texts once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.columns import plain_words
from lakeward.session import cut_lineage, lake_table

PART = 2048
BROADCAST_BYTES = 32 << 20


def _parts(docs: DataFrame, window: int) -> DataFrame:
    """Texts cut into parts: row, doc_id, part, n (words of its own), before (words of context ahead), text."""
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.explode_outer(F.array(F.coalesce(plain_words("text"), F.array().cast("array<string>")))).alias("words"))
    edge = window - 1

    def part(at):
        begin = F.greatest(at - edge, F.lit(0))
        own = F.least(F.size("words") - at, F.lit(PART))
        return F.struct(at.alias("part"), own.alias("n"), (at - begin).alias("before"), F.array_join(F.slice("words", begin + 1, at - begin + own + edge), " ").alias("text"))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PART))
    return words.select("row", "doc_id", F.explode_outer(F.transform(starts, part)).alias("p")).select("row", "doc_id", "p.*")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, item_ids and contaminated.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.  An item
    (item_id, text) shorter than a window is one window; one without words has none.
    n_hit counts words inside any occurrence of a window, item_ids lists the items found,
    sorted as strings, and a document is contaminated when at least a twentieth of its words
    are hit.  A null text has no words.  One row per input row; a doc_id can be missing
    or repeated.  The windows are sent to every task only while they take no more than
    ``broadcast_bytes``; above that they are joined by a shuffle.
    """
    worded = items.select(F.col("item_id").cast("string").alias("item_id"), plain_words("text").alias("words")).where("size(words) > 0")
    starts = F.expr(f"sequence(0, greatest(size(words) - {window}, 0))")
    windows = worded.select("item_id", "words", F.explode_outer(starts).alias("at")).select(F.slice("words", F.col("at") + 1, window).alias("window"), "item_id")
    windows = windows.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))
    windows = cut_lineage(windows.withColumn("window_no", F.monotonically_increasing_id()), "windows")
    # A row holds its words padded to 8 bytes, each with an offset of 8 bytes.
    taken = windows.agg(F.sum(F.octet_length(F.array_join("window", "")) + 16 * F.size("window") + 64)).first()[0] or 0

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if taken <= broadcast_bytes else df

    parts = cut_lineage(_parts(docs, window), "parts")
    places = windows.select("window", "window_no", F.posexplode_outer("window").alias("offset", "word"))
    counts = parts.select(F.explode_outer(F.split("text", " ")).alias("word")).join(small(places.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = places.join(counts, "word", "left").groupBy("window_no", "window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rare"))
    prefixes = cut_lineage(rarest.where("rare.n > 0").select("rare.word", "rare.offset", "window_no", "window"), "prefixes")

    spots = parts.select("row", "part", "n", "before", F.explode_outer(F.array(F.split("text", " "))).alias("words"))
    spots = spots.select("row", "part", "n", "before", F.size("words").alias("size"), F.posexplode_outer("words").alias("pos", "word")).join(small(prefixes), "word")
    begin = F.col("pos") - F.col("offset")
    end = begin + F.size("window")
    # Windows that touch only the context belong to the neighbouring part.
    spots = spots.where((begin >= 0) & (end <= F.col("size")) & (end > F.col("before")) & (begin < F.col("before") + F.col("n")))
    maybe = spots.groupBy("row", "part", "window_no").agg(F.collect_list(begin).alias("places"), F.first("window").alias("window"))
    maybe = maybe.groupBy("row", "part").agg(F.collect_list(F.struct("window_no", "window", "places")).alias("maybe"))

    # explode_outer() of one element keeps Spark from splitting the text anew for every comparison.
    held = parts.join(maybe, ["row", "part"]).select("row", "n", "before", "maybe", F.explode_outer(F.array(F.split("text", " "))).alias("words"))
    def verified(m):
        size = F.size(m["window"])
        return F.struct(m["window_no"].alias("window_no"), size.alias("size"), F.filter(m["places"], lambda at: F.slice("words", at + 1, size) == m["window"]).alias("places"))

    hits = F.filter(F.transform("maybe", verified), lambda h: F.size(h["places"]) > 0)
    held = held.select("row", "n", "before", F.explode_outer(F.array(hits)).alias("hits")).where("size(hits) > 0")
    own = F.transform("hits", lambda h: F.flatten(F.transform(h["places"], lambda at: F.sequence(F.greatest(at, "before"), F.least(at + h["size"], F.col("before") + F.col("n")) - 1))))
    held = cut_lineage(held.select("row", F.size(F.array_distinct(F.flatten(own))).alias("n_hit"), F.col("hits.window_no").alias("window_nos")), "hits")

    named = held.select("row", F.explode_outer("window_nos").alias("window_no")).distinct().join(windows.select("window_no", F.explode_outer("item_ids").alias("item_id")), "window_no")
    named = named.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    found = held.groupBy("row").agg(F.sum("n_hit").alias("n_hit")).join(named, "row")
    sizes = parts.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sum("n").alias("n_words"))
    out = sizes.join(found, "row", "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    return out.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids", ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages of 13 words or more."""
    found = contamination(lake_table(spark, root, "documents"), lake_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
