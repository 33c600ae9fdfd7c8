"""Find passages of benchmark items in documents, by a prefix-filtered set join.

An item is cut into windows of consecutive words. A window occurs in a document only if all
its shingles (short word runs) do, so one of them is enough to find every candidate: the one
that is rarest in the documents. Candidates are then compared word by word over the whole
window. Long passages that many documents share cost one candidate per occurrence.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mycoflow.session import cut_lineage

#: Words of a window.
WINDOW = 10
#: Words of a shingle.
SHINGLE = 3
#: Everything but digits, letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Most bits of the filter that singles out the benchmark's shingles in a scan (2 MB).
MAX_FILTER_BITS = 1 << 24


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; null and blank texts have none."""
    plain = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(plain, SEPARATORS), ""), F.array().cast("array<string>"))


def _hash(found: Column, at: Column, size: int) -> Column:
    """Hash of the shingle of ``size`` words at a zero-based place."""
    return F.xxhash64(F.lit(size), *(F.get(found, at + k) for k in range(size)))


def _windows(items: DataFrame) -> DataFrame:
    """(item_id, window) for every window of every item; a short item is one window."""
    item = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - (WINDOW - 1), F.lit(1))))
    return item.select("item_id", "w", start.alias("i")).select("item_id", F.slice("w", F.col("i"), WINDOW).alias("window")).distinct()


def _shingles(windows: DataFrame) -> DataFrame:
    """(window, offset, size, shingle) for every shingle of the distinct windows."""
    size = F.least(F.size("window"), F.lit(SHINGLE))
    rows = (windows.select("window").distinct().withColumn("size", size)
            .withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("size")))))
    by_size = F.coalesce(*(F.when(F.col("size") == s, _hash(F.col("window"), F.col("offset"), s)) for s in range(1, SHINGLE + 1)))
    return rows.withColumn("shingle", by_size)


def _filter(shingles: DataFrame) -> tuple[Column, int]:
    """A Bloom filter of the shingles as an array of 64-bit words, and its bits.

    It grows with the benchmark up to MAX_FILTER_BITS. Beyond that it lets more of the
    documents' shingles through, which the join afterwards settles.
    """
    distinct = shingles.select("shingle").distinct()
    bits = 1 << min(MAX_FILTER_BITS.bit_length() - 1, max(12, (distinct.count() * 64).bit_length()))
    filled = (distinct.select(F.explode(F.array(*_slots(F.col("shingle"), bits))).alias("slot"))
              .groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")))
    table = [0] * (bits // 64)
    for row in filled.collect():
        table[row["word"]] = row["bits"]
    return F.from_json(F.lit(json.dumps(table, separators=(",", ":"))), "array<long>"), bits


def _slots(shingle: Column, bits: int) -> list[Column]:
    return [F.pmod(shingle, F.lit(bits)), F.pmod(F.shiftright(shingle, 32), F.lit(bits))]


def _hits(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """(row, n_words, at, shingle, around) where a document has a shingle of the benchmark.

    ``around`` holds the words that a window over this place can reach.
    """
    table, bits = _filter(shingles)
    sizes = [r["size"] for r in shingles.select("size").distinct().collect()]
    found = docs.select("row", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    parts = []
    for size in sizes or [SHINGLE]:
        rows = (found.where(F.size("w") >= size)
                .select("row", "w", F.explode(F.sequence(F.lit(0), F.size("w") - size)).alias("at"))
                .withColumn("shingle", _hash(F.col("w"), F.col("at"), size)))
        for slot in _slots(F.col("shingle"), bits):
            word = F.get(table, F.shiftright(slot, 6).cast("int"))
            rows = rows.where(F.expr("1L") == F.call_function("getbit", word, (slot % 64).cast("int")))
        first = F.greatest(F.col("at") - (WINDOW - 1), F.lit(0))
        parts.append(rows.select("row", F.size("w").alias("n_words"), "at", "shingle", first.alias("first"),
                                 F.slice("w", first + 1, F.lit(2 * WINDOW)).alias("around")))
    hits = parts[0]
    for part in parts[1:]:
        hits = hits.unionByName(part)
    return hits


def _occurrences(hits: DataFrame, shingles: DataFrame) -> DataFrame:
    """(row, start, end, window) for every place where a document has a whole window."""
    frequency = hits.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest = (shingles.join(frequency, "shingle")
              .groupBy("window").agg(F.min(F.struct("frequency", "shingle", "offset")).alias("r"), F.count("*").alias("seen"))
              # A window with a shingle that no document has occurs nowhere.
              .where(F.col("seen") == F.size("window") - F.least(F.size("window"), F.lit(SHINGLE)) + 1)
              .select("window", "r.shingle", "r.offset"))
    start, size = F.col("at") - F.col("offset"), F.size("window")
    fits = (start >= 0) & (start + size <= F.col("n_words"))
    same = F.slice("around", start - F.col("first") + 1, size) == F.col("window")
    return (hits.join(rarest, "shingle").where(fits).where(same)
            .select("row", start.alias("start"), (start + size).alias("end"), "window"))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, row, n_words, n_hit, items) for every row of ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside any occurrence of a window of ``items`` (item_id, text);
    ``items`` lists the ids of the items whose windows occur, as sorted strings. ``row`` is a hash
    of id and text. A null, empty or blank text has no words; an item without words occurs
    nowhere. Repeated rows stay, repeated items count once, a null doc_id is kept, an item with a
    null id marks words but is not listed. Other columns are ignored; empty tables are fine.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    windows = cut_lineage(_windows(items))
    shingles = cut_lineage(_shingles(windows))
    hits = cut_lineage(_hits(keyed, shingles))
    found = cut_lineage(_occurrences(hits, shingles).distinct())
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    hit = (found.select("row", "start", "end").distinct().withColumn("fresh", fresh)
           .groupBy("row").agg(F.sum("fresh").alias("n_hit")))
    named = (found.select("row", "window").distinct().join(windows, "window").select("row", "item_id").distinct()
             .groupBy("row").agg(F.sort_array(F.collect_list(F.col("item_id").cast("string"))).alias("items")))
    counts = keyed.select("doc_id", "row", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return (counts.join(hit.join(named, "row", "left"), "row", "left")
            .select("doc_id", "row", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
