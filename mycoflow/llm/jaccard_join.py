"""Similarity join of documents on the Jaccard similarity of their word n-grams.

The join is a blocked sparse matrix product of the document by n-gram incidence matrix
with its transpose, with size-derived bounds that leave out what cannot reach the
threshold:

1. One pass over the texts gives every document the set of its n-gram hashes. Documents
   with equal sets form one *node*, so exact copies are never compared.
2. A document of n n-grams that is similar to another one misses at most
   ``n - ceil(threshold * n)`` of them there. Over a fixed hash range of all n-grams, a node
   with more n-grams than that which no other node holds has no partner. Most documents
   end here.
3. The rest order their n-grams by rarity. Two similar nodes share one of the first
   ``n - ceil(threshold * n) + 1``, so only these columns of the matrix are multiplied.
4. The product runs in two steps: first every n-gram's documents with one of them, its centre,
   then what these links leave apart, by the n-grams that set a document apart from the group
   around its centre. Overlaps are accumulated, pairs that their sizes rule out are dropped,
   and each pair left is verified once on its whole sets.
5. Connected components of the links give each document its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mycoflow.llm import arrays
from mycoflow.llm.components import connected_components
from mycoflow.session import cut_lineage

#: Share of the hash range whose n-grams are counted over all documents in step 2.
SAMPLED_RANGE = 0.3
#: Bits of the bitmap that says which texts to read again in step 3; 16 MB at every size.
BITMAP_BITS = 1 << 27
#: About how many bytes of text a task holds the n-grams of at a time; no text is cut.
RUN_BYTES = 1 << 18

_ODD = [np.uint64(k) for k in (0x8CB92BA72F3D8DD7, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x589965CC75374CC3,
                               0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9FB21C651E98DF25, 0xD6E8FEB86659FD93)]


def ngram_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams, one array per text.

    Words are runs of anything but white space, with A-Z lower-cased. A text of fewer
    words has one n-gram, its whole sequence; a text without words has none.
    """
    for _, run in arrays.slices(texts):
        points, starts = arrays.code_points(run)
        begin, end = arrays.runs(~arrays.is_space(points))
        word = arrays.run_hashes(arrays.lower_ascii(points), begin, end)
        first = np.searchsorted(begin, starts)
        grams = np.zeros(max(0, len(word) - words + 1), dtype=np.uint64)
        for k in range(words):
            grams += word[k:len(grams) + k] * _ODD[k % 8] ^ np.uint64(k)
        grams = arrays.mix(grams)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            elif b > a:
                whole = word[a:b] * np.array(_ODD * (words // 8 + 1), dtype=np.uint64)[:b - a]
                yield arrays.mix(whole.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _lists(sets: list[np.ndarray | None]) -> pa.Array:
    offsets = np.zeros(len(sets) + 1, dtype=np.int32)
    np.cumsum([0 if s is None else len(s) for s in sets], out=offsets[1:])
    values = np.concatenate([np.zeros(0, dtype=np.uint64), *(s for s in sets if s is not None)])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)),
                                    mask=pa.array([s is None for s in sets], pa.bool_()))


def _incidence(docs: DataFrame, words: int, share: float, wanted: np.ndarray | None = None) -> DataFrame:
    """(doc_id, n, node, grams) per document: the size of its set, the set's hash, and the
    n-grams in the lowest ``share`` of the hash range.

    ``node`` is null for an empty set, ``grams`` also where the same batch has an equal set
    before. With ``wanted``, a bitmap of hashed ids, other documents are left out.
    """
    limit = np.uint64(min(int(share * 2 ** 64), 2 ** 64 - 1))
    bitmap = None if wanted is None else docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches):
        for batch in batches:
            if bitmap is not None:
                slot = batch.column("slot").to_numpy()
                batch = batch.filter(pa.array((bitmap.value[slot >> 6] >> (slot & 63) & 1).astype(bool)))
            seen = {None}
            for rows, texts in arrays.text_runs(batch, RUN_BYTES):
                size, node, kept = [], [], []
                for grams in ngram_sets(texts, words):
                    own = int(arrays.mix(grams + np.uint64(7)).sum(dtype=np.uint64).view(np.int64)) if len(grams) else None
                    size.append(len(grams))
                    node.append(own)
                    kept.append(None if own in seen else grams[:np.searchsorted(grams, limit, side="right")])
                    seen.add(own)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(size, pa.int64()), pa.array(node, pa.int64()), _lists(kept)],
                    names=["doc_id", "n", "node", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", _slot().alias("slot"))
            .mapInArrow(run, f"doc_id {kind}, n long, node long, grams array<long>"))


def _slot() -> Column:
    """Place of a document in the bitmap."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS))


def _bitmap(docs: DataFrame) -> np.ndarray:
    """The bitmap of the ids in ``docs``: at most BITMAP_BITS / 64 words reach the driver."""
    words = (docs.select(_slot().alias("slot"))
             .groupBy(F.expr("slot div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas())
    bitmap = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return bitmap


def _spare(n: Column, percent: int) -> Column:
    """How many n-grams a set of n may have that a similar set lacks."""
    return n - F.ceil(n * percent / F.lit(100))


def _shared(grams: DataFrame) -> DataFrame:
    """(gram, df) of the n-grams that occur in more than one row of ``grams``."""
    return grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")


def _with_partners(signed: DataFrame, percent: int) -> DataFrame:
    """(node, doc_id) of nodes whose n-grams, as far as they are counted, may recur in another.

    Copies in other batches only raise the counts, so no similar pair is lost.
    """
    rows = signed.where("grams is not null and doc_id is not null")
    grams = rows.select("doc_id", F.explode("grams").alias("gram"))
    found = grams.join(_shared(grams), "gram", "left_semi").groupBy("doc_id").agg(F.count("*").alias("found"))
    return (rows.select("node", "n", "doc_id", F.size("grams").alias("counted")).join(found, "doc_id", "left")
            .where(F.coalesce("found", F.lit(0)) >= F.col("counted") - _spare(F.col("n"), percent))
            .groupBy("node").agg(F.min("doc_id").alias("doc_id")))


def _prefixes(rows: DataFrame, percent: int) -> DataFrame:
    """(node, n, gram): the rarest n-grams of each node, of which similar nodes share at least one.

    N-grams that no other node holds come first in the order of rarity and tie nothing.
    """
    grams = rows.select("node", "n", F.explode("grams").alias("gram"))
    return (grams.join(_shared(grams), "gram").groupBy("node")
            .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("g"))
            .withColumn("keep", _spare(F.col("n"), percent) + 1 - (F.col("n") - F.size("g")))
            .where("keep > 0")
            .select("node", "n", F.explode(F.slice("g", F.lit(1), F.col("keep").cast("int"))).alias("g"))
            .select("node", "n", "g.gram"))


def _product(left: DataFrame, right: DataFrame, percent: int, able: Column | None = None) -> DataFrame:
    """(a, b): pairs of nodes from both sides that share an n-gram and may reach the threshold.

    The sparse product of two incidence matrices (node, n, part, gram): entries of one n-gram
    meet, a pair's overlaps are accumulated, and pairs are dropped whose sizes rule them out or
    which earlier links have put into one part. ``able`` is a further condition on entries a and b
    that the first n-gram shared by a similar pair meets.
    """
    a, b = left.alias("a"), right.alias("b")
    fits = (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent) & (F.col("a.part") != F.col("b.part"))
    fits = fits if able is None else fits & able
    return (a.join(b, (F.col("a.gram") == F.col("b.gram")) & fits)
            .groupBy(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
            .agg(F.count("*").alias("overlap")).select("a", "b"))


def _verified(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar. One pair is one row, so memory follows the largest set."""
    def side(name: str) -> DataFrame:
        return rows.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("grams").alias(f"grams_{name}"))

    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def _parts(rows: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all nodes with a link.

    An n-gram held by many nodes would tie them in very many pairs. So the incidence matrix is
    multiplied with one node of every n-gram first, its centre. Nodes that this links are in one
    part from then on, and a part needs no links inside. What is left are nodes of different
    parts that share an n-gram; they are compared by what sets them apart.
    """
    open_ = cut_lineage(_prefixes(rows, percent).withColumn("part", F.col("node")))
    centres = _centres(open_)
    links = cut_lineage(_verified(_product(open_, centres, percent), rows, percent))
    parts = cut_lineage(connected_components(links))
    rest = (open_.join(centres.select("gram", "node"), ["gram", "node"], "left_anti").drop("part").join(parts, "node", "left")
            .select("node", "n", "gram", F.coalesce("component", "node").alias("part")))
    mixed = rest.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("gram")
    rest = cut_lineage(rest.join(mixed, "gram", "left_semi"))
    groups = cut_lineage(rest.join(_centres(rest).select("gram", F.col("node").alias("centre")), "gram")
                         .select("centre", "node", "n", "part").distinct())
    if groups.isEmpty():
        return parts
    return connected_components(links.unionByName(_group_links(groups, rows, percent)))


def _centres(entries: DataFrame) -> DataFrame:
    """The entry of one node of every n-gram.

    It is the first in an order of all nodes, so nodes that share many n-grams meet the same one.
    """
    first = F.min(F.struct(F.xxhash64("node").alias("order"), "node", "n", "part")).alias("c")
    return entries.groupBy("gram").agg(first).select("gram", "c.node", "c.n", "c.part")


def _group_links(groups: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that tie all similar nodes of each group (centre, node, n, part).

    Nodes of a group have much in common, such as a text that all were edited from or a passage
    that all quote, so n-grams that they hold say little. Each set is replaced by its difference
    from the group's usual n-grams, those that more than half of its nodes hold. That keeps the
    distance of any two sets, the number of n-grams that only one of them has, and sets of n and m
    n-grams are similar when it is at most (n + m) * (100 - percent) / (100 + percent).

    * A node's ``excess`` is the size of its difference above its share of that limit (times
      100 + percent). Two nodes whose excesses add up to 0 or less are similar whatever they
      hold, and so is each of them to the node of least excess: one link each ties them all.
    * In any other pair the differences must share half the sum of the excesses, so they meet in
      the rarest n-grams of both differences. Most edits are a node's own, which leaves few.
    """
    apart, both = 100 - percent, 100 + percent
    sets = groups.join(rows.select("node", "grams"), "node")
    usual = (sets.select("centre", F.explode("grams").alias("gram")).groupBy("centre", "gram").agg(F.count("*").alias("held"))
             .join(groups.groupBy("centre").agg(F.count("*").alias("nodes")), "centre").where("2 * held > nodes")
             .groupBy("centre").agg(F.collect_list("gram").alias("usual")))
    other = F.coalesce("usual", F.array().cast("array<long>"))
    odd = (sets.join(usual, "centre", "left")
           .withColumn("odd", F.concat(F.array_except("grams", other), F.array_except(other, "grams")))
           .select("centre", "node", "n", "part", "odd", (both * F.size("odd") - apart * F.col("n")).alias("excess")))
    odd = cut_lineage(odd)
    least = odd.groupBy("centre").agg(F.min(F.struct("excess", "node")).alias("least"))
    odd = odd.join(least, "centre")
    near = odd.where("excess + least.excess <= 0 and node <> least.node").select(F.col("least.node").alias("a"), F.col("node").alias("b"))

    entries = odd.select("centre", "node", "n", "part", "excess", F.col("least.excess").alias("least"), F.explode("odd").alias("gram"))
    shared = entries.groupBy("centre", "gram").agg(F.count("*").alias("df")).where("df > 1")
    held = (entries.join(shared, ["centre", "gram"]).groupBy("centre", "node")
            .agg(*(F.first(c).alias(c) for c in ("n", "part", "excess", "least")),
                 F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("g")))
    # Of a pair, one node at least is not similar to the node of least excess. The one of larger
    # excess is such a node; how much the differences must share follows for either side.
    excess, beyond = F.col("excess"), 1 - F.col("least")
    inner = F.ceil((excess + F.greatest(excess, beyond)) / (2 * both))
    outer = F.greatest(F.ceil((excess + F.col("least")) / (2 * both)),
                       F.ceil((percent * excess - 100 * apart * F.col("n")) / (percent * both)))

    def side(needed: Column) -> DataFrame:
        rarest = F.slice("g", F.lit(1), F.greatest(F.size("g") - needed + 1, F.lit(0)).cast("int"))
        return held.select("centre", "node", "n", "part", "excess", "least", F.size("g").alias("all"), F.posexplode(rarest).alias("at", "g")).select(
            "node", "n", "part", "excess", "least", F.xxhash64("centre", "g.gram").alias("gram"), (F.col("all") - F.col("at")).alias("left"))

    # From the first shared n-gram on, both sides must have enough n-grams left to share.
    able = 2 * both * F.least("a.left", "b.left") >= F.col("a.excess") + F.col("b.excess")
    found = _product(side(inner), side(outer).where("excess + least > 0"), percent, able)
    return near.unionByName(_verified(found, rows, percent))


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents link when their sets of ``words``-word n-grams have a Jaccard similarity of
    at least ``percent`` / 100. ``component_id`` is the smallest doc_id reachable by links, the
    document's own included. Every link counts: nothing is sampled or capped.

    * A text that is null, empty or blank has an empty set and links with nothing.
    * Repeated rows come out as often as they come in, in one component.
    * A null doc_id keeps its row, takes part in no link and has a null component.
    * Other columns are ignored; an empty table gives an empty result.

    N-grams are compared by 64-bit hashes.
    """
    signed = cut_lineage(_incidence(docs, words, SAMPLED_RANGE))
    partners = cut_lineage(_with_partners(signed, percent))
    rows = (_incidence(docs, words, 1.0, _bitmap(partners)).where("grams is not null")
            .join(partners.select("node"), "node", "left_semi").dropDuplicates(["node"]).select("node", "n", "grams"))
    rows = cut_lineage(rows)
    tied = _parts(rows, percent)
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    names = (nodes.join(tied, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = names.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = names.join(smallest, "component").select("node", "component_id")
    return (signed.select("doc_id", F.col("n").alias("n_shingles"), "node").join(found, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
