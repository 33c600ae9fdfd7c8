"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function projects a vector on a random Gaussian direction and cuts the line into slots; the
slots of several functions name a bucket. Near vectors share a bucket or lie in adjacent ones, so a
query visits its own bucket and then perturbed ones, in the order in which they are expected to hold
neighbours. Several tables do this with functions of their own; what they find is merged and ranked
by exact distance.

Buckets are dealt out in cells of bounded size, and a cell that one bucket overfills is cut into
pieces, so a task never holds more than a piece and the queries that probe it. How many buckets to
probe is measured on a bounded sample of rows whose true neighbours are searched exhaustively.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mycoflow.llm import arrays
from mycoflow.llm.pieces import PIECES, paired_pieces
from mycoflow.llm.whitening import clean_vectors
from mycoflow.session import cut_lineage

#: Hash tables, and the width of a slot in standard deviations of the projected data.
TABLES, WIDTH = 4, 2.0
#: Rows that a bucket holds on average, and rows of a cell that one task searches.
BUCKET_ROWS, CELL_ROWS = 64, 4096
#: Rows that scale the slots, rows that serve as trial queries, and the share of their neighbours to be found.
SAMPLE_ROWS, TRIALS, RECALL = 2000, 100, 0.96
#: Most buckets of one table that a query may probe.
MAX_PROBES = 4096
#: Queries that are searched exhaustively at a time.
EXACT_BLOCK = 2000


@dataclass
class Hashing:
    directions: np.ndarray      # tables x dimensions x functions
    offsets: np.ndarray         # tables x functions, in slots
    width: float
    factors: np.ndarray         # of the functions, in a bucket's key
    cells: int
    probes: int = 1

    def slots(self, x: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """The bucket's key of each vector, and where in their slots the projections lie (0 to 1)."""
        line = x @ self.directions[table] / self.width + self.offsets[table]
        slot = np.floor(line)
        return slot.astype(np.int64).astype(np.uint64) @ self.factors + np.uint64(table), line - slot

    def probe_keys(self, x: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Keys of the buckets to probe, the likeliest first, one row per vector."""
        key, place = self.slots(x, table)
        if not len(self.factors):
            return key[:, None]
        # A step to the lower neighbour costs the distance to the lower edge, one up that to the upper.
        order = np.argsort(np.hstack([place, 1 - place]), axis=1, kind="stable")
        steps = np.concatenate([np.uint64(0) - self.factors, self.factors])[order]
        return key[:, None] + steps @ perturbations(len(self.factors))[:probes].T

    def cell(self, keys: np.ndarray) -> np.ndarray:
        return (arrays.mix(keys) % np.uint64(self.cells)).astype(np.int64)


_SETS: dict[int, np.ndarray] = {}


def perturbations(functions: int) -> np.ndarray:
    """Which of a query's ``2 * functions`` steps, cheapest first, to take together: one row per probe.

    Rows come in the order of their expected squared distance, which depends on the ranks of the
    steps alone. The two steps of one function are never taken together.
    """
    if functions not in _SETS:
        m = functions
        low = np.arange(1, m + 1)
        half = low * (low + 1) / (4 * (m + 1) * (m + 2))
        up = np.arange(m, 0, -1)
        cost = np.concatenate([half, 1 - up / (m + 1) + up * (up + 1) / (4 * (m + 1) * (m + 2))])
        rows, heap = [np.zeros(2 * m, dtype=np.uint64)], [(cost[0], (0,))]
        while heap and len(rows) < MAX_PROBES:
            score, chosen = heapq.heappop(heap)
            if not any(2 * m - 1 - j in chosen for j in chosen):
                rows.append(np.isin(np.arange(2 * m), chosen).astype(np.uint64))
            last = chosen[-1]
            if last + 1 < 2 * m:
                heapq.heappush(heap, (score - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
                heapq.heappush(heap, (score + cost[last + 1], (*chosen, last + 1)))
        _SETS[functions] = np.array(rows)
    return _SETS[functions]


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _nearest(q: np.ndarray, own: int, x: np.ndarray, ids: np.ndarray, squares: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the ``k`` rows of ``x`` nearest to ``q``, ties by id, without its own."""
    rough = squares - 2 * (x @ q)
    rough[ids == own] = np.inf
    if len(rough) > k:
        edge = np.partition(rough, k - 1)[k - 1]
        near = np.flatnonzero((rough <= edge + 1e-9 * (abs(edge) + q @ q)) & (rough < np.inf))
    else:
        near = np.flatnonzero(rough < np.inf)
    difference = x[near] - q
    score = np.sqrt(np.einsum("ij,ij->i", difference, difference))
    first = np.lexsort((ids[near], score))[:k]
    return ids[near][first], score[first]


FOUND = "query_id long, vec_id long, score double"


def _found(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> dict[str, pa.Array]:
    return {"query_id": pa.array(np.repeat([p[0] for p in parts], [len(p[1]) for p in parts]).astype(np.int64)),
            "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])),
            "score": pa.array(np.concatenate([np.zeros(0), *(p[2] for p in parts)]))}


def _exhaustive(points: DataFrame, queries: list, k: int) -> DataFrame:
    """The nearest rows of a bounded list of (id, vector) queries, by comparing every row."""
    own, q = np.array([r[0] for r in queries]), np.array([r[1] for r in queries], dtype=np.float64)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x, ids = _matrix(batch.column("v")), batch.column("vec_id").to_numpy()
                squares = np.einsum("ij,ij->i", x, x)
                yield pa.RecordBatch.from_pydict(_found([(i, *_nearest(v, i, x, ids, squares, k)) for i, v in zip(own, q)]))

    return _top(points.mapInArrow(run, FOUND), k)


def _top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of what several tables or tasks found for each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def fit_hashing(points: DataFrame, k: int, seed: int = 1) -> Hashing | None:
    """Functions, slots and number of probes for ``points`` (vec_id, v); null for an empty table.

    The number of functions follows the number of rows. Slots are widened until probing can reach
    the wanted share of the trial queries' true neighbours.
    """
    rows = points.count()
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    if not sample:
        return None
    x = np.array([r["v"] for r in sample], dtype=np.float64)
    functions = max(0, round(math.log2(max(rows / BUCKET_ROWS, 1)) / 1.6))
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(TABLES if functions else 1, x.shape[1], functions))
    spread = np.std(x @ directions[0], axis=0).mean() if functions else 1.0
    hashing = Hashing(directions, rng.uniform(size=(len(directions), functions)), WIDTH * spread or 1.0,
                      rng.integers(0, 2 ** 64, functions, dtype=np.uint64) | np.uint64(1), max(1, math.ceil(rows / CELL_ROWS)))
    if not functions:
        return hashing
    trials = {r["vec_id"]: r["v"] for r in sample[:TRIALS]}
    true = _exhaustive(points, list(trials.items()), k).select("query_id", "vec_id").join(
        points.dropDuplicates(["vec_id"]), "vec_id").select("query_id", "v").collect()
    q, near = np.array([trials[r["query_id"]] for r in true], dtype=np.float64), np.array([r["v"] for r in true], dtype=np.float64)
    while len(true):
        first = np.full(len(true), MAX_PROBES)
        for table in range(len(directions)):
            for at in range(0, len(true), 256):
                part = slice(at, at + 256)
                same = hashing.probe_keys(q[part], table, MAX_PROBES) == hashing.slots(near[part], table)[0][:, None]
                first[part] = np.minimum(first[part], np.where(same.any(axis=1), same.argmax(axis=1), MAX_PROBES))
        needed = np.sort(first)[math.ceil(RECALL * len(first)) - 1]
        if needed < MAX_PROBES:
            return replace(hashing, probes=int(needed) + 1)
        hashing = replace(hashing, width=hashing.width * 1.5)
    return hashing


def _dealt(points: DataFrame, hashing: Hashing, probing: bool) -> DataFrame:
    """(place, id, v, keys): every row once for each table and cell that holds its bucket, or those it probes."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, CELL_ROWS):
                part = batch.slice(at, CELL_ROWS)
                x = _matrix(part.column("v"))
                for table in range(len(hashing.directions)):
                    keys = hashing.probe_keys(x, table, hashing.probes) if probing else hashing.slots(x, table)[0][:, None]
                    cell = hashing.cell(keys)
                    order = np.argsort(cell, axis=1, kind="stable")
                    keys, cell = np.take_along_axis(keys, order, axis=1), np.take_along_axis(cell, order, axis=1)
                    row = np.repeat(np.arange(len(x)), keys.shape[1])
                    flat = cell.ravel()
                    new = np.flatnonzero(np.concatenate([[True], (flat[1:] != flat[:-1]) | (row[1:] != row[:-1])]))
                    lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(flat)).astype(np.int32)), pa.array(keys.ravel().view(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(flat[new] * len(hashing.directions) + table), part.column("vec_id").take(pa.array(row[new])),
                         part.column("v").take(pa.array(row[new])), lists], names=["place", "id", "v", "keys"])

    kind = points.schema["v"].dataType.simpleString()
    return points.mapInArrow(run, f"place long, id long, v {kind}, keys array<long>")


def _search(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The nearest rows of each query among the buckets that it probes."""
    if not rows.num_rows or not queries.num_rows:
        return pa.table(_found([]))
    keys = rows.column("keys").combine_chunks().flatten().to_numpy()
    order = np.argsort(keys, kind="stable")
    x, ids = _matrix(rows.column("v"))[order], rows.column("id").to_numpy()[order]
    squares = np.einsum("ij,ij->i", x, x)
    bucket, start = np.unique(keys[order], return_index=True)
    size = np.diff(np.append(start, len(keys)))
    probed = queries.column("keys").combine_chunks()
    wanted, cuts = probed.flatten().to_numpy(), np.append(0, np.cumsum(probed.value_lengths().to_numpy()))
    place = np.minimum(np.searchsorted(bucket, wanted), len(bucket) - 1)
    hit, parts = bucket[place] == wanted, []
    for i, (own, q) in enumerate(zip(queries.column("id").to_numpy(), _matrix(queries.column("v")))):
        at = place[cuts[i]:cuts[i + 1]][hit[cuts[i]:cuts[i + 1]]]
        if len(at):
            n = size[at]
            near = np.arange(n.sum()) + np.repeat(start[at] - np.cumsum(n) + n, n)
            parts.append((own, *_nearest(q, own, x[near], ids[near], squares[near], k)))
    return pa.table(_found(parts))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each of ``queries``.

    Both tables have ``vec_id`` and the vector ``column``; ``score`` is the Euclidean distance in
    double precision, ties go to the smaller id. A query never finds its own id. About RECALL of
    the true neighbours are found; a query whose buckets hold fewer than ``k`` rows is searched
    exhaustively, so it gets ``k`` rows, or all if there are fewer.

    Vectors that are null, zero, of another length than most or hold null or non-finite entries take
    no part, neither do null ids. Repeated rows count once. Other columns are ignored; empty
    tables give an empty result.
    """
    def usable(df: DataFrame) -> DataFrame:
        clean = clean_vectors(df.where("vec_id is not null"), column)
        return clean.where(F.exists(column, lambda v: v != 0)).select(F.col("vec_id").cast("long"), F.col(column).alias("v"))

    points, asked = usable(vectors), usable(queries)
    hashing = fit_hashing(points, k)
    if hashing is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, probes = _dealt(points, hashing, False), _dealt(asked, hashing, True)

    rows, probes = paired_pieces(rows, probes, "id", 2 * CELL_ROWS)
    found = rows.groupBy(*PIECES).cogroup(probes.groupBy(*PIECES)).applyInArrow(lambda a, b: _search(a, b, k), FOUND)
    top = cut_lineage(_top(found, k))
    full = top.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= k)
    short = cut_lineage(asked.join(full, asked["vec_id"] == full["query_id"], "left_anti"))
    blocks = math.ceil(short.count() / EXACT_BLOCK)
    result = top.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti") if blocks else top
    for block in range(blocks):
        part = short.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        result = result.unionByName(cut_lineage(_exhaustive(points, part, k))) if part else result
    return result.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
