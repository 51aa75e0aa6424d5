"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

The graph links every vector to the ``LINKS`` nearest found so far.

* It starts from a few orders of all vectors, each by the signs of products
  with random hyperplanes.  An order is cut into blocks of consecutive vectors,
  and each block compares its own.
* Then neighbours of neighbours are compared: whoever two vectors both lie near
  introduces them to each other.  This goes on until few links change.

A search starts at the neighbours of the query's own place and follows links to
ever nearer vectors, keeping the best ``POOL`` found.

Places in the first order are the vectors' numbers, so near vectors mostly have
near numbers.  A block of numbers goes to one task, along with whatever its
links lead to; a search goes on within the block as far as it can, and only
then moves to the blocks where its best open links lead.  Vectors travel as one
byte per component; the best are compared again in full at the end.

How much a graph search misses depends on the vectors: those that nearly agree,
or that lie in far clusters, mislead it.  So each query's last found score is
held against all vectors, and whatever scores more joins the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billspark.llm.rows import add_columns
from billspark.operators.ordering import number_rows
from billspark.sources.storage import new_run_dir, write_version

LINKS = 20
BLOCK = 1 << 14  # vectors compared by one task
ORDERS = 3
STEADY = 0.1  # share of links that change in a round; below it the graph is done
POOL = 160  # vectors that a search keeps
HOPS = 4  # moves of a search between blocks
_ASKS = 50_000  # searches that one task takes into its block
_NEAR = "array<struct<score: float, place: long>>"


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as signed bytes, and the size of each one's unit."""
    # Products of codes add up to less than 2 ** 24, so that single precision keeps them exact.
    unit = np.abs(vectors).max(1) / min(127, int((2 ** 24 / vectors.shape[1]) ** 0.5))
    return np.rint(vectors / unit[:, None]).astype(np.int8), unit


class _Vectors:
    """Coded vectors of a table of rows; scores are the same whichever vector comes first."""

    def __init__(self, rows: pa.Table):
        column = rows["code"].combine_chunks()
        self.codes = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)
        self.units = rows["unit"].to_numpy()

    def scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Scores of every vector in ``left`` with every one in ``right``."""
        return (self.codes[left] @ self.codes[right].T) * np.multiply.outer(self.units[left], self.units[right])


def _lists(owner: np.ndarray, other: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, pa.Array]:
    """The ``k`` best different others of each owner."""
    order = np.lexsort((other, -score, owner))
    owner, other, score = owner[order], other[order], score[order]
    fresh = np.append(True, (owner[1:] != owner[:-1]) | (other[1:] != other[:-1]))[:len(owner)]
    owner, other, score = owner[fresh], other[fresh], score[fresh]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    owner, other, score = owner[rank < k], other[rank < k], score[rank < k]
    owners, start = np.unique(owner, return_index=True)
    items = pa.StructArray.from_arrays([pa.array(score, pa.float32()), pa.array(other, pa.int64())], ["score", "place"])
    return owners, pa.ListArray.from_arrays(pa.array(np.append(start, len(owner)).astype(np.int32)), items)


def _table(owners: np.ndarray, near: pa.Array) -> pa.Table:
    return pa.table([pa.array(owners, pa.int64()), near], ["place", "near"])


def _nearest_in_block(rows: pa.Table) -> pa.Table:
    """Each vector's best links within a block."""
    vectors, places, n = _Vectors(rows), rows["place"].to_numpy(), rows.num_rows
    k, every, found = min(LINKS, n - 1), np.arange(n), []
    for at in range(0, n if k else 0, 1024):
        some = every[at:at + 1024]
        scores = vectors.scores(some, every)
        scores[np.arange(len(some)), some] = -np.inf
        best = np.argpartition(-scores, k - 1, 1)[:, :k]
        found.append((np.repeat(places[some], k), places[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
    return _table(*_lists(*(map(np.concatenate, zip(*found)) if found else [np.zeros(0)] * 3), LINKS))


class _Block:
    """The vectors of a block, its links, and the vectors that these lead to."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("place")
        self.vectors, self.places = _Vectors(rows), rows["place"].to_numpy()
        self.least = rows["least"].to_numpy()
        links = rows["links"].combine_chunks()
        self.own = links.is_valid().to_numpy(zero_copy_only=False)
        sizes = np.where(self.own, links.value_lengths().fill_null(0).to_numpy(), 0)
        self.links = np.full((len(self.own), max(1, int(sizes.max()))), -1)
        self.links[np.arange(self.links.shape[1]) < sizes[:, None]] = np.searchsorted(self.places, links.flatten())

    def introduce(self) -> pa.Table:
        """New links between vectors that a vector of this block is linked to."""
        found, full = [], np.flatnonzero(self.own)
        for at in range(0, len(full), 1024):
            near = self.links[full[at:at + 1024]]
            codes, units = self.vectors.codes[near], self.vectors.units[near]
            scores = (codes @ codes.transpose(0, 2, 1)) * (units[:, :, None] * units[:, None, :])
            better = (scores > self.least[near][:, :, None]) & (near[:, :, None] != near[:, None, :])
            better &= (near[:, :, None] >= 0) & (near[:, None, :] >= 0)
            pivot, a, b = np.nonzero(better)
            found.append((self.places[near[pivot, a]], self.places[near[pivot, b]], scores[pivot, a, b]))
        return _table(*_lists(*map(np.concatenate, zip(*found)), LINKS))

    def follow(self, query: np.ndarray, unit: float, open_: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
        """What a search finds from its open places in this block: places, scores, and which are followed up."""
        met, done = np.zeros(len(self.places), bool), np.zeros(len(self.places), bool)
        pool, scores = np.zeros(0, np.int64), np.zeros(0)
        at = np.searchsorted(self.places, open_)
        while len(at):
            done[at] = True
            new = self.links[at].ravel()
            new = np.unique(new[new >= 0])
            new = new[~met[new]]
            met[new] = True
            points = (self.vectors.codes[new] @ query) * (self.vectors.units[new] * unit)
            good = points > least
            pool, scores = np.append(pool, new[good]), np.append(scores, points[good])
            if len(pool) > POOL:
                best = np.argpartition(-scores, POOL - 1)[:POOL]
                pool, scores = pool[best], scores[best]
            at = pool[self.own[pool] & ~done[pool]]
        return self.places[pool], scores, done[pool]


def _in_blocks(graph: DataFrame) -> DataFrame:
    """The graph by blocks, each with the vectors that its links lead to."""
    home = F.floor(F.col("place") / BLOCK)
    needed = graph.select(home.alias("block"), F.explode(F.concat(F.array("place"), "near.place")).alias("place")).distinct()
    least = F.when(F.size("near") == LINKS, F.element_at("near.score", -1)).otherwise(float("-inf"))
    return needed.join(graph, "place").select(
        "block", "place", "code", "unit", least.cast("float").alias("least"),
        F.when(home == F.col("block"), F.col("near.place")).alias("links"))


def _best_links(lists: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(lists), asc=False), 1, LINKS)


def _nodes(vectors: DataFrame) -> DataFrame:
    """Distinct vectors (``node`` is the least id of each) with their codes and a place in each order."""

    def code(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column("vector")
        sizes, keys = np.diff(column.offsets.to_numpy()), np.zeros((len(column), ORDERS), np.int64)
        codes, units = np.empty(len(column), object), np.empty(len(column))
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            some = column.take(pa.array(same)).flatten().to_numpy().reshape(len(same), size)
            planes = np.random.default_rng(11).standard_normal((size, ORDERS * 32))
            signs = (some @ planes > 0).reshape(len(same), ORDERS, 32)
            keys[same] = signs @ (1 << np.arange(32)[::-1])
            bytes_, units[same] = _codes(some)
            codes[same] = [row.tobytes() for row in bytes_]
        offsets = np.arange(len(column) + 1, dtype=np.int32) * ORDERS
        return [pa.array(codes, pa.binary()), pa.array(units),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))]

    return add_columns(vectors, "code binary, unit double, keys array<long>", code).drop("vector")


def build_graph(vectors: DataFrame, folder: str) -> DataFrame:
    """Links of every vector: ``node``, ``place``, ``code``, ``unit`` and ``near``.

    ``vectors`` has ``node``, an id, and ``vector``; all of one length, none twice.
    Every table on the way is written below ``folder``.
    """
    nodes = write_version(_nodes(vectors), f"{folder}/nodes")
    orders = number_rows(nodes.select("node", F.posexplode("keys").alias("nth", "key")), ["key", "node"],
                         group_by="nth", out="rank")
    orders = write_version(orders.select("node", "nth", (F.col("rank") - 1).alias("rank")), f"{folder}/orders")
    places = orders.where("nth = 0").select("node", F.col("rank").alias("place"))
    nodes = write_version(nodes.drop("keys").join(places, "node"), f"{folder}/places")
    dealt = orders.join(nodes, "node").select("nth", F.floor(F.col("rank") / BLOCK).alias("block"), "place", "code", "unit")
    found = dealt.groupBy("nth", "block").applyInArrow(_nearest_in_block, f"place long, near {_NEAR}")
    lists = found.groupBy("place").agg(_best_links(F.flatten(F.collect_list("near"))).alias("near"))
    none = F.array().cast(_NEAR)
    graph = write_version(nodes.join(lists, "place", "left").withColumn("near", F.coalesce("near", none)),
                          f"{folder}/graph-0")
    changed, turn = 1.0, 0
    while changed >= STEADY:
        turn += 1
        offers = _in_blocks(graph).groupBy("block").applyInArrow(
            lambda rows: _Block(rows).introduce(), f"place long, near {_NEAR}")
        offers = offers.groupBy("place").agg(F.flatten(F.collect_list("near")).alias("offers"))
        new = _best_links(F.concat("near", F.coalesce("offers", none)))
        graph = write_version(graph.join(offers, "place", "left").select(
            "node", "place", "code", "unit", new.alias("near"),
            F.size(F.array_except(new["place"], F.col("near.place"))).alias("new")), f"{folder}/graph-{turn}")
        changed = graph.agg(F.sum("new") / F.sum(F.size("near"))).first()[0] or 0.0
        graph = graph.drop("new")
    return graph


def _merge(rows: pa.Table) -> pa.Table:
    """One search's best places, from what it knew and what the blocks have found."""
    place, score, done = (rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                          for c in ("places", "scores", "done"))
    order = np.lexsort((~done, place))
    order = order[np.append(True, np.diff(place[order]) != 0)[:len(order)]]
    order = order[np.lexsort((place[order], -score[order]))[:POOL]]
    first = rows.filter(rows["code"].is_valid()).slice(0, 1).select(["query", "code", "unit"]).to_pydict()
    return pa.table(first | {"places": [place[order]], "scores": [score[order]], "done": [done[order]]})


def _visit(block: pa.Table, asks: pa.Table) -> pa.Table:
    """What the searches with open places in a block find there."""
    found = []
    if block.num_rows and asks.num_rows:
        here = _Block(block)
        for query, code, unit, open_, least in zip(*(asks[c].to_pylist() for c in ("query", "code", "unit", "open", "least"))):
            vector = np.frombuffer(code, np.int8).astype(np.float32)
            found.append((query, *here.follow(vector, unit, np.array(open_), least)))
    columns = list(zip(*found)) or [[]] * 4
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float32()), pa.list_(pa.bool_())]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["query", "places", "scores", "done"])


def search(graph: DataFrame, queries: DataFrame, folder: str) -> DataFrame:
    """``query``, ``places`` and ``scores`` of the best found for each of ``queries``, rows of ``graph``."""
    found_type = "query long, places array<long>, scores array<float>, done array<boolean>"
    index = write_version(_in_blocks(graph), f"{folder}/index")
    # A search begins with its own place open, so that it first follows the links there.
    pools = queries.select(F.col("place").alias("query"), "code", "unit", F.array("place").alias("places"),
                           F.array(F.lit(float("-inf")).cast("float")).alias("scores"), F.array(F.lit(False)).alias("done"))
    for hop in range(HOPS):
        open_ = F.transform(F.filter(F.arrays_zip("places", "done"), lambda p: ~p["done"]), lambda p: p["places"])
        least = F.when(F.size("scores") == POOL, F.element_at("scores", -1)).otherwise(float("-inf"))
        home = lambda place: F.floor(place / BLOCK)
        asks = pools.select("query", "code", "unit", least.alias("least"), open_.alias("open")).select(
            "*", F.explode(F.array_distinct(F.transform("open", home))).alias("block")).withColumn(
            "open", F.filter("open", lambda place: home(place) == F.col("block")))
        # A block that very many searches come to is given to several tasks.
        parts = asks.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / _ASKS).cast("int").alias("parts"))
        dealt = asks.join(parts, "block").select(
            "block", F.pmod(F.xxhash64("query"), "parts").cast("int").alias("part"), "query", "code", "unit", "least", "open")
        blocks = index.join(parts, "block").select(
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), *index.columns)
        found = blocks.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInArrow(_visit, found_type)
        known = pools.withColumn("done", F.transform("done", lambda _: F.lit(True)))
        pools = write_version(
            known.unionByName(found, allowMissingColumns=True).groupBy("query").applyInArrow(
                _merge, f"{found_type}, code binary, unit double"), f"{folder}/hop-{hop}")
    return pools.select("query", "places", "scores")


def _not_worse(rows: pa.Table, asked: pa.Table, top: int) -> pa.Table:
    """Per query, the best ``top`` vectors of a block that score at least what its search ended with."""
    found = []
    if rows.num_rows and asked.num_rows:
        vectors, wanted = (np.stack(c.to_numpy()).astype(float) for c in (rows["vector"], asked["wanted"]))
        nodes, queries = rows["node"].to_numpy(), asked["node"].to_numpy()
        # Products added up in another order differ in the last digits.
        slack = 1e-12 * np.linalg.norm(wanted, axis=1) * np.linalg.norm(vectors, axis=1).max()
        least = asked["least"].to_numpy() - slack
        for at in range(0, len(wanted), 256):
            scores = wanted[at:at + 256] @ vectors.T
            query, near = np.nonzero((scores >= least[at:at + 256, None]) & (queries[at:at + 256, None] != nodes))
            found.append((queries[at + query], nodes[near], scores[query, near]))
    return _table(*_lists(*(map(np.concatenate, zip(*found)) if found else [np.zeros(0)] * 3), top))


def _missed(vectors: DataFrame, scored: DataFrame, top: int) -> DataFrame:
    """Pairs ``node`` and ``near`` that belong to the ``top`` of a query, whether in ``scored`` or not."""
    ends = scored.groupBy("node").agg(F.sort_array(F.collect_list(
        F.when(F.col("near") != F.col("node"), F.col("score"))), asc=False).alias("scores")).select(
        "node", F.coalesce(F.get("scores", F.lit(top - 1)), F.lit(float("-inf"))).alias("least"))
    blocks, groups = vectors.count() // BLOCK + 1, ends.count() // BLOCK + 1
    deal = lambda n: F.pmod(F.xxhash64("node"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Each group of queries meets each block of vectors in one task.
    rows = vectors.select("node", "vector", deal(blocks).alias("block"), every(groups).alias("group"))
    asked = ends.join(vectors, "node").select(
        "node", F.col("vector").alias("wanted"), "least", every(blocks).alias("block"), deal(groups).alias("group"))
    found = rows.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(
        lambda left, right: _not_worse(left, right, top), f"place long, near {_NEAR}")
    return found.select(F.col("place").alias("node"), F.explode("near.place").alias("near"))


def _dot(a: str, b: str) -> Column:
    product = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(product, F.lit(0.0), lambda total, x: total + x)


def _nearest_rows(rows: DataFrame, queries: Column, top: int, folder: str) -> DataFrame:
    """``nearest`` for rows of ``id`` and ``vector`` that are all usable and of one length."""
    vectors = write_version(rows.groupBy("vector").agg(F.min("id").alias("node")), f"{folder}/vectors")
    graph = build_graph(vectors, folder)
    # Rows of equal vectors share a node; the ``top`` least ids besides the query's own are enough of each.
    copies = rows.join(vectors, "vector").select("id", "node")
    asked = write_version(copies.where(queries), f"{folder}/asked")
    some = copies.withColumn("nth", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(
        F.col("nth") <= top + 1).select(F.col("node").alias("near"), "id")
    starts = graph.join(asked.select("node").distinct(), "node", "left_semi")
    found = search(graph, starts, folder)
    # Codes are a little off, so some more than asked for are compared in full.
    best = found.select("query", F.explode(F.slice("places", 1, 3 * top // 2)).alias("place"))
    names = graph.select("place", "node")
    pairs = best.union(starts.select("place", "place")).distinct().join(
        names.withColumnRenamed("node", "near"), "place").drop("place").join(names.withColumnRenamed("place", "query"), "query")
    others = vectors.select(F.col("node").alias("near"), F.col("vector").alias("b"))
    in_full = lambda pairs: pairs.select("node", "near").join(others, "near").join(vectors, "node").select(
        "node", "near", _dot("vector", "b").alias("score"))
    scored = write_version(in_full(pairs), f"{folder}/found")
    missed = _missed(vectors, scored, top).join(scored, ["node", "near"], "left_anti")
    scored = scored.union(in_full(missed))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asked.select(F.col("id").alias("query_id"), "node").join(scored, "node").join(
        some.withColumnRenamed("id", "vec_id"), "near").where("vec_id <> query_id").select(
        "query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= top)


def nearest(table: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            top: int = 20) -> DataFrame:
    """The ``top`` rows of ``table`` nearest to each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` is a condition on ``id``.  Nearness is the inner product of the
    vectors in double precision, largest first, ties by the smaller id; a row is
    not compared with itself.

    Rows take no part if the id is null, or the vector is null, empty or zero or
    holds a null or non-finite number; vectors of different lengths do not meet.
    Of rows with one id, that with the least vector counts.
    """
    fine = (F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull())
    folder = new_run_dir(table.sparkSession, "neighbours")
    rows = write_version(table.where(fine).groupBy(F.col(id_col).alias("id")).agg(F.min(vector_col).alias("vector")),
                         f"{folder}/rows")
    found = table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for (size,) in rows.select(F.size("vector")).distinct().collect():
        found = found.union(_nearest_rows(rows.where(F.size("vector") == size), queries, top, f"{folder}/size-{size}"))
    return found
