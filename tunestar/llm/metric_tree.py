"""Exact top-k inner-product search in a metric tree.

Vectors get one more component that makes them equally long, so the largest
inner product is the smallest distance.  The tree has three levels.  A bounded
number of routing vectors splits the space into cells.  A cell holds pages of
vectors in order of their distance to the cell's routing vector, each page with
a routing vector of its own and its covering radius.  Every vector keeps its
distance to its page's routing vector.

Queries travel in blocks and meet the pages that are nearest first.  By the
triangle inequality, the stored distances bound the distance of a query to a
cell, a page or a vector, and whatever can't beat the best results so far is
passed over without a computation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.common import stored

CELLS = 64  # routing vectors at the top, whatever the number of vectors
PAGE = 1024  # vectors in a page
BLOCK = 2048  # queries in a block at most; every page is copied once for each block
SLACK = 1e-6, 1e-7  # for rounding of distances, and as a share of the longest vector; scores are exact

LARGEST = (1 << 63) - 1


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` (vec_id, vector) whose vector has components and only whole, finite ones."""
    return vectors.where("vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)").select(
        "vec_id", F.col("vector").cast("array<bigint>").alias("vector"))


def _matrix(vectors, width: int, kind: type = float) -> np.ndarray:
    out = np.zeros((len(vectors), width), kind)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squared, 0))


class Space:
    """Equally long vectors: ``width`` components and one that fills up to ``longest`` (squared)."""

    def __init__(self, width: int, longest: float):
        self.width, self.longest = width, longest
        self.whole = np.int32 if longest < 1 << 62 else np.int64
        # Floating-point sums of whole numbers below 2**53 are exact; larger ones are added up as Python's numbers.
        self.exact = float if longest < 1 << 52 else object
        self.slack = SLACK[0] + SLACK[1] * float(longest) ** 0.5

    def stored(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.sqrt(np.maximum(self.longest - (x * x).sum(1), 0))[:, None]])

    def asked(self, q: np.ndarray) -> np.ndarray:
        return np.hstack([q, np.zeros((len(q), 1))])


def build_pages(vectors: DataFrame, routes: np.ndarray, space: Space) -> DataFrame:
    """Pages of the tree: cell, low and high (distances to the cell's routing vector), ids, members, route, radius, apart."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = space.stored(routes)
        for batch in batches:
            d = _distances(space.stored(_matrix(batch["vector"], space.width)), top)
            cell = d.argmin(1)
            yield batch.assign(cell=cell, away=d[np.arange(len(d)), cell])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell, own in batch.groupby("cell"):
                for at in range(0, len(own), PAGE):
                    page = own.iloc[at:at + PAGE]
                    x = _matrix(page["vector"], space.width)
                    full = space.stored(x)
                    route = ((full - full.mean(0)) ** 2).sum(1).argmin()
                    apart = _distances(full, full[route:route + 1])[:, 0]
                    yield pd.DataFrame({"cell": [cell], "low": page["away"].min(), "high": page["away"].max(),
                                        "ids": [page["vec_id"].to_numpy(np.int64).tobytes()], "members": [_matrix(page["vector"], space.width, space.whole).tobytes()],
                                        "route": int(route), "radius": apart.max(), "apart": [apart.tobytes()]})

    placed = vectors.mapInPandas(assign, "vec_id bigint, vector array<bigint>, cell int, away double")
    # A range of distances can be split anywhere, so a crowded cell is no hot key.
    return placed.repartitionByRange("cell", "away", "vec_id").sortWithinPartitions("cell", "away").mapInPandas(
        cut, "cell int, low double, high double, ids binary, members binary, route int, radius double, apart binary")


def query_blocks(queries: DataFrame, routes: np.ndarray, space: Space) -> DataFrame:
    """Blocks of neighbouring queries, with the range of their distances to every cell's routing vector."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            d = _distances(space.asked(_matrix(batch["vector"], space.width)), space.stored(routes))
            yield batch.assign(cell=d.argmin(1))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = batch.iloc[at:at + BLOCK]
                x = _matrix(some["vector"], space.width)
                d = _distances(space.asked(x), space.stored(routes))
                yield pd.DataFrame({"queries": [some["vec_id"].to_numpy(np.int64).tobytes()], "asked": [_matrix(some["vector"], space.width, space.whole).tobytes()],
                                    "near": [d.min(0).tolist()], "far": [d.max(0).tolist()]})

    near = queries.mapInPandas(assign, "vec_id bigint, vector array<bigint>, cell int").repartitionByRange("cell", "vec_id").sortWithinPartitions("cell")
    return near.mapInPandas(cut, "queries binary, asked binary, near array<double>, far array<double>").withColumn("block", F.monotonically_increasing_id())


def _search(space: Space, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, asked, scores, ids, held = None, None, None, None, None

        def results() -> pd.DataFrame:
            at, rank = np.nonzero(held)
            found = np.clip(scores[at, rank], -LARGEST - 1, LARGEST) if space.exact is object else scores[at, rank]
            return pd.DataFrame({"block": block, "query": at, "query_id": queries[at], "vec_id": ids[at, rank], "score": found.astype(np.int64)})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.block != block:
                    if block is not None:
                        yield results()
                    block, queries = row.block, np.frombuffer(row.queries, np.int64)
                    asked_whole = np.frombuffer(row.asked, space.whole).reshape(len(queries), -1).astype(space.exact)
                    asked = asked_whole.astype(float)
                    length = (asked * asked).sum(1) + space.longest
                    scores, ids = np.full((len(queries), k), -np.inf, space.exact), np.zeros((len(queries), k), np.int64)
                    held = np.zeros((len(queries), k), bool)
                found = np.frombuffer(row.ids, np.int64)
                members_whole = np.frombuffer(row.members, space.whole).reshape(len(found), -1).astype(space.exact)
                members = members_whole.astype(float)
                reach = np.sqrt(np.maximum(length - 2 * scores[:, -1].astype(float), 0)) + space.slack  # distance of the k-th best
                route = _distances(space.asked(asked), space.stored(members[row.route:row.route + 1]))[:, 0]
                active = np.flatnonzero(route - row.radius <= reach)
                if not len(active):
                    continue
                apart = np.frombuffer(row.apart)
                low, high = (route - reach)[active].min(), (route + reach)[active].max()
                kept = np.flatnonzero((apart >= low) & (apart <= high))
                product = asked_whole[active] @ members_whole[kept].T
                for i, q in enumerate(active):
                    better = np.flatnonzero((product[i] >= scores[q, -1]) & (found[kept] != queries[q]))
                    if len(better):
                        s, v = np.append(scores[q], product[i, better]), np.append(ids[q], found[kept[better]])
                        order = np.lexsort((v, -s))[:k] if space.exact is float else sorted(range(len(s)), key=lambda i: (-s[i], v[i]))[:k]
                        scores[q], ids[q], held[q] = s[order], v[order], np.append(held[q], np.ones(len(better), bool))[order]
        if block is not None:
            yield results()

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have vec_id and vector (whole numbers; shorter ones count as filled up
    with zeros).  A score beyond the range of bigint is its nearest end.  Rows with the query's own vec_id are no results for it, and
    vectors that are null, empty or hold a null take no part.  Ties go to the
    smaller vec_id.  Returns query_id, rank (from 1), vec_id and score.
    """
    spark = vectors.sparkSession
    vectors, queries = stored(usable(vectors), "tree-vectors"), stored(usable(queries), "tree-queries")
    squared = F.aggregate(F.transform("vector", lambda x: x.cast("double") * x), F.lit(0.0), lambda a, b: a + b)
    width, longest = vectors.unionByName(queries).agg(F.max(F.size("vector")), F.max(squared)).first()
    if not width:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    space = Space(width, longest)
    routes = vectors.orderBy(F.xxhash64("vector"), "vec_id").limit(CELLS).select("vector").toPandas()["vector"]
    routes = _matrix(routes, width) if len(routes) else np.zeros((1, width))
    pages = stored(build_pages(vectors, routes, space), "tree-pages")
    blocks = stored(query_blocks(queries, routes, space), "tree-blocks")

    # Blocks meet pages in a shuffle.  Spark takes a block's compressed size for that of
    # its copies for all cells, and would send them all to every executor by way of the driver.
    # The bound is the least distance of any query of the block to any vector of the page, by the cell's routing vector.
    near, far = F.get("near", F.col("cell")), F.get("far", F.col("cell"))
    bound = F.greatest(F.lit(0.0), F.col("low") - far, near - F.col("high"))
    visits = (blocks.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(len(routes) - 1))))
              .join(pages.hint("merge"), "cell").withColumn("bound", bound).sortWithinPartitions("block", "bound")
              .select("block", "queries", "asked", "ids", "members", "route", "radius", "apart"))
    found = visits.mapInPandas(_search(space, k), "block bigint, query bigint, query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
