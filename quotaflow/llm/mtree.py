"""Exact top-k inner-product search by best-first descent of M-trees.

Vectors are made comparable by a metric: with one more component that lifts every
vector to the largest norm, a larger inner product is a smaller Euclidean distance.
Routing vectors, more of them for larger tables, divide the table; each part is cut into trees of
bounded size whose pages store a covering radius, the distance to the routing vector
above them, and each member's distance to the page's centre.  A query descends first
into its nearest part, then only into parts that could still hold a better score.  The
stored distances rule out pages and members by the triangle inequality before any
product with them is computed.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root
from quotaflow.runtime import ship_package

#: Routing vectors at least; large tables have one for each tree, up to the square root of their rows.
ROUTERS = 64
TREE_ROWS = 8192
PAGE_ROWS = 256
#: Queries that descend a tree together.
QUERY_ROWS = 2048
#: Scores are whole numbers, so bounds may be off by less than this.
SLACK = 0.5


def lattice(vector: Column, scale: int = 256) -> Column:
    """The vector's components times ``scale``, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(rows, vectors):
        row[:len(v)] = v
    return rows


def lift(rows: np.ndarray, top: float) -> np.ndarray:
    """The rows with the component that brings each to the squared norm ``top``."""
    x = rows.astype(float)
    return np.hstack([x, np.sqrt(np.maximum(top - (x * x).sum(axis=1), 0))[:, None]])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0))


def pages_of(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers in pages of near points: parts are halved around two far points until they fit."""
    todo, done = [np.arange(len(points))], []
    while todo:
        part = todo.pop()
        if len(part) <= PAGE_ROWS:
            done.append(part)
            continue
        one = part[np.argmax(distances(points[part], points[part[:1]])[:, 0])]
        to_one = distances(points[part], points[[one]])[:, 0]
        nearer = to_one < distances(points[part], points[[part[np.argmax(to_one)]]])[:, 0]
        if not len(part) // 16 < nearer.sum() < len(part) - len(part) // 16:
            nearer = np.argsort(np.argsort(to_one, kind="stable")) < len(part) // 2
        todo += [part[nearer], part[~nearer]]
    return done


def best_first(query: np.ndarray, query_id: int, to_router: float, top: float, pages: list[dict], k: int, floor: float) -> list[tuple[int, int]]:
    """The query's best (score, negated id) pairs in one tree; scores under ``floor`` may be missing."""
    norm = float(query @ query)
    best: list[tuple[int, int]] = []

    def distance_limit() -> float:
        least = max(floor, best[0][0] if len(best) == k else -np.inf)
        return np.inf if least == -np.inf else np.sqrt(max(norm + top - 2 * (least - SLACK), 0))

    heap = [(max(abs(to_router - p["to_router"]) - p["radius"], 0.0), False, i) for i, p in enumerate(pages)]
    heapq.heapify(heap)
    while heap:
        bound, measured, i = heapq.heappop(heap)
        if bound > distance_limit():
            break
        page = pages[i]
        if not measured:
            to_centre = np.sqrt(max(norm + top - 2 * float(page["vectors"][0] @ query), 0))
            page["seen"] = to_centre
            heapq.heappush(heap, (max(to_centre - page["radius"], bound), True, i))
            continue
        near = np.flatnonzero((np.abs(page["seen"] - page["to_centre"]) <= distance_limit()) & (page["ids"] != query_id))
        scores = page["vectors"][near] @ query
        ids = page["ids"][near]
        for at in np.lexsort((ids, -scores))[:k]:
            item = (int(scores[at]), -int(ids[at]))
            if len(best) < k:
                heapq.heappush(best, item)
            elif item > best[0]:
                heapq.heapreplace(best, item)
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query its ``k`` highest integer inner products with other rows of ``vectors``.

    Both tables have ``vec_id`` and ``vector`` (longs; shorter vectors are filled up with
    zeros).  Rows with a null id or vector take no part, and a query never meets rows of
    its own id.  Repeated rows count once; of queries that share an id but not a vector,
    the one with the smallest vector is answered.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id.  Squared norms must stay under 2**52.
    """
    ship_package()
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL"
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    vectors = vectors.where(usable).select("vec_id", "vector").checkpoint()
    queries = queries.where(usable).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector")).checkpoint()
    width, top, rows = (vectors.unionByName(queries.withColumnRenamed("query_id", "vec_id"))
                        .agg(F.max(F.size("vector")), F.max(norm), F.count("*")).first())
    width, top, wanted = width or 1, top or 0.0, max(ROUTERS, min(rows // TREE_ROWS, math.isqrt(rows)))
    routers = lift(matrix(vectors.orderBy(F.xxhash64("vec_id")).limit(wanted).toPandas()["vector"], width), top)
    if not len(routers):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def route(vector: pd.Series) -> pd.DataFrame:
        away = distances(lift(matrix(vector, width), top), routers)
        return pd.DataFrame({"router": away.argmin(1), "away": away.min(1)})

    route.__annotations__ = {"vector": pd.Series, "return": pd.DataFrame}
    routed = vectors.withColumn("at", F.pandas_udf(route, "router int, away double")("vector")).select("vec_id", "vector", "at.*")
    # One row for each routing vector, so these tables are small enough to broadcast.
    parts = routed.groupBy("router").agg(F.ceil(F.count("*") / TREE_ROWS).cast("int").alias("trees"), F.max("away").alias("radius")).checkpoint()
    radii = np.full(len(routers), -np.inf)
    for part in parts.collect():
        radii[part["router"]] = part["radius"]

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids, raw = rows["vec_id"].to_numpy(), matrix(rows["vector"], width)
        if len(np.unique(ids)) < len(ids):
            _, once = np.unique(np.column_stack([ids, raw]), axis=0, return_index=True)
            ids, raw = ids[once], raw[once]
        points, router, found = lift(raw, top), int(rows["router"].iloc[0]), []
        for part in pages_of(points):
            to_centre = distances(points[part], points[part[:1]])[:, 0]
            found.append((router, int(rows["tree"].iloc[0]), float(to_centre.max()), float(distances(points[part[:1]], routers[[router]])[0, 0]),
                          ids[part].tobytes(), to_centre.tobytes(), raw[part].tobytes()))
        return pd.DataFrame(found, columns=["router", "tree", "radius", "to_router", "ids", "to_centre", "vectors"])

    pages = (
        routed.join(F.broadcast(parts.select("router", "trees")), "router")
        .select("router", "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), "trees").cast("int").alias("tree"))
        .groupBy("router", "tree")
        .applyInPandas(build, "router int, tree int, radius double, to_router double, ids binary, to_centre binary, vectors binary")
        .checkpoint()
    )

    def descend(asks: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asks) and len(pages):
            held = [{"radius": p.radius, "to_router": p.to_router, "ids": np.frombuffer(p.ids, dtype=np.int64),
                     "to_centre": np.frombuffer(p.to_centre), "vectors": np.frombuffer(p.vectors, dtype=np.int64).reshape(-1, width)}
                    for p in pages.itertuples()]
            points = matrix(asks["vector"], width)
            away = np.sqrt(np.maximum((points.astype(float) ** 2).sum(1) + top - 2 * points @ routers[int(pages["router"].iloc[0]), :-1], 0))
            for query_id, query, to_router, floor in zip(asks["query_id"], points, away, asks["floor"]):
                found += [(query_id, -i, s) for s, i in best_first(query, query_id, to_router, top, held, k, floor)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    def search(asks: DataFrame) -> DataFrame:
        """The best rows for ``asks`` (``query_id``, ``vector``, ``floor``, ``router``).

        A part's pages are copied only for as many blocks of queries as have come to it."""
        asks = asks.checkpoint()
        loads = F.broadcast(asks.groupBy("router").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks"))
                            .join(parts.select("router", "trees"), "router"))
        spread = (asks.join(loads, "router").withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
                  .withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks").cast("int")).drop("trees", "blocks"))
        laid = pages.join(loads, "router").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("trees", "blocks")
        keys = ("router", "tree", "block")
        return spread.groupBy(*keys).cogroup(laid.groupBy(*keys)).applyInPandas(descend, "query_id long, vec_id long, score long")

    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)

    def home(vector: pd.Series) -> pd.Series:
        points = matrix(vector, width)
        away = (points.astype(float) ** 2).sum(1)[:, None] + top - 2 * points @ routers[:, :-1].T
        return pd.Series(np.where(np.isfinite(radii), away, np.inf).argmin(1)).astype("int32")

    home.__annotations__ = {"vector": pd.Series, "return": pd.Series}
    queries = queries.withColumn("home", F.pandas_udf(home, "int")("vector")).checkpoint()
    first = ranked(search(queries.select("query_id", "vector", F.lit(float("-inf")).alias("floor"), F.col("home").alias("router")))).checkpoint()

    def open_parts(vector: pd.Series, home: pd.Series, floor: pd.Series) -> pd.Series:
        points = matrix(vector, width)
        norms = (points.astype(float) ** 2).sum(1)
        away = np.sqrt(np.maximum(norms[:, None] + top - 2 * points @ routers[:, :-1].T, 0))
        limit = np.sqrt(np.maximum(norms + top - 2 * (floor.to_numpy() - SLACK), 0))
        reach = away - radii[None] <= limit[:, None]
        reach[np.arange(len(points)), home.to_numpy()] = False
        return pd.Series([np.flatnonzero(r).tolist() for r in reach & np.isfinite(radii)], dtype=object)

    open_parts.__annotations__ = {"vector": pd.Series, "home": pd.Series, "floor": pd.Series, "return": pd.Series}
    floors = first.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
    again = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    rest = search(again.withColumn("router", F.explode(F.pandas_udf(open_parts, "array<int>")("vector", "home", "floor")))
                  .select("query_id", "vector", "floor", "router"))
    return ranked(first.select("query_id", "vec_id", "score").unionAll(rest)).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
