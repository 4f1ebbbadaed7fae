"""Exact top-k search by inner product with cover trees on both sides.

Vectors are quantized to integers, so scores are exact. All of them are dealt to the cells of
a coarse tree, the top level of the index; queries and candidates share it. For a group of
queries around a centre q with radius r and a cell around c with radius s, no score exceeds
q.c + |q| s + |c| r + r s. A first pass searches every query's own cell, which gives each
query a kth score to beat. Cells that cannot beat the worst of these in a query group are
pruned; the rest are searched in tasks of their own, where smaller cover trees over the
queries and the candidates prune in the same way. Queries and cells are dealt to blocks of
bounded size, so no task grows with the table.

Equal vectors are kept once, with the few smallest ids that a result could name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.text import saved

SCALE = 256
TOP = 5
# The centres are chosen from a sample of so many vectors; a cell holds about CELL vectors.
SAMPLE = 20_000
CELL = 4_096
MOST_CENTRES = 1_024
# At most about so many queries, or candidates of a cell, are searched by one task.
BLOCK = 8_192
LEAF = 64
# Bounds are rounded and scores are whole numbers, so this much never matters.
ROUNDING = 1e-3


def quantized(vector: Column) -> Column:
    """floor(SCALE x) of every component; null for a null vector or one without finite numbers."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def farthest_first(points: np.ndarray, count: int) -> np.ndarray:
    """Numbers of points that cover the rest: each next one is farthest from those before."""
    chosen = [0]
    away = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(points)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return np.array(chosen)


class Node:
    """A node of a cover tree: a centre, its radius, and children or points."""

    __slots__ = ("centre", "children", "norm", "radius", "rows")

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        own = points[rows]
        self.centre = own[0]
        self.norm = float(np.sqrt(self.centre @ self.centre))
        away = ((own - self.centre) ** 2).sum(axis=1)
        self.radius = float(np.sqrt(away.max()))
        self.rows, self.children = rows, []
        if len(rows) > LEAF and self.radius > 0:
            centres = own[farthest_first(own, 8)]
            near = ((own**2).sum(axis=1)[:, None] - 2 * own @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1)
            self.children = [Node(points, rows[near == i]) for i in range(len(centres)) if (near == i).any()]


def bound(a: Node, b: Node) -> float:
    """No inner product between the two nodes exceeds this."""
    return float(a.centre @ b.centre) + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius


class Search:
    """The best scores of queries against candidates, by both cover trees."""

    def __init__(self, queries: np.ndarray, points: np.ndarray, least: np.ndarray, top: int):
        self.queries, self.points, self.top = queries, points, top
        self.scores = np.repeat(least[:, None], top, axis=1)  # the kth best is column 0
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(points):
            self._visit(Node(queries, np.arange(len(queries))), Node(points, np.arange(len(points))))

    def _visit(self, group: Node, node: Node) -> None:
        if bound(group, node) + ROUNDING < self.scores[group.rows, 0].min():
            return
        if node.children and (not group.children or node.radius >= group.radius):
            for child in sorted(node.children, key=lambda n: -float(group.centre @ n.centre)):
                self._visit(group, child)
        elif group.children:
            for child in group.children:
                self._visit(child, node)
        else:
            score = self.queries[group.rows] @ self.points[node.rows].T
            row, column = np.nonzero(score >= self.scores[group.rows, 0][:, None])
            self.found.append((group.rows[row], node.rows[column], score[row, column]))
            best = np.concatenate((self.scores[group.rows], score), axis=1)
            self.scores[group.rows] = np.sort(best, axis=1)[:, -self.top :]

    def results(self) -> pd.DataFrame:
        """query, point and score of everything that reached its query's kth score."""
        if not self.found:
            return pd.DataFrame({"query": [], "point": [], "score": []}, dtype="int64")
        query, point, score = (np.concatenate(x) for x in zip(*self.found, strict=True))
        good = score >= self.scores[query, 0]
        return pd.DataFrame({"query": query[good], "point": point[good], "score": score[good]})


def _nearest(centres: np.ndarray):
    norms = (centres**2).sum(axis=1)

    @F.pandas_udf("cell int, away double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            points = np.array(vectors.tolist(), dtype=np.float64).reshape(len(vectors), -1)
            away = (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + norms
            cell = away.argmin(axis=1)
            yield pd.DataFrame(
                {"cell": cell, "away": np.sqrt(np.maximum(away[np.arange(len(cell)), cell], 0))}
            )

    return nearest


def _search(top: int):
    """Searches one cell for one group's queries; see top_scores."""

    def search(key: tuple, queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or points.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        q = np.array(queries["vector"].tolist(), dtype=np.float64)
        p = np.array(points["vector"].tolist(), dtype=np.float64)
        # One more than asked for, as a query may find itself.
        got = Search(q, p, queries["least"].to_numpy(dtype=np.float64), top + 1).results()
        ids = points["ids"].iloc[got["point"]]
        rows = pd.DataFrame(
            {
                "query_id": queries["vec_id"].to_numpy()[got["query"]],
                "vec_id": ids.to_numpy(),
                "score": got["score"].to_numpy(dtype=np.int64),
            }
        ).explode("vec_id")
        rows = rows[rows["vec_id"] != rows["query_id"]]
        rows = rows.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return rows.groupby("query_id").head(top).astype("int64")

    return search


def _searched(queries: DataFrame, cells: DataFrame, sizes: dict[int, int], n_queries: int, top: int) -> DataFrame:
    """The best of each visited cell, for ``queries`` with the number of the cell they visit in ``visited``."""
    share = F.lit(-(-n_queries // BLOCK))
    blocks = F.create_map(*[F.lit(x) for cell, size in sizes.items() for x in (cell, -(-size // BLOCK))])
    place = ["cell", "query_block", "block"]
    every = F.sequence(F.lit(0).cast("long"), blocks[F.col("visited")].cast("long") - 1)
    asked = queries.where(F.col("visited").isin(*sizes)).select(
        F.col("visited").alias("cell"),
        F.pmod(F.xxhash64("vec_id"), share).alias("query_block"),
        F.explode(every).alias("block"),
        "vec_id",
        "vector",
        "least",
    )
    held = cells.select(
        "cell",
        F.explode(F.sequence(F.lit(0).cast("long"), share.cast("long") - 1)).alias("query_block"),
        F.pmod(F.xxhash64("vector"), blocks[F.col("cell")]).alias("block"),
        "vector",
        "ids",
    )
    return (
        asked.groupBy(*place)
        .cogroup(held.groupBy(*place))
        .applyInPandas(_search(top), "query_id long, vec_id long, score long")
    )


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def top_scores(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """Each query's ``top`` best other vectors: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding. Scores are inner products of quantized vectors,
    ties go to the smaller vec_id, and fewer rows are returned if there are fewer others.
    Vectors that are null, hold null or infinite components, or have no vec_id take no
    part, nor do those that are not of the most frequent length (ties: the longest). Of
    repeated rows one counts.
    """
    valid = saved(
        vectors.select("vec_id", quantized(F.col("embedding")).alias("vector"), is_query.alias("is_query"))
        .where("vector IS NOT NULL AND vec_id IS NOT NULL")
        .distinct()
    )
    lengths = valid.groupBy(F.size("vector").alias("length")).count().collect()
    if len(lengths) > 1:
        usual = max(lengths, key=lambda r: (r["count"], r["length"]))["length"]
        valid = valid.where(F.size("vector") == usual)
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        valid.withColumn("_n", F.row_number().over(by_id))
        .where(F.col("_n") <= top + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    total = valid.count()
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    points = np.array(sample["vector"].tolist(), dtype=np.float64)
    centres = points[farthest_first(points, min(MOST_CENTRES, -(-total // CELL)))]
    nearest = _nearest(centres)
    cells = saved(distinct.withColumn("_c", nearest("vector")).select(F.col("vector").alias("vector"), "ids", "_c.*"))
    queries = saved(
        valid.where("is_query").withColumn("_c", nearest("vector")).select("vec_id", "vector", "_c.*")
    )

    n_queries = queries.count()
    held = {r["cell"]: r for r in cells.groupBy("cell").agg(F.count("*").alias("size"), F.max("away").alias("away")).collect()}
    sizes = {cell: r["size"] for cell, r in held.items()}

    # First pass: every query in its own cell.
    in_own = queries.select("*", F.col("cell").alias("visited"), F.lit(-float("inf")).alias("least"))
    own = saved(_best(_searched(in_own, cells, sizes, n_queries, top), top).drop("rank"))
    worst = own.groupBy("query_id").agg(
        F.when(F.count("*") >= top, F.min("score")).otherwise(F.lit(-float("inf"))).alias("least")
    )
    queries = saved(
        queries.join(worst, F.col("vec_id") == F.col("query_id"), "left").select(
            "vec_id", "vector", "cell", "away", F.coalesce("least", F.lit(-float("inf"))).alias("least")
        )
    )

    # Which cells each group of queries still has to visit; there are MOST_CENTRES of both at most.
    groups = queries.groupBy("cell").agg(F.max("away"), F.min("least")).collect()
    radius = np.zeros(len(centres))
    for cell, r in held.items():
        radius[cell] = r["away"]
    norm = np.sqrt((centres**2).sum(axis=1))
    visits = []
    for cell, away, least in groups:
        most = centres @ centres[cell] + norm * away + norm[cell] * radius + away * radius
        visits += [(cell, int(other)) for other in np.flatnonzero(most >= least - ROUNDING) if other != cell]
    routes = vectors.sparkSession.createDataFrame(visits, "cell int, visited int")
    others = _searched(queries.join(F.broadcast(routes), "cell"), cells, sizes, n_queries, top)
    return _best(own.union(others), top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of the embeddings table."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_scores(vectors, F.col("vec_id") % 50 == 0)
