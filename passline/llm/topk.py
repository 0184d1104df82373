"""Exact top-k search over vectors, reading few of them: a scan of coarse cells decides which ones matter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passline.llm.tables import stored

#: Vectors whose cells one task holds at a time.
STRIPE_ROWS = 1 << 18


def whole_vectors(column: str) -> Column:
    """True for vectors that are not null and hold neither null nor a non-finite number."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(column).isNotNull() & ~F.coalesce(odd, F.lit(False))


def top_matches(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """For each row that ``queries`` selects, the ``k`` other rows with the highest inner product.

    Components count as ``floor(scale * x)``, so scores are whole numbers and exact. Ties go to the smaller id.
    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``. Fewer rows than ``k`` give fewer
    matches. Vectors that are null or hold null or non-finite components take no part, and vectors of different
    length never match. A repeated row is a match for its copies.

    Equal vectors are searched once. Each is stored with its ``k + 1`` smallest ids, as ties go to those and a
    query leaves out no row but its own.

    A first table holds a cell of one byte for each component, and how far the vector lies from the middle of
    its cells. Scanning it gives bounds for every score. The exact vectors of the most promising ones are read first;
    then those of every vector whose bound still reaches the kth score found, after which the result is certain.
    """
    number = lambda x: F.floor(x.cast("double") * scale)
    rows = stored(
        vectors.where(whole_vectors(vector_col)).select(
            F.col(id_col).alias("id"), F.transform(vector_col, number).alias("v"), queries.alias("is_query"))
        .withColumn("row", F.monotonically_increasing_id()), "search-vectors")
    copies = Window.partitionBy("v").orderBy(F.asc_nulls_last("id"), "row")
    members = stored(rows.select("id", "row", "v", F.row_number().over(copies).alias("place")).where(F.col("place") <= k + 1)
                     .withColumn("vector", F.first("row").over(copies)), "search-members")
    exact = members.where("place = 1").select("vector", "v")
    asked = stored(rows.where("is_query").join(exact, "v").select(
        F.col("vector").alias("query"), F.col("row").alias("own"), F.col("id").alias("query_id")), "search-queries")
    wanted = exact.join(asked.select(F.col("query").alias("vector")).distinct(), "vector", "left_semi")

    n, largest = exact.agg(F.count("*"), F.max(F.array_max(F.transform("v", lambda x: F.abs(x))))).first()
    width = 2
    while (largest or 0) >= 128 * width:
        width *= 2
    at_once = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    stripes = max(-(-n // STRIPE_ROWS), min(-(-n // 2048), at_once), 1)

    # Both kinds of vector meet in a stripe: those it holds first, then every query.
    dealt = exact.select(F.pmod(F.xxhash64("vector"), F.lit(stripes)).cast("long").alias("stripe"), F.lit(0).alias("kind"),
                         F.col("vector").alias("row"), "v").unionByName(
        wanted.select(F.explode(F.expr(f"sequence(0L, {stripes - 1}L)")).alias("stripe"), F.lit(1).alias("kind"),
                      F.col("vector").alias("row"), "v"))
    found = (dealt.repartition("stripe").sortWithinPartitions("stripe", "kind")
             .mapInArrow(lambda batches: _promising(batches, k, width), "query long, vector long, low double, high double"))
    found = stored(found, "search-candidates")

    def scored(candidates: DataFrame) -> DataFrame:
        products = F.zip_with("q", "v", lambda a, b: a * b)
        return candidates.join(exact, "vector").join(wanted.select(F.col("vector").alias("query"), F.col("v").alias("q")), "query").select(
            "query", "vector", F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b).alias("score"))

    def best(*group: str):
        return F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("id"), "row"))

    first = Window.partitionBy("query").orderBy(F.desc("high"), "vector")
    ordered = found.withColumn("place", F.row_number().over(first))
    near = stored(scored(ordered.where(F.col("place") <= k).select("query", "vector")), "search-first")
    kth = near.groupBy("query").agg(F.min("score").alias("kth"))
    rest = ordered.where(F.col("place") > k).join(kth, "query").where("high >= kth").select("query", "vector")
    copies_of_queries = wanted.select(F.col("vector").alias("query"), "vector")
    pairs = near.unionByName(scored(rest.unionByName(copies_of_queries)))
    top = (pairs.join(members.select("vector", "id", "row"), "vector").withColumn("rank", best("query"))
           .where(F.col("rank") <= k + 1).select("query", "id", "row", "score"))
    return (asked.join(top, "query").where("row != own").withColumn("rank", best("own")).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _promising(batches, k: int, width: int):
    """Per query, the other vectors of a stripe whose score may be among its ``k`` highest, with bounds of the score."""
    stripe, held, ready = None, [], {}

    def by_length(numbers: list, vectors: list) -> dict:
        groups: dict = {}
        for row, v in zip(numbers, vectors):
            groups.setdefault(len(v), ([], []))[0].append(row)
            groups[len(v)][1].append(v)
        return {length: (np.array(r), np.array(v, np.float64).reshape(len(r), length)) for length, (r, v) in groups.items()}

    def cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cell = np.floor(vectors / width)
        apart = np.sqrt(((vectors - (cell * width + (width - 1) / 2)) ** 2).sum(axis=1))
        return cell.astype(np.int8), apart

    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            stripes, kinds = part.column("stripe").to_numpy(), part.column("kind").to_numpy()
            cuts = np.flatnonzero((np.diff(stripes) != 0) | (np.diff(kinds) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(kinds)]):
                numbers, vectors = part.column("row")[a:b].to_pylist(), part.column("v")[a:b].to_pylist()
                if stripes[a] != stripe:
                    stripe, held, ready = stripes[a], [], {}
                if kinds[a] == 0:
                    held += [(length, r, *cells(v)) for length, (r, v) in by_length(numbers, vectors).items()]
                    continue
                if held:
                    for length in {h[0] for h in held}:
                        ready[length] = tuple(np.concatenate(x) for x in zip(*(h[1:] for h in held if h[0] == length)))
                    held = []
                for length, (queries, q) in by_length(numbers, vectors).items():
                    if length in ready:
                        yield from _bounded(queries, q, *ready[length], k, width)


def _bounded(queries: np.ndarray, q: np.ndarray, rows: np.ndarray, cell: np.ndarray, apart: np.ndarray, k: int, width: int):
    """Scans cells in slices. Each slice raises the kth lower bound that later slices must reach."""
    norms = np.sqrt((q ** 2).sum(axis=1))[:, None]
    kth, kept = np.full((len(q), k), -np.inf), []
    for at in range(0, len(rows), 4096):
        middle = cell[at:at + 4096].astype(np.float64) * width + (width - 1) / 2
        score, slack = q @ middle.T, norms * apart[None, at:at + 4096] + 1e-6
        own = queries[:, None] == rows[None, at:at + 4096]
        low = np.where(own, -np.inf, score - slack)
        kth = -np.partition(-np.hstack([kth, low]), k - 1, axis=1)[:, :k]
        i, j = np.nonzero((score + slack >= kth.min(axis=1)[:, None]) & ~own)
        kept.append((i, rows[at + j], low[i, j], (score + slack)[i, j]))
    i, row, low, high = (np.concatenate(x) for x in zip(*kept))
    may = high >= kth.min(axis=1)[i]
    yield pa.RecordBatch.from_arrays([pa.array(x[may]) for x in (queries[i], row, low, high)], ["query", "vector", "low", "high"])


def run_top_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    found = top_matches(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))
    return found.select(F.col("query_id").cast("long"), "rank", F.col("vec_id").cast("long"), "score")
