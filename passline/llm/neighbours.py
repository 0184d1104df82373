"""Near-duplicate vectors by product quantisation: inverted lists, short codes, and an exact check of what they propose."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passline.llm.graph import components
from passline.llm.tables import sampled, stored
from passline.llm.topk import whole_vectors

#: Vectors of a list that one task compares with the list's visitors.
BLOCK = 2048


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The closest centre of each point; some points at a time, so that memory doesn't grow with both."""
    half = (centres ** 2).sum(axis=1) / 2
    return np.concatenate([(points[at:at + 2048] @ centres.T - half).argmax(axis=1) for at in range(0, len(points), 2048)])


def _centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters by Lloyd's rounds; an empty cluster keeps its centre."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Quantiser:
    """Coarse lists of unit vectors, and codes for what a vector's list leaves over. Its size doesn't depend on the data's."""

    lists: np.ndarray  # unit centres
    codes: list[np.ndarray]  # of each part of the components, its code vectors
    parts: np.ndarray  # where the parts begin, and the end

    @classmethod
    def fitted(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = _centres(sample, lists)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        left = sample - centres[_nearest(sample, centres)]
        parts = np.linspace(0, sample.shape[1], min(8, sample.shape[1]) + 1).astype(int)
        return cls(centres, [_centres(left[:, a:b], 256, 4) for a, b in zip(parts, parts[1:])], parts)

    def coded(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes, and the distance from what the codes stand for, of each vector."""
        home = (vectors @ self.lists.T).argmax(axis=1)
        left = vectors - self.lists[home]
        codes, apart = np.empty((len(vectors), len(self.codes)), np.uint8), np.zeros(len(vectors))
        for m, (a, b) in enumerate(zip(self.parts, self.parts[1:])):
            book = self.codes[m]
            codes[:, m] = (left[:, a:b] @ book.T - (book ** 2).sum(axis=1) / 2).argmax(axis=1)
            apart += ((left[:, a:b] - book[codes[:, m]]) ** 2).sum(axis=1)
        return home, codes, np.sqrt(apart)

    def visits(self, vectors: np.ndarray, cosine: float, margin: float) -> np.ndarray:
        """The lists (as a mask) in which each vector looks for others at ``cosine`` or above.

        A vector at that angle in a random direction prefers another list over this one's best only as far as
        the angle shifts their scores. Shifts have a standard deviation known from the centres; ``margin`` is how many of them are allowed for.
        """
        scores = vectors @ self.lists.T
        best = scores.argmax(axis=1)
        between = np.sqrt(np.maximum(2 - 2 * self.lists[best] @ self.lists.T, 0))
        spread = np.sqrt(1 - cosine ** 2) / max(cosine, 1e-6) / np.sqrt(max(vectors.shape[1] - 1, 1))
        return scores[np.arange(len(best)), best][:, None] - scores <= margin * spread * between + 1e-12

    def distances(self, visitors: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances from visitors to coded vectors of a list, as sums of looked-up parts."""
        left, total = visitors - self.lists[home], np.zeros((len(visitors), len(codes)))
        for m, (a, b) in enumerate(zip(self.parts, self.parts[1:])):
            table = ((left[:, None, a:b] - self.codes[m][None]) ** 2).sum(axis=2)
            total += table[:, codes[:, m]]
        return total


def _units(column: pa.Array) -> np.ndarray:
    vectors = np.array(column.to_pylist(), np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def linked_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                   group_col: str = "label", sample_rows: int = 20_000, margin: float = 3.0) -> DataFrame:
    """Links vectors of the same group whose cosine is at least ``cosine``, and the components that links form.

    Returns per row: the id column, ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    reachable) and ``kept`` (whether that is its own). Rows with a null group, and vectors that are null, zero, or hold null or
    non-finite components link with nothing. Vectors of different lengths never link, and each length has an index of its own. Equal
    vectors are one node with a count, so copies cost nothing. No pair below ``cosine`` is ever linked. A pair above it is
    missed only if neither vector visits the other's list, which ``margin`` makes rare.

    Lists and codes are fitted on ``sample_rows`` vectors of each length at most; all vectors are indexed. There is a list for every thousand
    vectors, up to one for five sampled vectors. Long lists are cut
    into blocks, which their visitors compare with in separate tasks.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(vector_col).alias("v"))
    valid = whole_vectors("v") & F.exists("v", lambda x: x != 0) & F.col("group").isNotNull()
    nodes = stored(rows.where(valid).groupBy("group", "v").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
                   .withColumn("node", F.monotonically_increasing_id()), "vector-nodes")
    lengths = {r.length: r["count"] for r in nodes.groupBy(F.size("v").alias("length")).count().collect()}
    if not lengths:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    models = {}
    for length, count in lengths.items():
        sample = _units(sampled(nodes.where(F.size("v") == length), sample_rows, "v").select("v").toArrow().column(0))
        sample = sample[np.lexsort(sample.T)]
        models[length] = Quantiser.fitted(sample, max(1, min(len(sample) // 5, count // 1000)))
    model = vectors.sparkSession.sparkContext.broadcast(models)

    def homes(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                sizes = np.array([len(v) for v in some.column("v")])
                for length in np.unique(sizes).tolist():
                    part = some.filter(pa.array(sizes == length))
                    units, quantiser = _units(part.column("v")), model.value[length]
                    visits = quantiser.visits(units, cosine, margin)
                    yield pa.RecordBatch.from_arrays([
                        part.column("group"), pa.array(np.full(len(units), length)), part.column("node"), part.column("copies"), pa.array([u.tobytes() for u in units]),
                        pa.array((units @ quantiser.lists.T).argmax(axis=1)), pa.array([np.flatnonzero(v) for v in visits], pa.list_(pa.int64())),
                    ], ["group", "length", "node", "copies", "unit", "home", "visits"])

    group_type = nodes.schema["group"].dataType.simpleString()
    homed = stored(nodes.select("group", "node", "copies", "v").mapInArrow(
        homes, f"group {group_type}, length long, node long, copies long, unit binary, home long, visits array<long>"), "vector-lists")
    sizes = homed.groupBy("group", "length", "home").count().select(
        "group", "length", F.col("home").alias("list"), F.expr(f"(count + {BLOCK - 1}) div {BLOCK}").alias("blocks"))
    members = homed.withColumn("list", F.col("home")).join(sizes, ["group", "length", "list"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks"))).withColumn("visitor", F.lit(False))
    visitors = homed.withColumn("list", F.explode("visits")).join(sizes, ["group", "length", "list"]).withColumn(
        "block", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumn("visitor", F.lit(True))
    columns = ["group", "length", "list", "block", "visitor", "node", "copies", "home", "unit"]
    met = (members.select(columns).unionByName(visitors.select(columns))
           .repartition("group", "length", "list", "block").sortWithinPartitions("group", "length", "list", "block", "visitor"))
    found = stored(met.mapInArrow(lambda batches: _compared(batches, model.value, cosine, margin), "a long, b long, links long"), "vector-links")

    links = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    rooted = (nodes.join(components(found.where("b is not null").select("a", "b")), "node", "left").join(links, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    # Stored, so that the join is a stage of its own, in which Spark can split a huge component.
    lowest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "vector-components")
    known = rooted.join(lowest, "root").select(
        "group", "v", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    taking_part = rows.where(valid).join(known, ["group", "v"]).select("id", "n_links", "component_id")
    others = rows.where(~valid).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return taking_part.unionByName(others).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _compared(batches, models: dict[int, Quantiser], cosine: float, margin: float):
    """Links of each block's members with the list's visitors: counts per node, and links that connect the same nodes.

    Rows with ``links`` add to a node's count. Rows with ``b`` are links: one from each visitor to a member and one from each
    member to the first of its set, instead of one for every pair. If only one of two vectors visits the other's list, the
    pair counts for both here; else each counts it as a visitor.
    """
    reach, current, held, members = np.sqrt(2 - 2 * cosine), None, [], None

    def rows(a, b, links):
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(links, pa.int64())], ["a", "b", "links"])

    def finished():
        if members is not None:
            nodes, sets, counted = members["node"], members["set"], members["links"]
            joined = np.flatnonzero(sets != np.arange(len(sets)))
            yield rows(nodes[joined], nodes[sets[joined]], np.zeros(len(joined)))
            yield rows(nodes[counted > 0], [None] * int((counted > 0).sum()), counted[counted > 0])

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            keys = list(zip(*(part.column(c).to_pylist() for c in ("group", "length", "list", "block", "visitor"))))
            cuts = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                some = part.slice(a, b - a)
                node, copies, home = (some.column(c).to_numpy() for c in ("node", "copies", "home"))
                unit = np.frombuffer(b"".join(some.column("unit").to_pylist())).reshape(len(node), -1)
                if keys[a][:4] != current:
                    yield from finished()
                    current, held, members = keys[a][:4], [], None
                    model = models[current[1]]
                if not keys[a][4]:
                    held.append((node, copies, unit))
                    continue
                if not held and members is None:
                    continue
                if held:
                    nodes, counts, units = (np.concatenate(x) for x in zip(*held))
                    _, codes, apart = model.coded(units)
                    members = {"node": nodes, "copies": counts, "unit": units, "codes": codes, "apart": apart, "set": np.arange(len(nodes)),
                               "links": np.zeros(len(nodes), np.int64), "visits": model.visits(units, cosine, margin)}
                    held = []
                may = model.distances(unit, current[2], members["codes"]) <= (reach + members["apart"]) ** 2 + 1e-9
                some_may = may.any(axis=0)
                hit = np.zeros_like(may)
                hit[:, some_may] = may[:, some_may] & (unit @ members["unit"][some_may].T >= cosine)
                hit &= node[:, None] != members["node"][None]
                visitors = np.flatnonzero(hit.any(axis=1))
                if not len(visitors):
                    continue
                one_way = hit & ~members["visits"][:, home].T
                members["links"] += copies @ one_way
                first = hit[visitors].argmax(axis=1)
                yield rows(node[visitors], members["node"][first], hit[visitors] @ members["copies"])
                sets = members["set"]
                for i in visitors:
                    together = np.unique(sets[hit[i]])
                    if len(together) > 1:
                        sets[np.isin(sets, together)] = together[0]
    yield from finished()


def run_embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings that share a label, at a cosine of 0.93 or more."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
