"""Euclidean k-means over market vectors, for many independent problems at once.

A *problem* is one (base key, k, start): the base key groups the points (for
example one scope request; empty for a single table), k is the number of
clusters and each start is one seeding. All problems advance in lockstep, so a
sweep over k = 2..17 or a model per request costs one Spark job per iteration
rather than one job sequence per model.

Each iteration is shaped like Spark ML's own k-means step: tasks read the
cached points, packed into blocks of one base key, compute distances with one
matrix product per problem against the current centres (broadcast, a few
kilobytes per problem) and emit only per-cluster partial sums; Spark merges the partials by (problem, cluster) and only the
centres reach the driver.

Seeding is k-means|| with pseudo-random draws derived from a hash of (seed,
problem, step, point id), so results do not depend on partitioning or row
order. Iterations run until no centre moves (an exact Lloyd fixed point); a fit
that has not settled after ``max_iter`` of them fails. An emptied cluster is
re-seeded with the point farthest from its centre; where points have fewer
distinct places than clusters, the clusters left over go. Clusters are finally
numbered by their smallest member id.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odlens.session import ship_package

DEFAULT_SEED = 2022
# Far above what Lloyd's iterations take in practice; a fit that reaches it fails.
MAX_ITERATIONS = 5_000
_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays."""
    with np.errstate(over="ignore"):
        z = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK
        return z ^ (z >> np.uint64(31))


def uniform_draw(point_hash: np.ndarray, seed: int, problem: int, step: int) -> np.ndarray:
    """Uniform (0, 1) draws, one per point, reproducible from (seed, problem, step, point)."""
    salt = _mix(np.array([(seed * 1_000_003 + problem) * 1_000_033 + step], dtype=np.uint64))[0]
    with np.errstate(over="ignore"):
        h = _mix(point_hash.astype(np.uint64) ^ salt)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


@dataclass
class Problem:
    pid: int
    base: tuple
    k: int
    start: int
    centers: np.ndarray | None = None
    converged: bool = False
    iterations: int = 0
    seconds: float = 0.0
    requested: int = 0


@dataclass
class FitResult:
    """Outcome of one fitted problem: centres in final numbering, sizes and cost."""
    base: tuple
    k: int
    centers: np.ndarray
    sizes: list
    cost: float
    iterations: int
    seconds: float
    converged: bool
    start: int = 0
    min_ids: list = field(default_factory=list)


def _pack_blocks(base_cols):
    """mapInPandas function: points sorted by base key and id to one row per base key and batch."""
    def run(batches):
        for pdf in batches:
            groups = pdf.groupby(base_cols, sort=False, dropna=False) if base_cols else [((), pdf)]
            blocks = [(*base, part["_id"].tolist(), part["_h"].to_numpy(np.int64).tobytes(),
                       np.vstack(part["_vec"].to_list()).astype(np.float64).tobytes()) for base, part in groups if len(part)]
            if blocks:
                yield pd.DataFrame(blocks, columns=[*base_cols, "_ids", "_hashes", "_vecs"])
    return run


def _blocks(pdf: pd.DataFrame, base_cols):
    """Yield (base tuple, ids in ascending order, hashes, matrix) per block of a batch."""
    bases = zip(*[pdf[c].tolist() for c in base_cols]) if base_cols else [()] * len(pdf)
    for base, ids, hashes, vecs in zip(bases, pdf["_ids"], pdf["_hashes"], pdf["_vecs"]):
        yield base, np.asarray(ids, dtype=object), np.frombuffer(hashes, np.uint64), np.frombuffer(vecs).reshape(len(ids), -1)


def nearest_centers(mat: np.ndarray, centers: np.ndarray, budget: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, ties to the lowest index, and its squared distance.

    A matrix product ranks the centres. Where others lie within its rounding error
    of the best, the differences themselves decide. Memory is bounded by ``budget``.
    """
    d = mat.shape[1]
    labels = np.empty(len(mat), dtype=np.int64)
    norms = np.einsum("ij,ij->i", centers, centers)
    slack = 8 * (d + 4) * np.finfo(np.float64).eps
    step = max(1, budget // len(centers))
    for lo in range(0, len(mat), step):
        part = mat[lo:lo + step]
        ranks = norms - 2.0 * (part @ centers.T)
        found = ranks.argmin(axis=1)
        limit = ranks[np.arange(len(part)), found] + slack * (np.einsum("ij,ij->i", part, part) + norms.max())
        close = np.flatnonzero(np.count_nonzero(ranks <= limit[:, None], axis=1) > 1)
        few = max(1, budget // (len(centers) * max(1, d)))
        for at in range(0, len(close), few):
            rows = close[at:at + few]
            diff = part[rows, None, :] - centers[None, :, :]
            found[rows] = np.einsum("ijk,ijk->ij", diff, diff).argmin(axis=1)
        labels[lo:lo + step] = found
    diff = mat - centers[labels]
    return labels, np.einsum("ij,ij->i", diff, diff)


PARTIAL_SCHEMA = ("pid int, cluster int, task int, cnt long, totals array<double>, min_id string, "
                   "far struct<d2: double, id: string, vec: array<double>>")

_SEED_SCHEMA = T.StructType([
    T.StructField("pid", T.IntegerType()), T.StructField("score", T.DoubleType()),
    T.StructField("id", T.StringType()), T.StructField("vec", T.ArrayType(T.DoubleType())),
])


def _lloyd_partials(base_cols, bc):
    """mapInPandas function: per-cluster sums (the cost last), minimum ids and farthest points."""
    def run(batches):
        from pyspark import TaskContext
        table = bc.value
        acc: dict = {}
        for pdf in batches:
            for base, ids, _, mat in _blocks(pdf, base_cols):
                rows = np.arange(len(mat))
                for pid, centers in table.get(base, ()):
                    lab, best = nearest_centers(mat, centers)
                    k = len(centers)
                    counts = np.bincount(lab, minlength=k)
                    totals = np.column_stack([np.bincount(lab, weights=v, minlength=k) for v in (*mat.T, best)])
                    # Of repeated indexes the last one assigned stays: the lowest id, and the highest of the farthest.
                    lowest, farthest, most = np.zeros(k, dtype=int), np.zeros(k, dtype=int), np.full(k, -1.0)
                    lowest[lab[::-1]] = rows[::-1]
                    np.maximum.at(most, lab, best)
                    ends = np.flatnonzero(best == most[lab])
                    farthest[lab[ends]] = ends
                    for c in np.flatnonzero(counts).tolist():
                        n, low, far = int(counts[c]), lowest[c], farthest[c]
                        found = n, totals[c], ids[low], (float(best[far]), ids[far], mat[far])
                        old = acc.get((pid, c))
                        acc[pid, c] = found if old is None else (
                            old[0] + n, old[1] + found[1], min(old[2], found[2]),
                            max(old[3], found[3], key=lambda point: point[:2]))
        task = TaskContext.get().partitionId()
        if acc:
            yield pd.DataFrame([{"pid": pid, "cluster": c, "task": task, "cnt": n, "totals": totals.tolist(),
                                 "min_id": low, "far": {"d2": far[0], "id": far[1], "vec": far[2].tolist()}}
                                for (pid, c), (n, totals, low, far) in acc.items()])
    return run


def merged_partials(partials: DataFrame) -> DataFrame:
    """One row per (problem, cluster). Sums add up in task order, so that runs agree to the last digit."""
    parts = F.array_sort(F.collect_list(F.struct("task", "totals")))
    merged = partials.groupBy("pid", "cluster").agg(
        F.sum("cnt").alias("cnt"), F.min("min_id").alias("min_id"), F.max("far").alias("far"), parts.alias("parts"))
    totals = F.aggregate(F.slice("parts", 2, F.size("parts")), F.col("parts")[0]["totals"],
                         lambda total, part: F.zip_with(total, part["totals"], lambda a, b: a + b))
    return merged.select("pid", "cluster", "cnt", "min_id", "far", totals.alias("totals"))


def _first_points(base_cols, bc, seed: int):
    """mapInPandas function: per problem and batch, the point with the highest draw."""
    def run(batches):
        for pdf in batches:
            out = []
            for base, ids, hashes, mat in _blocks(pdf, base_cols):
                for pid in bc.value.get(base, ()):
                    draw = uniform_draw(hashes, seed, pid, 0)
                    j = int(np.argmax(draw))
                    out.append({"pid": pid, "score": float(draw[j]), "id": ids[j], "vec": mat[j].tolist()})
            if out:
                yield pd.DataFrame(out)
    return run


_COST_SCHEMA = T.StructType([T.StructField("pid", T.IntegerType()), T.StructField("cost", T.DoubleType())])

_SAMPLE_SCHEMA = T.StructType([
    T.StructField("pid", T.IntegerType()), T.StructField("id", T.StringType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
])

_WEIGHT_SCHEMA = T.StructType([
    T.StructField("pid", T.IntegerType()), T.StructField("candidate", T.IntegerType()),
    T.StructField("weight", T.LongType()),
])


def _cost_pass(base_cols, bc):
    """mapInPandas function: per problem, the summed squared distance to its candidates."""
    def run(batches):
        table = bc.value
        acc: dict = {}
        for pdf in batches:
            for base, _, _, mat in _blocks(pdf, base_cols):
                for pid, cands in table.get(base, ()):
                    acc[pid] = acc.get(pid, 0.0) + float(nearest_centers(mat, cands)[1].sum())
        if acc:
            yield pd.DataFrame({"pid": list(acc), "cost": list(acc.values())})
    return run


def _sample_pass(base_cols, bc, seed: int, step: int):
    """mapInPandas function: points drawn with probability min(1, l * D^2 / cost)."""
    def run(batches):
        table = bc.value
        out = []
        for pdf in batches:
            for base, ids, hashes, mat in _blocks(pdf, base_cols):
                for pid, cands, factor in table.get(base, ()):
                    d2 = nearest_centers(mat, cands)[1]
                    u = uniform_draw(hashes, seed, pid, 10_000 + step)
                    pick = np.nonzero((d2 > 0) & (u < factor * d2))[0]
                    for j in pick:
                        out.append({"pid": pid, "id": ids[j], "vec": mat[j].tolist()})
        if out:
            yield pd.DataFrame(out, columns=["pid", "id", "vec"])
    return run


def _weight_pass(base_cols, bc):
    """mapInPandas function: number of points nearest to each candidate."""
    def run(batches):
        table = bc.value
        acc: dict = {}
        for pdf in batches:
            for base, _, _, mat in _blocks(pdf, base_cols):
                for pid, cands in table.get(base, ()):
                    lab, _ = nearest_centers(mat, cands)
                    for c, n in zip(*np.unique(lab, return_counts=True)):
                        acc[(pid, int(c))] = acc.get((pid, int(c)), 0) + int(n)
        if acc:
            yield pd.DataFrame({"pid": [k[0] for k in acc], "candidate": [k[1] for k in acc],
                                "weight": list(acc.values())})
    return run


def local_kmeans_pp(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator,
                    iterations: int = 30) -> np.ndarray:
    """Weighted k-means++ plus a few weighted Lloyd steps over a small candidate set."""
    if len(points) <= k:
        return points.copy()
    centers = [points[rng.choice(len(points), p=weights / weights.sum())]]
    d2 = ((points - centers[0]) ** 2).sum(1)
    while len(centers) < k:
        w = weights * d2
        if w.sum() <= 0:
            break
        c = points[rng.choice(len(points), p=w / w.sum())]
        centers.append(c)
        d2 = np.minimum(d2, ((points - c) ** 2).sum(1))
    centers = np.array(centers)
    for _ in range(iterations):
        lab, _ = nearest_centers(points, centers)
        for c in range(len(centers)):
            m = lab == c
            if m.any():
                centers[c] = np.average(points[m], axis=0, weights=weights[m])
    return centers

def _assign_rows(base_cols, bc, out_cols):
    def run(batches):
        table = bc.value
        for pdf in batches:
            out = []
            for base, ids, _, mat in _blocks(pdf, base_cols):
                for tag, centers in table.get(base, ()):
                    lab, d2 = nearest_centers(mat, centers)
                    frame = pd.DataFrame({"_id": ids, "cluster_kmeans": lab.astype(np.int32),
                                          "distance": np.sqrt(d2), "_tag": tag})
                    for i, c in enumerate(base_cols):
                        frame[c] = base[i]
                    out.append(frame)
            if out:
                yield pd.concat(out, ignore_index=True)[out_cols]
    return run


def prepare_points(points: DataFrame, id_col: str, vec_col: str, base_cols) -> DataFrame:
    """Project points to (base..., _id, _h, _vec); ``_h`` is a 64-bit hash of the id."""
    return points.select(*base_cols, F.col(id_col).cast("string").alias("_id"),
                         F.xxhash64(F.col(id_col).cast("string")).alias("_h"),
                         F.col(vec_col).alias("_vec"))


def distinct_vector_counts(points: DataFrame, vec_col: str, base_cols) -> dict:
    """Number of distinct vectors per base key (k is capped by it)."""
    rows = (points.select(*base_cols, vec_col).distinct().groupBy(*base_cols).count().collect())
    return {tuple(r[c] for c in base_cols): r["count"] for r in rows}


class GroupedKMeans:
    """Lockstep Lloyd's k-means over many problems sharing one cached point table."""

    def __init__(self, points: DataFrame, base_cols=(), seed: int = DEFAULT_SEED,
                 max_iter: int = MAX_ITERATIONS, tol: float = 0.0):
        self.base_cols = list(base_cols)
        # Every iteration rereads the points: keep them packed in executor memory (the
        # lineage behind them is already cut, so a lost block is cheap to rebuild),
        # spread over up to one partition per core with at least ~2,000 points each, or
        # over more where a partition would hold over 250,000.
        self.spark = points.sparkSession
        ship_package(self.spark)
        n = points.count()
        target = max(min(self.spark.sparkContext.defaultParallelism, n // 2000 + 1), n // 250_000 + 1)
        fields = [points.schema[c] for c in self.base_cols] + [
            T.StructField("_ids", T.ArrayType(T.StringType())), T.StructField("_hashes", T.BinaryType()),
            T.StructField("_vecs", T.BinaryType())]
        self.points = (points.repartition(target, "_h").sortWithinPartitions(*self.base_cols, "_id")
                       .mapInPandas(_pack_blocks(self.base_cols), T.StructType(fields)).persist())
        self.seed = seed
        self.max_iter = max_iter
        self.tol = tol

    def _broadcast(self, table):
        return self.spark.sparkContext.broadcast(table)

    def _collect_map(self, fn, schema):
        return self.points.mapInPandas(fn, schema).collect()

    def _seed(self, problems: list[Problem], rounds: int = 2) -> None:
        """k-means|| seeding: a uniform first candidate, ``rounds`` oversampling passes
        drawing about 2k points each, then weighted k-means++ over the candidates."""
        self._seed_first(problems)
        problems = [p for p in problems if p.k]
        cands = {p.pid: p.centers for p in problems}
        for r in range(rounds):
            table: dict = {}
            for p in problems:
                table.setdefault(p.base, []).append((p.pid, cands[p.pid]))
            bc = self._broadcast(table)
            costs: dict = {}
            for row in self._collect_map(_cost_pass(self.base_cols, bc), _COST_SCHEMA):
                costs[row["pid"]] = costs.get(row["pid"], 0.0) + row["cost"]
            bc.unpersist()
            table = {}
            for p in problems:
                if costs.get(p.pid, 0.0) > 0:
                    table.setdefault(p.base, []).append((p.pid, cands[p.pid], 2.0 * p.k / costs[p.pid]))
            if not table:
                break
            bc = self._broadcast(table)
            drawn: dict = {}
            for row in self._collect_map(_sample_pass(self.base_cols, bc, self.seed, r), _SAMPLE_SCHEMA):
                drawn.setdefault(row["pid"], []).append((row["id"], row["vec"]))
            bc.unpersist()
            for pid, rows in drawn.items():
                rows.sort(key=lambda t: t[0].encode("utf-8"))
                cands[pid] = np.vstack([cands[pid]] + [np.asarray(v, dtype=np.float64)[None, :] for _, v in rows])
        table = {}
        for p in problems:
            table.setdefault(p.base, []).append((p.pid, cands[p.pid]))
        bc = self._broadcast(table)
        weights: dict = {}
        for row in self._collect_map(_weight_pass(self.base_cols, bc), _WEIGHT_SCHEMA):
            w = weights.setdefault(row["pid"], np.zeros(len(cands[row["pid"]])))
            w[row["candidate"]] += row["weight"]
        bc.unpersist()
        for p in problems:
            pts, w = cands[p.pid], weights.get(p.pid, np.ones(len(cands[p.pid])))
            keep = w > 0
            rng = np.random.default_rng([self.seed, p.pid])
            centers = local_kmeans_pp(pts[keep], w[keep].astype(float), p.k, rng)
            if len(centers) < p.k:
                # Too few candidates: repeat the last centre; the repeats end up
                # empty and are re-seeded with far points during the iterations.
                centers = np.vstack([centers] + [centers[-1:]] * (p.k - len(centers)))
            p.centers = centers

    def _seed_first(self, problems: list[Problem]) -> None:
        """One point per problem, drawn uniformly; a problem without points gets k = 0."""
        table: dict = {}
        for p in problems:
            table.setdefault(p.base, []).append(p.pid)
        bc = self._broadcast(table)
        draws = self.points.mapInPandas(_first_points(self.base_cols, bc, self.seed), _SEED_SCHEMA)
        best = F.max(F.struct("score", "id", "vec")).alias("best")
        chosen = {r["pid"]: r["best"]["vec"] for r in draws.groupBy("pid").agg(best).collect()}
        bc.unpersist()
        for p in problems:
            if p.pid in chosen:
                p.centers = np.array([chosen[p.pid]], dtype=np.float64)
            else:
                p.k = 0

    def _partials(self, problems: list[Problem]) -> dict:
        """One Lloyd step for all problems: {problem: {cluster: count, mean, cost, min id, farthest point}}.

        Spark merges the tasks' sums; the driver receives one row per (problem, cluster).
        """
        table: dict = {}
        for p in problems:
            table.setdefault(p.base, []).append((p.pid, p.centers))
        bc = self._broadcast(table)
        rows = merged_partials(self.points.mapInPandas(_lloyd_partials(self.base_cols, bc), PARTIAL_SCHEMA)).collect()
        bc.unpersist()
        out: dict = {}
        for r in rows:
            *sums, cost = r["totals"]
            out.setdefault(r["pid"], {})[r["cluster"]] = {
                "cnt": r["cnt"], "mean": np.array(sums) / r["cnt"], "cost": cost, "min_id": r["min_id"],
                "far_d2": r["far"]["d2"], "far_vec": r["far"]["vec"]}
        return out

    def fit(self, specs, n_init: int = 1) -> dict:
        """Fit every (base, k) in ``specs``; returns {(base, k): FitResult} (best start)."""
        problems = []
        for base, k in specs:
            for s in range(n_init):
                problems.append(Problem(pid=len(problems), base=tuple(base), k=int(k), start=s,
                                        requested=int(k)))
        if not problems:
            return {}
        t0 = time.time()
        self._seed(problems)
        seed_time = time.time() - t0
        active = [p for p in problems if p.k > 0]
        it = 0
        last: dict = {}
        while active and it < self.max_iter:
            it += 1
            t = time.time()
            parts = self._partials(active)
            elapsed = time.time() - t
            still = []
            for p in active:
                clusters = parts.get(p.pid, {})
                p.iterations = it
                p.seconds += elapsed / len(active)
                last[p.pid] = clusters
                new = p.centers.copy()
                empty = [c for c in range(p.k) if c not in clusters]
                for c, r in clusters.items():
                    new[c] = np.asarray(r["mean"], dtype=np.float64)
                scale = 1.0 + float(np.max(np.sum(new ** 2, axis=1)))
                if empty:
                    far = sorted(clusters.values(), key=lambda r: -r["far_d2"])
                    if far[0]["far_d2"] <= 1e-24 * scale:
                        # Every point lies on a centre: there are no more distinct places.
                        p.centers, p.k, p.converged = new[sorted(clusters)], len(clusters), True
                        continue
                    for c, r in zip(empty, far):
                        new[c] = np.asarray(r["far_vec"], dtype=np.float64)
                    p.centers = new
                    still.append(p)
                    continue
                shift = float(np.max(np.sum((new - p.centers) ** 2, axis=1))) if p.k else 0.0
                p.centers = new
                if shift <= (self.tol ** 2 + 1e-24) * scale:
                    p.converged = True
                else:
                    still.append(p)
            active = still
        if active:
            raise RuntimeError(f"k-means has not settled after {self.max_iter} iterations for "
                               + ", ".join(f"k = {p.k} {p.base or ''}".strip() for p in active))
        # One more pass so reported centres are exactly the means of the final labels.
        final = [p for p in problems if p.k > 0]
        parts = self._partials(final) if final else {}
        results: dict = {}
        for p in final:
            clusters = parts.get(p.pid, {})
            order = sorted(clusters, key=lambda c: clusters[c]["min_id"].encode("utf-8"))
            centers = np.vstack([np.asarray(clusters[c]["mean"], dtype=np.float64) for c in order])
            sizes = [int(clusters[c]["cnt"]) for c in order]
            cost = float(sum(clusters[c]["cost"] for c in order))
            res = FitResult(base=p.base, k=len(order), centers=centers, sizes=sizes, cost=cost,
                            iterations=p.iterations, seconds=p.seconds + seed_time / len(problems),
                            converged=p.converged, start=p.start,
                            min_ids=[clusters[c]["min_id"] for c in order])
            key = (p.base, p.requested)
            if key not in results or res.cost < results[key].cost:
                results[key] = res
        return results

    def close(self) -> None:
        self.points.unpersist()

    def assign(self, centers_by_base: dict, tag_col: str | None = None) -> DataFrame:
        """Nearest-centre labels: (base..., _id, cluster_kmeans, distance[, tag]).

        ``centers_by_base`` maps a base tuple to a list of (tag, centres) pairs;
        ties go to the lowest cluster index.
        """
        bc = self._broadcast({b: list(v) for b, v in centers_by_base.items()})
        out_cols = self.base_cols + ["_id", "cluster_kmeans", "distance", "_tag"]
        fields = [self.points.schema[c] for c in self.base_cols] + [
            T.StructField("_id", T.StringType()), T.StructField("cluster_kmeans", T.IntegerType()),
            T.StructField("distance", T.DoubleType()), T.StructField("_tag", T.IntegerType())]
        df = self.points.mapInPandas(_assign_rows(self.base_cols, bc, out_cols), T.StructType(fields))
        if tag_col:
            return df.withColumnRenamed("_tag", tag_col)
        return df.drop("_tag")


def nearest_center_expr(vec_col: str, centers) -> tuple:
    """JVM-side (cluster, distance) of the nearest of a few literal centres.

    For labelling any table with one saved model: the centres are inlined as
    literals (k x d doubles) and ties go to the lowest index.
    """
    lits = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in np.asarray(centers)])
    d2 = F.transform(lits, lambda c: F.aggregate(
        F.zip_with(F.col(vec_col), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v))
    best = F.array_min(d2)
    return (F.array_position(d2, best) - 1).cast("int"), F.sqrt(best)
