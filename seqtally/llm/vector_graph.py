"""Nearest vectors by cosine, from a pruned neighbour graph over each shard."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqtally.sources.storage import stored


class Graph:
    """A directed graph over unit vectors in which greedy steps lead towards any query.

    Vectors enter in batches. A beam search in the graph so far proposes their
    neighbours; of these, the nearest is kept and all that lie nearer to it
    than the vector does, by the factor `slack`, are dropped, and so on. Kept edges
    get a way back under the same rule.
    """

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray | None = None, degree: int = 32, beam: int = 64, slack: float = 1.2, seed: int = 3):
        self.x, n = vectors.astype(np.float32), len(vectors)
        draw = np.random.default_rng(seed)
        self.entries = draw.permutation(n)[:16]
        self.edges = np.full((n, degree), -1, dtype=np.int32) if neighbours is None else neighbours
        if neighbours is not None:
            return
        self.slack = slack**2
        order = np.concatenate([self.entries, np.setdiff1d(draw.permutation(n), self.entries, assume_unique=True)])
        done = len(self.entries)
        self._connect(self.entries, np.tile(self.entries, (done, 1)))
        while done < n:
            new = order[done:done + min(256, done)]
            found, _ = self.search(self.x[new], beam, beam)
            self._connect(new, found)
            done += len(new)

    def _connect(self, new: np.ndarray, found: np.ndarray) -> None:
        self.edges[new] = self._pruned(new, found)
        to, back = self.edges[new].ravel(), np.repeat(new, self.edges.shape[1])
        back, to = back[to >= 0], to[to >= 0]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        ends, first, count = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, count)
        more = np.full((len(ends), count.max(initial=1)), -1, dtype=np.int32)
        more[np.repeat(np.arange(len(ends)), count), place] = back
        for at in range(0, len(ends), 256):
            e = ends[at:at + 256]
            self.edges[e] = self._pruned(e, np.hstack([self.edges[e], more[at:at + 256]]))

    def _pruned(self, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
        vectors = self.x[found]
        far = 2 - 2 * np.einsum("qcd,qd->qc", vectors, self.x[nodes])
        far[(found < 0) | (found == nodes[:, None])] = np.inf
        kept, rows = np.full((len(nodes), self.edges.shape[1]), -1, dtype=np.int32), np.arange(len(nodes))
        alive = far.copy()
        for k in range(kept.shape[1]):
            best = alive.argmin(1)
            some = np.isfinite(alive[rows, best])
            if not some.any():
                break
            kept[some, k] = found[rows, best][some]
            between = 2 - 2 * np.einsum("qcd,qd->qc", vectors, vectors[rows, best])
            alive[self.slack * between <= far] = np.inf
            alive[rows, best] = np.inf
        return kept

    def search(self, queries: np.ndarray, count: int, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The `count` nearest nodes that a beam search finds for each query (-1 for none), and their cosines."""
        q, rows = queries.astype(np.float32), np.arange(len(queries))[:, None]
        seen = np.zeros((len(q), len(self.x) + 1), dtype=bool)
        nodes = np.tile(self.entries, (len(q), 1))
        seen[rows, nodes] = True
        near = q @ self.x[self.entries].T
        open_ = np.ones_like(nodes, dtype=bool)
        while True:
            best = np.argsort(np.where(open_, -near, np.inf), axis=1)[:, :width]
            going = open_[rows, best]
            if not going.any():
                break
            open_[rows, best] = False
            ahead = np.where(going[:, :, None], self.edges[nodes[rows, best]], -1).reshape(len(q), -1)
            ahead[seen[rows, ahead]] = -1
            ahead.sort(axis=1)
            ahead[:, 1:][ahead[:, 1:] == ahead[:, :-1]] = -1
            seen[rows, ahead] = True
            seen[:, -1] = False
            cosines = np.where(ahead >= 0, np.einsum("qcd,qd->qc", self.x[ahead], q), -np.inf)
            nodes, near, open_ = (np.hstack(x) for x in ((nodes, ahead), (near, cosines), (open_, ahead >= 0)))
            if nodes.shape[1] > beam:
                top = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
                nodes, near, open_ = nodes[rows, top], near[rows, top], open_[rows, top]
        top = np.argsort(-near, axis=1)[:, :count]
        return np.where(np.isfinite(near[rows, top]), nodes[rows, top], -1), near[rows, top]


def unit(x: np.ndarray) -> np.ndarray:
    """Rows of length 1; scaled by their largest component first, so that squares neither overflow nor vanish."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, query_rows: int = 4096, beam: int = 96, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest other vectors by cosine, ties to the smaller id.

    Vectors are dealt by id over shards of about `shard_rows`, each with a
    graph of its own; every block of queries searches every shard. Equal
    vectors stand in the graphs once and are told apart afterwards. The search
    is approximate; scores are exact. Vectors that are null, zero, or hold null
    or non-finite components take no part, nor do rows with a null id; those
    of another length than most are not allowed. Repeated rows count once, other columns play no
    part, and fewer than k candidates give fewer rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col(embedding).cast("array<double>")
        wrong = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        return df.select(F.col(vec_id).alias("id"), x.alias("vector")).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~wrong & F.exists(x, lambda v: v != 0))

    same = Window.partitionBy("vector")
    ranked = usable(vectors).withColumn("copy", F.dense_rank().over(same.orderBy("id"))).where(F.col("copy") <= k + 1)
    table = stored(ranked.withColumn("first", F.min("id").over(same)).distinct())
    single = table.where("copy = 1")
    count = single.count()
    asked = usable(queries).distinct()
    shards, blocks = max(1, math.ceil(count / shard_rows)), max(1, math.ceil(asked.count() / query_rows))

    def build(key, rows):
        import pandas as pd

        x = np.array(rows["vector"].tolist())
        graph = Graph(unit(x))
        return pd.DataFrame({"shard": [key[0]], "ids": [rows["id"].tolist()], "vectors": [x.tobytes()], "edges": [graph.edges.tobytes()]})

    kind = table.schema["id"].dataType.simpleString()
    sharded = single.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    graphs = stored(sharded.groupBy("shard").applyInPandas(build, f"shard long, ids array<{kind}>, vectors binary, edges binary"))

    def search(graph, wanted):
        import pandas as pd

        if not len(graph) or not len(wanted):
            return pd.DataFrame({"query_id": [], "first": [], "score": []})
        g, ids = graph.iloc[0], np.array(graph["ids"].iloc[0])
        x = np.frombuffer(g["vectors"]).reshape(len(ids), -1)
        units = unit(x)
        edges = np.frombuffer(g["edges"], dtype=np.int32).reshape(len(ids), -1)
        net, out = Graph(units, edges), []
        for at in range(0, len(wanted), 256):
            some = wanted.iloc[at:at + 256]
            q = unit(np.array(some["vector"].tolist()))
            found, _ = net.search(q, k + 1, beam)
            score = np.einsum("qcd,qd->qc", units[found], q)
            row, column = np.nonzero(found >= 0)
            out.append(pd.DataFrame({"query_id": some["id"].to_numpy()[row], "first": ids[found[row, column]], "score": score[row, column]}))
        return pd.concat(out)

    left = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block")
    right = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).groupBy("shard", "block")
    hits = left.cogroup(right).applyInPandas(search, f"query_id {kind}, first {kind}, score double")
    near = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.join(table.select("first", F.col("id").alias("vec_id")), "first")
        .where("vec_id != query_id")
        .select("query_id", F.row_number().over(near).alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
