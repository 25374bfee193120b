"""Near duplicates among vectors, found by walking a flat graph.

Vectors of a label are dealt into shards around pivots, each into its nearest
few, so that shards overlap. In every shard each vector gets edges to near
vectors that lie in different directions (robust pruning), and the edges from
all its shards are joined. Searches start at a shard's medoid, walk greedily to
the query's surroundings and go on from every vector in range until no new one
turns up. What they find is checked in double precision. An audit compares a
sample of vectors with all others and, if links are missing, everything is done
again with more overlap.

Equal vectors are one node. Links are counted where they are found and never
become rows; only one link from each node to its group's first leaves a shard.
A shard too large for one task is cut into blocks, and every pair of its blocks
is a tile with a graph of its own, so that even a very large group of near
copies is counted in full.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.llm.components import connected_components
from hearthmap.session import run_folder

log = logging.getLogger(__name__)

#: Vectors for each pivot, and the most pivots; they are learned from ``SAMPLE`` vectors for each.
PIVOT_VECTORS = 512
MAX_PIVOTS = 1024
SAMPLE = 16

#: Vectors in a block; a tile has two at most.
BLOCK = 2048

#: Candidates for a node's edges, edges kept, and how much nearer another neighbour must be to replace one.
CANDIDATES = 64
EDGES = 24
SLACK = 1.2

#: Nodes that a greedy search keeps in view, and queries that search together.
BEAM = 32
QUERIES = 256

#: Vectors audited, and the share of their links that must be found.
AUDITED = 1000
RECALL = 0.99

PLACE = ["label", "length", "shard", "low", "high"]


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    # first by the largest number, so that squares neither overflow nor vanish
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_edges(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each vector: the nearest, less those that another neighbour is much nearer to."""
    size = len(vectors)
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    count = min(CANDIDATES, size - 1)
    if count < 1:
        return [np.empty(0, np.int64)] * size
    to = np.argpartition(-near, count - 1, axis=1)[:, :count]
    to = np.take_along_axis(to, np.argsort(-np.take_along_axis(near, to, 1), axis=1), 1)
    gap = 1 - np.take_along_axis(near, to, 1)
    open_, kept = np.ones(to.shape, bool), np.zeros(to.shape, bool)
    rows = np.arange(size)
    for _ in range(EDGES):
        first = open_.argmax(axis=1)
        some = open_[rows, first]
        kept[rows[some], first[some]] = True
        open_[rows, first] = False
        open_ &= SLACK**2 * (1 - near[to[rows, first][:, None], to]) > gap
    return [t[k] for t, k in zip(to, kept, strict=True)]


def walk(vectors: np.ndarray, edges: list[np.ndarray], queries: np.ndarray, in_range: float) -> np.ndarray:
    """Which vectors each of ``queries`` finds in range, as a table of queries by vectors."""
    size, rows = len(vectors), np.arange(len(queries))
    degree = np.array([len(e) for e in edges])
    first = np.cumsum(degree) - degree
    ends = np.concatenate([*edges, np.empty(0, np.int64)]).astype(np.int64)
    asked = vectors[queries]
    seen, found = np.zeros((len(queries), size), bool), np.zeros((len(queries), size), bool)

    # greedy: go on from the nearest node in view until all in view were visited
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    view = np.full((len(queries), BEAM), medoid)
    score = np.full((len(queries), BEAM), -np.inf)
    score[:, 0] = asked @ vectors[medoid]
    visited = ~np.isfinite(score)
    seen[:, medoid] = True
    while not visited.all():
        best = np.where(visited, -np.inf, score).argmax(axis=1)
        going = ~visited[rows, best]
        visited[rows, best] = True
        here = view[rows, best]
        widest = int(degree[here[going]].max())
        at = np.arange(widest)
        real = going[:, None] & (at < degree[here][:, None])
        to = ends[np.where(real, first[here][:, None] + at, 0)] if len(ends) else np.zeros(real.shape, np.int64)
        real &= ~seen[rows[:, None], to]
        seen[np.nonzero(real)[0], to[real]] = True
        new = np.where(real, np.einsum("qek,qk->qe", vectors[to], asked), -np.inf)
        view, score = np.hstack([view, to]), np.hstack([score, new])
        visited = np.hstack([visited, ~real])
        top = np.argpartition(-score, BEAM - 1, axis=1)[:, :BEAM]
        view, score, visited = (np.take_along_axis(x, top, 1) for x in (view, score, visited))

    # widen: go on from everything in range, the query's own node included
    found[np.nonzero(score >= in_range)[0], view[score >= in_range]] = True
    found[rows, queries] = True
    seen = found.copy()
    query, node = np.nonzero(found)
    while len(query):
        fresh = []
        for some in batched(range(len(query)), 1 << 15):
            q, n = query[some[0] : some[-1] + 1], node[some[0] : some[-1] + 1]
            many = degree[n]
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            q, to = np.repeat(q, many), ends[np.repeat(first[n], many) + step]
            code = np.unique((q * size + to)[~seen[q, to]])
            q, to = np.divmod(code, size)
            seen[q, to] = True
            near = np.einsum("nk,nk->n", asked[q], vectors[to]) >= in_range
            fresh.append((q[near], to[near]))
        query, node = (np.concatenate(x) for x in zip(*fresh, strict=True))
        found[query, node] = True
    return found


def groups_of(linked: np.ndarray) -> np.ndarray:
    """The first member of each node's group in a table of links."""
    group = np.full(len(linked), -1)
    for start in range(len(linked)):
        reached = np.array([start]) if group[start] < 0 else np.empty(0, np.int64)
        while len(reached):
            group[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (group < 0))
    return group


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each vector.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors are linked if
    their labels are equal and their cosine is at least ``min_cosine``.
    ``component_id`` is the smallest ``vec_id`` that links lead to, and the vector
    that has it is kept. Vectors that are NULL, empty or zero, or hold a NULL or
    non-finite number, and those without a label have no links; vectors of
    different lengths are not compared. Repeated rows are linked to each other;
    rows without ``vec_id`` are linked but never name a group nor are kept.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector-graph")
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    nodes = rows.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    nodes.select(F.monotonically_increasing_id().alias("node"), F.size("embedding").alias("length"), "*").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    for overlap in (3, 6, 12):
        _search(nodes, min_cosine, overlap, f"{folder}/overlap={overlap}")
        found = spark.read.parquet(f"{folder}/overlap={overlap}/links")
        share = recall(nodes, found, min_cosine)
        log.info("%.4f of the links found with %d shards for each vector", share, overlap)
        if share >= RECALL:
            break

    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).select("node", F.col("root"))
    grouped = nodes.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "root").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    linked = rows.where(sound).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def recall(nodes: DataFrame, found: DataFrame, min_cosine: float) -> float:
    """The share of links found, on average over a sample of nodes that were compared with all others."""
    drawn = nodes.orderBy(F.xxhash64("node")).limit(AUDITED)
    sample = drawn.join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").na.fill(0).toPandas()

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part in batch.groupby(["label", "length"]):
                asked = sample[(sample["label"] == key[0]) & (sample["length"] == key[1])]
                if len(asked):
                    near = unit(asked["embedding"]) @ unit(part["embedding"]).T >= min_cosine
                    near &= asked["node"].to_numpy()[:, None] != part["node"].to_numpy()
                    yield pd.DataFrame({"node": asked["node"], "n": near @ part["copies"].to_numpy()})

    exact = nodes.mapInPandas(compared, "node long, n long").groupBy("node").agg(F.sum("n").alias("exact")).where("exact > 0").toPandas()
    both = exact.merge(sample, on="node")
    return float((both["n"] / both["exact"]).mean()) if len(both) else 1.0


def _pivots(nodes: DataFrame) -> dict[tuple, np.ndarray]:
    """Centres of each label's vectors, as many as its share of the sample asks for."""
    size = nodes.count()
    wanted = min(size // PIVOT_VECTORS, MAX_PIVOTS)
    sample = nodes.orderBy(F.xxhash64("node", F.lit(1))).limit(wanted * SAMPLE).toPandas()
    pivots = {}
    for key, part in sample.groupby(["label", "length"]):
        if (count := round(len(part) / SAMPLE)) > 1:
            vectors = unit(part["embedding"])
            centres = vectors[:count]
            for _ in range(8):
                nearest = (vectors @ centres.T).argmax(axis=1)
                sums = np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(count)])
                centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
            pivots[key] = centres.astype(np.float32)
    return pivots


def _search(nodes: DataFrame, min_cosine: float, overlap: int, folder: str) -> None:
    """Write the links of each node to ``folder``: their number ``n`` and a ``root`` that they lead to."""
    spark = nodes.sparkSession
    pivots = _pivots(nodes)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part in batch.groupby(["label", "length"]):
                if key in pivots:
                    near = unit(part["embedding"]).astype(np.float32) @ pivots[key].T
                    shards = np.sort(np.argsort(-near, axis=1)[:, :overlap], axis=1).tolist()
                else:
                    shards = [[0]] * len(part)
                yield part[["node", "label", "length", "embedding", "copies"]].assign(shards=shards)

    label = nodes.schema["label"].dataType.simpleString()
    schema = f"node long, label {label}, length int, embedding array<double>, copies long, shards array<int>"
    nodes.mapInPandas(dealt, schema).write.parquet(f"{folder}/dealt")
    members = spark.read.parquet(f"{folder}/dealt").withColumn("shard", F.explode("shards"))
    blocks = members.groupBy("label", "length", "shard").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(blocks, ["label", "length", "shard"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    tiles = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = tiles.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")

    def build(tile: pd.DataFrame) -> pd.DataFrame:
        ids = tile["node"].to_numpy()
        edges = pruned_edges(unit(tile["embedding"]).astype(np.float32))
        return pd.DataFrame({"node": ids, "edges": [ids[e] for e in edges]})

    built = tiles.groupBy(*PLACE).applyInPandas(build, "node long, edges array<long>")
    built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")).write.parquet(f"{folder}/edges")

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        ids, exact = tile["node"].to_numpy(), unit(tile["embedding"])
        vectors, size = exact.astype(np.float32), len(tile)
        place = pd.Series(np.arange(size), index=ids)
        edges = [place.reindex(e).dropna().to_numpy(np.int64) for e in tile["edges"]]
        near = np.vstack([walk(vectors, edges, np.arange(k, min(k + QUERIES, size)), min_cosine - 1e-4) for k in range(0, size, QUERIES)])
        a, b = np.nonzero(np.triu(near | near.T, 1))
        sure = np.concatenate([np.einsum("nk,nk->n", exact[a[k : k + 65536]], exact[b[k : k + 65536]]) for k in range(0, len(a) or 1, 65536)]) >= min_cosine
        a, b = a[sure], b[sure]
        linked = np.zeros((size, size), bool)
        linked[a, b] = linked[b, a] = True
        # a link counts in the first shard that both are in, and there in the tile of their blocks
        shards, block = np.array(tile["shards"].to_list()), tile["block"].to_numpy()
        common = (shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2)
        counts = shards[a, common.argmax(axis=1)] == tile["shard"].iat[0]
        if tile["low"].iat[0] != tile["high"].iat[0]:
            counts &= block[a] != block[b]
        copies, n = tile["copies"].to_numpy(), np.zeros(size, np.int64)
        np.add.at(n, a[counts], copies[b[counts]])
        np.add.at(n, b[counts], copies[a[counts]])
        some = linked.any(axis=1)
        return pd.DataFrame({"node": ids[some], "n": n[some], "root": ids[groups_of(linked)[some]]})

    graph = tiles.join(spark.read.parquet(f"{folder}/edges"), "node")
    graph.groupBy(*PLACE).applyInPandas(search, "node long, n long, root long").write.parquet(f"{folder}/links")
