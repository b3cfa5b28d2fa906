"""Random forests for tables of any size.

The upper splits of a tree come from sums over all its rows, one Spark job per
level for all trees.  As soon as a node has no more than :data:`ROWS_IN_TASK`
rows, these rows meet in one task, which grows the rest of the tree at once.  The
rows to score go the same way, so that deep trees, which grow with the training
rows, are neither sent anywhere nor held by the Spark driver.

As in MLlib's forests, a tree takes each row a Poisson number of times, a node
looks at the square root of the number of features, and the Gini impurity decides.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .boosted_trees import PARTS, SAMPLED_ROWS, UNIT, draw, equal_parts

ROWS_IN_TASK = 50_000
#: Chances that a row is taken at most 0, 1, 2, ... times.
TIMES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def thresholds(table: DataFrame) -> list[np.ndarray]:
    """Thresholds that split the values of each feature in ``numbers`` into about equal parts."""
    share = SAMPLED_ROWS / max(table.count(), 1)
    drawn = F.pmod(F.xxhash64(F.lit(11), "row_key"), F.lit(1 << 30)) < share * (1 << 30)
    sample = np.array([r["numbers"] for r in table.where(drawn).select("numbers").collect()], dtype=float)
    if not len(sample):
        raise ValueError("no rows to fit a forest to")
    return [equal_parts(values) for values in np.sort(sample, axis=0).T]


def in_parts(table: DataFrame, cuts: list[np.ndarray], *kept: str) -> DataFrame:
    """``kept`` columns and, as ``parts``, one byte per feature: how many of its thresholds the row exceeds."""
    def counted(batches):
        for batch in batches:
            numbers = batch.column("numbers").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(cuts))
            if np.isnan(numbers).any():
                raise ValueError("a feature has no value")
            parts = np.stack([np.searchsorted(c, numbers[:, f], side="left") for f, c in enumerate(cuts)], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array([p.tobytes() for p in parts], pa.binary())],
                                             [*kept, "parts"])

    columns = table.select(*kept, "numbers")
    return columns.mapInArrow(counted, ", ".join([*(f"`{k}` {columns.schema[k].dataType.simpleString()}" for k in kept), "parts binary"]))


def _parts(batch: pa.RecordBatch, n_features: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("parts").to_pylist()), dtype=np.uint8).reshape(-1, n_features)


@dataclass(frozen=True)
class Top:
    """The upper splits of a tree.  Node ``i`` has the children ``2i + 1`` and ``2i + 2``; rows above ``cuts`` go to the latter.

    ``leaves`` has the share of forged rows in the nodes that can't be split.
    """
    nodes: list[int] = field(default_factory=list)
    features: list[int] = field(default_factory=list)
    cuts: list[int] = field(default_factory=list)
    leaves: dict[int, float] = field(default_factory=dict)

    def node(self, parts: np.ndarray) -> np.ndarray:
        """The node that each row comes to."""
        at = np.zeros(len(parts), dtype=np.int64)
        if not self.nodes:
            return at
        nodes, features, cuts = (np.array(x) for x in (self.nodes, self.features, self.cuts))  # nodes ascend
        moving = np.arange(len(parts))
        while len(moving):
            i = np.minimum(np.searchsorted(nodes, at[moving]), len(nodes) - 1)
            inner = nodes[i] == at[moving]
            moving, i = moving[inner], i[inner]
            at[moving] = 2 * at[moving] + 1 + (parts[moving, features[i]] > cuts[i])
        return at


def _looked_at(nodes: np.ndarray, n_features: int, tree: int, seed: int) -> np.ndarray:
    """The features that each node may split by."""
    keys = nodes.astype(np.uint64)[:, None] * np.uint64(n_features) + np.arange(n_features, dtype=np.uint64)
    return np.argsort(draw(keys, tree, seed + 1), axis=1)[:, :math.ceil(math.sqrt(n_features))]


def _purity(sums: np.ndarray) -> np.ndarray:
    weight = sums.sum(axis=-1)
    return np.divide((sums ** 2).sum(axis=-1), weight, out=np.zeros_like(weight), where=weight > 0)


def best_cuts(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node the part after which to cut and the impurity this takes away, 0 if no cut does; ``sums``: weight by node, part, label."""
    below = np.cumsum(sums, axis=1)
    whole, below = below[:, -1:], below[:, :-1]
    gain = _purity(below) + _purity(whole - below) - _purity(whole)
    cut = np.argmax(gain, axis=1)
    most = gain[np.arange(len(cut)), cut]
    return cut, np.where(most > 1e-9 * whole[:, 0].sum(axis=-1), most, 0.0)


def _taken(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    return np.searchsorted(TIMES, draw(keys.astype(np.int64).view(np.uint64), tree, seed), side="right")


def grow(parts: np.ndarray, labels: np.ndarray, weights: np.ndarray, scored: np.ndarray, root: int, tree: int, seed: int,
         depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Grow a tree below ``root``: the share of forged rows in the leaf of each ``scored`` row, and the impurity each feature took away."""
    n_features = parts.shape[1]
    nodes, at = np.array([root]), np.zeros(len(parts), dtype=np.int64)
    shares, gains = np.zeros(len(scored)), np.zeros(n_features)
    moving, where = np.arange(len(scored)), np.zeros(len(scored), dtype=np.int64)
    for level in range((root + 1).bit_length() - 1, depth + 1):
        n = len(nodes)
        feature, cut, gain = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), np.zeros(n)
        for tried in _looked_at(nodes, n_features, tree, seed).T if level < depth else ():
            place = (at * PARTS + parts[np.arange(len(at)), tried[at]]) * 2 + labels
            found, most = best_cuts(np.bincount(place, weights, n * PARTS * 2).reshape(n, PARTS, 2))
            better = most > gain
            feature[better], cut[better], gain[better] = tried[better], found[better], most[better]
        split, total = gain > 0, np.bincount(2 * at + labels, weights, 2 * n).reshape(n, 2)
        share = np.divide(total[:, 1], total.sum(axis=1), out=np.zeros(n), where=total.sum(axis=1) > 0)
        ended = ~split[where]
        shares[moving[ended]] = share[where[ended]]
        if not split.any():
            break
        gains += np.bincount(feature, gain, n_features)
        place, inner = np.cumsum(split) - 1, split[at]
        parts, labels, weights, at = parts[inner], labels[inner], weights[inner], at[inner]
        at = 2 * place[at] + (parts[np.arange(len(at)), feature[at]] > cut[at])
        moving, where = moving[~ended], where[~ended]
        where = 2 * place[where] + (scored[moving, feature[where]] > cut[where])
        nodes = (2 * nodes[split][:, None] + np.array([1, 2])).ravel()
    return shares, gains


@dataclass(frozen=True)
class Forest:
    """The upper splits of ``getNumTrees`` trees, with the training rows from which the rest is grown when needed."""
    getNumTrees: int
    train: DataFrame
    cuts: list[np.ndarray]
    tops: list[Top]
    top_gains: np.ndarray
    seed: int
    depth: int

    def _training_rows(self) -> DataFrame:
        """The rows of each node that is still to be grown."""
        tops, seed, n_features = self.tops, self.seed, len(self.cuts)

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = _parts(batch, n_features)
                keys, labels, weights = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row_key", "is_forged", "weight"))
                for tree, top in enumerate(tops):
                    times, at = _taken(keys, tree, seed), top.node(parts)
                    yield _by_node(tree, np.where(times > 0, at, -1), top, parts, labels.astype(np.int8), weights * times)

        return self.train.mapInArrow(dealt, "tree int, node bigint, rows binary")

    def votes(self, rows: DataFrame, key: str) -> DataFrame:
        """``key`` and ``votes``, the sum over all trees of the share of forged rows in its leaf, for ``rows`` with ``numbers``."""
        tops, seed, depth, n_features = self.tops, self.seed, self.depth, len(self.cuts)
        scored = in_parts(rows, self.cuts, key)

        def dealt(batches):
            for batch in batches:
                parts, keys = _parts(batch, n_features), batch.column(key).to_numpy(zero_copy_only=False)
                for tree, top in enumerate(tops):
                    yield _by_node(tree, top.node(parts), top, parts, keys)

        def at_leaves(batches):
            for batch in batches:
                parts, votes = _parts(batch, n_features), np.zeros(batch.num_rows)
                for top in tops:
                    if top.leaves:
                        leaves = sorted(top.leaves)
                        at = top.node(parts)
                        i = np.minimum(np.searchsorted(leaves, at), len(leaves) - 1)
                        votes += np.where(np.array(leaves)[i] == at, np.array([top.leaves[x] for x in leaves])[i], 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(votes)], [key, "votes"])

        def grown(group, train, others):
            if not others.num_rows:
                return pa.table({key: pa.array([], pa.int64()), "votes": pa.array([], pa.float64())})
            parts, keys = _joined(others)
            if not train.num_rows:  # a tree may take none of very few rows
                return pa.table({key: keys, "votes": np.zeros(len(keys))})
            tree, node = (x.as_py() for x in group)
            return pa.table({key: keys, "votes": grow(*_joined(train), parts, node, tree, seed, depth)[0]})

        schema = f"`{key}` bigint, votes double"
        pairs = self._training_rows().groupBy("tree", "node").cogroup(
            scored.mapInArrow(dealt, "tree int, node bigint, rows binary").groupBy("tree", "node"))
        return pairs.applyInArrow(grown, schema).unionByName(scored.mapInArrow(at_leaves, schema)).groupBy(key).agg(
            F.sum("votes").alias("votes"))

    def importances(self) -> np.ndarray:
        """The share of each feature in the impurity that splits take away, as a mean over the trees."""
        seed, depth, n_features = self.seed, self.depth, len(self.cuts)

        def grown(group, train):
            tree, node = (x.as_py() for x in group)
            gains = grow(*_joined(train), np.zeros((0, n_features), dtype=np.uint8), node, tree, seed, depth)[1]
            return pa.table({"tree": pa.array([tree] * n_features, pa.int32()), "feature": pa.array(range(n_features), pa.int32()), "gain": gains})

        gains = self.top_gains.copy()
        for r in self._training_rows().groupBy("tree", "node").applyInArrow(grown, "tree int, feature int, gain double").groupBy(
                "tree", "feature").agg(F.sum("gain").alias("gain")).collect():
            gains[r["tree"], r["feature"]] += r["gain"]
        whole = gains.sum(axis=1, keepdims=True)
        return np.divide(gains, whole, out=np.zeros_like(gains), where=whole > 0).mean(axis=0)


def _by_node(tree: int, at: np.ndarray, top: Top, *columns: np.ndarray) -> pa.RecordBatch:
    """The rows of each node that isn't a leaf, packed; rows at -1 are left out."""
    order = np.argsort(at, kind="stable")
    nodes, starts = np.unique(at[order], return_index=True)
    found = [(int(node), pickle.dumps([c[chosen] for c in columns])) for node, chosen in zip(nodes, np.split(order, starts[1:]))
             if node >= 0 and node not in top.leaves]
    return pa.RecordBatch.from_arrays([pa.array([tree] * len(found), pa.int32()), pa.array([n for n, _ in found], pa.int64()),
                                       pa.array([rows for _, rows in found], pa.binary())], ["tree", "node", "rows"])


def _joined(pieces: pa.Table) -> list[np.ndarray]:
    return [np.concatenate(c) for c in zip(*(pickle.loads(p) for p in pieces.column("rows").to_pylist()))]


def fit(train: DataFrame, cuts: list[np.ndarray], trees: int, seed: int, depth: int = 30) -> Forest:
    """A forest for ``train``: ``row_key``, ``parts``, ``is_forged`` and ``weight``, read several times."""
    n_features = len(cuts)
    tops, gains = [Top() for _ in range(trees)], np.zeros((trees, n_features))
    wanted = {tree: [0] for tree in range(trees)} if train.count() > ROWS_IN_TASK else {}

    def summed(batches):
        sums = {}
        for batch in batches:
            parts = _parts(batch, n_features)
            keys, labels, weights = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row_key", "is_forged", "weight"))
            for tree, nodes in wanted.items():
                times, at = _taken(keys, tree, seed), tops[tree].node(parts)
                for node, features in zip(nodes, _looked_at(np.array(nodes), n_features, tree, seed)):
                    own = np.flatnonzero((at == node) & (times > 0))
                    places = [2 * parts[own, f].astype(np.int64) + labels[own] for f in features]
                    sums[tree, node] = sums.get((tree, node), 0) + np.array(
                        [[np.bincount(p, w, 2 * PARTS) for p in places] for w in (weights[own] * times[own], np.ones(len(own)))])
        yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in sums], pa.int32()), pa.array([n for _, n in sums], pa.int64()),
                                          pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["tree", "node", "sums"])

    def chosen(group, pieces):
        tree, node = (x.as_py() for x in group)
        weight, rows = sum(np.frombuffer(p) for p in pieces.column("sums").to_pylist()).reshape(2, -1, PARTS, 2)
        cut, gain = best_cuts(weight)
        i = int(np.argmax(gain))
        below = rows[i, :cut[i] + 1].sum()
        total = weight[i].sum(axis=0)
        found = {"tree": tree, "node": node, "feature": int(_looked_at(np.array([node]), n_features, tree, seed)[0, i]), "cut": int(cut[i]),
                 "gain": float(gain[i]), "share": float(total[1] / max(total.sum(), 1e-9)), "below": int(below), "above": int(rows[i].sum() - below)}
        return pa.table({k: [v] for k, v in found.items()}).cast(pa.schema(
            [("tree", pa.int32()), ("node", pa.int64()), ("feature", pa.int32()), ("cut", pa.int32()), ("gain", pa.float64()),
             ("share", pa.float64()), ("below", pa.int64()), ("above", pa.int64())]))

    level = 0
    while wanted and level < depth:
        found = train.mapInArrow(summed, "tree int, node bigint, sums binary").groupBy("tree", "node").applyInArrow(
            chosen, "tree int, node bigint, feature int, cut int, gain double, share double, below bigint, above bigint").collect()
        wanted, level = defaultdict(list), level + 1
        for r in sorted(found, key=lambda r: (r["tree"], r["node"])):
            top = tops[r["tree"]]
            if not r["gain"]:
                top.leaves[r["node"]] = r["share"]
                continue
            gains[r["tree"], r["feature"]] += r["gain"]
            for to, x in ((top.nodes, "node"), (top.features, "feature"), (top.cuts, "cut")):
                to.append(r[x])
            wanted[r["tree"]] += [2 * r["node"] + 1 + side for side, n in enumerate((r["below"], r["above"])) if n > ROWS_IN_TASK]
        wanted = {tree: nodes for tree, nodes in wanted.items() if nodes}
    return Forest(trees, train, cuts, tops, gains, seed, depth)


def training_table(table: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """What :func:`fit` needs, from ``row_key``, ``numbers``, ``is_forged`` and ``weight``."""
    cuts = thresholds(table)
    # Weights are multiples of 1 / UNIT, which makes their sums exact in any order.
    exact = table.withColumns({"weight": F.round(F.col("weight") * UNIT) / UNIT, "is_forged": F.col("is_forged").cast("int")})
    return checkpointed(in_parts(exact, cuts, "row_key", "is_forged", "weight")), cuts
