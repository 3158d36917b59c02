"""Blocked user-by-item work: exact top-k scoring, candidate listing and dense grids.

A user-by-item product is never materialised as rows.  Users are hashed into ``Bu``
blocks and items into ``Bi`` blocks; each user row is replicated once per item block
and each item row once per user block, so every (user block, item block) cell meets in
exactly one co-grouped pandas task.  Per-pair side information (pairs to exclude,
ratings to fill in) is routed to the one cell that owns the pair.  A cell holds at most
``block_users x block_items`` scores, whatever the skew of the ratings: a user who rated
a third of all items still contributes at most one block of exclusions per cell.

Scoring is a matrix product per group of similar users and group of similar items (NumPy, Arrow
batches).  It starts with the items that promise most and leaves out groups that can't reach a
user's k best.  Only these k items per user and cell leave the task; a window over at most ``Bi * k`` rows per user
then picks the global top k.  Ties are broken by ascending item id, exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reviewlens.config import default_parallelism, ship_package

# A cell that returns every pair is small.  One that returns only the best k of each user may be large, which saves
# copies of users and items; it is scored for USERS_TOGETHER users and ITEMS_TOGETHER items at a time.
BLOCK_USERS = 2048
BLOCK_ITEMS = 4096
GRID_KEYS = 1024  # users, and items, of a cell that returns the keys of every pair
RANKED_USERS = 131_072
RANKED_ITEMS = 262_144
TASKS_PER_CELL = 4  # most of them stay empty
USERS_TOGETHER = 512
ITEMS_TOGETHER = 512


def block_of(key: Column, n_blocks: int) -> Column:
    """Block number of a key, from a 64-bit hash so that dense and sparse ids spread alike."""
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def choose_blocks(
    spark, n_users: int, n_items: int, block_users: int = BLOCK_USERS, block_items: int = BLOCK_ITEMS
) -> tuple[int, int]:
    """Block counts that bound a cell to block_users x block_items and keep all cores busy."""
    bu = max(1, math.ceil(n_users / block_users))
    bi = max(1, math.ceil(n_items / block_items))
    want = 2 * default_parallelism(spark)
    if bu * bi < want:
        bu = max(bu, min(math.ceil(want / bi), max(1, n_users // 64)))
    return bu, bi


def _replicate(df: DataFrame, n: int, name: str) -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def _left_side(users: DataFrame, pairs: DataFrame | None, bu: int, bi: int, user_t, item_t) -> DataFrame:
    """Users replicated over item blocks, plus per-pair rows (kind 1) in their own cell."""
    u = _replicate(users.withColumn("_ub", block_of(F.col("user"), bu)), bi, "_ib").select(
        "_ub", "_ib", F.lit(0).alias("_kind"), F.col("user").cast(user_t).alias("user"),
        F.lit(None).cast(item_t).alias("item"),
        F.col("features").cast("array<double>").alias("features"), F.lit(None).cast("double").alias("value"),
    )
    if pairs is None:
        return u
    p = pairs.select(
        block_of(F.col("user"), bu).alias("_ub"), block_of(F.col("item"), bi).alias("_ib"),
        F.lit(1).alias("_kind"), F.col("user").cast(user_t).alias("user"), F.col("item").cast(item_t).alias("item"),
        F.lit(None).cast("array<double>").alias("features"),
        (F.col("value") if "value" in pairs.columns else F.lit(None)).cast("double").alias("value"),
    )
    return u.unionByName(p)


def _right_side(items: DataFrame, bu: int, bi: int, user_t, item_t) -> DataFrame:
    solo = F.col("solo_user") if "solo_user" in items.columns else F.lit(None)
    feats = F.col("features") if "features" in items.columns else F.lit(None)
    return _replicate(items.withColumn("_ib", block_of(F.col("item"), bi)), bu, "_ub").select(
        "_ub", "_ib", F.col("item").cast(item_t).alias("item"),
        feats.cast("array<double>").alias("features"), solo.cast(user_t).alias("solo_user"),
    )


def _cell_frames(left: pd.DataFrame, right: pd.DataFrame):
    users = left[left["_kind"] == 0].drop_duplicates("user").sort_values("user", kind="stable")
    pairs = left[left["_kind"] == 1]
    items = right.sort_values("item", kind="stable")
    return users, pairs, items


def _cell_mask(users: pd.DataFrame, pairs: pd.DataFrame, items: pd.DataFrame) -> np.ndarray:
    """True where the (user, item) pair is excluded: a listed pair, or an item rated only by that user."""
    nu, ni = len(users), len(items)
    mask = np.zeros((nu, ni), dtype=bool)
    u_index = pd.Index(users["user"].to_numpy())
    i_index = pd.Index(items["item"].to_numpy())
    if len(pairs):
        r = u_index.get_indexer(pairs["user"].to_numpy())
        c = i_index.get_indexer(pairs["item"].to_numpy())
        ok = (r >= 0) & (c >= 0)
        mask[r[ok], c[ok]] = True
    solo = items["solo_user"].to_numpy()
    if pd.notna(solo).any():
        filled = pd.Series(solo).fillna(-1).astype(users["user"].dtype)
        solo_rows = u_index.get_indexer(filled.to_numpy())
        cols = np.nonzero(solo_rows >= 0)[0]
        mask[solo_rows[cols], cols] = True
    return mask


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column indices of each row's k best columns, best first, ties by lower column.

    Linear per row: ``argpartition`` finds each row's k-th best value; every column above it
    is taken, and columns equal to it fill the remaining places from the left.  Only the
    chosen k entries per row are sorted.
    """
    n_rows, n_cols = scores.shape
    kk = min(k, n_cols)
    kth = -np.partition(-scores, kk - 1, axis=1)[:, kk - 1]
    above = scores > kth[:, None]
    tied = scores == kth[:, None]
    room = kk - above.sum(axis=1)
    chosen = above | (tied & (np.cumsum(tied, axis=1) <= room[:, None]))
    rows, cols = np.nonzero(chosen)
    order = np.lexsort((cols, -scores[rows, cols], rows))
    return rows[order], cols[order]


def _finite(vectors: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The rows with finite features, those as a matrix, and their lengths."""
    matrix = np.stack(vectors["features"].to_numpy()).astype(np.float64)
    lengths = np.sqrt((matrix**2).sum(1))
    known = np.isfinite(lengths)
    return vectors[known], matrix[known], lengths[known]


def _near_together(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """The rows of ``vectors`` in groups of up to ``size`` that lie close together, cut across the widest dimension; each ascending."""
    groups, waiting = [], [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            groups.append(np.sort(rows))
            continue
        own = vectors[rows]
        middle = math.ceil(len(rows) / size / 2) * size
        order = np.argpartition(own[:, np.argmax(own.max(0) - own.min(0))], middle)
        waiting += [rows[order[middle:]], rows[order[:middle]]]
    return groups


def _best_items(
    users: np.ndarray, reach: np.ndarray, slices: list[tuple], excluded: tuple[np.ndarray, np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Items and scores of each user's ``k`` best, best first, ties by lower item; places left over have the score -inf.

    ``slices`` are (first column, longest, items, vectors).  No score exceeds the user's length in ``reach`` times ``longest``: the length
    of the longest vector, or a closer bound for each user.  So a slice is left out for users whose k-th score is above that product.
    ``excluded`` are rows and columns, by ascending column.
    """
    scores, items = np.full((len(users), k), -np.inf), np.zeros((len(users), k), np.int64)
    rows_out, columns_out = excluded
    for first, longest, names, vectors in slices:
        open_rows = np.flatnonzero(scores[:, -1] <= reach * longest * (1 + 1e-9))
        if not len(open_rows):
            continue
        found = users[open_rows] @ vectors.T
        own = slice(*np.searchsorted(columns_out, [first, first + len(names)]))
        at = np.searchsorted(open_rows, rows_out[own])
        still = at < len(open_rows)
        still[still] = open_rows[at[still]] == rows_out[own][still]
        found[at[still], columns_out[own][still] - first] = -np.inf
        better = found.max(1) >= scores[open_rows, -1]
        if better.any():
            rows, found = open_rows[better], found[better]
            # Columns are in ascending item order, so "lower column" means "lower item id".
            row, column = _select_top_k(found, k)
            both = np.c_[scores[rows], found[row, column].reshape(len(rows), -1)]
            named = np.c_[items[rows], names[column].reshape(len(rows), -1)]
            order = np.lexsort((named, -both))[:, :k]
            scores[rows], items[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(named, order, 1)
    return items, scores


def _top_k_cell(k: int):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        users, pairs, items = _cell_frames(left, right)
        if users.empty or items.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        users, U, reach = _finite(users)
        items, V, lengths = _finite(items)
        if users.empty or items.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        # Groups are made of items of similar length, as a few long vectors hold most of the best scores.
        by_length, groups, column = np.argsort(-lengths, kind="stable"), [], np.empty(len(items), np.int64)
        begin = 0
        while begin < len(items):
            own = np.sort(by_length[begin : 2 * begin + ITEMS_TOGETHER])
            groups += [own[near] for near in _near_together(V[own], ITEMS_TOGETHER)]
            begin += len(own)
        column[np.concatenate(groups)] = np.arange(len(items))
        first = np.cumsum([0, *map(len, groups)])
        names, vectors = [items["item"].to_numpy()[own] for own in groups], [V[own] for own in groups]
        centres, longest = np.stack([own.mean(0) for own in vectors]), np.array([lengths[own].max() for own in groups])
        radii = np.array([np.sqrt(((own - centre) ** 2).sum(1).max()) for own, centre in zip(vectors, centres, strict=True)])
        # Excluded are the listed pairs, and an item that only this user rated.
        solo = items.loc[items["solo_user"].notna(), ["solo_user", "item"]].set_axis(["user", "item"], axis=1)
        out = pd.concat([pairs[["user", "item"]], solo]) if len(solo) else pairs[["user", "item"]]
        row, place = pd.Index(users["user"]).get_indexer(out["user"]), pd.Index(items["item"]).get_indexer(out["item"])
        known = (row >= 0) & (place >= 0)
        # Users who look in one direction rank items alike, so they need the same groups of items.
        directions = U / np.where(reach > 0, reach, 1)[:, None]
        alike, position = _near_together(directions, USERS_TOGETHER), np.empty(len(users), np.int64)
        position[np.concatenate(alike)] = np.arange(len(users))
        row, at = position[row[known]], column[place[known]]
        by_user = np.lexsort((at, row // USERS_TOGETHER))
        row, at = row[by_user], at[by_user]
        found = []
        for begin, part in zip(range(0, len(users), USERS_TOGETHER), alike, strict=True):
            # A score is the user's length times at most this; the last term is far more than rounding can add.
            most = np.minimum(centres @ directions[part].T + radii[:, None], longest[:, None]) + 4e-9 * (longest + radii)[:, None]
            slices = [(first[group], most[group], names[group], vectors[group]) for group in np.argsort(-most.mean(1), kind="stable")]
            own = slice(*np.searchsorted(row // USERS_TOGETHER, [begin // USERS_TOGETHER, begin // USERS_TOGETHER + 1]))
            best, scores = _best_items(U[part], reach[part], slices, (row[own] - begin, at[own]), k)
            keep = np.isfinite(scores)
            found.append(pd.DataFrame({"user": np.repeat(users["user"].to_numpy()[part], keep.sum(1)), "item": best[keep], "score": scores[keep]}))
        return pd.concat(found)

    return run


def _pairs_cell(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    users, pairs, items = _cell_frames(left, right)
    if users.empty or items.empty:
        return pd.DataFrame({"user": [], "item": []})
    r, c = np.nonzero(~_cell_mask(users, pairs, items))
    return pd.DataFrame({"user": users["user"].to_numpy()[r], "item": items["item"].to_numpy()[c]})


def _grid_cell(fill: float):
    """Every (user, item) of one cell with ``fill`` or its value."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        is_user = pc.equal(left["_kind"], 0)
        users, items = left.filter(is_user)["user"].combine_chunks(), right["item"].combine_chunks()
        pairs = left.filter(pc.invert(is_user))
        rows, cols = (pc.fill_null(pc.index_in(pairs[k], value_set=keys), -1).to_numpy() for k, keys in (("user", users), ("item", items)))
        known = (rows >= 0) & (cols >= 0)
        grid = np.full((len(users), len(items)), fill)
        grid[rows[known], cols[known]] = pairs["value"].to_numpy()[known]
        row, col = np.indices(grid.shape).reshape(2, -1)
        return pa.table({"user": users.take(pa.array(row)), "item": items.take(pa.array(col)), "value": grid.ravel()})

    return run


def _counts(spark, users: DataFrame, items: DataFrame) -> tuple[int, int]:
    n_users = users.agg(F.count(F.lit(1))).first()[0]
    n_items = items.agg(F.count(F.lit(1))).first()[0]
    return int(n_users), int(n_items)


def top_k_by_dot(
    users: DataFrame,
    items: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    blocks: tuple[int, int] | None = None,
) -> DataFrame:
    """Exact top-k items per user by dot product of factor vectors.

    ``users``: (user INT, features ARRAY); ``items``: (item INT, features ARRAY[, solo_user
    INT]).  ``exclude``: (user, item) pairs that may not be recommended.  An item whose
    ``solo_user`` equals the user is excluded too (used for the rated-by-others rule).
    Returns (user, rank, item, score): ranks 1..min(k, candidates), score descending,
    item ascending.  Users without factors get no rows.
    """
    spark = users.sparkSession
    ship_package(spark)
    bu, bi = blocks or choose_blocks(spark, *_counts(spark, users, items), RANKED_USERS, RANKED_ITEMS)
    left = _left_side(users, exclude, bu, bi, T.IntegerType(), T.IntegerType())
    right = _right_side(items, bu, bi, T.IntegerType(), T.IntegerType())
    # A cell takes long for its few bytes, so Spark must not join small partitions here; with spare ones, cells seldom share a task.
    left, right = (side.repartition(TASKS_PER_CELL * bu * bi, "_ub", "_ib") for side in (left, right))
    partial = left.groupBy("_ub", "_ib").cogroup(right.groupBy("_ub", "_ib")).applyInPandas(
        _top_k_cell(k), "user int, item int, score double"
    )
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("user", F.col("rank").cast("int").alias("rank"), "item", "score")


def candidate_pairs(
    users: DataFrame,
    items: DataFrame,
    exclude: DataFrame | None = None,
    blocks: tuple[int, int] | None = None,
) -> DataFrame:
    """All (user, item) pairs except the excluded ones and items rated only by that user.

    The result is |users| x |items| minus exclusions by definition; it is produced cell
    by cell without a cross join.
    """
    spark = users.sparkSession
    ship_package(spark)
    bu, bi = blocks or choose_blocks(spark, *_counts(spark, users, items))
    users = users.select("user", F.lit(None).cast("array<double>").alias("features"))
    left = _left_side(users, exclude, bu, bi, T.IntegerType(), T.IntegerType())
    right = _right_side(items, bu, bi, T.IntegerType(), T.IntegerType())
    return left.groupBy("_ub", "_ib").cogroup(right.groupBy("_ub", "_ib")).applyInPandas(
        _pairs_cell, "user int, item int"
    )


def dense_grid(
    users: DataFrame,
    items: DataFrame,
    values: DataFrame,
    fill: float = 0.0,
    blocks: tuple[int, int] | None = None,
) -> DataFrame:
    """One row per (user, item) of two key sets with ``values`` filled in, ``fill`` elsewhere.

    ``users``: (user); ``items``: (item); ``values``: (user, item, value) with at most one
    row per pair.  A cell returns whole rows, keys included, so nothing is joined to the grid.
    """
    spark = users.sparkSession
    ship_package(spark)
    bu, bi = blocks or choose_blocks(spark, *_counts(spark, users, items), GRID_KEYS, GRID_KEYS)
    user_t, item_t = users.schema["user"].dataType, items.schema["item"].dataType
    cells = _replicate(users.select(block_of(F.col("user"), bu).alias("_ub"), "user"), bi, "_ib").select(
        "_ub", "_ib", F.lit(0).alias("_kind"), "user", F.lit(None).cast(item_t).alias("item"), F.lit(None).cast("double").alias("value")
    )
    filled = values.select(
        block_of(F.col("user"), bu).alias("_ub"), block_of(F.col("item"), bi).alias("_ib"),
        F.lit(1).alias("_kind"), F.col("user").cast(user_t), F.col("item").cast(item_t), F.col("value").cast("double"),
    )
    left = cells.unionByName(filled)
    right = _replicate(items.select(block_of(F.col("item"), bi).alias("_ib"), "item"), bu, "_ub")
    schema = T.StructType([T.StructField("user", user_t), T.StructField("item", item_t), T.StructField("value", T.DoubleType())])
    return left.groupBy("_ub", "_ib").cogroup(right.groupBy("_ub", "_ib")).applyInArrow(_grid_cell(fill), schema)
