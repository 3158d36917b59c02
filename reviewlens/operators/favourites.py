"""What the people that a user names like most, exactly and without a row for every user and item.

Users are dealt into blocks.  What a person likes travels once to each block in which someone names them, as one
list.  A task counts there, for one user after another, how many of the named like each item, and returns
only the best, so what is shuffled and stored doesn't grow with the product of links and likes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.config import default_parallelism, ship_package
from reviewlens.operators.blocks import block_of

BLOCK_USERS = 16_384
USERS_WORTH_A_TASK = 512
LIKES_TOGETHER = 4_000_000  # likes that are counted in one step


def most_liked(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` best items of each user of a block: those that most of the named like, ties by smaller item.

    A row has the ``users`` who name someone and the ``items`` that this one likes, or, if ``own``, a user and the
    items that are left out for it.
    """
    own = table["own"].to_numpy()
    users, items = (table[name].combine_chunks() for name in ("users", "items"))
    n_users, n_items = (x.value_lengths().to_numpy().astype(np.int64) for x in (users, items))
    begins, items = np.cumsum(n_items) - n_items, items.flatten().to_numpy().astype(np.int64)
    row, users = np.repeat(np.arange(len(own)), n_users), users.flatten().to_numpy()
    order = np.argsort(users, kind="stable")
    row, users = row[order], users[order]
    upto, first = np.cumsum(n_items[row]), np.flatnonzero(np.r_[True, users[1:] != users[:-1]])
    ends = np.r_[first[1:], len(users)]
    found, begin = [], 0
    while begin < len(first):
        done = upto[first[begin] - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(upto[ends - 1], done + LIKES_TOGETHER, "right")))
        part = slice(first[begin], ends[end - 1])
        length = n_items[row[part]]
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(begins[row[part]], length)
        user, item, left_out = np.repeat(users[part], length), items[place], np.repeat(own[row[part]], length)
        order = np.lexsort((item, user))
        user, item, left_out = user[order], item[order], left_out[order]
        pair = np.flatnonzero(np.r_[True, (user[1:] != user[:-1]) | (item[1:] != item[:-1])][: len(user)])
        if len(pair):
            count, free = np.diff(np.r_[pair, len(user)]), ~np.logical_or.reduceat(left_out, pair)
            user, item, count = user[pair][free], item[pair][free], count[free]
            order = np.lexsort((item, -count, user))
            user, item, count = user[order], item[order], count[order]
            rank = np.arange(len(user)) - np.searchsorted(user, user) + 1
            best = rank <= k
            found.append((user[best], rank[best], item[best], count[best]))
        begin = end
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 4
    return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)], names=["user", "rank", "item", "n_named"])


def liked_by_named(links: DataFrame, likes: DataFrame, left_out: DataFrame, n_users: int, k: int) -> DataFrame:
    """(user, rank, item, n_named): for each user the ``k`` items that most of those it names like, ties by smaller item.

    ``links``: distinct (user LONG, named); ``likes``: distinct (named, item INT); ``left_out``: distinct (user, item) that a
    user doesn't get.  ``n_users`` is about the number of users.
    """
    spark = links.sparkSession
    ship_package(spark)
    n_blocks = max(math.ceil(n_users / BLOCK_USERS), min(2 * default_parallelism(spark), math.ceil(n_users / USERS_WORTH_A_TASK)), 1)
    block = block_of(F.col("user"), n_blocks).alias("block")
    lists = likes.groupBy("named").agg(F.collect_list("item").alias("items"))
    naming = links.groupBy("named", block).agg(F.collect_list("user").alias("users"))
    given = naming.join(lists, "named").select("block", "users", "items", F.lit(False).alias("own"))
    own = left_out.groupBy("user").agg(F.collect_list("item").alias("items")).select(block, F.array("user").alias("users"), "items", F.lit(True).alias("own"))
    return given.unionByName(own).groupBy("block").applyInArrow(lambda table: most_liked(table, k), "user long, rank int, item long, n_named long")
