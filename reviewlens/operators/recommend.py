"""Candidate rules, ranked recommendations, labels and per-user error figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.config import work_dir
from reviewlens.operators import blocks
from reviewlens.operators.documents import require_columns
from reviewlens.operators.scoring import mse_by_user, score_pairs
from reviewlens.sources.tables import written

UNSEEN = "unseen"
RATED_BY_OTHERS = "rated_by_others"


def items_with_solo_rater(ratings: DataFrame) -> DataFrame:
    """(item, solo_user): solo_user is the only user who rated the item, else null.

    Two partial aggregates per item replace the theta join ``user != u``: an item is
    rated by someone other than u unless its only rater is u.
    """
    per_item = ratings.groupBy("item").agg(F.min("user").alias("_lo"), F.max("user").alias("_hi"))
    return per_item.select("item", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("solo_user"))


def candidates_unseen(ratings: DataFrame) -> DataFrame:
    """(user, item) for every user of the ratings and every rated item the user has not rated."""
    require_columns(ratings, "user", "item")
    users = ratings.select("user").distinct()
    items = ratings.select("item").distinct()
    return blocks.candidate_pairs(users, items, exclude=ratings.select("user", "item").distinct())


def candidates_rated_by_others(ratings: DataFrame) -> DataFrame:
    """(user, item) for every user and every item that some other user rated (rated items stay)."""
    require_columns(ratings, "user", "item")
    users = ratings.select("user").distinct()
    return blocks.candidate_pairs(users, items_with_solo_rater(ratings))


def top_k_per_user(
    ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    k: int = 10,
    candidates: str = UNSEEN,
    exclude: DataFrame | None = None,
    solo: DataFrame | None = None,
) -> DataFrame:
    """(user, rank, item, score): the k best candidates of every user of the ratings.

    ``users`` (user, features) and ``items`` (item, features) are factor tables; only
    users and items of the ratings are considered.  In unseen mode the user's rated
    pairs are excluded, or the (user, item) pairs of ``exclude`` when it is given (for
    example every reviewed pair, rated or not).
    """
    rated_users = ratings.select("user").distinct()
    u = users.join(rated_users, "user", "left_semi")
    if candidates == UNSEEN:
        i = items.join(ratings.select("item").distinct(), "item", "left_semi")
        seen = (exclude if exclude is not None else ratings).select("user", "item")
        return blocks.top_k_by_dot(u, i, k, exclude=seen)
    if candidates == RATED_BY_OTHERS:
        i = items.join(solo if solo is not None else items_with_solo_rater(ratings), "item")
        return blocks.top_k_by_dot(u, i, k)
    raise ValueError(f"unknown candidate rule {candidates!r}")


def attach_labels(recs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner match on item labels after the cut: an unlabelled item shortens the list, ranks keep gaps."""
    require_columns(labels, "item", "name")
    return recs.join(labels.select("item", "name"), "item").select(*recs.columns, "name")


def user_error(
    ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    candidates: str = UNSEEN,
    solo: DataFrame | None = None,
) -> DataFrame:
    """(user, n, mse) over each user's rated pairs; in rated-by-others mode only pairs that are candidates."""
    pairs = ratings.select("user", "item", "rating")
    if candidates == RATED_BY_OTHERS:
        solo = solo if solo is not None else items_with_solo_rater(ratings)
        pairs = pairs.join(solo, "item").filter(
            F.col("solo_user").isNull() | (F.col("solo_user") != F.col("user"))
        ).drop("solo_user")
    return mse_by_user(score_pairs(users, items, pairs))


def recommend_all(
    ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    labels: DataFrame,
    k: int = 10,
    candidates: str = UNSEEN,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """(user, rank, item, score, name, mse): named top k for every user with that user's error.

    One plan for all users: blocked scoring, a window cut at k, the label join after the
    cut, and a left join of the per-user error (null when a user has no scored pair).
    """
    # Stored, so that Spark can split an item with very many ratings when these are joined to it.
    solo = written(items_with_solo_rater(ratings), work_dir(ratings.sparkSession, "solo-raters")) if candidates == RATED_BY_OTHERS else None
    top = top_k_per_user(ratings, users, items, k, candidates, exclude, solo)
    named = attach_labels(top, labels)
    err = user_error(ratings, users, items, candidates, solo).select("user", "mse")
    return named.join(err, "user", "left").select("user", "rank", "item", "score", "name", "mse")


def top_k_for_users(
    chosen: DataFrame,
    ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    k: int = 10,
    candidates: str = UNSEEN,
) -> DataFrame:
    """(user, rank, item, score) for the users listed in ``chosen`` (a ``user`` column).

    Only the chosen users' blocks are scored: their ratings and factors are semi-joined
    to the list first, while candidates still range over every rated item.
    """
    require_columns(chosen, "user")
    wanted = chosen.select("user").distinct()
    mine = ratings.join(wanted, "user", "left_semi")
    u = users.join(mine.select("user").distinct(), "user", "left_semi")
    if candidates == UNSEEN:
        i = items.join(ratings.select("item").distinct(), "item", "left_semi")
        return blocks.top_k_by_dot(u, i, k, exclude=mine.select("user", "item"))
    if candidates == RATED_BY_OTHERS:
        i = items.join(items_with_solo_rater(ratings), "item")
        return blocks.top_k_by_dot(u, i, k)
    raise ValueError(f"unknown candidate rule {candidates!r}")


def top_k_for_user(
    user: int,
    ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    k: int = 10,
    candidates: str = UNSEEN,
) -> DataFrame:
    """(user, rank, item, score) for one user; no rows when the user has no ratings."""
    chosen = ratings.sparkSession.createDataFrame([(int(user),)], "user int")
    return top_k_for_users(chosen, ratings, users, items, k, candidates)


def recommend_for_user(
    user: int,
    ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    labels: DataFrame,
    k: int = 10,
    candidates: str = UNSEEN,
) -> DataFrame:
    """(rank, item, score, name) for one user; no rows when the user has no ratings."""
    top = top_k_for_user(user, ratings, users, items, k, candidates)
    return attach_labels(top, labels).select("rank", "item", "score", "name")
