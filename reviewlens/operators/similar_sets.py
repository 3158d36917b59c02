"""Exact join of sets that share most of their elements.

With elements ranked from rare to common, two sets that are similar enough have several of their shared elements among the
first few of each.  So every set is looked up by combinations of these, and only sets that have one in common are compared.
A combination is far rarer than any of its elements, even where all elements are common.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from math import ceil, comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOGETHER = 4  # most elements in a combination
COMBINATIONS = 100  # of one set; larger sets are looked up by smaller combinations


def places_to_look(size: int, threshold: Fraction, elements: int) -> int:
    """How many of a set's rarest elements hold the first ``elements`` that it shares with any similar set.

    At least threshold * size are shared, so that many less ``elements`` follow them.
    """
    return size - ceil(size * threshold) + elements


def looked_up_by(size: int, threshold: Fraction) -> int:
    """How many elements are in a combination when the larger of two sets has this size."""
    fitting = (n for n in range(min(TOGETHER, ceil(size * threshold)), 1, -1) if comb(places_to_look(size, threshold, n), n) <= COMBINATIONS)
    return next(fitting, 1)


def combinations_of(size: int, threshold: Fraction) -> list[tuple[int, int, list[list[int]]]]:
    """(size, own, places) of the combinations by which a set meets others, for each number of elements that a partner may need."""
    needed = {looked_up_by(larger, threshold) for larger in range(size, int(size / threshold) + 1)}
    own = looked_up_by(size, threshold)
    return [(size, own, [list(c) for c in combinations(range(min(size, places_to_look(size, threshold, n))), n)]) for n in needed]


def similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """(a, b, shared, either): pairs of distinct ``sets`` (set_id, elements) whose similarity is at least ``threshold``.

    Similarity is the number of shared elements divided by the number of elements of either set.  Each pair
    comes once, with a < b.  Elements are distinct within a set; empty sets are in no pair.  Pass a stored table.
    """
    part, whole = threshold.numerator, threshold.denominator
    elements = sets.select("set_id", F.explode("elements").alias("element"))
    common = elements.groupBy("element").agg(F.count(F.lit(1)).alias("n_sets"))
    ranked = elements.join(common, "element").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("n_sets", "element"))).alias("ranked"))
    ranked = ranked.select("set_id", F.col("ranked.element").alias("elements"), F.size("ranked").alias("size"))
    # One row for every size of a set, not for every set.
    sizes = [row[0] for row in sets.select(F.size("elements")).distinct().collect() if row[0] > 0]
    choices = sets.sparkSession.createDataFrame([c for size in sizes for c in combinations_of(size, threshold)], "size int, own int, places array<array<int>>")
    chosen = ranked.join(F.broadcast(choices), "size").withColumn("places", F.explode("places"))
    chosen = chosen.withColumn("chosen", F.transform("places", lambda place: F.get("elements", place))).drop("places")
    a, b = (chosen.select("chosen", *[F.col(c).alias(f"{side}_{c}") for c in ("set_id", "size", "own", "elements")]) for side in "ab")
    # The larger set says how many elements the two are looked up by; sets of too different sizes can't be similar.
    needed = F.when(F.col("a_size") >= F.col("b_size"), F.col("a_own")).otherwise(F.col("b_own"))
    near = F.least("a_size", "b_size") * whole >= F.greatest("a_size", "b_size") * part
    met = a.join(b, "chosen").where("a_set_id < b_set_id").where(near & (F.size("chosen") == needed))
    # Sets that have several combinations in common are compared at the first of them.
    shared = F.array_intersect("a_elements", "b_elements")
    found = met.withColumn("first", F.slice(shared, 1, F.size("chosen"))).where("first = chosen").withColumn("shared", F.size(shared))
    either = F.col("a_size") + F.col("b_size") - F.col("shared")
    return found.where(F.col("shared") * whole >= either * part).select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b"), "shared", either.alias("either"))
