"""Two exact bounds that prune most candidate pairs from skewed buckets in the Jaccard join.

Bucket skew has two causes. Pages that share a template collide in an LSH band without being near
duplicates; :func:`families` separates them. Near duplicates of one text form a clique;
:func:`core_links` counts its edges without enumerating them. Both are linear in the number of shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    row_number,
    size,
)

from chartwork.operators.components import cluster_by_shared_values
from chartwork.operators.joins import lookup_join
from chartwork.sources.scratch import materialize

# Tolerance, in shingles, that keeps both bounds conservative under floating-point rounding.
_MARGIN = 1e-6


def families(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Assign a ``family`` to each ``doc_id`` and its ``shingles`` so that no similar pair spans two families.

    Uses prefix filtering, with each set's shingles ranked by descending document frequency. Two similar
    sets share at least ``threshold`` of either set, so their rarest shared shingle has a rank of at least
    ``threshold * size`` in both. Families are the connected components over these rare shingles. A set
    that shares none has no match in the input and is dropped.
    """
    shingle_sets = materialize(shingle_sets.withColumn("size", size("shingles")))
    exploded = shingle_sets.select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )
    shared = materialize(
        exploded.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    )
    ranked = lookup_join(exploded, shared, "shingle", "inner").withColumn("place", rank)
    rare = ranked.filter(col("place") >= threshold * col("size") - _MARGIN).select(
        "doc_id", "shingle"
    )
    components = cluster_by_shared_values(materialize(rare), "doc_id", "shingle")
    return shingle_sets.join(components, "doc_id").select(
        "doc_id", "shingles", col("component").alias("family")
    )


def core_links(
    members: DataFrame, copy_counts: DataFrame, threshold: float
) -> DataFrame:
    """Return each ``doc_id`` in its family's core, with the core's ``root`` and its degree ``n_links`` in the core.

    A family's centroid is the set of shingles found in a majority of its ``members``, so it is less than
    twice their mean size. If two sets lack m and m' of its c shingles and have e and e' extra shingles,
    their similarity is at least (c - m - m') / (c + e + e'). The core consists of members whose deviation
    is less than half of what ``threshold`` allows, so they form a clique. Each member is weighted by its
    ``copies`` value in ``copy_counts``.
    """
    family_sizes = materialize(
        members.groupBy("family").agg(count("*").alias("size")).filter("size > 2")
    )
    members = lookup_join(members, family_sizes, "family", "inner")
    exploded = members.select("family", "size", explode("shingles").alias("shingle"))
    majority_shingles = (
        exploded.groupBy(exploded.columns).count().filter("2 * count > size")
    )
    centroids = materialize(
        majority_shingles.groupBy("family").agg(collect_list("shingle").alias("centre"))
    )

    overlap = size(array_intersect("shingles", "centre"))
    centroid_size = size("centre")
    # Equivalent to m + threshold * e, rearranged to compute the intersection only once.
    deviation = centroid_size + threshold * size("shingles") - (1 + threshold) * overlap
    core_members = lookup_join(members, centroids, "family", "inner").filter(
        2 * deviation < (1 - threshold) * centroid_size - _MARGIN
    )
    core = materialize(
        core_members.select("doc_id", "family").join(copy_counts, "doc_id")
    )
    totals = core.groupBy("family").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("total")
    )
    return lookup_join(core, totals, "family").selectExpr(
        "doc_id", "root", "total - copies AS n_links"
    )
