"""Jaccard similarity self-join on word shingles, with Bayesian pruning of MinHash candidates.

Documents with identical shingle sets are collapsed to one representative. Representatives that match on
a MinHash band (:mod:`chartwork.llm.minhash`) become candidate pairs. Their signatures are compared
incrementally, and a pair is pruned once it is very unlikely to reach the threshold, following Satuluri
and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012). The remaining
pairs are verified against their full shingle sets.

Candidate pairs are never materialized as rows (:mod:`chartwork.llm.tiles`). In skewed buckets, exact
bounds resolve most pairs in bulk (:mod:`chartwork.llm.crowds`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from chartwork.llm import crowds, tiles
from chartwork.llm.frames import pack_row, deduplicate_by_doc_id
from chartwork.llm.minhash import SimilarityConfig, compute_shingles, compute_sketches
from chartwork.operators.components import connected_components
from chartwork.operators.groups import drop_null_rows
from chartwork.operators.joins import lookup_join
from chartwork.sources.scratch import materialize, materialize_steps


def similarity_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and its degree ``n_links``, including exact duplicates.

    A class is a connected component of the similarity graph, identified by its minimum id. Texts that
    are null or have no words have no links. Rows with a null id have no links and a null class. Rows
    are deduplicated by id, keeping the maximum text. Only ``doc_id`` and ``text`` are read.
    """

    def compute_classes() -> DataFrame:
        candidates = _Candidates.of(
            deduplicate_by_doc_id(_select_texts(documents)), similarity
        )
        links = candidates.all_links()
        degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        n_links = (zeroifnull("n_links") + col("copies") - 1).alias("n_links")
        classified = candidates.for_all_copies(
            degrees.join(_assign_class_ids(links), "doc_id"), n_links
        )
        unmatchable = candidates.sketches.filter("doc_id IS NULL OR digest IS NULL")
        return classified.union(unmatchable.select("doc_id", "doc_id", lit(0)))

    return materialize_steps(documents.sparkSession, compute_classes)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each of the :func:`similarity_classes`, plus all null-id rows."""
    documents = deduplicate_by_doc_id(documents)

    def find_duplicate_ids() -> DataFrame:
        candidates = _Candidates.of(_select_texts(documents), similarity)
        classes = candidates.for_all_copies(candidates.class_names())
        return classes.filter("doc_id > class_id").select("doc_id")

    duplicate_ids = materialize_steps(documents.sparkSession, find_duplicate_ids)
    return (
        pack_row(documents, "doc_id")
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """List the similar pairs as rows. Use this only when the pairs are needed, as there may be very many.

    Returns two DataFrames: pairs of representatives (``doc_a`` < ``doc_b``) with their ``jaccard``, and
    a mapping from ``doc_id`` to its ``representative``, the minimum id with the same shingle set. Rows
    with a null id or no words have no representative.
    """
    candidates = _Candidates.of(
        deduplicate_by_doc_id(_select_texts(documents)), similarity
    )
    pruned_tiles = tiles.pruned(
        tiles.all_tiles(candidates.members), candidates.representatives, similarity
    )
    representatives = candidates.representatives.select(
        "digest", col("doc_id").alias("representative")
    )
    members = lookup_join(
        drop_null_rows(candidates.sketches, "doc_id"),
        representatives,
        "digest",
        "inner",
    )
    pairs = tiles.verified_pairs(pruned_tiles, candidates.texts, similarity)
    return pairs, members.select("doc_id", "representative")


@dataclass(frozen=True)
class _Candidates:
    """LSH candidate state: document ``sketches``, their ``representatives``, and the bucket ``members``.

    Only representatives are bucketed. ``families`` holds the shingles of the members of skewed buckets,
    or None if no bucket is skewed.
    """

    similarity: SimilarityConfig
    texts: DataFrame
    sketches: DataFrame
    representatives: DataFrame
    members: DataFrame
    families: DataFrame | None

    @classmethod
    def of(cls, texts: DataFrame, similarity: SimilarityConfig) -> _Candidates:
        sketches = materialize(compute_sketches(texts, similarity))
        groups = drop_null_rows(sketches, "doc_id", "digest").groupBy("digest")
        copy_counts = groups.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        ).drop("digest")
        representatives = materialize(sketches.join(copy_counts, "doc_id"))
        members = materialize(tiles.bucket_members(representatives))
        non_skewed, skewed = _split_by_skew(members)
        if skewed.isEmpty():
            return cls(similarity, texts, sketches, representatives, members, None)

        # Skewed buckets need extra passes, so materialize the members' texts to avoid rescanning the corpus.
        texts = materialize(
            texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        shingles = compute_shingles(texts, skewed, similarity)
        families = materialize_steps(
            shingles.sparkSession,
            lambda: crowds.families(shingles, similarity.threshold),
        )
        members = non_skewed.unionByName(
            materialize(tiles.split_by_family(skewed, families))
        )
        return cls(similarity, texts, sketches, representatives, members, families)

    def all_links(self) -> DataFrame:
        """Return partial ``n_links`` counts by ``doc_id`` and connected ``root``, with no double counting."""
        if self.members.filter(tiles.is_skewed()).isEmpty():
            return self._links(tiles.all_tiles(self.members))
        copy_counts = self.representatives.select("doc_id", "copies")
        core_links = materialize(
            crowds.core_links(self.families, copy_counts, self.similarity.threshold)
        )
        non_skewed, skewed = _split_by_skew(
            tiles.assign_clusters(self.members, core_links.select("doc_id", "root"))
        )
        remaining_tiles = tiles.all_tiles(non_skewed).unionByName(
            tiles.tiles_outside_largest_cluster(skewed)
        )
        return self._links(remaining_tiles).unionByName(core_links)

    def class_names(self) -> DataFrame:
        """Return the ``class_id`` of each linked ``doc_id``, computing only the links needed to assign it.

        In a skewed bucket, pairs are first compared within each block, which connects a large group of
        near duplicates in linear time. Across blocks, only members outside the bucket's largest class
        are compared, since links within a class don't change the connected components.
        """
        non_skewed, skewed = _split_by_skew(self.members)
        initial_tiles = tiles.all_tiles(non_skewed).unionByName(
            tiles.diagonal_tiles(skewed)
        )
        class_ids = _assign_class_ids(self._links(initial_tiles))
        if skewed.isEmpty():
            return class_ids
        remaining_tiles = materialize(
            tiles.tiles_outside_largest_cluster(
                tiles.assign_clusters(skewed, class_ids)
            )
        )
        if remaining_tiles.isEmpty():
            return class_ids
        return _assign_class_ids(
            self._links(remaining_tiles).select("doc_id", "root").union(class_ids)
        )

    def for_all_copies(self, classes: DataFrame, *extra_cols: Column) -> DataFrame:
        """Propagate each representative's ``class_id`` (default: its own id) to all documents with its digest."""
        representatives = self.representatives.join(classes, "doc_id", "left")
        representatives = representatives.select(
            "digest", coalesce("class_id", "doc_id").alias("class_id"), *extra_cols
        )
        doc_digests = drop_null_rows(self.sketches, "doc_id", "digest").select(
            "doc_id", "digest"
        )
        return lookup_join(doc_digests, representatives, "digest").drop("digest")

    def _links(self, candidate_tiles: DataFrame) -> DataFrame:
        pruned_tiles = tiles.pruned(
            candidate_tiles, self.representatives, self.similarity
        )
        return materialize(
            tiles.verified_links(pruned_tiles, self.texts, self.similarity)
        )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("bigint"), "text")


def _split_by_skew(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    return members.filter(~tiles.is_skewed()), members.filter(tiles.is_skewed())


def _assign_class_ids(links: DataFrame) -> DataFrame:
    """Assign each linked ``doc_id`` the minimum id in its connected component as ``class_id``."""
    components = materialize(
        connected_components(links.selectExpr("doc_id AS a", "root AS b"))
    )
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return lookup_join(components, class_ids, "component").select(
        col("node").alias("doc_id"), "class_id"
    )
