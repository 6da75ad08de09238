"""Cluster near-duplicate documents from MinHash LSH buckets.

Documents with identical shingle sets are deduplicated first. Each bucket then yields a star graph
of candidate edges from its minimum id to every other member, so a bucket of n documents costs
n - 1 comparisons. Candidate edges are verified against the full shingle sets.

Star edges can miss a similar pair whose members are not both similar to the center. When a bucket
still spans several connected components, the edges between them are found exactly by prefix
filtering on the rarest shingles. Bucket sizes are never capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.columns import is_hash_sampled
from tabwright.llm.near_dedup.components import connected_components
from tabwright.llm.near_dedup.minhash import MinHash
from tabwright.llm.relations import (
    broadcast_if_small,
    select_id_and_text,
    join_wide_rows,
    select_texts_with_unique_ids,
    deduplicate_by_id,
    semi_join_documents,
    with_group_aggregates,
    anti_join_documents,
)
from tabwright.runtime import materialize, spread

# Skew-handling settings for computing bucket centers. They do not affect the result.
SKEW_SAMPLE_FRACTION = 1 / 64
HOT_BUCKET_THRESHOLD = 4
MAX_HOT_BUCKETS = 1 << 18


def _meets_similarity_threshold(
    overlap: Column, size_sum: Column, minhash: MinHash
) -> Column:
    """Check the Jaccard threshold given two sets' intersection size and the sum of their sizes."""
    numerator, denominator = minhash.ratio
    return (
        overlap.cast("long") * (numerator + denominator)
        >= size_sum.cast("long") * numerator
    )


def _explode_buckets(sketches: DataFrame) -> DataFrame:
    return sketches.select("doc_id", F.explode("buckets").alias("bucket"))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    agg_exprs = F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    return sketches.groupBy("set_digest").agg(*agg_exprs)


def _find_hot_bucket_centers(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Detect hot buckets from a sample and return the exact ``center`` of each ``bucket``.

    A hot bucket holds at least 1 / ``MAX_HOT_BUCKETS`` of the sampled members, so there are at
    most ``MAX_HOT_BUCKETS`` of them and the result is safe to broadcast.
    """
    sample, (bands, _) = (
        sketches.filter(is_hash_sampled("set_digest", SKEW_SAMPLE_FRACTION)),
        minhash.banding,
    )
    min_hot_size = max(HOT_BUCKET_THRESHOLD, sample.count() * bands / MAX_HOT_BUCKETS)
    bucket_sizes = (
        _explode_buckets(_deduplicate_shingle_sets(sample)).groupBy("bucket").count()
    )
    hot_buckets = F.broadcast(bucket_sizes.filter(F.col("count") >= min_hot_size))
    members = _explode_buckets(sketches).join(hot_buckets, "bucket", "semi")
    return members.groupBy("bucket").agg(F.min("doc_id").alias("center"))


def _build_star_edges(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``bucket``, ``center`` and ``doc_id`` for every non-center member of each bucket.

    Band keys are shuffled once. Hot buckets use precomputed centers, so their members can be
    distributed across all tasks; other buckets compute the center with a window. Both paths
    produce the same edges.
    """
    hot_centers = F.broadcast(_find_hot_bucket_centers(sketches, minhash))
    members = _explode_buckets(_deduplicate_shingle_sets(sketches)).join(
        hot_centers, "bucket", "left"
    )
    bucket_window = Window.partitionBy(
        "bucket", F.when(F.col("center").isNotNull(), F.col("doc_id"))
    )
    edges = members.withColumn(
        "center", F.coalesce("center", F.min("doc_id").over(bucket_window))
    )
    return edges.filter("doc_id != center")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Filter materialized id pairs by exact Jaccard similarity, salting the join on hot ids."""
    sizes = F.size("of_a"), F.size("of_b")
    return (
        join_wide_rows(
            pairs.toDF("a", "b"), shingle_sets.toDF("a", "of_a"), "a", salt_by="b"
        )
        .join(shingle_sets.toDF("b", "of_b").hint("merge"), "b")
        .filter(
            _meets_similarity_threshold(F.least(*sizes), sizes[0] + sizes[1], minhash)
        )
        .filter(
            _meets_similarity_threshold(
                F.size(F.array_intersect("of_a", "of_b")), sizes[0] + sizes[1], minhash
            )
        )
        .select("a", "b")
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _has_multiple_components() -> Column:
    return F.min("component_id") != F.max("component_id")


def _find_cross_component_docs(
    star_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the non-center members of buckets in which those members span several components."""
    labelled = _with_component_id(star_edges, components)
    cross_component = with_group_aggregates(
        labelled, "bucket", "doc_id", {}, having=_has_multiple_components()
    )
    return cross_component.select("doc_id", "component_id").distinct()


def _find_cross_component_candidates(
    shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return a superset of the similar pairs that span components (Xiao et al., 2008).

    Uses prefix and positional filtering. With shingles ordered by ascending frequency, the
    intersection of two sets lies at or after their first shared shingle, so both sets must have
    enough shingles ``remaining`` from that position to reach the threshold.
    """
    numerator, denominator = minhash.ratio
    size = F.size("shingles").cast("long").alias("size")
    doc_shingles = shingle_sets.select("doc_id", "component_id", size, "shingles")
    doc_shingles = doc_shingles.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    doc_freq = F.count("*")
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("uses"), "shingle")
    prefixes = materialize(
        with_group_aggregates(
            doc_shingles, "shingle", "doc_id", {"uses": doc_freq}, having=doc_freq > 1
        )
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .filter(F.col("remaining") * denominator >= F.col("size") * numerator)
    )
    # Every cross-component edge has an endpoint outside any given component, so one component per
    # shingle (``host``) can be excluded from the probe side. A random member's component is most
    # likely the largest, whose members are then never joined with each other.
    aggregates = {
        "host": F.min_by("component_id", F.xxhash64("doc_id")),
        "smallest": F.min("size"),
    }
    viable_prefixes = materialize(
        with_group_aggregates(
            prefixes, "shingle", "doc_id", aggregates, _has_multiple_components()
        ).filter(
            _meets_similarity_threshold(
                F.col("remaining"), F.col("size") + F.col("smallest"), minhash
            )
        )
    )
    probe_side = viable_prefixes.filter("component_id != host")
    max_overlap = F.least("a.remaining", "b.remaining")
    return (
        probe_side.alias("a")
        .join(viable_prefixes.alias("b"), "shingle")
        .filter("a.component_id != b.component_id")
        .filter(
            _meets_similarity_threshold(
                max_overlap, F.col("a.size") + F.col("b.size"), minhash
            )
        )
        .selectExpr(
            "least(a.doc_id, b.doc_id) AS low", "greatest(a.doc_id, b.doc_id) AS high"
        )
        .distinct()
    )


def _cluster_near_duplicates(corpus: DataFrame, minhash: MinHash) -> DataFrame:
    corpus = spread(corpus, "doc_id")
    sketches = materialize(minhash.sketches(corpus))
    non_empty = sketches.filter("n_shingles > 0")
    digests = non_empty.select("doc_id", "set_digest")
    min_id_agg = {"original": F.min("doc_id")}
    duplicate_sets = with_group_aggregates(
        digests, "set_digest", "doc_id", min_id_agg, F.count("*") > 1
    )

    star_edges = materialize(_build_star_edges(non_empty, minhash))
    candidate_edges = materialize(star_edges.select("center", "doc_id").distinct())
    endpoints = candidate_edges.selectExpr("stack(2, center, doc_id) AS doc_id")
    shingle_sets = materialize(
        minhash.full_sets(semi_join_documents(corpus, "doc_id", endpoints))
    )
    edges = _verify_candidate_pairs(candidate_edges, shingle_sets, minhash).union(
        duplicate_sets.select("original", "doc_id")
    )
    components = connected_components(edges)

    unresolved = broadcast_if_small(_find_cross_component_docs(star_edges, components))
    if not unresolved.isEmpty():
        candidates = materialize(
            _find_cross_component_candidates(
                shingle_sets.join(unresolved, "doc_id"), minhash
            )
        )
        cross_component_edges = materialize(
            _verify_candidate_pairs(candidates, shingle_sets, minhash)
        )
        if not cross_component_edges.isEmpty():
            components = connected_components(components.union(cross_component_edges))
    clustered = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    return clustered.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates transitively and mark the minimum id of each cluster as kept.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document. Words are
    split on ASCII whitespace, and the similarity threshold is inclusive.

    Texts that are null or have no words never match. Long texts are shingled without truncation.
    Rows with a null id are dropped, and duplicate ids count once (see ``deduplicate_by_id``).
    Other columns are ignored, and empty input returns an empty result.
    """
    return _cluster_near_duplicates(
        select_texts_with_unique_ids(docs, id_col, text_col), minhash
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns unchanged."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    clustered = _cluster_near_duplicates(
        select_id_and_text(docs, id_col, text_col), minhash
    )
    return anti_join_documents(docs, id_col, clustered.filter(~F.col("kept")))
