"""Near-duplicate detection using an exact Jaccard similarity join on word shingle sets.

With shingles sorted by ascending frequency, two similar sets must share a prefix shingle. Sets with
the same size and prefix are grouped, group pairs are pruned by size and positional filters, and the
remaining candidates are expanded to their members and verified (Bouros et al., "Spatio-textual
similarity joins", 2012).

Only connected components are needed, so pairs that are already connected are skipped. Groups are
first compared with one hub per prefix shingle, which connects a cluster of near duplicates in a
linear number of comparisons. All remaining cross-component candidates are then checked, so no edge
that would merge two components is missed.
"""

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.llm.columns import digest, restore_columns, stash_columns, text_or_empty
from shiftcost.llm.shingles import prefilter_texts, build_shingle_sets
from shiftcost.llm.workspace import Workspace, deduplicate_texts, store, semi_join_texts
from shiftcost.operators.components import connected_components

_SIGNATURE_WORDS = 8

# Above this many candidate pairs per posting, retry with different hubs before the full join.
_PAIRS_PER_POSTING = 16


def with_similarity_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Two rows match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Shingles are ASCII-lowercased n-grams of ``width`` words; a shorter text is a single shingle.

    Null or blank text has an empty set and matches nothing. Text is never truncated. Duplicate rows
    match and get the same result. A component's ID is null only if all of its document IDs are.
    Input columns are preserved unless an output column has the same name. Empty input returns an
    empty result.
    """
    texts = _texts_with_components(docs, width, threshold).drop("is_alone")
    df = stash_columns(docs, id=F.col("doc_id"), digest=digest(text_or_empty())).join(
        texts, "digest"
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("id")
    )
    return restore_columns(
        df.withColumn("component_id", component_id), "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum ID per component (see :func:`with_similarity_components`).

    Rows are returned unchanged. Ties for the minimum ID and rows with no words are all kept.
    """
    matched = _texts_with_components(docs, width, threshold).filter(~F.col("is_alone"))
    df = stash_columns(docs, id=F.col("doc_id"), digest=digest(text_or_empty()))
    df = df.join(matched, "digest", "left")
    should_keep = F.col("is_alone").isNull() | F.col("id").eqNullSafe(
        F.col("component_id")
    )
    return restore_columns(df.filter(should_keep))


def _texts_with_components(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word at least, and the threshold must lie in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    with Workspace(docs.sparkSession) as workspace:
        texts = deduplicate_texts(docs, workspace)
        sizes = prefilter_texts(texts, width, min_similarity, workspace)
        candidates = semi_join_texts(texts, sizes.filter("may_link"), workspace)
        shingle_sets = workspace.keep(build_shingle_sets(candidates, width))
        components = GroupedPrefixJoin(
            shingle_sets, min_similarity, workspace
        ).components()
        matched = workspace.keep(
            texts.select("text_no", "doc_id").join(components, "text_no")
        )
        component_ids = matched.groupBy("component").agg(F.min("doc_id").alias("name"))
        labeled = workspace.look_up(matched.drop("doc_id"), component_ids, "component")
        has_no_match = F.col("component").isNull() & (F.col("copies") == 1)
        return store(
            texts.join(sizes, "text_no")
            .join(labeled, "text_no", "left")
            .select(
                "digest",
                F.col("size").alias("n_shingles"),
                F.coalesce("name", "doc_id").alias("component_id"),
                (has_no_match | (F.col("size") == 0)).alias("is_alone"),
            )
        )


class GroupedPrefixJoin:
    """Similarity self-join of materialized sets with ``text_no``, ``size`` and ``shingles``."""

    def __init__(
        self, shingle_sets: DataFrame, min_similarity: Fraction, workspace: Workspace
    ):
        self._sets, self._work = shingle_sets, workspace
        self._over, self._under = min_similarity.as_integer_ratio()
        self._members = workspace.keep(self._with_prefixes())
        groups = self._members.groupBy("group", "size", "n_shared", "prefix")
        self._groups = workspace.keep(
            groups.agg(
                F.min("text_no").alias("leader"), F.count("*").alias("n_members")
            )
        )
        self._postings = workspace.keep(self._useful_postings())

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``text_no`` that has at least one match."""
        # Prefer the set with the fewest rarer shingles, as it is closest to its cluster's center.
        pairs = self._pairs_with_hubs(self._postings, F.col("size") - F.col("rest"))
        edges = self._verified(pairs)
        prev_n_pairs = math.inf
        for attempt in count():
            components = self._components_of(edges)
            members = self._members.join(components, "text_no", "left")
            members = members.withColumn(
                "component", F.coalesce("component", "text_no")
            )
            members = self._work.keep(members.drop("prefix"))
            postings, n_postings, n_pairs = self._divided_postings(members)
            if n_pairs <= n_postings * _PAIRS_PER_POSTING or n_pairs > prev_n_pairs / 2:
                break
            pairs = self._pairs_with_hubs(
                postings, F.xxhash64("shingle", "leader", F.lit(attempt))
            )
            edges = components.union(self._verified(pairs))
            prev_n_pairs = n_pairs
        new_edges = (
            self._verified(self._pairs_across(postings, members))
            if n_pairs
            else edges.limit(0)
        )
        return (
            components
            if new_edges.isEmpty()
            else self._components_of(components.union(new_edges))
        )

    def _with_prefixes(self) -> DataFrame:
        """Compute each set's prefix and group, excluding shingles unique to that set.

        Unique shingles sort first and cannot match, so a set whose prefix has no others is dropped.
        """
        exploded = self._sets.select(
            "text_no", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = exploded.groupBy("shingle").count().filter(F.col("count") > 1)
        word_index = F.pmod(F.shiftright("shingle", 6), F.lit(_SIGNATURE_WORDS))
        bitmask = F.expr("shiftleft(1L, CAST(shingle & 63 AS INT))")
        signature = (
            F.bit_xor(F.when(word_index == k, bitmask).otherwise(0))
            for k in range(_SIGNATURE_WORDS)
        )
        min_overlap = F.expr(
            f"(size * {self._over} + {self._under - 1}) DIV {self._under}"
        )
        prefix_length = (F.col("n_shared") - min_overlap + 1).cast("int")
        return (
            self._work.look_up(exploded, shared_shingles, "shingle")
            .repartition("text_no")
            .groupBy("text_no", "size")
            .agg(
                F.count("*").alias("n_shared"),
                F.collect_list(F.struct("count", "shingle")).alias("prefix"),
                F.array(*signature).alias("signature"),
            )
            .filter(prefix_length > 0)
            .withColumn(
                "prefix", F.slice(F.sort_array("prefix"), 1, prefix_length)["shingle"]
            )
            .withColumn("group", F.xxhash64("size", "prefix"))
        )

    def _useful_postings(self) -> DataFrame:
        """Build an inverted index with one posting per group and prefix shingle.

        ``rest`` is the suffix length from that shingle, and bounds the overlap if it is the first
        shared shingle. Postings with a suffix too short for the shingle's smallest set are pruned.
        """
        postings = self._groups.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        )
        postings = postings.selectExpr(
            "shingle",
            "group",
            "leader",
            "n_members",
            "size",
            "n_shared - place AS rest",
        )
        min_sizes = postings.groupBy("shingle").agg(
            F.min("size").alias("other_size"), F.sum("n_members").alias("n")
        )
        joined = self._work.look_up(
            postings, min_sizes.filter(F.col("n") > 1).drop("n"), "shingle"
        )
        return joined.filter(self._is_enough(F.col("rest"))).drop(
            "other_size", "n_members"
        )

    def _pairs_with_hubs(self, postings: DataFrame, sort_key: Column) -> DataFrame:
        """Pair members with their group leader and each prefix shingle's hub (min ``sort_key``)."""
        hub = F.min(F.struct(sort_key.alias("preference"), "size", "rest", "leader"))
        hubs = postings.groupBy("shingle").agg(
            hub.alias("hub"), F.count("*").alias("n")
        )
        hubs = hubs.filter(F.col("n") > 1).select(
            "shingle", "hub.size", "hub.rest", "hub.leader"
        )
        candidates = self._filtered_pairs(postings, self._work.keep(hubs))
        hub_leaders = candidates.select("group", "other_leader")
        leaders = self._groups.selectExpr("group", "leader AS other_text_no").union(
            hub_leaders
        )
        return self._members.join(leaders.distinct(), "group").select(
            "text_no", "other_text_no"
        )

    def _divided_postings(self, members: DataFrame) -> tuple[DataFrame, int, int]:
        """Return the postings, by ``component``, of shingles that still span multiple components.

        Each posting includes its shingle's ``largest`` component. Also returns the posting count
        and the number of candidate pairs with a side outside that component.
        """
        group_components = self._work.keep(
            members.select("group", "component").distinct()
        )
        postings = self._work.keep(self._postings.join(group_components, "group"))
        shingle_stats = self._work.keep(
            postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.max_by("component", "count").alias("largest"),
                F.sum("count").alias("n"),
                (F.sum("count") - F.max("count")).alias("outside"),
            )
            .filter(F.col("outside") > 0)
        )
        totals = shingle_stats.selectExpr(
            "sum(n)", "sum(CAST(n AS DOUBLE) * outside)"
        ).first()
        largest = shingle_stats.select("shingle", "largest")
        return (
            self._work.keep(postings.join(largest, "shingle")),
            totals[0] or 0,
            totals[1] or 0,
        )

    def _pairs_across(self, postings: DataFrame, members: DataFrame) -> DataFrame:
        """Return the cross-component candidate pairs that pass all filters."""
        outside_largest = postings.filter(F.col("component") != F.col("largest"))
        component = F.col("component")
        other_component = F.col("other_component")
        group_pairs = self._work.keep(
            self._filtered_pairs(postings, outside_largest)
            .filter((component == F.col("largest")) | (component < other_component))
            .select("group", "component", "other_group", "other_component")
            .distinct()
        )
        member_pairs = group_pairs.join(members, ["group", "component"]).join(
            _prefix_other_columns(members), ["other_group", "other_component"]
        )
        # Bitmap filter: each differing bit implies a shingle in only one set (Sandes et al., 2020).
        hamming_distance = sum(
            F.bit_count(F.col("signature")[k].bitwiseXOR(F.col("other_signature")[k]))
            for k in range(_SIGNATURE_WORDS)
        )
        max_overlap = F.shiftright(
            F.col("n_shared") + F.col("other_n_shared") - hamming_distance, 1
        )
        return member_pairs.filter(self._is_enough(max_overlap)).select(
            "text_no", "other_text_no"
        )

    def _filtered_pairs(
        self, postings: DataFrame, other_postings: DataFrame
    ) -> DataFrame:
        """Join postings on ``shingle`` and apply the size and positional filters."""
        renamed = _prefix_other_columns(other_postings).withColumnRenamed(
            "other_shingle", "shingle"
        )
        pairs = postings.join(renamed, "shingle")
        return pairs.filter(self._is_enough(F.least("rest", "other_rest")))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        id_cols = ["text_no", "other_text_no"]
        pairs = self._work.keep(pairs.filter(F.col(id_cols[0]) != F.col(id_cols[1])))
        joined = pairs.join(self._sets, "text_no").join(
            _prefix_other_columns(self._sets), "other_text_no"
        )
        overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("bigint")
        return self._work.keep(joined.filter(self._is_enough(overlap)).select(id_cols))

    def _is_enough(self, overlap: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for sets of ``size`` and ``other_size``."""
        total_size = F.col("size") + F.col("other_size")
        return overlap * (self._over + self._under) >= total_size * self._over

    def _components_of(self, edges: DataFrame) -> DataFrame:
        components = connected_components(edges, *edges.columns, self._work)
        return components.withColumnRenamed("node", "text_no")


def _prefix_other_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
