"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Sets with the
same size and prefix form a group, which is filtered once for all its members. Only group pairs that pass the filters
are expanded into candidate pairs and verified on the full sets. Identical sets are deduplicated before the join.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.arrays import with_pushdown_barrier
from plaudit.llm.columns import text_hash
from plaudit.llm.components import connected_components
from plaudit.llm.selection import filter_kept_documents
from plaudit.llm.shingles import SIGNATURE_WORDS, ShingledCorpus
from plaudit.operators.joins import join_dimensions, prefilter_by_keys
from plaudit.runtime.scratch import materialise


@dataclass(frozen=True)
class JoinSettings:
    """Documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    The other settings limit the work per task and do not affect results. Shingles that occur in `hot_documents`
    documents are broadcast instead of counted; with the defaults there are at most four of them per bucket.
    """

    width: int = 5
    threshold: float = 0.8
    shingles_per_bucket: int = 4_000_000
    hot_documents: int = 1_000_000
    groups_per_tile: int = 512

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with the given sizes and overlap meet the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )

    def least_overlap(self, size: Column) -> Column:
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return F.call_function(
            "div",
            size * ratio.numerator + ratio.denominator - 1,
            F.lit(ratio.denominator),
        )


@dataclass(frozen=True)
class PrefixIndex:
    """Prefix index of a corpus, stored as three materialised tables.

    `documents` maps every row to its set `key`. `members` holds the distinct sets with enough shared shingles to
    possibly match, and `groups` holds their distinct (size, prefix) combinations.
    """

    documents: DataFrame
    members: DataFrame
    groups: DataFrame
    settings: JoinSettings

    @classmethod
    def of(
        cls, docs: DataFrame, settings: JoinSettings = JoinSettings()
    ) -> "PrefixIndex":
        """Build the index from the full `text` of each row, lowercasing A-Z.

        A text shorter than the shingle width yields one shingle, and a null or wordless text matches nothing. Every
        row is treated as a document, even if its `doc_id` is duplicated or null. Other columns are ignored.
        """
        hashed = docs.select("doc_id", "text", text_hash())
        corpus = ShingledCorpus.of(
            hashed, settings.width, settings.shingles_per_bucket, settings.hot_documents
        )
        # Shingles unique to a set are its rarest, so they fill the start of its prefix, and often all of it.
        min_overlap = settings.least_overlap(F.col("size"))
        prefix = F.slice(
            "tokens", 1, (F.array_size("tokens") - min_overlap + 1).cast("int")
        )
        # A hash collision between two groups is harmless: it only adds candidate pairs to verify.
        id_cols = {
            "member": F.monotonically_increasing_id(),
            "prefix": prefix,
            "group": F.xxhash64("size", prefix),
        }
        summary = F.struct("size", F.array_size("tokens").alias("shared"), "signature")
        members = (
            corpus.sets_sharing(min_overlap)
            .withColumns(id_cols)
            .withColumn("outline", summary)
            .drop("signature")
        )
        members = materialise(members, "members")
        groups = members.groupBy("group", "size", "prefix").agg(
            F.min("member").alias("leader")
        )
        documents = corpus.documents.select("doc_id", "text_hash", "key", "size")
        return cls(documents, members, materialise(groups, "groups"), settings)

    def pairs(self) -> DataFrame:
        """Return `doc_id`, `other_id` and `similarity` for every matching pair of distinct sets.

        A set is identified by its smallest id, the `set_id` from `membership`. The output grows with the number of
        matching pairs; `components` avoids that cost.
        """
        postings = self._postings(self.groups)
        freqs = postings.groupBy("token").count()
        postings = join_dimensions(postings, token=freqs).withColumns(
            {"cell": F.col("group"), "settled": F.lit(False)}
        )
        cells = self.members.withColumn("cell", F.col("group"))
        matches = self._verified(
            self._expanded(self._cell_pairs(postings, F.lit(True)), cells)
        )

        named = self._named_members()
        dims = {
            end: named.select(
                F.col("member").alias(end), F.col("first.doc_id").alias(f"{end}_id")
            )
            for end in "ab"
        }
        ids = F.array_sort(F.array("a_id", "b_id"))
        return join_dimensions(matches, **dims).select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
        )

    def membership(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `set_id` (the smallest id with the same non-empty set)."""
        assigned = self._placed(self._first_documents())
        return assigned.select(
            "doc_id", "n_shingles", F.col("first.doc_id").alias("set_id")
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

        `kept` flags one document per component, including its duplicate rows, and `text_hash` identifies it.
        Null ids sort last.

        Sets are first verified against one pivot set per prefix token, which connects large near-duplicate clusters
        in linear time. The join then compares only sets in different components, so no connecting edge is missed.
        """
        roots = connected_components(self._verified(self._pivot_pairs()))
        remaining_edges = self._verified(self._pairs_apart(roots))
        if not remaining_edges.isEmpty():
            roots = connected_components(remaining_edges.select("a", "b").union(roots))

        members = materialise(_with_components(self._named_members(), roots), "linked")
        canonical = members.groupBy("component").agg(F.min("first").alias("first"))
        canonical_by_key = join_dimensions(
            members.select("key", "component"), component=canonical
        ).drop("component")
        assigned = self._placed(self._first_documents(canonical_by_key))
        is_kept = F.col("first") == _doc_sort_key()
        return assigned.select(
            "doc_id",
            "n_shingles",
            F.col("first.doc_id").alias("component_id"),
            is_kept.alias("kept"),
            "text_hash",
        )

    def _first_documents(self, canonical_by_key: DataFrame | None = None) -> DataFrame:
        """Return each non-empty set's `first` document, or its `canonical_by_key` entry if that sorts earlier."""
        candidates = self.documents.filter("size > 0").select(
            "key", _doc_sort_key().alias("first")
        )
        candidates = (
            candidates
            if canonical_by_key is None
            else candidates.unionByName(canonical_by_key)
        )
        return candidates.groupBy("key").agg(F.min("first").alias("first"))

    def _named_members(self) -> DataFrame:
        return self.members.select("key", "member").join(self._first_documents(), "key")

    def _placed(self, first_docs: DataFrame) -> DataFrame:
        joined = join_dimensions(self.documents, "left", key=first_docs)
        return joined.withColumns(
            {"n_shingles": F.col("size"), "first": F.coalesce("first", _doc_sort_key())}
        )

    def _postings(self, groups: DataFrame) -> DataFrame:
        """Explode prefixes into one row per `token`. `reach` is the maximum overlap if no rarer token is shared."""
        postings = groups.select("*", F.array_size("prefix").alias("prefix_size"))
        postings = postings.select("*", F.posexplode("prefix").alias("place", "token"))
        max_overlap = (
            self.settings.least_overlap(F.col("size"))
            + F.col("prefix_size")
            - 1
            - F.col("place")
        )
        return postings.withColumn("reach", max_overlap).drop(
            "prefix", "prefix_size", "place"
        )

    def _pivot_pairs(self) -> DataFrame:
        """Pair each member with its prefix tokens' pivots. A token's pivot is a set with the fewest rarer tokens."""
        postings = self._postings(self.groups)
        pivot_order = F.struct(
            (F.col("size") - F.col("reach")).alias("rarer"), "leader", "size", "reach"
        )
        pivots = postings.groupBy("token").agg(F.min(pivot_order).alias("pivot"))
        viable = self.settings.reached(
            F.least("reach", "pivot.reach"), F.col("size"), F.col("pivot.size")
        )
        pairs = (
            join_dimensions(postings, token=pivots)
            .filter(viable)
            .select("group", F.col("pivot.leader").alias("a"))
        )
        members = self.members.select("group", F.col("member").alias("b"))
        return (
            join_dimensions(members, group=pairs.distinct())
            .filter("a != b")
            .select("a", "b")
        )

    def _pairs_apart(self, roots: DataFrame) -> DataFrame:
        """Return all member pairs that pass the filters and belong to different components."""
        cells = _with_components(
            self.members.select("member", "group", "outline"), roots
        )
        cells = materialise(
            cells.withColumn("cell", F.xxhash64("group", "component")), "cells"
        )
        prefixes = (
            cells.select("group", "component", "cell")
            .distinct()
            .join(self.groups, "group")
        )
        postings = self._postings(prefixes.drop("group", "leader"))

        # Flag the groups in a token's largest component as `settled`: they need no comparison with each other.
        by_token = postings.groupBy("token", "component").count().groupBy("token")
        largest_component = F.max_by("component", "count").alias("main")
        token_stats = by_token.agg(
            F.count("*").alias("components"),
            F.sum("count").alias("count"),
            largest_component,
        )
        token_stats = materialise(
            token_stats.filter("components > 1").drop("components"), "lists"
        )
        postings = join_dimensions(
            postings, key_source=self._postings(self.groups), token=token_stats
        )
        postings = postings.withColumn("settled", F.col("component") == F.col("main"))
        is_cross_component = F.col("small.component") != F.col("large.component")
        return self._expanded(self._cell_pairs(postings, is_cross_component), cells)

    def _cell_pairs(self, postings: DataFrame, condition: Column) -> DataFrame:
        """Return the pairs of cells (groups or subsets of groups) that pass the prefix, length and position filters.

        Each token's postings are split into tiles based on their `count`, with `settled` postings in separate tiles.
        """
        postings = materialise(postings, "postings")
        num_tiles = F.ceil(F.col("count") / self.settings.groups_per_tile)
        tile_id = F.pmod(F.xxhash64("cell"), num_tiles) + F.when(
            F.col("settled"), num_tiles
        ).otherwise(0)
        probe_tiles = F.sequence(
            F.lit(0), F.when(F.col("settled"), num_tiles).otherwise(2 * num_tiles) - 1
        )
        # The smaller set of a pair needs at least the overlap required to match a set of its own size.
        small = postings.filter(
            self.settings.reached(F.col("reach"), F.col("size"), F.col("size"))
        )
        small = small.withColumn("tile", F.explode(probe_tiles)).alias("small")
        large = postings.withColumn("tile", tile_id).alias("large")
        sizes = F.col("small.size"), F.col("large.size")
        viable = (sizes[0] <= sizes[1]) & self.settings.reached(
            F.least("small.reach", "large.reach"), *sizes
        )
        candidates = small.join(large, ["token", "tile"]).filter(viable & condition)
        # A `settled` cell may be very large, so put it second, where it is expanded last.
        pair = F.array("small.cell", "large.cell")
        pair = F.when(F.col("small.settled"), F.reverse(pair)).otherwise(pair)
        return candidates.select(
            pair[0].alias("a_cell"), pair[1].alias("b_cell")
        ).distinct()

    def _expanded(self, cell_pairs: DataFrame, cells: DataFrame) -> DataFrame:
        """Expand cell pairs into member pairs that pass the signature filter. Large cells are spread across tasks."""
        pairs = materialise(cell_pairs, "cell_pairs")
        if pairs.isEmpty():
            return pairs.toDF("a", "b")
        a, b = (
            cells.select("member", "cell", "outline").toDF(
                end, f"{end}_cell", f"{end}_set"
            )
            for end in "ab"
        )
        a_expanded = materialise(
            join_dimensions(a, a_cell=pairs).drop("a_cell"), "halves"
        )

        bits = F.col("a_set.signature"), F.col("b_set.signature")
        hamming_distance = sum(
            F.bit_count(bits[0][word].bitwiseXOR(bits[1][word]))
            for word in range(SIGNATURE_WORDS)
        )
        max_overlap = F.shiftright(
            F.col("a_set.shared") + F.col("b_set.shared") - hamming_distance, 1
        ).cast("long")
        viable = self.settings.reached(
            max_overlap, F.col("a_set.size"), F.col("b_set.size")
        )
        candidates = join_dimensions(b, b_cell=a_expanded).filter(
            viable & (F.col("a") != F.col("b"))
        )
        return candidates.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs (`a`, `b`) that meet the threshold, with their exact `similarity`."""
        pairs = materialise(pairs, "candidates")
        if pairs.isEmpty():
            return pairs.withColumn("similarity", F.lit(1.0))

        def get_sets(end: str) -> DataFrame:
            sets = self.members.select(
                F.col("member").alias(end),
                F.struct("size", "tokens").alias(f"{end}_set"),
            )
            return prefilter_by_keys(sets, pairs, end)

        overlap = with_pushdown_barrier(
            F.array_size(F.array_intersect("a_set.tokens", "b_set.tokens")).cast("long")
        )
        sizes = F.col("a_set.size"), F.col("b_set.size")
        compared = join_dimensions(pairs, b=get_sets("b"), a=get_sets("a")).withColumn(
            "overlap", overlap
        )
        similarity = F.col("overlap") / (sizes[0] + sizes[1] - F.col("overlap"))
        matches = compared.filter(self.settings.reached(F.col("overlap"), *sizes))
        return materialise(
            matches.select("a", "b", similarity.alias("similarity")), "links"
        )


def _doc_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")


def _with_components(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(roots.withColumnRenamed("node", "member"), "member", "left")
    return joined.withColumn("component", F.coalesce("root", "member")).drop("root")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate component, preserving all columns.

    Texts without words are all kept, except for duplicate rows.
    """
    return filter_kept_documents(docs, PrefixIndex.of(docs, settings).components())
