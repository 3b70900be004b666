"""Exact Jaccard similarity self-join of documents on their word n-grams.

Implements PPJoin+ (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"). With n-grams
sorted in a global rarest-first order, two similar sets must share an n-gram within a short prefix of each.
Candidate pairs that share a prefix n-gram go through length, positional and suffix filters before their
overlap is computed. Each pair is verified only once, at its first common n-gram.

Identical sets are deduplicated before the join. Posting lists of prefix n-grams are grouped into bundles
keyed by a set they have in common (the *hub*), so near-duplicates are shuffled to one group instead of one
per n-gram. Each bundle is split into slices of bounded size, and a task joins a *tile* of one or two slices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.arrays import lengths_to_offsets, owners, concat_ranges
from postsift.llm.frames import (
    attach,
    index_range,
    join_skewed_totals,
    row_key,
    materialize,
)
from postsift.llm.shingle_sets import SimilarityConfig, build_ordered_shingle_sets
from postsift.operators.graphs import connected_components
from postsift.operators.lookup import LookupTable
from postsift.sources.storage import ObservedMetrics

SETS_PER_SLICE = 128
# A set with more n-grams than this occupies multiple slots in a slice.
_GRAMS_PER_SLOT = 2048
_SUFFIX_CELL_BITS = 6


def find_similarity_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sets_per_slice: int = SETS_PER_SLICE,
) -> DataFrame:
    """Return one row per document with its cluster (connected component of the similarity graph).

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and
    ``component_size``. Text is lowercased (A-Z only) and tokenized on ASCII whitespace. Text shorter than
    the shingle size yields a single shingle; null or blank text has no shingles and forms a singleton
    cluster. Duplicate rows match like any other identical documents. A null id is clustered too, but is used
    as the cluster id only if the cluster has no non-null id. Empty input produces an empty result.

    Pairs already known to be in the same cluster are skipped, so the cost of a large near-duplicate group
    is roughly linear in its size. No edge that would merge two clusters is missed.
    """
    return _compute_clusters(docs, similarity, sets_per_slice).drop("doc", "is_first")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sets_per_slice: int = SETS_PER_SLICE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a document-to-representative mapping.

    The first DataFrame has ``doc_a``, ``doc_b`` and ``jaccard``, with each set represented by its smallest
    document id. The second maps every ``doc_id`` to that ``representative``. Edge cases are handled as in
    ``find_similarity_clusters``, but here the cost grows with the number of similar pairs.
    """
    join = _PrefixJoin(docs, similarity, sets_per_slice)
    pairs = join.within_slices(every_link=True).unionByName(join.across_slices(None))
    lookup = LookupTable(
        join.copies().select("set_id", F.col("first.doc_id").alias("representative")),
        "set_id",
    )
    for side in ("a", "b"):
        pairs = lookup.attach(pairs.withColumnRenamed(side, "set_id")).drop("set_id")
        pairs = pairs.withColumnRenamed("representative", side)
    sorted_ids = F.array_sort(F.array("a", "b"))
    members = lookup.attach(join.documents.select("doc_id", "set_id"))
    return (
        pairs.select(
            sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b"), "jaccard"
        ),
        members.select(
            "doc_id", F.coalesce("representative", "doc_id").alias("representative")
        ),
    )


def deduplicate_by_similarity(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving the input columns.

    Ties between rows with the same id are broken deterministically by row content.
    """
    duplicates = _compute_clusters(docs, similarity, SETS_PER_SLICE).filter(
        F.col("component_size") > 1
    )
    # Documents absent from these counts are kept. A count of 0 drops the document; the rest occur more than once.
    counts = (
        duplicates.groupBy("doc")
        .agg(F.count_if("is_first").alias("rows"))
        .filter(F.col("rows") != 1)
    )
    joined, count_col = attach(
        docs.select(row_key().alias("doc"), F.struct("*").alias("row")),
        F.col("doc"),
        counts,
    )
    deduped = (
        joined.filter(F.col(count_col) > 1)
        .groupBy("doc")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return (
        joined.filter(F.col(count_col).isNull())
        .select("row")
        .union(deduped.select("row"))
        .select("row.*")
    )


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, sets_per_slice: int
) -> DataFrame:
    join = _PrefixJoin(docs, similarity, sets_per_slice)
    sets = connected_components(
        join.copies().withColumn("node", F.col("set_id")),
        join.within_slices(every_link=False),
    )
    sets = materialize(sets.drop("node"))
    if join.has_split_bundles:
        cross_slice_edges = join.across_slices(sets.select("set_id", "component"))
        sets = connected_components(
            sets.withColumnRenamed("component", "node"), cross_slice_edges
        )
    clusters = sets.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("members")
    )
    cluster_by_set = (
        LookupTable(clusters, "component")
        .attach(sets.select("set_id", "component"))
        .drop("component")
    )
    clustered_docs = LookupTable(cluster_by_set, "set_id").attach(
        join.documents.drop("grams")
    )
    return clustered_docs.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
        "doc",
        (F.coalesce("first.doc", "doc") == F.col("doc")).alias("is_first"),
    )


class _PrefixJoin:
    """Materializes a corpus's shingle sets and bundles, and joins them in two passes that together cover all pairs."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, sets_per_slice: int
    ):
        self.similarity = similarity
        self.sets_per_slice = sets_per_slice
        self.documents = materialize(build_ordered_shingle_sets(docs, similarity))
        self.linkable = self.documents.filter(F.col("set_id").isNotNull())
        self.sets = materialize(
            self.linkable.select("set_id", "size", "grams").dropDuplicates(["set_id"])
        )
        metrics = ObservedMetrics(split=F.count_if(F.col("slices") > 1))
        self.members = materialize(metrics.over(self._bundles()))
        self.has_split_bundles = metrics["split"] > 0

    def copies(self) -> DataFrame:
        """Return each set's representative document (``first``) and document count (``copies``)."""
        first_doc = F.min(
            F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "doc")
        )
        return self.linkable.groupBy("set_id").agg(
            first_doc.alias("first"), F.count("*").alias("copies")
        )

    def within_slices(self, every_link: bool) -> DataFrame:
        """Self-join each slice, replicating the bundle's centre set to every slice to connect near-duplicates."""
        slice_ids = F.when(F.col("is_centre"), index_range(F.col("slices"))).otherwise(
            F.array("slice")
        )
        tiles = F.transform(slice_ids, lambda slice_id: F.array(slice_id, slice_id))
        set_id = F.col("set_id")
        members = self.members.withColumns(
            {"tiles": tiles, "label": set_id, "side": set_id, "met": set_id}
        )
        return self._join_tiles(members, every_link)

    def across_slices(self, components: DataFrame | None) -> DataFrame:
        """Join sets from different slices, which ``within_slices`` does not compare.

        If ``components`` gives each set's current ``component``, return edges between components and skip all
        pairs within a bundle's largest component. If it is None, return every similar pair.
        """
        members = self.members.filter((F.col("slices") > 1) & ~F.col("is_centre"))
        if components is None:
            members = members.withColumn("label", F.col("set_id"))
        else:
            members = members.join(
                components.withColumnRenamed("component", "label"), "set_id"
            )
        label_sizes = members.groupBy("hub", "label").agg(
            F.sum("places").alias("places")
        )
        largest = F.max(F.struct("places", "label"))
        slice_counts = label_sizes.groupBy("hub").agg(
            largest.label.alias("core"),
            self._slices(largest.places).alias("inner"),
            self._slices(F.sum("places") - largest.places).alias("outer"),
        )
        members = join_skewed_totals(
            members, slice_counts.filter(F.col("outer") > 0), "hub"
        )
        n_inner = F.col("inner")
        n_outer = F.col("outer")
        in_core = F.col("label") == F.col("core")
        slice_id = F.when(in_core, n_outer + _assign_slice(n_inner)).otherwise(
            _assign_slice(n_outer)
        )
        paired_slices = index_range(
            F.when(in_core, n_outer).otherwise(n_outer + n_inner)
        )
        tiles = F.transform(
            paired_slices,
            lambda other_slice: F.sort_array(F.array(F.col("side"), other_slice)),
        )
        members = members.withColumns(
            {"side": slice_id, "met": F.col("slice")}
        ).withColumn("tiles", tiles)
        return self._join_tiles(members, every_link=components is None)

    def _bundles(self) -> DataFrame:
        """Return one row per ``hub`` and member set, with the ``positions`` of the n-grams that map to that hub."""
        size, n_shared = F.col("size"), F.size("grams")
        prefix = F.slice(
            "grams", 1, n_shared - F.ceil(size * self.similarity.percent / 100) + 1
        )
        postings = self.sets.select(
            "set_id",
            size,
            n_shared.alias("shared"),
            F.posexplode(prefix).alias("position", "gram"),
        )
        gram_stats = postings.groupBy("gram").agg(
            F.min(F.struct(size - F.col("shared"), "set_id")).set_id.alias("hub"),
            F.min(size).alias("smallest"),
            F.count("*").alias("length"),
        )
        # Apply the positional filter against the smallest set in the posting list, which requires the least overlap.
        remaining = (F.col("shared") - F.col("position")).cast("bigint")
        matched = join_skewed_totals(
            postings, gram_stats.filter(F.col("length") > 1), "gram"
        )
        members = materialize(
            matched.filter(self.similarity.reached(remaining, size, F.col("smallest")))
            .groupBy("hub", "set_id")
            .agg(
                F.collect_list("position").alias("positions"),
                F.min(size - remaining).alias("rarer_grams"),
                F.ceil(F.max("shared") / _GRAMS_PER_SLOT).alias("places"),
            )
        )
        bundles = members.groupBy("hub").agg(
            self._slices(F.sum("places")).alias("slices"),
            F.min(F.struct("rarer_grams", "set_id")).set_id.alias("centre"),
            F.count("*").alias("length"),
        )
        return join_skewed_totals(
            members, bundles.filter(F.col("length") > 1), "hub"
        ).select(
            "hub",
            "set_id",
            "positions",
            "places",
            "slices",
            _assign_slice(F.col("slices")).alias("slice"),
            (F.col("set_id") == F.col("centre")).alias("is_centre"),
        )

    def _slices(self, n_slots: Column) -> Column:
        return F.ceil(n_slots / self.sets_per_slice)

    def _join_tiles(self, members: DataFrame, every_link: bool) -> DataFrame:
        similarity = self.similarity
        columns = ["hub", "size", "grams", "positions", "label", "side", "met"]
        tiled = members.join(self.sets, "set_id").select(
            *columns, F.explode("tiles").alias("tile")
        )
        return tiled.groupBy("hub", "tile").applyInArrow(
            lambda tile: _join_tile(tile, similarity, every_link),
            "a binary, b binary, jaccard double",
        )


def _assign_slice(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("hub", "set_id"), n_slices)


def _join_tile(
    tile: pa.Table, similarity: SimilarityConfig, every_link: bool
) -> pa.Table:
    """Return similarity edges between labels, either within one slice or across two.

    Pairs with the same ``met`` value are skipped because they have already been handled.
    """
    labels, sides, prior_groups = (
        tile[name].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        for name in ("label", "side", "met")
    )
    first_slice, second_slice = tile["tile"][0].as_py()
    index = _PrefixIndex(
        tile["grams"].combine_chunks(), tile["size"].to_numpy(), similarity
    )
    left_rows, right_rows, similarities = [], [], []
    for probe, positions in enumerate(tile["positions"].to_numpy()):
        candidate_mask = (labels != labels[probe]) & (
            prior_groups != prior_groups[probe]
        )
        candidate_mask[:probe] = False
        if first_slice != second_slice:
            candidate_mask &= sides != sides[probe]
        if not candidate_mask.any():
            continue
        for match, jaccard in zip(*index.links(probe, positions, candidate_mask)):
            if labels[match] != labels[probe]:
                left_rows.append(probe)
                right_rows.append(match)
                similarities.append(jaccard)
                if not every_link:
                    labels[labels == labels[match]] = labels[probe]
    a, b = (
        tile["label"].take(pa.array(rows, pa.int64()))
        for rows in (left_rows, right_rows)
    )
    return pa.table({"a": a, "b": b, "jaccard": pa.array(similarities, pa.float64())})


class _PrefixIndex:
    """Inverted index over the prefixes of a tile's sets. Offsets refer to the flattened array of all their n-grams."""

    def __init__(
        self, grams: pa.ListArray, sizes: np.ndarray, similarity: SimilarityConfig
    ):
        flat_grams = grams.flatten()
        lengths = grams.value_lengths().to_numpy()
        self.similarity, self.sizes = similarity, sizes
        self.ids = flat_grams.dictionary_encode().indices.to_numpy()
        self.cells = flat_grams.to_numpy() & ((1 << _SUFFIX_CELL_BITS) - 1)
        self.owners = owners(lengths)
        bounds = lengths_to_offsets(lengths)
        self.starts, self.ends = bounds[:-1], bounds[1:]
        self.prefix_lengths = lengths - (sizes * similarity.percent + 99) // 100 + 1
        prefix_offsets = concat_ranges(self.starts, self.prefix_lengths)
        self.postings = prefix_offsets[
            np.argsort(self.ids[prefix_offsets], kind="stable")
        ]
        self.posted_ids = self.ids[self.postings]
        self.histograms = self._histograms(self.starts, lengths)

    def links(
        self, probe: int, positions: np.ndarray, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Jaccard similarities of the sets that match ``probe``.

        Only considers sets in ``candidate_mask`` whose first common n-gram is at one of the probe's ``positions``.
        """
        start = self.starts[probe]
        end = self.ends[probe]
        size = self.sizes[probe]
        candidates, probe_offsets, offsets = self._first_meetings(probe)
        sizes = self.sizes[candidates]
        probe_remaining = end - probe_offsets
        remaining = self.ends[candidates] - offsets
        keep = np.flatnonzero(
            candidate_mask[candidates]
            & np.isin(probe_offsets - start, positions)
            # Length filter: overlap is bounded by the size of the smaller set.
            & self.similarity.reached(np.minimum(size, sizes), size, sizes)
            # Positional filter: overlap is bounded by the shorter suffix starting at the first common n-gram.
            & self.similarity.reached(
                np.minimum(probe_remaining, remaining), size, sizes
            )
        )
        # Suffix filter: with both suffixes bucketed the same way, overlap is bounded by the sum of per-bucket minimums.
        probe_histograms = self._suffix_histograms(
            np.full(len(keep), probe), probe_offsets[keep]
        )
        max_overlap = np.minimum(
            probe_histograms, self._suffix_histograms(candidates[keep], offsets[keep])
        ).sum(axis=1)
        keep = keep[self.similarity.reached(max_overlap, size, sizes[keep])]

        in_probe = np.isin(
            self.ids[concat_ranges(offsets[keep], remaining[keep])],
            self.ids[start:end],
            kind="table",
        )
        overlaps = np.bincount(owners(remaining[keep])[in_probe], minlength=len(keep))
        is_match = self.similarity.reached(overlaps, size, sizes[keep])
        return (
            candidates[keep][is_match],
            (overlaps / (size + sizes[keep] - overlaps))[is_match],
        )

    def _first_meetings(self, probe: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sets sharing a prefix n-gram with ``probe`` and the first such n-gram's offset on each side."""
        prefix = self.ids[self.starts[probe] :][: self.prefix_lengths[probe]]
        low, high = (
            np.searchsorted(self.posted_ids, prefix, side) for side in ("left", "right")
        )
        offsets = self.postings[concat_ranges(low, high - low)]
        candidates, first_indices = np.unique(self.owners[offsets], return_index=True)
        return (
            candidates,
            self.starts[probe] + owners(high - low)[first_indices],
            offsets[first_indices],
        )

    def _suffix_histograms(self, sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.histograms[sets] - self._histograms(
            self.starts[sets], offsets - self.starts[sets]
        )

    def _histograms(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        n_buckets = 1 << _SUFFIX_CELL_BITS
        bucket_indices = (
            owners(lengths) * n_buckets + self.cells[concat_ranges(starts, lengths)]
        )
        return np.bincount(bucket_indices, minlength=len(starts) * n_buckets).reshape(
            -1, n_buckets
        )
