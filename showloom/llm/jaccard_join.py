"""Exact Jaccard self-join of documents on their word n-grams, using prefix filtering.

Shingles are ordered by ascending corpus frequency. Two similar sets must share a shingle in their prefixes, so only
sets with a common prefix token are compared. Comparisons run in bounded-size buckets (cells) rather than pair by
pair, which shuffles a set once per cell and avoids materializing every pair in a group of near-duplicates:

1. Deduplicate identical sets. Drop sets whose prefix tokens are all unique, since they cannot match another set.
2. Assign each set a head: the most representative set containing its most frequent prefix token. Sets with the same
   head share a cell, or several if there are many, and are compared within their cell and with their head.
3. Join cells on prefix tokens and compare the remaining pairs. When grouping, pairs already connected by the
   within-cell pass are skipped, so a large group of near-duplicates costs about one comparison per member.

Shingles are compared by 55 bits of their hash, and whole sets by 128 bits. Per-group aggregates are materialized
before being joined back, since Spark splits a skewed partition only if no aggregation feeds the join directly.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from showloom.llm import arrays
from showloom.llm.blocks import BLOCK_BYTES, Blocks
from showloom.llm.counts import KeyCounts, aggregate_corpus_counts, decode_global_counts
from showloom.llm.frames import Columns, apply_preserving_columns, store
from showloom.llm.prefix_filters import (
    SIMILAR_PAIRS_SCHEMA,
    Threshold,
    find_similar_pairs,
)
from showloom.llm.words import split_words
from showloom.operators.components import connected_components
from showloom.session import has_rows

_PROFILES_SCHEMA = (
    "block long, row long, doc_id long, size long, digest binary, tokens array<long>"
)
_GROUP_COLUMN_TYPES = {
    "n_shingles": "long",
    "component_id": "long",
    "group_size": "long",
    "is_first": "boolean",
}

# Fixed per-set overhead, in tokens, which limits the number of small sets in a cell.
_SET_TOKENS = 64


class JaccardJoin:
    """Find documents whose sets of `width`-word shingles have a Jaccard similarity of at least `similarity`.

    Text is split on whitespace, with A-Z lowercased. A text shorter than `width` words yields one shingle. A null or
    blank text has no shingles and matches nothing. Repeated rows are treated as exact duplicates.
    `cell_tokens` and `block_bytes` bound per-task memory and do not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        similarity: float = 0.8,
        cell_tokens: int = 500_000,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        threshold = Threshold.of(similarity)
        self._threshold = threshold
        self._cell_tokens = cell_tokens
        self._blocks = Blocks.of(docs, block_bytes)
        frequencies = aggregate_corpus_counts(
            self._blocks,
            lambda batch: [_build_shingle_sets(batch["text"], width)[0]],
            key_bits=32,
        )
        self._profiles = store(
            self._blocks.map_with(
                frequencies,
                lambda block_id, batch, counts: _profiles(
                    block_id, batch, decode_global_counts(counts), width, threshold
                ),
                _PROFILES_SCHEMA,
            )
        )
        candidate_sets = self._profiles.where("size(tokens) > 0").select(
            "digest", "size", "tokens"
        )
        self._sets = store(
            candidate_sets.dropDuplicates(["digest"]).withColumn(
                "set_id", monotonically_increasing_id()
            )
        )

    def groups(self) -> DataFrame:
        """Label each document with its connected component in the graph of similar pairs.

        Adds `n_shingles`, `component_id` (the group's smallest doc_id; null if it has only null ids),
        `group_size`, and `is_first`, which marks exactly one row with that id in each group.
        """
        within_cell_edges = self._links_within_cells(spanning=True)
        components = _find_components(within_cell_edges)
        if has_rows(cross_cell_edges := self._links_between_cells(components)):
            components = _find_components(within_cell_edges.union(cross_cell_edges))
        labels = self._sets.join(components, "set_id", "left")
        labels = labels.select("digest", coalesce("group", "set_id").alias("group"))

        rows = self._profiles.select(
            "block", "row", "doc_id", "digest", col("size").alias("n_shingles")
        )
        members = store(rows.join(labels, "digest").drop("digest"))
        sort_key = struct(
            col("doc_id").isNull().alias("is_null"), "doc_id", "block", "row"
        )
        group_stats = members.groupBy("group").agg(
            F.min(sort_key).alias("first"), count("*").alias("group_size")
        )
        grouped = members.join(store(group_stats), "group")
        grouped = grouped.select(
            "block",
            "row",
            "n_shingles",
            "first.doc_id",
            "group_size",
            col("first") == sort_key,
        )
        singletons = rows.where("digest IS NULL").select(
            "block", "row", "n_shingles", "doc_id", lit(1), lit(True)
        )
        annotations = store(
            grouped.union(singletons).toDF("block", "row", *_GROUP_COLUMN_TYPES)
        )
        return self._blocks.annotate(
            annotations,
            _align_group_columns,
            ", ".join(map(" ".join, _GROUP_COLUMN_TYPES.items())),
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of distinct sets once: `left`, `right` (set ids), `overlap` and `jaccard`.

        A group of n near-duplicates yields about n^2 / 2 pairs; `groups` avoids this quadratic cost.
        """
        return self._links_within_cells(spanning=False).union(
            self._links_between_cells(None)
        )

    def members(self) -> DataFrame:
        """Map `doc_id` to `set_id` for documents that may have a match. Exact duplicates share a `set_id`."""
        return self._profiles.join(
            self._sets.select("digest", "set_id"), "digest"
        ).select("doc_id", "set_id")

    @cached_property
    def _postings(self) -> DataFrame:
        """Inverted index of shared prefix tokens, with each token's set count (`holders`) and `head` set."""
        numerator, denominator = self._threshold
        sets = self._sets.withColumn("listed", size("tokens").cast("long"))
        prefix = F.slice(
            "tokens",
            1,
            expr(
                f"int(listed + 1 - (size * {numerator} + {denominator - 1}) DIV {denominator})"
            ),
        )
        postings = sets.select(
            "set_id", "size", "listed", posexplode(prefix).alias("position", "token")
        )
        postings = postings.select(
            "token", "set_id", "size", (col("listed") - col("position")).alias("rest")
        )
        head_id = F.max(struct(col("rest") / col("size"), "set_id"))["set_id"]
        token_stats = postings.groupBy("token").agg(
            count("*").alias("holders"), head_id.alias("head")
        )
        return store(postings.join(store(token_stats.where("holders > 1")), "token"))

    @cached_property
    def _followers(self) -> DataFrame:
        """Sets that share a prefix token, each with its assigned `head` set and `home` cell."""
        head = max_by("head", struct("holders", "token")).alias("head")
        assignments = self._deal(
            self._postings.groupBy("set_id", "size").agg(head), "head"
        )
        return store(
            assignments.withColumnRenamed("cell", "home").join(
                self._sets.select("set_id", "tokens"), "set_id"
            )
        )

    def _deal(self, sets: DataFrame, *key_cols: str) -> DataFrame:
        """Assign a `cell` by hashing `key_cols`. Small groups share cells; large ones are salted across several."""
        sets = store(sets)
        cells_needed = ceil(F.sum(col("size") + _SET_TOKENS) / self._cell_tokens)
        n_cells = 4 * (sets.agg(cells_needed).first()[0] or 1)
        salt = pmod(xxhash64("set_id"), col("parts"))
        sized_sets = sets.join(
            store(sets.groupBy(*key_cols).agg(cells_needed.alias("parts"))),
            list(key_cols),
        )
        return sized_sets.withColumn(
            "cell", pmod(xxhash64(*key_cols, salt), lit(n_cells))
        ).drop("parts")

    def _links_within_cells(self, spanning: bool) -> DataFrame:
        threshold = self._threshold
        candidate_sets = self._followers
        head_cells = candidate_sets.select(
            col("head").alias("set_id"), col("home").alias("cell")
        ).distinct()
        replicated_heads = candidate_sets.join(head_cells, "set_id").where(
            "cell != home"
        )

        def compare_sets(batch: pa.Table) -> pa.Table:
            batch = batch.sort_by("size")
            ids = batch["set_id"].to_numpy()
            heads = batch["head"].to_numpy()
            in_home_cell = batch["home"].to_numpy() == batch["cell"].to_numpy()

            def should_compare(row: int, others: np.ndarray) -> np.ndarray:
                if in_home_cell[row]:
                    return in_home_cell[others] | (ids[others] == heads[row])
                return in_home_cell[others] & (heads[others] == ids[row])

            return find_similar_pairs(
                batch, threshold, ids if spanning else None, should_compare
            )

        cell_members = candidate_sets.withColumn("cell", col("home")).unionByName(
            replicated_heads
        )
        return store(
            cell_members.groupBy("cell").applyInArrow(
                compare_sets, SIMILAR_PAIRS_SCHEMA
            )
        )

    def _links_between_cells(self, components: DataFrame | None) -> DataFrame:
        """Find similar pairs not covered by the within-cell pass, skipping any already connected in `components`."""
        threshold = self._threshold
        spanning = components is not None
        sets = self._followers.select("set_id", "size", "head")
        if spanning:
            # For each head, partition the sets outside its component separately from those inside it.
            sets = sets.join(components, "set_id", "left").join(
                components.toDF("head", "head_group"), "head", "left"
            )
            is_disconnected = ~coalesce("group", "set_id").eqNullSafe(
                coalesce("head_group", "head")
            )
            sets = sets.withColumns(
                {"group": coalesce("group", "set_id"), "strays": is_disconnected}
            )
        else:
            sets = sets.withColumns({"group": col("set_id"), "strays": lit(False)})
        assignments = store(
            self._deal(sets, "head", "strays").select("set_id", "group", "cell")
        )
        cell_pairs = store(self._meetings(self._postings.join(assignments, "set_id")))

        def compare_sets(cell_pair: tuple, batch: pa.Table) -> pa.Table:
            batch = batch.sort_by("size")
            ids, heads, home_cells, cells = (
                batch[name].to_numpy() for name in ("set_id", "head", "home", "cell")
            )

            def should_compare(row: int, others: np.ndarray) -> np.ndarray:
                already_compared = (
                    (home_cells[others] == home_cells[row])
                    | (ids[others] == heads[row])
                    | (heads[others] == ids[row])
                )
                return ~already_compared & (
                    (cells[others] != cells[row]) | (cell_pair[0] == cell_pair[1])
                )

            return find_similar_pairs(
                batch,
                threshold,
                batch["group"].to_numpy() if spanning else None,
                should_compare,
            )

        cell_members = self._followers.join(assignments, "set_id")
        schema = cell_members.select(
            "*", col("cell").alias("low"), col("cell").alias("high")
        ).schema
        candidates = cell_members.groupBy("cell").cogroup(cell_pairs.groupBy("cell"))
        candidates = candidates.applyInArrow(
            lambda batch, pairs: _route_candidate_sets(batch, pairs, threshold), schema
        )
        return store(
            candidates.groupBy("low", "high").applyInArrow(
                compare_sets, SIMILAR_PAIRS_SCHEMA
            )
        )

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Return cell pairs (`cell`, `partner`) in which sets from different groups share a prefix `token`.

        Pairs are emitted in both directions. Cells that contain a token only for its dominant group are never
        joined with each other.
        """
        single_group = when(F.min("group") == F.max("group"), F.min("group")).alias(
            "group"
        )
        bounds = F.min("size").alias("size"), F.max("rest").alias("rest")
        cell_stats = store(
            postings.groupBy("token", "cell").agg(
                single_group, *bounds, count("*").alias("sets")
            )
        )
        group_counts = cell_stats.groupBy("token", "group").agg(
            F.sum("sets").alias("sets")
        )
        dominant_group = max_by(
            "group", struct(col("group").isNotNull(), "sets", "group")
        ).alias("leading")
        non_dominant_cells = cell_stats.join(
            group_counts.groupBy("token").agg(dominant_group), "token"
        ).where("(group = leading) IS NOT TRUE")
        partners = cell_stats.select(
            "token", struct("cell", "group", "size", "rest").alias("other")
        )
        can_be_similar = self._threshold.is_met(
            least("rest", "other.rest"), col("size"), col("other.size")
        )
        pairs = (
            non_dominant_cells.join(partners, "token")
            .where("(group = other.group) IS NOT TRUE")
            .where(can_be_similar)
        )
        directions = [
            struct(col(cell).alias("cell"), col(partner).alias("partner"))
            for cell, partner in (("cell", "other.cell"), ("other.cell", "cell"))
        ]
        return pairs.select("token", inline(array_distinct(array(*directions))))


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with its columns unchanged."""
    return apply_preserving_columns(
        docs, lambda df: JaccardJoin(df, width, similarity).groups().where("is_first")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return store(
        connected_components(
            edges.select("left", "right").toDF("node", "neighbour")
        ).toDF("set_id", "group")
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[KeyCounts, np.ndarray, np.ndarray]:
    """Return the shingles with their document frequencies, and each text's set as a ragged array of indexes."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    # Zero-pad short texts to one full shingle.
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(lengths + padding - width + 1, 0)
    starts = arrays.ranges(arrays.lengths_to_offsets(lengths + padding)[:-1], counts)
    keys, indexes = np.unique(
        arrays.hash_windows(padded, width)[starts], return_inverse=True
    )

    entries = np.sort(np.repeat(np.arange(len(counts)), counts) << 32 | indexes)
    entries = entries[arrays.run_offsets(entries)[:-1]]
    indexes = entries & 0xFFFFFFFF
    offsets = np.searchsorted(entries, np.arange(len(counts) + 1) << 32)
    return (keys, np.bincount(indexes)), indexes, offsets


def _profiles(
    block_id: int,
    docs: pa.Table,
    frequencies: np.ndarray,
    width: int,
    threshold: Threshold,
) -> pa.Table:
    """Compute the size, digest and tokens of each document's shingle set.

    The digest is null if no prefix token is shared. Tokens are emitted once per digest in the block.
    """
    (keys, _), indexes, offsets = _build_shingle_sets(docs["text"], width)
    sizes = np.diff(offsets)
    is_shared = frequencies[indexes] > 1
    shared_counts = arrays.row_sums(is_shared, offsets)
    is_candidate = (sizes > 0) & threshold.in_prefix(shared_counts, sizes)

    digest_halves = np.column_stack(
        [
            arrays.row_sums(hashes[indexes], offsets)
            for hashes in (keys, arrays.mix64(keys))
        ]
    )
    digests = arrays.binary_array(digest_halves.ravel(), np.arange(len(docs) + 1) * 2)
    emits_tokens = np.zeros(len(docs), bool)
    emits_tokens[np.unique(digest_halves, axis=0, return_index=True)[1]] = True
    emits_tokens &= is_candidate

    # A token packs the shingle's log frequency into the high bits above its hash, so tokens sort rarest first.
    token_indexes = indexes[is_shared & np.repeat(emits_tokens, sizes)]
    log_frequency = (
        frequencies[token_indexes].astype(np.float32).view(np.int32)
        - np.float32(1).view(np.int32)
        >> 21
    )
    tokens = log_frequency.astype(np.int64) << 55 | (
        keys[token_indexes] >> np.uint64(9)
    ).astype(np.int64)
    token_offsets = arrays.lengths_to_offsets(shared_counts * emits_tokens)
    for start, end in pairwise(np.unique(token_offsets)):
        tokens[start:end].sort()
    return pa.table(
        {
            "block": np.full(len(docs), block_id),
            "row": np.arange(len(docs)),
            "doc_id": docs["doc_id"],
            "size": sizes,
            "digest": pc.if_else(is_candidate, digests, None),
            "tokens": arrays.list_array(tokens, token_offsets),
        }
    )


def _route_candidate_sets(
    sets: pa.Table, cell_pairs: pa.Table, threshold: Threshold
) -> pa.Table:
    """For each partner cell, emit this cell's sets that contain a prefix token shared with that partner."""
    tokens, offsets = arrays.list_values(sets["tokens"])
    rows = arrays.row_numbers(offsets)
    in_prefix = threshold.in_prefix(
        offsets[rows + 1] - np.arange(len(tokens)), sets["size"].to_numpy()[rows]
    )
    token_order = np.flatnonzero(in_prefix)[np.argsort(tokens[in_prefix])]
    tokens, rows = tokens[token_order], rows[token_order]

    cell_pairs = cell_pairs.sort_by("partner")
    partners = cell_pairs["partner"].to_numpy()
    shared_tokens = cell_pairs["token"].to_numpy()
    match_starts = np.searchsorted(tokens, shared_tokens)
    counts = np.searchsorted(tokens, shared_tokens, "right") - match_starts
    bounds = arrays.run_offsets(partners)
    rows_by_partner = [
        np.unique(rows[arrays.ranges(match_starts[start:end], counts[start:end])])
        for start, end in pairwise(bounds)
    ]
    candidates = sets.take(np.concatenate([rows[:0], *rows_by_partner]))
    cell = candidates["cell"].to_numpy()
    partner = np.repeat(partners[bounds[:-1]], [len(part) for part in rows_by_partner])
    low = np.minimum(cell, partner)
    high = np.maximum(cell, partner)
    return candidates.append_column("low", [low]).append_column("high", [high])


def _align_group_columns(_: pa.Table, findings: pa.Table) -> Columns:
    ordered = findings.sort_by("row")
    return {name: ordered[name] for name in _GROUP_COLUMN_TYPES}
