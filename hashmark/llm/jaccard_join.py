"""Exact Jaccard similarity join on word shingles, using rarest-first prefix filtering.

When all sets use the same shingle order, any two sufficiently similar sets share a shingle in
their short prefixes (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008).

1. Identical texts are deduplicated, and each shingle set is sorted by ascending frequency.
2. Sets are joined on their prefix shingles. Buckets with the same representative set are merged
   into one cell, so near-duplicates that share many prefix shingles are compared only once.
3. Within a cell, each pair goes through the length, positional and suffix filters. It is then
   verified only in the cell of its first common shingle.
4. Large cells are split into chunks and processed in two passes. The first joins each chunk with
   itself and with a few anchor sets replicated to every chunk, which connects most
   near-duplicates. The second replicates the sets still outside the cell's largest group to all
   other chunks, which covers the remaining pairs.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame

from hashmark.llm.components import connected_components
from hashmark.llm.exact_dedup import FULL_HASH, ExactDuplicates
from hashmark.llm.prefix_index import LINKS_SCHEMA, find_tile_links
from hashmark.llm.shingles import BLOCK_BYTES, build_frequency_ordered_sets
from hashmark.llm.texts import select_id_and_text, with_original_row
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.joins import join_lookup
from hashmark.operators.prefilter import Sieve
from hashmark.workspace import Stage, stage, temporary_tables

CHUNK_SHINGLES = 1 << 18
LEAST_CHUNK_SHINGLES = 1 << 13
ANCHORS = 8
# Minimum weight of a set, in shingles. This bounds the number of sets in a chunk.
_LEAST_WEIGHT = 128


class JaccardJoin:
    """Matches documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    ASCII letters are lowercased. A text with fewer than `width` words forms a single shingle. A
    text that is null or has no words has no shingles and matches nothing, not even its exact
    duplicates. Long texts are not truncated. Rows with null or duplicate ids are treated as regular
    documents. Other columns may have any name, and empty input produces empty output. Shingles are
    compared on 56 bits of their hashes.

    Args:
        chunk_shingles: Approximate maximum number of shingles per chunk of a cell. Smaller chunks
            are used if this would exceed one task's share of the total.
        block_bytes: Approximate amount of text a task shingles at once. Larger blocks make the
            frequency counts more compact. A block needs about twenty times its size in memory.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        chunk_shingles: int = CHUNK_SHINGLES,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        if not 0 < threshold <= 1 or min(width, chunk_shingles, block_bytes) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )
        self._docs = docs
        self._chunk_shingles = chunk_shingles
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._copies = ExactDuplicates(docs, keep_largest=False)
        texts = with_columns(
            select_id_and_text(self._copies.distinct()), digest=FULL_HASH
        )
        sets = build_frequency_ordered_sets(
            texts, self._copies.n_bytes, width, self._threshold, block_bytes
        )
        self._sets = stage(
            sets.selectExpr(
                "*",
                "monotonically_increasing_id() AS set_no",
                "n_shingles - size(shared) AS n_unique",
            )
        )

    def _postings(self) -> DataFrame:
        """Return prefix postings, where `reach` is the largest set size a position can match."""
        numerator, denominator = self._threshold.as_integer_ratio()
        prefix_length = f"size(shared) - (n_shingles * {numerator} + {denominator - 1}) div {denominator} + 1"
        postings = self._sets.filter("n_unique < n_shingles").selectExpr(
            *("set_no", "n_shingles", "n_unique"),
            f"posexplode(slice(shared, 1, greatest({prefix_length}, 0))) AS (position, shingle)",
        )
        n_remaining = "(n_shingles - n_unique - position)"
        return with_columns(
            postings,
            reach=f"{n_remaining} * {numerator + denominator} div {numerator} - n_shingles",
        )

    def _cell_members(self, keep: Stage) -> DataFrame:
        """Return one row per cell and set, with its `positions`, `home` chunk and `is_anchor`."""
        postings = self._postings()
        buckets = aggregate(
            postings,
            ["shingle"],
            n="count(*)",
            # The set with the fewest unique shingles is closest to the centre of its group.
            cell="min_by(set_no, shiftleft(n_unique, 32) + pmod(xxhash64(set_no), 1L << 32))",
            least_size="min(n_shingles)",
            most_reach="max(reach)",
            sizes="sum(n_shingles)",
            reaches="sum(reach)",
        )
        # Apply the length and positional filters against the best-case match in each bucket.
        joined = join_lookup(
            postings, keep(buckets.filter("n > 1")), ["shingle"], ["set_no"]
        )
        candidates = joined.filter(
            "if(n = 2, sizes - n_shingles, least_size) <= reach"
            " AND n_shingles <= if(n = 2, reaches - reach, most_reach)"
        )
        members = keep(
            aggregate(
                candidates,
                ["cell", "set_no"],
                weight=f"greatest(max(n_shingles - n_unique), {_LEAST_WEIGHT})",
                positions="sort_array(collect_list(position))",
            )
        )
        n_partitions = members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        partition_weight = (
            f"greatest(sum(weight) div {n_partitions}, {LEAST_CHUNK_SHINGLES})"
        )
        chunk_size = min(
            members.selectExpr(partition_weight).first()[0], self._chunk_shingles
        )
        n_chunks = f"least(count(*), ceil(sum(weight) / {chunk_size}))"
        cells = keep(
            aggregate(members, ["cell"], n="count(*)", n_chunks=n_chunks).filter(
                "n > 1"
            )
        )
        return with_columns(
            join_lookup(members, cells, ["cell"], ["set_no"]),
            home="pmod(xxhash64(set_no), n_chunks)",
            is_anchor=f"set_no = cell OR pmod(xxhash64(cell, set_no), n) < {ANCHORS}",
        )

    def _link_tiles(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold
        tile_key = ["cell", "chunk", "party"]
        member_columns = (
            "set_no",
            "positions",
            "group",
            "travels",
            "probes",
            "chunk != home AS visiting",
        )
        sets = self._sets.filter("n_unique < n_shingles").drop("doc_id", "digest")
        tile_sets = tiles.selectExpr(*tile_key, *member_columns).join(sets, "set_no")
        return tile_sets.groupBy(*tile_key).applyInArrow(
            lambda tile: find_tile_links(tile, threshold, spanning), LINKS_SCHEMA
        )

    @staticmethod
    def _anchor_tiles(members: DataFrame) -> DataFrame:
        chunk_expr = (
            "explode(if(is_anchor, sequence(0, n_chunks - 1), array(home))) AS chunk"
        )
        return members.selectExpr(
            "*",
            chunk_expr,
            "0L AS party",
            "set_no AS group",
            "is_anchor AS travels",
            "true AS probes",
        )

    def _stray_tiles(self, members: DataFrame, keep: Stage) -> DataFrame:
        """Build tiles pairing each chunk with batches of sets outside the cell's largest group."""
        groups = aggregate(members, ["cell", "group"], weight="sum(weight)")
        n_batches = f"ceil((sum(weight) - max(weight)) / {self._chunk_shingles})"
        cells = aggregate(
            groups, ["cell"], main="max_by(group, weight)", n_parties=n_batches
        )
        unresolved = join_lookup(
            members, keep(cells.filter("n_parties > 0")), ["cell"], ["set_no"]
        )
        flagged = with_columns(unresolved, travels="group != main")
        build_side = flagged.selectExpr(
            "*",
            "home AS chunk",
            "explode(sequence(0, n_parties - 1)) AS party",
            "false AS probes",
        )
        probe_side = flagged.filter("travels").selectExpr(
            "*",
            "explode(sequence(0, n_chunks - 1)) AS chunk",
            "pmod(xxhash64(set_no, cell), n_parties) AS party",
            "true AS probes",
        )
        return build_side.unionByName(probe_side.filter("chunk != home"))

    @staticmethod
    def _unsettled(members: DataFrame) -> DataFrame:
        """Return the sets that the anchor pass did not compare with all others in their cell."""
        return members.filter("n_chunks > 1 AND NOT is_anchor")

    def _grouping(self, keep: Stage) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds the connected component of each `set_no` as `group`."""

        def with_group(df: DataFrame, components: DataFrame) -> DataFrame:
            joined = df.join(components.toDF("set_no", "group"), "set_no", "left")
            return with_columns(joined, group="coalesce(group, set_no)")

        members = self._cell_members(keep)
        anchor_links = self._link_tiles(self._anchor_tiles(members), spanning=True)
        components = connected_components(anchor_links.drop("jaccard"), keep)
        unresolved = keep(with_group(self._unsettled(members), components))
        if not unresolved.isEmpty():
            remaining_links = keep(
                self._link_tiles(self._stray_tiles(unresolved, keep), spanning=True)
            )
            if not remaining_links.isEmpty():
                components = connected_components(
                    components.union(remaining_links.drop("jaccard")), keep
                )
        return lambda df: with_group(df, components)

    def _classes(self) -> DataFrame:
        """Return each text's `digest`, set size, component and representative flag (`leads`)."""
        with temporary_tables(self._docs.sparkSession) as materialize:
            sets = materialize(self._grouping(materialize)(self._sets.drop("shared")))
            representative_expr = "min(struct(doc_id IS NULL, doc_id, digest))"
            groups = aggregate(
                sets, ["group"], first=representative_expr, n="count(*)"
            ).filter("n > 1")
            return stage(
                join_lookup(
                    sets, materialize(groups), ["group"], ["set_no"], "left"
                ).selectExpr(
                    *(
                        "digest",
                        "n_shingles",
                        "coalesce(first.doc_id, doc_id) AS component_id",
                    ),
                    "coalesce(first.digest = digest, true) AS leads",
                )
            )

    def _per_document(self, by_digest: DataFrame, id_column: str) -> DataFrame:
        doc_hashes = stage(
            select_id_and_text(self._docs).selectExpr(
                "doc_id", f"{FULL_HASH} AS digest"
            )
        )
        return join_lookup(doc_hashes, by_digest, ["digest"], ["doc_id"]).selectExpr(
            "doc_id",
            "n_shingles",
            f"if(n_shingles = 0, doc_id, {id_column}) AS {id_column}",
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and smallest connected id as `component_id`."""
        return self._per_document(self._classes(), "component_id")

    def membership(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and exact-duplicate `representative_id`."""
        texts = self._sets.selectExpr(
            "digest", "n_shingles", "doc_id AS representative_id"
        )
        return self._per_document(texts, "representative_id")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct texts as `doc_a`, `doc_b` and `jaccard`.

        Each text is identified by its representative id. The number of pairs is quadratic in the
        size of a near-duplicate group, so prefer `components` unless you need the pairs themselves.
        """
        with temporary_tables(self._docs.sparkSession) as materialize:
            members = self._cell_members(materialize)
            remaining_tiles = self._stray_tiles(
                with_columns(self._unsettled(members), group="set_no"), materialize
            )
            anchor_links = self._link_tiles(self._anchor_tiles(members), spanning=False)
            links = stage(
                anchor_links.union(self._link_tiles(remaining_tiles, spanning=False))
            )
        ids = self._sets.select("set_no", "doc_id")
        links = join_lookup(links, ids.toDF("set_a", "a"), ["set_a"], ["set_b"])
        links = join_lookup(links, ids.toDF("set_b", "b"), ["set_b"], ["set_a"])
        ordered = with_columns(links, ids="array_sort(array(a, b))")
        return ordered.selectExpr("ids[0] AS doc_a", "ids[1] AS doc_b", "jaccard")

    def distinct(self) -> DataFrame:
        """Return the lowest-id row of each component and all rows without words, unmodified."""
        duplicate_hashes = stage(self._classes().filter("NOT leads").select("digest"))
        has_words = r"text RLIKE '\\S'"
        texts = with_original_row(self._copies.distinct()).filter(has_words)
        hashed = texts.selectExpr(f"{FULL_HASH} AS digest", "original")
        prefilter = Sieve.of(duplicate_hashes, ["digest"])
        false_positives = prefilter.caught(hashed).join(
            duplicate_hashes, "digest", "left_anti"
        )
        blank_docs = with_original_row(self._docs).filter(f"NOT {has_words}")
        unmatched_df, false_positive_df, blank_df = (
            df.select("original.*")
            for df in (prefilter.passed(hashed), false_positives, blank_docs)
        )
        return unmatched_df.union(false_positive_df).union(blank_df)
