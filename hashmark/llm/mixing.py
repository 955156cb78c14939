"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The mixture is a sequence of shards with a fixed number of blocks each. Blocks are allocated to the
sources with the highest quotients target / (2 * allocated blocks + 1). The method is house
monotone (increasing the total never reduces a source's allocation), so apportioning cumulatively
up to each shard boundary gives non-negative integer quotas per shard.

Blocks are sampled after the quotas are fixed. Each source's documents are shuffled by the seed,
and each quota reads the next blocks in that order, wrapping around if the source is upsampled.
No word repeats until its source completes an epoch, and only one document per source is truncated.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, length, when

from hashmark.llm.texts import (
    WORDS,
    collection_literal,
    select_id_and_text,
    with_original_row,
)
from hashmark.llm.weights import SOURCE, Weights, get_source_sizes, resolve_weights
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.ordering import over, with_running_aggregates
from hashmark.workspace import create_literal_df, stage, temporary_tables

MAX_SOURCES = 100_000


def allocate_capped_targets(
    weights: Sequence[Fraction], caps: Sequence[int], total: Fraction
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a cap to the other sources."""
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight]
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]), total * weights[source] / remaining_weight
        )
        total -= targets[source]
        remaining_weight -= weights[source]
    return targets


def compute_shard_quotas(
    spark: SparkSession, votes: Sequence[float], n_blocks: int, shard_blocks: int
) -> DataFrame:
    """Return the block `quota` and `first_block` for each `shard` and `source_no`.

    `votes` holds each source's apportionment weight. Ties go to the earlier source. With n sources
    and h blocks to allocate, a source's allocation lies between its rounded shares of h - n/2 and
    h + n/2. Only quotients within those bounds are ranked, so the work per shard does not depend
    on the number of blocks.
    """
    share_sql = f"votes / {sum(votes) or 1!r}D"
    margin = len(votes) / 2
    shards = spark.range(-(-n_blocks // shard_blocks)).selectExpr(
        "id AS shard",
        f"posexplode(array(id * {shard_blocks}, least((id + 1) * {shard_blocks}, {n_blocks})))"
        " AS (is_end, house)",
    )
    bounds = with_columns(
        shards.selectExpr(
            "*",
            f"posexplode({collection_literal(votes, 'array<double>')}) AS (source_no, votes)",
        ).filter("votes > 0"),
        sure=f"greatest(floor((house - {margin}D) * {share_sql}) - 1, 0)",
        most=f"ceil((house + {margin}D) * {share_sql})",
    )
    partition_by = ["shard", "is_end"]
    order_by = ["votes / (2 * held + 1) DESC", "source_no", "held"]
    ranked = with_columns(
        bounds.selectExpr("*", "explode(sequence(sure, most)) AS held").repartition(
            "shard"
        ),
        granted="if(held = sure, sure, 0)",
        place=f"row_number() {over(partition_by, order_by)}",
    )
    allocated = with_columns(
        ranked,
        blocks=f"granted + int(place <= house - sum(granted) {over(partition_by)})",
    )
    return aggregate(
        allocated,
        ["shard", "source_no"],
        first_block="sum(if(is_end = 0, blocks, 0))",
        quota="sum(if(is_end = 0, -blocks, blocks))",
    ).filter("quota > 0")


class SourceMixture:
    """A seeded, weighted mixture of the sources in `docs`, measured in words.

    The word budget is `share` times the corpus size, split across sources by `weights`. Each source
    is capped at `max_epochs` epochs, and any shortfall is redistributed to the others. A source
    meets its target to within about one block. The result depends on the seed but not on row order.

    Null and empty texts have no words and are never sampled. The null source sorts last and is
    mixed like any other. Rows with null or duplicate ids all count as documents. A long text may
    span many blocks and shards. Other columns may have any name. Empty input gives an empty
    mixture.

    Attributes:
        sources: each `source` with its `source_size`, `target` and sampled words (`source_taken`).
        quotas: the result of `compute_shard_quotas`.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_epochs: int = 3,
        block_words: int = 32,
        shard_blocks: int = 8192,
        seed: int = 0,
    ) -> None:
        if share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
            raise ValueError(
                "The share must not be negative, nor epochs and sizes below 1."
            )
        spark = docs.sparkSession
        self._docs, self._block_words = docs, block_words
        self._draw = f"xxhash64({seed:d}L, doc_id, text)"
        doc_sizes = select_id_and_text(docs, SOURCE).selectExpr(
            *(
                "doc_id",
                "source",
                f"bigint(size({WORDS})) AS size",
                f"{self._draw} AS draw",
            ),
            "monotonically_increasing_id() AS row_no",
        )
        with temporary_tables(spark) as stage_temp:
            doc_sizes = stage_temp(doc_sizes)
            source_sizes = get_source_sizes(doc_sizes, "size", MAX_SOURCES)
            order_by = ["draw", "doc_id", "row_no"]
            self._rings = with_running_aggregates(
                doc_sizes, ["source"], order_by, position=("sum", "size")
            )

        caps = [max_epochs * size for size in source_sizes.values()]
        word_budget = Fraction(share) * sum(source_sizes.values())
        exact_targets = allocate_capped_targets(
            resolve_weights(list(source_sizes), weights), caps, word_budget
        )
        targets = list(map(float, exact_targets))
        n_blocks = -(-sum(exact_targets) // block_words)
        self._n_shards = max(1, -(-n_blocks // shard_blocks))
        self.quotas = stage(
            compute_shard_quotas(spark, targets, n_blocks, shard_blocks)
        )
        sources = create_literal_df(
            spark,
            zip(range(len(source_sizes)), source_sizes, source_sizes.values(), targets),
            "source_no int, source string, source_size bigint, target double",
        ).join(
            aggregate(self.quotas, ["source_no"], blocks="sum(quota)"),
            "source_no",
            "left",
        )
        sampled_words_sql = (
            f"least(coalesce(blocks, 0) * {block_words}, {max_epochs} * source_size)"
        )
        self.sources = stage(
            with_columns(sources, source_taken=sampled_words_sql).drop("blocks")
        )

    @staticmethod
    def _by_source(df: DataFrame, sources: DataFrame) -> DataFrame:
        """Broadcast join a lookup table with one row per source (at most `MAX_SOURCES` rows)."""
        lookup = broadcast(sources.withColumnRenamed("source", "name"))
        return df.join(lookup, expr("source <=> name")).drop("name")

    def _selected(self) -> DataFrame:
        """Return each document's full epochs (`laps`) and partial-epoch word count (`extra`)."""
        remainder_sql = "coalesce(try_mod(source_taken, source_size), 0)"
        return with_columns(
            self._by_source(self._rings, self.sources),
            laps="source_taken div greatest(source_size, 1)",
            extra=f"least(greatest({remainder_sql} - position, 0), size)",
        )

    def report(self) -> DataFrame:
        """Return each row's `size` and sampled words (`taken`), with source size and `target`."""
        return self._selected().selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "laps * size + extra AS taken",
            "source",
        )

    def shards(self) -> DataFrame:
        """Return the document spans (`first_word`, `n_words`) in each `shard`, by `epoch`."""
        # Range join documents to quotas in bins of about one quota to split up large sources.
        bin_width = f"(source_taken div {self._n_shards} + {self._block_words})"

        def explode_bins(df: DataFrame, start: str, stop: str) -> DataFrame:
            bins_sql = f"explode(sequence({start} div {bin_width}, ({stop} - 1) div {bin_width})) AS bin"
            return df.filter(f"{stop} > {start}").selectExpr("*", bins_sql)

        doc_ranges = with_columns(
            self._selected().selectExpr("*", "explode(sequence(0, laps)) AS epoch"),
            begins="epoch * source_size + position",
            ends="epoch * source_size + position + if(epoch < laps, size, extra)",
        )
        quota_ranges = with_columns(
            self.quotas.join(broadcast(self.sources), "source_no"),
            opens=f"first_block * {self._block_words}",
            closes=f"(first_block + quota) * {self._block_words}",
        )
        quota_bins = explode_bins(quota_ranges, "opens", "closes").select(
            "source_no", "bin", "shard", "opens", "closes"
        )
        joined = explode_bins(doc_ranges, "begins", "ends").join(
            quota_bins, ["source_no", "bin"]
        )
        return (
            with_columns(
                joined, low="greatest(begins, opens)", high="least(ends, closes)"
            )
            .filter(f"low < high AND low div {bin_width} = bin")
            .selectExpr(
                *("shard", "source", "doc_id", "epoch"),
                *("low - begins AS first_word", "high - low AS n_words"),
            )
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy of each document, without shuffling any text.

        The document in which a source's last block ends is truncated there, and its `n_chars` is
        updated if that column exists. Duplicates of that row split the words evenly, rounded down.
        """
        hash_groups = aggregate(
            self._selected(),
            ["source", "laps", "draw"],
            is_whole="sum(extra) = sum(size)",
            words="sum(extra) div count(*)",
        )
        incomplete_groups = hash_groups.filter("NOT is_whole")
        cutoffs = aggregate(
            incomplete_groups, ["source", "laps"], last="min(struct(draw, words))"
        )
        nonblank_docs = with_original_row(self._docs, SOURCE).filter(
            r"text RLIKE '\\S'"
        )
        docs_with_counts = with_columns(
            self._by_source(
                with_columns(nonblank_docs, draw=self._draw), stage(cutoffs)
            ),
            n_whole="int(laps) + int(draw < last.draw)",
            n_cut="int(draw = last.draw AND last.words > 0)",
        )
        flags_sql = "concat(array_repeat(false, n_whole), array_repeat(true, n_cut))"
        copies_sql = f"explode({flags_sql}) AS is_cut"
        truncated_text = expr(
            r"regexp_extract(text, concat('^(?:\\s*+\\S++){', last.words, '}+'), 0)"
        )
        truncated_row = col("original").withField("text", truncated_text)
        if "n_chars" in self._docs.columns:
            truncated_row = truncated_row.withField("n_chars", length(truncated_text))
        row = when(col("is_cut"), truncated_row).otherwise(col("original"))
        return (
            docs_with_counts.selectExpr("*", copies_sql)
            .select(row.alias("row"))
            .select("row.*")
        )
