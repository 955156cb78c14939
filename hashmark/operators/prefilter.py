"""Bitmap prefilters that avoid shuffling most rows when only some keys are needed.

The target keys are hashed into a fixed-size bitmap, which is broadcast. A row whose bit is unset
cannot match. A row whose bit is set goes on to an exact check, so a saturated bitmap costs time
but never changes the result, and the query plan is the same for any number of keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hashmark.functions.quoting import identifier
from hashmark.operators.frames import aggregate, with_columns
from hashmark.workspace import Stage, stage

# At most four million 64-bit words; only non-zero words are stored and broadcast.
SIEVE_BITS = 1 << 28

# Takes a DataFrame and a flag column name, writes the unflagged rows and returns the flagged ones.
UniqueRowWriter = Callable[[DataFrame, str], DataFrame]


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, keys))})"


def _bitmap_position(key_hash: str, n_bits: int) -> dict[str, str]:
    bit_index = f"pmod({key_hash}, {n_bits})"
    return {
        "_word": f"{bit_index} div 64",
        "_bit": f"shiftleft(1L, int({bit_index} % 64))",
    }


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter over keys, with false positives but no false negatives."""

    keys: Sequence[str]
    words: DataFrame
    n_bits: int

    @classmethod
    def of(
        cls,
        wanted: DataFrame,
        keys: Sequence[str],
        n_bits: int = SIEVE_BITS,
        keep: Stage = stage,
    ) -> "Sieve":
        """Build a filter from the keys in `wanted`."""
        hashes = wanted.selectExpr(f"{_key_hash(keys)} AS key")
        return cls(keys, keep(cls._words(hashes, n_bits)), n_bits)

    @classmethod
    def of_repeats(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        n_bits: int = SIEVE_BITS,
        keep: Stage = stage,
    ) -> "Sieve":
        """Build a filter from the duplicate keys in `df`."""
        counts_df = aggregate(
            df.selectExpr(f"{_key_hash(keys)} AS key"), ["key"], n="count(*)"
        )
        return cls(keys, keep(cls._words(counts_df.filter("n > 1"), n_bits)), n_bits)

    @staticmethod
    def _words(hashes: DataFrame, n_bits: int) -> DataFrame:
        return aggregate(
            with_columns(hashes, **_bitmap_position("key", n_bits)),
            ["_word"],
            _bits="bit_or(_bit)",
        )

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` that is true where the row's key matches the filter."""
        position = _bitmap_position(_key_hash(self.keys), self.n_bits)
        joined_df = df.join(
            broadcast(self.words), expr(f"_word = {position['_word']}"), "left"
        )
        is_set = f"(coalesce(_bits, 0L) & {position['_bit']}) != 0"
        return with_columns(joined_df, **{name: is_set}).drop("_word", "_bits")

    def caught(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key matches the filter, including false positives."""
        return self.mark(df, "_caught").filter("_caught").drop("_caught")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key does not match the filter."""
        return self.mark(df, "_caught").filter("NOT _caught").drop("_caught")


def prefilter_by_keys(
    df: DataFrame, keys: Sequence[str], wanted: DataFrame
) -> DataFrame:
    """Return all rows whose `keys` occur in `wanted`, plus all rows of any false-positive keys."""
    return Sieve.of(wanted, keys, SIEVE_BITS).caught(df)


def bitmap_semi_join(
    df: DataFrame,
    keys: Sequence[str],
    wanted: DataFrame,
    present: DataFrame,
    keep: Stage = stage,
) -> DataFrame:
    """Return exactly the rows whose `keys` occur in `wanted`.

    `present` must contain every key in `df`. This semi join is intended for wide rows: it shuffles
    only those whose bit has a hash collision between a matching and a non-matching key.
    """
    key_filter = Sieve.of(wanted, keys, SIEVE_BITS, keep)
    false_positives_df = key_filter.caught(present).join(
        wanted, list(keys), "left_anti"
    )
    collision_filter = Sieve.of(false_positives_df, keys, SIEVE_BITS, keep)
    verified_df = collision_filter.caught(df).join(wanted, list(keys), "left_semi")
    return collision_filter.passed(key_filter.caught(df)).unionByName(verified_df)


def prefilter_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate `keys`, possibly with some unique rows as false positives."""
    return Sieve.of_repeats(df, keys, SIEVE_BITS).caught(df)


def reduce_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
    write_unique_rows: UniqueRowWriter | None = None,
) -> DataFrame:
    """Compute `reduce(df)` by reducing only the rows that may have duplicate `keys`.

    `reduce` must group by `keys` and leave rows with a unique key unchanged. Full rows are scanned
    twice, once for unique rows and once for duplicate candidates. With `write_unique_rows` they
    are scanned once, and the result excludes the rows it has written.
    """
    if write_unique_rows:
        duplicate_filter = Sieve.of_repeats(
            df, keys, SIEVE_BITS, keep=lambda words_df: words_df
        )
        candidates_df = write_unique_rows(
            duplicate_filter.mark(df, "_caught"), "_caught"
        )
        return reduce(candidates_df).to(candidates_df.schema)
    duplicate_filter = Sieve.of_repeats(df, keys, SIEVE_BITS)
    return duplicate_filter.passed(df).unionByName(
        stage(reduce(duplicate_filter.caught(df)))
    )
