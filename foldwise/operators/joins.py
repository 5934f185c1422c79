"""Key-based joins of features, labels and predictions, and a skew-resistant lookup join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, lit, when

from foldwise.functions import sql
from foldwise.operators.columns import replace_columns, to_long
from foldwise.runtime import materialize, parallelism

BROADCAST_LIMIT_SETTING = "spark.foldwise.lookup.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20
ROW_OVERHEAD_BYTES = 64
# Maximum build-side partition size that a task holds in memory in a shuffle hash join.
HASHED_BYTES = 128 << 20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that chooses its join strategy based on its size.

    Small tables are broadcast. Otherwise both sides are shuffled and skewed keys are salted, with their
    lookup rows replicated once per salt. If the lookup partitions are small enough, a shuffle hash join
    is used to avoid sorting and spilling the large side.
    """

    table: DataFrame
    keys: tuple[str, ...]
    fits_broadcast: bool
    n_bytes: int

    @classmethod
    def of(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        payload_bytes: int | str,
        one_of: int = 1,
    ) -> Lookup:
        """Create a lookup by materializing `table` and estimating its size.

        `payload_bytes` is the row size excluding keys, as a number or SQL expression. `one_of` is the number
        of lookups that share the broadcast limit equally, e.g. when they are created in a loop.
        """
        return cls.measured(materialize(table), keys, payload_bytes, one_of)

    @classmethod
    def measured(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        payload_bytes: int | str,
        one_of: int = 1,
    ) -> Lookup:
        """Create a lookup as in `of`, from a table that is already materialized and cheap to scan."""
        key_bytes = " + ".join(
            f"coalesce(octet_length(string(`{key}`)), 0)" for key in keys
        )
        size = table.selectExpr(
            f"sum({ROW_OVERHEAD_BYTES}L + {key_bytes} + {payload_bytes})"
        ).collect()[0][0]
        return cls(
            table,
            tuple(keys),
            (size or 0) * one_of <= get_broadcast_limit(table.sparkSession),
            size or 0,
        )

    def renamed(self, mapping: dict[str, str]) -> Lookup:
        """Return a copy with renamed columns, so the lookup can be joined more than once."""
        keys = tuple(mapping.get(key, key) for key in self.keys)
        return replace(self, table=self.table.withColumnsRenamed(mapping), keys=keys)

    def attach(
        self,
        df: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
        counted_in: DataFrame | None = None,
    ) -> DataFrame:
        """Join `df` to the lookup table. The `salt_by` columns must vary among the rows of a skewed key.

        `counted_in` is an optional, cheaper DataFrame with the same keys as `df`, used to detect skew.
        """
        keys = list(self.keys)
        if self.fits_broadcast:
            return df.join(broadcast(self.table), keys, how)

        # Fewer than `n_tasks` keys can exceed the average row count per task, which bounds the broadcast size.
        n_tasks = parallelism(df.sparkSession)
        key_hash = f"xxhash64({sql.column_list(keys)}) AS _key"
        key_counts = materialize(
            (df if counted_in is None else counted_in)
            .selectExpr(key_hash)
            .groupBy("_key")
            .count()
        )
        rows_per_task = (
            key_counts.selectExpr("sum(count)").collect()[0][0] or 0
        ) // n_tasks + 1
        skewed_keys = broadcast(
            key_counts.filter(f"count > {rows_per_task}").selectExpr(
                "_key", f"ceil(4 * count / {rows_per_task}) AS _salts"
            )
        )

        def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
            joined = side_df.selectExpr("*", key_hash).join(skewed_keys, "_key", "left")
            return joined.selectExpr(
                *map(sql.quoted, side_df.columns), f"{salt_expr} AS _salt"
            )

        replicated_lookup = add_salt(
            self.table, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        )
        salted_df = add_salt(
            df, f"pmod(xxhash64({sql.column_list(salt_by)}), coalesce(_salts, 1))"
        )
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        join_hint = (
            "shuffle_hash" if self.n_bytes <= n_partitions * HASHED_BYTES else "merge"
        )
        return salted_df.join(
            replicated_lookup.hint(join_hint), [*keys, "_salt"], how
        ).drop("_salt")


def attach_labels(features: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Inner join features and labels on `key`. Rows are never matched by position."""
    return features.join(labels, key)


def find_unmatched_keys(
    left: DataFrame, right: DataFrame, key: str, left_reason: str, right_reason: str
) -> DataFrame:
    """Return keys present on only one side, with `left_reason` or `right_reason` as their `reason`."""
    tagged_keys = left.select(key, lit(1).alias("side")).unionByName(
        right.select(key, lit(2).alias("side"))
    )
    unmatched = (
        tagged_keys.groupBy(key).agg(bit_or("side").alias("sides")).filter("sides != 3")
    )
    return unmatched.select(
        key,
        when(col("sides") == 1, left_reason).otherwise(right_reason).alias("reason"),
    )


def join_ground_truth(
    predictions: DataFrame,
    ground_truth: DataFrame,
    key: str,
    binary_targets: Sequence[str] = (),
    regression_targets: Sequence[str] = (),
    mark: str | None = None,
) -> DataFrame:
    """Join ground truth to wide-format predictions, adding a `true_<target>` column per target.

    The column is null unless the label and prediction are both finite and, for `binary_targets`, the label is
    0 or 1. Predictions with keys missing from `ground_truth` are dropped, unless `mark` is set, in which case
    they are kept and a match indicator column of that name is added.
    """
    label_checks = {name: f"`true_{name}` IN (0, 1)" for name in binary_targets}
    label_checks |= {
        name: sql.is_finite(f"`true_{name}`") for name in regression_targets
    }
    labels = ground_truth.selectExpr(
        sql.quoted(key),
        *[f"double(`{name}`) AS `true_{name}`" for name in label_checks],
    )
    label_exprs = {
        f"true_{name}": f"IF({is_valid} AND {sql.is_finite(sql.quoted(name))}, `true_{name}`, NULL)"
        for name, is_valid in label_checks.items()
    }
    if mark:
        joined = predictions.join(
            labels.withColumn(mark, lit(True)), key, "left"
        ).fillna({mark: False})
        return replace_columns(joined, label_exprs)
    return replace_columns(predictions.join(labels, key), label_exprs)


def to_pairs(
    joined: DataFrame, keys: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Unpivot the output of `join_ground_truth` to (`keys`, target, label, score) rows, dropping null labels."""
    pairs = to_long(
        joined, keys, targets, "target", label="`true_{}`", score="double(`{}`)"
    )
    return pairs.filter("label IS NOT NULL")


def align_predictions(
    predictions: DataFrame,
    ground_truth: DataFrame,
    key: str,
    binary_targets: Sequence[str] = (),
    regression_targets: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Join predictions to ground truth and return the valid pairs as (`by`, key, target, label, score) rows."""
    return to_pairs(
        join_ground_truth(
            predictions, ground_truth, key, binary_targets, regression_targets
        ),
        [*by, key],
        [*binary_targets, *regression_targets],
    )


def pivot_predictions(
    long_df: DataFrame, keys: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Pivot (keys, target, score) rows to one row per key with a column per target."""
    return long_df.groupBy(*keys).pivot("target", list(targets)).agg(F.max("score"))
