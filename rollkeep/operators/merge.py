"""Merge a fresh rollup into stored totals, or reconcile the two.

Parquet tables have no ``MERGE``, so each merge is expressed as one
grouped pass over the union of target and source: rows meet by key in a
single shuffle, NULL keys meet each other (grouping is null-safe), and
keys found on one side only keep that side's values. Target and source
hold at most one row per key, so no key can be hot here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollkeep.operators.rollups import CUSTOMER_MEASURES


def _aligned(df: DataFrame, key: str, measures: Sequence[str], types: Sequence[str]) -> DataFrame:
    return df.select(F.col(key), *[F.col(m).cast(t).alias(m) for m, t in zip(measures, types)])


_TYPES = ("bigint", "bigint", "double")


def merge_replace(
    target: DataFrame,
    source: DataFrame,
    key: str = "customer_id",
    measures: Sequence[str] = CUSTOMER_MEASURES,
) -> DataFrame:
    """Upsert ``source`` into ``target``; idempotent.

    Matched keys take the source's measures, NULLs included; new keys are
    inserted; keys only in the target keep their values (money widened
    exactly from float to double). Nothing is deleted.
    """
    t = _aligned(target, key, measures, _TYPES).withColumn("__from_source", F.lit(0))
    s = _aligned(source, key, measures, _TYPES).withColumn("__from_source", F.lit(1))
    # One max_by a measure keeps the aggregation hashed; a struct of them would need a sort.
    return t.unionByName(s).groupBy(key).agg(*[F.max_by(m, "__from_source").alias(m) for m in measures])


def merge_accumulate(
    target: DataFrame,
    delta: DataFrame,
    key: str = "customer_id",
    measures: Sequence[str] = CUSTOMER_MEASURES,
) -> DataFrame:
    """Add ``delta`` onto ``target``; not idempotent.

    Matched keys sum their measures with NULL taken as 0 (NULL only when
    both are NULL); keys on one side keep that side's values.
    """
    both = _aligned(target, key, measures, _TYPES).unionByName(_aligned(delta, key, measures, _TYPES))
    return both.groupBy(key).agg(*[F.sum(m).alias(m) for m in measures])


def reconcile(
    stored: DataFrame,
    computed: DataFrame,
    key: str = "customer_id",
    measures: Sequence[str] = CUSTOMER_MEASURES,
    prefixes: tuple[str, str] = ("stored_", "computed_"),
    names: Sequence[str] = ("orders", "lines", "amount"),
) -> DataFrame:
    """Line up stored and recomputed totals per key and label each key.

    ``status`` is ``only_stored`` or ``only_computed`` when one side lacks
    the key; otherwise ``match`` when the counts are equal and the amounts
    are both NULL or within ``max(0.01, 1e-6 * |computed|)``, else
    ``differs``. A NULL against a value is a difference.
    """
    sp, cp = prefixes
    s = _aligned(stored, key, measures, _TYPES)
    c = _aligned(computed, key, measures, _TYPES)
    tagged = s.select(key, F.lit(True).alias("__s"), F.lit(False).alias("__c"), *measures).unionByName(
        c.select(key, F.lit(False).alias("__s"), F.lit(True).alias("__c"), *measures)
    )
    side_cols = []
    for m, n in zip(measures, names):
        side_cols.append(F.max(F.when(F.col("__s"), F.col(m))).alias(f"{sp}{n}"))
    for m, n in zip(measures, names):
        side_cols.append(F.max(F.when(F.col("__c"), F.col(m))).alias(f"{cp}{n}"))
    lined = tagged.groupBy(key).agg(
        F.max("__s").alias("__has_s"), F.max("__c").alias("__has_c"), *side_cols
    )
    counts_equal = F.lit(True)
    for n in names[:-1]:
        counts_equal = counts_equal & F.col(f"{sp}{n}").eqNullSafe(F.col(f"{cp}{n}"))
    sa, ca = F.col(f"{sp}{names[-1]}"), F.col(f"{cp}{names[-1]}")
    amounts_close = (sa.isNull() & ca.isNull()) | (
        sa.isNotNull() & ca.isNotNull() & (F.abs(sa - ca) <= F.greatest(F.lit(0.01), F.abs(ca) * F.lit(1e-6)))
    )
    status = (
        F.when(~F.col("__has_c"), F.lit("only_stored"))
        .when(~F.col("__has_s"), F.lit("only_computed"))
        .when(counts_equal & amounts_close, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    out_cols = [f"{sp}{n}" for n in names] + [f"{cp}{n}" for n in names]
    return lined.select(key, *out_cols, status.alias("status"))
