"""Synchronising an inventory table with a snapshot.

The operators reproduce the row semantics of SQL ``INSERT ... WHERE key NOT
IN``, ``DELETE ... WHERE key NOT IN``, ``NOT EXISTS`` and ``UPDATE ... FROM``
as joins:

* keys are compared as exact values; a null key never equals anything;
* ``x NOT IN (non-null keys of T)`` keeps a null ``x`` only when T holds no
  non-null key at all.  That global fact is an uncorrelated ``EXISTS``
  subquery evaluated once per query, not a driver-side action;
* when several snapshot rows match one inventory row, the values of one of
  them are taken as a whole: the smallest row in the order of the assigned
  values (nulls first).  The choice is made by a ``min(struct)`` aggregate,
  which combines map-side, so a key held by a large share of the rows never
  gathers in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcadastre.session import staged


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


NULL_KEY_SPREAD = 1024


def spread_null_keys(df: DataFrame, keys: list[Column]) -> tuple[list[Column], Column]:
    """Join keys that scatter rows whose key has a null part.

    Rows with a null key part can never match, yet in a shuffled join they all
    hash to the same partition.  They get a deterministic stand-in key (a hash
    of the row modulo ``NULL_KEY_SPREAD``) and a flag that the other side never
    carries, so they spread over partitions and still match nothing.  Returns
    (keys, flag); join on both with the other side's flag ``False``.
    """
    has_null = reduce(lambda a, b: a | b, [k.isNull() for k in keys])
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_KEY_SPREAD))
    spread = [F.when(has_null, salt.cast(df.select(k).schema[0].dataType)).otherwise(k) for k in keys]
    return spread, has_null


def left_join_spreading_nulls(left: DataFrame, left_keys: list[Column], right: DataFrame,
                              right_keys: list[str]) -> DataFrame:
    """``left LEFT JOIN right ON left_keys = right_keys`` with null left keys spread out.

    The result keeps every column of both sides (right columns should carry
    names of their own); see :func:`spread_null_keys`.
    """
    spread, has_null = spread_null_keys(left, left_keys)
    keyed = left.select("*", *[k.alias(f"_lk{i}") for i, k in enumerate(spread)],
                        has_null.alias("_lk_null"))
    flagged = right.withColumn("_rk_null", F.lit(False))
    cond = _all([keyed[f"_lk{i}"] == flagged[k] for i, k in enumerate(right_keys)]
                + [keyed["_lk_null"] == flagged["_rk_null"]])
    helpers = [f"_lk{i}" for i in range(len(left_keys))] + ["_lk_null", "_rk_null"]
    return keyed.join(flagged, cond, "left").drop(*helpers)


def holds_non_null(df: DataFrame, column: str) -> Column:
    """Boolean column: ``df`` has at least one non-null value in ``column``."""
    return df.where(F.col(column).isNotNull()).select(F.col(column)).exists()


def non_null_keys(df: DataFrame, column: str, alias: str = "_key") -> DataFrame:
    """Distinct non-null values of ``column`` as a one-column frame."""
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def project_as(source: DataFrame, target: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """``source`` rows in ``target``'s layout: mapped columns copied, the rest null."""
    cols = []
    for field in target.schema.fields:
        if field.name in mapping:
            cols.append(F.col(mapping[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return source.select(*cols)


def rows_with_new_key(source: DataFrame, target: DataFrame, source_key: str,
                      target_key: str) -> DataFrame:
    """Source rows whose key is not among the target's non-null keys.

    Repeated source rows are all returned.  A null source key qualifies only
    when the target has no non-null key.

    The keys alone are compared first and the new ones written.  They are few
    as a rule, and Spark then picks their rows without shuffling the source.
    """
    known = non_null_keys(target, target_key)
    new = staged(non_null_keys(source, source_key, "_new").join(known, F.col("_new") == F.col("_key"), "left_anti"), "new-keys")
    fresh = source.join(new, source[source_key] == new["_new"], "left_semi")
    unkeyed = source.where(F.col(source_key).isNull() & ~holds_non_null(target, target_key))
    return fresh.unionByName(unkeyed)


def insert_missing(target: DataFrame, source: DataFrame, source_key: str, target_key: str,
                   mapping: dict[str, str]) -> DataFrame:
    """Target rows plus the source rows with a key the target does not hold.

    ``mapping`` maps target columns to source columns; unmapped target columns
    of added rows are null.
    """
    added = rows_with_new_key(source, target, source_key, target_key)
    return target.unionByName(project_as(added, target, mapping))


def insert_missing_pairs(target: DataFrame, source: DataFrame, keys: list[str],
                         mapping: dict[str, str] | None = None) -> DataFrame:
    """Target rows plus source rows with no target row equal on all ``keys``.

    ``NOT EXISTS`` semantics: a null key equals nothing, so source rows with a
    null key part are always added.
    """
    known = target.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]) \
        .where(_all([F.col(f"_k{i}").isNotNull() for i in range(len(keys))])).distinct()
    complete = _all([F.col(k).isNotNull() for k in keys])
    keyed = source.where(complete)
    cond = _all([keyed[k] == known[f"_k{i}"] for i, k in enumerate(keys)])
    added = keyed.join(known, cond, "left_anti").unionByName(source.where(~complete))
    mapping = mapping or {c: c for c in source.columns}
    return target.unionByName(project_as(added, target, mapping))


def delete_absent(target: DataFrame, source: DataFrame, target_key: str,
                  source_key: str) -> DataFrame:
    """Target rows whose key still appears among the source's non-null keys.

    Rows with a null key stay when the source holds some non-null key and go
    otherwise, so an empty snapshot empties the table.
    """
    present = non_null_keys(source, source_key).withColumn("_present", F.lit(True))
    joined = left_join_spreading_nulls(target, [target[target_key]], present, ["_key"])
    keep = F.col("_present").isNotNull() | (
        F.col(target_key).isNull() & holds_non_null(source, source_key))
    return joined.where(keep).select(*[target[c] for c in target.columns])


def one_row_per_key(source: DataFrame, keys: list[str], values: dict[str, Column | str],
                    key_prefix: str = "_k") -> DataFrame:
    """One row per non-null key combination with the values of one source row.

    Returns columns ``_k0.._kn`` and ``_pick`` (a struct of ``values``).  The
    row taken is the smallest by the values in the given order, nulls first.
    """
    picked = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(name)
                        for name, v in values.items()])
    key_cols = [F.col(k).alias(f"{key_prefix}{i}") for i, k in enumerate(keys)]
    return (source.where(_all([F.col(k).isNotNull() for k in keys]))
            .groupBy(*key_cols).agg(F.min(picked).alias("_pick")))


def update_from(target: DataFrame, source: DataFrame, target_keys: list[str],
                source_keys: list[str], mapping: dict[str, Column | str],
                where: Column | None = None) -> DataFrame:
    """``UPDATE target SET ... FROM source WHERE keys equal [AND where]``.

    Matched rows take every mapped value, nulls included; unmatched rows and
    unmapped columns are unchanged.  Row count and order of columns are those
    of ``target``.  ``mapping`` maps target column -> source column or
    expression over the source.
    """
    lookup = one_row_per_key(source, source_keys, mapping).withColumn("_null_key", F.lit(False))
    spread, has_null = spread_null_keys(target, [target[t] for t in target_keys])
    keyed = target.select("*", *[k.alias(f"_t{i}") for i, k in enumerate(spread)],
                          has_null.alias("_t_null"))
    cond = _all([keyed[f"_t{i}"] == lookup[f"_k{i}"] for i in range(len(target_keys))]
                + [keyed["_t_null"] == lookup["_null_key"]])
    joined = keyed.join(lookup, cond, "left")
    hit = F.col("_pick").isNotNull()
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    out = []
    for c in target.columns:
        if c in mapping:
            out.append(F.when(hit, F.col("_pick")[c]).otherwise(keyed[c]).alias(c))
        else:
            out.append(keyed[c])
    return joined.select(*out)


def replay_snapshot(target: DataFrame, source: DataFrame, target_key: str, source_key: str,
                    mapping: dict[str, Column | str]) -> DataFrame:
    """What :func:`delete_absent` keeps, with the values of :func:`update_from`, by one join on the key.

    A row with a key is replaced or goes, so its own values of the mapped
    columns stay out of the join.
    """
    lookup = one_row_per_key(source, [source_key], mapping)
    target = target.select(*[
        F.when(target[target_key].isNull(), target[c]).alias(c) if c in mapping and c != target_key else target[c]
        for c in target.columns])
    joined = left_join_spreading_nulls(target, [target[target_key]], lookup, ["_k0"])
    hit = F.col("_pick").isNotNull()
    keep = hit | (target[target_key].isNull() & holds_non_null(source, source_key))
    return joined.where(keep).select(*[
        F.when(hit, F.col("_pick")[c]).otherwise(target[c]).alias(c) if c in mapping else target[c] for c in target.columns])


def null_out(df: DataFrame, columns: list[str], predicate: Column) -> DataFrame:
    """Set ``columns`` to null on rows where ``predicate`` holds."""
    return df.select(*[
        F.when(predicate, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c)
        for c in df.columns
    ])


def distinct_on(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One whole row per key value (null keys form one group).

    The kept row is the smallest by ``order`` (default: all other columns in
    table order, nulls first).  Built as a ``min(struct)`` aggregate, which
    combines map-side, so a key shared by many rows never lands in one task
    as a whole.
    """
    order = order or [c for c in df.columns if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_row")
    grouped = df.groupBy(*keys).agg(picked)
    return grouped.select(*[F.col(k) for k in keys], *[F.col("_row")[c].alias(c) for c in order + rest]) \
        .select(*df.columns)
