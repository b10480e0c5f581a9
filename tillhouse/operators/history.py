"""Change history that upserts do not retain: what a load overwrites, discards or would change."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import normalize_uuid
from tillhouse.operators import Keep
from tillhouse.operators.joins import filter_by_key_hash
from tillhouse.operators.merge import deduplicate_by_key, earliest, latest
from tillhouse.operators.sequences import build_version_history
from tillhouse.operators.skew import skew_aware_join
from tillhouse.operators.validation import (
    SALES_RULES,
    STORE_RULES,
    filter_accepted,
    validate,
)
from tillhouse.tables import FACT_SALES, SALE_KEY

_REPAIR_COLUMNS = (
    "receipt_token",
    "transaction_time",
    "amount",
    "user_role",
    "batch_date",
)


def _old_and_new_columns(old: Column) -> list[Column]:
    return [
        old["amount"].alias("old_amount"),
        F.col("amount").alias("new_amount"),
        old["transaction_time"].alias("old_time"),
        F.col("transaction_time").alias("new_time"),
    ]


def filter_affected_facts(facts: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Filter facts to keys in the backlog, so downstream steps avoid sorting the full history."""
    incoming_keys = raw_sales.select(
        *(normalize_uuid(F.col(name)).alias(name) for name in SALE_KEY)
    )
    return filter_by_key_hash(facts, incoming_keys, SALE_KEY, "left_semi")


def preview_changes(facts: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Report whether a load would insert each incoming sale, update it or leave it unchanged."""
    accepted = filter_accepted(validate(raw_sales, SALES_RULES))
    deduped = deduplicate_by_key(accepted, FACT_SALES, F.col("arrival_no"))
    values = F.struct(*FACT_SALES.replaced)
    old = F.col("old")
    change_kind = (
        F.when(old.isNull(), "insert")
        .when(old == values, "unchanged")
        .otherwise("update")
    )
    return deduped.join(
        facts.select(*SALE_KEY, values.alias("old")), list(SALE_KEY), "left"
    ).select(
        "store_token",
        "transaction_id",
        change_kind.alias("change_kind"),
        *_old_and_new_columns(old),
    )


def find_corrections(
    facts: DataFrame, raw_sales: DataFrame, materialize: Keep
) -> DataFrame:
    """Return every incoming row that overwrites a sale's previous amount or time."""
    columns = (*SALE_KEY, *FACT_SALES.replaced)

    def parse_rows(raw: DataFrame) -> DataFrame:
        return filter_accepted(validate(raw, SALES_RULES)).select(
            *columns, "arrival_no", "file_name"
        )

    stored = facts.select(*columns)
    changes = build_version_history(
        stored, raw_sales, parse_rows, SALE_KEY, FACT_SALES.replaced, materialize
    )
    return changes.filter("version_no > 1").select(
        "arrival_no",
        "file_name",
        "store_token",
        "transaction_id",
        (F.col("version_no") - 1).alias("correction_no"),
        *_old_and_new_columns(F.col("previous")),
    )


def build_store_name_history(
    stores: DataFrame, raw_stores: DataFrame, materialize: Keep
) -> DataFrame:
    """Build an SCD Type 2 history of store names, with a validity period for each version."""

    def parse_rows(raw: DataFrame) -> DataFrame:
        accepted = filter_accepted(validate(raw, STORE_RULES))
        return accepted.selectExpr(
            "store_token", "store_name", "delivered_at AS since", "arrival_no"
        )

    stored = stores.selectExpr("store_token", "store_name", "updated_at AS since")
    names = build_version_history(
        stored, raw_stores, parse_rows, ["store_token"], ["store_name"], materialize
    )
    # Each version opens its own period and closes the previous one. Grouping these boundaries,
    # unlike lead() over a window, spreads a frequently renamed store's versions across all tasks.
    boundaries = names.withColumn(
        "opens", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    is_start = F.col("opens")
    version = F.col("version_no")
    return (
        boundaries.filter(is_start | (version > 1))
        .groupBy(
            "store_token",
            F.when(is_start, version).otherwise(version - 1).alias("version_no"),
        )
        .agg(
            F.max(F.when(is_start, F.col("store_name"))).alias("store_name"),
            F.max(F.when(is_start, F.col("since"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("since"))).alias("valid_to"),
        )
    )


def find_ignored_group_changes(
    stores: DataFrame, raw_stores: DataFrame, materialize: Keep
) -> DataFrame:
    """Find incoming store groups that differ from the group retained for the store."""
    accepted = filter_accepted(validate(raw_stores, STORE_RULES))
    incoming_groups = materialize(
        accepted.groupBy("store_token", "store_group").agg(
            F.count("*").alias("offer_count"),
            F.min("arrival_no").alias("first_arrival_no"),
            F.max("arrival_no").alias("last_arrival_no"),
        )
    )
    stored = stores.select("store_token", "store_group")
    per_store = (
        incoming_groups.unionByName(stored, allowMissingColumns=True)
        .groupBy("store_token")
        .agg(
            F.min_by("store_group", F.struct("first_arrival_no")).alias("kept_group"),
            F.max("last_arrival_no").alias("latest_arrival_no"),
        )
    )
    return (
        skew_aware_join(incoming_groups, per_store, ["store_token"])
        .filter(~F.col("store_group").eqNullSafe(F.col("kept_group")))
        .select(
            "store_token",
            F.col("store_group").alias("offered_group"),
            "kept_group",
            "offer_count",
            "first_arrival_no",
            (F.col("last_arrival_no") == F.col("latest_arrival_no")).alias("is_latest"),
        )
    )


def delivered_between(start_date: date, end_date: date) -> Column:
    """Return a predicate for backlog rows delivered within the inclusive date range."""
    return F.col("delivered_at").cast("date").between(start_date, end_date)


def compute_rollback_changes(
    facts_before: DataFrame, loaded_rows: DataFrame, withdrawn: Column
) -> DataFrame:
    """Compute the fact table changes needed to roll back the rows matching ``withdrawn``.

    ``loaded_rows`` are the accepted rows that were applied to ``facts_before``. A sale is marked
    ``delete`` if it came only from withdrawn rows, or ``restore`` if it would differ without them.
    """
    insert_only_cols = [name for name in _REPAIR_COLUMNS if name in FACT_SALES.kept]
    columns = (*SALE_KEY, *_REPAIR_COLUMNS)
    facts_before, loaded_rows = [
        filter_by_key_hash(df, loaded_rows.filter(withdrawn), SALE_KEY, "left_semi")
        for df in (facts_before, loaded_rows)
    ]
    versions = facts_before.select(
        *columns, F.lit(False).alias("withdrawn")
    ).unionByName(
        loaded_rows.select(*columns, withdrawn.alias("withdrawn"), "arrival_no"),
        allowMissingColumns=True,
    )

    def merge_versions(order: Column) -> Column:
        first = earliest(insert_only_cols, order)
        last = latest(FACT_SALES.replaced, order)
        return F.struct(first.alias("first"), last.alias("last"))

    arrival_order = F.struct("arrival_no")
    merged = versions.groupBy(*SALE_KEY).agg(
        merge_versions(arrival_order).alias("loaded"),
        merge_versions(F.when(~F.col("withdrawn"), arrival_order)).alias("repaired"),
    )
    kind = F.when(F.col("repaired.first").isNull(), "delete").otherwise("restore")
    return (
        merged.filter(F.col("loaded") != F.col("repaired"))
        .select(
            *SALE_KEY, kind.alias("repair_kind"), "repaired.first.*", "repaired.last.*"
        )
        .select("store_token", "transaction_id", "repair_kind", *_REPAIR_COLUMNS)
    )


def apply_repairs(facts: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the output of `compute_rollback_changes` to the facts, ignoring unmatched repairs."""
    kind = F.col("repair_kind")
    repairs = fixes.select(*SALE_KEY, kind, F.struct(*_REPAIR_COLUMNS).alias("fix"))
    restored = {
        name: F.when(kind.isNull(), F.col(name)).otherwise(F.col("fix")[name])
        for name in _REPAIR_COLUMNS
    }
    remaining = facts.join(repairs, list(SALE_KEY), "left").filter(
        ~kind.eqNullSafe("delete")
    )
    return remaining.withColumns(restored).select(*facts.columns)
