"""Stored raw snapshots: one row per array element ``(snapshot, pos, record)``.

Parsing is by name against the record schema, never by inference, so every snapshot
reads in one splittable pass and the schema is stable across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.records import (
    all_fields, invalid_reason, json_value, new_field_column, parse_record, record_columns, record_is_valid,
)
from strata.functions.stamps import stamp_from_name
from strata.functions.text import unicode_trim
from strata.operators.quality import is_uuid
from strata.schemas import ADDED_FIELDS, RECORD_FIELDS, SILVER_COLUMNS


def parse_snapshot(raw: DataFrame, trim: bool = False) -> DataFrame:
    """``(snapshot, pos, valid, <record fields>)``; fields are null for invalid elements.

    Columns of ``raw`` other than ``snapshot``, ``pos`` and ``record`` are carried along
    after the record fields.
    """
    extra = [c for c in raw.columns if c not in ("snapshot", "pos", "record")]
    p = parse_record("record")
    staged = raw.select("snapshot", "pos", "record", *extra, p.alias("_p"))
    valid = record_is_valid(F.col("_p"), F.col("record"))
    return staged.select(
        "snapshot", "pos", valid.alias("valid"), *record_columns(F.col("_p"), valid, trim), *extra
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Elements that cannot be promoted, with the reason and the text unchanged."""
    p = parse_record("record")
    return (
        raw.select("snapshot", "pos", "record", p.alias("_p"))
        .where(~record_is_valid(F.col("_p"), F.col("record")))
        .select("snapshot", "pos", invalid_reason("record").alias("reason"), "record")
    )


def newest_snapshot(raw: DataFrame) -> DataFrame:
    """Rows of the snapshot with the greatest name (binary order)."""
    return raw.where(F.col("snapshot") == raw.select(F.max("snapshot")).scalar())


def promote(raw: DataFrame) -> DataFrame:
    """Silver rows of the valid elements: trimmed fields, country '' to null, stamped from the name."""
    parsed = parse_snapshot(raw, trim=True).where("valid")
    return parsed.select(*RECORD_FIELDS, stamp_from_name("snapshot").alias("execution_time"))


def new_keys(raw: DataFrame) -> list[str]:
    """Keys of valid elements that aren't record fields, ascending: names of fields, so few."""
    valid = record_is_valid(parse_record("record"), "record")
    keys = raw.where(valid).select(F.explode(F.map_keys(all_fields("record"))).alias("key")).distinct()
    return sorted(r.key for r in keys.where(~F.col("key").isin(RECORD_FIELDS)).collect())


def promote_all_fields(raw: DataFrame) -> DataFrame:
    """Silver rows as :func:`promote` makes them, with a further column for every other key.

    Lists of text keep their elements, and a value that is no list gives null. All other values are
    text, trimmed like the record fields.
    """
    taken = [*SILVER_COLUMNS, "snapshot", "pos", "record", "valid", "batch", "run"]
    fields = all_fields("record")
    columns = {}
    for key in sorted({*ADDED_FIELDS, *new_keys(raw)}):
        kind = ADDED_FIELDS.get(key, "string")
        value = F.trim(fields[key]) if kind == "string" else F.try_variant_get(json_value("record"), f"$.{key}", kind)
        columns[new_field_column(key, taken)] = value
    parsed = parse_snapshot(raw.select("snapshot", "pos", "record").withColumns(columns), trim=True).where("valid")
    return parsed.select(*RECORD_FIELDS, stamp_from_name("snapshot").alias("execution_time"), *columns)


def latest_per_id(parsed: DataFrame, keys: list[str] = ["snapshot", "id"]) -> DataFrame:
    """Per key, the valid element with the greatest position."""
    rest = [c for c in parsed.columns if c not in keys and c != "pos"]
    return (
        parsed.where("valid")
        .groupBy(*keys)
        .agg(F.max(F.struct("pos", *rest)).alias("_r"))
        .select(*keys, "_r.*")
    )


def record_counts(raw: DataFrame) -> DataFrame:
    parsed = parse_snapshot(raw).select("snapshot", "valid", "id")
    return parsed.groupBy("snapshot").agg(
        F.count("*").alias("elements"),
        F.count_if("valid").alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_distinct(F.when(F.col("valid"), F.col("id"))).alias("distinct_ids"),
    ).withColumn("repeated_ids", F.col("valid") - F.col("distinct_ids"))


def id_shapes(raw: DataFrame) -> DataFrame:
    parsed = parse_snapshot(raw).where("valid").select("snapshot", "id")
    return parsed.groupBy("snapshot").agg(
        F.count("*").alias("ids"),
        F.count_if(~is_uuid(F.col("id"))).alias("malformed"),
        F.count_if(F.col("id") != unicode_trim("id")).alias("padded"),
    )


def key_drift(raw: DataFrame) -> DataFrame:
    """Per (snapshot, top-level key): elements carrying it, JSON nulls, and whether it is expected."""
    p = parse_record("record")
    valid = raw.select("snapshot", "record", p.alias("_p")).where(record_is_valid(F.col("_p"), F.col("record")))
    v = json_value("record")
    entries = valid.select(
        "snapshot",
        F.explode(F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))).alias("_e"),
    ).select("snapshot", F.col("_e.key").alias("field"), F.is_variant_null(F.col("_e.value")).alias("_null"))
    seen = entries.groupBy("snapshot", "field").agg(
        F.count("*").alias("present"), F.count_if("_null").alias("null_values")
    )
    expected = valid.select("snapshot").distinct().select(
        "snapshot", F.explode(F.array(*[F.lit(f) for f in RECORD_FIELDS])).alias("field")
    )
    return (
        seen.join(expected, ["snapshot", "field"], "full_outer")
        .select(
            "snapshot", "field",
            F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
            F.coalesce("null_values", F.lit(0)).cast("bigint").alias("null_values"),
            F.col("field").isin(*RECORD_FIELDS).alias("expected"),
        )
    )


def diff_versions(new: DataFrame, old: DataFrame, fields: list[str]) -> DataFrame:
    """Ids added, removed or changed between two keyed versions, with the changed fields."""
    j = new.alias("n").join(old.alias("o"), F.col("n.id") == F.col("o.id"), "full_outer")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"n.{f}").eqNullSafe(F.col(f"o.{f}")), F.lit(f)) for f in sorted(fields)]),
        lambda x: x.isNotNull(),
    )
    out = j.select(
        F.coalesce(F.col("n.id"), F.col("o.id")).alias("id"),
        F.when(F.col("o.id").isNull(), F.lit("added"))
        .when(F.col("n.id").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed")).alias("change"),
        changed.alias("_cf"),
    )
    return out.where((F.col("change") != "changed") | (F.size("_cf") > 0)).select(
        "id", "change",
        F.when(F.col("change") == "changed", F.col("_cf")).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )

