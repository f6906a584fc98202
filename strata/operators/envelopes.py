"""Roster envelopes: ``{"number": n, "people": [{"craft": c, "name": p}, ...]}`` per response.

A response succeeds when its status is 200 and its body is a JSON object holding
``number`` and ``people`` with ``people`` an array; otherwise the whole envelope is
replaced by a fixed fallback roster and flagged. Parsing uses Spark's VARIANT type, so
the JSON is read once, in the JVM, without a schema guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.records import json_value
from strata.functions.text import unicode_trim

MESSAGE_TEMPLATE = "%s is currently in space flying on the %s! Hello! :)"

# The roster used when a response cannot be read: twelve people on three invented crafts.
FALLBACK_NUMBER = 12
FALLBACK_PEOPLE = [
    ("Harbor One", "Ada Morrow"), ("Harbor One", "Bram Ellison"), ("Harbor One", "Cleo Vance"),
    ("Harbor One", "Dario Quint"), ("Harbor One", "Edda Rusk"), ("Lantern", "Faye Orrin"),
    ("Lantern", "Gus Talbot"), ("Lantern", "Hana Pike"), ("Lantern", "Ivo Marsh"),
    ("Meadowlark", "June Kestrel"), ("Meadowlark", "Kip Arden"), ("Meadowlark", "Lena Frost"),
]

_INT_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def parse_envelope(responses: DataFrame, body: str = "body", status: str = "status") -> DataFrame:
    """Adds ``ok``, ``reason``, ``raw_number``, ``reported_number``, ``list_length`` and ``people``.

    ``people`` is ``array<variant>`` for successful responses and null otherwise.
    """
    v = json_value(body)
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    number = F.try_variant_get(v, "$.number", "variant")
    people_v = F.try_variant_get(v, "$.people", "variant")
    people = F.try_variant_get(v, "$.people", "array<variant>")
    staged = responses.select("*", v.alias("_v"), obj.alias("_obj"), number.alias("_num"),
                              people_v.alias("_pv"), people.alias("_pa"))
    has = lambda k: F.coalesce(F.map_contains_key(F.col("_obj"), k), F.lit(False))
    people_null = F.coalesce(F.is_variant_null(F.col("_pv")), F.lit(False))
    reason = (
        F.when(F.col(status) != 200, F.lit("http_status"))
        .when(F.col(body).isNull() | F.col("_v").isNull(), F.lit("bad_json"))
        .when(F.col("_obj").isNull(), F.lit("not_object"))
        .when(~has("number"), F.lit("missing_number"))
        .when(~has("people"), F.lit("missing_people"))
        .when(F.col("_pa").isNull() & ~people_null, F.lit("people_not_array"))
    )
    ok = reason.isNull()
    is_int = F.coalesce(F.schema_of_variant(F.col("_num")).rlike(_INT_TYPES), F.lit(False))
    return staged.withColumn("reason", reason).withColumn("ok", ok).select(
        *responses.columns, "ok", "reason",
        F.when(ok, F.to_json(F.col("_num"))).alias("raw_number"),
        F.when(ok & is_int, F.try_variant_get(F.col("_num"), "$", "bigint")).alias("reported_number"),
        F.when(ok, F.size(F.col("_pa"))).cast("int").alias("list_length"),
        F.when(ok, F.col("_pa")).alias("people"),
    )


def outages(parsed: DataFrame) -> DataFrame:
    """One row per unbroken run of failed responses of a url, in order of ``requested_at``, then ``request_id``.

    A run ends at the url's next successful response, so failures with the same next success belong together.
    That success is sought within the hour first and then among the first successes of later hours, as
    one url may have most of the responses.
    """
    at = F.struct("requested_at", "request_id")
    rows = parsed.select(
        "url", "reason", at.alias("at"), F.date_trunc("hour", "requested_at").alias("hour"), F.when(F.col("ok"), at).alias("ok_at"))
    onward = Window.partitionBy("url", "hour").orderBy("at").rowsBetween(0, Window.unboundedFollowing)
    later = Window.partitionBy("url").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = rows.groupBy("url", "hour").agg(F.min("ok_at").alias("first_ok")).select(
        "url", "hour", F.min("first_ok").over(later).alias("later_ok"))
    failed = rows.withColumn("next_ok", F.min("ok_at").over(onward)).where(F.col("ok_at").isNull())
    runs = failed.join(hours, ["url", "hour"]).groupBy("url", F.coalesce("next_ok", "later_ok").alias("end")).agg(
        F.min("at").alias("start"), F.count(F.lit(1)).alias("failures"), F.array_sort(F.collect_set("reason")).alias("reasons"))
    return runs.select(
        F.col("start.request_id").alias("first_request"), "url", F.col("start.requested_at").alias("started_at"),
        F.col("end.requested_at").alias("ended_at"), "failures", "reasons")


def fallback_people() -> Column:
    """The fallback roster as ``array<struct<craft, name>>``."""
    return F.array(*[F.struct(F.lit(c).alias("craft"), F.lit(n).alias("name")) for c, n in FALLBACK_PEOPLE])


def with_fallback(parsed: DataFrame) -> DataFrame:
    """Replace failed envelopes by the fallback roster, all or nothing, and flag them.

    Adds ``used_fallback`` and ``roster`` (``array<struct<craft, name>>``) and sets
    ``reported_number`` to the fallback count for replaced envelopes.
    """
    as_struct = F.transform(
        F.col("people"),
        lambda e: F.struct(
            F.try_variant_get(e, "$.craft", "string").alias("craft"),
            F.try_variant_get(e, "$.name", "string").alias("name"),
        ),
    )
    return parsed.withColumn("used_fallback", ~F.col("ok")).withColumn(
        "roster", F.when(F.col("ok"), F.coalesce(as_struct, F.array().cast("array<struct<craft:string,name:string>>")))
        .otherwise(fallback_people())
    ).withColumn(
        "reported_number",
        F.when(F.col("ok"), F.col("reported_number")).otherwise(F.lit(FALLBACK_NUMBER).cast("bigint")),
    )


def explode_records(df: DataFrame, array_col: str = "roster") -> DataFrame:
    """One row per array element with its 0-based ``pos``; an empty array gives no rows."""
    rest = [c for c in df.columns if c != array_col]
    return df.select(*rest, F.posexplode(array_col).alias("pos", "_e")).select(
        *rest, F.col("pos").cast("int").alias("pos"), "_e.*"
    )


def format_message(df: DataFrame, template: str = MESSAGE_TEMPLATE, cols: tuple[str, str] = ("name", "craft"),
                   alias: str = "message") -> DataFrame:
    """A sentence per row from two fields; null when either is null (never the text 'null')."""
    a, b = (F.col(c) for c in cols)
    return df.withColumn(alias, F.when(a.isNotNull() & b.isNotNull(), F.format_string(template, a, b)))


def roster_elements(parsed: DataFrame) -> DataFrame:
    """Elements of successful responses: ``pos``, ``craft``, ``name`` (untrimmed) per response."""
    ok = parsed.where("ok").drop("roster") if "roster" in parsed.columns else parsed.where("ok")
    return ok.select(
        *[c for c in ok.columns if c != "people"], F.posexplode("people").alias("pos", "_e")
    ).select(
        *[c for c in ok.columns if c != "people"], F.col("pos").cast("int").alias("pos"),
        F.try_variant_get("_e", "$.craft", "string").alias("craft"),
        F.try_variant_get("_e", "$.name", "string").alias("name"),
    )


def person_key(name: Column | str) -> Column:
    """People are compared by name trimmed of Unicode white space."""
    return unicode_trim(name)
