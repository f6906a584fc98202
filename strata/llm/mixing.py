"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import broadcast_if_small
from strata.llm.words import WORD
from strata.session import shared_dir

#: No source, and so no document, is used more often than this.
MAX_EPOCHS = 3
#: Ranges for each factor e between sampling keys. None holds more than about 0.4 / KEY_RANGES of a source,
#: whatever the weights are, because the logarithm of an exponential key is spread that widely.
KEY_RANGES = 256
#: How often smaller documents go on filling what a large one left of a budget.
ROUNDS = 4
_CUTS = "array<struct<most: double, last: struct<range: bigint, key: double>>>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """The share of a text that is not symbols, squared, from 0.01 to 1."""
    symbols = F.char_length(F.regexp_replace(text, r"[^#$%&*+/<=>@\\^_`{|}~\[\]0-9]+", ""))
    share = 1 - symbols / F.greatest(F.char_length(text), F.lit(1))
    return F.greatest(F.coalesce(share * share, F.lit(1.0)), F.lit(0.01))


def _measured(docs: DataFrame, id_column: str, text_column: str, source_column: str, seed: int) -> DataFrame:
    """``docs`` as a struct with size, source and sampling key.

    The key is exponential with the document's weight as its rate: sorted by it, documents
    come in the order of weighted draws without replacement. It hangs on id and text alone, so
    reruns agree.
    """
    text = F.col(text_column)
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), text), 11)  # 53 bits
    key = F.greatest(-F.log((drawn + 0.5) / float(1 << 53)), F.lit(1e-17)) / quality_weight(text)
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col(id_column).alias("id"),
        F.col(source_column).alias("source"), word_count(text).alias("size"), key.alias("key"),
    ).withColumn("range", F.floor(F.log("key") * KEY_RANGES))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, take the weights in turn. The targets share the sum
    of all sizes by weight; none exceeds ``MAX_EPOCHS`` times its source, and what
    it leaves goes to the others by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    whole = Window.partitionBy()
    full = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    # A common level rises until all is given out; a source is full once level * weight reaches its limit.
    rest = F.sum("source_size").over(whole) - F.sum("limit").over(full) + F.col("limit")
    takers = F.sum("weight").over(whole) - F.sum("weight").over(full) + F.col("weight")
    return (
        sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", (MAX_EPOCHS * F.col("source_size")).cast("double"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("level", rest / takers)
        .withColumn("level", F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "level"))).over(whole)["level"])
        .select("source", "source_size",
                F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).alias("target"))
    )


def _place() -> Column:
    """Where a document comes in its source. The first part alone orders coarsely."""
    return F.struct("range", "key")


def _drawn(cuts: str) -> Column:
    """Whether a document is among those that the cuts of its source let in."""
    return F.exists(cuts, lambda cut: (F.col("size") <= cut["most"]) & (_place() <= cut["last"]))


def _fill(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(s, cuts, single)`` per source: which documents of ``(source, size, key, range)`` fill its budget.

    Documents are drawn in order until one doesn't fit. Later ones that are small enough for the rest go on
    filling it, for ``ROUNDS`` rounds. At last ``single`` is the one that comes closest to what is left, if that is closer
    than leaving it out. Sizes are first added up by range, so only the range in which a budget runs
    out is ordered document by document.
    """
    same = F.col("source").eqNullSafe(F.col("s"))
    state = budgets.select(F.col("source").alias("s"), "budget", F.array().cast(_CUTS).alias("cuts")).checkpoint()
    before = Window.partitionBy("s").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("s").orderBy("key")
    for _ in range(ROUNDS):
        left = docs.join(broadcast_if_small(state), same).where((F.col("size") <= F.col("budget")) & ~_drawn("cuts"))
        ranges = left.groupBy("s", "budget", "range").agg(F.sum("size").alias("size"))
        last = (
            ranges.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).where("before <= budget")
            .groupBy("s").agg(F.max(F.struct("range", "before")).alias("l")).select(F.col("s").alias("of"), "l.before", F.col("l.range").alias("r"))
        ).checkpoint()
        until = F.col("before") + F.sum("size").over(inside)
        ends = (
            left.join(broadcast_if_small(last), F.col("s").eqNullSafe(F.col("of")) & (F.col("range") == F.col("r")))
            .withColumn("until", until).groupBy("of", "r", "before")
            .agg(F.max(F.when(F.col("until") <= F.col("budget"), F.struct("key", "until"))).alias("end"))
        )
        # Without an end in its last range, a source takes all that comes before the range: a null key is the least.
        cut = F.struct(F.col("budget").alias("most"), F.struct(F.col("r").alias("range"), F.col("end.key").alias("key")).alias("last"))
        state = state.join(ends, F.col("s").eqNullSafe(F.col("of")), "left").select(
            "s", (F.col("budget") - F.coalesce("end.until", "before", F.lit(0))).alias("budget"),
            F.when(F.col("r").isNull(), F.col("cuts")).otherwise(F.concat("cuts", F.array(cut))).cast(_CUTS).alias("cuts"),
        ).checkpoint()
    miss = F.abs(F.col("size") - F.col("budget"))
    single = (
        docs.join(broadcast_if_small(state), same).where((miss < F.col("budget")) & ~_drawn("cuts"))
        .groupBy(F.col("s").alias("of")).agg(F.min(F.struct(miss.alias("miss"), "key")).alias("best"))
    )
    return state.join(single, F.col("s").eqNullSafe(F.col("of")), "left").select("s", "cuts", F.col("best.key").alias("single"))


def _plan(rows: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Per source: size, target, complete epochs, and which documents are drawn for the fractional one."""
    shared_dir(rows.sparkSession)
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")).checkpoint(), weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = targets.withColumn("epochs", epochs).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size")).checkpoint()
    drawn = _fill(rows.select("source", "size", "key", "range"), sources)
    return sources.join(drawn, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("from_source"), "source_size", "target", "epochs", "cuts", "single").checkpoint()


def _copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("from_source")))
    drawn = _drawn("cuts") | F.coalesce(F.col("key") == F.col("single"), F.lit(False))
    return joined.withColumn("copies", F.col("epochs") + (drawn & (F.col("epochs") < MAX_EPOCHS)).cast("int"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source", seed: int = 7) -> DataFrame:
    """``(id, size, source_size, target, copies, taken)`` for every row of ``docs``.

    Size is the number of words, none for a null text. A source first takes complete epochs,
    then documents in the order of their sampling keys. One that is too large for the rest of the target is passed over
    for later ones that fit, so the target is met as nearly as small documents allow. ``copies`` counts how often the mix holds the row, ``taken`` the words of all
    copies. A null source is a source of its own.
    """
    shared_dir(docs.sparkSession)
    rows = _measured(docs.select(id_column, text_column, source_column), id_column, text_column, source_column, seed)
    rows = rows.drop("doc").checkpoint()
    return _copies(rows, _plan(rows, weights)).select(
        "id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), id_column: str = "doc_id",
                    text_column: str = "text", source_column: str = "source", seed: int = 7) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it, with its columns.

    Texts are not shuffled: the plan is a few numbers per source.
    """
    rows = _measured(docs, id_column, text_column, source_column, seed)
    small = rows.drop("doc")
    shared_dir(docs.sparkSession)
    taken = _copies(rows, _plan(small.checkpoint(), weights)).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
