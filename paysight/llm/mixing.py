"""Mixing sources to target weights with exact word budgets.

Every document gets a hash-random key.  Within a source, documents are read in
key order, as often as its budget asks for, and the last pass is cut at the word
where the budget ends.  Only that cut has to be found: key ranges are summed
first, running sums over the ranges say in which one a source's budget ends, and
the rows of that range alone are sorted and summed one by one.  What is left is
one row per source, which is sent to the documents, so no text is moved to mix a corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.session import materialize, staged

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Keys are 64-bit hashes; their upper 14 bits name one of 16,384 ranges in each source.
RANGE_BITS = 14
#: Parts that a source's rows are dealt into where budgets are joined by a shuffle.
DEALT = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _keyed(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    # Several steps read these few bytes a document, so words are counted once.
    return materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            key.alias("key"),
        )
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words per source: ``share`` of all words, split by weight.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code point order, null last, take the weights in turn.  A target stops at
    ``most`` times its source's size and the excess goes to the others by weight,
    until none is above: all targets below their limit are then the same multiple
    of their weight, which running sums over the sources ordered by limit/weight
    give directly.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most")
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn(
        "weight", F.element_at(cycle, (F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1).cast("int"))
    ).withColumn("most", F.lit(float(most)) * F.col("source_size"))
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.lit(float(share)) * F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    levelled = weighed.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("most") / F.col("weight") > F.col("level"), F.col("level"))).over(everyone)
    )
    target = F.when(F.col("level").isNull(), F.col("most")).otherwise(F.least("most", F.col("level") * F.col("weight")))
    return levelled.select("source", "source_size", target.alias("target"))


def _budgets(keyed: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: its target, its full passes, and where its last pass ends."""
    part = F.shiftright("key", 64 - RANGE_BITS)
    ranges = keyed.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("passes", passes).withColumn("rest", budget - F.col("passes") * F.col("source_size"))

    def ends_here(words: DataFrame, place: str, left: str) -> DataFrame:
        """The place in each source at which ``left`` words are used up, with what is left there."""
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy(place))
        at = words.withColumn("left", F.col(left) - so_far + F.col("words"))
        return at.where((F.col("left") > 0) & (F.col("left") <= F.col("words")))

    open_ranges = (
        ranges.alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.source", "part", "words", "rest")
    )
    last = ends_here(open_ranges, "part", "rest").select("source", "part", F.col("left").alias("rest"))
    inside = keyed.withColumn("part", part).alias("k").join(
        last.alias("l"), F.col("k.source").eqNullSafe(F.col("l.source")) & (F.col("k.part") == F.col("l.part"))
    )
    rows = inside.groupBy("k.source", "k.key", "l.rest").agg(F.sum("k.size").alias("words"))
    cut = ends_here(rows, "key", "rest").select(
        "source", F.col("key").alias("cut_key"), F.col("left").alias("cut_left"), F.col("words").alias("cut_words")
    )
    return (
        targets.alias("t")
        .join(cut.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .select("t.source", "source_size", "target", "passes", "cut_key", "cut_left", "cut_words")
    )


def _with_budgets(rows: DataFrame, budgets: DataFrame, source: Column, key: Column) -> DataFrame:
    """Rows with their source's budget.

    The budgets are written first, so Spark knows their size and sends them to the rows
    while they are few.  Where there are too many sources for that, a source's rows are
    dealt over ``DEALT`` copies of its budget.
    """
    copies = budgets.withColumn("dealt", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))))
    place = F.pmod(F.shiftright(key, 64 - RANGE_BITS), F.lit(DEALT))
    few = staged(copies, "mix-budgets").withColumnRenamed("source", "budget_source")
    return rows.join(few, source.eqNullSafe(F.col("budget_source")) & (place == F.col("dealt"))).drop("dealt", "budget_source")


def _last_pass(size: Column, key: Column) -> Column:
    """Words that the last, partial pass takes of a document."""
    # Rows with one key (a repeated id) share what is left at the cut.
    shared = F.floor(F.col("cut_left") * size / F.col("cut_words")).cast("long")
    return F.when(key < F.col("cut_key"), size).when(key == F.col("cut_key"), shared).otherwise(F.lit(0)).cast("long")


def mix_plan(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What the mix takes of every document.

    Columns: ``id_col``, ``size`` in words, ``source_size``, ``target`` of its
    source, ``taken`` words with repeats, ``passes`` over the whole document and
    ``last_words``, the leading words of one more pass.  Reruns agree.

    A null text has no words; a null source is a source of its own, last in
    order.  Rows that repeat an id share its place, and its cut if the budget
    ends there.  Other columns are ignored; an empty table gives an empty result.
    """
    keyed = _keyed(docs, id_col, text_col, source_col, seed)
    budgets = _budgets(keyed, weights, share, most)
    last = _last_pass(F.col("size"), F.col("key"))
    return (
        _with_budgets(keyed, budgets, F.col("source"), F.col("key"))
        .withColumn("last_words", last)
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            (F.col("passes") * F.col("size") + F.col("last_words")).alias("taken"),
            "passes",
            "last_words",
        )
    )


def leading_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    body = F.regexp_replace(text, F.lit("^" + SPACE), F.lit(""))
    rest = F.element_at(F.split(body, SPACE, n.cast("int") + 1), -1)
    return F.rtrim(F.substring(body, F.lit(1), F.length(body) - F.length(rest)))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` as often as the mix reads them.

    All columns stay as they are, but for the text of the one document per source
    in which its budget ends: its last copy stops at that word.  Documents of no
    words are kept once.  Nulls and repeated rows are treated as in ``mix_plan``.
    """
    budgets = _budgets(_keyed(docs, id_col, text_col, source_col, seed), weights, share, most)
    rows = docs.select(F.struct("*").alias("doc"))
    size = word_count(F.col(f"doc.{text_col}"))
    key = F.xxhash64(F.lit(seed), F.col(f"doc.{id_col}"))
    read = (
        _with_budgets(rows, budgets, F.col(f"doc.{source_col}"), key)
        .withColumn("size", size)
        .withColumn("last_words", _last_pass(F.col("size"), key))
        .withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(F.col("passes") + F.signum("last_words")).cast("int"))
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    )
    cut = (F.col("copy") > F.col("passes")) & (F.col("last_words") < F.col("size"))
    text = F.when(cut, leading_words(F.col(f"doc.{text_col}"), F.col("last_words"))).otherwise(F.col(f"doc.{text_col}"))
    return read.select(*[(text if c == text_col else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
