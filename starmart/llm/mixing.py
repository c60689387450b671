"""Mixing sources to target weights by pivotal dependent rounding.

A source's target gives all its documents the same expected number of copies.  The fractions of a
copy are rounded in pairs: one document takes from the other as many words as make either whole, in
a random direction that keeps both expectations.  The words of the pair stay the same, so a source
comes within one document of its target.  Groups of documents are rounded side by side, and what
each leaves over meets in further groups, up to the last of the source.  Documents that are large for
the target are settled first, and smaller ones then fill what these leave of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from starmart.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
# Documents rounded one after another in one group of the tree.
GROUP = 32
# Documents above these shares of their source's target are settled before smaller ones.
LARGE = (0.1, 0.01)
ITEM = "struct<low: double, doc_id: bigint, size: bigint, rows: bigint, base: bigint, w: double, f: double>"
DONE = "struct<doc_id: bigint, size: bigint, rows: bigint, copies: bigint>"


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """(source, source_size, documents, target) from rows of (source, size, rows).

    Sources in order of code points, null last, take the weights in turn.  A target stops at ``most``
    times the source's size, and the excess goes to the others by weight.
    """
    # One row for each source from here on, so one task can order them.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    named = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                        F.count("*").alias("documents")).withColumn("weight", weight)
    # Sources reach their limit in the order of limit over weight.  If all before one are full, the
    # rest share what is left; the right share is the largest that leaves its first source room.
    full = F.col("source_size") * F.lit(float(most))
    level = F.col("full") / F.col("weight")
    rising = every.orderBy("level", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("full").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(every) - before
    share = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    shares = named.withColumn("full", full).withColumn("level", level).withColumn("share", share)
    return shares.withColumn("share", F.max(F.when(F.col("share") <= F.col("level"), F.col("share"))).over(every)).select(
        "source", "source_size", "documents",
        F.least("full", F.coalesce(F.col("share") * F.col("weight"), "full")).alias("target"))


def _round_group(seed: int) -> str:
    """SQL that rounds the array ``items`` in order: the documents done, and the one left over."""
    def done(item: str, up: int) -> str:
        return (f"array_append(acc.done, named_struct('doc_id', {item}.doc_id, 'size', {item}.size, "
                f"'rows', {item}.rows, 'copies', {item}.base + {up}L))")

    def kept(item: str, f: str) -> str:
        fields = ", ".join(f"'{n}', {item}.{n}" for n in ("low", "doc_id", "size", "rows", "base", "w"))
        return f"named_struct({fields}, 'f', {f})"

    def state(finished: str, left: str) -> str:
        return f"named_struct('done', {finished}, 'left', {left})"

    a, x = "acc.left", "x"
    chance = f"pmod(xxhash64({a}.doc_id, {a}.size, x.doc_id, x.size, {seed}), 1000000007L) / 1000000007D"
    # What either can still gain or lose, in words; v.up moves words from x to the one left over.
    return f"""aggregate(items, named_struct('done', cast(array() as array<{DONE}>), 'left', cast(null as {ITEM})), (acc, x) ->
      case when {a} is null then {state('acc.done', 'x')} else element_at(transform(array(named_struct(
        'gain', (1 - {a}.f) * {a}.w, 'give', x.f * x.w, 'lose', {a}.f * {a}.w, 'take', (1 - x.f) * x.w, 'u', {chance})), v ->
        case when v.u * (least(v.gain, v.give) + least(v.lose, v.take)) < least(v.lose, v.take) then
          case when v.gain <= v.give then {state(done(a, 1), kept(x, 'x.f - v.gain / x.w'))}
          else {state(done(x, 0), kept(a, f'{a}.f + v.give / {a}.w'))} end
        else case when v.lose <= v.take then {state(done(a, 0), kept(x, 'x.f + v.lose / x.w'))}
          else {state(done(x, 1), kept(a, f'{a}.f - v.take / {a}.w'))} end end), 1) end)"""


def mix(docs: DataFrame, weights: list[float] = (5, 2, 1), most: float = 3, seed: int = 0) -> DataFrame:
    """How often a mix of all documents takes each: (doc_id, size, source, rows, source_size, target, copies).

    ``docs`` has (doc_id, source, text).  Sizes count words, a null text has none.  The mix is as
    large as all documents together; see ``source_targets`` for the shares.  No document is taken more than
    ``most`` times.  Documents that agree in doc_id, source and size are one row, counted in rows, and are
    taken equally often.  Equal input gives equal results, in any order of rows.
    """
    units = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "sizes")
    targets = materialize(source_targets(units, list(weights), most).withColumnRenamed("source", "of"), "targets")
    words = F.col("size") * F.col("rows")
    band = sum((words <= share * F.col("target")).cast("int") for share in LARGE)
    items = materialize(units.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("band", band).select(
        "source", "doc_id", "size", "rows", "band"), "items")
    settled = []
    for i in range(len(LARGE) + 1):
        left = targets
        if settled:
            # What the larger documents leave of the target, and the words of the others to fill it with.
            taken = reduce(DataFrame.unionByName, settled).groupBy(F.col("source").alias("by")).agg(
                F.sum(words * F.col("copies")).alias("taken"), F.sum(words).alias("words"))
            left = targets.join(taken, F.col("of").eqNullSafe(F.col("by")), "left").select(
                "of", (F.col("target") - F.coalesce("taken", F.lit(0))).alias("target"),
                (F.col("source_size") - F.coalesce("words", F.lit(0))).alias("source_size"))
        wanted = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        left = left.select("of", F.greatest(F.lit(0.0), F.least(wanted, F.lit(float(most)))).alias("wanted"))
        settled.append(_rounded(items.where(F.col("band") == i).join(left, F.col("source").eqNullSafe(F.col("of"))), seed + i))
    return reduce(DataFrame.unionByName, settled).join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source", "rows", "source_size", "target", "copies")


def _rounded(units: DataFrame, seed: int) -> DataFrame:
    """Whole numbers of copies for (source, doc_id, size, rows, wanted): (source, doc_id, size, rows, copies).

    Each is ``wanted`` rounded up or down, and the words that a source takes stay the same but for one document.
    """
    base = F.floor(F.col("wanted") + 1e-9)
    items = units.select("source", "doc_id", "size", "rows", base.alias("base"), (F.col("size") * F.col("rows")).cast("double").alias("w"),
                         F.greatest(F.lit(0.0), F.col("wanted") - base).alias("f"))
    open_item = (F.col("w") > 0) & (F.col("f") > 1e-9)
    results = [items.where(~open_item).select("source", "doc_id", "size", "rows", F.col("base").alias("copies"))]
    # One row for each source.
    counts = materialize(items.where(open_item).groupBy(F.col("source").alias("of")).agg(F.count("*").alias("documents")), "counts")
    spot = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.ceil(F.col("documents") / GROUP))
    # Large documents come first in a group, while there are others to make up for them.
    fields = ["low", "doc_id", "size", "rows", "base", "w", "f"]
    layer = items.where(open_item).join(counts, F.col("source").eqNullSafe(F.col("of"))).withColumn("spot", spot).withColumn(
        "low", -F.col("w")).select("source", "spot", F.struct(*fields).alias("item"))
    groups = (counts.agg(F.max("documents")).first()[0] or 0) // GROUP + 1
    depth = 0
    while True:
        rounded = materialize(
            layer.groupBy("source", "spot").agg(F.array_sort(F.collect_list("item")).alias("items"))
            .select("source", "spot", F.expr(_round_group(seed + depth)).alias("r")), "rounded")
        results.append(rounded.select("source", F.explode("r.done").alias("d")).select("source", "d.*"))
        layer = rounded.select("source", F.floor(F.col("spot") / GROUP).alias("spot"), F.col("r.left").alias("item"))
        depth += 1
        if groups <= 1:
            break
        groups = -(-groups // GROUP)
    results.append(layer.select("source", "item.doc_id", "item.size", "item.rows", (
        F.col("item.base") + (F.col("item.f") >= 0.5).cast("long")).alias("copies")))
    return materialize(reduce(DataFrame.unionByName, results), "copies")


def take_mix(docs: DataFrame, weights: list[float] = (5, 2, 1), most: float = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, with all columns of ``docs``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").alias("source"), size.alias("size"))
    taken = mix(docs, weights, most, seed).where("copies > 0").select(
        F.struct("doc_id", "source", "size").alias("unit"), "copies")
    return docs.select(key.alias("unit"), F.struct("*").alias("row")).join(taken.hint("shuffle_hash"), "unit").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
