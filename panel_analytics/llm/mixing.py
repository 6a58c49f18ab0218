"""Mix sources to target weights by proportionate-fair scheduling.

Every source's documents are laid end to end and cut into blocks of equal
text.  A source with weight ``w`` should have been served ``w * t`` blocks
after ``t`` slots, so its block ``i`` is released at slot ``floor(i / w)`` and
due by ``ceil((i + 1) / w)``.  Always serving the released block with the
earliest deadline keeps every source within one block of its target.

The sequence is scheduled in stretches that do not wait for each other.  Which
blocks were served before a stretch follows from the weights: all that are due
by then, and of the others that were released the most urgent ones for which
slots were left since their release.  That looks back as far as the rarest
source waits for a block, so it is done once in such a span; within the span
the stretches' beginnings are counted forward.  Once a single source has text
left, its blocks need no schedule, so one very small weight costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_CHARS = 100_000
STRETCH = 1000  # slots that are scheduled together
WHOLE = 1_000_000_000  # weights are whole parts of about this sum, so rounding is below a block in a billion slots
PIECE_ROWS = 5_000  # of one source that are ordered together


def _let(name: str, value: str, body: str) -> str:
    """SQL that evaluates ``value`` once for all its uses in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


#: Blocks of each source that are due by slot ``begin``.
_DUE = "transform(weights, w -> begin * w div total)"
#: Of each source the block that is released before ``begin`` and due later.
_OPEN = """array_sort(filter(
  transform(due, (n, s) -> named_struct(
    'due', ((n + 1) * total + weights[s] - 1) div weights[s], 'source', s, 'release', n * total div weights[s])),
  x -> due[x.source] * total < begin * weights[x.source]))"""
#: For each slot from ``since``: the slots up to ``begin`` less the due blocks released in them.
_LEFT = """transform(sequence(since, begin - 1), r -> begin - r - aggregate(
  zip_with(due, weights, (n, w) -> greatest(0L, n - (w * r + total - 1) div total)), 0L, (a, b) -> a + b))"""
_EARLY = f"""aggregate(open, named_struct('left', {_LEFT}, 'early', cast(array() as array<int>)),
  (state, x) -> if(
    size(state.early) < begin - aggregate(due, 0L, (a, b) -> a + b)
      and array_min(slice(state.left, 1, cast(x.release - since + 1 as int))) > 0,
    named_struct('left', transform(state.left, (n, k) -> if(k <= x.release - since, n - 1, n)),
                 'early', concat(state.early, array(x.source))),
    state),
  state -> state.early)"""
_SERVED = _let("due", _DUE, _let("open", _OPEN, _let("since", "coalesce(array_min(transform(open, x -> x.release)), begin - 1)", _let(
    "early", _EARLY, "transform(due, (n, s) -> if(array_contains(early, s), n + 1, n))"))))



def _earliest_deadline_first(kind: str, kept: str) -> str:
    """SQL that serves the slots from ``begin`` to ``end`` and gathers the array ``kept`` of each, of type ``kind``."""
    return f"""
aggregate(
  sequence(begin, end - 1),
  named_struct('served', served, 'kept', cast(array() as array<{kind}>)),
  (state, slot) -> transform(array(
      array_min(filter(
        transform(weights, (w, s) -> named_struct(
          'due', ((state.served[s] + 1) * total + w - 1) div w,
          'source', s,
          'open', state.served[s] * total div w <= slot)),
        x -> x.open)).source),
    next -> named_struct(
      'served', transform(state.served, (n, s) -> if(s = next, n + 1, n)),
      'kept', {kept}))[0],
  state -> state.kept)
"""


_BLOCKS = _earliest_deadline_first(
    "struct<source:int,block:bigint>", "concat(state.kept, array(named_struct('source', next, 'block', state.served[next])))")
_STRETCHES = _earliest_deadline_first(
    "struct<begin:bigint,served:array<bigint>>",
    f"if(slot % {STRETCH} = 0, concat(state.kept, array(named_struct('begin', slot, 'served', state.served))), state.kept)")


def balanced_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(source, weight)``: the square root of each source's characters, so that small sources gain."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sqrt(F.sum(F.coalesce(F.length(text_col), F.lit(0))) + 1).alias("weight"))


def whole_weights(weights: DataFrame) -> DataFrame:
    """``(source_key, weight, total)`` in whole numbers.

    Weights that are null or not positive count as the smallest one given, and
    at most as a thousandth of all.
    """
    weights = weights.groupBy(_key("source").alias("source_key")).agg(F.max(F.when(F.col("weight") > 0, F.col("weight"))).alias("weight"))
    sums = weights.agg(F.coalesce(F.sum("weight"), F.lit(1.0)).alias("sum"), F.min("weight").alias("least"))
    parts = weights.crossJoin(F.broadcast(sums)).select("source_key", F.greatest(F.lit(1), F.round(
        F.coalesce("weight", F.least("least", F.col("sum") / 1000)) / F.col("sum") * WHOLE)).cast("long").alias("weight"))
    return parts.crossJoin(F.broadcast(parts.agg(F.sum("weight").alias("total"))))


def schedule(weights: DataFrame, slots: int) -> DataFrame:
    """``(source_key, block, slot)`` for each of the first ``slots`` slots."""
    return _schedule(whole_weights(weights), slots)


def _schedule(parts: DataFrame, slots: int) -> DataFrame:
    one = (parts.groupBy("total").agg(F.array_sort(F.collect_list(F.struct("source_key", "weight"))).alias("sources"))
           .select("total", "sources", F.col("sources.weight").alias("weights")))
    wait = parts.agg(F.expr("max(total div weight)")).first()[0] or 0  # slots between two blocks of the rarest source
    span = (min(wait, slots) // STRETCH + 1) * STRETCH
    end_after = lambda length: F.least(F.col("begin") + length, F.lit(slots)).alias("end")
    spans = parts.sparkSession.range(0, slots, span).withColumnRenamed("id", "begin").select("begin", end_after(span))
    served = spans.crossJoin(F.broadcast(one)).withColumn("served", F.expr(_SERVED))
    if span > STRETCH:
        served = (served.select("total", "sources", "weights", F.explode(F.expr(_STRETCHES)).alias("at"))
                  .select("total", "sources", "weights", "at.*").select("*", end_after(STRETCH)))
    found = served.select("sources", "begin", F.posexplode(F.expr(_BLOCKS)).alias("nth", "at"))
    return found.select(F.expr("sources[at.source].source_key").alias("source_key"), F.col("at.block").alias("block"),
                        (F.col("begin") + F.col("nth")).alias("slot"))


def _key(source_col: str):
    """A source's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give every document a place in a sequence that serves each source by its weight.

    ``weights`` holds ``source`` and ``weight``; without it ``balanced_weights``
    apply.  Returns all columns and rows of ``docs`` and one column ``mix``
    with ``block`` (the source's block number), ``release`` and ``deadline``
    (slots), ``slot`` and ``place`` (characters of the source before the
    document).  Ordered by ``mix.slot, mix.place`` the sources interleave.
    An existing column ``mix`` is replaced.

    A source that runs out leaves its slots empty and the others go on; no row
    is dropped or repeated.  Documents of a source are shuffled by a hash of
    the id, ties and repeated rows in any order.  A null source is a source of
    its own, a null text has no characters, and a source without a weight gets
    the smallest share.  An empty table gives an empty result.
    """
    weights = balanced_weights(docs, source_col, text_col) if weights is None else weights.select("source", "weight").unionByName(
        docs.select(F.col(source_col).alias("source")).distinct().withColumn("weight", F.lit(0.0)))
    n_pieces = docs.count() // PIECE_ROWS + 1
    placed = docs.withColumn("mix", F.struct(
        _key(source_col).alias("source_key"), F.xxhash64(id_col).alias("order"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("chars"))).withColumn(
        "mix", F.col("mix").withField("piece", F.pmod(F.col("mix.order"), F.lit(n_pieces))))
    pieces = placed.groupBy(F.col("mix.source_key").alias("source_key"), F.col("mix.piece").alias("piece")).agg(
        F.sum("mix.chars").alias("chars"))
    before = Window.partitionBy("source_key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("source_key", "piece", "chars", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("offset"))

    within = Window.partitionBy("mix.source_key", "mix.piece").orderBy("mix.order").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = placed.withColumn("mix", F.col("mix").withField("before", F.coalesce(F.sum("mix.chars").over(within), F.lit(0))))
    parts = whole_weights(weights)
    blocks = pieces.groupBy("source_key").agg(F.floor(F.max(F.col("offset") + F.col("chars")) / block_chars).alias("last"))
    # From the second last source's end on, the last one is alone and each of its blocks takes the slot it is due in.
    ends = blocks.join(parts, "source_key").select(F.expr("((last + 1) * total + weight - 1) div weight").alias("end"))
    slots = min([r.end for r in ends.orderBy(F.desc("end")).limit(2).collect()][1:], default=0)
    p, q, s, w = placed.alias("p"), pieces.alias("q"), _schedule(parts, slots).alias("s"), F.broadcast(parts).alias("w")
    place = F.col("p.mix.before") + F.col("q.offset")
    columns = [F.col(f"p.`{c}`") for c in docs.columns if c != "mix"]
    joined = (p.join(q, (F.col("p.mix.source_key") == F.col("q.source_key")) & (F.col("p.mix.piece") == F.col("q.piece")))
              .select(*columns, F.struct("p.mix.source_key", place.alias("place"), F.floor(place / block_chars).alias("block"))
                      .alias("mix")).alias("p"))
    joined = (joined.join(s, (F.col("p.mix.source_key") == F.col("s.source_key")) & (F.col("p.mix.block") == F.col("s.block")), "left")
              .join(w, F.col("p.mix.source_key") == F.col("w.source_key")))
    deadline = F.expr("((p.mix.block + 1) * w.total + w.weight - 1) div w.weight")
    return joined.select(*columns, F.struct(
        F.col("p.mix.block").alias("block"), F.expr("p.mix.block * w.total div w.weight").alias("release"),
        deadline.alias("deadline"), F.coalesce("s.slot", deadline - 1).alias("slot"), F.col("p.mix.place").alias("place")).alias("mix"))
