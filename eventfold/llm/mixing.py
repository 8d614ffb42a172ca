"""Mixing document sources to target weights by Pareto order sampling.

Each source has a target in words, and its documents share it by length: a
document with twice as many binary digits in its word count is wanted twice as
often, up to a limit. So every document has a number of copies that the mix
expects of it. The whole part is certain: the document gets that many copies.
The fraction is its inclusion probability for one copy more: each document
draws a random number, the documents of a source are ranked by the odds of that
number over the odds of their inclusion, and the lowest ranks are taken until
the source's remaining words are filled. A document that is longer than what is
still missing is passed over.

No source is sorted as a whole. Ranks are cut into ranges whose sizes are
summed first, so only the range in which the target falls is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.session import scratch_path

#: Weights of the sources in code-point order, repeating; a source that is null comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix over all words, and most copies of one document.
MIX_SHARE, MOST_COPIES = 1.5, 2
RANK_RANGES = 4096
SEED = 20_260_302


def count_words(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_class(size: str = "size") -> Column:
    """Binary digits of a word count: 1 for one word, 10 for 512 to 1,023."""
    return F.length(F.bin(size))


def _share_out(rows: DataFrame, total: Column, group: list[str], name: str) -> DataFrame:
    """``rows`` with ``share``: what each gets of its group's ``total`` by ``weight``, at most its ``stop``.

    ``name`` tells the rows of a group apart. With rows in order of their stop
    over their weight, those that reach it come first, so running sums give the
    level at which the rest share.
    """
    by_stop = Window.partitionBy(*group).orderBy(F.col("stop") / F.col("weight"), F.col(name).asc_nulls_last())
    earlier = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*group)
    levelled = (
        rows.withColumn("left", total - F.coalesce(F.sum("stop").over(earlier), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("sharing"))
        .withColumn("place", F.row_number().over(by_stop))
    )
    # The first row that the level does not lift to its stop sets the level of all after it.
    rests = F.col("level") * F.col("weight") < F.col("stop")
    level = F.min_by(F.when(rests, F.col("level")), F.when(rests, F.col("place"))).over(everything)
    share = F.coalesce(F.least("stop", level * F.col("weight")), F.col("stop"))
    return levelled.withColumn("share", share).drop("left", "sharing", "level", "place")


def source_targets(sizes: DataFrame, weights: tuple, share: float, most_copies: int) -> DataFrame:
    """Each source's target in words, from ``source`` and ``source_size`` (one row a source).

    Targets follow the weights but stop at ``most_copies`` times the source's size.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn]).withColumn(
        "stop", F.col("source_size") * F.lit(float(most_copies))
    )
    total = F.sum("source_size").over(Window.partitionBy()) * share
    return _share_out(weighted, total, [], "source").select("source", "source_size", F.col("share").alias("target"))


def expected_copies(classes: DataFrame, sources: DataFrame, most_copies: int) -> DataFrame:
    """``sources`` with ``expected``, copies of a document by its length class, and ``wanted``.

    ``classes`` has the ``words`` of each ``source`` and ``length_class``,
    ``sources`` the ``target`` of each source. Over a source's documents, words
    times expected copies add up to the target; ``wanted`` is the part of it
    that whole copies do not fill.
    """
    targets = sources.select(F.col("source").alias("its_source"), "target")
    shares = (
        classes.where("words > 0")
        .join(targets, F.col("source").eqNullSafe(F.col("its_source")))
        .withColumn("weight", (F.col("words") * F.col("length_class")).cast("double"))
        .withColumn("stop", F.col("words") * F.lit(float(most_copies)))
    )
    # Rounded, so that a share that is whole but for its last bits is whole.
    copies = F.round(F.col("share") / F.col("words"), 9)
    by_source = (
        _share_out(shares, F.col("target"), ["source"], "length_class")
        .withColumn("copies", copies)
        .groupBy(F.col("source").alias("its_source"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("length_class", "copies"))).alias("expected"),
            F.sum((F.col("copies") - F.floor("copies")) * F.col("words")).alias("wanted"),
        )
    )
    return sources.join(by_source, F.col("source").eqNullSafe(F.col("its_source")), "left").drop("its_source")


def mix_sources(
    docs: DataFrame,
    weights: tuple = WEIGHTS,
    share: float = MIX_SHARE,
    most_copies: int = MOST_COPIES,
    id_col: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """Every row of ``docs`` as a struct ``row`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``text``, ``source`` and an id; ``copies`` is how often the mix
    takes the document, 0 to ``most_copies``. Null and empty texts have no words
    and cost nothing. A null source is a source. Draws depend on the id, the
    text and the seed, so reruns agree and rows equal in both are taken alike.
    Longer documents are taken more often; see ``expected_copies``.
    """
    hashed = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col("text"))
    # 52 of the hash's bits, from just above 0 to just below 1.
    draw = (F.shiftrightunsigned(hashed, 12).cast("double") + 0.5) / float(1 << 52)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    drawn = docs.select(row.alias("row"), F.col("source"), count_words().alias("size"), draw.alias("draw"))

    slim = scratch_path(docs.sparkSession, "mix")
    drawn.select("source", "size", "draw").write.parquet(slim)
    sized = docs.sparkSession.read.parquet(slim)
    classes = _stored(sized.groupBy("source", length_class().alias("length_class")).agg(F.sum("size").alias("words")), "mix-classes")
    sources = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_copies)
    sources = expected_copies(classes, _stored(sources, "mix-targets"), most_copies)
    cuts = _fill_sources(sized, sources)
    chosen = F.exists("fills", _taken_by) | (F.col("rank") == F.col("closing"))
    return _ranked(drawn, cuts).select(
        "row",
        "size",
        "source_size",
        "target",
        (F.col("certain") + F.when(chosen & (F.col("size") > 0), 1).otherwise(0)).cast("int").alias("copies"),
    )


def _ranked(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows with their source's columns, certain copies and Pareto rank: random odds over inclusion odds."""
    other = sources.withColumnRenamed("source", "its_source")
    odds = F.col("draw") / (1 - F.col("draw"))
    included = F.col("copies") - F.col("certain")
    return (
        rows.join(other, F.col("source").eqNullSafe(F.col("its_source")))
        .withColumn("copies", F.coalesce(F.try_element_at("expected", length_class()), F.lit(0.0)))
        .withColumn("certain", F.floor("copies"))
        .withColumn("rank", odds / F.when(included > 0, included / (1 - included)))
        .drop("its_source", "expected", "copies")
    )


def _taken_by(fill: Column) -> Column:
    """Whether a document lies between the ranks of a fill and fits into the room there was."""
    return (F.col("rank") > fill["low"]) & (F.col("rank") < fill["stop"]) & (F.col("size") <= fill["room"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Written, a table has a known size: Spark sends it to all tasks if it is small, and splits hot sources if not."""
    where = scratch_path(df.sparkSession, name)
    df.write.parquet(where)
    return df.sparkSession.read.parquet(where)


def _fill_sources(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds to each source which ranks and sizes are taken (``fills``) and one document more (``closing``).

    Each fill takes documents in rank order up to the first that does not fit.
    The next goes on behind it with those that still do, until none does. What
    is then missing goes to the untaken document whose size comes nearest to
    it, if that brings the source nearer to its target.
    """
    none = F.array().cast("array<struct<low:double,stop:double,room:double>>")
    state = sources.withColumns({"fills": none, "low": F.lit(-1.0), "room": F.col("wanted"), "open": F.lit(True)})
    state = _stored(state, "mix-cuts")
    same = F.col("source").eqNullSafe(F.col("cut_source"))
    while not state.where("open").isEmpty():
        left = _ranked(sized, state.where("open")).where("size > 0 and rank > low and size <= room")
        found = _next_stops(left)
        fill = F.array(F.struct("low", "stop", "room"))
        state = _stored(
            state.join(found, same, "left").select(
                *sources.columns,
                F.when(F.col("stop").isNull(), F.col("fills")).otherwise(F.concat("fills", fill)).alias("fills"),
                F.coalesce("stop", "low").alias("low"),
                (F.col("room") - F.coalesce("filled", F.lit(0))).alias("room"),
                F.coalesce(F.col("stop") < float("inf"), F.lit(False)).alias("open"),
            ),
            "mix-cuts",
        )
    # Repeated rows have one rank and are taken together.
    closing = (
        _ranked(sized, state)
        .where("size > 0 and size < 2 * room")
        .where(~F.exists("fills", _taken_by))
        .groupBy("source", "rank")
        .agg(F.sum("size").alias("size"), F.first("room").alias("room"))
        .where("size < 2 * room")
        .groupBy(F.col("source").alias("cut_source"))
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("room")), "rank"))["rank"].alias("closing"))
    )
    return _stored(state.join(closing, same, "left").drop("cut_source", "wanted", "low", "room", "open"), "mix-cuts")


def _next_stops(left: DataFrame) -> DataFrame:
    """For each source, the first rank that no longer fits (``stop``) and the words before it (``filled``)."""
    # rank / (1 + rank) spreads ranks over 0 to 1 and keeps their order.
    left = left.withColumn("span", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_RANGES))
    upto = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, 0)
    over = F.col("upto") > F.col("goal")
    spans = (
        left.groupBy("source", "span")
        .agg(F.sum("size").alias("span_size"), F.first("room").alias("goal"))
        .withColumn("upto", F.sum("span_size").over(upto))
        .groupBy(F.col("source").alias("in_source"))
        .agg(
            F.min(F.when(over, F.col("span"))).alias("in_span"),
            F.coalesce(F.max(F.when(~over, F.col("upto"))), F.lit(0)).alias("before"),
        )
    )
    spans = _stored(spans, "mix-spans")
    inside = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("span") == F.col("in_span"))
    order = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stops = (
        left.join(spans, inside)
        .withColumn("taken", F.col("before") + F.sum("size").over(order))
        .groupBy(F.col("source").alias("cut_source"))
        .agg(
            F.min(F.when(F.col("taken") > F.col("room"), F.col("rank"))).alias("stop"),
            F.coalesce(F.max(F.when(F.col("taken") <= F.col("room"), F.col("taken"))), F.first("before")).alias("filled"),
        )
    )
    whole = spans.where("in_span is null").select("in_source", F.lit(float("inf")), "before")
    return stops.union(whole)


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it."""
    return mix_sources(docs.select("doc_id", "text", "source")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
