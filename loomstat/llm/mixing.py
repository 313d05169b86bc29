"""Mix sources to target weights: hierarchical token budgets and seeded epochs, in DataFrame operations.

The documents' groups form a tree, for example domain, language, source. A token budget is
handed down from the root. Each node shares its budget among its children by weight; a child
takes at most what all its documents hold over ``max_epochs`` epochs, and what it leaves goes
to its siblings. Because a node never gets more than its own children can take, a shortage
moves to another branch only when no sibling can fill it.

A leaf with budget for several epochs repeats all its documents, then takes the beginning of
the next epoch's seeded order until the budget is reached. That order is a hash of epoch and
document, so a single threshold per leaf says which documents are in: texts are filtered
where they stand and never shuffled, however large one source is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.llm.stored import fresh_name, stored
from loomstat.operators.joins import checked_broadcast

ABSENT = "\x00"  # stands for null in a path; sorts before every name
BUCKET_DOCUMENTS = 1000


def word_count(text: Column) -> Column:
    """Words of a text, the default measure of its tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _path(levels: Sequence[Column]) -> Column:
    return F.concat_ws("\x1f", *[F.coalesce(c.cast("string"), F.lit(ABSENT)) for c in levels])


def leaf_budgets(leaves: DataFrame, depth: int, total: float, weights: Mapping[tuple, float], max_epochs: float) -> DataFrame:
    """Add ``budget`` to each leaf (columns l1..l<depth> and tokens); see the module description.

    ``weights`` maps the path of a node, such as ``("web",)`` or ``("web", "en")``, to its
    weight among its siblings; nodes not named weigh 1, and a weight of 0 keeps a branch out.
    """
    named = {"\x1f".join(ABSENT if p is None else str(p) for p in path): float(w) for path, w in weights.items()}
    known = F.create_map(*[F.lit(x) for pair in named.items() for x in pair]) if named else None
    nodes = leaves.select(*[f"l{k + 1}" for k in range(depth)], (F.col("tokens") * max_epochs).alias("room"))
    above = nodes.agg(F.least(F.lit(float(total)), F.coalesce(F.sum("room"), F.lit(0.0))).alias("budget")).withColumn("l0", F.lit(0))
    nodes = nodes.withColumn("l0", F.lit(0))
    for k in range(1, depth + 1):
        names, parents = [f"l{i}" for i in range(k + 1)], [f"l{i}" for i in range(k)]
        path = F.concat_ws("\x1f", *names[1:])
        weight = F.coalesce(F.element_at(known, path), F.lit(1.0)) if known is not None else F.lit(1.0)
        own = nodes.groupBy(*names).agg(F.sum("room").alias("room")).withColumn("weight", weight)
        own = own.withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0))
        # By how soon they are full: those before are full, the rest of the budget goes by weight.
        soonest = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(0.0)
        order = Window.partitionBy(*parents).orderBy(soonest, f"l{k}")
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        shared = own.join(above, parents).withColumn("before", before).withColumn("after", after)
        each = F.greatest(F.lit(0.0), F.col("budget") - F.col("before")) / F.col("after")
        full = shared.withColumn("full", F.when(F.col("weight") <= 0, True).otherwise(F.col("room") <= F.col("weight") * each))
        whole = Window.partitionBy(*parents)
        taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(whole), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
        above = full.withColumn("share", (F.col("budget") - taken) / open_weight).select(
            *names, F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * F.col("share")).alias("budget"))
    return leaves.join(above.drop("l0"), [f"l{k + 1}" for k in range(depth)])


def mix(docs: DataFrame, levels: Sequence[Column], total: float | None = None, weights: Mapping[tuple, float] | None = None,
        max_epochs: float = 4, min_epochs: int = 0, tokens: Column | None = None, seed: int = 1) -> DataFrame:
    """Select documents so that the groups of a tree hold their target shares of ``total`` tokens.

    ``docs`` has doc_id and what ``levels`` (one column per level, from the root) and
    ``tokens`` (default: words of ``text``) refer to. Returns the columns of ``docs`` and
    ``mix_epoch`` (from 0): one row for each time a document is used. ``total`` defaults to all
    tokens there are. Every leaf reaches its budget with at most one document too many. With
    ``min_epochs`` every document is used at least so often, also where its group exceeds its
    target.

    A null level is a group of its own. Rows with equal doc_id in one leaf are in or out
    together, as are those without doc_id. Documents without tokens are used in every full
    epoch. An empty table gives an empty result.
    """
    depth = len(levels)
    measure = tokens if tokens is not None else word_count(F.col("text"))

    def draw(epoch: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("doc_id")), 1)

    named = [F.coalesce(c.cast("string"), F.lit(ABSENT)).alias(f"l{k + 1}") for k, c in enumerate(levels)]
    rows = stored(docs.select("doc_id", *named, measure.cast("long").alias("tokens")), "mix-rows")
    names = [f"l{k + 1}" for k in range(depth)]
    leaves = stored(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")), "mix-leaves")
    budget = total if total is not None else (leaves.agg(F.sum("tokens")).first()[0] or 0)
    planned = leaf_budgets(leaves, depth, budget, weights or {}, max_epochs).withColumn(
        "budget", F.greatest("budget", F.col("tokens") * F.lit(float(min_epochs))))
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    planned = stored(planned.withColumn("epochs", epochs).select(
        *names, "documents", "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")), "mix-plan")

    # The last epoch's order in buckets of about BUCKET_DOCUMENTS; only the one where the budget ends is sorted.
    width = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(float(2**63)) / F.ceil(F.col("documents") / BUCKET_DOCUMENTS)).cast("long"))
    small = checked_broadcast(planned)
    drawn = rows.join(small.where("rest >= 0.5"), names).withColumn("draw", draw(F.col("epochs"))).withColumn(
        "bucket", F.floor(F.col("draw") / width))
    order = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    sums = drawn.groupBy(*names, "bucket", "rest").agg(F.sum("tokens").alias("own")).withColumn("upto", F.sum("own").over(order))
    last = sums.where("upto >= rest and upto - own < rest").groupBy(*names).agg(
        F.min(F.struct("bucket", (F.col("rest") - F.col("upto") + F.col("own")).alias("left"))).alias("last"))
    inside = drawn.join(checked_broadcast(stored(last.select(*names, "last.*"), "mix-last")), [*names, "bucket"])
    by_draw = inside.groupBy(*names, "left", "draw").agg(F.sum("tokens").alias("own")).withColumn(
        "upto", F.sum("own").over(Window.partitionBy(*names).orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)))
    ends = by_draw.where("upto >= left").groupBy(*names).agg(F.min("draw").alias("end"))
    path, cut = fresh_name("mix_path", docs), fresh_name("mix_cut", docs)
    cuts = planned.join(ends, names, "left").select(
        _path([F.col(n) for n in names]).alias(path), F.struct(F.col("epochs").alias("full"), "end").alias(cut))
    cuts = checked_broadcast(stored(cuts, "mix-cuts"))

    used = docs.withColumn(path, _path(levels)).join(cuts, path).withColumn(
        "mix_epoch", F.explode(F.sequence(F.lit(0), F.col(f"{cut}.full"))))
    chosen = (F.col("mix_epoch") < F.col(f"{cut}.full")) | (draw(F.col(f"{cut}.full")) <= F.col(f"{cut}.end"))
    return used.where(chosen).select(*[F.col(f"`{c}`") for c in docs.columns if c != "mix_epoch"], "mix_epoch")


# Weights of the document corpus, by form (long or short texts) and language.
LONG_TEXT_CHARS = 5000
CORPUS_WEIGHTS = {("long",): 2.0, ("short",): 1.0,
                  **{(kind, "en"): 3.0 for kind in ("long", "short")}}


def corpus_levels() -> list[Column]:
    """Levels of the document corpus: long or short texts, language, source."""
    form = F.when(F.length("text") >= LONG_TEXT_CHARS, "long").otherwise("short")
    return [form, F.col("lang"), F.col("source")]


def mixed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of the ``documents`` table a training run of its size uses, and how often.

    Returns doc_id, lang, source and mix_epoch. Long texts weigh twice as much as short ones,
    English three times as much as each other language, and all sources of a language the same.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(docs, corpus_levels(), weights=CORPUS_WEIGHTS).select("doc_id", "lang", "source", "mix_epoch")
