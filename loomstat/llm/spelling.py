"""Spelling variants: words one edit apart, and the frequent form each rare one belongs to.

All words form two tries, one read forwards and one backwards, each stored as a table of
edges. A search state is (word, position, node, edits). Two words one edit apart agree on
the first half of either or on its last half, so a word starts half-way down its own path
in both tries, where nodes have few edges left. Level by level the states are joined with the
edges: a state without edits may replace or skip a character, one with an edit must match.
An edge with a single word below it ends the search, since that word can be compared at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.stored import stored

LETTERS = "a-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Longer words are compared by the words left when one character is taken out, so the number
# of levels does not grow with the longest run of letters.
LONGEST_IN_TRIE = 40


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) for runs of letters, A-Z lower-cased, with enough characters and occurrences."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(f"([{LETTERS}]{{{least_length},}})"), F.lit(1))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count)


def _char(word: str, position: Column) -> Column:
    """The character at ``position`` (from 0), empty after the last one."""
    return F.substring(word, position + 1, F.lit(1))


def _node(side: Column, word: str, depth: Column) -> Column:
    return F.xxhash64(side, F.substring(word, F.lit(1), depth))


def _edges(paths: DataFrame, from_depth: int) -> DataFrame:
    """(node, letter, child, only, only_n): ``only`` is the single word below an edge, null if there are more."""
    depth = F.col("depth")
    steps = paths.select("*", F.explode(F.sequence(F.lit(from_depth), F.length("path"))).alias("depth")).select(
        _node(F.col("side"), "path", depth).alias("node"), _char("path", depth).alias("letter"),
        _node(F.col("side"), "path", depth + 1).alias("child"), "word", "n")
    alone = F.count("*") == 1
    return steps.groupBy("node", "letter", "child").agg(
        F.when(alone, F.min("word")).alias("only"), F.when(alone, F.min("n")).alias("only_n"))


def _trie_pairs(words: DataFrame, least_length: int) -> DataFrame:
    """(word, n, near, near_n) for words one edit apart, each pair at least one way round."""
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("path")),
                              F.struct(F.lit(1).alias("side"), F.reverse("word").alias("path"))))
    paths = words.select("word", "n", F.length("word").alias("length"), sides.alias("s")).select("word", "n", "length", "s.*")
    edges = stored(_edges(paths, least_length // 2), "edges")
    # Forwards from half the length, backwards from the rest: an edit lies behind one of the two.
    start = F.floor((F.col("length") + F.col("side")) / 2).cast("int")
    states = paths.select("word", "n", "path", start.alias("position"), _node(F.col("side"), "path", start).alias("node"),
                          F.lit(0).alias("edits"))
    found = []
    while True:
        here = _char("path", F.col("position"))
        same, fresh = here == F.col("letter"), F.col("edits") == 0
        steps = stored(states.join(edges, "node").where(same | fresh).withColumn("same", same), "frontier")
        found.append(steps.where("only is not null and only != word").select(
            "word", "n", F.col("only").alias("near"), F.col("only_n").alias("near_n")))

        def moved(characters: int, edits: int) -> Column:
            return F.struct((F.col("position") + characters).alias("position"), (F.col("edits") + edits).alias("edits"))

        skipped = _char("path", F.col("position") + 1) == F.col("letter")
        going = steps.where("only is null")
        states = going.select("word", "n", "path", F.col("child").alias("node"), F.inline(F.array_compact(F.array(
            F.when(F.col("same"), moved(1, 0)), F.when(~F.col("same"), moved(1, 1)),
            F.when(~F.col("same") & skipped, moved(2, 1)))))).where(F.col("position") <= F.length("path"))
        if going.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.where(F.levenshtein("word", "near", 1) == 1)


def _long_pairs(words: DataFrame) -> DataFrame:
    """As ``_trie_pairs``: words that become equal when each loses the same place, or one of them any place."""
    named = words.withColumn("id", F.xxhash64("word"))
    at = F.col("at")
    cut = named.select("id", "word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at")).select(
        "id", "at", F.xxhash64(F.concat(F.substring("word", F.lit(1), at - 1), F.substring("word", at + 1, F.length("word")))).alias("rest"))
    other = cut.select(F.col("id").alias("near_id"), "at", "rest")
    replaced = cut.join(other, ["at", "rest"]).where("id < near_id").select("id", "near_id")
    longer = cut.join(named.select(F.col("id").alias("near_id"), F.col("id").alias("rest")), "rest").select("id", "near_id")
    near = named.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return replaced.union(longer).distinct().join(named, "id").join(near, "near_id").select(
        "word", "n", "near", "near_n").where(F.levenshtein("word", "near", 1) == 1)


def near_words(words: DataFrame, least_length: int = 6) -> DataFrame:
    """(word, n, near, near_n) for all words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct ``word`` of at least ``least_length`` characters and ``n``. Every
    pair comes both ways round, once.
    """
    short = words.where(F.length("word") <= LONGEST_IN_TRIE + 1)
    pairs = _trie_pairs(short, least_length).union(_long_pairs(words.where(F.length("word") > LONGEST_IN_TRIE)))
    return pairs.union(pairs.select("near", "near_n", "word", "n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of every chain of forms. Each round doubles the distance covered."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                     F.col("next").isNotNull().alias("moved")), "roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Group the words of whole texts with the frequent word one edit away.

    Words are runs of letters (A-Z lower-cased, U+00C0 to U+00FF as they are) of at least
    ``least_length`` characters that occur ``least_count`` times. A word's form is its most
    frequent near word (ties: the smallest), if that is at least ``times`` as frequent.
    Returns word, form (or null), root (the end of the chain of forms; the word itself without
    one), n, n_near (near words) and form_n.

    Only column ``text`` of ``docs`` is read; null texts hold no words, repeated rows count
    each time, an empty table gives an empty result.
    """
    if least_length < 2 or times < 2:
        raise ValueError("words need two characters, and a form must be more frequent than its variants")
    words = stored(word_counts(docs, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = stored(near_words(words, least_length).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")), "near")
    forms = near.where(-F.col("best.minus_n") >= times * F.col("n")).select(
        "word", F.col("best.near").alias("form"), (-F.col("best.minus_n")).alias("form_n"))
    return words.join(near.select("word", "n_near"), "word", "left").join(forms, "word", "left").join(
        _roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                              F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
