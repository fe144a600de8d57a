"""Spelling variants: words one edit apart, found by walking a trie that is a table.

Every word is written from left to right and from right to left. One edit leaves
the first half of one of the two writings as it is, so a walk may start at the
node of that half and never meets the crowded top of the trie. The trie is a table
of edges (node, label, child), where chains without a fork are one edge. A walk is
a row (writing, position, node, edits); all walks take a step at once by a join of
these rows with the edges. A walk that ends on a word after one edit has found a
neighbour. The number of steps is the number of forks below the middle of a word,
not its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.llm.storage import StagedTables

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RUN = r"([a-zÀ-ÿ]+)"


def letter_runs(text: Column) -> Column:
    """Runs of Latin letters, A-Z lower-cased; an empty array for a null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(_RUN), 1)


def word_counts(runs: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """(word, n) of the words in column ``word`` with enough characters and occurrences."""
    return (
        runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)
    )


def _writings(words: DataFrame) -> DataFrame:
    """Both writings of every word; the first character tells them apart."""
    both = F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))
    return words.select(F.explode(both).alias("text"), "n").withColumn("size", F.length("text") - 1)


def _node(length: Column | str) -> str:
    return f"xxhash64(substring(text, 1, {length}))"


def _trie(writings: DataFrame, tables: StagedTables) -> DataFrame:
    """Edges (node, label, child, onward, near, near_n).

    Nodes are prefixes, from the middle of a word on, at which the trie forks,
    a word ends or a walk may start. ``onward`` has the first characters of the
    child's own labels; ``near`` is the writing that ends at the child, if any.
    """
    top = "(size - 1) div 2 + 1"
    prefixes = writings.selectExpr(
        "text", "size", f"posexplode(transform(sequence({top}, size + 1), d -> {_node('d')})) as (k, node)"
    ).selectExpr("text", "size", f"cast({top} + k as int) as depth", "node")
    prefixes = tables.keep(prefixes)
    # A word is a neighbour of words that are as long, or one character shorter or longer.
    stops = F.expr(f"depth = size + 1 or depth between {top} and (size + 1) div 2 + 1")
    following = F.ascii(F.substring("text", F.col("depth") + 1, F.lit(1)))
    nodes = (
        prefixes.groupBy("node")
        .agg(F.min(following).alias("low"), F.max(following).alias("high"), F.max(stops).alias("stop"))
        .where("stop or low <> high")
        .select("node")
    )
    path = Window.partitionBy("text").orderBy("depth")
    edges = (
        prefixes.join(nodes, "node")
        .withColumns({"parent": F.lag("node").over(path), "above": F.lag("depth").over(path)})
        .where("parent is not null")
        .selectExpr("parent as node", "substring(text, above + 1, depth - above) as label", "node as child")
        .distinct()
    )
    edges = tables.keep(edges)
    onward = edges.groupBy(F.col("node").alias("child")).agg(F.concat_ws("", F.collect_set(F.substring("label", 1, 1))).alias("onward"))
    ends = writings.select(F.xxhash64("text").alias("child"), F.col("text").alias("near"), F.col("n").alias("near_n"))
    return tables.keep(edges.join(onward, "child", "left").join(ends, "child", "left").fillna("", ["onward"]))


def _step(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """All walks after one more edge: columns text, at, node, edits, near and near_n.

    A walk is behind the label if the text goes on with it, else behind a stretch of
    text that is one edit away from the label. After an edit the rest must be found
    as it is, so only walks whose next character is known go on.
    """
    return (
        walks.join(edges, "node")
        .withColumn("same", F.expr("substring(text, at + 1, length(label)) = label"))
        .where("same or edits = 0")
        .selectExpr("*", "explode(if(same, array(0), array(-1, 0, 1))) as shift")
        .withColumn("to", F.expr("at + length(label) + shift"))
        .where(
            """same or to <= length(text)
            and if(to = length(text), near is not null, instr(onward, substring(text, to + 1, 1)) > 0)
            and levenshtein(substring(text, at + 1, length(label) + shift), label, 1) = 1"""
        )
        .selectExpr("text", "to as at", "child as node", "if(same, edits, 1) as edits", "near", "near_n")
    )


def one_edit_neighbours(words: DataFrame, tables: StagedTables) -> DataFrame:
    """Pairs (word, near, near_n) of ``words`` (word, n) that differ by one edit, in both directions."""
    writings = tables.keep(_writings(words))
    edges = _trie(writings, tables)
    walks = writings.selectExpr("text", "size div 2 + 1 as at", f"{_node('size div 2 + 1')} as node", "0 as edits")
    found = None
    while True:
        steps = tables.keep(_step(walks, edges))
        ended = steps.where("near is not null and at + 1 - edits = length(text)")
        found = ended if found is None else found.union(ended)
        walks = steps.where("edits = 0 or at < length(text)").select("text", "at", "node", "edits")
        if walks.isEmpty():
            break
    word = "if(text like '>%', substring(text, 2), reverse(substring(text, 2)))"
    pairs = found.selectExpr(f"{word} as word", f"{word.replace('text', 'near')} as near", "near_n")
    # Nodes are known by 64-bit hashes, so the words themselves have the last say.
    return pairs.repartition("word").distinct().where(F.levenshtein("word", "near", 1) == 1)


def _roots(forms: DataFrame, tables: StagedTables) -> DataFrame:
    """(word, root): where the chain of forms ends. Every join doubles the part that is followed."""
    roots = tables.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = tables.keep(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """The common form of every word and the root that its forms lead to.

    ``words`` has distinct ``word`` and count ``n``; null words are left out. A
    word's form is its most frequent one-edit neighbour (of equals, the first in
    code-point order), if that is at least ``factor`` times as frequent. Returns
    word, form, root (the word itself without a form), n, n_near (number of
    neighbours) and form_n. An empty table gives an empty result.
    """
    tables = StagedTables(words.sparkSession, "spelling-variants")
    words = tables.keep(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")))
    best = (
        one_edit_neighbours(words, tables)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    )
    common = F.col("form_n") >= factor * F.col("n")
    known = tables.keep(
        words.join(best, "word", "left")
        .withColumn("form_n", -F.col("best.rank"))
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"))
    )
    roots = _roots(known.where("form is not null"), tables)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def with_typing_slips(docs: DataFrame, one_in: int = 97) -> DataFrame:
    """The letter runs of all texts as ``word``, one in ``one_in`` of them without one of its letters.

    Which run loses which letter depends on ``doc_id`` and the run alone, so
    repeated runs of a document change alike. A null id counts as an empty one.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(letter_runs(F.col("text"))).alias("run"))
    hashed = runs.select("run", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")).alias("h"))
    at = (F.col("h") % F.length("run")).cast("int")
    slip = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return hashed.select(F.when(F.col("h") % one_in == 0, slip).otherwise(F.col("run")).alias("word"))
