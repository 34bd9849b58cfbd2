"""Removal of lines that recur across documents, found with a log-template tree.

A line is a path in a tree of fixed depth: its number of words, then its first
words. Words that hold a digit are variable fields. Lines follow one template
if all their other words are equal, or differ only in places that vary over
many documents, such as names. Only hashes of words are shuffled for this,
never their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import Scratch, unused_names

#: First words that lead to a leaf.
LEADING_WORDS = 3
#: Parts of a line by which the lines of a leaf are grouped to find places that vary.
BANDS = 4
#: Different words, and lines of different documents, that a place needs to vary; no word may hold it in more than half of the lines.
VARYING = 5
#: Share of the words without a digit that a template with varying places must fix; at least half of all words must be fixed in any template.
AGREEING = 0.7
#: Documents from which on a template recurs, for lines of at least SHORT words and for shorter ones, which meet by chance.
RECURRING, SHORT, SHORT_RECURRING = 2, 5, 20


def _fixed(fields: Column) -> Column:
    return F.size(F.array_remove(fields, 0))


def _least_documents() -> Column:
    return F.when(F.col("n_words") >= SHORT, RECURRING).otherwise(SHORT_RECURRING)


def parsed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, place, exact, line, leaf, n_words, fields array<int>) for each line with a word.

    `fields` has a hash for each word, 0 for a variable one; `exact` stands for
    the line as it is, `line` for all lines that differ in variable fields only.
    """
    # One kind of space, so that words are split without a pattern.
    text = F.translate("text", "\t\x0b\x0c\r", "    ")
    field = lambda word: F.when(word.rlike("[0-9]"), 0).otherwise(F.hash(word).bitwiseOR(F.lit(1)))
    split = F.transform(F.split(text, "\n"), lambda line: F.struct(F.xxhash64(line).alias("exact"), F.transform(F.array_remove(F.split(line, " "), ""), field).alias("fields")))
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(split).alias("place", "x")).select("doc_id", "place", "x.exact", "x.fields").where(F.size("fields") > 0)
    n_words = F.size("fields")
    line = F.when(2 * _fixed(F.col("fields")) >= n_words, F.xxhash64("fields")).otherwise(F.col("exact"))
    return lines.select("doc_id", "place", "exact", line.alias("line"), F.xxhash64(n_words, F.slice("fields", 1, LEADING_WORDS)).alias("leaf"), n_words.alias("n_words"), "fields")


def varying_lines(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """(line, first) for lines that are equal but for places that vary over many documents, with the first line of each template.

    The lines of a leaf are grouped as a whole, then by each of their bands in
    turn, so that templates of one leaf come apart; a line is in one group at a
    time. A large template can still hide a smaller one in all its groups; so
    lines that found one are set aside, and the rest is grouped again until no
    grouping joins any more.
    """
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("n"), F.min("line").alias("a"), F.max("line").alias("b"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = lines.join(leaves.where((F.col("n") >= VARYING) & (F.col("a") < F.col("b")) & (F.col("low") < F.col("high"))).select("leaf"), "leaf")
    shared = shared.where(2 * _fixed(F.col("fields")) >= F.col("n_words"))
    rest = scratch.keep(shared.groupBy("leaf", "line", "n_words", "fields").agg(F.count_distinct("doc_id").alias("n_docs"), F.min(F.struct("doc_id", "place", "exact")).alias("first")))
    cut = lambda band: F.floor(F.col("n_words") * band / BANDS).cast("int")
    bands = [F.xxhash64("leaf", F.lit(band), F.slice("fields", cut(band) + 1, cut(band + 1) - cut(band))) for band in range(BANDS)]
    joined, groupings, in_vain, turn = None, [F.col("leaf"), *bands], 0, 0
    while in_vain < len(groupings):
        grouped, turn = rest.withColumn("group", groupings[turn % len(groupings)]), turn + 1
        large = grouped.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") >= VARYING).select("group")
        members = scratch.keep(grouped.join(large, "group"))
        words = members.select("group", F.posexplode("fields").alias("at", "word")).groupBy("group", "at", "word").agg(F.count("*").alias("n"))
        places = words.groupBy("group", "at").agg(F.count("*").alias("words"), F.max("n").alias("most"), F.sum("n").alias("n"))
        places = places.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("at", ((F.col("words") >= VARYING) & (2 * F.col("most") <= F.col("n"))).alias("varies")))).alias("places"))
        places = places.where(F.exists("places", lambda place: place.varies))
        fields = F.zip_with("fields", "places", lambda word, place: F.when(place.varies, 0).otherwise(word))
        masked = members.join(places, "group").withColumn("fixed", fields)
        masked = masked.where((_fixed(F.col("fixed")) >= AGREEING * _fixed(F.col("fields"))) & (2 * _fixed(F.col("fixed")) >= F.col("n_words")))
        masked = masked.select("line", "n_words", "n_docs", "first", F.xxhash64("group", "fixed").alias("template"))
        templates = masked.groupBy("template", "n_words").agg(F.count_distinct("first.doc_id").alias("n"), F.sum("n_docs").alias("n_docs"), F.min("first").alias("least"))
        templates = templates.where((F.col("n") >= VARYING) & (F.col("n_docs") >= _least_documents())).select("template", "least")
        found = scratch.keep(masked.join(templates, "template").groupBy("line").agg(F.min("least").alias("first")))
        joined = found if joined is None else joined.union(found)
        in_vain = in_vain + 1 if found.isEmpty() else 0
        if not in_vain:
            rest = scratch.keep(rest.join(found, "line", "left_anti"))
    return joined


def recurring_lines(lines: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The lines of recurring templates as (line, first) and (exact, first), with the line that is kept of each.

    Lines that differ in numbers may state different facts. They are one
    template only if VARYING documents hold them; below that, equal lines among
    them still recur.
    """
    first = F.min(F.struct("doc_id", "place", "exact")).alias("first")
    equal = lines.groupBy("line", "n_words").agg(F.count_distinct("doc_id").alias("n_docs"), first, (F.min("exact") < F.max("exact")).alias("differs"))
    equal = scratch.keep(equal.where(F.col("n_docs") >= _least_documents()))
    few = F.col("differs") & (F.col("n_docs") < VARYING)
    exact = lines.join(equal.where(few).select("line"), "line").groupBy("exact", "n_words").agg(F.count_distinct("doc_id").alias("n_docs"), first)
    by_line = equal.where(~few).select("line", "first").union(varying_lines(lines, scratch)).groupBy("line").agg(F.min("first").alias("first"))
    return by_line, exact.where(F.col("n_docs") >= _least_documents()).select("exact", "first")


def drop_recurring_lines(docs: DataFrame, drop_copies: bool = False) -> DataFrame:
    """`docs` with the lines of recurring templates removed, and the column n_dropped_lines.

    Each template stays once, in the document with the smallest doc_id that
    holds it. A document of which nothing is left has the empty text; with
    `drop_copies` it is removed if all its lines equal kept ones, and otherwise
    stays whole. Null and empty texts, texts without recurring lines, and rows
    without doc_id stay as they are. Rows that repeat a doc_id are one document:
    they lose the same lines. Other columns are passed on; one named
    n_dropped_lines is replaced.
    """
    scratch = Scratch(docs.sparkSession, "line-templates")
    lines = scratch.keep(parsed_lines(docs.select("doc_id", F.col("text").cast("string").alias("text"))))
    by_line, by_exact = recurring_lines(lines, scratch)
    again = lines.select("doc_id", "place", "line", "exact")
    again = again.join(by_line, "line").unionByName(again.join(by_exact, "exact")).where("doc_id <> first.doc_id or place <> first.place")
    of, dropped, copied, rest = unused_names(docs, "of", "dropped", "copied", "rest")
    found = again.groupBy(F.col("doc_id").alias(of)).agg(F.collect_set("place").alias(dropped), F.bool_and(F.col("exact") == F.col("first.exact")).alias(copied))
    joined = docs.join(found, docs["doc_id"] == found[of], "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, place: ~F.array_contains(dropped, place)), "\n")
    joined = joined.withColumn(rest, F.when(F.col(dropped).isNull(), F.col("text")).otherwise(left))
    if drop_copies:
        emptied = F.coalesce(F.col(dropped).isNotNull() & ~F.col(rest).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        joined = joined.where(~(emptied & F.coalesce(copied, F.lit(False))))
        joined = joined.withColumns({rest: F.when(emptied, F.col("text")).otherwise(F.col(rest)), dropped: F.when(~emptied, F.col(dropped))})
    return joined.withColumns({"text": F.col(rest), "n_dropped_lines": F.coalesce(F.size(dropped), F.lit(0))}).drop(of, dropped, copied, rest)
