"""Quality rules whose limits come from the corpus itself.

Every document is measured once, with column functions only. Mergeable KLL
sketches of the measures are kept per language and source, and each pair's
limits are read from its own sketches: a measure may lie so many times the
typical spread above the median. The spread is taken below the median, where
junk has no part in it. The fewer documents a pair has, the more it goes by its
language. One set of rules thus suits tables, code and prose, and no cutoff has
to be tuned by hand for a new source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonlog.llm.rows import unpacked, whole_row
from horizonlog.session import materialize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Per measure: an expression, and the least distance from the median to its
# limit. It keeps documents that differ little where nearly all are equal.
RATIOS = {
    "symbols": ("n_symbols / n_words", 0.25),
    "marks": ("n_marks / n_words", 0.25),
    "letters": ("word_chars / n_words", 4.0),
    "dup_lines": ("n_dup_lines / n_words", 0.1),
}

# How many distances from lower quartile to median a measure may lie above the median.
SPREADS = 8.0

# The limits of a group of this many documents count half; those of all documents it is
# part of make up the rest. With the square of its size, a group soon has its own way.
HALF_TRUSTED = 10.0

# Groups up to this many are broadcast; beyond it the limits are joined by shuffle.
_MOST_BROADCAST = 200_000

_WINDOW = 5


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add the measures to ``docs``; a NULL text has no words.

    ``n_words``: runs of characters that aren't ASCII white space;
    ``word_chars``: code points in them; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier one;
    ``n_repeat_words``: words in runs of five that occur twice or more in the
    text; ``n_marks``: exclamation marks.
    """
    text = F.coalesce("text", F.lit(""))
    blank = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    split = docs.withColumn("_lines", F.split(text, "\n")) \
        .withColumn("_words", F.array_remove(F.split(blank, " "), ""))
    # each run of five words as one number; equal numbers are equal runs
    runs = F.expr("case when size(_words) >= 5 then transform(sequence(0, size(_words) - 5), "
                  "i -> xxhash64(_words[i], _words[i + 1], _words[i + 2], _words[i + 3], "
                  "_words[i + 4])) else array() end")
    worded = F.filter("_lines", lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    counted = split.withColumn("_runs", runs).withColumn("_worded", worded)
    return counted.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("bigint"),
        "n_repeat_words": F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"),
                                 F.expr(_COVERED)).otherwise(0).cast("bigint"),
        "n_marks": F.regexp_count(text, F.lit("!")).cast("bigint"),
    }).drop("_lines", "_words", "_runs", "_worded")


# Words covered by repeated runs: runs sorted by value stand next to their
# equals; the first words of those with an equal are put in order again, and
# each run adds the words that the one before it hasn't covered.
_COVERED = """
aggregate(
  array_sort(transform(
    element_at(transform(
      array(array_sort(transform(_runs, (run, i) -> struct(run, i)))),
      sorted -> filter(sorted, (x, k) ->
        coalesce(get(sorted, k - 1).run = x.run, false)
        or coalesce(get(sorted, k + 1).run = x.run, false))), 1),
    x -> x.i)),
  struct(-5 as last, 0 as total),
  (seen, i) -> struct(i as last, seen.total + least(5, i - seen.last) as total),
  seen -> seen.total)
"""


def judge_documents(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document fails outright with fewer than 10 words or with over 20 % of
    its words in repeated runs. Any other is kept if no ratio lies above the
    limit of its ``lang`` and ``source``; NULLs there are groups of their own.
    ``measured`` is read twice, so pass a stored table.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rated = measured.withColumn("base_failed", failed) \
        .withColumns({f"_{name}": F.expr(f"case when n_words > 0 then {ratio} end")
                      for name, (ratio, _) in RATIOS.items()})
    limits = materialize(quality_limits(rated), "quality-limits")
    if limits.count() <= _MOST_BROADCAST:
        limits = F.broadcast(limits)
    same = (rated["lang"].eqNullSafe(limits["_lang"])) \
        & (rated["source"].eqNullSafe(limits["_source"]))
    within = F.lit(True)
    for name in RATIOS:
        within &= F.coalesce(F.col(f"_{name}") <= F.col(f"_most_{name}"), F.lit(True))
    return rated.join(limits, same, "left") \
        .withColumn("kept", ~F.col("base_failed") & within) \
        .select(*measured.columns, "base_failed", "kept")


def quality_limits(rated: DataFrame) -> DataFrame:
    """The highest ratios allowed per language and source, from KLL sketches.

    Documents that fail outright don't shape the limits. A pair's own limits are
    mixed with those of its language, and these with those of all documents; the
    more documents a group has, the more its own limits count.
    """
    sketches = rated.where("not base_failed") \
        .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                *(f"_{name}" for name in RATIOS)) \
        .rollup("_lang", "_source") \
        .agg(F.grouping_id().alias("level"), F.count("*").alias("n"),
             *(F.kll_sketch_agg_double(f"_{name}").alias(name) for name in RATIOS))

    def limit(name, least):
        median = F.kll_sketch_get_quantile_double(name, F.lit(0.5))
        lower = F.kll_sketch_get_quantile_double(name, F.lit(0.25))
        return median + F.greatest(F.lit(least), SPREADS * (median - lower))

    limits = materialize(sketches.select("_lang", "_source", "level", "n", F.struct(
        *(limit(name, least).alias(f"_most_{name}") for name, (_, least) in RATIOS.items()))
        .alias("most")), "limits-by-level")
    pairs = limits.where("level = 0")
    languages = limits.where("level = 1").select(
        F.col("_lang").alias("of"), F.col("n").alias("lang_n"), F.col("most").alias("lang_most"))
    total = limits.where("level = 3").select(F.col("most").alias("total_most"))

    def mixed(n, own, wider):
        trust = 1 / (1 + F.pow(HALF_TRUSTED / F.col(n), F.lit(2.0)))
        return F.struct(*((trust * F.col(own)[field] + (1 - trust) * F.col(wider)[field])
                          .alias(field) for field in (f"_most_{name}" for name in RATIOS)))

    return pairs.join(F.broadcast(languages), F.col("_lang").eqNullSafe(F.col("of"))) \
        .crossJoin(F.broadcast(total)) \
        .withColumn("lang_most", mixed("lang_n", "lang_most", "total_most")) \
        .withColumn("most", mixed("n", "most", "lang_most")).select("_lang", "_source", "most.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were, whatever their names."""
    rows = docs.select("text", "lang", "source", whole_row(docs))
    measured = materialize(measure_documents(rows).drop("text"), "measured-documents")
    return judge_documents(measured).where("kept").select(*unpacked(docs))
