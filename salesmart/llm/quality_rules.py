"""Quality rules whose cutoffs follow the corpus, per language and source.

What counts as an unusual share of symbols or capitals differs between languages and
between sources, so no cutoff is fixed. Each measure of a text is summarised in a KLL
quantile sketch per language and source; the sketches of a language are merged for its
sources with too few texts to stand alone. A text is rejected when a measure lies far
above the upper quartile of its group, or when a base rule fails. Sketches are partial
aggregates, so a source with a third of all texts is summed up before any shuffle, and
the cutoffs are joined back as a small table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import bind

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
#: Groups of language and source whose cutoffs are broadcast, so that no text is moved; more are joined by shuffle.
BROADCAST_GROUPS = 100_000

_OWN_QUALITY = "_quality_of_documents"

#: Measures with an adaptive cutoff, and the least distance from the upper quartile that counts.
MEASURES = {"symbol_share": 0.05, "capital_share": 0.15, "repeated_line_share": 0.4, "word_length": 6.0}


def _repeat_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the same text."""

    def windows(codes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(codes) - REPEAT_WINDOW),
            lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(REPEAT_WINDOW))),
        )

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return bind(placed, repeated)

    def repeated(placed: Column) -> Column:
        same = lambda run, k: F.coalesce(F.get(placed, k)["run"] == run, F.lit(False))
        twice = F.filter(placed, lambda x, k: same(x["run"], k - 1) | same(x["run"], k + 1))
        return bind(F.sort_array(F.transform(twice, lambda x: x["at"])), total)

    def total(places: Column) -> Column:
        steps = F.transform(
            places, lambda at, k: F.coalesce(F.least(F.get(places, k + 1) - at, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))
        )
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(covered(runs))

    long_enough = F.size(words) >= REPEAT_WINDOW
    return F.when(
        long_enough, bind(F.transform(words, lambda word: F.xxhash64(word)), lambda codes: bind(windows(codes), count))
    ).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text (null counts as empty).

    ``n_words`` (runs without white space), ``word_chars`` (characters in them),
    ``n_symbols``, ``n_capitals``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier one) and ``n_repeat_words`` (words inside five-word windows that
    the text contains more than once). Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    counted = bind(words, lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeated")))
    counted_lines = bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds")))
    return bind(
        F.struct(counted.alias("words"), counted_lines.alias("lines")),
        lambda x: F.struct(
            x["words"]["n"].cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            x["lines"]["n"].cast("long").alias("n_lines"),
            (x["lines"]["n"] - x["lines"]["kinds"]).cast("long").alias("n_dup_lines"),
            x["words"]["repeated"].cast("long").alias("n_repeat_words"),
        ),
    )


def _shares(counts: Column) -> dict[str, Column]:
    per_char = lambda name: counts[name] / F.greatest(counts["word_chars"], F.lit(1))
    return {
        "symbol_share": per_char("n_symbols"),
        "capital_share": per_char("n_capitals"),
        "repeated_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "word_length": counts["word_chars"] / F.greatest(counts["n_words"], F.lit(1)),
    }


def _cutoffs(measured: DataFrame, min_texts: int, spread: float) -> DataFrame:
    """``(lang, source, cutoffs)``: the largest usual value of each measure in each group.

    Null measures are not counted; a language that has no others gets null cutoffs.
    """
    by_group = measured.groupBy("lang", "source").agg(
        F.count(next(iter(MEASURES))).alias("texts"), *(F.kll_sketch_agg_double(F.col(m)).alias(m) for m in MEASURES)
    )
    # A few sketches per source, used twice: kept, so that the texts are measured once for them.
    by_group = by_group.checkpoint()
    by_lang = by_group.groupBy("lang").agg(
        F.sum("texts").alias("lang_texts"), *(F.kll_merge_agg_double(F.col(m)).alias(f"lang_{m}") for m in MEASURES)
    )
    by_lang = by_lang.withColumnRenamed("lang", "whole_lang")

    def cutoff(name: str) -> Column:
        # Quantiles of an empty sketch are an error, those of a null are null.
        sketch = F.when(F.col("texts") >= max(min_texts, 1), F.col(name)).when(F.col("lang_texts") > 0, F.col(f"lang_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(spread * (high - low), F.lit(MEASURES[name]))).alias(name)

    return by_group.join(by_lang, by_group["lang"].eqNullSafe(by_lang["whole_lang"])).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*map(cutoff, MEASURES)).alias("cutoffs")
    )


def judge_quality(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_texts: int = 200,
    spread: float = 3.0,
) -> DataFrame:
    """Add a ``quality`` column to ``docs``: the text's counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    the words inside repeated windows. ``kept``: the base rules hold and no measure exceeds
    its group's upper quartile by more than ``spread`` times the distance between the
    quartiles (and by a least distance, so that a group of equal texts rejects none).
    Sources with under ``min_texts`` texts that pass the base rules use their language's quartiles.

    Null languages and sources are groups of their own; null and empty texts fail the base
    rules. Texts failing the base rules do not count towards the quartiles. Rows, order of
    columns and repeated rows stay as they are; an existing ``quality`` column is replaced.
    """
    counts = text_measures(F.col(text_col))
    base_failed = lambda c: (c["n_words"] < min_words) | (
        100 * c["n_repeat_words"] > max_repeat_percent * c["n_words"]
    )
    measured = (
        docs.select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), counts.alias("counts"))
        .select("lang", "source", *(x.alias(m) for m, x in _shares(F.col("counts")).items()), base_failed(F.col("counts")).alias("failed"))
    )
    usual = measured.withColumns({m: F.when(~F.col("failed"), F.col(m)) for m in MEASURES})
    cutoffs = _cutoffs(usual, min_texts, spread).checkpoint()
    if cutoffs.count() <= BROADCAST_GROUPS:
        cutoffs = F.broadcast(cutoffs)
    columns = [docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)]
    keys = {"key_lang": docs[lang_col], "key_source": docs[source_col]}
    judged = docs.select(*columns, *(x.alias(k) for k, x in keys.items()), counts.alias("counts")).join(
        cutoffs,
        F.col("key_lang").eqNullSafe(F.col("of_lang")) & F.col("key_source").eqNullSafe(F.col("of_source")),
        "left",
    )
    c = F.col("counts")
    usual_text = F.lit(True)
    for name, share in _shares(c).items():
        usual_text &= F.coalesce(share <= F.col("cutoffs")[name], F.lit(True))
    quality = F.struct(
        *(c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed(c).alias("base_failed"),
        (~base_failed(c) & usual_text).alias("kept"),
    )
    named = [F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns) if name != "quality"]
    return judged.select(*named, quality.alias("quality"))


def drop_bad_texts(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``judge_quality`` keeps."""
    names = docs.columns
    judged = judge_quality(docs.withColumnsRenamed({"quality": _OWN_QUALITY}), **options)
    return judged.filter("quality.kept").drop("quality").withColumnsRenamed({_OWN_QUALITY: "quality"}).select(names)
