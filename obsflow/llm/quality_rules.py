"""Filter documents with rules calibrated to bound the false rejection rate, using only built-ins.

All rule thresholds tighten together across a series of strictness levels. For each level, an exact
binomial test on labelled holdout documents checks each stratum's false rejection rate. Levels are
tested from least to most strict until one fails (fixed-sequence testing, which needs no
correction), with a Bonferroni correction across strata (Angelopoulos et al., "Learn then test",
2021). Each stratum uses the certified level that misclassifies the fewest holdout documents.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions import evaluate_once
from obsflow.llm.binomial import lower_tail_p_value
from obsflow.llm.documents import WORD_PATTERN, let, text_or_empty
from obsflow.llm.workspace import materialise_table
from obsflow.operators.partitioning import join_lookup, repartition_if_small

NUM_LEVELS = 32
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a document when the ratio ``measure / per`` exceeds a cutoff.

    The cutoff decreases geometrically from ``mild`` at level 1 to ``strict`` at ``NUM_LEVELS``.
    """

    name: str
    measure: str
    per: str
    mild: float
    strict: float

    def first_level(self) -> Column:
        """Return the lowest level that rejects a document, or ``NUM_LEVELS + 1`` if none does."""
        ratio = F.try_divide(self.measure, self.per)
        steps = (
            (NUM_LEVELS - 1)
            * F.log(ratio / self.mild)
            / math.log(self.strict / self.mild)
        )
        level = F.greatest(F.floor(steps) + 2, F.lit(1))
        return F.when(ratio > self.strict, level).otherwise(NUM_LEVELS + 1)

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for ``level``, or null for level 0, which rejects nothing."""
        progress = (level - 1) / (NUM_LEVELS - 1)
        return F.when(level > 0, self.mild * F.pow(self.strict / self.mild, progress))


RULES = (
    Rule("symbols", "n_symbols", "word_chars", mild=0.5, strict=0.02),
    Rule("capitals", "n_capitals", "word_chars", mild=0.9, strict=0.2),
    Rule("word_length", "word_chars", "n_words", mild=40.0, strict=12.0),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", mild=0.9, strict=0.4),
    Rule("repeated_words", "n_repeat_words", "n_words", mild=0.2, strict=0.15),
    Rule("stuttering", "n_stutters", "n_words", mild=0.8, strict=0.2),
)


def _repeated_window_starts(ordered: Column) -> Column:
    """Return the sorted start positions of duplicate n-grams, given a list sorted by n-gram."""

    def is_repeated(entry: Column, index: Column) -> Column:
        prev_entry = F.get(ordered, index - 1)
        next_entry = F.get(ordered, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return F.sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_until_next_window(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(_REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_until_next_window), F.lit(0), lambda acc, x: acc + x
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    indexed = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    num_covered = let(
        let(F.sort_array(indexed), _repeated_window_starts), _count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), num_covered
    ).otherwise(0)


def _count_repeat_words(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - _REPEAT_WINDOW + 1)
    windows = F.transform(
        starts, lambda i: F.concat_ws(" ", F.slice(words, i, _REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW, let(windows, _count_words_in_repeated_windows)
    ).otherwise(0)


def _count_consecutive_duplicates(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, index: word == F.get(words, index - 1)))


def measure_documents(docs: DataFrame, stratum: str) -> DataFrame:
    """Return ``doc_id``, ``stratum`` and quality metrics computed per row over the full text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts duplicate lines that contain
    a word, and ``n_repeat_words`` counts words covered by 5-grams that occur more than once.
    ``n_stutters`` counts consecutive duplicate words, catching runs too short for the 5-gram check.
    ``base_failed`` flags texts that are too short or too repetitive regardless of stratum.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeat_words(words),
        "n_stutters": _count_consecutive_duplicates(words),
    }
    words_and_lines = evaluate_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = evaluate_once(
        *[value.cast("bigint").alias(name) for name, value in metrics.items()]
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        repartition_if_small(
            docs.select(
                "doc_id", F.col(stratum).alias("stratum"), text_or_empty().alias("text")
            )
        )
        .select("*", words_and_lines)
        .select("doc_id", "stratum", counts)
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
    )


def _first_rejection_level(rules: Sequence[Rule]) -> Column:
    return F.least(F.lit(NUM_LEVELS + 1), *[rule.first_level() for rule in rules])


def _rejections_by_level(
    metrics: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count the good and bad holdout documents rejected per stratum and level."""
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("quality") == 1).alias("good"))
    holdout = metrics.filter(~F.col("base_failed")).join(doc_labels, "doc_id")
    holdout = holdout.select(
        "doc_id", "stratum", "good", _first_rejection_level(rules).alias("first_level")
    )
    is_good = F.col("good")
    is_rejected = F.col("first_level") <= F.col("level")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        holdout.distinct()
        .groupBy("stratum", "good", "first_level")
        .count()
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(NUM_LEVELS))))
        .groupBy("stratum", "level")
        .agg(
            count_where(is_good).alias("n_good"),
            count_where(is_good & is_rejected).alias("good_rejected"),
            count_where(~is_good & is_rejected).alias("bad_rejected"),
        )
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each labelled stratum's ``level``, ``cutoffs``, rejection counts and ``p_value``.

    At the given ``confidence``, no stratum's cutoffs reject more than ``max_false_rejection`` of
    its good documents that pass the base rules. Ties go to the least strict level, and level 0 is
    used if none is certified. Labels other than 0 and 1 are ignored, a document with both labels
    is treated as good, and duplicate rows count once.
    """
    counts = materialise_table(
        _rejections_by_level(metrics, labels, rules), "rejections"
    )
    num_strata = counts.filter(F.col("level") == 0).count()
    p_value = lower_tail_p_value(
        F.col("good_rejected"), F.col("n_good"), max_false_rejection
    )
    # Rejection counts are monotonic in the level, so all passing levels precede the first failure.
    is_certified = F.col("p_value") <= (1 - confidence) / max(num_strata, 1)
    net_errors = F.col("good_rejected") - F.col("bad_rejected")
    rank_window = Window.partitionBy("stratum").orderBy(net_errors, "level")
    cutoffs = F.struct(
        *[rule.cutoff(F.col("level")).alias(rule.name) for rule in rules]
    )
    return (
        counts.withColumn("p_value", p_value)
        .filter(is_certified | (F.col("level") == 0))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") == 1)
        .select(*counts.columns, "p_value", cutoffs.alias("cutoffs"))
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the metrics, stratum ``level``, ``broken_rules`` and ``kept`` flag for each input row.

    ``labels`` (``doc_id``, ``quality``) is the holdout set for ``calibrate``. Null and empty texts
    have all-zero metrics and fail the base rules. Null is treated as its own stratum. A stratum
    with too few labels stays at level 0, where only the base rules apply.
    """
    metrics = materialise_table(measure_documents(docs, stratum), "measures")
    levels = calibrate(metrics, labels, max_false_rejection, confidence, rules)
    # Wrap the stratum in a struct to make the join null-safe.
    join_key = F.struct("stratum").alias("key")
    joined = join_lookup(
        metrics.select("*", join_key), levels.select(join_key, "level"), ["key"]
    )
    level = F.coalesce("level", F.lit(0))
    violations = [F.when(rule.first_level() <= level, rule.name) for rule in rules]
    return joined.select(
        *metrics.columns,
        level.alias("level"),
        F.array_compact(F.array(*violations)).alias("broken_rules"),
        (~F.col("base_failed") & (_first_rejection_level(rules) > level)).alias("kept"),
    )
