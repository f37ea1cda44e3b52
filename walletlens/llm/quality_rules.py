"""Quality rules with cutoffs that carry a statistical guarantee on the false rejection rate.

Each rule computes a ratio for a text and rejects the text if it exceeds a cutoff. A cutoff is *certified*
for a stratum if so few of its labelled good documents exceed it that an exact binomial test rules out a
false rejection rate above the rule's risk (Angelopoulos et al., "Learn then Test", 2021). The significance
level is Bonferroni-corrected across all rules and strata. Cutoffs for the same rule and stratum are nested,
so testing them in sequence needs no further correction, and any certified cutoff may be chosen.

This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.sql import (
    as_select_exprs,
    as_columns,
    double_literal,
    quote_identifier,
    text_literal,
)
from walletlens.llm.text import sanitize_text
from walletlens.operators.joins import join_dimension
from walletlens.sources.scratch import stage_as_parquet

REPEAT_WINDOW = 8
_WORD_PATTERN = text_literal(r"[^\x20\x09-\x0D]+")
_NON_SYMBOL_PATTERN = text_literal(r"[^#*$%&|<>]+")
_NON_UPPERCASE_PATTERN = text_literal(r"\P{Lu}+")
_NON_DIGIT_PATTERN = text_literal(r"[^0-9]+")


@dataclass(frozen=True)
class Rule:
    """A quality rule that thresholds a text ratio.

    ``share`` is a SQL expression over the ``compute_text_measures`` columns, with values from 0 to 1.
    ``risk`` is the maximum fraction of a stratum's good documents that the rule may reject.
    """

    name: str
    share: str
    risk: float


@dataclass(frozen=True)
class RuleSettings:
    """Settings for the quality rules and cutoff certification.

    With probability ``confidence``, all rules stay within their risk in all strata simultaneously. The sum
    of the risks bounds a stratum's false rejection rate. Risks apply to the documents that pass the two
    fixed base rules, ``min_words`` and ``max_repeat_percent``. Cutoffs are multiples of 1 / ``grid``.
    """

    rules: tuple[Rule, ...] = (
        Rule("symbols", "n_symbols / greatest(word_chars, 1)", 0.04),
        Rule("capitals", "n_capitals / greatest(word_chars, 1)", 0.015),
        Rule("digits", "n_digits / greatest(word_chars, 1)", 0.015),
        Rule("duplicate_lines", "n_dup_lines / greatest(n_lines, 1)", 0.015),
        Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", 0.015),
    )
    confidence: float = 0.95
    grid: int = 500
    min_words: int = 20
    max_repeat_percent: int = 30


def compute_text_measures(
    docs: DataFrame, stratum: str, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return ``doc_id``, the ``stratum`` column cast to string, counts over the full ``text``, and ``base_failed``.

    Words are delimited by ASCII whitespace, and lines without words are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated word 8-gram.
    """
    df = docs.select(
        "doc_id",
        F.col(quote_identifier(stratum)).cast("string").alias("stratum"),
        sanitize_text("text").alias("text"),
    )
    lines = rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN})"
    df = df.selectExpr(
        "*",
        f"regexp_extract_all(text, {_WORD_PATTERN}, 0) AS words",
        f"{lines} AS lines",
    )

    # A cheap hash check rules out repeats in most texts. For the rest, sorting makes duplicate n-grams adjacent.
    starts = f"sequence(1, size(words) - {REPEAT_WINDOW - 1})"
    ngram = f"slice(words, at, {REPEAT_WINDOW})"
    n_distinct = f"size(array_distinct(transform({starts}, at -> xxhash64({ngram}))))"
    may_repeat = f"size(words) > {REPEAT_WINDOW} AND {n_distinct} + {REPEAT_WINDOW - 1} < size(words)"
    sorted_ngrams = f"sort_array(transform({starts}, at -> struct(concat_ws(' ', {ngram}) AS words, at AS at)))"
    df = df.selectExpr("*", f"if({may_repeat}, {sorted_ngrams}, array()) AS windows")
    is_duplicate = "(this, n) -> this.words IN (get(windows, n - 1).words, get(windows, n + 1).words)"
    df = df.selectExpr(
        "*", f"sort_array(filter(windows, {is_duplicate}).at) AS repeats"
    )
    newly_covered = f"transform(repeats, (at, n) -> least(get(repeats, n + 1) - at, {REPEAT_WINDOW}))"

    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"length(regexp_replace(text, {_NON_SYMBOL_PATTERN}, ''))",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
        "n_lines": "size(lines)",
        "n_capitals": f"length(regexp_replace(text, {_NON_UPPERCASE_PATTERN}, ''))",
        "n_digits": f"length(regexp_replace(text, {_NON_DIGIT_PATTERN}, ''))",
    }
    measures = df.selectExpr(
        "doc_id",
        "stratum",
        *as_select_exprs({name: f"bigint({sql})" for name, sql in count_exprs.items()}),
    )
    too_repetitive = f"100 * n_repeat_words > {settings.max_repeat_percent} * n_words"
    return measures.selectExpr(
        "*", f"n_words < {settings.min_words} OR {too_repetitive} AS base_failed"
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Return the ``compute_text_measures`` columns, ``failed_rules`` and a ``kept`` flag for each row.

    ``labels`` has ``doc_id`` and a ``label`` that is 1 for good documents and 0 for bad ones. A null or
    empty text has no words and fails the base rules. Null is treated as its own stratum. A rule is skipped
    in a stratum with too few labels to certify a cutoff, and a ratio equal to the cutoff passes.
    """
    measures = stage_as_parquet(compute_text_measures(docs, stratum, settings))
    cutoff_aggs = {
        f"cutoff_{i}": f"max(cutoff) FILTER (WHERE rule = {i})"
        for i in range(len(settings.rules))
    }
    cutoffs = stage_as_parquet(
        fit_certified_cutoffs(measures, labels, settings)
        .groupBy("stratum")
        .agg(*as_columns(cutoff_aggs))
    )
    failure_exprs = (
        f"if({_quantize_share(rule, settings)} / {settings.grid} > {cutoff_col}, {text_literal(rule.name)}, NULL)"
        for rule, cutoff_col in zip(settings.rules, cutoff_aggs, strict=True)
    )
    evaluated = join_dimension(
        measures, cutoffs, "stratum", "left", nulls_match=True
    ).selectExpr(
        *measures.columns,
        f"array_compact(array({', '.join(failure_exprs)})) AS failed_rules",
    )
    return evaluated.selectExpr(
        "*", "NOT base_failed AND size(failed_rules) = 0 AS kept"
    )


def fit_certified_cutoffs(
    measures: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the ``cutoff`` for each ``stratum`` and ``rule`` index, with counts of rejected labelled documents.

    Selects the certified cutoff that misclassifies the fewest labelled documents, preferring the most
    lenient on ties. It lies midway between the adjacent labelled ratios. A rule that performs best by
    rejecting nothing has no row. Each document is counted once, as good if any of its labels is 1.
    """
    doc_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    levels = ", ".join(_quantize_share(rule, settings) for rule in settings.rules)
    eligible = measures.filter("NOT base_failed").selectExpr(
        "doc_id", "stratum", f"array({levels}) AS levels"
    )
    holdout = (
        eligible.distinct()
        .join(doc_labels, "doc_id")
        .selectExpr("*", "posexplode(levels) AS (rule, level)")
    )
    class_counts = {"good": "count_if(label = 1)", "bad": "count_if(label = 0)"}
    histogram = stage_as_parquet(
        holdout.groupBy("stratum", "rule", "level").agg(*as_columns(class_counts))
    )

    risks = f"array({', '.join(double_literal(rule.risk) for rule in settings.rules)})"
    tests = histogram.groupBy("stratum", "rule").agg(
        *as_columns({"trials": "sum(good)", "rate": f"{risks}[rule]"})
    )
    critical_values = add_tolerated_failures(
        tests, (1 - settings.confidence) / max(tests.count(), 1)
    )

    window_spec = "PARTITION BY stratum, rule ORDER BY level DESC"
    over_higher_levels = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    candidates = histogram.selectExpr(
        "struct(stratum, rule) AS test",
        f"((level + lag(level) OVER ({window_spec}) - 1) div 2) / {settings.grid} AS cutoff",
        f"sum(good) {over_higher_levels} AS good_rejected",
        f"sum(bad) {over_higher_levels} AS bad_rejected",
    )
    certified = candidates.join(
        critical_values.selectExpr("struct(stratum, rule) AS test", "tolerated"), "test"
    ).filter("good_rejected <= tolerated AND bad_rejected > good_rejected")
    best = "max_by(struct(cutoff, good_rejected, bad_rejected), struct(bad_rejected - good_rejected, cutoff)) AS best"
    return certified.groupBy("test").agg(F.expr(best)).select("test.*", "best.*")


def add_tolerated_failures(tests: DataFrame, alpha: float) -> DataFrame:
    """Add ``tolerated``, the largest count whose binomial CDF for ``trials`` and ``rate`` is at most ``alpha``.

    Tests that are not significant even with 0 failures are dropped. Terms are summed over twelve standard
    deviations plus a margin on each side of the mean; the remaining mass is negligible in double precision.
    """
    mean = "trials * rate"
    radius = "(12 * sqrt(trials * rate) + 50)"
    outcomes = f"explode(sequence(greatest(floor({mean} - {radius}), 0), least(ceil({mean} + {radius}), trials))) AS k"
    partition_by = f"PARTITION BY {', '.join(map(quote_identifier, tests.columns))}"
    pmf_ratio = "if(k = 0, 1, (trials - k + 1) / k * rate / (1 - rate))"
    terms = tests.selectExpr("*", outcomes).selectExpr(
        "*", f"sum(ln({pmf_ratio})) OVER ({partition_by} ORDER BY k) AS log_mass"
    )
    terms = terms.selectExpr(
        "*", f"exp(log_mass - max(log_mass) OVER ({partition_by})) AS mass"
    )
    cdf = terms.selectExpr(
        "*",
        f"sum(mass) OVER ({partition_by} ORDER BY k) / sum(mass) OVER ({partition_by}) AS tail",
    )
    return (
        cdf.filter(f"tail <= {double_literal(alpha)}")
        .groupBy(*tests.columns)
        .agg(F.max("k").alias("tolerated"))
    )


def _quantize_share(rule: Rule, settings: RuleSettings) -> str:
    return f"ceil(least({rule.share}, 1) * {settings.grid})"
