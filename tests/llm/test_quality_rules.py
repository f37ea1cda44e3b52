"""Tests for text measures against a reference implementation and for the risk bound against exact binomial sums."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

from tests.llm.corpus import TextGenerator, make_edge_case_rows, documents, sort_rows
from walletlens.llm.quality_rules import (
    Rule,
    RuleSettings,
    apply_quality_rules,
    fit_certified_cutoffs,
    compute_text_measures,
    add_tolerated_failures,
)
from walletlens.session import create_small_dataframe

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, label int"
MEASURES = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_measures(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_measures_match_reference_without_python_udfs_or_shuffles(spark, capsys):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b\n", "#🙂\t"], (6, 3, 1), k=rng.randrange(70)))
        for _ in range(300)
    ]
    rows = [
        (*row, None)
        for row in [
            *enumerate([*texts, "a " * 8, "a " * 9, "x\r\nx\nx\n \n "]),
            *make_edge_case_rows(),
        ]
    ]
    measures = compute_text_measures(documents(spark, rows, DOCS), "lang").select(
        *MEASURES
    )
    assert sort_rows(measures.collect()) == sort_rows(
        (doc_id, *reference_measures(text)) for doc_id, text, _ in rows
    )
    measures.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_tolerated_failures_match_exact_binomial(spark):
    cases = [
        (trials, percent)
        for trials in (0, 1, 112, 113, 500, 3_000)
        for percent in (1, 4, 50)
    ]
    expected = {}
    for trials, percent in cases:
        terms = (
            comb(trials, k) * percent**k * (100 - percent) ** (trials - k)
            for k in range(trials + 1)
        )
        if n_significant := sum(
            Fraction(tail, 100**trials) <= Fraction(1, 100)
            for tail in accumulate(terms)
        ):
            expected[trials, percent / 100] = n_significant - 1
    cases_df = create_small_dataframe(
        spark,
        [(trials, percent / 100) for trials, percent in cases],
        "trials long, rate double",
    )
    assert {
        row[:2]: row.tolerated
        for row in add_tolerated_failures(cases_df, 0.01).collect()
    } == expected


def test_risk_bound_holds_for_all_strata_simultaneously(spark):
    # `share` is uniform on [0, 1) for good documents, so cutoff c has a false rejection rate of 1 - c.
    # Bad documents start at 0.5, which favours a much lower cutoff than the risk bound allows.
    share_expr = "if(id % 3 = 0, rand(1), 0.5 + rand(2) / 2) AS share"
    ids = spark.range(300_000, numPartitions=4)
    measures = ids.selectExpr(
        "id AS doc_id", "id % 200 AS stratum", share_expr, "false AS base_failed"
    )
    labels = measures.selectExpr("doc_id", "int(doc_id % 3 = 0) AS label")
    cutoffs = fit_certified_cutoffs(
        measures, labels, RuleSettings(rules=(Rule("share", "share", 0.2),))
    ).collect()
    true_risks = [1 - row.cutoff for row in cutoffs]
    assert len(true_risks) == 200
    assert max(true_risks) <= 0.2 and sum(true_risks) / 200 > 0.12


def test_rejects_low_quality_text_only_in_strata_with_certified_cutoffs(spark):
    generator, rows, labels = TextGenerator(2), [], []
    for stratum, size in [("many", 300), (None, 300), ("few", 30)]:
        for i in range(size):
            is_low_quality = i % 10 == 0
            text = generator.text(3)
            labels.append((len(rows), int(not is_low_quality) if i % 7 else None))
            rows.append(
                (
                    len(rows),
                    text.replace(" ", "$$$ ") if is_low_quality else text,
                    stratum,
                )
            )
    docs = documents(
        spark, rows + [(*row, "many") for row in make_edge_case_rows()], DOCS
    )
    result = apply_quality_rules(
        docs,
        create_small_dataframe(spark, [*labels, *labels[:9], (None, 0)], LABELS),
        "lang",
    ).collect()
    assert len(result) == len(rows) + len(make_edge_case_rows())
    failed_rules_by_id = {
        row.doc_id: row.failed_rules for row in result if row.failed_rules
    }
    assert failed_rules_by_id == dict.fromkeys(range(0, 600, 10), ["symbols"])
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in result
    )


def test_applies_only_base_rules_without_labels(spark):
    empty_labels = create_small_dataframe(spark, [], LABELS)
    docs = documents(
        spark, [(1, "short", "x"), (2, TextGenerator(3).text(3), "x")], DOCS
    )
    assert dict(
        apply_quality_rules(docs, empty_labels, "lang")
        .select("doc_id", "kept")
        .collect()
    ) == {1: False, 2: True}
    assert (
        apply_quality_rules(documents(spark, [], DOCS), empty_labels, "lang").collect()
        == []
    )
