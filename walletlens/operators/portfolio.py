"""Portfolio-level views of share of wallet: trends, cohorts, drift, returns and distributions."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from walletlens.functions.dates import fiscal_month, fiscal_quarter, fiscal_year
from walletlens.functions.numbers import share
from walletlens.functions.sql import (
    as_select_exprs,
    as_columns,
    quote_identifier,
    text_array,
    text_literal,
)
from walletlens.operators import features
from walletlens.operators.enrichment import IS_ELIGIBLE_COLUMN, StudyPeriod
from walletlens.operators.joins import aggregate_within_key
from walletlens.operators.segments import POPULATION, RETURN_HEAVY
from walletlens.operators.shares import (
    SPEND_AGGREGATES,
    build_month_panel,
    build_quarter_panel,
    build_spend_columns,
)
from walletlens.settings import DEFAULT_SETTINGS, Settings

HISTOGRAM_WIDTHS = {"monetary": 500, "tenure_days": 30, "recency_days": 30}
ECDF_PERCENTS = range(0, 101, 5)

# 2 ** 14 registers give a standard error below 1%.
_REACH_SKETCH_BITS = 14
_PANEL_SUMS = {"total": "sum(total)", "focal": "sum(focal)"}


def compute_portfolio_monthly_sow(
    enriched_df: DataFrame, period: StudyPeriod, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the portfolio's monthly share of wallet as a ratio of sums, not a mean of customer shares."""
    cardholder_counts = {
        "active_cardholders": "count(*)",
        "spending_cardholders": "count_if(total > 0)",
        "focal_cardholders": "count_if(focal > 0)",
    }
    monthly_df = (
        build_month_panel(enriched_df, period)
        .groupBy("period_start")
        .agg(*as_columns(cardholder_counts | _PANEL_SUMS))
    )
    calendar_columns = {
        "month_start": "period_start",
        "fiscal_year": fiscal_year("period_start", settings.fiscal_start_month),
        "fiscal_month": fiscal_month("period_start", settings.fiscal_start_month),
    }
    return monthly_df.selectExpr(
        *as_select_exprs(calendar_columns),
        *cardholder_counts,
        *as_select_exprs(build_spend_columns("", "sow")),
    )


def compute_cohort_sow(
    enriched_df: DataFrame, period: StudyPeriod, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute share of wallet by the fiscal quarter in which cards were opened and by card age in quarters."""
    (open_year, open_quarter), (year, quarter) = (
        (
            fiscal_year(date_col, settings.fiscal_start_month),
            fiscal_quarter(date_col, settings.fiscal_start_month),
        )
        for date_col in ("credit_card_open_date", "period_start")
    )
    keys = {
        "cohort_fiscal_year": open_year,
        "cohort_fiscal_quarter": open_quarter,
        "quarters_since_open": f"4 * ({year} - {open_year}) + {quarter} - {open_quarter}",
    }
    grouped = build_quarter_panel(enriched_df, period, settings).groupBy(
        *as_columns(keys)
    )
    totals_df = grouped.agg(*as_columns({"cardholders": "count(*)", **_PANEL_SUMS}))
    return totals_df.selectExpr(
        *keys, "cardholders", *as_select_exprs(build_spend_columns("", "sow"))
    )


def compute_payment_drift(
    enriched_df: DataFrame, period: StudyPeriod, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the change in each payment method's share of spend from H1 to H2, by trend status.

    Each customer's trend is derived from their per-method totals, so transactions are scanned only once.
    """
    trend = features.build_trend_block(period, settings)
    per_method_df = aggregate_within_key(
        enriched_df.filter(IS_ELIGIBLE_COLUMN),
        ["customer_id", "payment_method"],
        trend.sums,
    )
    with_totals_df = per_method_df.selectExpr(
        "payment_method",
        "h1_total AS h1",
        "total - h1_total AS h2",
        *(
            f"sum({name}) OVER (PARTITION BY customer_id) AS {name}"
            for name in trend.sums
        ),
    )
    trend_spend_df = (
        with_totals_df.groupBy(
            *as_columns({"trend_status": trend.columns["trend_status"]}),
            "payment_method",
        )
        .agg(*as_columns({"h1": "sum(h1)", "h2": "sum(h2)"}))
        .filter(f"trend_status != '{features.UNDETERMINED}'")
    )
    h1_share, h2_share = (
        share(half, f"sum({half}) OVER (PARTITION BY trend_status)")
        for half in ("h1", "h2")
    )
    metrics = {
        "h1_spend": "double(h1)",
        "h2_spend": "double(h2)",
        "h1_share": h1_share,
        "h2_share": h2_share,
        "share_change": f"{h2_share} - {h1_share}",
    }
    return trend_spend_df.selectExpr(
        "trend_status", "payment_method", *as_select_exprs(metrics)
    )


def build_return_review_list(enriched_df: DataFrame) -> DataFrame:
    """List cardholders whose returns leave no positive net spend or put their share of wallet outside [0, 1]."""
    returns_block = features.build_returns_block()
    customers_df = features.build_spender_features(
        enriched_df,
        features.build_lifetime_block(),
        features.build_status_block(),
        returns_block,
    )
    reason = f"""
        CASE WHEN {POPULATION} = '{RETURN_HEAVY}' THEN 'no_net_spend'
             WHEN sow_lifetime < 0 THEN 'focal_returns'
             WHEN sow_lifetime > 1 THEN 'cross_channel_returns' END
    """
    review_df = customers_df.selectExpr(
        "customer_id", f"{reason} AS review_reason", *returns_block.columns
    )
    return review_df.filter("review_reason IS NOT NULL")


def estimate_method_reach(enriched_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cardholders by month and payment method, using mergeable HyperLogLog sketches."""
    reach = f"hll_sketch_estimate(hll_sketch_agg(customer_id, {_REACH_SKETCH_BITS}))"
    month_columns = as_columns({"month_start": "trunc(transaction_date, 'month')"})
    metrics = {"row_count": "count(*)", "cardholders": f"least({reach}, count(*))"}
    return (
        enriched_df.filter(IS_ELIGIBLE_COLUMN)
        .groupBy(*month_columns, "payment_method")
        .agg(*as_columns(metrics))
    )


def compute_sow_ecdf(cardholders_df: DataFrame, enriched_df: DataFrame) -> DataFrame:
    """Compute the empirical CDF of share of wallet for Prime and non-Prime cardholders from exact spend totals."""
    columns = {
        "is_prime": "membership_type <=> 'Prime'",
        "total": "total",
        "focal": "focal",
    }
    exact_spend_block = features.FeatureBlock(SPEND_AGGREGATES, columns)
    positive_spend_df = features.build_features(
        cardholders_df, enriched_df, exact_spend_block
    ).filter("total > 0")
    cumulative_counts = ", ".join(
        f"{percent}L, count_if(100 * focal <= {percent} * total)"
        for percent in ECDF_PERCENTS
    )
    groups_df = positive_spend_df.groupBy("is_prime").agg(
        *as_columns({"size": "count(*)", "levels": f"map({cumulative_counts})"})
    )
    ecdf_df = groups_df.selectExpr(
        "is_prime", "size", "explode(levels) AS (sow_percent, customers_at_or_below)"
    )
    return ecdf_df.selectExpr(
        "* EXCEPT (size)", "customers_at_or_below / size AS cumulative_share"
    )


def compute_feature_histograms(
    df: DataFrame, bin_widths: Mapping[str, int] = HISTOGRAM_WIDTHS
) -> DataFrame:
    """Count customers per fixed-width bin of each feature. Nulls are skipped and outliers are included."""
    bin_structs = ", ".join(
        f"named_struct('feature_name', {text_literal(name)}, 'bin_start', floor({quote_identifier(name)} / {width}) * {width}, "
        f"'width', {width})"
        for name, width in bin_widths.items()
    )
    binned_df = df.selectExpr(f"inline(array({bin_structs}))").filter(
        "bin_start IS NOT NULL"
    )
    metrics = {
        "bin_end": "bin_start + width",
        "customers": "count",
        "customer_share": "count / sum(count) OVER (PARTITION BY feature_name)",
    }
    return (
        binned_df.groupBy(binned_df.columns)
        .count()
        .selectExpr("feature_name", "bin_start", *as_select_exprs(metrics))
    )


def compute_feature_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over the rows where both are non-null.

    Each task keeps one aggregation buffer per pair, so its shuffle output does not grow with the row count.
    """
    names = sorted(columns)
    index_pairs = ", ".join(
        f"struct({a}, {b})" for a, b in itertools.combinations(range(len(names)), 2)
    )
    vectors_df = df.selectExpr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in names)}) AS vector"
    )
    # Add a null row so that empty input still yields every column pair. It does not affect the metrics.
    vectors_df = vectors_df.union(
        df.sparkSession.sql("SELECT CAST(NULL AS array<double>)")
    )
    pairs_df = vectors_df.selectExpr(
        "vector", f"inline(array({index_pairs})) AS (a, b)"
    ).selectExpr(
        "a",
        "b",
        "if(vector[b] IS NULL, NULL, vector[a]) AS x",
        "if(vector[a] IS NULL, NULL, vector[b]) AS y",
    )
    coefficient = (
        "greatest(-1D, least(1D, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y))))"
    )
    metrics = {
        "pair_count": "count(x)",
        "correlation": f"if(min(x) < max(x) AND min(y) < max(y), {coefficient}, NULL)",
    }
    labels = {
        "feature_a": f"{text_array(names)}[a]",
        "feature_b": f"{text_array(names)}[b]",
    }
    return (
        pairs_df.groupBy("a", "b")
        .agg(*as_columns(metrics))
        .selectExpr(*as_select_exprs(labels), *metrics)
    )


def find_trend_changes(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the cardholders whose trend status differs between two runs."""
    before_df, after_df = (
        run_df.selectExpr(
            "customer_id",
            f"trend_status AS {prefix}_status",
            f"sow_h2_minus_h1 AS {prefix}_delta",
        )
        for prefix, run_df in (("previous", previous_df), ("current", current_df))
    )
    changed_df = before_df.join(after_df, "customer_id").filter(
        "previous_status != current_status"
    )
    return changed_df.select(
        "customer_id",
        "previous_status",
        "current_status",
        "previous_delta",
        "current_delta",
    )
