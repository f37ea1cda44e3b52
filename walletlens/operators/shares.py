"""Share of wallet: the fraction of a customer's net spend paid with the focal card.

Every table starts by summing enriched transactions. Spark partially aggregates them before the shuffle,
so a heavily skewed account adds only the cost of scanning its rows. Functions with an optional
``period`` infer it from their own per-customer totals, avoiding a second scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from walletlens.functions.dates import fiscal_periods, fiscal_quarter_start
from walletlens.functions.numbers import share, sum_where
from walletlens.functions.sql import as_select_exprs, as_columns
from walletlens.operators.enrichment import (
    CARD_COLUMNS,
    IS_ELIGIBLE_COLUMN,
    IS_FOCAL_COLUMN,
    StudyPeriod,
)
from walletlens.operators.joins import aggregate_within_key
from walletlens.settings import DEFAULT_SETTINGS, Settings
from walletlens.sources.scratch import checkpoint, stage_as_parquet


def sum_net_spend(condition: str = "true") -> str:
    """Build an aggregate expression for the exact net spend of eligible rows matching ``condition``."""
    return sum_where("net_amount", f"{IS_ELIGIBLE_COLUMN} AND {condition}")


SPEND_AGGREGATES = {"total": sum_net_spend(), "focal": sum_net_spend(IS_FOCAL_COLUMN)}
# Total and focal spend per half-window, derived from SPEND_AGGREGATES and `build_first_half_aggregates`.
HALF_SPEND_EXPRESSIONS = {
    "h1": ("h1_total", "h1_focal"),
    "h2": ("(total - h1_total)", "(focal - h1_focal)"),
}


def build_share_flags(total: str, focal: str) -> dict[str, str]:
    """Build non-null flag expressions that indicate how returns have distorted a share."""
    return {
        "is_abc_return_dominated": f"{focal} < 0",
        "is_cross_channel_return_skewed": f"({total} > 0 AND {focal} > {total})",
        "use_for_bounded_features": f"({total} > 0 AND {focal} >= 0 AND {focal} <= {total})",
        "sow_out_of_bounds": f"({total} > 0 AND ({focal} < 0 OR double({focal}) > double({total})))",
    }


def build_spend_columns(
    prefix: str, share_column: str, total: str = "total", focal: str = "focal"
) -> dict[str, str]:
    """Build output expressions for the exact total and focal sums cast to double, and for their ratio."""
    return {
        f"{prefix}total_spend": f"double({total})",
        f"{prefix}abc_spend": f"double({focal})",
        share_column: share(focal, total),
    }


def add_share_and_flags(
    spend_df: DataFrame, focal: str, total: str, share_column: str = "sow"
) -> DataFrame:
    """Add the share and its four flags to any DataFrame of focal and total spend."""
    return spend_df.selectExpr(
        "*",
        *as_select_exprs(
            {share_column: share(focal, total), **build_share_flags(total, focal)}
        ),
    )


def summarize_spend(enriched: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate eligible row count, total and focal net spend, and share of wallet by ``group_keys``."""
    totals = (
        enriched.filter(IS_ELIGIBLE_COLUMN)
        .groupBy(*group_keys)
        .agg(*as_columns({"row_count": "count(*)", **SPEND_AGGREGATES}))
    )
    return totals.selectExpr(
        *group_keys, "row_count", *as_select_exprs(build_spend_columns("", "sow"))
    )


def aggregate_by_cardholder(
    enriched: DataFrame, aggregates: Mapping[str, str], period: StudyPeriod | None
) -> tuple[DataFrame, StudyPeriod]:
    """Return the given aggregates for each cardholder with a transaction, along with the study period."""
    date_bounds = {
        "first_seen": "min(transaction_date)",
        "last_seen": "max(transaction_date)",
    }
    totals = enriched.groupBy(*CARD_COLUMNS).agg(
        *as_columns({**date_bounds, **aggregates})
    )
    if period is None:
        totals = checkpoint(totals)
        period = StudyPeriod.of(totals, *date_bounds)
    return totals.drop(*date_bounds), period


def build_window_columns(period: StudyPeriod) -> dict[str, str]:
    """Build expressions for the date range in which a card was both active and observed. The range can be empty."""
    start, end = period.card_start, period.card_end
    return {name: name for name in CARD_COLUMNS} | {
        "active_card_end_date": end,
        "observed_active_start_date": start,
        "observed_active_end_date": end,
        "has_observed_active_window": f"{start} <= {end}",
        "observed_active_window_days": f"greatest(datediff({end}, {start}) + 1, 0L)",
    }


def compute_observed_windows(
    enriched: DataFrame, period: StudyPeriod | None = None
) -> DataFrame:
    """Return the observed window of each cardholder with any transaction, eligible or not."""
    cardholders, period = aggregate_by_cardholder(enriched, {}, period)
    return cardholders.selectExpr(*as_select_exprs(build_window_columns(period)))


def lifetime_sow(enriched: DataFrame, period: StudyPeriod | None = None) -> DataFrame:
    """Compute the primary metric: each customer's share of wallet over their card's full active window."""
    totals, period = aggregate_by_cardholder(enriched, SPEND_AGGREGATES, period)
    columns = (
        build_window_columns(period)
        | build_spend_columns("lifetime_", "sow_lifetime")
        | build_share_flags("total", "focal")
    )
    return totals.selectExpr(*as_select_exprs(columns))


def build_first_half_condition(period: StudyPeriod) -> str:
    """Build a predicate for rows dated on or before the midpoint of their customer's window."""
    start, end = period.card_start, period.card_end
    return f"2 * datediff(transaction_date, {start}) <= datediff({end}, {start})"


def build_first_half_aggregates(period: StudyPeriod) -> dict[str, str]:
    is_first_half = build_first_half_condition(period)
    return {
        "h1_total": sum_net_spend(is_first_half),
        "h1_focal": sum_net_spend(f"{IS_FOCAL_COLUMN} AND {is_first_half}"),
    }


def build_half_change_columns() -> dict[str, str]:
    """Build expressions for the change in share between halves and whether both shares are within [0, 1]."""
    h1_share, h2_share = (
        share(focal, total) for total, focal in HALF_SPEND_EXPRESSIONS.values()
    )
    bounded_flags = (
        build_share_flags(*spend_exprs)["use_for_bounded_features"]
        for spend_exprs in HALF_SPEND_EXPRESSIONS.values()
    )
    return {
        "sow_h2_minus_h1": f"({h2_share} - {h1_share})",
        "use_half_window_delta_for_bounded_features": f"({' AND '.join(bounded_flags)})",
    }


def compute_half_window_spend(enriched: DataFrame, period: StudyPeriod) -> DataFrame:
    """Return two rows per customer, with the zero-filled spend and the share for each half of their window."""
    totals, _ = aggregate_by_cardholder(
        enriched, SPEND_AGGREGATES | build_first_half_aggregates(period), period
    )
    half_structs = ", ".join(
        f"named_struct('half', '{half}', 'total', {total}, 'focal', {focal})"
        for half, (total, focal) in HALF_SPEND_EXPRESSIONS.items()
    )
    per_half = totals.selectExpr("customer_id", f"inline(array({half_structs}))")
    return per_half.selectExpr(
        "customer_id", "half", *as_select_exprs(build_spend_columns("", "sow"))
    )


def half_window_sow(enriched: DataFrame, period: StudyPeriod) -> DataFrame:
    """Return one row per customer comparing the two halves of their window."""
    totals, _ = aggregate_by_cardholder(
        enriched, SPEND_AGGREGATES | build_first_half_aggregates(period), period
    )
    start, end = period.card_start, period.card_end
    midpoint = f"CAST({start} AS timestamp_ntz) + make_dt_interval(0, 12 * datediff({end}, {start}))"
    columns = build_window_columns(period) | {
        "active_window_midpoint": f"if({start} <= {end}, {midpoint}, NULL)"
    }
    for half, spend_exprs in HALF_SPEND_EXPRESSIONS.items():
        columns |= build_spend_columns(f"{half}_", f"sow_{half}", *spend_exprs)
        columns |= {
            f"{half}_{name}": flag
            for name, flag in build_share_flags(*spend_exprs).items()
        }
    return totals.selectExpr(*as_select_exprs(columns | build_half_change_columns()))


def monthly_ledger(
    enriched: DataFrame, key_source: DataFrame | None = None
) -> tuple[DataFrame, StudyPeriod]:
    """Stage monthly aggregates as the panel input (at most four rows per card and month) and return them with the period.

    If ``enriched`` is not materialized, pass a ``key_source`` with the same customers that is cheaper to scan.
    """
    aggregates = {
        "net_amount": "sum(net_amount)",
        "first_day": "min(transaction_date)",
        "last_day": "max(transaction_date)",
    }
    with_month = enriched.selectExpr(
        "*", "trunc(transaction_date, 'month') AS month_start"
    )
    monthly_totals = aggregate_within_key(
        with_month,
        [*CARD_COLUMNS, IS_FOCAL_COLUMN, IS_ELIGIBLE_COLUMN, "month_start"],
        aggregates,
        key_source,
    )
    staged = stage_as_parquet(
        monthly_totals.withColumnRenamed("month_start", "transaction_date")
    )
    return staged, StudyPeriod.of(staged, "first_day", "last_day")


def build_month_panel(enriched: DataFrame, period: StudyPeriod) -> DataFrame:
    """Return exact ``total`` and ``focal`` spend for each month (``period_start``) overlapping a customer's window."""
    return _build_panel(
        enriched, period, lambda date_expr: f"trunc({date_expr}, 'month')", months=1
    )


def build_quarter_panel(
    enriched: DataFrame, period: StudyPeriod, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the same panel as ``build_month_panel`` at fiscal quarter grain."""
    return _build_panel(
        enriched,
        period,
        lambda date_expr: fiscal_quarter_start(date_expr, settings.fiscal_start_month),
        months=3,
    )


def _build_panel(
    enriched: DataFrame,
    period: StudyPeriod,
    truncate_date: Callable[[str], str],
    months: int,
) -> DataFrame:
    """Aggregate spend by period, then explode each row to fill the empty periods that follow it.

    Gaps are filled after the last shuffle, so the dense panel is never shuffled or joined.
    Ineligible rows add no spend but act as placeholders at the window start, so inactive cards stay in the panel.
    """
    start, end = period.card_start, period.card_end
    spend_period_expr = truncate_date(
        f"if({IS_ELIGIBLE_COLUMN}, transaction_date, {start})"
    )
    observed = enriched.filter(f"{start} <= {end}").selectExpr(
        "*", f"{spend_period_expr} AS spent_in"
    )
    period_totals = aggregate_within_key(
        observed, [*CARD_COLUMNS, "spent_in"], SPEND_AGGREGATES, key_source=enriched
    )
    window_clause = "OVER (PARTITION BY customer_id ORDER BY spent_in)"
    fill_bounds = {
        "covers_from": f"if(lag(spent_in) {window_clause} IS NULL, {truncate_date(start)}, spent_in)",
        "covers_to": f"coalesce(add_months(lead(spent_in) {window_clause}, -{months}), {truncate_date(end)})",
    }
    month_span = "12 * (year(covers_to) - year(covers_from)) + month(covers_to) - month(covers_from)"
    return (
        period_totals.selectExpr("*", *as_select_exprs(fill_bounds))
        .selectExpr("*", f"explode(sequence(0, {month_span}, {months})) AS months_on")
        .selectExpr("*", "add_months(covers_from, months_on) AS period_start")
        .selectExpr(
            *CARD_COLUMNS,
            "period_start",
            *(
                f"if(period_start = spent_in, {name}, 0) AS {name}"
                for name in SPEND_AGGREGATES
            ),
        )
    )


def build_month_columns(
    period: StudyPeriod, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, str]:
    """Build the observed window and calendar expressions for the output of ``build_month_panel``."""
    calendar_columns = {
        "panel_start_date": period.card_start,
        "panel_end_date": period.card_end,
        "month_start": "period_start",
        "month_end": "last_day(period_start)",
    }
    return (
        build_window_columns(period)
        | calendar_columns
        | fiscal_periods("period_start", settings.fiscal_start_month)
    )


def monthly_sow(
    enriched: DataFrame, period: StudyPeriod, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute share of wallet as a dense customer-by-month panel. Empty months have zero spend and a null share."""
    columns = build_month_columns(period, settings) | _build_panel_spend_columns(
        "monthly_", "sow_month"
    )
    return build_month_panel(enriched, period).selectExpr(*as_select_exprs(columns))


def quarterly_sow(
    enriched: DataFrame, period: StudyPeriod, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute share of wallet by fiscal quarter as a ratio of quarterly sums, not a mean of monthly shares."""
    fiscal_columns = fiscal_periods("period_start", settings.fiscal_start_month)
    columns = {name: fiscal_columns[name] for name in ("fiscal_year", "fiscal_quarter")}
    columns |= _build_panel_spend_columns("quarterly_", "sow_quarter")
    return build_quarter_panel(enriched, period, settings).selectExpr(
        "customer_id", *as_select_exprs(columns)
    )


def _build_panel_spend_columns(prefix: str, share_column: str) -> dict[str, str]:
    return build_spend_columns(prefix, share_column) | {
        "sow_out_of_bounds": build_share_flags("total", "focal")["sow_out_of_bounds"]
    }


def compute_control_totals(df: DataFrame, prefix: str, share_column: str) -> DataFrame:
    """Compute one row of control totals for a published share table, for reconciliation across grains."""
    out_of_bounds_count = f"count_if({share_column} NOT BETWEEN 0 AND 1)"
    non_null_count = f"count({share_column})"
    decimal_sum_template = "double(coalesce(sum(CAST({} AS decimal(28, 2))), 0))"
    metrics = {
        "row_count": "count(*)",
        "total_spend": decimal_sum_template.format(f"{prefix}total_spend"),
        "abc_spend": decimal_sum_template.format(f"{prefix}abc_spend"),
        "defined_rows": non_null_count,
        "out_of_bounds_rows": out_of_bounds_count,
        "out_of_bounds_share": f"coalesce({share(out_of_bounds_count, non_null_count)}, 0D)",
    }
    return df.selectExpr(*as_select_exprs(metrics))
