"""Named jobs over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding
``option_quotes.parquet``, ``rate_curves.parquet``, ``dividend_yields.parquet``
and ``option_positions.parquet``, and returns the job's result as a lazy
DataFrame. They are thin: the work is in ``ivory.operators`` and
``ivory.plans``, which take DataFrames and can be used on any source.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ivory.operators import (
    arbitrage,
    clean,
    market,
    portfolio,
    positions,
    quality,
    reconcile,
    records,
    regimes,
    research,
    risk,
    settlement,
    sketches,
    smoothing,
    surface,
    timeseries,
    valuation,
)
from ivory.operators.chains import chain_depth_filter as _chain_depth_filter
from ivory.plans import loads, pipeline
from ivory.sources.tables import DIVIDENDS, POSITIONS, QUOTES, RATES, read_inputs, read_table
from ivory.sources.files import write_table
from ivory.sources.workspace import materialise, scratch_path

_ID = ("quote_id", "received_at")


def _quotes(spark, folder):
    return read_table(spark, folder, QUOTES)


def _rates(spark, folder):
    return read_table(spark, folder, RATES)


def _dividends(spark, folder):
    return read_table(spark, folder, DIVIDENDS)


def _positions(spark, folder):
    return read_table(spark, folder, POSITIONS)


# ------------------------------------------------------------ quote cleaning

def cast_quote_prices(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cast_quote_prices(_quotes(spark, folder)).select(*_ID, "UNDLY_PRICE", "STRIKE", "MID")


def parse_quote_dates(spark: SparkSession, folder: str) -> DataFrame:
    return clean.parse_quote_dates(_quotes(spark, folder)).select(*_ID, "TRADE_DT", "EXP_DT")


def position_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return clean.position_defaults(_quotes(spark, folder)).select(*_ID, "POS_SIZE", "MULTIPLIER")


def days_to_expiry(spark: SparkSession, folder: str) -> DataFrame:
    q = clean.parse_quote_dates(_quotes(spark, folder))
    return clean.days_to_expiry(q).select(*_ID, "DTE")


def trade_year(spark: SparkSession, folder: str) -> DataFrame:
    q = clean.parse_quote_dates(_quotes(spark, folder))
    return clean.trade_year(q).select(*_ID, "dataYear")


def drop_zero_mid(spark: SparkSession, folder: str) -> DataFrame:
    q = clean.cast_quote_prices(_quotes(spark, folder))
    return clean.drop_zero_mid(q).select(*_ID, "MID")


# ------------------------------------------------------------ rates and dividends

def cast_rate_tenors(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cast_rate_tenors(_rates(spark, folder)).select("rate_date", *clean.TENORS)


def parse_rate_dates(spark: SparkSession, folder: str) -> DataFrame:
    return clean.parse_rate_dates(_rates(spark, folder)).select("rate_date", "Date")


def weekday_label(spark: SparkSession, folder: str) -> DataFrame:
    r = clean.parse_rate_dates(_rates(spark, folder))
    return clean.weekday_label(r).select("rate_date", "Date", "WeekDay")


def normalize_dividends(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_dividends(_dividends(spark, folder))


def clean_rate_curve(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_rate_curve(_rates(spark, folder))


def _mid_quotes(spark, folder):
    q = clean.clean_quotes(_quotes(spark, folder))
    return clean.drop_zero_mid(q)


def join_rates(spark: SparkSession, folder: str) -> DataFrame:
    curve = clean.clean_rate_curve(_rates(spark, folder))
    return market.join_rates(_mid_quotes(spark, folder), curve).select(*_ID, "TRADE_DT", "1M", "12M")


def join_dividends(spark: SparkSession, folder: str) -> DataFrame:
    divs = clean.normalize_dividends(_dividends(spark, folder))
    return market.join_dividends(_mid_quotes(spark, folder), divs).select(*_ID, "TRADE_DT", "divValue")


def asof_join_rates(spark: SparkSession, folder: str) -> DataFrame:
    curve = clean.clean_rate_curve(_rates(spark, folder))
    return (market.asof_join_rates(_mid_quotes(spark, folder), curve)
            .select(*_ID, "TRADE_DT", "rate_date", "1M", "12M"))


def _risk_free_rate(spark, folder, convention):
    curve = clean.clean_rate_curve(_rates(spark, folder), convention)
    q = clean.clean_quotes(_quotes(spark, folder))
    return market.risk_free_rate(market.join_rates(q, curve), convention).select(*_ID, "DTE", "RF_RATE")


def risk_free_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _risk_free_rate(spark, folder, clean.STANDARD)


def risk_free_rate_literal(spark: SparkSession, folder: str) -> DataFrame:
    return _risk_free_rate(spark, folder, clean.LITERAL)


def _dividend_rate(spark, folder, convention):
    divs = clean.normalize_dividends(_dividends(spark, folder))
    q = clean.clean_quotes(_quotes(spark, folder))
    return market.dividend_rate(market.join_dividends(q, divs), convention).select(*_ID, "DIV_RATE")


def dividend_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _dividend_rate(spark, folder, clean.STANDARD)


def dividend_rate_literal(spark: SparkSession, folder: str) -> DataFrame:
    return _dividend_rate(spark, folder, clean.LITERAL)


# ------------------------------------------------------------ pipeline

def chain_depth_filter(spark: SparkSession, folder: str) -> DataFrame:
    joined = pipeline.joined_quotes(*read_inputs(spark, folder))
    return _chain_depth_filter(joined).select(*pipeline.PREPARED_COLUMNS)


def prepare_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.prepare_quotes(*read_inputs(spark, folder))


def prepare_quotes_literal(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.prepare_quotes(*read_inputs(spark, folder), convention=clean.LITERAL)


def value_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.value_quotes(prepare_quotes(spark, folder))


def value_quotes_literal(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.value_quotes(prepare_quotes_literal(spark, folder), clean.LITERAL)


def implied_vol(spark: SparkSession, folder: str) -> DataFrame:
    iv = valuation.with_implied_vol(prepare_quotes(spark, folder))
    return iv.select("quote_id", "RF_RATE", "IV", "IV_STATUS")


def iv_floor(spark: SparkSession, folder: str) -> DataFrame:
    raw = valuation.with_raw_implied_vol(prepare_quotes(spark, folder))
    return valuation.iv_floor(raw).select("quote_id", "RF_RATE", "IV")


def _measure(spark, folder, name):
    iv = valuation.with_implied_vol(prepare_quotes(spark, folder))
    return valuation.with_measures(iv, (name,)).select("quote_id", "RF_RATE", "IV", name)


def fair_value(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "FAIRVALUE")


def delta(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "DELTA")


def vega(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "VEGA")


def theta(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "THETA")


def gamma(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "GAMMA")


def dual_delta(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "DUAL_DELTA")


def charm(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "CHARM")


def color(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "COLOR")


def vomma(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "VOMMA")


def vanna(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "VANNA")


def decay_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "DECAY_RATE")


def zomma(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "ZOMMA")


def weighted_vega(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "WTVEGA")


def speed(spark: SparkSession, folder: str) -> DataFrame:
    return _measure(spark, folder, "SPEED")


# ------------------------------------------------------------ record hygiene and quality

def dedup_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return records.dedup_quotes(_quotes(spark, folder))


def latest_quote_revision(spark: SparkSession, folder: str) -> DataFrame:
    return records.latest_quote_revision(_quotes(spark, folder))


def quarantine_bad_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Store failing and valid records apart, and return the failing ones."""
    stored = quality.write_quarantine(_quotes(spark, folder), scratch_path(spark, "quarantine"))
    return stored.where("NOT valid").select("quote_id", "received_at", "src_file", "reason")


def quote_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quote_file_quality(_quotes(spark, folder))


def drop_reason_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.drop_reason_audit(*read_inputs(spark, folder))


def late_quote_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_quote_report(_quotes(spark, folder))


def rate_curve_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rate_curve_gaps(_rates(spark, folder))


def bid_ask_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bid_ask_quality(_quotes(spark, folder))


def stale_mid_detection(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stale_mid_detection(_quotes(spark, folder))


# ------------------------------------------------------------ chains, arbitrage, surface

def chain_summary(spark: SparkSession, folder: str) -> DataFrame:
    return surface.chain_summary(value_quotes(spark, folder))


def vertical_spread_arbitrage(spark: SparkSession, folder: str) -> DataFrame:
    return arbitrage.vertical_spread_arbitrage(prepare_quotes(spark, folder))


def butterfly_arbitrage(spark: SparkSession, folder: str) -> DataFrame:
    return arbitrage.butterfly_arbitrage(prepare_quotes(spark, folder))


def calendar_arbitrage(spark: SparkSession, folder: str) -> DataFrame:
    return arbitrage.calendar_arbitrage(value_quotes(spark, folder))


def put_call_parity_gap(spark: SparkSession, folder: str) -> DataFrame:
    return arbitrage.put_call_parity_gap(prepare_quotes(spark, folder))


def implied_forward(spark: SparkSession, folder: str) -> DataFrame:
    return arbitrage.implied_forward(prepare_quotes(spark, folder))


def atm_vol_term_structure(spark: SparkSession, folder: str) -> DataFrame:
    return surface.atm_vol_term_structure(value_quotes(spark, folder))


def vol_skew_25_delta(spark: SparkSession, folder: str) -> DataFrame:
    return surface.vol_skew_25_delta(value_quotes(spark, folder))


def moneyness_dte_grid(spark: SparkSession, folder: str) -> DataFrame:
    return surface.moneyness_dte_grid(value_quotes(spark, folder))


def top_vega_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return surface.top_vega_quotes(value_quotes(spark, folder))


def smile_quadratic_fit(spark: SparkSession, folder: str) -> DataFrame:
    return surface.smile_quadratic_fit(value_quotes(spark, folder))


def svi_smile_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return surface.svi_smile_calibration(value_quotes(spark, folder))


def vol_surface_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    return surface.vol_surface_interpolation(smile_quadratic_fit(spark, folder))


def approx_iv_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_iv_quantiles(value_quotes(spark, folder))


def approx_distinct_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_contracts(prepare_quotes(spark, folder))


def settlement_prices(spark: SparkSession, folder: str) -> DataFrame:
    valued = value_quotes(spark, folder).select(*settlement.CONTRACT, "DTE", "UNDLY_PRICE", "MID", "RF_RATE", "DIV_RATE",
                                                "IV", "IV_STATUS")
    return settlement.settlement_prices(_quotes(spark, folder), materialise(valued, "valued-quotes"))


def convention_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.convention_reconciliation(*read_inputs(spark, folder))


def arbitrage_free_prices(spark: SparkSession, folder: str) -> DataFrame:
    return smoothing.arbitrage_free_prices(value_quotes(spark, folder)).drop("discount")


def implied_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return smoothing.implied_probabilities(smoothing.arbitrage_free_prices(value_quotes(spark, folder)))


def full_curve_rates(spark: SparkSession, folder: str) -> DataFrame:
    return smoothing.full_curve_rates(prepare_quotes(spark, folder), clean_rate_curve(spark, folder))


# ------------------------------------------------------------ volatility time series

def atm_iv_daily_change(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.atm_iv_daily_change(atm_vol_term_structure(spark, folder))


def iv_rank_252d(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.iv_rank_252d(atm_iv_daily_change(spark, folder))


def realized_vol_21d(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.realized_vol_21d(_quotes(spark, folder))


def iv_realized_spread(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.iv_realized_spread(atm_iv_daily_change(spark, folder), realized_vol_21d(spark, folder))


# ------------------------------------------------------------ volatility research

def volatility_regimes(spark: SparkSession, folder: str) -> DataFrame:
    return regimes.volatility_regimes(atm_iv_daily_change(spark, folder))


def volatility_comovement(spark: SparkSession, folder: str) -> DataFrame:
    return regimes.volatility_comovement(materialise(atm_iv_daily_change(spark, folder), "daily-volatility"))


def variance_index_30d(spark: SparkSession, folder: str) -> DataFrame:
    return research.variance_index_30d(value_quotes(spark, folder), implied_forward(spark, folder))


def iv_surface_factors(spark: SparkSession, folder: str) -> DataFrame:
    return research.iv_surface_factors(vol_surface_interpolation(spark, folder))


def straddle_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return research.straddle_backtest(value_quotes(spark, folder))


# ------------------------------------------------------------ positions

def _held_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.held_quotes(prepare_quotes(spark, folder), _positions(spark, folder))


def _valued_held_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.value_quotes(_held_quotes(spark, folder))


def position_market_value(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.position_market_value(_positions(spark, folder), _held_quotes(spark, folder))


def restated_account_values(spark: SparkSession, folder: str) -> DataFrame:
    """Option values by the quotes known on the trade date's evening, beside those by the latest ones."""
    quotes, rates, dividends = read_inputs(spark, folder)
    quotes = quotes.select("received_at", *pipeline.REQUIRED_QUOTE_COLUMNS)
    held = _positions(spark, folder)

    def values(known: DataFrame) -> DataFrame:
        prepared = pipeline.prepare_quotes(records.latest_quote_revision(known), rates, dividends)
        return portfolio.position_market_value(held, prepared)

    return portfolio.restated_account_values(values(records.known_on_trade_date(quotes)), values(quotes))


def portfolio_greeks(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.portfolio_greeks(_positions(spark, folder), _valued_held_quotes(spark, folder))


def portfolio_greeks_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.portfolio_greeks_rollup(_positions(spark, folder), _valued_held_quotes(spark, folder))


def delta_hedge_shares(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.delta_hedge_shares(_positions(spark, folder), _valued_held_quotes(spark, folder))


def scenario_pnl_grid(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.scenario_pnl_grid(_positions(spark, folder), _valued_held_quotes(spark, folder))


def greek_pnl_explain(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.greek_pnl_explain(_positions(spark, folder), _valued_held_quotes(spark, folder))


def portfolio_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    return risk.portfolio_value_at_risk(_positions(spark, folder), _valued_held_quotes(spark, folder),
                                        _quotes(spark, folder))


def position_valuation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return positions.position_valuation_gaps(_positions(spark, folder), position_market_value(spark, folder),
                                             prepare_quotes(spark, folder).select("TRADE_DT"))


def offsetting_positions(spark: SparkSession, folder: str) -> DataFrame:
    return positions.offsetting_positions(_positions(spark, folder))


def expiry_settlement(spark: SparkSession, folder: str) -> DataFrame:
    return positions.expiry_settlement(_positions(spark, folder), _quotes(spark, folder))


# ------------------------------------------------------------ table loads

def end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare, value and write to a table, then read it back."""
    target = scratch_path(spark, "valued")
    quotes, rates, dividends = read_inputs(spark, folder)
    pipeline.run(quotes, rates, dividends, functools.partial(write_table, path=target, mode="overwrite"))
    return spark.read.parquet(target).select(*pipeline.VALUED_COLUMNS)


def write_valued_by_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write every trade date, rewrite the earliest few, and read the table back."""
    target = scratch_path(spark, "valued-by-date")
    quotes, rates, dividends = read_inputs(spark, folder)
    loads.write_valued_by_trade_date(pipeline.valued_from_raw(quotes, rates, dividends), target)
    first = loads.trade_dates(quotes)[:3]
    subset = pipeline.valued_from_raw(loads.quotes_on_dates(quotes, first), rates, dividends)
    loads.write_valued_by_trade_date(subset, target, dates=first)
    return loads.read_valued_table(spark, target)


def incremental_quote_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load date batches, stop after one, resume to the end, and read the table back."""
    base = scratch_path(spark, "incremental")
    quotes, rates, dividends = read_inputs(spark, folder)
    args = dict(target=f"{base}/valued", state_path=f"{base}/finished", dates_per_batch=256)
    loads.incremental_quote_load(spark, quotes, rates, dividends, max_batches=1, **args)
    loads.incremental_quote_load(spark, quotes, rates, dividends, **args)
    return loads.read_valued_table(spark, f"{base}/valued")


def upsert_quote_revisions(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Merge the records in arrival-order batches (one batch twice), read the valued table back."""
    state = scratch_path(spark, "upsert")
    quotes, rates, dividends = read_inputs(spark, folder)
    quotes = quotes.select("received_at", *pipeline.REQUIRED_QUOTE_COLUMNS)
    cuts = quotes.select(F.percentile_approx(F.unix_micros("received_at"),
                                             [i / batches for i in range(1, batches)], 10000)).first()[0]
    bounds = [None, *cuts, None]
    micros = F.unix_micros("received_at")
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > lo)
        if hi is not None:
            cond = cond & (micros <= hi)
        parts.append(quotes.where(cond))
    for part in parts + parts[-1:]:
        loads.merge_quote_batch(spark, part, rates, dividends, state)
    return loads.read_valued_table(spark, f"{state}/valued")
