"""The option-valuation pipeline.

``prepare_quotes`` turns the three raw inputs into prepared quotes;
``value_quotes`` adds implied volatility, fair value and the risk measures;
``run`` does both and writes the result. Every step is a lazy DataFrame
transformation: the plan holds two broadcast joins against the small lookups,
one hash exchange for the chain rule and one Arrow Python stage for the
solver, and nothing runs until the caller's write or action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ivory.functions import sqlref as _s
from ivory.operators.chains import CHAIN_KEYS, MIN_CHAIN_ROWS, chain_depth_filter
from ivory.operators.clean import (
    STANDARD,
    check_convention,
    clean_quotes,
    clean_rate_curve,
    drop_zero_mid,
    normalize_dividends,
    require_columns,
)
from ivory.operators.market import dividend_rate, join_dividends, join_rates, risk_free_rate
from ivory.operators.valuation import MEASURES, with_implied_vol, with_measures

REQUIRED_QUOTE_COLUMNS = ("quote_id", "underlying", "trade_dt", "exp_dt", "opt_type",
                          "undly_price", "strike", "mid")
REQUIRED_RATE_COLUMNS = ("rate_date", "r_1m", "r_12m")
REQUIRED_DIVIDEND_COLUMNS = ("div_date", "div_value")

PREPARED_COLUMNS = ("quote_id", "underlying", "TRADE_DT", "EXP_DT", "TYPE", "UNDLY_PRICE",
                    "STRIKE", "MID", "POS_SIZE", "MULTIPLIER", "DTE", "RF_RATE", "DIV_RATE")
VALUED_COLUMNS = PREPARED_COLUMNS + ("IV",) + MEASURES + ("IV_STATUS",)


def check_inputs(quotes: DataFrame, rates: DataFrame, dividends: DataFrame) -> None:
    """Raise before any work when an input lacks a required column."""
    require_columns(quotes, REQUIRED_QUOTE_COLUMNS, "quotes")
    require_columns(rates, REQUIRED_RATE_COLUMNS, "rate curve")
    require_columns(dividends, REQUIRED_DIVIDEND_COLUMNS, "dividend yields")


def joined_quotes(quotes: DataFrame, rates: DataFrame, dividends: DataFrame,
                  convention: str = STANDARD, size: int = 1, multiplier: int = 100) -> DataFrame:
    """Typed quotes with a readable non-zero mid, after both lookups and the
    two derived rates, before the chain rule."""
    check_convention(convention)
    check_inputs(quotes, rates, dividends)
    typed = clean_quotes(quotes, size, multiplier).transform(drop_zero_mid)
    curve = clean_rate_curve(rates, convention, tenors=("r_1m", "r_12m"))
    divs = normalize_dividends(dividends)
    return (typed.transform(join_rates, curve)
            .transform(join_dividends, divs)
            .transform(risk_free_rate, convention)
            .transform(dividend_rate, convention))


def prepare_quotes(quotes: DataFrame, rates: DataFrame, dividends: DataFrame,
                   convention: str = STANDARD, min_chain: int = MIN_CHAIN_ROWS,
                   chain_keys=CHAIN_KEYS, size: int = 1, multiplier: int = 100,
                   extra_columns=()) -> DataFrame:
    """Raw quotes, rate curve and dividend yields to prepared quotes.

    Keeps quotes whose chain (underlying, trade date, DTE, type) holds at
    least ``min_chain`` rows after the zero-mid filter and both joins.
    ``extra_columns`` passes further quote columns through.
    """
    joined = joined_quotes(quotes, rates, dividends, convention, size, multiplier)
    kept = chain_depth_filter(joined, chain_keys, min_chain)
    return kept.select(*PREPARED_COLUMNS, *extra_columns)


def value_quotes(prepared: DataFrame, convention: str = STANDARD) -> DataFrame:
    """Add IV, IV_STATUS, FAIRVALUE and the thirteen risk measures."""
    extra = [c for c in prepared.columns if c not in PREPARED_COLUMNS]
    valued = with_measures(with_implied_vol(prepared, convention), MEASURES, convention)
    return valued.select(*VALUED_COLUMNS, *extra)


def valued_from_raw(quotes: DataFrame, rates: DataFrame, dividends: DataFrame,
                    convention: str = STANDARD, min_chain: int = MIN_CHAIN_ROWS) -> DataFrame:
    return value_quotes(prepare_quotes(quotes, rates, dividends, convention, min_chain), convention)


def run(quotes: DataFrame, rates: DataFrame, dividends: DataFrame, sink,
        convention: str = STANDARD, min_chain: int = MIN_CHAIN_ROWS) -> DataFrame:
    """Prepare, value and hand the result to ``sink`` (a callable taking the
    valued DataFrame, such as ``functools.partial(write_jdbc, url=..., table=...)``).

    Inputs are checked before anything is written. Returns the valued frame.
    """
    check_inputs(quotes, rates, dividends)
    valued = valued_from_raw(quotes, rates, dividends, convention, min_chain)
    sink(valued)
    return valued


__all__ = ["prepare_quotes", "value_quotes", "valued_from_raw", "run", "joined_quotes",
           "check_inputs", "PREPARED_COLUMNS", "VALUED_COLUMNS"]


# ---------------------------------------------------------------- reference SQL

PREPARED_QUOTES_SQL = f"WITH {_s.prepared_ctes(False)} SELECT * FROM prepared"
PREPARED_QUOTES_LITERAL_SQL = f"WITH {_s.prepared_ctes(True)} SELECT * FROM prepared"
CHAIN_DEPTH_FILTER_SQL = PREPARED_QUOTES_SQL
