"""Building blocks of the DuckDB reference SQL that tests compare jobs with.

The reference queries restate each job's definition in plain SQL over the
same tables, independently of the Spark code: parsing rules, joins, windows
and formulas are written out again here. Only the normal distribution uses
the same published approximation (Hart 1968, in West's 2005 form), since
neither engine has ``erf``.
"""

from __future__ import annotations

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def dec(col: str) -> str:
    """Decimal text to DOUBLE, NULL unless the trimmed text is a plain decimal."""
    return (f"CASE WHEN regexp_matches(trim({col}), '{DECIMAL_RE}') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END")


def ymd(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^[0-9]{{8}}$') "
            f"THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE) END")


def dmy(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), '^[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}$') "
            f"THEN CAST(try_strptime(trim({col}), '%d.%m.%Y') AS DATE) END")


def mdy(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), '^[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}$') "
            f"THEN CAST(try_strptime(trim({col}), '%b %d, %Y') AS DATE) END")


def utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def ncdf(x: str) -> str:
    """Standard normal CDF of the SQL expression ``x`` (a plain column name)."""
    a = f"abs({x})"
    num = "3.52624965998911e-02"
    for c in ("0.700383064443688", "6.37396220353165", "33.912866078383",
              "112.079291497871", "221.213596169931", "220.206867912376"):
        num = f"({num} * {a} + {c})"
    den = "8.83883476483184e-02"
    for c in ("1.75566716318264", "16.064177579207", "86.7807322029461",
              "296.564248779674", "637.333633378831", "793.826512519948",
              "440.413735824752"):
        den = f"({den} * {a} + {c})"
    frac = f"({a} + 0.65e0)"
    for k in ("4e0", "3e0", "2e0", "1e0"):
        frac = f"({a} + {k} / {frac})"
    e = f"exp(-{a} * {a} / 2e0)"
    tail = (f"(CASE WHEN {a} < 7.07106781186547 THEN {e} * {num} / {den} "
            f"WHEN {a} <= 37e0 THEN {e} / {frac} / 2.506628274631 ELSE 0e0 END)")
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} > 0 THEN 1e0 - {tail} ELSE {tail} END)"


def npdf(x: str) -> str:
    return f"(exp(-({x}) * ({x}) / 2e0) * 0.3989422804014327)"


def typed_quotes_cte(name: str = "tq") -> str:
    """Every quote record with typed prices, dates, TYPE, defaults and DTE."""
    return f"""{name} AS (
  SELECT quote_id, received_at, underlying, src_file, opt_type, opt_type AS TYPE,
         {ymd('trade_dt')} AS TRADE_DT, {ymd('exp_dt')} AS EXP_DT,
         {dec('undly_price')} AS UNDLY_PRICE, {dec('strike')} AS STRIKE, {dec('mid')} AS MID,
         CAST(1 AS INTEGER) AS POS_SIZE, CAST(100 AS INTEGER) AS MULTIPLIER
  FROM option_quotes
), {name}2 AS (
  SELECT *, CAST(date_diff('day', TRADE_DT, EXP_DT) AS INTEGER) AS DTE,
         CAST(year(TRADE_DT) AS INTEGER) AS dataYear
  FROM {name}
)"""


TENORS = ("r_on", "r_1w", "r_1m", "r_2m", "r_3m", "r_6m", "r_12m")
LITERAL_FILLED = ("r_on", "r_1w", "r_2m")


def curve_cte(name: str = "curve", literal: bool = False) -> str:
    """Typed rate curve; NULL tenors take the value of the latest earlier date."""
    filled = LITERAL_FILLED if literal else TENORS
    cols = ", ".join(f"{dec(t)} AS {t}" for t in TENORS)
    outs = []
    for t in TENORS:
        if t in filled:
            outs.append(f"CASE WHEN Date IS NULL THEN {t} ELSE coalesce({t}, "
                        f"(max(CASE WHEN {t} IS NOT NULL THEN struct_pack(d := Date, v := {t}) END) OVER w).v) END AS {t}")
        else:
            outs.append(t)
    return f"""{name}_raw AS (
  SELECT rate_date, {dmy('rate_date')} AS Date, {cols} FROM rate_curves
), {name} AS (
  SELECT rate_date, Date,
         ['Mo','Tu','We','Th','Fr','Sa','Su'][isodow(Date)] AS WeekDay,
         {', '.join(outs)}
  FROM {name}_raw
  WINDOW w AS (PARTITION BY Date IS NULL ORDER BY Date
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)"""


def dividends_cte(name: str = "divs") -> str:
    return f"""{name} AS (
  SELECT CAST(year({mdy('div_date')}) AS INTEGER) AS Year, {dec('div_value')} AS divValue
  FROM dividend_yields
)"""


def rf_rate(literal: bool, m1: str = "m1", m12: str = "m12", dte: str = "DTE") -> str:
    if literal:
        return f"(({m1} + ({m12} - 30) * ({dte} - {m1}) / 330e0) / 100e0)"
    return f"(({m1} + ({dte} - 30) * ({m12} - {m1}) / 330e0) / 100e0)"


def div_rate(literal: bool) -> str:
    if not literal:
        return "divValue"
    p = "(pow(1e0 + divValue / UNDLY_PRICE, DTE / 365e0) - 1e0)"
    return (f"(CASE WHEN UNDLY_PRICE IS NULL OR UNDLY_PRICE = 0 OR divValue IS NULL OR DTE IS NULL "
            f"THEN NULL WHEN isnan({p}) OR isinf({p}) THEN NULL ELSE {p} END)")


PREPARED_COLS = ("quote_id, underlying, TRADE_DT, EXP_DT, TYPE, UNDLY_PRICE, STRIKE, MID, "
                 "POS_SIZE, MULTIPLIER, DTE, RF_RATE, DIV_RATE")


def joined_ctes(literal: bool = False) -> str:
    """CTEs ending in ``joined``: mid-filtered quotes after both lookups."""
    return f"""{typed_quotes_cte()},
{curve_cte(literal=literal)},
{dividends_cte()},
joined AS (
  SELECT q.*, {rf_rate(literal, 'c.r_1m', 'c.r_12m', 'q.DTE')} AS RF_RATE,
         {div_rate(literal).replace('divValue', 'd.divValue').replace('UNDLY_PRICE', 'q.UNDLY_PRICE').replace('DTE', 'q.DTE')} AS DIV_RATE,
         d.Year AS dyear
  FROM tq2 q
  JOIN curve c ON c.Date = q.TRADE_DT
  JOIN divs d ON d.Year = q.dataYear
  WHERE q.MID IS NOT NULL AND q.MID <> 0
)"""


def prepared_ctes(literal: bool = False, min_chain: int = 40) -> str:
    """CTEs ending in ``prepared``, the rows of prepare_quotes."""
    return f"""{joined_ctes(literal)},
prepared AS (
  SELECT {PREPARED_COLS} FROM (
    SELECT *, count(DTE) OVER (PARTITION BY underlying, TRADE_DT, DTE, TYPE) AS chain_n
    FROM joined) t
  WHERE chain_n >= {min_chain}
)"""


def omega_sql(literal: bool, col: str = "TYPE") -> str:
    if literal:
        return f"(CASE WHEN {col} = 'C' THEN 1e0 ELSE -1e0 END)"
    return f"(CASE WHEN {col} = 'C' THEN 1e0 WHEN {col} = 'P' THEN -1e0 END)"


def _price_layers(src: str, sig: str, out: str) -> str:
    """SELECT adding column ``out``, the price at volatility expression ``sig``."""
    return f"""(SELECT *, w * (S * exp(-q * T) * {ncdf('wd1_')} - K * exp(-r * T) * {ncdf('wd2_')}) AS {out}
   FROM (SELECT *, w * d1_ AS wd1_, w * (d1_ - ({sig}) * sqrt(T)) AS wd2_
         FROM (SELECT *, (ln(S / K) + (r - q + ({sig}) * ({sig}) / 2e0) * T) / (({sig}) * sqrt(T)) AS d1_
               FROM {src}) l1) l2)"""


def implied_vol_ctes(literal: bool = False, iterations: int = 60) -> str:
    """CTEs ending in ``ivq``: prepared rows with IV (floored) and IV_STATUS.

    Rows are classified one by one; the root of each distinct set of inputs
    classed ok is found by bisection on [0, 5] in a recursive CTE.
    """
    w = omega_sql(literal)
    fin = " AND ".join(f"isfinite({c})" for c in ("UNDLY_PRICE", "STRIKE", "RF_RATE", "DIV_RATE", "MID"))
    valid = f"coalesce(UNDLY_PRICE > 0 AND STRIKE > 0 AND DTE > 0 AND {w} IS NOT NULL AND {fin}, false)"
    return f"""{prepared_ctes(literal)},
checked0 AS (SELECT p.*, {valid} AS valid_in FROM prepared p),
checked AS (
  SELECT *, CASE WHEN valid_in THEN UNDLY_PRICE END AS S, CASE WHEN valid_in THEN STRIKE END AS K,
         CASE WHEN valid_in THEN RF_RATE END AS r, CASE WHEN valid_in THEN DIV_RATE END AS q,
         CASE WHEN valid_in THEN DTE / 365e0 END AS T, CASE WHEN valid_in THEN {w} END AS w
  FROM checked0
), bounded AS (
  SELECT * EXCLUDE (d1_, wd1_, wd2_), greatest(w * (S * exp(-q * T) - K * exp(-r * T)), 0e0) AS L
  FROM {_price_layers("checked", "5e0", "pmax")} x
), classified AS (
  SELECT * EXCLUDE (L, pmax),
         CASE WHEN NOT valid_in THEN 'invalid_input'
              WHEN MID < L - 1e-10 THEN 'below_intrinsic'
              WHEN MID <= L + 1e-10 THEN 'floored'
              WHEN MID > pmax THEN 'above_max'
              ELSE 'ok' END AS IV_STATUS
  FROM bounded
), roots AS (
  SELECT DISTINCT S, K, r, q, T, w, MID FROM classified WHERE IV_STATUS = 'ok'
), bis AS (
  SELECT S, K, r, q, T, w, MID, 0e0 AS lo, 5e0 AS hi, 0 AS it FROM roots
  UNION ALL
  SELECT S, K, r, q, T, w, MID,
         CASE WHEN pm < MID THEN m ELSE lo END, CASE WHEN pm < MID THEN hi ELSE m END, it + 1
  FROM {_price_layers(f"(SELECT *, (lo + hi) / 2e0 AS m FROM bis WHERE it < {iterations})", "m", "pm")} y
), solved AS (
  SELECT S, K, r, q, T, w, MID, (lo + hi) / 2e0 AS root FROM bis WHERE it = {iterations}
), ivq AS (
  SELECT c.*, CASE WHEN c.IV_STATUS = 'floored' THEN 1e-4 WHEN c.IV_STATUS = 'ok' THEN s.root END AS IV
  FROM classified c LEFT JOIN solved s
    ON c.IV_STATUS = 'ok' AND s.S = c.S AND s.K = c.K AND s.r = c.r AND s.q = c.q
       AND s.T = c.T AND s.w = c.w AND s.MID = c.MID
)"""


def measures_ctes(literal: bool = False, src: str = "ivq", iv: str = "IV") -> str:
    """CTEs ending in ``valued``: ``src`` plus FAIRVALUE and the risk measures.

    ``src`` must carry S, K, r, q, T and w (NULL where inputs are invalid).
    """
    if literal:
        first = """
         w * Nwd1 * Qn AS DELTA,
         S * pd1 * sqT / 100e0 * Qn AS VEGA,
         (-S * pd1 * sig / (2e0 * sqT) - w * b * K * exp(-b * T) * Nwd2) / 365e0 * Qn AS THETA,
         pd1 / (S * v) * Qn AS GAMMA,
         (q * Dq * Nd1 - Dq * pd1 * h / (2e0 * T)) * Qn AS CHARM,
         -Dq * pd1 / (S * S * v) * (2e0 * q * T + 1e0 + d1 * h) * Qn AS COLOR"""
        vomma = "VEGA * Nd1 * Nd2 / sig"
        decay = "CASE WHEN FAIRVALUE <> 0 THEN THETA / 100e0 / FAIRVALUE END"
    else:
        first = """
         w * Dq * Nwd1 * Qn AS DELTA,
         S * Dq * pd1 * sqT / 100e0 * Qn AS VEGA,
         (-S * Dq * pd1 * sig / (2e0 * sqT) - w * r * K * Dr * Nwd2 + w * q * S * Dq * Nwd1) / 365e0 * Qn AS THETA,
         Dq * pd1 / (S * v) * Qn AS GAMMA,
         (w * q * Dq * Nwd1 - Dq * pd1 * h / (2e0 * T)) * Qn AS CHARM,
         -Dq * pd1 / (2e0 * S * T * v) * (2e0 * q * T + 1e0 + d1 * h) * Qn AS COLOR"""
        vomma = "VEGA * d1 * d2 / sig"
        decay = "CASE WHEN FAIRVALUE <> 0 AND Qn <> 0 THEN THETA / Qn / FAIRVALUE END"
    return f"""m1 AS (
  SELECT *, CASE WHEN S IS NOT NULL AND {iv} > 0 THEN {iv} END AS sig, sqrt(T) AS sqT, r - q AS b,
         exp(-q * T) AS Dq, exp(-r * T) AS Dr, CAST(POS_SIZE * MULTIPLIER AS DOUBLE) AS Qn
  FROM {src}
), m2 AS (SELECT *, sig * sqT AS v FROM m1
), m3 AS (SELECT *, (ln(S / K) + (b + sig * sig / 2e0) * T) / v AS d1 FROM m2
), m4 AS (SELECT *, d1 - v AS d2, w * d1 AS wd1 FROM m3
), m5 AS (SELECT *, (2e0 * b * T - d2 * v) / v AS h, w * d2 AS wd2 FROM m4
), m6 AS (
  SELECT *, {ncdf('wd1')} AS Nwd1, {ncdf('wd2')} AS Nwd2, {npdf('d1')} AS pd1,
         {ncdf('d1')} AS Nd1, {ncdf('d2')} AS Nd2
  FROM m5
), m7 AS (
  SELECT *, w * (S * Dq * Nwd1 - K * Dr * Nwd2) AS FAIRVALUE,
         -w * Dr * Nwd2 * Qn AS DUAL_DELTA,{first}
  FROM m6
), valued AS (
  SELECT *, {vomma} AS VOMMA, VEGA / S * (1e0 - d1 / v) AS VANNA, {decay} AS DECAY_RATE,
         GAMMA * (d1 * d2 - 1e0) / sig AS ZOMMA, sqrt(22e0 / DTE) * VEGA AS WTVEGA,
         -GAMMA / S * (1e0 + d1 / v) AS SPEED
  FROM m7
)"""


VALUED_COLS = (PREPARED_COLS + ", IV, FAIRVALUE, DELTA, VEGA, THETA, GAMMA, DUAL_DELTA, CHARM, "
               "COLOR, VOMMA, VANNA, DECAY_RATE, ZOMMA, WTVEGA, SPEED, IV_STATUS")


def valued_ctes(literal: bool = False) -> str:
    """CTEs ending in ``valued``: the rows of value_quotes."""
    return f"{implied_vol_ctes(literal)},\n{measures_ctes(literal)}"
