"""Standard normal distribution as native Spark expressions.

Spark has no ``erf``, so the cumulative distribution uses Hart's (1968)
rational approximation in the double-precision form given by West (2005),
"Better approximations to cumulative normal functions". Its absolute error is
about 1e-16 over the whole real line, and it evaluates the tail directly, so
``N(-x)`` keeps full relative precision where ``1 - N(x)`` would not.

Pass these functions a column that is already projected: the expression
repeats its argument many times.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's coefficients, highest power first: numerator A and denominator B of
# the rational approximation used for |x| below the switch point.
HART_A = (
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165,
    33.912866078383, 112.079291497871, 221.213596169931, 220.206867912376,
)
HART_B = (
    8.83883476483184e-02, 1.75566716318264, 16.064177579207,
    86.7807322029461, 296.564248779674, 637.333633378831,
    793.826512519948, 440.413735824752,
)
# Switch point between the rational form and the continued fraction.
HART_SWITCH = 7.07106781186547
# sqrt(2*pi) as used in the continued-fraction tail.
SQRT_2PI = 2.506628274631
# Beyond this |x| the tail underflows to zero.
TAIL_LIMIT = 37.0

INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _horner(x: Column, coefs: tuple[float, ...]) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def _d(v: float) -> str:
    """A double literal in Spark SQL text."""
    return f"{v!r}D"


def norm_cdf_sql(x: str) -> str:
    """Spark SQL text of N(x) for a column named ``x``."""
    a = f"abs(`{x}`)"
    num = _d(HART_A[0])
    for c in HART_A[1:]:
        num = f"({num} * {a} + {_d(c)})"
    den = _d(HART_B[0])
    for c in HART_B[1:]:
        den = f"({den} * {a} + {_d(c)})"
    frac = f"({a} + {_d(0.65)})"
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = f"({a} + {_d(k)} / {frac})"
    e = f"exp(-{a} * {a} / 2.0D)"
    tail = (f"(CASE WHEN {a} < {_d(HART_SWITCH)} THEN {e} * {num} / {den} "
            f"WHEN {a} <= {_d(TAIL_LIMIT)} THEN {e} / {frac} / {_d(SQRT_2PI)} ELSE 0.0D END)")
    return f"(CASE WHEN `{x}` > 0 THEN 1.0D - {tail} WHEN `{x}` <= 0 THEN {tail} END)"


def norm_cdf(x: Column | str) -> Column:
    """Standard normal cumulative distribution N(x).

    Given a column name, the expression is built from SQL text in one call;
    given a Column, it is composed operator by operator.
    """
    if isinstance(x, str):
        return F.expr(norm_cdf_sql(x))
    a = F.abs(x)
    e = F.exp(-a * a / 2.0)
    rational = e * _horner(a, HART_A) / _horner(a, HART_B)
    frac = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = a + F.lit(k) / frac
    cont = e / frac / F.lit(SQRT_2PI)
    tail = (
        F.when(a < HART_SWITCH, rational)
        .when(a <= TAIL_LIMIT, cont)
        .otherwise(F.lit(0.0))
    )
    return F.when(x > 0, F.lit(1.0) - tail).when(x <= 0, tail)


def norm_pdf(x: Column | str) -> Column:
    """Standard normal density phi(x)."""
    if isinstance(x, str):
        x = F.col(x)
    return F.exp(-x * x / 2.0) * F.lit(INV_SQRT_2PI)
