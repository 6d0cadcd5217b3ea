"""The closest arbitrage-free prices to those quoted, for many option chains at once.

The module depends on NumPy only and is pickled by value, so the workers do not
need this package on their path.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np

MAX_STEPS = 100
#: Steps end when the duality gap per rule is this small beside the squared prices.
GAP = 1e-17
#: How far the equations may be off, on the scale of the highest price.
OFF = 1e-9
#: Chains solved together.
TOGETHER = 512


def price_rules(strikes: np.ndarray, discount: float, is_call: bool) -> tuple[np.ndarray, np.ndarray]:
    """``a`` and ``b`` such that prices at ascending strikes are free of arbitrage where ``a @ prices >= b``.

    The slope between neighbours must not fall from one pair to the next. That
    leaves only the outermost slopes to bound, and the lowest price.
    """
    n = len(strikes)
    slopes = np.diff(np.eye(n), axis=0) / np.diff(strikes)[:, None]
    lowest = np.eye(n)[-1 if is_call else 0]
    if n == 1:
        return lowest[None], np.zeros(1)
    least, most = (-discount, 0.0) if is_call else (0.0, discount)
    a = np.vstack([np.diff(slopes, axis=0), slopes[0], -slopes[-1], lowest])
    b = np.concatenate([np.zeros(n - 2), [least, -most, 0.0]])
    size = np.abs(a).max(axis=1)
    return a / size[:, None], b / size


class _Rules:
    """The rules of ``price_rules`` for many chains of calls, one chain per column.

    Rule ``i`` involves only the prices ``i - 1``, ``i`` and ``i + 1``: the first
    slope comes first, then the changes of slope, the last slope and the lowest
    price. ``a`` holds the three factors of each, ``real`` tells rules from padding.
    """

    def __init__(self, strikes: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        points, chains = strikes.shape
        rule = np.arange(points + 1)[:, None]
        self.real = (rule <= counts) & ((rule > 0) | (counts > 1))
        before = np.zeros((points + 1, chains))  # 1 / distance between the strikes i - 1 and i
        before[1:-1] = np.where(rule[1:-1] < counts, 1 / np.diff(strikes, axis=0), 0.0)
        after = np.vstack([before[1:], np.zeros((1, chains))])
        a = np.stack([before, -before - after, after])
        a[0, counts, np.arange(chains)] = 1.0
        size = np.abs(a).max(axis=0)
        size[size == 0] = 1.0
        self.a = a / size
        self.b = np.zeros((points + 1, chains))
        self.b[0] = np.where(counts > 1, -discounts, 0.0) / size[0]

    def keep(self, chains: np.ndarray) -> None:
        self.a, self.b, self.real = self.a[:, :, chains], self.b[:, chains], self.real[:, chains]

    def values(self, prices: np.ndarray) -> np.ndarray:
        """``a @ prices`` of each chain."""
        low, mid, high = self.a
        out = np.zeros_like(self.b)
        out[1:] = low[1:] * prices
        out[:-1] += mid[:-1] * prices
        out[:-2] += high[:-2] * prices[1:]
        return out

    def spread(self, weights: np.ndarray) -> np.ndarray:
        """``weights @ a`` of each chain."""
        low, mid, high = self.a * weights
        out = low[1:] + mid[:-1]
        out[1:] += high[:-2]
        return out

    def products(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The diagonal of ``a @ a.T`` and the two beside it; all others are zero."""
        low, mid, high = self.a
        return (self.a ** 2).sum(axis=0), mid[:-1] * low[1:] + high[:-1] * mid[1:], high[:-2] * low[2:]


class _Factors:
    """Symmetric equations with two diagonals on each side, factored once and solved for several right sides."""

    def __init__(self, main: np.ndarray, first: np.ndarray, second: np.ndarray):
        self.d, self.l1, self.l2 = main.copy(), first.copy(), second.copy()
        d, l1, l2 = self.d, self.l1, self.l2
        for i in range(len(d)):
            if i > 1:
                d[i] -= l2[i - 2] ** 2 * d[i - 2]
            if i > 0:
                d[i] -= l1[i - 1] ** 2 * d[i - 1]
            if i < len(l1):
                if i > 0:
                    l1[i] -= l2[i - 1] * d[i - 1] * l1[i - 1]
                l1[i] /= d[i]
            if i < len(l2):
                l2[i] /= d[i]

    def solve(self, right: np.ndarray) -> np.ndarray:
        x, l1, l2 = right.copy(), self.l1, self.l2
        for i in range(1, len(x)):
            x[i] -= l1[i - 1] * x[i - 1]
            if i > 1:
                x[i] -= l2[i - 2] * x[i - 2]
        x /= self.d
        for i in range(len(x) - 2, -1, -1):
            x[i] -= l1[i] * x[i + 1]
            if i < len(l2):
                x[i] -= l2[i] * x[i + 2]
        return x


def _reach(slack: np.ndarray, weight: np.ndarray, ds: np.ndarray, dw: np.ndarray) -> np.ndarray:
    """How far each chain's step may go before a slack or a weight reaches zero."""
    far = np.ones(slack.shape[1])
    for value, change in ((slack, ds), (weight, dw)):
        far = np.minimum(far, np.where(change < 0, -value / np.where(change < 0, change, 1.0), np.inf).min(axis=0))
    return far


def _closest(strikes: np.ndarray, target: np.ndarray, counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Closest prices to ``target`` for chains of calls, one per column, by a primal-dual interior-point method."""
    rules = _Rules(strikes, counts, discounts)
    found, left = target.copy(), np.arange(len(counts))
    left = left[~((rules.values(target) >= rules.b - 1e-14) | ~rules.real).all(axis=0)]
    rules.keep(left)
    target = target[:, left]
    x = target.copy()
    slack = np.where(rules.real, np.maximum(rules.values(x) - rules.b, 0.1), 1.0)
    weight = np.where(rules.real, 0.1, 0.0)
    for _ in range(MAX_STEPS):
        real, n = rules.real, rules.real.sum(axis=0)
        off = x - target - rules.spread(weight)
        short = np.where(real, rules.values(x) - rules.b - slack, 0.0)
        gap = (slack * weight).sum(axis=0) / n
        done = (gap < GAP) & (np.maximum(np.abs(off).max(axis=0, initial=0), np.abs(short).max(axis=0, initial=0)) < OFF)
        if done.any():
            found[:, left[done]] = x[:, done]
            go = ~done
            left, n, gap = left[go], n[go], gap[go]
            rules.keep(go)
            real = rules.real
            target, x, slack, weight, off, short = (v[:, go] for v in (target, x, slack, weight, off, short))
        if not len(left):
            break
        divisor = np.where(real, weight, 1.0)
        main, first, second = rules.products()
        factors = _Factors(np.where(real, main + slack / divisor, 1.0), first, second)
        pull = rules.values(off)

        def step(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            dw = factors.solve(np.where(real, wanted / divisor - short + pull, 0.0))
            dx = rules.spread(dw) - off
            return dx, np.where(real, rules.values(dx) + short, 0.0), dw

        _, ds, dw = step(-slack * weight)
        far = _reach(slack, weight, ds, dw)
        centre = (((slack + far * ds) * (weight + far * dw)).sum(axis=0) / n / gap) ** 3
        dx, ds, dw = step(centre * gap - slack * weight - ds * dw)
        far = 0.995 * _reach(slack, weight, ds, dw)
        x, slack, weight = x + far * dx, slack + far * ds, weight + far * dw
    found[:, left] = x
    return found


def closest_chain_prices(strikes: Sequence[np.ndarray], mids: Sequence[np.ndarray], discounts: Sequence[float],
                         is_call: Sequence[bool]) -> list[np.ndarray]:
    """For each chain, the prices with the least squared distance from its ``mids`` that keep every rule.

    Mids that already keep the rules are returned as they are. Chains of like
    length are solved together; the work grows in proportion to the strikes. A
    chain of puts is one of calls with its strikes in reverse.
    """
    found: list = [None] * len(strikes)
    order = sorted(range(len(strikes)), key=lambda i: len(strikes[i]))
    for start in range(0, len(order), TOGETHER):
        some = order[start:start + TOGETHER]
        counts = np.array([len(strikes[i]) for i in some])
        scale = np.array([max(mids[i].max(), np.finfo(float).tiny) for i in some])
        x = np.arange(counts.max(), dtype=float)[:, None].repeat(len(some), axis=1)
        target = np.zeros_like(x)
        for column, i in enumerate(some):
            k, mid = (strikes[i], mids[i]) if is_call[i] else (-strikes[i][::-1], mids[i][::-1])
            x[:len(k), column], target[:len(k), column] = k, mid / scale[column]
            x[len(k):, column] = k[-1] + np.arange(1, len(x) - len(k) + 1)
        # Prices are solved in units of the scale, and so are the slopes that the discount bounds.
        prices = _closest(x, target, counts, np.array([discounts[i] for i in some]) / scale)
        for column, i in enumerate(some):
            own, quoted = prices[:counts[column], column], target[:counts[column], column]
            found[i] = mids[i] if (own == quoted).all() else (own if is_call[i] else own[::-1]) * scale[column]
    return found


def closest_prices(strikes: np.ndarray, mids: np.ndarray, discount: float, is_call: bool) -> np.ndarray:
    """``closest_chain_prices`` of a single chain."""
    return closest_chain_prices([strikes], [mids], [discount], [is_call])[0]


def _register_by_value() -> None:
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_register_by_value()
