"""Expected purchases and value of each customer in the time to come.

The model: while active, a customer buys at random at a rate of their own.
After each purchase day, the first included, they may stop for good, with a
probability of their own. Rates follow a gamma distribution with shape ``r``
and scale ``alpha``, probabilities a beta distribution with parameters ``a``
and ``b``. What a customer tells about the model is three figures: purchase
days after the first, days from the first to the last of them, and days
observed. The likelihood is a sum over the distinct triples of figures, which
grow with the span of the data and hardly with the number of customers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import scalars
from shoplens.session import checkpoint_root

FIGURES = ("repeat_days", "active_days", "observed_days")
PARAMETERS = ("r", "alpha", "a", "b")
#: Fitted parameters stay within these bounds, on a logarithmic scale.
LEAST, MOST = np.log(1e-4), np.log(1e6)
#: Triples whose future is worked out at a time.
ROWS_AT_ONCE = 4096


def purchase_figures(purchases: DataFrame) -> DataFrame:
    """The three figures of every customer who bought, by distinct calendar days; a null customer is nobody."""
    day = F.to_date("transaction_date")
    last = scalars(purchases.agg(F.max(day).alias("last")))["last"]
    days = purchases.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()).select("customer_id", day.alias("day")).distinct()
    spans = days.groupBy("customer_id").agg(F.count("*").alias("n"), F.min("day").alias("first"), F.max("day").alias("latest")).withColumn("last", last)
    return spans.select(
        "customer_id", (F.col("n") - 1).cast("int").alias("repeat_days"), F.date_diff("latest", "first").alias("active_days"),
        F.date_diff("last", "first").alias("observed_days"),
    )


def ln_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function of positive numbers, by Stirling's series eight places up."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    steps = sum(np.log(x + i) for i in range(8))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - steps


def log_likelihood(figures: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    """Logarithm of the likelihood of each row of ``figures`` under each row of ``parameters``."""
    x, active, observed = (figures[:, i, None].astype(float) for i in range(3))
    r, alpha, a, b = parameters.T
    stopped = np.log(a) - (r + x) * np.log(alpha + active)
    going = np.log(b + x) - (r + x) * np.log(alpha + observed)
    beta = ln_gamma(b + x) - ln_gamma(a + b + x + 1) + ln_gamma(a + b) - ln_gamma(b)
    return ln_gamma(r + x) - ln_gamma(r) + r * np.log(alpha) + beta + np.logaddexp(stopped, going)


def total_likelihood(figures: DataFrame, parameters: np.ndarray) -> np.ndarray:
    """Summed log-likelihood of all distinct ``figures`` (with their number ``n``) under each row of ``parameters``."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(parameters))
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at : at + ROWS_AT_ONCE]
                total += part["n"].to_numpy(float) @ log_likelihood(part[list(FIGURES)].to_numpy(), parameters)
        yield pd.DataFrame({"at": np.arange(len(total)), "total": total})

    rows = figures.mapInPandas(add_up, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(len(parameters))
    for row in rows:
        found[row["at"]] = row["total"]
    return found


def fit_model(figures: DataFrame, steps: int = 60) -> tuple[dict[str, float], float]:
    """The parameters that maximise the likelihood of the customers' ``figures``, and its logarithm.

    A grid gives the start. Each of the following steps asks for the
    likelihood around the best point so far, takes slope and curvature from
    it, and tries ways of different length and caution. Without customers the
    parameters are null.
    """
    checkpoint_root(figures.sparkSession)
    counted = figures.groupBy(*FIGURES).agg(F.count("*").alias("n")).checkpoint()
    size, span = counted.agg(F.sum("n"), F.avg("observed_days")).first()
    if not size:
        return dict.fromkeys(PARAMETERS), 0.0
    value = lambda points: total_likelihood(counted, np.exp(points)) / size
    grid = np.array(np.meshgrid([0.3, 1, 3], np.maximum(span, 1) * np.array([0.02, 0.1, 0.5]), [0.1, 0.5, 2], [0.5, 2, 8])).reshape(4, -1).T
    tried = value(np.log(grid))
    best, height = np.log(grid[tried.argmax()]), tried.max()
    axes, width = np.eye(4), 1e-3
    pairs = list(combinations(range(4), 2))
    around = np.concatenate([axes, -axes, *[[axes[i] + axes[j], -axes[i] - axes[j]] for i, j in pairs]]) * width
    for _ in range(steps):
        near = value(best + around)
        slope, curve = (near[:4] - near[4:8]) / (2 * width), np.diag((near[:4] + near[4:8] - 2 * height) / width**2)
        for k, (i, j) in enumerate(pairs):
            curve[i, j] = curve[j, i] = (near[8 + 2 * k] + near[9 + 2 * k] - near[i] - near[j] - near[4 + i] - near[4 + j] + 2 * height) / (2 * width**2)
        bends, turns = np.linalg.eigh(curve)
        ways = [turns @ ((turns.T @ slope) / (np.abs(bends) + caution)) for caution in (1e-7, 1e-5, 1e-3, 1e-1, 1, 10)]
        points = np.clip([best + way * min(1, 3 / max(np.abs(way).max(), 1e-12)) * length for way in ways for length in (1, 0.3)], LEAST, MOST)
        tried = value(points)
        gain = tried.max() - height
        if gain > 0:
            best, height = points[tried.argmax()], tried.max()
        if gain < 1e-10:
            break
    return dict(zip(PARAMETERS, map(float, np.exp(best)))), float(height * size)


def _nodes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places p, 1 - p and weights that integrate over 0 to 1, dense at both ends."""
    s = np.arange(-110, 111) * 0.04
    inner = np.pi * np.sinh(s)
    low, high = 1 / (1 + np.exp(-inner)), 1 / (1 + np.exp(inner))
    return low, high, 0.04 * np.pi * np.cosh(s) * low * high


def future(figures: np.ndarray, model: dict[str, float], days: int) -> tuple[np.ndarray, np.ndarray]:
    """Probability that a customer with these figures is still active, and the purchase days to expect in ``days``."""
    x, active, observed = figures.T.astype(float)
    r, alpha, a, b = (model[name] for name in PARAMETERS)
    alive = 1 / (1 + a / (b + x) * np.exp((r + x) * np.log((alpha + observed) / (alpha + active))))
    # An active customer's stopping probability p follows a beta distribution with parameters a and b + x + 1.
    p, rest, weight = _nodes()
    density = np.exp((a - 1) * np.log(p) + (b + x[:, None]) * np.log(rest)) * weight
    bought = -np.expm1(-(r + x[:, None]) * np.log1p(p * days / (alpha + observed[:, None]))) / p
    return alive, alive * (density * bought).sum(axis=1) / density.sum(axis=1)


def expected_value(figures: DataFrame, metrics: DataFrame, model: dict[str, float], days: int = 365) -> DataFrame:
    """Chance of being active, expected purchase days and expected net spend of every buying customer.

    ``metrics`` says which customers count and what they spent; repeated
    profiles give one row. Each distinct triple of figures is worked out once.
    """
    def look_ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at : at + ROWS_AT_ONCE].copy()
                part["p_active"], part["expected_purchases"] = future(part[list(FIGURES)].to_numpy(), model, days)
                yield part

    kinds = ", ".join(f"{name} int" for name in FIGURES)
    known = figures.select(*FIGURES).distinct().mapInPandas(look_ahead, f"{kinds}, p_active double, expected_purchases double")
    spent = metrics.where("frequency > 0").select("customer_id", "net_monetary").distinct()
    return spent.join(figures, "customer_id").join(known, list(FIGURES)).select(
        "customer_id", *FIGURES, "p_active", "expected_purchases",
        (F.col("expected_purchases") * F.col("net_monetary").cast("double") / (F.col("repeat_days") + 1)).alias("expected_value"),
    )
