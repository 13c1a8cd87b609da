"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

The MCD estimate is the mean and covariance of the most tightly clustered half of a group. It is
computed with concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999): select the points
nearest to the current estimate, re-estimate, and repeat while the determinant decreases. A final
reweighting step re-estimates from all inliers.

Each step scans all points once. Points are pre-aggregated into narrow distance buckets (``ring``)
before the shuffle, so a group of any size is reduced to a few hundred rows.
"""

import math
from collections.abc import Sequence
from functools import cache
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samefirm.operators.skew import HotKeys
from samefirm.sources.workspace import Lookup

# Coordinates are quantized to this many steps per unit, so their sums are integers and do not
# depend on summation order.
_GRID = 32
_RINGS_PER_LOG_UNIT = 64
_MAX_STEPS = 50
_LOG_DETERMINANT_TOLERANCE = 0.005


@cache
def chi_square_cdf(x: float, degrees: int) -> float:
    """Return the chi-square CDF at ``x`` for the given degrees of freedom."""
    shape, half_x = degrees / 2, x / 2
    log_terms = (
        (shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1)
        for k in range(1000)
    )
    return sum(map(math.exp, log_terms))


@cache
def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse of ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, degrees) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


class RobustCovariance:
    """Robust mean and covariance estimates for each value of the non-null column ``group_col``.

    Scale ``features`` so that a difference of 1 is negligible. Each covariance is regularized by
    adding the identity matrix (Boudt et al., 2020), which keeps it invertible when most points
    share a value or a group is tiny. Each subset covers just over the ``support`` fraction of its
    group; points tied at the boundary distance get equal fractional weights. ``points`` is scanned
    repeatedly, so stage it first.
    """

    def __init__(
        self,
        points: DataFrame,
        group_col: str,
        features: Sequence[str],
        support: float = 0.5,
    ):
        if not 0.5 <= support < 1:
            raise ValueError("support must be at least 0.5 and below 1")
        self._group = group_col
        self._features = features
        self._support = support
        self._axes = range(len(features))
        self._entries = list(combinations_with_replacement(self._axes, 2))
        self._large_groups = HotKeys(points, [group_col])
        points = self._on_grid(points.select(group_col, *features))
        self.estimates = self._reweight(points, self._concentrate(points))

    def with_distance(self, points: DataFrame) -> DataFrame:
        """Append ``distance``: the squared Mahalanobis distance, or null for an unknown group."""
        distances = self._measure(self._on_grid(points), self.estimates, "left")
        return distances.select(*points.columns, "distance")

    def _on_grid(self, points: DataFrame) -> DataFrame:
        quantized = [
            F.rint(F.col(name) * _GRID).cast("long") for name in self._features
        ]
        return points.withColumns({f"x{i}": quantized[i] for i in self._axes})

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates: mean with diagonal covariance, and median with identity."""
        summary = points.groupBy(self._group).agg(
            *(F.expr(f"sum(x{i}) / count(*) AS mean{i}") for i in self._axes),
            *(F.expr(f"sum(x{i} * x{i}) / count(*) AS square{i}") for i in self._axes),
            *(F.expr(f"median(x{i}) AS median{i}") for i in self._axes),
        )
        variance_sql = "if(start = 0, square{0} - mean{0} * mean{0}, 0)".format
        initial_estimates = summary.withColumn(
            "start", F.explode(F.lit([0, 1]))
        ).selectExpr(
            self._group,
            "start",
            *(f"if(start = 0, mean{i}, median{i}) AS centre{i}" for i in self._axes),
            *(
                f"{variance_sql(i) if i == j else '0D'} AS a{i}_{j}"
                for i, j in self._entries
            ),
        )
        return self._invert(initial_estimates)

    def _concentrate(self, points: DataFrame) -> Lookup:
        """Run C-steps until convergence, then keep each group's lowest-determinant estimate."""
        keys = [self._group, "start"]
        initial_log_dets = dict.fromkeys(
            ["log_determinant", "lowest_before"], F.lit(math.inf)
        )
        estimates = Lookup(self._starts(points).withColumns(initial_log_dets))
        for _ in range(_MAX_STEPS):
            estimates = Lookup(self._step(self._measure(points, estimates), keys))
            improvement = F.col("lowest_before") - F.col("log_determinant")
            if estimates.rows.filter(
                improvement > _LOG_DETERMINANT_TOLERANCE
            ).isEmpty():
                break
        by_determinant = Window.partitionBy(self._group).orderBy(
            "log_determinant", "start"
        )
        ranked = estimates.rows.withColumn("place", F.row_number().over(by_determinant))
        return Lookup(ranked.filter("place = 1"))

    def _step(self, distances: DataFrame, keys: list[str]) -> DataFrame:
        best_log_det = F.least("log_determinant", "lowest_before").alias(
            "lowest_before"
        )
        distance_bucket = F.floor(F.log1p("distance") * _RINGS_PER_LOG_UNIT).alias(
            "ring"
        )
        sum_terms = self._sums()
        bucket_sums = distances.groupBy(*keys, best_log_det, distance_bucket).agg(
            *(F.expr(f"sum({term}) AS {name}") for name, term in sum_terms.items())
        )
        group_window = Window.partitionBy(*keys)
        subset_size = F.floor(F.sum("n").over(group_window) * self._support) + 1
        n_closer = F.sum("n").over(group_window.orderBy("ring")) - F.col("n")
        weight = F.least(F.lit(1.0), (subset_size - n_closer) / F.col("n"))
        subset_sums = (
            bucket_sums.withColumn("part", weight)
            .filter("part > 0")
            .groupBy(*keys, "lowest_before")
            .agg(*(F.expr(f"sum(part * {name}) AS {name}") for name in sum_terms))
        )
        return self._estimate(subset_sums, self._support)

    def _reweight(
        self, points: DataFrame, raw_estimates: Lookup, coverage: float = 0.975
    ) -> Lookup:
        cutoff = chi_square_quantile(coverage, len(self._axes))
        inliers = self._measure(points, raw_estimates).filter(
            F.col("distance") <= cutoff
        )
        sums = [F.expr(f"sum({term}) AS {name}") for name, term in self._sums().items()]
        return Lookup(self._estimate(inliers.groupBy(self._group).agg(*sums), coverage))

    def _sums(self) -> dict[str, str]:
        linear_terms = {f"sum{i}": f"x{i}" for i in self._axes}
        return (
            {"n": "1"}
            | linear_terms
            | {f"sum{i}_{j}": f"x{i} * x{j}" for i, j in self._entries}
        )

    def _estimate(self, sums: DataFrame, coverage: float) -> DataFrame:
        """Estimate from sums over the closest ``coverage`` fraction, correcting for trimming."""
        degrees = len(self._axes)
        correction = coverage / chi_square_cdf(
            chi_square_quantile(coverage, degrees), degrees + 2
        )
        moments = sums.selectExpr(
            *(column for column in sums.columns if column not in self._sums()),
            *(f"sum{i} / n AS centre{i}" for i in self._axes),
            *(
                f"{correction}D * (sum{i}_{j} / n - sum{i} / n * sum{j} / n) AS a{i}_{j}"
                for i, j in self._entries
            ),
        )
        return self._invert(moments)

    def _invert(self, moments: DataFrame) -> DataFrame:
        """Add the identity to matrix ``a``, then get its negated inverse via the sweep operator."""

        def a(i: int, j: int) -> str:
            return f"a{min(i, j)}_{max(i, j)}"

        def build_sweep_sql(i: int, j: int, k: int) -> str:
            if k in (i, j):
                return f"{-1 if i == j else a(i, j)} / {a(k, k)}"
            return f"{a(i, j)} - {a(i, k)} * {a(j, k)} / {a(k, k)}"

        ridge = {a(i, i): F.col(a(i, i)) + _GRID**2 for i in self._axes}
        df = moments.withColumns(ridge | {"log_determinant": F.lit(0.0)})
        for k in self._axes:
            updates = {a(i, j): build_sweep_sql(i, j, k) for i, j in self._entries}
            updates["log_determinant"] = f"log_determinant + ln({a(k, k)})"
            df = df.withColumns({name: F.expr(sql) for name, sql in updates.items()})
        return df

    def _measure(
        self, points: DataFrame, estimates: Lookup, how: str = "inner"
    ) -> DataFrame:
        terms = (
            f"{-1 if i == j else -2} * a{i}_{j} * (x{i} - centre{i}) * (x{j} - centre{j})"
            for i, j in self._entries
        )
        joined = self._large_groups.join(points, estimates, how)
        return joined.withColumn("distance", F.expr(" + ".join(terms)))
