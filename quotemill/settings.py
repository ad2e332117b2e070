"""Study configuration constants, used as default arguments by the operators."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from math import isqrt

# Study date range: start inclusive, end exclusive.
STUDY_START = date(2015, 1, 1)
STUDY_END = date(2025, 1, 1)

# Indicator window sizes, in rows, and the RSI threshold above which a series is overbought.
SMA_WINDOWS = (50, 200)
VOLATILITY_WINDOW = 20
RSI_WINDOW = 14
RSI_HIGH = 70
FAST_SPAN = 12
SLOW_SPAN = 26
SIGNAL_SPAN = 9

# Model features, class labels, and the fraction of each series used for training.
MODEL_FEATURES = (
    "close_px",
    "sma_50",
    "sma_200",
    "volatility",
    "ret",
    "rsi",
    "macd",
    "signal_line",
)
CLASS_NAMES = ("Down", "Up")
TRAIN_FRACTION = 0.8
SEED = 42

# Risk regimes: the clustering features, and the cluster names from lowest to highest risk.
REGIME_FEATURES = ("ret", "volatility", "rsi")
REGIME_NAMES = ("Low Risk", "Medium", "High Risk")
NUM_CLUSTERS = len(REGIME_NAMES)
KMEANS_STARTS = 10
KMEANS_MAX_ITERATIONS = 300
KMEANS_TOLERANCE = 1e-4

# Predefined centroids, as z-scores of REGIME_FEATURES: falling, rising and high-volatility days.
REGIME_CENTRES = ((-0.5, 0.0, -1.0), (0.5, 0.0, 1.0), (0.0, 2.0, 0.0))

# Association rule thresholds. Fractions keep comparisons with integer counts exact.
MIN_SUPPORT = Fraction("0.05")
MIN_CONFIDENCE = Fraction("0.6")
TOP_RULES = 10


@dataclass(frozen=True)
class RuleSettings:
    """Support, confidence and RSI thresholds, and the number of rules to keep per series."""

    min_support: Fraction = MIN_SUPPORT
    min_confidence: Fraction = MIN_CONFIDENCE
    rsi_high: float = float(RSI_HIGH)
    count: int = TOP_RULES


DEFAULT_RULE_SETTINGS = RuleSettings()


@dataclass(frozen=True)
class ForestSettings:
    """Random forest target, features and hyperparameters. ``name`` is the prediction column.

    Classification is binary: classes 0 and 1 get equal total weight, and the prediction is the
    probability of class 1.
    """

    name: str
    target: str
    is_class: bool = False
    trees: int = 200
    max_depth: int = 10
    seed: int = SEED
    features: tuple[str, ...] = MODEL_FEATURES

    @property
    def features_per_split(self) -> int:
        """Number of candidate features per split: all n for regression, sqrt(n) for classifiers."""
        return isqrt(len(self.features)) if self.is_class else len(self.features)


DIRECTION_FOREST = ForestSettings("direction", "target_class", is_class=True)
LEVEL_FOREST = ForestSettings("level", "next_close")
CHANGE_FOREST = ForestSettings("change", "target_diff", max_depth=30)


@dataclass(frozen=True)
class StudyScope:
    """Filter on a study's input bars: symbols (``None`` for all) and dates in ``[start, end)``."""

    symbols: tuple[str, ...] | None = None
    start: date = STUDY_START
    end: date = STUDY_END

    def __str__(self) -> str:
        symbols = "all symbols" if self.symbols is None else sorted(set(self.symbols))
        return f"{symbols} from {self.start} up to {self.end}"


DEFAULT_STUDY_SCOPE = StudyScope()
