"""Model hyperparameters: required and optional parameters, validation and grid expansion."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import product
from typing import Any, ClassVar, Self

from hamsieve.errors import ConfigError
from hamsieve.operators.splits import DEFAULT_SEED
from hamsieve.validation import (
    from_mapping,
    is_number,
    require,
    require_choice,
    require_count,
)

LOGISTIC = "logistic"
SVM = "svm"
RANDOM_FOREST = "random_forest"

# Maximum supported tree depth; also used when max_depth is unlimited.
MAX_TREE_DEPTH = 30

# Landmarks are sent to every executor, so their number is capped.
MAX_LANDMARKS = 2000

# Parameters that affect how training runs, not the resulting model.
IGNORED_PARAMS = ("solver", "n_jobs", "verbose")


@dataclass(frozen=True, kw_only=True)
class ModelSettings:
    """Base settings for all models. Equal settings produce identical models."""

    class_weight: str | None = "balanced"
    random_state: int = DEFAULT_SEED

    required: ClassVar[tuple[str, ...]]
    always_reported: ClassVar[tuple[str, ...]]

    def __post_init__(self) -> None:
        require_choice(
            "class_weight", self.class_weight, ("balanced", "balanced_subsample", None)
        )
        require_count("random_state", self.random_state, least=0)

    @property
    def balanced(self) -> bool:
        """Whether rows are weighted so that both classes have the same total weight."""
        return self.class_weight is not None

    @classmethod
    def from_params(cls, params: Mapping[str, Any]) -> Self:
        """Build validated settings for one candidate, dropping parameters that have no effect."""
        filtered = {
            name: value for name, value in params.items() if name not in IGNORED_PARAMS
        }
        return from_mapping(cls, "the model", cls._effective(filtered))

    @classmethod
    def _effective(cls, params: dict[str, Any]) -> dict[str, Any]:
        return params

    def to_params(self) -> dict[str, Any]:
        """Return the `always_reported` and non-default parameters, sorted by name."""
        defaults = asdict(type(self)())
        return {
            name: value
            for name, value in sorted(asdict(self).items())
            if name in self.always_reported or value != defaults[name]
        }


@dataclass(frozen=True, kw_only=True)
class PenalizedSettings(ModelSettings):
    """Settings for models that minimise a regularisation penalty plus `C` times the loss."""

    C: float = 1.0
    max_iter: int = 1000

    def __post_init__(self) -> None:
        super().__post_init__()
        require(is_number(self.C) and self.C > 0, "C", "a positive number", self.C)
        require_count("max_iter", self.max_iter)


@dataclass(frozen=True, kw_only=True)
class LogisticSettings(PenalizedSettings):
    """Logistic regression settings. `l1_ratio` ranges from 0 (pure L2) to 1 (pure L1)."""

    l1_ratio: float = 0.0

    required = ("C", "penalty", "solver")
    always_reported = ("C", "l1_ratio")

    def __post_init__(self) -> None:
        super().__post_init__()
        in_range = is_number(self.l1_ratio) and 0 <= self.l1_ratio <= 1
        require(in_range, "l1_ratio", "a number from 0 to 1", self.l1_ratio)

    @classmethod
    def _effective(cls, params: dict[str, Any]) -> dict[str, Any]:
        l1_ratios = {"l2": 0, "l1": 1, "elasticnet": params.get("l1_ratio", 0)}
        penalty = params.pop("penalty", "elasticnet")
        require_choice("penalty", penalty, l1_ratios)
        return {**params, "l1_ratio": l1_ratios[penalty]}


@dataclass(frozen=True, kw_only=True)
class SvmSettings(PenalizedSettings):
    """Support vector machine settings. The RBF kernel is approximated using `landmarks` rows."""

    kernel: str = "linear"
    gamma: str | float | None = None
    landmarks: int = 512
    probability: bool = True

    required = ("C", "kernel")
    always_reported = ("C", "kernel")

    def __post_init__(self) -> None:
        super().__post_init__()
        require_choice("kernel", self.kernel, ("linear", "rbf"))
        require_count("landmarks", self.landmarks, least=2, most=MAX_LANDMARKS)
        if self.kernel == "rbf":
            is_valid = self.gamma in ("scale", "auto") or (
                is_number(self.gamma) and self.gamma > 0
            )
            require(is_valid, "gamma", "scale, auto or a positive number", self.gamma)

    @classmethod
    def _effective(cls, params: dict[str, Any]) -> dict[str, Any]:
        is_rbf = params.get("kernel") == "rbf"
        return {**params, "gamma": params.get("gamma", "scale") if is_rbf else None}


@dataclass(frozen=True, kw_only=True)
class ForestSettings(ModelSettings):
    """Random forest settings. Both balanced modes compute class weights over all training rows.

    Splits are chosen among `max_bins` bins per feature. Each tree draws its own bootstrap sample
    from all rows. The expected sample size is the row count, capped at `max_samples` if set.
    """

    n_estimators: int = 50
    max_depth: int = 10
    min_samples_split: int = 5
    min_samples_leaf: int = 1
    min_weight_fraction_leaf: float = 0.0
    max_bins: int = 32
    max_samples: int | None = None
    class_weight: str | None = "balanced_subsample"

    required = ("n_estimators", "max_depth")
    always_reported = ("max_depth", "min_samples_split", "n_estimators")

    def __post_init__(self) -> None:
        super().__post_init__()
        require_count("max_depth", self.max_depth, most=MAX_TREE_DEPTH)
        for name in ("n_estimators", "min_samples_split", "min_samples_leaf"):
            require_count(name, getattr(self, name))
        if self.max_samples is not None:
            require_count("max_samples", self.max_samples)
        require_count("max_bins", self.max_bins, least=4)
        fraction = self.min_weight_fraction_leaf
        in_range = is_number(fraction) and 0 <= fraction < 0.5
        require(in_range, "min_weight_fraction_leaf", "from 0 to below 0.5", fraction)

    @classmethod
    def _effective(cls, params: dict[str, Any]) -> dict[str, Any]:
        # YAML parses an unquoted None as a string.
        is_unlimited = params.get("max_depth", cls.max_depth) in (None, "None")
        return {**params, "max_depth": MAX_TREE_DEPTH} if is_unlimited else params


MODEL_SETTINGS: dict[str, type[ModelSettings]] = {
    LOGISTIC: LogisticSettings,
    SVM: SvmSettings,
    RANDOM_FOREST: ForestSettings,
}


def grid_points(
    model: str, fixed_params: Mapping[str, Any], param_grid: Mapping[str, Sequence[Any]]
) -> dict[ModelSettings, dict[str, Any]]:
    """Map each distinct candidate in a parameter grid to the first combination that produces it.

    Parameter names are sorted and the last varies fastest. Combinations that differ only in
    parameters with no effect, such as the solver, or gamma with a linear kernel, are deduplicated.
    """
    if model not in MODEL_SETTINGS:
        raise ConfigError(
            f"unknown model {model!r}; choose from {', '.join(MODEL_SETTINGS)}"
        )
    settings_cls = MODEL_SETTINGS[model]
    missing = [name for name in settings_cls.required if name not in fixed_params]
    if missing:
        raise ConfigError(f"fixed_params of {model} lacks {', '.join(missing)}")
    for name, values in param_grid.items():
        is_nonempty_list = isinstance(values, list | tuple) and len(values) > 0
        require(
            is_nonempty_list,
            f"the grid of {name}",
            "a list of at least one value",
            values,
        )
    names = sorted(param_grid)
    points = {}
    for values in product(*(param_grid[name] for name in names)):
        point = dict(zip(names, values))
        points.setdefault(settings_cls.from_params({**fixed_params, **point}), point)
    return points


def grid_candidates(
    model: str, fixed_params: Mapping[str, Any], param_grid: Mapping[str, Sequence[Any]]
) -> list[ModelSettings]:
    """Return the candidate settings from `grid_points`, in grid order."""
    return list(grid_points(model, fixed_params, param_grid))
