"""Model families and hyperparameter candidates for model selection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tablewright.models.histograms import TreeParams
from tablewright.models.linear import LinearParams
from tablewright.roles import InputError

LINEAR = "linear"
FOREST = "forest"
BOOSTED = "boosted"

_FOREST_SETTINGS = {
    "feature_share": None,
    "row_share": 0.6,
    "min_rows": 10,
    "candidates": 32,
}


@dataclass(frozen=True)
class Candidate:
    """A model family and its hyperparameters. ``settings`` holds fields of `LinearParams` or `TreeParams`."""

    model_id: str
    family: str
    settings: Mapping[str, float | int | None]

    @property
    def rules(self) -> LinearParams | TreeParams:
        """The hyperparameters: ``settings`` merged over the family's defaults."""
        if self.family not in (LINEAR, FOREST, BOOSTED):
            raise InputError(f"Unknown model family {self.family!r}.")
        defaults = _FOREST_SETTINGS if self.family == FOREST else {}
        return (LinearParams if self.family == LINEAR else TreeParams)(
            **{**defaults, **self.settings}
        )


def make_boosted_candidate(
    model_id: str, trees: int, depth: int, step: float
) -> Candidate:
    """Build a gradient-boosted candidate. It samples half the features per level, which is cheaper and as accurate."""
    return Candidate(
        model_id,
        BOOSTED,
        {"trees": trees, "depth": depth, "step": step, "feature_share": 0.5, "l2": 10},
    )


LINEAR_MODEL = Candidate("linear_1", LINEAR, {"penalty": 0.01})
FOREST_MODEL = Candidate("forest_1", FOREST, {"trees": 30, "depth": 7})
BOOSTED_MODEL = make_boosted_candidate("boosted_1", trees=20, depth=3, step=0.3)

BASELINE_CANDIDATES = (LINEAR_MODEL, BOOSTED_MODEL, FOREST_MODEL)

DEFAULT_CANDIDATES = (
    *BASELINE_CANDIDATES,
    make_boosted_candidate("boosted_2", trees=20, depth=2, step=0.35),
    Candidate("linear_2", LINEAR, {"penalty": 0.004, "l1_share": 0.7}),
)

BOOSTED_GRID = (
    make_boosted_candidate("boosted_1", trees=20, depth=3, step=0.3),
    make_boosted_candidate("boosted_2", trees=20, depth=2, step=0.35),
    make_boosted_candidate("boosted_3", trees=10, depth=4, step=0.25),
    make_boosted_candidate("boosted_4", trees=12, depth=2, step=0.5),
    make_boosted_candidate("boosted_5", trees=24, depth=1, step=0.5),
)
