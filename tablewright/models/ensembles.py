"""Gradient-boosted trees and random forests, trained iteratively on blocks of binned features."""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, exp, greatest, least, lit

from tablewright.models.binning import BINS, GAP_BIN
from tablewright.models.blocks import (
    Block,
    Fit,
    Kernel,
    ScanRequest,
    TrainingView,
    run_in_lockstep,
)
from tablewright.models.histograms import (
    BinTree,
    TreeParams,
    grow,
    assign_rows_to_nodes,
)
from tablewright.models.trees import Node, TreeEnsemble, logistic
from tablewright.sources.files import escape_glob, read_json, write_json, write_parquet

# Each scan traverses the newest trees to compute row margins. After this many trees, margins are cached in the blocks.
_WALKED_TREES = 32
_FOREST_SCAN_VALUES = 2**18


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble whose leaf values sum to the log odds of label 1, or to its probability if ``log_odds`` is False.

    ``gains`` holds the total split gain from training for each of the ``features``.
    """

    ensemble: TreeEnsemble
    features: Sequence[str]
    gains: Sequence[float]
    log_odds: bool

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each column of the (features, rows) matrix ``values``."""
        margins = self.ensemble.margins(
            dict(zip(self.features, values)), values.shape[1]
        )
        return logistic(margins) if self.log_odds else margins.clip(0, 1)

    def probability(self, spark: SparkSession, values: str) -> Column:
        """Return the probability of label 1 as a Column, given the name of the feature array column ``values``."""
        margin = self.ensemble.margin(spark, self.features, col(values))
        return (
            1 / (1 + exp(-margin))
            if self.log_odds
            else least(greatest(margin, lit(0.0)), lit(1.0))
        )

    def contributions(self, spark: SparkSession, values: str) -> tuple[Column, float]:
        """Return an array column of per-row Shapley values, and the base value they are added to."""
        return (
            self.ensemble.contributions(spark, self.features, col(values)),
            self.ensemble.base_value(),
        )

    def importances(self) -> Sequence[float]:
        return self.gains

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder`` as the Parquet table ``trees`` with JSON metadata."""
        write_parquet(self.ensemble.to_table(spark), f"{folder}/trees")
        metadata = {
            "features": self.features,
            "gains": self.gains,
            "log_odds": self.log_odds,
        }
        write_json(spark, f"{folder}/trees.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        """Load a model written by `save`."""
        ensemble = TreeEnsemble.from_table(
            spark.read.parquet(escape_glob(f"{folder}/trees"))
        )
        return cls(ensemble, **read_json(spark, f"{folder}/trees.json"))


class _TreeLearner:
    """Base class for tree learners. The first tree is a single leaf with the base rate, and each round adds trees."""

    def __init__(
        self, view: TrainingView, cuts: np.ndarray, params: TreeParams, seed: int
    ):
        self._view = view
        self._cuts = cuts
        self._rules = params
        self._seed = seed
        self._reads = {view.bins, "draw"} if params.row_share < 1 else {view.bins}
        self._grown: list[BinTree] = []

    @property
    def finished(self) -> bool:
        return len(self._grown) >= self._rules.trees or not self._can_grow

    def start(self) -> Fit[None]:
        (self._rows, self._positives), self._weights = yield self._scan(
            functools.partial(_count, self._view)
        )
        self._can_grow = bool(self._view.features) and 0 < self._positives < self._rows

    def _scan(self, kernel: Kernel) -> ScanRequest:
        return self._view.scan(kernel, *self._reads)

    def _random(self, tree_index: int) -> np.random.Generator:
        return np.random.default_rng([self._seed, tree_index])

    def _sample(self, rng: np.random.Generator) -> Kernel:
        return functools.partial(
            _compute_sample_mask,
            self._view,
            self._rules.row_share,
            rng.integers(2**64, dtype=np.uint64),
        )

    def _model(self, base: float, scale: float, log_odds: bool) -> TreeModel:
        feature_names = self._view.features
        gains = np.zeros(len(self._view.features))
        trees = [
            [Node(None, None, None, None, None, float(base), max(int(self._rows), 1))]
        ]
        for tree in self._grown:
            np.add.at(
                gains,
                np.array([split.feature for split in tree.splits], int),
                tree.gains,
            )
            if tree.sums[0, 2]:
                trees.append(
                    tree.nodes(
                        feature_names,
                        self._cuts,
                        scale * tree.newton_steps(self._rules.l2),
                    )
                )
        return TreeModel(TreeEnsemble(trees), feature_names, gains.tolist(), log_odds)


class BoostingLearner(_TreeLearner):
    """Gradient boosting: each round fits one tree to the gradients and hessians of the current ensemble's log loss."""

    def __init__(
        self, view: TrainingView, cuts: np.ndarray, params: TreeParams, seed: int
    ):
        super().__init__(view, cuts, params, seed)
        self._margins = f"margins_{uuid.uuid4().hex}"
        self._kept_trees = 0

    def advance(self) -> Fit[None]:
        if not self._can_grow:
            return
        if len(self._grown) - self._kept_trees >= _WALKED_TREES:
            yield replace(self._scan(len), keeps={self._margins: self._margin_kernel()})
            self._kept_trees = len(self._grown)
            self._reads.add(self._margins)
        rng = self._random(len(self._grown))
        targets = functools.partial(
            _log_loss_targets, self._view.bins, self._sample(rng), self._margin_kernel()
        )
        self._grown.append(
            (yield from grow(targets, self._scan, self._weights, self._rules, rng))
        )

    def model(self) -> TreeModel:
        return self._model(self._base(), self._rules.step, log_odds=True)

    def scan_margins(
        self, kernel: Callable[[Kernel, Block], np.ndarray]
    ) -> ScanRequest:
        """Build a scan request for ``kernel(margins, block)``, where ``margins(block)`` computes log odds from the bins."""
        return self._scan(functools.partial(kernel, self._margin_kernel()))

    def _base(self) -> float:
        return math.log(
            max(self._positives, 0.5) / max(self._rows - self._positives, 0.5)
        )

    def _margin_kernel(self) -> Kernel:
        learning_rate = self._rules.step
        l2 = self._rules.l2
        uncached_trees = self._grown[self._kept_trees :]
        trees = [
            (tree.plain_splits(), learning_rate * tree.newton_steps(l2))
            for tree in uncached_trees
        ]
        return functools.partial(
            _margins, self._view.bins, self._margins, self._base(), trees
        )


class ForestLearner(_TreeLearner):
    """Random forest: each round fits several independent trees directly to the label, and the model averages them."""

    def advance(self) -> Fit[None]:
        if not self._can_grow:
            return
        params = self._rules
        view = self._view
        tree_fits = []
        values_per_tree = (
            3
            * 2 ** (params.depth - 1)
            * params.features_per_level(len(view.features))
            * params.candidates
        )
        for i in range(
            max(
                min(
                    _FOREST_SCAN_VALUES // values_per_tree,
                    params.trees - len(self._grown),
                ),
                1,
            )
        ):
            rng = self._random(len(self._grown) + i)
            targets = functools.partial(
                _squared_loss_targets, view.bins, self._sample(rng)
            )
            tree_fits.append(
                grow(
                    targets, self._scan, self._weights, params, rng, centre=self._rate()
                )
            )
        self._grown += yield from run_in_lockstep(tree_fits)

    def model(self) -> TreeModel:
        return self._model(self._rate(), 1 / max(len(self._grown), 1), log_odds=False)

    def _rate(self) -> float:
        return self._positives / self._rows if self._rows else 0.5


def _count(view: TrainingView, block: Block) -> list[np.ndarray]:
    """Count the training rows, the positive labels among them, and the training rows in each bin of each feature."""
    train_mask = view.learning(block)
    bin_counts = [
        np.bincount(bins, train_mask, BINS)[:GAP_BIN] for bins in block[view.bins]
    ]
    return [
        np.array([train_mask.sum(), block["label"][train_mask].sum()]),
        np.array(bin_counts).reshape(-1, GAP_BIN),
    ]


def _compute_sample_mask(
    view: TrainingView, share: float, salt: np.uint64, block: Block
) -> np.ndarray:
    train_mask = view.learning(block)
    return (
        train_mask
        if share >= 1
        else train_mask
        & (block["draw"].view(np.uint64) * (salt | 1) < int(share * 2**64))
    )


def _margins(
    bins: str, kept: str, base: float, trees: Sequence[tuple], block: Block
) -> np.ndarray:
    margins = (
        block[kept].copy() if kept in block else np.full(len(block["label"]), base)
    )
    for splits, values in trees:
        margins += values.take(assign_rows_to_nodes(splits, block[bins]))
    return margins


def _log_loss_targets(
    bins: str, sample: Kernel, margins: Kernel, block: Block
) -> tuple:
    probabilities = logistic(margins(block))
    return (
        block[bins],
        sample(block),
        block["label"] - probabilities,
        probabilities * (1 - probabilities),
    )


def _squared_loss_targets(bins: str, sample: Kernel, block: Block) -> tuple:
    return block[bins], sample(block), block["label"], None
