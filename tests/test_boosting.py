"""Tests for shared scans and histogram-based gradient boosting."""

import itertools

import numpy as np
import pandas as pd
import pytest

from tablewright.models import blocks, ensembles
from tablewright.models.binning import select_candidate_bins
from tablewright.models.blocks import RowBlocks, ScanRequest
from tablewright.models.candidates import BOOSTED, Candidate, make_boosted_candidate
from tablewright.models.training import cross_validate, fit_classifier
from tablewright.models.trees import Node, TreeEnsemble
from tablewright.plans.tuning import export_boosted_trees
from tablewright.queries import modelling as queries
from tablewright.roles import ColumnRoles
from tests import brute_force
from tests.support import from_pandas


@pytest.fixture(scope="module")
def loans():
    """Return synthetic loans with informative missing values.

    A missing ``income`` is as risky as a low one and a missing ``debt`` as risky as a high one.
    For ``age``, only missingness affects risk.
    """
    rng, n = np.random.default_rng(1), 3000
    values = rng.integers(0, 20, (3, n))
    is_missing = rng.random((3, n)) < 0.2
    risk = (
        2.0 * ((values[0] < 5) | is_missing[0])
        + 1.5 * ((values[1] > 12) | is_missing[1])
        + is_missing[2]
        - 2.5
    )
    features = dict(
        zip(("income", "debt", "age"), np.where(is_missing, np.nan, values))
    )
    return pd.DataFrame(
        {
            "row_id": range(n),
            **features,
            "target": (rng.logistic(size=n) < risk).astype(int),
        }
    )


def structure_score(pdf):
    return (pdf.target - pdf.p).sum() ** 2 / (1 + (pdf.p * (1 - pdf.p)).sum())


def split_gain(pdf, left_mask):
    return (
        structure_score(pdf[left_mask])
        + structure_score(pdf[~left_mask])
        - structure_score(pdf)
    )


def goes_left(pdf, node):
    return (pdf[node.feature] < node.threshold) | (
        pdf[node.feature].isna() & node.missing_left
    )


def best_split_gain(pdf, features, min_rows):
    """Return the maximum split gain over all features, thresholds and missing-value directions."""
    grad_stats = pd.DataFrame(
        {"g": pdf.target - pdf.p, "h": pdf.p * (1 - pdf.p), "n": 1}
    )
    best_gain = 0
    for feature, missing_left in itertools.product(features, (False, True)):
        left = (
            grad_stats.groupby(pdf[feature]).sum().cumsum()
            + missing_left * grad_stats[pdf[feature].isna()].sum()
        )
        right = grad_stats.sum() - left
        gains = (
            left.g**2 / (1 + left.h) + right.g**2 / (1 + right.h) - structure_score(pdf)
        )
        best_gain = max(
            [best_gain, *gains[(left.n >= min_rows) & (right.n >= min_rows)]]
        )
    return best_gain


def traverse_trees(trees, pdf):
    """Yield the tree index, the node and the rows that reach it, for every node.

    Column ``p`` holds the probability predicted by the preceding trees.
    """
    margins = pd.Series(0.0, pdf.index)
    for tree_index, tree in enumerate(trees):
        queue = [(tree[0], pdf.assign(p=1 / (1 + np.exp(-margins))))]
        for node, node_pdf in queue:
            yield tree_index, node, node_pdf
            if node.feature is None:
                margins[node_pdf.index] += node.leaf_value
            else:
                left_mask = goes_left(node_pdf, node)
                queue += [
                    (tree[node.left_child], node_pdf[left_mask]),
                    (tree[node.right_child], node_pdf[~left_mask]),
                ]


def test_splits_match_exhaustive_search(spark, loans):
    df = from_pandas(spark, loans)
    trees = fit_classifier(
        df, ColumnRoles.of(df), Candidate("exact", BOOSTED, {"trees": 4})
    ).model.ensemble.trees
    for tree_index, node, node_pdf in traverse_trees(trees, loans):
        assert node.cover == len(node_pdf)
        if node.feature:
            assert split_gain(node_pdf, goes_left(node_pdf, node)) == pytest.approx(
                best_split_gain(node_pdf, ["income", "debt", "age"], 20)
            )
        elif tree_index:
            assert node.leaf_value == pytest.approx(
                0.3 * structure_score(node_pdf) / (node_pdf.target - node_pdf.p).sum()
            )
    first_splits = {node.feature: node for node in reversed(trees[1])}
    assert first_splits["income"].missing_left and not first_splits["debt"].missing_left
    assert any(
        node.feature == "age" and node.threshold > 19 for tree in trees for node in tree
    )


def test_application_model_routes_missing_values_to_maximize_gain(spark, data_dir):
    pdf = (
        pd.read_parquet(f"{data_dir}/application_train.parquet")
        .dropna(subset="target")
        .select_dtypes("number")
    )
    nodes = sorted(queries.fit_gap_routing_trees(spark, data_dir).collect())
    trees = [
        [Node(*row[2:]) for row in tree]
        for _, tree in itertools.groupby(nodes, lambda row: row.tree_id)
    ]
    log_odds = np.log(pdf.target.mean() / (1 - pdf.target.mean()))
    assert trees[0] == [Node(*[None] * 5, pytest.approx(log_odds), len(pdf))]
    min_cover = min(row.cover for row in nodes)
    margins = pd.Series(0.0, pdf.index)
    for _, node, node_pdf in traverse_trees(trees, pdf):
        assert node.cover == len(node_pdf)
        if node.feature is None:
            margins[node_pdf.index] += node.leaf_value
            continue
        gain = split_gain(node_pdf, goes_left(node_pdf, node))
        flipped_mask = goes_left(node_pdf, node) ^ node_pdf[node.feature].isna()
        assert gain > 0 and (
            min(flipped_mask.sum(), (~flipped_mask).sum()) < min_cover
            or split_gain(node_pdf, flipped_mask) <= gain + 1e-9
        )
        if node is trees[1][0]:
            assert gain >= 0.95 * best_split_gain(node_pdf, pdf.columns[3:], 1)
    assert brute_force.auc(pdf.target, margins) >= 0.73


def test_exported_trees_match_saved_model_schema(spark, data_dir, loans, tmp_path):
    from_pandas(spark, loans).write.parquet(f"{tmp_path}/loans")
    from_pandas(spark, loans[loans.target == 1]).write.parquet(f"{tmp_path}/bad")
    trees_df = export_boosted_trees(
        spark,
        f"{tmp_path}/loans",
        f"{tmp_path}/trees",
        candidate=make_boosted_candidate("few", 4, 2, 0.5),
    )
    assert (
        trees_df.dtypes == spark.read.parquet(f"{data_dir}/model_trees.parquet").dtypes
    )
    scored_pdf = (
        TreeEnsemble.from_table(trees_df).score(from_pandas(spark, loans)).toPandas()
    )
    assert brute_force.auc(scored_pdf.target, scored_pdf.p1) > 0.75
    assert (
        export_boosted_trees(spark, f"{tmp_path}/bad", f"{tmp_path}/none").count() == 0
    )


def test_cached_margins_give_same_model_as_full_traversal(spark, loans, monkeypatch):
    df = from_pandas(spark, loans)
    candidate = make_boosted_candidate("long", trees=7, depth=1, step=0.3)
    uncached_model = fit_classifier(df, ColumnRoles.of(df), candidate).model
    monkeypatch.setattr(ensembles, "_WALKED_TREES", 2)
    assert (
        fit_classifier(df.repartition(5), ColumnRoles.of(df), candidate).model
        == uncached_model
    )


def test_cross_validation_shares_scans_across_folds_and_candidates(
    spark, loans, monkeypatch
):
    df = from_pandas(spark, loans)
    original_total = RowBlocks.total
    scans = []
    monkeypatch.setattr(blocks, "_TASKS_PER_CORE", 0)
    monkeypatch.setattr(
        RowBlocks,
        "total",
        lambda self, scan: scans.append(scan) or original_total(self, scan),
    )
    scores_df = cross_validate(
        df,
        ColumnRoles.of(df),
        [
            make_boosted_candidate("a", 3, 2, 0.3),
            make_boosted_candidate("b", 2, 3, 0.3),
        ],
    )
    assert scores_df.count() == 2 * len(loans) and len(scans) == 2 + 6
    assert not any("numbers" in scan.reads for scan in scans[1:])


def test_tree_aggregation_sums_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_FEWEST_BLOCK_ROWS", 2)
    monkeypatch.setattr(blocks, "_FAN_IN", 3)
    with RowBlocks.pack(
        spark.range(30).selectExpr("id", "array(1D, id) AS pair"), 30, 2
    ) as row_blocks:
        sums, num_blocks = row_blocks.total(
            ScanRequest({"pair"}, lambda block: [block["pair"].sum(axis=1), 1])
        )
    assert sums.tolist() == [30, sum(range(30))] and num_blocks > 9


def test_candidate_bins_concentrate_in_high_weight_regions_and_tails():
    uniform = np.ones(255)
    skewed = np.where(np.arange(255) < 50, 100.0, 1.0)
    sparse = np.zeros(255)
    sparse[[3, 9, 200]] = 1e-6, 1, 1
    uniform_bins, skewed_bins, sparse_bins = select_candidate_bins(
        np.array([uniform, skewed, sparse]), 16
    ).astype(int)
    assert (
        np.diff(uniform_bins)[0] < np.diff(uniform_bins)[7] / 3
        and (skewed_bins < 50).mean() > 0.75
    )
    assert (
        set(sparse_bins) == {3, 9, 200} and uniform_bins[-1] == skewed_bins[-1] == 254
    )
