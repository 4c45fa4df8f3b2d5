"""Profile, catalog, clean, balance and model tables with Apache Spark.

A table is read as CSV if its name ends in .csv and as Parquet otherwise.
"""

from __future__ import annotations

import logging
import math
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablewright.models.budget import DEFAULT_TRIALS, TrainingBudget
from tablewright.models.penalty_path import DEFAULT_PENALTIES
from tablewright.models.search import SearchRules
from tablewright.operators.balancing import BalanceRules
from tablewright.operators.cleaning.fitting import build_cleaning_plan
from tablewright.operators.embedding import (
    Embedder,
    lexical_embedder,
    model_embedder,
    stored_embedder,
)
from tablewright.operators.metrics import SORT_METRICS
from tablewright.operators.neighbor_graph import GraphSettings
from tablewright.operators.neighbors import APPROXIMATE, EXACT
from tablewright.operators.profiling import profile_table
from tablewright.operators.selection import DEFAULT_ALPHA
from tablewright.operators.word_vectors import WordVectors
from tablewright.plans import (
    balancing,
    catalog_index,
    catalogs,
    cleaning,
    end_to_end,
    exploration,
    modelling,
    ratio_search,
    requests,
    running_profiles,
    selection,
    tuning,
)
from tablewright.plans.folder_cleaning import clean_folder
from tablewright.roles import InputError, KeyColumns, ColumnRoles
from tablewright.sources.files import escape_glob, write_json, write_parquet
from tablewright.sources.tables import (
    load_table_without_row_ids,
    load_table,
    table_name,
)

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its summary. Return exit code 2 if the input is invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or _create_session(options.command)
    try:
        options.job(spark, options).show(_MAX_DISPLAY_ROWS, truncate=80)
    except InputError as error:
        print(f"tablewright: {error}", file=sys.stderr)
        return 2
    return 0


def _create_session(command: str) -> SparkSession:
    """Create a SparkSession that cleans up checkpoints once they are no longer referenced."""
    builder = SparkSession.builder.appName(f"tablewright {command}")
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()


def _profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show each column's profile and the cleaning it needs."""
    df = load_table(spark, options.table, options.row_id)
    plan_df = build_cleaning_plan(df, ColumnRoles.of(df, _keys(options))).select(
        "column_name", "actions"
    )
    return profile_table(df).join(plan_df, "column_name", "left").orderBy("column_name")


def _add_delivery(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh a growing table's saved profiles from one new delivery of rows."""
    batch_name = options.delivery or table_name(options.table)
    return running_profiles.merge_batch(
        load_table_without_row_ids(spark, options.table),
        batch_name,
        options.profile_folder,
    )


def _explore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the answers to the eight standard exploratory questions."""
    report = exploration.explore_table(spark, options.table, _keys(options))
    write_json(spark, f"{options.output_folder}/failures.json", report.failures)
    return (
        write_parquet(report.answers, f"{options.output_folder}/answers")
        .groupBy("section")
        .count()
    )


def _catalog(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build both column catalogs from a data dictionary and a folder of CSV files."""
    common_args = (
        options.dictionary,
        options.input_folder,
        options.catalog_folder,
        _load_embedder(spark, options),
    )
    builders = (catalogs.build_descriptive_catalog, catalogs.build_statistical_catalog)
    catalog_dfs = [
        build(spark, *common_args, options.line_breaks) for build in builders
    ]
    return (
        catalog_dfs[0]
        .unionByName(catalog_dfs[1], allowMissingColumns=True)
        .groupBy("index_kind", "table_name")
        .count()
    )


def _learn_words(spark: SparkSession, options: Namespace) -> DataFrame:
    """Learn a text model from the names and descriptions in a table of catalog writes."""
    model, _ = catalogs.train_text_model(
        load_table_without_row_ids(spark, options.table), options.output_folder
    )
    return model.table.select("word", "n").orderBy("n", ascending=False)


def _build_index(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build compact search data from a table of catalog writes."""
    return catalog_index.build_index(
        load_table_without_row_ids(spark, options.table), options.index_folder
    )


def _update_index(spark: SparkSession, options: Namespace) -> DataFrame:
    """Insert or replace records in saved search data."""
    return catalog_index.update_index(
        load_table_without_row_ids(spark, options.table), options.index_folder
    )


def _search_index(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find the five most similar records for a table of lookups in saved search data."""
    matches_df = catalog_index.search_index(
        load_table_without_row_ids(spark, options.table), options.index_folder
    )
    return (
        write_parquet(matches_df, f"{options.output_folder}/matches")
        .groupBy("rank")
        .avg("score")
        .orderBy("rank")
    )


def _clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean every CSV file of a folder by rule."""
    folders = (options.input_folder, options.output_folder, options.log_folder)
    identifiers = options.identifier or None
    embedder = _load_embedder(spark, options)
    column_args = (options.dictionary, options.catalog, identifiers)
    return clean_folder(
        spark,
        *folders,
        *column_args,
        embedder=embedder,
        line_breaks=options.line_breaks,
    )


def _clean_table(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean one table by rule, keeping its row ids."""
    return cleaning.clean_file(
        spark,
        options.table,
        options.output_folder,
        _keys(options),
        file_format=options.format,
    )


def _balance(spark: SparkSession, options: Namespace) -> DataFrame:
    """Even out the outcome classes with Tomek links and SMOTE."""
    return balancing.balance_table(
        spark,
        options.table,
        options.output_folder,
        _keys(options),
        _build_balance_rules(options),
        options.format,
    )


def _neighbors(spark: SparkSession, options: Namespace) -> DataFrame:
    """Save a graph of every labelled row's near neighbours, with all features weighing equally."""
    graph_df = balancing.save_neighbor_graph(
        spark, options.table, options.output_folder, _keys(options)
    )
    return graph_df.groupBy("same_class", "mutual").count()


def _tune_ratio(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find the class ratio that gives the best model, and balance the table by it."""
    search_args = (spark, options.table, options.output_folder, _keys(options))
    return ratio_search.search_class_ratio(
        *search_args, options.ratios, file_format=options.format
    )


def _select(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep the features that bear on the outcome."""
    return selection.select_table_features(
        spark,
        options.table,
        options.output_folder,
        _keys(options),
        options.alpha,
        options.format,
        options.catalog,
        options.cataloged_as,
        _load_embedder(spark, options),
    )


def _select_folder(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep the useful features of every CSV file of a folder, typed by the catalog."""
    folders = (options.input_folder, options.catalog_folder, options.output_folder)
    embedder = _load_embedder(spark, options)
    return selection.select_folder_features(
        spark, *folders, options.alpha, embedder, options.line_breaks
    )


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Choose, evaluate, explain and save the best classifier."""
    report = modelling.find_best_model(
        spark,
        options.table,
        options.output_folder,
        _keys(options),
        _build_search_rules(options),
    )
    return report.search.leaderboard.drop("settings")


def _train_on_budget(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train candidates until they stall or their time is up, and save the best that finished."""
    trials = [
        replace(trial, max_seconds=options.max_seconds_each) for trial in DEFAULT_TRIALS
    ]
    budget = TrainingBudget(trials, options.max_seconds)
    return tuning.train_on_budget(
        spark, options.table, options.output_folder, _keys(options), budget
    ).drop("losses")


def _tune_penalty(spark: SparkSession, options: Namespace) -> DataFrame:
    """Choose a linear model's penalty by cross-validation, and save that model."""
    penalty_path_df = tuning.tune_linear_penalty(
        spark, options.table, options.output_folder, _keys(options), options.penalties
    )
    return penalty_path_df.where("chosen")


def _export_trees(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit boosted trees to the number features and write them as a table."""
    trees_df = tuning.export_boosted_trees(
        spark, options.table, options.output_table, _keys(options)
    )
    return trees_df.selectExpr(
        "tree_id", "size(nodes) AS nodes", "nodes[0].feature AS first_feature"
    )


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean, balance, select and train in one go, resuming an interrupted run."""
    rules = end_to_end.WorkflowRules(
        balancing=_build_balance_rules(options),
        alpha=options.alpha,
        search=_build_search_rules(options),
    )
    common_args = (spark, options.table, options.work_folder, _keys(options), rules)
    if options.holdout_first:
        return (
            end_to_end.train_holdout_first(*common_args)
            .groupBy("split_name", "label")
            .avg("p1")
        )
    return end_to_end.run_end_to_end(*common_args, options.stop_after)


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score a table with what "train" or "run" saved."""
    common_args = (_keys(options), options.saved_folder, options.output_folder)
    if end_to_end.is_work_folder(spark, options.saved_folder):
        scored_df = end_to_end.score_raw_table(
            load_table(spark, options.table, options.row_id), *common_args
        )
    elif options.raw:
        scored_df = modelling.score_raw_file(spark, options.table, *common_args)
    else:
        scored_df = modelling.score_table(
            load_table(spark, options.table, options.row_id), *common_args
        )
    return scored_df.groupBy("predict").count()


def _requests(spark: SparkSession, options: Namespace) -> DataFrame:
    """Save the task settings of free-text requests for a model as JSON."""
    requests_df = load_table(spark, options.table, "request_id", ids_may_repeat=True)
    return (
        requests.save_request_contexts(requests_df, options.output_folder)
        .groupBy("metrics")
        .count()
    )


def _learn_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    """Learn which metric requests ask for from those that say it in a fixed phrase."""
    requests_df = load_table(spark, options.table, "request_id", ids_may_repeat=True)
    return (
        requests.train_request_parser(requests_df, options.output_folder)
        .groupBy("metrics", "metrics_source")
        .count()
    )


def _load_embedder(spark: SparkSession, options: Namespace) -> Embedder:
    if options.word_vectors:
        return WordVectors.load(spark, options.word_vectors).embed
    if options.text_model:
        return model_embedder(pkgutil.resolve_name(options.text_model))
    vectors_path = getattr(options, "name_vectors", None)
    return (
        stored_embedder(spark.read.parquet(escape_glob(vectors_path)))
        if vectors_path
        else lexical_embedder
    )


def _keys(options: Namespace) -> KeyColumns:
    return KeyColumns(options.row_id, options.target, tuple(options.identifier))


def _build_balance_rules(options: Namespace) -> BalanceRules:
    approximate_search = GraphSettings() if options.standardize else APPROXIMATE
    return BalanceRules(
        options.undersample_above,
        options.oversample_above,
        standardize=options.standardize,
        search=approximate_search if options.approximate else EXACT,
        saved_graph=getattr(options, "graph", None),
    )


def _build_search_rules(options: Namespace) -> SearchRules:
    return SearchRules(sort_metric=options.sort_metric, max_seconds=options.max_seconds)


_OPTIONS = {
    "--row-id": {
        "default": KeyColumns.row_id,
        "help": "unique integer column; a table that lacks it is numbered",
    },
    "--target": {"default": KeyColumns.target, "help": "the outcome column"},
    "--identifier": {
        "action": "append",
        "default": [],
        "help": "a business key, which is deduplicated and no feature",
    },
    "--format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "of the written table",
    },
    "--line-breaks": {
        "action": "store_true",
        "help": "let quoted fields of the folder's files hold line breaks",
    },
    "--dictionary": {"help": "clean only the columns that this data dictionary lists"},
    "--catalog": {"help": "look the columns up in the catalogs stored in this folder"},
    "--cataloged-as": {
        "help": "the table's name in the catalog, if it is not the file name"
    },
    "--text-model": {"help": "module:function that loads your own embedding model"},
    "--word-vectors": {"help": 'the model that "learn-words" saved, as the text model'},
    "--name-vectors": {
        "help": "Parquet table of column_name and embedding, in place of a text model"
    },
    "--raw": {
        "action": "store_true",
        "help": "first apply the cleaning and coding that led to the training table",
    },
    "--undersample-above": {
        "type": float,
        "default": BalanceRules.undersample_above,
        "help": "class ratio for Tomek links",
    },
    "--oversample-above": {
        "type": float,
        "default": BalanceRules.oversample_above,
        "help": "class ratio for SMOTE",
    },
    "--approximate": {
        "action": "store_true",
        "help": "search for neighbours approximately",
    },
    "--standardize": {
        "action": "store_true",
        "help": "measure distances in standard deviations",
    },
    "--graph": {
        "help": 'take the Tomek links from the graph that "neighbors" saved for this table'
    },
    "--ratios": {
        "type": float,
        "nargs": "+",
        "default": ratio_search.RATIOS,
        "help": "the class ratios to try",
    },
    "--penalties": {
        "type": float,
        "nargs": "+",
        "default": DEFAULT_PENALTIES,
        "help": "the penalties to try, largest first",
    },
    "--delivery": {
        "help": "the delivery's name, if it is not the table's; a name is added only once"
    },
    "--alpha": {
        "type": float,
        "default": DEFAULT_ALPHA,
        "help": "keep features with a p-value below this",
    },
    "--sort-metric": {
        "default": SearchRules.sort_metric,
        "help": f"one of {', '.join(SORT_METRICS)}",
    },
    "--max-seconds": {
        "type": float,
        "default": SearchRules.max_seconds,
        "help": "give up unfinished models then",
    },
    "--max-seconds-each": {
        "type": float,
        "default": math.inf,
        "help": "cancel a candidate that runs longer",
    },
    "--holdout-first": {
        "action": "store_true",
        "help": "split before cleaning, for an honest holdout figure",
    },
    "--stop-after": {
        "choices": end_to_end.STAGES,
        "default": end_to_end.STAGES[-1],
        "help": "the last stage to run",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable[[SparkSession, Namespace], DataFrame], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_OPTIONS.get(arg_name, {}))

    key_args = ("--row-id", "--target", "--identifier")
    balance_args = (
        "--undersample-above",
        "--oversample-above",
        "--approximate",
        "--standardize",
    )
    folder_args = ("input_folder", "--line-breaks")
    search_args = ("--sort-metric", "--max-seconds")
    text_model_args = ("--text-model", "--word-vectors")
    embedding_args = (*text_model_args, "--name-vectors")
    catalog_args = ("--catalog", *embedding_args)
    add_command("profile", _profile, "table", *key_args)
    add_command("add-delivery", _add_delivery, "table", "profile_folder", "--delivery")
    add_command("explore", _explore, "table", "output_folder", *key_args)
    add_command(
        "catalog",
        _catalog,
        "dictionary",
        *folder_args,
        "catalog_folder",
        *text_model_args,
    )
    add_command("learn-words", _learn_words, "table", "output_folder")
    add_command("build-index", _build_index, "table", "index_folder")
    add_command("update-index", _update_index, "table", "index_folder")
    add_command("search-index", _search_index, "table", "index_folder", "output_folder")
    add_command(
        "clean",
        _clean,
        *folder_args,
        "output_folder",
        "log_folder",
        "--dictionary",
        *catalog_args,
        "--identifier",
    )
    add_command(
        "clean-table", _clean_table, "table", "output_folder", *key_args, "--format"
    )
    add_command(
        "balance",
        _balance,
        "table",
        "output_folder",
        *key_args,
        *balance_args,
        "--graph",
        "--format",
    )
    add_command("neighbors", _neighbors, "table", "output_folder", *key_args)
    add_command(
        "tune-ratio",
        _tune_ratio,
        "table",
        "output_folder",
        *key_args,
        "--ratios",
        "--format",
    )
    add_command(
        "select",
        _select,
        "table",
        "output_folder",
        *key_args,
        "--alpha",
        "--format",
        *catalog_args,
        "--cataloged-as",
    )
    add_command(
        "select-folder",
        _select_folder,
        *folder_args,
        "catalog_folder",
        "output_folder",
        "--alpha",
        *embedding_args,
    )
    add_command("train", _train, "table", "output_folder", *key_args, *search_args)
    add_command(
        "train-on-budget",
        _train_on_budget,
        "table",
        "output_folder",
        *key_args,
        "--max-seconds",
        "--max-seconds-each",
    )
    add_command(
        "tune-penalty",
        _tune_penalty,
        "table",
        "output_folder",
        *key_args,
        "--penalties",
    )
    add_command("export-trees", _export_trees, "table", "output_table", *key_args)
    add_command(
        "run",
        _run,
        "table",
        "work_folder",
        *key_args,
        *balance_args,
        "--alpha",
        *search_args,
        "--holdout-first",
        "--stop-after",
    )
    add_command(
        "score", _score, "table", "saved_folder", "output_folder", *key_args, "--raw"
    )
    add_command("requests", _requests, "table", "output_folder")
    add_command("learn-requests", _learn_requests, "table", "output_folder")
    return parser
