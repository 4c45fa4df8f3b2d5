"""End-to-end CLI tests, from raw CSV files to predictions."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tablewright.cli import main
from tablewright.runtime import get_checkpoint_dir


def test_commands_consume_upstream_outputs(spark, tmp_path, capsys):
    rng, n = np.random.default_rng(12), 240
    score = rng.normal(size=n)
    loans = {
        "SK_ID_CURR": range(n),
        "TARGET": (rng.logistic(size=n) < 2 * score - 1.5).astype(int),
        "SCORE": np.where(rng.random(n) < 0.1, np.nan, score),
        "KIND": rng.choice(["car", "CAR", "van"], n),
    }
    (tmp_path / "raw").mkdir()
    pd.DataFrame(loans).to_csv(tmp_path / "raw" / "loans.csv", index=False)
    data_dictionary = pd.DataFrame(
        {"Table": "loans.csv", "Row": list(loans), "Description": "", "Special": ""}
    )
    data_dictionary.to_csv(tmp_path / "d.csv", index=False)
    # Synthetic request for this test.
    (tmp_path / "requests.csv").write_text("request_text\nWe want more loans\n")

    key_args = "--target TARGET --identifier SK_ID_CURR"
    commands = {
        f"profile @/raw/loans.csv {key_args}": "impute_mean",
        f"explore @/raw/loans.csv @/eda {key_args}": "correlation",
        "catalog @/d.csv @/raw @/catalog": "statistical",
        "clean @/raw @/out @/logs --dictionary @/d.csv": "one_hot_encode",
        f"balance @/out/cleaned_loans.csv @/out {key_args} --approximate": "after_tomek",
        f"select @/out/balanced_cleaned_loans.csv @/out {key_args} --format parquet": "anova",
        f"train @/out/selected_features_balanced_cleaned_loans.parquet @/model {key_args} --max-seconds 0": "linear_1",
        f"score @/out/cleaned_loans.csv @/model @/scores {key_args}": "predict",
        f"score @/raw/loans.csv @/model @/scores {key_args} --raw": "predict",
        f"run @/raw/loans.csv @/work {key_args} --max-seconds 0 --holdout-first": "avg(p1)",
        f"score @/raw/loans.csv @/work @/scores {key_args}": "predict",
        "requests @/requests.csv @/contexts": "[recall]",
    }
    for command, expected in commands.items():
        assert main([arg.replace("@", str(tmp_path)) for arg in command.split()]) == 0
        assert expected in capsys.readouterr().out
    assert len(pd.read_parquet(tmp_path / "scores" / "predictions").SK_ID_CURR) == n


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["balance", f"{tmp_path}/absent.csv", str(tmp_path)]) == 2
    assert "does not exist" in capsys.readouterr().err


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_tuning_and_training_commands_save_artifacts_for_downstream_commands(
    spark, tiny_data_dir, tmp_path, capsys
):
    rng = np.random.default_rng(13)
    loans = pd.DataFrame({"score": rng.normal(size=200)})
    (tmp_path / "raw").mkdir()
    loans.assign(target=1 * (rng.logistic(size=200) < 2 * loans.score - 1)).to_csv(
        tmp_path / "raw" / "loans.csv"
    )
    (tmp_path / "d.csv").write_text(
        "Table,Row,Description,Special\nloans.csv,score,Relative measure,\n"
    )
    commands = {
        "add-delivery @/raw/loans.csv @/profiles --delivery january": "january",
        "neighbors @/raw/loans.csv @/near": "mutual",
        "balance @/raw/loans.csv @/out --graph @/near/graph --undersample-above 1 --oversample-above 9": "after_tomek",
        "tune-penalty @/raw/loans.csv @/linear --penalties 0.1 0.01": "odds_ratio",
        "train-on-budget @/raw/loans.csv @/budgeted --max-seconds-each 60": "finished",
        "score @/raw/loans.csv @/budgeted @/scores": "predict",
        f"learn-words {tiny_data_dir}/catalog_writes.parquet @/words": "money",
        "catalog @/d.csv @/raw @/catalog --word-vectors @/words/model": "descriptive",
        f"build-index {tiny_data_dir}/catalog_writes.parquet @/index": "code_bytes",
        f"update-index {tiny_data_dir}/landing_catalog.parquet @/index": "code_bytes",
        f"search-index {tiny_data_dir}/column_lookups.parquet @/index @/found": "avg(score)",
        f"learn-requests {tiny_data_dir}/model_requests.parquet @/reader": "cue",
    }
    for command, expected in commands.items():
        assert main(command.replace("@/", f"{tmp_path}/").split()) == 0
        assert expected in capsys.readouterr().out
