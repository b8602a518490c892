"""End-to-end tests that run the jobs through the CLI with generated CSV files and JSON configs."""

import csv
import json
import logging
import random
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from moodmill.cli import main
from moodmill.config import REVIEW_DEFAULTS, TABLE_DEFAULTS, PreparationConfig
from moodmill.execution import get_shared_dir
from moodmill.functions.vectors import to_dense
from moodmill.models.tuning import load_classifier
from moodmill.operators.preparation import FeaturePreprocessor
from moodmill.plans.preparation import prepare_reviews, prepare_table
from moodmill.sources.inputs import read_input, round_trip_csv
from moodmill.streaming.reviews import read_ingested
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    read_json_file,
    collect_rows,
    table,
)

SETTINGS = {
    "preprocessing": {
        "scaling": "minMax",
        "sampling": "generativa",
        "drop_features": ["reviewId", "date", "location", "absent"],
    },
    "knn_config": {
        "k": [-1, 2, 6, 1],
        "p": [1],
        "weights": ["uniform"],
        "pares": False,
    },
    "nb_config": {"alpha": [0.1, 1.0], "fit_prior": [True]},
    "lr_config": {"C": [1], "solver": ["saga"], "max_iter": [50, 100]},
    "algorithm": "naive_bayes",
    "clustering": {
        "cluster": "nmf",
        "nmf": {"num_topics": [2, 3], "passes": [3], "iterations": [20]},
    },
}
PROMPT_CONFIG = {
    "model": {
        "model": "tiny:1b",
        "temperature": 0.6,
        "num_predict": 80,
        "top_k": 40,
        "top_p": 0.85,
    },
    "settings": {
        "prompt_zeroshot": "Mood of {texto_nuevo}?",
        "prompt_augmentation": "Reword this {etiqueta} text: {texto}",
    },
}


def run(job, **options):
    main(
        [
            job,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name.replace('_', '-')}", str(value))
            ),
        ]
    )


def write_csv(path, rows):
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        writer = csv.DictWriter(csv_file, rows[0])
        writer.writeheader()
        writer.writerows(rows)
    return path


def write_json(path, content):
    path.write_text(json.dumps(content))
    return path


@pytest.fixture
def export(spark, small_folder, tmp_path):
    headers = {"review_id": "reviewId", "review_date": " date "}
    rows = [
        {headers.get(name, name): row[name] for name in list(row)[1:]}
        for row in table(small_folder, "reviews")
    ]
    (tmp_path / "exports").mkdir()
    return write_csv(tmp_path / "exports/reviews.csv", rows)


def test_train_then_score_an_export(spark, small_folder, export, tmp_path, caplog):
    trained_dir = tmp_path / "trained"
    config = write_json(tmp_path / "config.json", SETTINGS)
    with caplog.at_level(logging.INFO):
        run(
            "train",
            data=export,
            output=trained_dir,
            word_lists=small_folder,
            config=config,
            synthetic=tmp_path / "absent.csv",
        )
    assert "Going on with the real rows" in caplog.text and "macro avg" in caplog.text
    grid = read_csv_rows(trained_dir / "grid_scores.csv")
    assert {row["combination"] for row in grid} == {
        "NB_Alpha0.1_PriorTrue",
        "NB_Alpha1.0_PriorTrue",
    }
    assert (
        float(grid[0]["f1_macro"]) >= float(grid[1]["f1_macro"])
        and len(grid[0]["f1_macro"]) <= 6
    )
    roles = read_json_file(trained_dir / "preparation/preparation.json")["roles"]
    assert roles == {
        "content": "text",
        "gender": "categorical",
        "anonymous": "categorical",
    }
    assert len(read_csv_rows(trained_dir / "dev_report/confusion_matrix.csv")) == 9

    run(
        "score",
        data=export,
        trained=trained_dir,
        output=tmp_path / "scored",
        csv=tmp_path / "readable",
    )
    csv_rows = read_csv_rows(tmp_path / "readable")
    assert (
        len(csv_rows) == len(table(small_folder, "reviews"))
        and "content" in csv_rows[0]
    )
    assert {row["Predict_score"] for row in csv_rows} == {
        "negativo",
        "neutro",
        "positivo",
        "",
    }
    dev_df, scored_df = (
        spark.read.parquet(str(path))
        for path in (trained_dir / "dev_predictions", tmp_path / "scored/predictions")
    )
    columns = ["row_id", "label", "predicted", "probability"]
    assert_same_rows(
        collect_rows(scored_df.join(dev_df, "row_id", "left_semi").select(columns)),
        collect_rows(dev_df.select(columns)),
    )
    assert {"micro avg", "macro avg"} <= {
        row["entry"]
        for row in read_csv_rows(tmp_path / "scored/report/class_report.csv")
    }
    with pytest.raises(AnalysisException, match="already exists"):
        run("score", data=export, trained=trained_dir, output=tmp_path / "scored")
    with pytest.raises(FileNotFoundError, match="the saved preparation state"):
        run(
            "score",
            data=export,
            trained=tmp_path / "nothing",
            output=tmp_path / "other",
        )


def test_topics_are_written_per_sentiment(small_folder, export, tmp_path):
    run(
        "topics",
        data=export,
        output=tmp_path / "out",
        word_lists=small_folder,
        config=write_json(tmp_path / "c.json", SETTINGS),
    )
    for sentiment in ("negativo", "positivo"):
        best, grid = read_json_file(
            tmp_path / f"out/{sentiment}/best.json"
        ), read_csv_rows(tmp_path / f"out/{sentiment}/grid.csv")
        assert len(grid) == 2 and best["u_mass"] == pytest.approx(
            max(float(row["u_mass"]) for row in grid)
        )
        assert (
            len(read_csv_rows(tmp_path / f"out/{sentiment}/report.csv"))
            == 10 * best["num_topics"]
        )
        assert (
            read_json_file(tmp_path / f"out/{sentiment}/model/model.json")["kind"]
            == "nmf"
        )
    run("tag-topics", data=export, trained=tmp_path / "out", output=tmp_path / "tagged")
    assert {path.name for path in (tmp_path / "tagged").glob("s*")} == {
        "sentiment=negativo",
        "sentiment=positivo",
    }
    with pytest.raises(FileNotFoundError, match="the saved topic models"):
        run(
            "tag-topics",
            data=export,
            trained=tmp_path / "nothing",
            output=tmp_path / "other",
        )


def test_select_saves_and_evaluates_best_dev_model(
    spark, small_folder, export, tmp_path
):
    grids = {
        "knn_config": {"k": [1]},
        "lr_config": {"C": [5], "max_iter": [4]},
        "decision_tree": {"max_depth": [1]},
        "random_forest": {"n_estimators": [3], "max_depth": [1]},
    }
    output = tmp_path / "selected"
    config = write_json(tmp_path / "c.json", SETTINGS | grids)
    run("select", data=export, output=output, word_lists=small_folder, config=config)
    scores = {
        row["algorithm"]: float(row["dev_f1_macro"])
        for row in read_csv_rows(output / "selection.csv")
    }
    assert len(scores) == 5 and read_csv_rows(output / "test_report/class_report.csv")

    run("score-exports", data=export.parent, trained=output, output=tmp_path / "scored")
    parquet_predictions = [
        row.predicted
        for row in spark.read.parquet(f"{tmp_path}/scored/predictions").collect()
    ]
    csv_predictions = [
        row["Predict_score"] for row in read_csv_rows(tmp_path / "scored/csv")
    ]
    assert sorted(parquet_predictions) == sorted(filter(None, csv_predictions)) and len(
        csv_predictions
    ) == len(read_csv_rows(export))

    best_algorithm = max(scores, key=scores.get)
    saved_df = spark.read.parquet(
        f"{output}/algorithms/{best_algorithm}/dev_predictions",
        f"{output}/test_predictions",
    )
    holdout_df = spark.read.parquet(f"{output}/features").filter("split != 'train'")
    rescored_df = load_classifier(spark, f"{output}/model").predict(holdout_df)
    assert_same_rows(
        *(
            collect_rows(df.select("row_id", "predicted"))
            for df in (saved_df, rescored_df)
        )
    )


def test_batch_and_streaming_ingestion_match(spark, small_folder, export, tmp_path):
    (export.parent / "other.csv").write_text("score,content\n4,fine\n1,too,many\n")
    run("ingest", data=export.parent, output=tmp_path / "table")
    run("stream-ingest", data=export.parent, output=tmp_path / "stream")
    streamed_df = read_ingested(spark, str(tmp_path / "stream"), "reviews")
    batch_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "table/status=loaded")).select(
            streamed_df.columns
        )
    )
    assert len(batch_rows) == len(table(small_folder, "reviews")) + 1
    assert_same_rows(collect_rows(streamed_df), batch_rows)
    assert (
        spark.read.parquet(str(tmp_path / "table/status=rejected")).first().record
        == "1,too,many"
    )
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run("ingest", data=tmp_path / "nowhere", output=tmp_path / "other")


def test_augmented_reviews_are_added_to_train_split(spark, small_folder, tmp_path):
    reviews_path = f"{small_folder}/reviews.parquet"
    prompts_path = write_json(tmp_path / "prompts.json", PROMPT_CONFIG)
    run(
        "augment",
        data=reviews_path,
        prompts=prompts_path,
        answers=f"{small_folder}/paraphrases.parquet",
        output=tmp_path / "extra",
    )
    extra_options = {"synthetic": tmp_path / "extra", "csv": tmp_path / "csv"}
    run(
        "prepare",
        data=reviews_path,
        output=tmp_path / "out",
        word_lists=small_folder,
        **extra_options,
    )
    assert any(
        row["row_id"].startswith("gen_") and row["kind"] == "term"
        for row in read_csv_rows(tmp_path / "csv/train")
    )
    synthetic_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "out/features"))
        .filter("origin = 'synthetic'")
        .select("row_key", "split")
    )
    assert {row["split"] for row in synthetic_rows} == {"train"}
    assert {row["row_key"] for row in synthetic_rows} == {
        row["reviewId"] for row in read_csv_rows(tmp_path / "extra") if row["anonymous"]
    }


def test_llm_jobs_replay_logged_responses(spark, small_folder, tmp_path):
    common_options = {
        "prompts": write_json(tmp_path / "prompts.json", PROMPT_CONFIG),
        "answers": f"{small_folder}/model_answers.parquet",
    }
    new_reviews_path = f"{small_folder}/new_reviews.parquet"
    run(
        "prompt-classify",
        data=new_reviews_path,
        output=tmp_path / "dev",
        report=tmp_path / "experiments",
        **common_options,
    )
    run(
        "prompt-evaluate",
        data=f"{small_folder}/reviews.parquet",
        test_file=new_reviews_path,
        output=tmp_path / "test",
        **common_options,
    )
    run("infer", data=new_reviews_path, output=tmp_path / "answers", **common_options)
    assert (
        spark.read.parquet(str(tmp_path / "experiments")).first().prompt_template
        == "Mood of {review}?"
    )
    assert len(read_csv_rows(tmp_path / "test/predictions")) == len(
        table(small_folder, "new_reviews")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/answers/*").filter("answer IS NOT NULL").count()
        > 0
    )


def test_table_jobs_handle_dots_and_spaces_in_column_names(spark, tmp_path, capsys):
    rng = random.Random(0)
    rows = [
        {
            "petal.length": rng.gauss(3 * (i % 3), 0.5),
            "id": rng.random(),
            "Clase de flor": i % 3,
        }
        for i in range(150)
    ]
    data_path = write_csv(tmp_path / "flowers.csv", rows)
    run(
        "check-balance",
        data=data_path,
        config=write_json(tmp_path / "c.json", {"train": {"target": "Clase de flor"}}),
    )
    assert "33.33" in capsys.readouterr().out
    run(
        "knn-holdout",
        data=data_path,
        output=tmp_path / "holdout",
        k=5,
        weights="distance",
        p=1,
    )
    run(
        "train-table",
        data=data_path,
        target="Clase de flor",
        algorithm="kNN",
        output=tmp_path / "trained",
    )
    run(
        "score-table",
        data=data_path,
        target="Clase de flor",
        trained=tmp_path / "trained",
        output=tmp_path / "scored",
    )
    for report_dir in ("holdout/report", "trained/dev_report", "scored/report"):
        assert all(
            float(row["f1"]) > 0.85
            for row in read_csv_rows(tmp_path / report_dir / "class_report.csv")
        )

    run("save-neighbours", data=data_path, model=tmp_path / "model")
    items_path = write_csv(
        tmp_path / "items.csv",
        [{"id": 0.5, "petal.length": 6.1}, {"id": 0.5, "petal.length": "NA"}],
    )
    run(
        "classify-items",
        data=items_path,
        model=tmp_path / "model",
        output=tmp_path / "items",
    )
    predictions = spark.read.parquet(str(tmp_path / "items/predictions")).collect()
    assert {row.predicted_value for row in predictions} == {"2", None}

    model_options = {
        "algorithm": "gaussian_naive_bayes",
        "parameters": '{"var_smoothing": 0.01}',
    }
    run("save-model", data=data_path, model=tmp_path / "bayes", **model_options)
    run(
        "classify-items",
        data=items_path,
        model=tmp_path / "bayes",
        output=tmp_path / "shares",
    )
    probabilities = (
        spark.read.parquet(str(tmp_path / "shares/predictions"))
        .agg(F.first("probabilities", True))
        .first()[0]
    )
    assert probabilities == pytest.approx({"0": 0, "1": 0, "2": 1}, abs=1e-3)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = ['"', '""a" b"', "a,b", "end\\", 'x\\"y', "one\rtwo", "one\r\ntwo\n"]
    texts += [" nan ", "#", "\N{BOM}é", "a\x00b", "", None]
    df = spark.createDataFrame(enumerate(texts), "id int, text string")
    assert_same_rows(
        collect_rows(round_trip_csv(df, str(tmp_path / "out"))), collect_rows(df)
    )


def test_csv_schema_is_inferred_after_parsing_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ' whole ,real,flag,text\n1,1.5,True," a ""b"",\nc "\nNA,2,null,   \n'
    )
    assert collect_rows(read_input(spark, str(tmp_path))) == [
        {"whole": 1, "real": 1.5, "flag": True, "text": 'a "b",\nc'},
        {"whole": None, "real": 2.0, "flag": None, "text": None},
    ]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (
            {"missing_values": "drop", "scaling": "min-max"},
            [[1 / 3, 0], [1, 1], [0, 1], [2, -1]],
        ),
        (
            {"scaling": "maxAbs", "cat2num": "oneHot"},
            [[0.5, 1, 0], [1, 0, 1], [0.25, 0, 1], [1.75, 0, 0]],
        ),
        ({"roles": {"age": "categorical"}}, [[1, 0], [2, 1], [0, 1], [-1, -1]]),
        ({"scaling": "normalizer"}, [[1, 0], [1, 1], [1, 1], [1, -1]]),
        (
            {"missing_values": "impute", "scaling": "none"},
            [[20, 0], [40, 1], [10, 1], [70 / 3, 1], [70, -1]],
        ),
        (
            {
                "missing_values": "impute",
                "impute_strategy": "median",
                "scaling": "none",
            },
            [[20, 0], [40, 1], [10, 1], [20, 1], [70, -1]],
        ),
    ],
)
def test_preprocessor_fits_on_train_and_round_trips_through_save(
    spark, tmp_path, settings, expected
):
    values = [(0, 20, "A"), (1, 40, " B"), (2, 10, "B"), (3, None, None), (4, 70, "C")]
    df = spark.createDataFrame(values, "id bigint, age int, kind string")
    preprocessor, prepared_df = FeaturePreprocessor.fit_transform(
        df,
        ["age", "kind"],
        F.col("id") < 4,
        PreparationConfig().updated(settings),
        None,
    )
    preprocessor.save(spark, str(tmp_path))
    for result_df in (
        prepared_df,
        FeaturePreprocessor.load(spark, str(tmp_path)).transform(df),
    ):
        vectors = (
            result_df.orderBy("id")
            .select(to_dense(F.col("features"), preprocessor.width))
            .collect()
        )
        assert [vector for (vector,) in vectors] == list(map(pytest.approx, expected))


def test_config_is_parsed_and_validated():
    config = REVIEW_DEFAULTS.updated(SETTINGS)
    assert config.grids["knn"]["k"] == [3, 5]
    assert config.grids["logistic_regression"] == {"C": [1], "max_iter": [50, 100]}
    assert (
        config.updated({"preprocessing": {"sampling": ""}}).preprocessing.sampling
        == "none"
    )
    invalid_settings = [
        {"algorithm": "svm"},
        {"clustering": {"cluster": "kmeans"}},
        {"preprocessing": {"scaling": "robust"}},
        {"preprocessing": {"scalling": "none"}},
        {"preprocessing": {"roles": {"age": "date"}}},
        {"knn": {"leaf_size": [3]}},
    ]
    for settings in invalid_settings:
        with pytest.raises(ValueError, match="Unknown"):
            REVIEW_DEFAULTS.updated(settings)


def test_preparation_rejects_invalid_columns_and_splits(spark, small_folder, tmp_path):
    reviews_df = spark.range(60).selectExpr(
        "id AS row_id", "'good app' AS content", "if(id < 30, 1, 5) AS score"
    )
    with pytest.raises(ValueError, match="target column"):
        prepare_reviews(
            reviews_df, None, "stars", REVIEW_DEFAULTS, small_folder, str(tmp_path)
        )
    with pytest.raises(ValueError, match="columns to drop"):
        prepare_table(
            reviews_df,
            "row_id",
            "score",
            TABLE_DEFAULTS.updated(SETTINGS),
            small_folder,
            str(tmp_path),
        )
    with pytest.raises(ValueError, match="not in train"):
        large_holdout_config = replace(REVIEW_DEFAULTS, test_size=0.49, dev_size=0.49)
        prepare_reviews(
            reviews_df, None, "score", large_holdout_config, small_folder, str(tmp_path)
        )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x/"}, sparkContext=spark_context
    )
    assert get_shared_dir(configured_session) == "hdfs:///x"
