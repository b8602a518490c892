"""Test fitted models and training jobs against Python reference implementations and holdout baselines."""

import re
from collections import Counter

import numpy as np
import pytest

from moodmill.queries import columns, models, training
from tests import brute_force
from tests.brute_force import LABELS, MEASUREMENT_COLUMNS
from tests.support import assert_same_rows, read_json_file, collect_rows, table

NUMERIC_COLUMNS = ["age", "weight", "height", "balance", "form_version"]


def gini(labels):
    return 1 - sum((count / len(labels)) ** 2 for count in Counter(labels).values())


def min_split_impurity(points, labels):
    one_hot = np.unique(labels)[None] == labels[:, None]
    min_impurity = gini(labels)
    for values in points.T:
        order = np.argsort(values)
        left_counts = np.cumsum(one_hot[order], axis=0)[1:-2]
        child_counts = (left_counts, one_hot.sum(axis=0) - left_counts)
        impurity = sum(
            counts.sum(axis=1) - (counts**2).sum(axis=1) / counts.sum(axis=1)
            for counts in child_counts
        ) / len(labels)
        min_impurity = impurity[np.diff(values[order])[1:-1] > 0].min(
            initial=min_impurity
        )
    return min_impurity


def test_tree_nodes_have_correct_stats_and_optimal_splits(spark, folder):
    nodes = {
        row["node_id"]: row
        for row in collect_rows(models.decision_tree_fit(spark, folder))
    }
    labels, points = map(
        np.array,
        zip(
            *(
                pair
                for pair in brute_force.load_complete_specimens(folder).values()
                if pair[0]
            )
        ),
    )
    stack = [(1, points, labels)]
    while stack:
        node_id, points, labels = stack.pop()
        node = nodes.pop(node_id)
        assert (node["n_rows"], node["predicted"]) == (
            len(labels),
            brute_force.most_common_label(labels),
        )
        assert node["gini"] == pytest.approx(gini(labels)) and len(labels) >= 2
        impurity = gini(labels)
        if node["feature"]:
            assert node_id < 64 and len(labels) >= 5
            is_left = (
                points[:, MEASUREMENT_COLUMNS.index(node["feature"])]
                <= node["threshold"]
            )
            stack += [
                (2 * node_id, points[is_left], labels[is_left]),
                (2 * node_id + 1, points[~is_left], labels[~is_left]),
            ]
            impurity = is_left.mean() * gini(labels[is_left]) + (
                ~is_left
            ).mean() * gini(labels[~is_left])
        if node_id < 64 and len(labels) >= 5:
            assert impurity == pytest.approx(min_split_impurity(points, labels))
    assert not nodes


def test_random_forest_beats_majority_class_baseline(spark, sample_folder):
    rows = collect_rows(models.random_forest_predict(spark, sample_folder))
    specimens = brute_force.load_complete_specimens(sample_folder)
    split_sizes = Counter(row["split"] for row in rows)
    dev = [row for row in rows if row["split"] == "dev"]
    assert len(rows) == len(specimens) and split_sizes["dev"] == -(
        -(split_sizes["dev"] + split_sizes["train"]) // 5
    )
    assert all((row["predicted"] is None) == (row["split"] == "train") for row in rows)
    assert all((row["species"] is None) == (row["split"] == "new") for row in rows)
    baseline = max(Counter(row["species"] for row in dev).values()) / len(dev)
    assert (
        np.mean([row["predicted"] == row["species"] for row in dev]) >= baseline + 0.25
    )
    scored_points = {
        (*specimens[row["specimen_id"]][1], row["probability"])
        for row in rows
        if row["predicted"]
    }
    assert len(scored_points) == len({point[:-1] for point in scored_points})


def test_logistic_regression_converges_to_optimum(spark, folder):
    rows = collect_rows(models.logistic_regression_fit(spark, folder))
    rated_reviews = brute_force.load_rated_reviews(folder)
    rows.sort(key=lambda row: (row["label"], row["term"]))
    features = brute_force.build_review_matrices(folder, rated_reviews)[0]
    one_hot = np.array([LABELS[row["score"]] for row in rated_reviews])[
        :, None
    ] == np.array(sorted(set(LABELS.values())))
    weights, bias = (
        np.array([row[name] for row in rows]).reshape(3, -1)
        for name in ("coefficient", "intercept")
    )
    objective, lower_bound = brute_force.logistic_objective(
        features, one_hot, weights, bias[:, 0], 0.4, 0.5
    )
    assert lower_bound <= objective <= 1.0005 * lower_bound


def build_train_dev_splits(folder, split_by_id):
    """Return (rows, feature matrix) pairs for the train split, including synthetic rows, and the dev split."""
    real_reviews = [
        row
        for row in brute_force.load_rated_reviews(folder)
        if row["anonymous"] is not None
    ]
    assert sorted(split_by_id) == sorted(row["row_id"] for row in real_reviews)
    train = [row for row in real_reviews if split_by_id[row["row_id"]] == "train"]
    train += [
        row
        for row in brute_force.load_rated_reviews(folder, "synthetic_reviews")
        if row["anonymous"] is not None
    ]
    dev = [row for row in real_reviews if split_by_id[row["row_id"]] == "dev"]
    matrices = brute_force.build_review_matrices(folder, train, dev)
    return [
        (rows, np.column_stack((matrix, [row["anonymous"] for row in rows])))
        for rows, matrix in zip((train, dev), matrices)
    ]


def test_prepared_splits_use_the_train_vocabulary(spark, folder):
    rows = {
        row["row_key"]: row
        for row in collect_rows(training.prepare_classifier_splits(spark, folder))
    }
    split_by_id = {
        int(key): row["split"] for key, row in rows.items() if not key.startswith("gen")
    }
    expected = [
        {
            "row_key": str(review.get("row_id", review["review_id"])),
            "split": split,
            "label": LABELS[review["score"]],
            "label_code": sorted(set(LABELS.values())).index(LABELS[review["score"]]),
            "anonymous_code": int(vector[-1]),
            "n_terms": int(np.count_nonzero(vector[:-1])),
            "weight_sum": float(vector[:-1].sum()),
        }
        for split, (reviews, vectors) in zip(
            ("train", "dev"), build_train_dev_splits(folder, split_by_id)
        )
        for review, vector in zip(reviews, vectors)
    ]
    assert_same_rows([row for row in rows.values() if row["split"] != "test"], expected)


def run_training_query(query, spark, folder, name_pattern):
    """Return each row's split, the dev predictions and the hyperparameters parsed from the best model's name."""
    rows = collect_rows(query(spark, folder))
    assert all(
        (row["predicted"] is not None) == (row["split"] == "dev") for row in rows
    )
    (name,) = {row["combination"] for row in rows}
    predictions = {
        row["row_id"]: (row["label"], row["predicted"])
        for row in rows
        if row["predicted"]
    }
    return (
        {row["row_id"]: row["split"] for row in rows},
        predictions,
        re.fullmatch(name_pattern, name).groups(),
    )


def test_tuned_naive_bayes_matches_reference(spark, folder):
    pattern = r"NB_Alpha(0\.01|0\.1|0\.5|1\.0)_Prior(True|False)"
    split_by_id, predictions, (alpha, fit_prior) = run_training_query(
        training.train_naive_bayes_classifier, spark, folder, pattern
    )
    (train, train_features), (dev, dev_features) = build_train_dev_splits(
        folder, split_by_id
    )
    labels = [LABELS[row["score"]] for row in train]
    expected = brute_force.predict_naive_bayes(
        train_features, labels, dev_features, float(alpha), fit_prior == "True"
    )
    assert [predictions[row["row_id"]][1] for row in dev] == expected


def test_tuned_knn_matches_reference(spark, odd_folder):
    pattern = r"kNN_K3_P([12])_(uniform|distance)"
    split_by_id, predictions, (p, weights) = run_training_query(
        training.train_knn_classifier, spark, odd_folder, pattern
    )
    (train, train_features), (dev, dev_features) = build_train_dev_splits(
        odd_folder, split_by_id
    )
    n_checked = 0
    for review, query in zip(dev, dev_features):
        *neighbours, next_nearest = brute_force.find_nearest_neighbours(
            query, [LABELS[row["score"]] for row in train], train_features, 4, int(p)
        )
        if neighbours[-1][0] < next_nearest[0]:
            votes = Counter()
            for distance, label in neighbours:
                votes[label] += (
                    1
                    if weights == "uniform"
                    else (distance == 0 if neighbours[0][0] == 0 else 1 / distance)
                )
            assert predictions[review["row_id"]][1] == brute_force.most_common_label(
                votes
            )
            n_checked += 1
    assert n_checked > 0


@pytest.mark.parametrize(
    ("query", "pattern", "margin"),
    [
        (
            training.train_logistic_classifier,
            r"LR_C(0\.01|0\.1|0\.4|5)_L1ratio(0|0\.5|1)",
            0.25,
        ),
        (
            training.train_tree_classifier,
            r"DT_(gini|entropy)_D[4-8]_S(2|5|10)_L[124]_(sqrt|log2)",
            0.02,
        ),
        (
            training.train_forest_classifier,
            r"RF_N(50|100|150)_D(5|10)_S(2|5|10)_L[124]_B(True|False)_(sqrt|log2)",
            0.1,
        ),
    ],
    ids=["logistic", "tree", "forest"],
)
def test_tuned_models_beat_majority_class_baseline(
    spark, sample_folder, query, pattern, margin
):
    y_true, y_pred = zip(
        *run_training_query(query, spark, sample_folder, pattern)[1].values()
    )
    baseline = brute_force.macro_f1(
        y_true, [brute_force.most_common_label(y_true)] * len(y_true)
    )
    assert brute_force.macro_f1(y_true, y_pred) >= baseline + margin


def is_complete(message):
    return message["verified"] is not None and all(
        brute_force.is_finite(message[name]) for name in NUMERIC_COLUMNS
    )


def test_table_features_match_reference(spark, folder):
    labelled_rows = [
        row for row in table(folder, "messages") if row["label"] is not None
    ]
    string_columns = ["subject", "body", "channel", "device", "district"]
    text_columns = [
        name
        for name in string_columns
        if len({row[name] for row in labelled_rows} - {None}) > 10
    ]
    complete_rows = list(filter(is_complete, labelled_rows))
    feature_maps = [{("flag", "verified"): row["verified"]} for row in complete_rows]
    for name in set(string_columns) - set(text_columns):
        categories = sorted(
            {"nan" if row[name] is None else row[name] for row in labelled_rows}
        )
        for features, row in zip(feature_maps, complete_rows):
            features["category", name] = categories.index(
                "nan" if row[name] is None else row[name]
            )
    for name in NUMERIC_COLUMNS:
        values = np.array([row[name] for row in complete_rows])
        for features, value in zip(
            feature_maps, (values - values.mean()) / (values.std() or 1)
        ):
            features["numeric", name] = value
    documents = [
        brute_force.terms(
            brute_force.tokenize_message(folder, *map(row.get, text_columns)),
            pairs=False,
        )
        for row in complete_rows
    ]
    idf = brute_force.fit_idf(documents, pruned=False)
    for features, document in zip(feature_maps, documents):
        features.update(
            {
                ("term", term): weight
                for term, weight in brute_force.compute_tfidf(
                    document, idf, sublinear=False
                ).items()
            }
        )
    expected = [
        {
            "message_id": row["message_id"],
            "kind": kind,
            "feature": feature,
            "value": float(value),
        }
        for row, features in zip(complete_rows, feature_maps)
        for (kind, feature), value in features.items()
    ]
    assert_same_rows(
        collect_rows(training.prepare_table_features(spark, folder)), expected
    )


def test_imputed_features_keep_every_message(spark, folder):
    messages = table(folder, "messages")
    rows = collect_rows(training.prepare_imputed_features(spark, folder))
    train = [row for row in messages if row["label"] is not None]
    features = {
        (row["message_id"], row["kind"], row["feature"]): row["value"] for row in rows
    }
    weights = [row["weight"] for row in train if brute_force.is_finite(row["weight"])]
    channels = list(filter(None, (brute_force.trim(row["channel"]) for row in train)))
    median, min_weight, max_weight = np.quantile(weights, [0.5, 0, 1])
    most_common_channel = brute_force.most_common_label(channels)

    def extract_terms(row):
        return brute_force.terms(
            brute_force.tokenize_review(
                folder, f"{row['subject'] or ''} {row['body'] or ''}"
            )
        )

    vocabulary = brute_force.fit_idf(list(map(extract_terms, train)))
    for row in messages:
        weight = row["weight"] if brute_force.is_finite(row["weight"]) else median
        assert features[row["message_id"], "numeric", "weight"] == pytest.approx(
            (weight - min_weight) / (max_weight - min_weight)
        )
        channel = brute_force.trim(row["channel"]) or most_common_channel
        assert features.get(
            (row["message_id"], "indicator", f"channel_{channel}"), 0
        ) == (channel in channels)
        for term, count in Counter(extract_terms(row)).items():
            assert features.get((row["message_id"], "term", term), 0) == count * (
                term in vocabulary
            )


def test_oversampling_meets_minimum_recall_for_every_class(spark, sample_folder):
    dev = collect_rows(
        training.train_balanced_table_classifier(spark, sample_folder).filter(
            "split = 'dev'"
        )
    )
    for label in ("normal", "complaint", "spam"):
        assert (
            np.mean([row["predicted"] == label for row in dev if row["label"] == label])
            >= 0.5
        )


def test_table_classifier_beats_majority_class_baseline(spark, sample_folder):
    rows = collect_rows(training.train_table_classifier(spark, sample_folder))
    dev = [row for row in rows if row["split"] == "dev"]
    assert len(rows) == sum(
        row["label"] is not None and is_complete(row)
        for row in table(sample_folder, "messages")
    )
    assert (
        len(dev)
        == -(-len(rows) // 5)
        == sum(row["predicted"] is not None for row in rows)
    )
    assert sum(row["predicted"] == row["label"] for row in dev) > max(
        Counter(row["label"] for row in dev).values()
    )


def test_complete_unlabelled_messages_get_leaf_majority_class(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        training, "new_run_folder", lambda spark, purpose: str(tmp_path / purpose)
    )
    rows = collect_rows(training.predict_table_rows(spark, folder))
    messages = table(folder, "messages")
    expected_ids = [
        row["message_id"]
        for row in messages
        if row["label"] is None and is_complete(row)
    ]
    assert sorted(row["message_id"] for row in rows) == sorted(expected_ids)

    classes = read_json_file(tmp_path / "table-classifier/model/model.json")["classes"]
    nodes = {
        row["node"]: row
        for row in collect_rows(
            spark.read.parquet(f"{tmp_path}/table-classifier/model/parameters")
        )
    }
    expected = {}
    for row in collect_rows(spark.read.parquet(f"{tmp_path}/scored-table/predictions")):
        node = nodes[0]
        values = dict(zip(*row["features"].values()))
        while node["feature"] is not None:
            node = nodes[
                node["left"] + (values.get(node["feature"], 0) > node["threshold"])
            ]
        expected[row["message_id"]] = classes[np.argmax(node["counts"])]
    assert {row["message_id"]: row["predicted"] for row in rows} == expected and len(
        set(expected.values())
    ) > 1


def test_gaussian_joint_log_likelihood_includes_absent_terms(spark, odd_folder):
    rows = collect_rows(training.train_gaussian_classifier(spark, odd_folder))
    feature_entries = collect_rows(training.prepare_table_features(spark, odd_folder))
    row_index = {row["message_id"]: i for i, row in enumerate(rows)}
    feature_index = {
        name: j
        for j, name in enumerate(
            {(entry["kind"], entry["feature"]) for entry in feature_entries}
        )
    }
    features = np.zeros((len(row_index), len(feature_index)))
    for entry in feature_entries:
        features[
            row_index[entry["message_id"]],
            feature_index[entry["kind"], entry["feature"]],
        ] = entry["value"]
    labels = np.array([row["label"] for row in rows])
    is_train = np.array([row["split"] == "train" for row in rows])
    log_joint = {}
    for label in sorted(set(labels[is_train])):
        class_features = features[is_train & (labels == label)]
        variances = (
            class_features.var(axis=0) + 1e-9 * features[is_train].var(axis=0).max()
        )
        log_densities = (
            -(
                np.log(2 * np.pi * variances)
                + (features - class_features.mean(axis=0)) ** 2 / variances
            )
            / 2
        )
        log_joint[label] = np.log(
            len(class_features) / is_train.sum()
        ) + log_densities.sum(axis=1)
    assert (~is_train).sum() == -(-len(rows) // 5)
    for i, row in enumerate(rows):
        best_label = max(log_joint, key=lambda label: log_joint[label][i])
        expected = (
            (None, None)
            if is_train[i]
            else (best_label, pytest.approx(log_joint[best_label][i], rel=1e-9))
        )
        assert (row["predicted"], row["log_joint"]) == expected


def test_exported_splits_include_feature_names(spark, odd_folder):
    rows = {
        row["row_id"]: row
        for row in collect_rows(training.export_prepared_splits(spark, odd_folder))
    }
    reviews = [
        row
        for row in brute_force.load_rated_reviews(odd_folder)
        if row["anonymous"] is not None
    ]
    terms_by_id = {
        row["row_id"]: brute_force.terms(
            brute_force.tokenize_review(odd_folder, row["content"])
        )
        for row in reviews
    }
    assert rows.keys() == terms_by_id.keys()
    idf = brute_force.fit_idf(
        [
            terms
            for row_id, terms in terms_by_id.items()
            if rows[row_id]["split"] == "train"
        ]
    )
    for review in reviews:
        row, weights = rows[review["row_id"]], dict(
            sorted(
                brute_force.compute_tfidf(terms_by_id[review["row_id"]], idf).items()
            )
        )
        assert (row["label"], row["anonymous_code"]) == (
            LABELS[review["score"]],
            review["anonymous"],
        )
        assert row["terms"] == ",".join(weights)
        assert list(
            map(float, filter(None, row["weights"].split(",")))
        ) == pytest.approx(list(weights.values()))


def test_exports_round_trip_through_csv_with_predictions(spark, odd_folder):
    rows = collect_rows(training.predict_review_files(spark, odd_folder))
    train = brute_force.load_rated_reviews(odd_folder)
    train_features, export_features = brute_force.build_review_matrices(
        odd_folder, train, rows
    )
    expected = brute_force.predict_naive_bayes(
        train_features, [LABELS[row["score"]] for row in train], export_features
    )
    assert [row.pop("predicted") for row in rows] == expected
    assert all(row.pop("label") == LABELS.get(row["score"]) for row in rows)
    assert_same_rows(rows, collect_rows(columns.ingest_review_files(spark, odd_folder)))
