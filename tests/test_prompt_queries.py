"""Test prompt rendering, prompt-based classification and paraphrase acceptance against plain Python references."""

from collections import Counter
from itertools import cycle, islice

from moodmill.queries import answers_sql, augmentation, prompts
from tests import brute_force
from tests.brute_force import PROMPT_LABELS, trim
from tests.support import assert_same_rows, collect_rows, run_sql, table


def index_table_by_key(folder, table_name, key="row_id"):
    return {row[key]: row for row in table(folder, table_name)}


def test_few_shot_prompts_use_fixed_round_robin_examples(spark, folder):
    reviews, new_reviews, runs = (
        index_table_by_key(folder, "reviews"),
        index_table_by_key(folder, "new_reviews"),
        index_table_by_key(folder, "prompt_runs", "run_id"),
    )
    runs = {
        run_id: run
        for run_id, run in runs.items()
        if run["shots"] and run["task"] != "augment"
    }
    all_examples = sorted(
        collect_rows(prompts.pick_few_shot_examples(spark, folder)),
        key=lambda row: row["turn"],
    )
    all_prompts = collect_rows(prompts.render_few_shot_prompts(spark, folder))
    assert len(all_prompts) == len(runs) * sum(
        bool(trim(row["content"])) for row in new_reviews.values()
    )
    for run_id, run in runs.items():
        examples = {
            row["row_id"]: row for row in all_examples if row["run_id"] == run_id
        }
        expected_turns = list(
            enumerate(
                islice(cycle(["positive", "neutral", "negative"]), run["shots"]), 1
            )
        )
        assert [
            (row["turn"], row["label"]) for row in examples.values()
        ] == expected_turns
        for row_id, row in examples.items():
            assert (row["label"], row["content"]) == (
                PROMPT_LABELS[reviews[row_id]["score"]],
                trim(reviews[row_id]["content"]),
            )
            assert row["content"].lower() not in ("", "nan")
        run_prompts = [row for row in all_prompts if row["run_id"] == run_id]
        (example_row_ids,) = {row["example_row_ids"] for row in run_prompts}
        ordered_examples = [
            examples.pop(int(row_id)) for row_id in example_row_ids.split(",")
        ]
        formatted_examples = [
            f"Review: {row['content']}\nClassification: {row['label']}"
            for row in ordered_examples
        ]
        assert not examples
        for row in run_prompts:
            question = run["prompt_suffix"].replace(
                "{review}", trim(new_reviews[row["row_id"]]["content"])
            )
            assert row["prompt"] == "\n\n".join(
                [run["prompt_prefix"], *formatted_examples, question]
            )


def test_paraphrase_prompts_include_per_row_examples(spark, folder):
    rows = collect_rows(augmentation.render_paraphrase_prompts(spark, folder))
    reviews = index_table_by_key(folder, "reviews")
    runs = index_table_by_key(folder, "prompt_runs", "run_id")
    n_runs = sum(run["task"] == "augment" for run in runs.values())
    assert len(rows) == n_runs * sum(
        row["score"] in (1, 2, 3) for row in reviews.values()
    )
    assert len({row["example_places"] for row in rows}) == 1 + 12 + 24
    for row in rows:
        run, review = runs[row["run_id"]], reviews[row["row_id"]]
        positions = [
            int(position) for position in row["example_places"].split(",") if position
        ]
        assert (
            len(set(positions))
            == len(positions)
            == min(run["shots"], len(run["examples"]))
        )
        formatted_examples = (
            "Review: {original}\n New version: {paraphrase}\n\n".format(
                **run["examples"][position - 1]
            )
            for position in positions
        )
        template = run["prompt_suffix" if run["shots"] else "prompt_zero"]
        assert row["label"] == PROMPT_LABELS[review["score"]]
        instruction = template.replace("{label}", row["label"]).replace(
            "{review}", trim(review["content"])
        )
        assert (
            row["prompt"]
            == (run["prompt_prefix"] if run["shots"] else "")
            + "".join(formatted_examples)
            + instruction
        )


def test_only_dev_reviews_are_classified(spark, folder):
    rows = collect_rows(prompts.classify_dev_by_prompt(spark, folder))
    rated_reviews = brute_force.load_rated_reviews(folder, "new_reviews")
    split_by_row_id = {row["row_id"]: row["split"] for row in rows}
    split_sizes = Counter(
        (row["score"], split_by_row_id[row["row_id"]]) for row in rated_reviews
    )
    assert split_sizes == brute_force.compute_split_sizes(
        row["score"] for row in rated_reviews
    )
    parsed_answers = {
        (row["run_id"], row["row_id"]): row
        for row in run_sql(folder, answers_sql.PARSED_ANSWERS).to_pylist()
    }
    default_answer = {"raw_answer": None, "predicted": "neutral", "invalid": True}
    expected = []
    for run in table(folder, "prompt_runs"):
        for review in rated_reviews if run["task"] == "classify" else ():
            key = (run["run_id"], review["row_id"])
            split = split_by_row_id[review["row_id"]]
            answer = (
                parsed_answers.get(key, default_answer)
                if split == "dev"
                else dict.fromkeys(default_answer)
            )
            expected.append(
                {
                    "run_id": key[0],
                    "row_id": key[1],
                    "split": split,
                    "label": PROMPT_LABELS[review["score"]],
                }
                | answer
            )
    assert_same_rows(rows, expected)


def test_accepted_paraphrases_match_sequential_reference(spark, folder):
    reviews = index_table_by_key(folder, "reviews")
    candidates = brute_force.load_paraphrase_candidates(folder)
    row_ids = sorted(candidates.keys() & reviews.keys())
    outcomes = brute_force.accept_paraphrases_sequentially(
        (reviews[row_id]["content"], candidates[row_id]) for row_id in row_ids
    )
    expected = [
        {"row_id": row_id, "attempt": attempt, "accepted_text": text}
        for row_id, (attempt, text) in zip(row_ids, outcomes)
    ]
    assert_same_rows(
        collect_rows(augmentation.accept_paraphrases(spark, folder)), expected
    )
