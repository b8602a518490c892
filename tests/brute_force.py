"""Row-by-row reference implementations in plain Python, used to verify the library's results on small tables."""

import csv
import io
import math
import unicodedata
from collections import Counter
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import regex

from moodmill.functions.stemming import porter_stem
from tests.support import table

LABELS = {1: "negativo", 2: "negativo", 3: "neutro", 4: "positivo", 5: "positivo"}
PROMPT_LABELS = {
    1: "negative",
    2: "negative",
    3: "neutral",
    4: "positive",
    5: "positive",
}
MEASUREMENT_COLUMNS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"


def trim(text):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text or "")


def is_finite(value):
    return value is not None and math.isfinite(value)


def load_rated_reviews(folder, table_name="reviews"):
    return [row for row in table(folder, table_name) if row["score"] in LABELS]


def load_complete_specimens(folder):
    """Return {specimen_id: (species, vector)} for specimens whose measurements are all finite."""
    rows = [
        row
        for row in table(folder, "specimens")
        if all(is_finite(row[name]) for name in MEASUREMENT_COLUMNS)
    ]
    return {
        row["specimen_id"]: (
            row["species"],
            np.array([row[name] for name in MEASUREMENT_COLUMNS]),
        )
        for row in rows
    }


@cache
def _load_stop_words_and_lemmas(folder):
    stop_words = {row["word"] for row in table(folder, "stop_words")}
    return stop_words, {row["form"]: row["lemma"] for row in table(folder, "lemmas")}


def split_words(text):
    return regex.findall(f"{WORD_CHAR_PATTERN}+", (text or "").lower())


def tokenize_review(folder, text, word_form="lem"):
    if word_form == "none":
        return split_words(text)
    stop_words, lemmas = _load_stop_words_and_lemmas(folder)
    text = (text or "").lower()
    for pattern in (
        r"http\P{White_Space}+",
        f"@{WORD_CHAR_PATTERN}+",
        r"\p{Nd}",
        r"[^\p{L}\p{N}_\p{White_Space}]",
    ):
        text = regex.sub(pattern, "", text)
    words = []
    for word in text.split():
        words += (
            [word[:3], word[3:]]
            if word in ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")
            else [word]
        )
    filtered_words = [
        word for word in words if word.isalpha() and word not in stop_words
    ]
    return [
        porter_stem(word) if word_form == "stem" else lemmas.get(word, word)
        for word in filtered_words
    ]


def tokenize_message(folder, *texts):
    words = split_words(" ".join(text or "" for text in texts))
    return [
        porter_stem(word)
        for word in words
        if word not in _load_stop_words_and_lemmas(folder)[0]
    ]


def terms(tokens, pairs=True):
    words = [token for token in tokens if len(token) > 1]
    return words + [" ".join(bigram) for bigram in pairwise(words) if pairs]


def fit_idf(documents, pruned=True):
    """Return {term: idf} in code point order, given each document as a list of terms."""
    doc_freq = Counter(term for document in documents for term in set(document))
    term_counts = Counter(term for document in documents for term in document)
    vocabulary = list(doc_freq)
    if pruned:
        vocabulary = [
            term
            for term in doc_freq
            if doc_freq[term] >= 3 and 10 * doc_freq[term] <= 9 * len(documents)
        ]
        vocabulary = sorted(vocabulary, key=lambda term: (-term_counts[term], term))[
            :10_000
        ]
    return {
        term: math.log((1 + len(documents)) / (1 + doc_freq[term])) + 1
        for term in sorted(vocabulary)
    }


def compute_tfidf(document, idf, sublinear=True):
    counts = Counter(term for term in document if term in idf)
    weights = {
        term: (1 + math.log(count) if sublinear else count) * idf[term]
        for term, count in counts.items()
    }
    norm = math.hypot(*weights.values())
    return {term: weight / norm for term, weight in weights.items()}


def to_dense_matrix(vectors, columns):
    column_index = {name: index for index, name in enumerate(columns)}
    dense = np.zeros((len(vectors), len(column_index)))
    for row, vector in zip(dense, vectors):
        for name in vector.keys() & column_index.keys():
            row[column_index[name]] = vector[name]
    return dense


def build_review_matrices(folder, train, test=(), word_form="lem", counts=False):
    """Return term weight matrices for the `train` and `test` reviews, using the vocabulary fitted on `train`."""
    splits = [
        [terms(tokenize_review(folder, row["content"], word_form)) for row in rows]
        for rows in (train, test)
    ]
    idf = fit_idf(splits[0])
    return [
        to_dense_matrix(
            [Counter(doc) if counts else compute_tfidf(doc, idf) for doc in split], idf
        )
        for split in splits
    ]


def predict_naive_bayes(x_train, labels, x_test, alpha=1.0, fit_prior=True):
    classes, labels = sorted(set(labels)), np.array(labels)
    smoothed_counts = np.array(
        [x_train[labels == label].sum(axis=0) + alpha for label in classes]
    )
    log_priors = np.log(
        [np.mean(labels == label) if fit_prior else 1.0 for label in classes]
    )
    scores = (
        x_test @ np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).T
        + log_priors
    )
    return [classes[index] for index in scores.argmax(axis=1)]


def macro_f1(y_true, y_pred):
    true_positives = Counter(
        label for label, prediction in zip(y_true, y_pred) if label == prediction
    )
    totals = Counter(y_true) + Counter(y_pred)
    return float(
        np.mean([2 * true_positives[label] / total for label, total in totals.items()])
    )


def find_nearest_neighbours(query, ids, vectors, k, p=2):
    """Return the k nearest neighbours of `query` in `vectors` as (distance, id) pairs."""
    distances = np.round(
        (np.abs(np.asarray(vectors) - query) ** p).sum(axis=1) ** (1 / p), 9
    )
    return sorted(zip(distances.tolist(), ids))[:k]


def most_common_label(labels):
    counts = Counter(labels)
    return min(counts, key=lambda label: (-counts[label], label))


@cache
def topic_documents(folder, with_phrases=False):
    """Return the tokenized reviews for topic modelling as {sentiment: {row_id: tokens}}."""
    stop_words, lemmas = _load_stop_words_and_lemmas(folder)
    documents = {"negativo": {}, "positivo": {}}
    for row in load_rated_reviews(folder):
        if row["score"] != 3 and trim(row["content"]):
            words = split_words(
                regex.sub(r"\p{M}", "", unicodedata.normalize("NFKD", row["content"]))
            )
            tokens = [
                lemmas.get(word, word)
                for word in words
                if word not in stop_words and word.strip("_")
            ]
            documents[LABELS[row["score"]]][row["row_id"]] = tokens
    for sentiment_docs in documents.values():
        for _ in range(3 if with_phrases else 0):
            phrases = score_bigrams(sentiment_docs.values())
            for tokens in sentiment_docs.values():
                i, end = 0, len(tokens) - 1
                while i < end:
                    is_phrase = (tokens[i], tokens[i + 1]) in phrases
                    tokens += [f"{tokens[i]}_{tokens[i + 1]}"] * is_phrase
                    i += 1 + is_phrase
    return documents


def score_bigrams(documents):
    """Return {(first, second): (count, score)} for bigrams that score above the phrase threshold."""
    bigrams = [bigram for tokens in documents for bigram in pairwise(tokens)]
    counts = Counter(token for tokens in documents for token in tokens) + Counter(
        map("_".join, bigrams)
    )
    scores = {
        (a, b): (counts[f"{a}_{b}"] - 20) * len(counts) / (counts[a] * counts[b])
        for a, b in bigrams
    }
    return {
        bigram: (counts["_".join(bigram)], score)
        for bigram, score in scores.items()
        if score > 10
    }


def fit_topic_idf(documents):
    doc_freq = Counter(token for tokens in documents for token in set(tokens))
    return {
        term: math.log2(len(documents) / n)
        for term, n in sorted(doc_freq.items())
        if 2 <= n <= len(documents) // 2
    }


class Coherence:
    def __init__(self, documents):
        documents = list(documents)
        windows = [
            doc[start : start + 110]
            for doc in documents
            for start in range(max(len(doc) - 109, 1))
        ]
        self.n_documents, self.in_documents = len(documents), self._places(documents)
        self.n_windows, self.in_windows = len(windows), self._places(windows)

    @staticmethod
    def _places(token_lists):
        inverted_index = {}
        for i, tokens in enumerate(token_lists):
            for token in tokens:
                inverted_index.setdefault(token, set()).add(i)
        return inverted_index

    def u_mass(self, words):
        postings, n = self.in_documents, self.n_documents
        log_probs = [
            math.log(
                (len(postings[a] & postings[b]) / n + 1e-12) / (len(postings[a]) / n)
            )
            for a, b in combinations(words, 2)
        ]
        return float(np.mean(log_probs)) if log_probs else None

    def c_v(self, words):
        if len(words) < 2:
            return None
        postings = self.in_windows
        probs = (
            np.array([[len(postings[a] & postings[b]) for b in words] for a in words])
            / self.n_windows
        )
        npmi = np.log(
            (probs + 1e-12) / np.outer(probs.diagonal(), probs.diagonal())
        ) / -np.log(probs + 1e-12)
        topic_vector = npmi.sum(axis=0)
        return float(
            np.mean(
                npmi
                @ topic_vector
                / np.linalg.norm(npmi, axis=1)
                / np.linalg.norm(topic_vector)
            )
        )


def parse_export(body):
    """Parse a CSV export and return the cleaned records and the number of rejected records."""
    csv.field_size_limit(2**30)
    lines = io.StringIO(body.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline="")
    header, *records = [fields for fields in csv.reader(lines) if fields] or [[]]
    aliases = {"reviewId": "review_id", "date": "review_date"}
    reviews = []
    for fields in records:
        if len(fields) <= len(header):
            values = {
                aliases.get(trim(name), trim(name)): trim(value)
                for name, value in zip(header, fields)
            }
            review = {}
            for name in (
                "review_id",
                "content",
                "score",
                "gender",
                "location",
                "review_date",
                "anonymous",
            ):
                value = values.get(name, "")
                review[name] = (
                    None
                    if value
                    in (
                        "",
                        "NA",
                        "N/A",
                        "n/a",
                        "NaN",
                        "nan",
                        "NULL",
                        "null",
                        "None",
                    )
                    else value
                )
            score_match = regex.fullmatch(
                r"(-?[0-9]{1,9})(\.0)?", review["score"] or ""
            )
            is_anonymous = {"true": True, "false": False}.get(
                (review["anonymous"] or "").lower()
            )
            reviews.append(
                review
                | {
                    "score": score_match and int(score_match[1]),
                    "anonymous": is_anonymous,
                }
            )
    return reviews, len(records) - len(reviews)


def load_paraphrase_candidates(folder):
    """Return {row_id: answers} from the first three paraphrase calls for each review."""
    calls = {}
    for call in table(folder, "paraphrases"):
        calls.setdefault(call["row_id"], {})[call["call_id"]] = call["answer"]
    return {
        row_id: [answers[call_id] for call_id in sorted(answers)[:3]]
        for row_id, answers in calls.items()
    }


def accept_paraphrases_sequentially(slots):
    """Return the accepted (attempt, text) for each (source text, answers) pair, or (None, None) if there is none."""
    seen, results = set(), []
    for source, answers in slots:
        candidates = [
            (attempt, trim(answer)) for attempt, answer in enumerate(answers, 1)
        ]
        valid = [
            (attempt, text)
            for attempt, text in candidates
            if len(text) > 5 and text.lower() != trim(source).lower()
        ]
        attempt, text = next(
            ((attempt, text) for attempt, text in valid if text.lower() not in seen),
            (None, None),
        )
        seen.add(text and text.lower())
        results.append((attempt, text))
    return results


def compute_split_sizes(scores):
    """Return {(score, split): row count} for a stratified 70/15/15 split."""
    remaining, sizes = Counter(scores), Counter()
    for split, numerator, denominator in (
        ("test", 3, 20),
        ("dev", 3, 17),
        ("train", 1, 1),
    ):
        n_remaining = remaining.total()
        split_size = -(-numerator * n_remaining // denominator)
        quotas = Counter(
            {
                score: split_size * count // n_remaining
                for score, count in remaining.items()
            }
        )
        by_remainder = sorted(
            remaining,
            key=lambda score: (-(split_size * remaining[score] % n_remaining), score),
        )
        quotas.update(by_remainder[: split_size - quotas.total()])
        sizes.update({(score, split): count for score, count in quotas.items()})
        remaining -= quotas
    return sizes


def logistic_objective(features, y_true, weights, bias, C, l1_ratio):
    """Return a model's elastic-net objective and a lower bound on its minimum from the dual problem."""
    exp_logits = np.exp(features @ weights.T + bias)
    probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    penalty = l1_ratio * np.abs(weights).sum() + (1 - l1_ratio) / 2 * (weights**2).sum()
    objective = -C * np.log(probs[y_true]).sum() + penalty
    for _ in range(200):
        probs *= y_true.sum(axis=0) / probs.sum(axis=0)
        probs /= probs.sum(axis=1, keepdims=True)
    excess = np.maximum(np.abs(C * (y_true - probs).T @ features) - l1_ratio, 0)
    return objective, -C * (probs * np.log(probs)).sum() - (excess**2).sum() / (
        2 * (1 - l1_ratio)
    )
