"""Sample tables extended with edge-case rows. All added texts, answers and files are synthetic."""

import datetime
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from moodmill.sources.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\n",
    " NaN ",
    "!!! 👍",
    "___ a_b good_app good app",
    "café cafe\N{COMBINING ACUTE ACCENT} CAFE ﬁlters ½ x² Ⅷ",
    "İstanbul ΟΔΟΣ ΚΑΛΟΣ straße",
    "see http://a.example/x?y=1 and xhttpy, @some_one @userhttp://z.example/q httр http",
    "I cannot, gonna wanna_be can.not 4gotta lemme²",
    "{review} {label} $1 \\1 \\ %s",
    "٣ stars १२३ a1b2c3 𝐁𝐨𝐥𝐝 𠀀𠀁 很好玩",
    "line one\r\nline two\N{LINE SEPARATOR}three\x85four\x1cfive",
    "good good good",
    "nice app nice app",
    " ".join(
        f"video {word} crashes update"
        for word in ["slow", "fun", "app", "friends", "ads"] * 60
    ),
]
HOT_KEY_TEXT = "Good app"
EDGE_CASE_EXPORTS = [
    "",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "reviewId,content,score",
    '\N{ZERO WIDTH NO-BREAK SPACE}"score", content ,,anonymous\r\n\r\n5.0,"a ""b"",\r\n\r\nc",x,TRUE\r\n-7\r\n,,,,\r\n',
    'content,score\n \n""\nN/A,4.5\n" nan ",1234567890\nNAN, 3 \nx,٣\ny,+2\nz,5.00\n"last",-0',
    'content,date\n"' + 'long ""quoted"", text\n' * 5_000 + '",None\n',
]
LATE_TIMESTAMP = datetime.datetime(2024, 3, 10, 2, 30)


def _make_reviews(first_id, n_hot_key_rows):
    scored_texts = [(text, score) for text in EDGE_CASE_TEXTS for score in (1, 3, 5, 5)]
    scored_texts += [(HOT_KEY_TEXT, i % 5 + 1) for i in range(n_hot_key_rows)] + [
        ("fine", 0),
        ("fine", None),
        ("fine", -1),
    ]
    return [
        {
            "row_id": first_id + i * 2**40,
            "review_id": f"gen_odd_{i}",
            "content": text,
            "score": score,
            "gender": [None, " male\t", "MALE", ""][i % 4],
            "location": ["😀", "\N{FULLWIDTH TILDE}", None][i % 3],
            "anonymous": [True, False, False, False, None][i % 5],
            "received_at": LATE_TIMESTAMP,
        }
        for i, (text, score) in enumerate(scored_texts)
    ]


def _make_calls(row_ids, answers):
    calls = [
        {
            "call_id": -i - 1,
            "run_id": i % 7 + 1,
            "row_id": row_id,
            "answered_at": LATE_TIMESTAMP,
            "answer": answer,
        }
        for i, (row_id, answer) in enumerate(
            (row_id, answer) for row_id in row_ids for answer in answers
        )
    ]
    return calls + calls[::3] + calls[:1] * 100


def _make_messages():
    weights = [math.nan, math.inf, -math.inf, -0.0, 0.0, None, 70.0, 70.0]
    return [
        {
            "message_id": -i - 1,
            "subject": EDGE_CASE_TEXTS[-i % len(EDGE_CASE_TEXTS)],
            "body": EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
            "channel": [None, "app", "nan"][i % 3],
            "device": " phone ",
            "age": 0,
            "weight": weights[i % len(weights)],
            "height": 0.0,
            "balance": -0.0,
            "form_version": 2,
            "verified": None if i % 11 == 0 else True,
            "label": ["spam", None, "normal", "normal", " spam"][i % 5],
        }
        for i in range(40)
    ]


def _make_specimens():
    lengths = [math.nan, math.inf, None, 1e6, -0.0] + [5.0] * 90
    return [
        {
            "specimen_id": -i - 1,
            "sepal_length": length,
            "sepal_width": 3.0,
            "petal_length": 0.0,
            "petal_width": -1.0,
            "species": "lone" if i == 10 else [None, "velmora", "brunessa"][i % 3],
        }
        for i, length in enumerate(lengths)
    ]


def _make_embeddings():
    vectors = [None, [], [1.0] * 63, [None] * 64, [math.nan] * 64, [0.0] * 64] + [
        [0.125] * 64
    ] * 40
    return [
        {
            "vec_id": -i - 1,
            "embedding": vector,
            "label": {5: 77, 6: 78, 7: 78, 8: None}.get(i, 1),
        }
        for i, vector in enumerate(vectors)
    ]


def write_edge_case_tables(source_dir, target_dir):
    first_id = -(2**46) - 1
    row_ids = [first_id + i * 2**40 for i in range(0, 70, 3)] + [987_654_321]
    edge_case_rows = {
        "reviews": _make_reviews(first_id, 300),
        "new_reviews": _make_reviews(first_id, 40),
        "synthetic_reviews": [
            row
            for row in _make_reviews(0, 10)
            if None not in (row["content"], row["score"])
        ],
        "review_files": [
            {"file_id": -i, "file_name": "x.csv", "body": body}
            for i, body in enumerate(EDGE_CASE_EXPORTS)
        ],
        "model_answers": _make_calls(
            row_ids,
            [None, "", " NEGATIVE, not positive\n", "Négatif", "neutral", None] * 3,
        ),
        "paraphrases": _make_calls(
            row_ids,
            ["Stock sentence.", None, " STOCK SENTENCE. ", "👎👎👎👎👎", "GOOD APP"],
        ),
        "messages": _make_messages(),
        "specimens": _make_specimens(),
        "embeddings": _make_embeddings(),
        "keyword_lists": [
            {"list_id": -i, "words": words}
            for i, words in enumerate(
                [None, [], ["video"], [None, "video", "video", " slow", "slow", "cafe"]]
            )
        ],
    }
    for table_name in SCHEMAS:
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = source_table.to_pylist() + edge_case_rows.get(table_name, [])
        random.Random(1).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)
