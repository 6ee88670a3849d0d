"""Edge-case rows added to the sample tables.

All data is synthetic, including the phone numbers, addresses, mis-decoded characters and
malformed files.
"""

import json
from datetime import UTC, datetime
from itertools import product
from math import inf, nan

FIRST_ID = 9_000_000_000_000
NOON = datetime(2025, 4, 1, 12, tzinfo=UTC)
MIDNIGHT = datetime(2025, 4, 1, 23, 59, 59, 999_999, tzinfo=UTC)

TEXTS = [
    None,
    "",
    " \t\r\n",
    "\x1c\x1f\x85\xa0\u2003",
    "NA",
    "None",
    "!!! ...",
    "😀😀",
    "me too",
    "the " * 80,
    "FREE!! Call 0800-123-4567 now, win £500",
    "Win $500 cash!!! $$ www.win.example/x bit.ly/x1",
    "café cafe\u0301 ﬁne ½ x² ＄5 ￡6 ￥7 ß ™ №",
    "mail me@x.example or HTTPS://a.example?c=1 @ a@ @b a@@ @@@",
    "a@b\x1fc www.x\x1cy http://\x85z",
    "u r gr8, c u 2 nite 4 sure?? thx u'r u_r pls!?!",
    "_a_ 12_3 a-b can't",
    "Cannot GONNA wanna gonnaa lemme, gimme gotta",
    "order 4412 of 12 at +44 (20) 7946 0958 or (1)2-3 4 5",
    "İstanbul ΟΔΟΣ Σ ǅ Ⅷ Ⓐ",
    "ür xür ²u u² u\u0301 𝐀free free𝐀 ASAP",
    "a٤ ٤٥٦٤٥٦\u2003٤٥٦٤ got å£5",
    'say "hi", then \\"bye\\" \\',
    " lead and trail ",
    "one\rtwo\r\nthree\n",
    "spam spam spam spam eggs spam spam",
    "x" * 30_000 + " winning ponies at the very end",
    "1" * 5_000,
]

PREPARED_TEXTS = [
    *TEXTS,
    "URL xURL URL_ URL,URL éURL URL² NUMBER-NUMBER PHONENUMBER 𝐀URL",
    "hi thi wa ha onli veri his",
    "skies dying ties died spied sky by cry generally hopefully geologi a11ed yyying",
]

CSV_FILES = [
    None,
    "",
    "\ufeff\r\n\n",
    "v1,v2",
    "\ufeffv1,v2\r\n\r\nham,a\r\n\nspam,b",
    '"v2","v1",v2\nfirst,ham,second\n',
    'v1,v2\nham,"two\n\nlines, ""quoted""\r\n"tail"x"\nspam,mid"quote\\\n',
    'v1,v2\nham,"NA"\n""\n \n,\nNone, NA\n',
    "v1,v2\nham,lone\rreturn\r\r\nham,ends\r",
    'v1,v2\nham,"never closed\nspam,b\n',
    'v1,v2\nham,"doubled at the end""',
    '"v1,v2\n',
    "v1,v2\nham,a,\n",
    "V1,v2\nham,a\n",
    "a,b\n1,2,3\n",
    'v1,v2\nham,"' + 'long ""field"",\n' * 20_000 + '"\n',
    "v1,v2\n" + "ham,\n" * 9 + "ham,a\n" * 991,
    "v1,v2\n" + "ham,\n" * 10 + "ham,a\n" * 990,
]


def _make_training_params(**models) -> str:
    return json.dumps({"model_training": models})


PARAMETER_FILES = [
    None,
    "",
    "{}",
    "[1, 2]",
    '{"a": 1} trailing',
    '{"a": 1}, 2] ',
    '{"a": NaN}',
    '{"x": 1e999, "model_training": {"svm": {"param_grid": {"C": [1, -1e999, 1e-999]}}}}',
    '{"x": 1e999, "x": "Infinity", "model_training": {"svm": {"param_grid": {"C": [1e999]}}}}',
    ' {"x/y~z": {"": [[], {}, {"k": [true, null, "\\u00e9", 12345678901234567890.5]}]}} ',
    '{"a": 1, "a": {"b": 2, "b": [3, [], {}]}, "A": null, "x/y~z": "\\u00e9\\n", "": false}',
    '{"model_training": []}',
    '{"model_training": {"svm": {"fixed_params": {}}, "svm": {"fixed_params": {"C": 1}}}}',
    '{"deep": ' + "[" * 150 + "1e3" + "]" * 150 + "}",
    _make_training_params(
        SVM={}, grid_search=1, logistic=None, svm={"fixed_params": ["C", "kernel"]}
    ),
    _make_training_params(
        svm={
            "fixed_params": {
                "C": None,
                "kernel": 1,
                "class_weight": 1,
                "random_state": "1",
            }
        }
    ),
    _make_training_params(
        svm={
            "fixed_params": {
                "C": 1,
                "kernel": 1,
                "class_weight": "",
                "random_state": 1.5,
            }
        }
    ),
    _make_training_params(
        svm={
            "param_grid": {"b": [1, 1, 2.5e-7, "None", None, True], "B": [[1], {}, "3"]}
        }
    ),
    _make_training_params(
        svm={"param_grid": {"a": [1], "b": 2}},
        logistic={"param_grid": {"a": [1], "b": "[1]"}},
    ),
    _make_training_params(
        svm={"param_grid": {"a": list(range(50)), "b": list(range(30))}}
    ),
]

# (label, prediction, score, margin) rows, keyed by model name.
PREDICTIONS = {
    "all tied": [(1, 1, 0.5, 1.0), (0, 1, 0.5, 1.0), (0, 1, 0.5, 1.0)],
    "only ham": [(0, 0, 0.1, -1.0), (0, 0, 0.2, -2.0)],
    "only spam": [(1, 1, 0.9, 1.0), (1, 0, 0.2, -2.0)],
    "SVM": [
        (1, 1, 1e9, 1000.01),
        (1, 1, 0.0, 1000.02),
        (0, 0, -0.0, 1000.0),
        (0, 0, -7.0, 999.99),
    ],
    "unusable": [
        (None, 1, 0.5, 1.0),
        (2, 1, 0.5, 1.0),
        (1, None, nan, nan),
        (0, 3, inf, -inf),
    ],
}

# Cross-validation fold scores for each candidate.
FOLD_SCORES = [
    [0.1, 0.2, 0.3, 0.4, 0.7],
    [0.7, 0.4, 0.3, 0.2, 0.1, 1.0],
    [0.9, 0.9, 0.9, 0.9],
    [0.9, 0.9, nan, None, inf],
    [-1.0] * 5,
]

METRIC_VALUES = [
    " 0.5 ",
    "\t1",
    "1\n",
    "1e999",
    "+.5e1",
    "5.",
    ".",
    "1d",
    "0x1p3",
    "١",
    "-0",
    None,
]

EDGE_CASE_ROWS = {
    "sms_raw": [
        *((FIRST_ID + i, ("ham", "spam")[i % 2], text) for i, text in enumerate(TEXTS)),
        *(
            (-i, label, "same")
            for i, label in enumerate([None, "", "😀", "～", "Ham"], 1)
        ),
    ],
    "sms_csv_files": [
        (FIRST_ID + i, "odd.csv", text) for i, text in enumerate(CSV_FILES)
    ],
    "sms_feed": [
        *(
            (FIRST_ID + i, FIRST_ID + i // 3, None, text, MIDNIGHT, NOON)
            for i, text in enumerate(TEXTS)
        ),
        *[(-1, -1, "spam", "no time", None, NOON)] * 3,
    ],
    "sms_prepared": [
        (FIRST_ID + i, name, i % 2, text, text)
        for i, (name, text) in enumerate(product(("train", "a b/c"), PREPARED_TEXTS))
    ],
    "feature_rows": [
        (FIRST_ID, "train", 0, []),
        (
            FIRST_ID + 1,
            "train",
            1,
            [{"idx": 3, "val": -9.0}, {"idx": 1000, "val": 12.0}],
        ),
        (FIRST_ID + 2, "test", 1, [{"idx": 3, "val": 50.0}, {"idx": 1010, "val": 1.0}]),
        (FIRST_ID + 3, "Train", 1, [{"idx": 4, "val": 1e9}]),
    ],
    "experiment_runs": [
        (FIRST_ID + i, NOON, text) for i, text in enumerate(PARAMETER_FILES)
    ],
    "cv_scores": [
        (
            FIRST_ID,
            "odd model",
            candidate,
            f'{{"fold": {fold}}}',
            fold,
            score,
            score,
            None,
        )
        for candidate, scores in enumerate(FOLD_SCORES)
        for fold, score in [*enumerate(scores), (0, scores[0])]
    ],
    "prediction_log": [
        (FIRST_ID, model, FIRST_ID + i, *row)
        for model, rows in PREDICTIONS.items()
        for i, row in [*enumerate(rows), (0, rows[0])]
    ],
    "metric_log": [
        *(
            (FIRST_ID + i, FIRST_ID + i, "svm/f1", 0, value, NOON)
            for i, value in enumerate(METRIC_VALUES)
        ),
        *(
            (-i, -1, name, 0, str(i), NOON)
            for i, name in enumerate(["/f1", "/f1", "f1", "a/"], start=1)
        ),
    ],
    "documents": [(FIRST_ID + i, text) for i, text in enumerate(TEXTS)],
    "labels": [(FIRST_ID + i, 0, (7, None, 0)[i % 3]) for i in range(len(TEXTS) + 3)],
}
