"""Naive single-machine reference implementations used to verify the library's results."""

import itertools
import json
import re

import numpy as np

NA_VALUES = {
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "None",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}


def _parse_csv_rows(text):
    """Parse CSV text into rows one character at a time. Return None on an unterminated quote."""
    rows, fields, field, state = [], [], "", "start"
    for char in [*re.findall(r"\r\n|.", text.removeprefix("\ufeff"), re.DOTALL), "\n"]:
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char in ("\n", "\r\n"):
            if fields or state != "start":
                rows.append([*fields, field])
            fields, field, state = [], "", "start"
        else:
            field, state = field + char, "plain"
    return None if state == "quoted" else rows


def read_csv(text):
    """Return the parse status and (target, message) pairs of a CSV file."""
    rows = _parse_csv_rows(text or "")
    if rows == []:
        return "empty", []
    if rows is None or max(map(len, rows)) > len(rows[0]):
        return "malformed", []
    if not {"v1", "v2"} <= set(rows[0]):
        return "missing_columns", []
    records = [
        dict(enumerate(None if cell in NA_VALUES else cell for cell in row))
        for row in rows[1:]
    ]
    pairs = [
        (row.get(rows[0].index("v1")), row.get(rows[0].index("v2"))) for row in records
    ]
    return "ok" if pairs else "no_records", pairs


def parse_json_object(text):
    try:
        document = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def get_section(document, *path):
    """Return the nested dict at the given key path, or an empty dict if there is none."""
    for key in path:
        document = document.get(key) if isinstance(document, dict) else None
    return document if isinstance(document, dict) else {}


def to_typed_value(value, container_type):
    if isinstance(value, bool):
        return "boolean", None, str(value).lower()
    if isinstance(value, int | float):
        return "number", float(value), None
    if isinstance(value, str):
        return "string", None, value
    return "null" if value is None else container_type, None, None


def flatten_json(value, pointer=""):
    if not isinstance(value, dict | list) or not value:
        return [(pointer, *to_typed_value(value, "empty"))]
    escapes = str.maketrans({"~": "~0", "/": "~1"})
    keys = value if isinstance(value, dict) else range(len(value))
    children = (
        flatten_json(value[key], f"{pointer}/{str(key).translate(escapes)}")
        for key in keys
    )
    return list(itertools.chain(*children))


def grid_rows(grid):
    if not all(isinstance(values, list) for values in grid.values()):
        return []
    names = sorted(grid)
    return [
        (candidate_idx, name, *to_typed_value(value, "other"))
        for candidate_idx, values in enumerate(
            itertools.product(*(grid[name] for name in names))
        )
        for name, value in zip(names, values)
    ]


def engineered_features(cleaned, processed, stemmed_stop_words):
    cleaned = cleaned or ""
    processed = processed or ""
    words = processed.split()
    tokens = re.findall(r"\w+", processed)

    def safe_divide(numerator, denominator):
        return numerator / denominator if denominator else 0.0

    return (
        len(cleaned),
        len(words),
        safe_divide(len(cleaned), len(words)),
        *map(tokens.count, ("PHONENUM", "URL", "EMAIL", "CURRENCY", "NUMBER")),
        safe_divide(
            len([word for word in words if word in stemmed_stop_words]), len(words)
        ),
        safe_divide(len(set(words)), len(words)),
        int("!" in cleaned),
        safe_divide(sum(map(str.isupper, cleaned)), len(cleaned)),
    )


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def f1(labels, predictions):
    return 2 * np.dot(labels, predictions) / (np.sum(labels) + np.sum(predictions))


def balanced_weights(labels):
    return (len(labels) / (2 * np.bincount(labels)))[labels]


def add_intercept_column(features):
    return np.column_stack([features, np.ones(len(features))])


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def logistic_objective(features, targets, weights, coef, l1=0.0, l2=1.0):
    margins = add_intercept_column(features) @ coef
    loss = weights @ (np.logaddexp(0, margins) - targets * margins)
    return loss + l1 * np.abs(coef[:-1]).sum() + l2 / 2 * coef[:-1] @ coef[:-1]


def fit_logistic(features, targets, weights, l2=1.0):
    """Fit logistic regression by Newton's method. Return the coefficients, intercept last."""
    X = add_intercept_column(features)
    penalty = np.append(np.full(features.shape[1], l2), 0)
    coef = np.zeros(X.shape[1])

    def objective(candidate):
        return logistic_objective(features, targets, weights, candidate, l2=l2)

    for _ in range(100):
        p = sigmoid(X @ coef)
        hessian = (X.T * (weights * p * (1 - p))) @ X + np.diag(penalty)
        step = np.linalg.solve(
            hessian, X.T @ (weights * (p - targets)) + penalty * coef
        )
        while objective(coef - step) > objective(coef) + 1e-9:
            step /= 2
        coef -= step
        if np.abs(step).max() < 1e-9:
            break
    return coef


def fit_elastic_net(features, labels, weights, l1, l2):
    """Fit elastic net logistic regression by accelerated proximal gradient descent.

    Return the coefficients, intercept last.
    """
    X = add_intercept_column(features)
    is_penalised = np.append(np.ones(features.shape[1]), 0)
    step_size = 4 / np.linalg.norm(X * np.sqrt(weights)[:, None], 2) ** 2
    coef = lookahead = np.zeros(X.shape[1])
    for iteration in range(3000):
        updated = lookahead - step_size * X.T @ (
            weights * (sigmoid(X @ lookahead) - labels)
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1 * is_penalised, 0
        )
        prev_coef = coef
        coef = thresholded / (1 + step_size * l2 * is_penalised)
        lookahead = coef + iteration / (iteration + 3) * (coef - prev_coef)
    return coef


def fit_kernel_machine(kernel, labels, bounds):
    """Fit a kernel SVM by SMO and return the signed dual coefficients and the dual objective.

    The dual objective is a lower bound on the primal objective.
    """
    signs = 2.0 * labels - 1
    lower = np.minimum(signs * bounds, 0)
    upper = np.maximum(signs * bounds, 0)
    dual_coef = np.zeros(len(labels))
    gradient = signs.copy()
    while True:
        i = np.where(dual_coef < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return dual_coef, signs @ dual_coef - dual_coef @ kernel @ dual_coef / 2
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        max_step = min(upper[i] - dual_coef[i], dual_coef[j] - lower[j])
        step = min(max_step, (gradient[i] - gradient[j]) / curvature)
        dual_coef[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])


def fit_platt_scaling(labels, margins):
    labels = np.asarray(labels)
    margins = np.asarray(margins)
    n_spam = int(labels.sum())
    n_ham = int((1 - labels).sum())
    if not n_spam or not n_ham or np.ptp(margins) == 0:
        return n_spam, n_ham, None, None
    targets = np.where(labels == 1, (n_spam + 1) / (n_spam + 2), 1 / (n_ham + 2))
    centred = (margins - margins.mean())[:, None]
    slope, intercept = fit_logistic(centred, targets, np.ones(len(labels)), l2=0)
    return n_spam, n_ham, float(-slope), float(slope * margins.mean() - intercept)
