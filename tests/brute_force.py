"""Plain Python and NumPy reference implementations, written for clarity, used to verify the Spark code."""

import json
import re
from collections import Counter
from collections.abc import Collection, Sequence
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def normalize_whitespace(text: str) -> str:
    text = text.lower()
    for pattern in (r"http\S+", r"@\w+", r"[^a-z\s]"):
        text = re.sub(pattern, "", text, flags=re.ASCII)
    return re.sub(r"\s+", " ", text, flags=re.ASCII)


def terms(
    text: str | None, stop_words: Collection[str] = (), word_pairs: bool = False
) -> list[str]:
    if text is None or (cleaned := normalize_whitespace(text)) == " ":
        return []
    words = [word for word in cleaned.rstrip(" ").split(" ") if word not in stop_words]
    return words + [" ".join(bigram) for bigram in zip(words, words[1:]) if word_pairs]


class JsonNumber:
    """A JSON number that preserves its original literal text."""

    def __init__(self, literal: str):
        self.spelling = literal
        self.value = (
            int(literal) if re.fullmatch("-?[0-9]+", literal) else float(literal)
        )


def json_object(payload: bytes | str | None) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = payload.decode() if isinstance(payload, bytes) else payload
        value = json.loads(
            text,
            parse_constant=reject_constant,
            parse_float=JsonNumber,
            parse_int=JsonNumber,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def json_text(value) -> str:
    if isinstance(value, JsonNumber):
        return value.spelling
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(key)}:{json_text(item)}" for key, item in value.items()
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json_text(value)


def as_number(value) -> int | float | None:
    return value.value if isinstance(value, JsonNumber) else None


def is_int64(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def decode_message(payload: bytes | None) -> tuple:
    if (event := json_object(payload)) is None:
        return "malformed", None, None, None
    text = as_text(event.get("text"))
    timestamp = as_number(event.get("timestamp"))
    status = "no_text" if text is None else "ok"
    return (
        status,
        as_text(event.get("tweetId")),
        text,
        timestamp if is_int64(timestamp) else None,
    )


def decode_score(payload: bytes | None) -> tuple:
    event = json_object(payload)
    if event is None or not isinstance(event.get("score"), JsonNumber | None):
        return "malformed", None, None, None
    raw_id = as_text(event.get("tweetId")) or ""
    label = as_text(event.get("sentiment"))
    msg_id = (
        int(raw_id)
        if re.fullmatch(r"[+-]?[0-9]+", raw_id) and is_int64(int(raw_id))
        else None
    )
    label = "UNKNOWN" if label is None else label.strip("".join(map(chr, range(33))))
    label = "NEUTRAL" if label in ("Irrelevant", "irrelevant") else label.upper()
    return (
        "bad_id" if msg_id is None else "ok",
        msg_id,
        label,
        float(as_number(event.get("score")) or 0),
    )


def count_score_rejections(data_dir: str) -> Counter:
    """Count the score records that cannot be applied to the stored messages, grouped by rejection reason."""
    stored_ids = {message["id"] for message in read_table(data_dir, "stored_messages")}
    decoded = [
        decode_score(record["payload"])
        for record in read_table(data_dir, "score_events")
    ]
    return Counter(
        "unknown_id" if status == "ok" else status
        for status, msg_id, *_ in decoded
        if msg_id not in stored_ids
    )


def validate_submission(body: str | None) -> tuple:
    request = json_object(body)
    if request is None or any(
        isinstance(request.get(field), dict | list) for field in ("text", "source")
    ):
        return "malformed", None, None
    text = as_text(request.get("text")) or ""
    if all(char.isspace() and char not in "\x85\xa0\u2007\u202f" for char in text):
        return "blank", None, None
    return "accepted", text, as_text(request.get("source", "api"))


def parse_stored_score(document: str | None) -> tuple:
    fields = json_object(document) or {}
    label = fields.get("sentiment")
    score = as_number(fields.get("score"))
    return label if isinstance(label, str) else None, (
        None if score is None else float(score)
    )


def read_prepared_posts(data_dir: str, name: str) -> list[dict]:
    posts = [
        post
        for post in read_table(data_dir, name)
        if post["text"] and post["sentiment"]
    ]
    return [
        post
        | {
            "target": {"Irrelevant": "Neutral"}.get(
                post["sentiment"], post["sentiment"]
            )
        }
        for post in posts
    ]


def weighted_f1(targets: Sequence[str], predictions: Sequence[str]) -> float:
    support = Counter(targets)
    predicted = Counter(predictions)
    correct = Counter(
        target
        for target, prediction in zip(targets, predictions)
        if target == prediction
    )
    return sum(
        n * 2 * correct[label] / (n + predicted[label]) for label, n in support.items()
    ) / len(targets)


class ReferenceLogisticRegression:
    """Multinomial logistic regression on dense TF-IDF features, with a slow solver run long enough to converge."""

    def __init__(
        self,
        posts: list[dict],
        stop_words: Collection[str],
        size: int = 5000,
        word_pairs: bool = False,
    ):
        self._terms = lambda text: terms(text, stop_words, word_pairs)
        documents = [self._terms(post["text"]) for post in posts]
        term_freq = Counter(term for document in documents for term in document)
        doc_freq = Counter(term for document in documents for term in set(document))
        ranked = sorted(
            (term for term in term_freq if doc_freq[term] >= 5),
            key=lambda term: (-term_freq[term], term),
        )
        self.vocabulary = {term: index for index, term in enumerate(ranked[:size])}
        self._idf = np.log(
            [(len(posts) + 1) / (doc_freq[term] + 1) for term in self.vocabulary]
        )
        label_counts = Counter(post["target"] for post in posts)
        self.labels = sorted(
            label_counts, key=lambda label: (-label_counts[label], label)
        )
        self._x = self.features(posts)
        self._y = np.eye(len(self.labels))[
            [self.labels.index(post["target"]) for post in posts]
        ]
        self._deviation = self._x.std(axis=0, ddof=1)

    def features(self, posts: list[dict]) -> np.ndarray:
        counts = np.zeros((len(posts), len(self.vocabulary)))
        for row, post in enumerate(posts):
            for term in filter(self.vocabulary.__contains__, self._terms(post["text"])):
                counts[row, self.vocabulary[term]] += 1
        return counts * self._idf

    def objective(
        self,
        weights: np.ndarray,
        intercepts: np.ndarray,
        strength: float,
        l1_ratio: float = 0.0,
    ) -> float:
        margins = self._x @ weights + intercepts
        loss = np.mean(
            np.logaddexp.reduce(margins, axis=1) - (margins * self._y).sum(axis=1)
        )
        scaled = weights * self._deviation[:, None]
        return loss + strength * (
            l1_ratio * np.abs(scaled).sum()
            + (1 - l1_ratio) / 2 * np.square(scaled).sum()
        )

    def solve(
        self, strength: float, l1_ratio: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit on standardised features using accelerated proximal gradient descent with backtracking line search."""
        mean = self._x.mean(axis=0)
        x = np.column_stack(
            [(self._x - mean) / self._deviation, np.ones(len(self._x))]
        ).astype(np.float32)

        def loss(margins: np.ndarray) -> float:
            return np.mean(
                np.logaddexp.reduce(margins, axis=1) - (margins * self._y).sum(axis=1)
            )

        params = lookahead = np.zeros((x.shape[1], len(self.labels)), np.float32)
        step = 4.0
        for iteration in range(300):
            margins = x @ lookahead
            residuals = (
                np.exp(margins - np.logaddexp.reduce(margins, axis=1, keepdims=True))
                - self._y
            )
            gradient = x.T @ residuals.astype(np.float32) / len(x)
            while True:
                candidate = lookahead - step * gradient
                thresholded = np.maximum(
                    np.abs(candidate[:-1]) - step * strength * l1_ratio, 0
                )
                candidate[:-1] = (
                    np.sign(candidate[:-1])
                    * thresholded
                    / (1 + step * strength * (1 - l1_ratio))
                )
                delta = candidate - lookahead
                upper_bound = (
                    loss(margins)
                    + (gradient * delta).sum()
                    + np.square(delta).sum() / (2 * step)
                )
                if loss(x @ candidate) <= upper_bound + 1e-6:
                    break
                step /= 2
            params, lookahead = candidate, candidate + iteration / (iteration + 3) * (
                candidate - params
            )
        weights = params[:-1] / self._deviation[:, None]
        return weights, params[-1] - mean @ weights

    def quality(self, posts: list[dict], strength: float) -> tuple[int, float, float]:
        """Return the number of posts with a known label, and the fitted model's accuracy and weighted F1 on them."""
        posts = [post for post in posts if post["target"] in self.labels]
        weights, intercepts = self.solve(strength)
        predictions = [
            self.labels[index]
            for index in (self.features(posts) @ weights + intercepts).argmax(axis=1)
        ]
        targets = [post["target"] for post in posts]
        return (
            len(posts),
            float(np.mean(np.equal(targets, predictions))),
            weighted_f1(targets, predictions),
        )
