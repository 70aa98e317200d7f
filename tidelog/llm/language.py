"""Language of texts by a small byte convolutional network.

Every text is read as windows of bytes. Filters of several widths slide over a
window, the strongest response of each is kept, and a softmax over them gives
the languages' probabilities; those of a text are the mean over its windows.
The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidelog.session import ship_package

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Training windows for each language, at most about so many.
SAMPLE = 2000
EPOCHS = 6
BATCH = 64
#: Windows scored at a time.
AT_ONCE = 512


class ByteNetwork:
    """Filters of ``WIDTHS`` over embedded bytes, max pooling and softmax."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING))}
        for w in WIDTHS:
            self.weights[f"filter{w}"] = rng.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS))
        pooled = FILTERS * len(WIDTHS)
        self.weights["bias"] = np.zeros(pooled)
        self.weights["out"] = rng.normal(0, pooled**-0.5, (pooled, len(languages)))
        self.weights["prior"] = np.zeros(len(languages))

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Adam on the cross entropy of ``labels``, in random batches."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps = 0
        for epoch in range(EPOCHS):
            rate = 0.01 * (1 - epoch / EPOCHS)
            order = rng.permutation(len(windows))
            for at in range(0, len(order), BATCH):
                chosen = order[at : at + BATCH]
                steps += 1
                for k, slope in self._slopes(windows[chosen], labels[chosen]).items():
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope**2 - second[k])
                    step = first[k] / (1 - 0.9**steps) / (np.sqrt(second[k] / (1 - 0.999**steps)) + 1e-8)
                    self.weights[k] -= rate * step

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, count = self.weights, len(windows)
        embedded = w["bytes"][windows]
        pooled, places = [], []
        for width in WIDTHS:
            seen = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1).transpose(0, 1, 3, 2)
            responses = seen.reshape(count, -1, width * EMBEDDING) @ w[f"filter{width}"]
            places.append(responses.argmax(axis=1))
            pooled.append(np.take_along_axis(responses, places[-1][:, None], 1)[:, 0])
        hidden = np.maximum(np.concatenate(pooled, axis=1) + w["bias"], 0)
        error = _softmax(hidden @ w["out"] + w["prior"])
        error[np.arange(count), labels] -= 1
        error /= count
        back = (error @ w["out"].T) * (hidden > 0)
        slopes = {"out": hidden.T @ error, "prior": error.sum(0), "bias": back.sum(0), "bytes": np.zeros_like(w["bytes"])}
        for k, width in enumerate(WIDTHS):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            # only the strongest place of each filter counts
            at = places[k][:, :, None] + np.arange(width)
            chosen = windows[np.arange(count)[:, None, None], at]
            slopes[f"filter{width}"] = np.einsum("nf,nfwe->wef", own, w["bytes"][chosen]).reshape(-1, FILTERS)
            taps = w[f"filter{width}"].reshape(width, EMBEDDING, FILTERS)
            np.add.at(slopes["bytes"], chosen, np.einsum("nf,wef->nfwe", own, taps))
        return slopes

    def compile(self) -> None:
        """Responses of the filters to single bytes and pairs, for ``score``."""
        single = {
            w: np.einsum("be,wef->wbf", self.weights["bytes"], self.weights[f"filter{w}"].reshape(w, EMBEDDING, FILTERS))
            for w in WIDTHS
        }
        self.taps = {}
        for w, taps in single.items():
            taps = taps.astype(np.float32)
            pairs = [(taps[i + 1][:, None] + taps[i][None]).reshape(-1, FILTERS) for i in range(0, w - 1, 2)]
            self.taps[w] = pairs, taps[-1] if w % 2 else None

    def score(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for windows of bytes."""
        pairs = windows[:, :-1] + (windows[:, 1:].astype(np.uint16) << 8)
        pooled = []
        for width, (double, last) in self.taps.items():
            n = windows.shape[1] - width + 1
            responses = double[0][pairs[:, :n]]
            for i, table in enumerate(double[1:], 1):
                responses += table[pairs[:, 2 * i : 2 * i + n]]
            if last is not None:
                responses += last[windows[:, width - 1 :]]
            pooled.append(responses.max(axis=1))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.weights["bias"], 0)
        return _softmax(hidden @ self.weights["out"] + self.weights["prior"])

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its probability, over all its windows.
        The last window of a text is padded with zeros and counts for less."""
        total = np.zeros((len(texts), len(self.languages)))
        waiting: list[tuple[int, np.ndarray]] = []

        def flush() -> None:
            rows = np.repeat([r for r, _ in waiting], [len(w) for _, w in waiting])
            windows = np.concatenate([w for _, w in waiting])
            np.add.at(total, rows, self.score(windows) * (windows > 0).mean(axis=1, keepdims=True))
            waiting.clear()

        size = 0
        for row, text in enumerate(texts):
            for at in range(0, len(text or b""), WINDOW * AT_ONCE):
                part = text[at : at + WINDOW * AT_ONCE]
                part += bytes(-len(part) % WINDOW)
                waiting.append((row, np.frombuffer(part, np.uint8).reshape(-1, WINDOW)))
                size += len(waiting[-1][1])
                if size >= AT_ONCE:
                    flush()
                    size = 0
        if waiting:
            flush()
        best = total.argmax(axis=1)
        share = total[np.arange(len(texts)), best] / np.maximum(total.sum(axis=1), 1e-12)
        return [self.languages[b] for b in best], np.minimum(share, 1.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_network(labelled: DataFrame, sample: int = SAMPLE) -> ByteNetwork | None:
    """Trains on ``labelled`` (text, lang): about ``sample`` windows for each
    language, from random places of random texts. None without any text."""
    known = labelled.where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    fractions = {lang: min(1.0, sample / count) for lang, count in counts.items()}
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    rows = sorted(
        (r["lang"], r["part"].encode()[:WINDOW])
        for r in known.sampleBy("lang", fractions, seed=7)
        .select("lang", F.substring("text", place.cast("int"), F.lit(WINDOW)).alias("part"))
        .collect()
    )
    network = ByteNetwork(sorted(counts))
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for window, (_, part) in zip(windows, rows, strict=True):
        window[: len(part)] = np.frombuffer(part, np.uint8)
    network.train(windows, np.array([network.languages.index(lang) for lang, _ in rows], np.int64))
    network.compile()
    return network


def _predict(network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = network.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in (0, 2, 3)), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "letters", "lang", "score"],
            )

    return run


def identify_languages(docs: DataFrame, held_out: Column, sample: int = SAMPLE) -> DataFrame:
    """Language of every text of ``docs`` (doc_id, text, lang), learned from
    the rows with a lang that aren't ``held_out``: doc_id, held_out,
    lang_pred and its score from 0 to 1. Texts without a letter, null texts,
    and all texts if there is nothing to learn from, are ``und`` with score 0."""
    ship_package(docs.sparkSession)
    held_out = F.coalesce(held_out, F.lit(False))
    network = train_network(docs.where(~held_out).select("text", "lang"), sample)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), held_out.alias("held_out"), letters.alias("letters"))
    if network is None:
        return rows.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(
        _predict(docs.sparkSession.sparkContext.broadcast(network)),
        f"doc_id {doc_type}, held_out boolean, letters boolean, lang string, score double",
    )
    return found.select(
        "doc_id",
        "held_out",
        F.when(F.col("letters"), F.col("lang")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )
