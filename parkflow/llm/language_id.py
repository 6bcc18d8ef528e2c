"""Language identification with a small byte-level convolutional network.

Texts are cut into windows of a fixed number of bytes.  Filters of several
widths slide over each window, the strongest response of every filter is kept
(max pooling), and a softmax layer turns the responses into one probability
per language.  A document's probabilities are the mean over all its windows,
so the whole text counts, however long it is.

The network is trained with numpy on a bounded sample of labelled rows.  Its
input is one byte out of 256 per position, so a filter is a lookup table per
offset, and max pooling sends each gradient to a single position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, one (width, 256, filters) table per filter width, and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, zero-padded at their ends, and each text's first window."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    first = np.cumsum(counts) - counts
    flat = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    for start, text in zip(first * WINDOW, texts):
        flat[start:start + len(text)] = np.frombuffer(text, np.uint8)
    return flat.reshape(-1, WINDOW), first


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


class Scorer:
    """Applies a model.  Filters read two bytes per lookup, from tables over all byte pairs."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.steps = []
        for table in model.tables:
            width = len(table)
            pairs = [(table[i][:, None] + table[i + 1][None]).reshape(65536, -1) for i in range(0, width - 1, 2)]
            self.steps.append((width, pairs, table[-1] if width % 2 else None))

    def features(self, windows: np.ndarray, rows: int = 64) -> np.ndarray:
        out = []
        for start in range(0, len(windows), rows):
            x = windows[start:start + rows]
            pair = (x[:, :-1].astype(np.int64) << 8) | x[:, 1:]
            pooled = []
            for width, pairs, single in self.steps:
                n = WINDOW - width + 1
                response = pairs[0].take(pair[:, :n], axis=0)
                for i, table in enumerate(pairs[1:], 1):
                    response += table.take(pair[:, 2 * i:2 * i + n], axis=0)
                if single is not None:
                    response += single.take(x[:, width - 1:], axis=0)
                pooled.append(response.max(axis=1))
            out.append(np.concatenate(pooled, axis=1))
        return np.maximum(np.concatenate(out) + self.model.bias, 0)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row of language probabilities per text."""
        windows, first = windows_of(texts)
        each = softmax(self.features(windows) @ self.model.weights + self.model.offset)
        counts = np.diff(np.append(first, len(windows)))
        return np.add.reduceat(each, first, axis=0) / counts[:, None]


def fit(texts: list[bytes], labels: list[str], filters: int = 16, epochs: int = 30, seed: int = 7) -> LanguageModel:
    """Train the network with Adam on labelled text pieces of up to one window each."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    pooled = filters * len(WIDTHS)
    sizes = [(w, 256, filters) for w in WIDTHS] + [(pooled,), (pooled, len(languages)), (len(languages),)]
    values = [rng.normal(0, 0.1, s).astype(np.float32) if len(s) > 1 else np.zeros(s, np.float32) for s in sizes]
    if not languages:
        return LanguageModel([], values[:-3], *values[-3:])
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    x = windows_of([t[:WINDOW] for t in texts])[0]
    y = np.searchsorted(languages, labels)
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for chunk in np.array_split(order, max(1, len(order) // 64)):
            batch, truth = x[chunk], y[chunk]
            tables, (bias, weights, offset) = values[:-3], values[-3:]
            tops, where = [], []
            for table in tables:
                n = WINDOW - len(table) + 1
                response = sum(t.take(batch[:, i:i + n], axis=0) for i, t in enumerate(table))
                where.append(response.argmax(axis=1))
                tops.append(np.take_along_axis(response, where[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(tops, axis=1) + bias, 0)
            error = softmax(hidden @ weights + offset)
            error[np.arange(len(chunk)), truth] -= 1
            error /= len(chunk)
            back = (error @ weights.T) * (hidden > 0)
            gradients = []
            for k, (table, at) in enumerate(zip(tables, where)):
                gradient = np.zeros_like(table)
                own = back[:, k * filters:(k + 1) * filters]
                for i in range(len(table)):
                    np.add.at(gradient[i], (np.take_along_axis(batch, at + i, axis=1), np.arange(filters)[None]), own)
                gradients.append(gradient)
            gradients += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for v, g, m, s in zip(values, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * m / (np.sqrt(s) + 1e-8)
    return LanguageModel(languages, values[:-3], *values[-3:])


def train(labelled: DataFrame, text: str = "text", label: str = "lang", sample_rows: int = 6000) -> LanguageModel:
    """Fit a model on at most about ``sample_rows`` rows, spread evenly over the labels.

    Rows are chosen by a hash of their text, so reruns choose the same ones;
    equal texts with one label count once.
    Each gives one window's worth of characters from a hashed position.  Rows
    with a null text or label are left out.  No labelled rows give a model
    without languages, which answers "und" for every text.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label")).dropna()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return fit([], [])
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, sample_rows / len(sizes) / n)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    room = F.greatest(F.length("text") - WINDOW, F.lit(0))
    start = (F.pmod(F.xxhash64("text", F.lit(1)), room + 1) + 1).cast("int")
    sample = (rows.where(draw < share[F.col("label")])
              .select("label", F.substr("text", start, F.lit(WINDOW)).alias("piece"))
              .distinct().orderBy("label", "piece").collect())
    return fit([r["piece"].encode().lower() for r in sample], [r["label"] for r in sample])


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def language(text: Column, model: LanguageModel) -> Column:
    """struct<lang, score> of each whole text: the likeliest language and its probability.

    A null text, or one without any letter, gets language "und" and score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for batch in batches:
            texts = [t or b"" for t in batch.to_pylist()]
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if model.languages and has_letter(t)]
            if known:
                chances = scorer.probabilities([texts[i].lower() for i in known])
                lang[known] = np.array(model.languages, object)[chances.argmax(axis=1)]
                score[known] = chances.max(axis=1).clip(0, 1)
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

    return identify.asNondeterministic()(text.cast("binary"))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang_pred",
                       score: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the predicted language and its score.

    Columns that already have the output names are replaced.  An empty table
    gives an empty result with the same columns.
    """
    found = docs.withColumn("_language", language(F.col(text), model))
    return found.withColumns({lang: F.col("_language.lang"), score: F.col("_language.score")}).drop("_language")
