"""Text quality from bytes: a small convolutional network in numpy.

Narrow filters run over the bytes; their responses are averaged within chunks
that overlap by half and cover the whole text; a second layer judges each
chunk; the strongest judgement of each kind is kept over all chunks, and these
combine into one probability. A short stretch of junk in a long text counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caleta.session import materialize

EMBEDDING, WIDTH, STRIDE, FILTERS, JUDGES = 8, 6, 2, 32, 16
HALF_CHUNK = 32  # filter places; a chunk spans twice as many, 128 bytes
BYTES_AT_ONCE = 1 << 18
# The classifier is fitted on at most so many texts of either label. Of a text longer than all stretches together, it
# sees stretches evenly spread from the first character to the last.
TRAINING_TEXTS_PER_LABEL = 800
STRETCHES, STRETCH_CHARS = 16, 4_000


@dataclass
class QualityModel:
    """Weights of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    judges: np.ndarray
    judge_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, seed: int = 11) -> QualityModel:
        draw = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        return cls(normal(256, EMBEDDING, scale=0.5), normal(WIDTH * EMBEDDING, FILTERS, scale=0.3),
                   np.zeros(FILTERS, np.float32), normal(FILTERS, JUDGES, scale=0.5), np.zeros(JUDGES, np.float32),
                   normal(JUDGES, scale=0.3), np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.filter_bias, self.judges, self.judge_bias, self.output,
                self.output_bias]

    def chunks(self, data: np.ndarray) -> np.ndarray:
        """Mean filter responses of every overlapping chunk of some bytes."""
        embedded = self.embedding[data].reshape(-1)
        places = (len(data) - WIDTH) // STRIDE + 1
        step = embedded.itemsize * EMBEDDING * STRIDE
        windows = np.lib.stride_tricks.as_strided(embedded, (places, WIDTH * EMBEDDING), (step, embedded.itemsize))
        response = windows @ self.filters
        response += self.filter_bias
        np.maximum(response, 0, out=response)
        halves = response.reshape(-1, HALF_CHUNK, FILTERS).mean(axis=1)
        return (halves[:-1] + halves[1:]) / 2

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The strongest judgement of each kind, the byte where its chunk starts, and that chunk's responses."""
        best, where = np.full(JUDGES, -1.0, np.float32), np.zeros(JUDGES, np.int64)
        responses = np.zeros((JUDGES, FILTERS), np.float32)
        half = HALF_CHUNK * STRIDE
        for start in range(0, max(len(text) - half, 1), BYTES_AT_ONCE):
            data = padded(text[start:start + BYTES_AT_ONCE + half])
            found = self.chunks(data)
            judged = np.maximum(found @ self.judges + self.judge_bias, 0)
            top = judged.argmax(axis=0)
            better = judged[top, np.arange(JUDGES)] > best
            best = np.where(better, judged[top, np.arange(JUDGES)], best)
            where = np.where(better, start + top * half, where)
            responses[better] = found[top[better]]
        return best, where, responses

    def score(self, text: bytes) -> float:
        """Probability that a text is good."""
        logit = float(self.pooled(text)[0] @ self.output + self.output_bias[0])
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def padded(data: bytes) -> np.ndarray:
    """Bytes filled up with zeros to whole half chunks, two at least."""
    half = HALF_CHUNK * STRIDE
    size = max(2, -(-len(data) // half)) * half + WIDTH - STRIDE
    out = np.zeros(size, np.uint8)
    out[:len(data)] = np.frombuffer(data, np.uint8)
    return out


def fit(texts: list[bytes], labels: list[int], prior: float, epochs: int = 8, batch: int = 16,
        rate: float = 0.004) -> QualityModel:
    """Train on texts labelled 0 or 1; ``prior`` is the share of label 1 that scores should reflect."""
    model = QualityModel.random()
    weights = model.weights()
    moment, energy = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    order, steps, span = np.random.default_rng(3), 0, 2 * HALF_CHUNK * STRIDE
    total = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        shuffled = order.permutation(len(texts))
        for first in range(0, len(texts), batch):
            grads = [np.zeros_like(w) for w in weights]
            members = shuffled[first:first + batch]
            for i in members:
                best, where, responses = model.pooled(texts[i])
                logit = best @ model.output + model.output_bias[0]
                slope = np.float32((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[i]) / len(members))
                grads[5] += slope * best
                grads[6] += slope
                judged = slope * model.output * (best > 0)
                grads[3] += responses.T * judged
                grads[4] += judged
                for judge in np.flatnonzero(judged):
                    data = padded(texts[i][where[judge]:where[judge] + span])
                    places = 2 * HALF_CHUNK
                    at = np.arange(places)[:, None] * STRIDE + np.arange(WIDTH)
                    windows = model.embedding[data[at]].reshape(places, -1)
                    active = (windows @ model.filters + model.filter_bias) > 0
                    back = active * (judged[judge] * model.judges[:, judge] / places)
                    grads[1] += windows.T @ back
                    grads[2] += back.sum(axis=0)
                    np.add.at(grads[0], data[at], (back @ model.filters.T).reshape(places, WIDTH, EMBEDDING))
            steps += 1
            pace = rate * min(1.0, 2 * (1 - steps / (total + 1)))
            for w, g, m, e in zip(weights, grads, moment, energy):
                m += 0.1 * (g - m)
                e += 0.01 * (g * g - e)
                w -= pace * (m / (1 - 0.9**steps)) / (np.sqrt(e / (1 - 0.99**steps)) + 1e-7)
    share = min(max(sum(labels) / len(labels), 1e-3), 1 - 1e-3)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    model.output_bias += np.float32(np.log(prior / (1 - prior)) - np.log(share / (1 - share)))
    return model


def _training_part(text: Column) -> Column:
    """A text, or evenly spread stretches of a very long one, from its beginning to its end."""
    gap = (F.length(text) - STRETCH_CHARS) / (STRETCHES - 1)
    stretches = [F.substring(text, F.floor(gap * i).cast("int") + 1, F.lit(STRETCH_CHARS)) for i in range(STRETCHES)]
    return F.when(F.length(text) > STRETCHES * STRETCH_CHARS, F.concat(*stretches)).otherwise(text)


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality") -> QualityModel:
    """Fit the network on a bounded sample of labelled texts.

    The sample holds up to ``TRAINING_TEXTS_PER_LABEL`` texts of either label, the first by a hash of
    ``id_column``, whatever their length; of very long ones, stretches from all over the text. It is drawn by id, so
    that only its own texts leave the tasks that read them. Rows whose text or label is null are left out. With no rows, or rows of one label
    only, every text scores that label's side.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    labelled = labels.where(F.col(label_column).isin(0, 1)) \
        .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    rows = materialize(texts.select("id").join(labelled, "id")
                       .withColumn("place", F.xxhash64("id")))
    counts = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    first = [rows.where(F.col("label") == label).orderBy("place").limit(TRAINING_TEXTS_PER_LABEL)
             for label in (0, 1)]
    drawn = materialize(texts.join(F.broadcast(first[0].union(first[1]).distinct()), "id")
                        .withColumn("text", _training_part(F.col("text"))))
    sample = [row for label in (0, 1) for row in drawn.where(F.col("label") == label)
              .orderBy("place", "text").limit(TRAINING_TEXTS_PER_LABEL).collect()]
    prior = counts.get(1, 0) / max(sum(counts.values()), 1)
    if len({row.label for row in sample}) < 2:
        model = QualityModel.random()
        model.output[:] = 0
        model.output_bias[:] = 4.0 if prior >= 0.5 else -4.0
        return model
    return fit([row.text.encode("utf-8", "replace") for row in sample], [row.label for row in sample], prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that each whole text is good; a null text is judged as an empty one."""
    @F.pandas_udf("double")
    def score(series: pd.Series) -> pd.Series:
        return pd.Series([model.score((t or "").encode("utf-8", "replace")) for t in series], dtype="float64")

    return score(text)


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id",
                  text_column: str = "text", threshold: float = 0.7) -> DataFrame:
    """``id_column``, ``score`` and ``predicted`` (1 if the score reaches ``threshold``) of every row."""
    scored = documents.select(F.col(id_column), quality_score(F.col(text_column), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
