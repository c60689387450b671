"""Text quality from compression: does a text compress better after good text or after bad text?

Two Zstandard dictionaries are trained, one on good and one on bad labelled text.  A text is cut
into short pieces, so that the dictionaries matter over its whole length, and each piece is
compressed with either.  The difference of the two sizes, normalised by their sum, and the share
to which the text shrank feed a logistic calibration that turns them into the probability of the
good label.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.text import give_back_memory
from starmart.session import materialize


class CompressionClassifier:
    """Scores texts between 0 (bad) and 1 (good)."""

    def __init__(self, bad: bytes, good: bytes, piece_bytes: int):
        self.bad, self.good, self.piece_bytes, self.weights = bad, good, piece_bytes, None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        options = {"level": 3, "write_content_size": False, "write_dict_id": False}
        return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **options)
                for d in (self.bad, self.good)]

    def features(self, text: str | None) -> list[float]:
        data = (text or "").encode("utf-8", "replace")
        bad = good = 0
        for i in range(0, max(1, len(data)), self.piece_bytes):
            piece = data[i:i + self.piece_bytes]
            bad += len(self.compressors[0].compress(piece))
            good += len(self.compressors[1].compress(piece))
        gain = 10 * (bad - good) / (bad + good)
        shrink = float(np.log((bad + good) / (2 * len(data) + 40)))
        return [1.0, gain, shrink, shrink * shrink, gain * shrink]

    def calibrate(self, features: np.ndarray, labels: np.ndarray, share: np.ndarray) -> None:
        """Fit the logistic weights by damped Newton steps; ``share`` is how much each row counts."""
        ridge = 0.1

        def loss(w: np.ndarray) -> float:
            z = features @ w
            return share @ (np.logaddexp(0, z) - labels * z) + ridge / 2 * w @ w

        w = np.zeros(features.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
            curve = (features.T * (share * p * (1 - p))) @ features + ridge * np.eye(len(w))
            step = np.linalg.solve(curve, features.T @ (share * (labels - p)) - ridge * w)
            while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
                step = step / 2
            w = w + step
        self.weights = w

    def scores(self, texts: pd.Series) -> pd.Series:
        x = np.array([self.features(t) for t in texts]).reshape(-1, 5)
        give_back_memory()
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30))))

    def score(self, text: Column) -> Column:
        """The score of a text column; null and empty texts get the score of an empty text."""
        return F.pandas_udf(self.scores, "double")(text)


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = 4000, dictionary_bytes: int = 112_640,
        piece_bytes: int = 1024) -> CompressionClassifier:
    """Fit a classifier on documents (doc_id, text) and labels (doc_id, quality 0 or 1).

    The fit uses at most ``sample_docs`` labelled documents of each class, chosen by a hash of their
    id: half of them feed the dictionaries, the others the calibration.  Labels that are null or
    other than 0 and 1 are ignored; a document with several labels takes the lowest.
    Both classes must occur.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    counts = {r.quality: r["count"] for r in marked.groupBy("quality").count().collect()}
    if len(counts) < 2:
        raise ValueError("the labels must hold both good and bad documents")
    order = F.xxhash64("doc_id")
    chosen = marked.where("quality = 0").orderBy(order).limit(sample_docs).unionAll(
        marked.where("quality = 1").orderBy(order).limit(sample_docs))
    # The sample has a fixed bound, so it can be broadcast; only its texts leave the scan.
    texts = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
            "doc_id", "text", "quality", (F.xxhash64("doc_id", F.lit("half")) % 2 == 0).alias("calibrates")),
        "quality-sample")

    def pieces(batches):
        for batch in batches:
            for text, quality in zip(batch["text"], batch["quality"]):
                data = (text or "").encode("utf-8", "replace")
                cut = [data[i:i + piece_bytes] for i in range(0, len(data), piece_bytes)]
                yield pd.DataFrame({"piece": cut, "quality": [quality] * len(cut)})

    # Zstandard wants some forty times the dictionary's size to choose from.
    n_pieces = 40 * dictionary_bytes // piece_bytes
    cut = texts.where(~F.col("calibrates")).mapInPandas(pieces, "piece binary, quality int")
    dictionaries = []
    for quality in (0, 1):
        rows = cut.where(F.col("quality") == quality).orderBy(F.xxhash64("piece"), "piece").limit(n_pieces)
        dictionaries.append(_dictionary([bytes(r.piece) for r in rows.select("piece").collect()], dictionary_bytes))
    model = CompressionClassifier(*dictionaries, piece_bytes)

    def features(batches):
        for batch in batches:
            yield pd.DataFrame({"x": [model.features(t) for t in batch["text"]], "quality": batch["quality"]})

    rows = texts.where("calibrates").mapInPandas(features, "x array<double>, quality int").collect()
    labels_of = np.array([r.quality for r in rows], int)
    if len(set(labels_of)) < 2:
        raise ValueError("too few labelled documents to calibrate on")
    # The sample may hold more of one class than the labels do.
    drawn = np.bincount(labels_of, minlength=2)
    share = np.array([counts[0], counts[1]]) / sum(counts.values()) * len(rows) / drawn
    model.calibrate(np.array([r.x for r in rows]), labels_of.astype(float), share[labels_of])
    return model


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    if not samples:
        raise ValueError("the labels must hold both good and bad documents with text")
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:].rjust(8)
