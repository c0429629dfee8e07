"""Quality scores of documents from a kernel classifier over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqtally.sources.storage import stored

#: Bytes counted together, as shares of the text.
GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t", "\n", ".,;:", "!?", "'\"()-", "#$%&*+/<=>@[]\\^_`{|}~")
IN_GROUP = np.array([[chr(b) in g for g in GROUPS] + [b > 127] for b in range(256)], dtype=np.float64)
STATISTICS = 20


def statistics(text: str | None) -> list[float]:
    """Numbers about a whole text's length, characters, words, lines and repetition; an empty text has zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * STATISTICS
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    shares = counts / len(data)
    some = shares[shares > 0]
    lines = [x for x in data.split(b"\n") if x.strip()]
    n, kinds = len(words), len(set(words))
    return [
        float(np.log1p(len(data))),
        float(np.log1p(n)),
        *np.sqrt(shares @ IN_GROUP).tolist(),
        float(-(some * np.log(some)).sum()),
        len(data) / n / 10,
        float(np.log(max(map(len, words)))),
        kinds / n,
        float(np.log(kinds)) / float(np.log(n + 1)),
        len(set(lines)) / len(lines),
        float(np.log(len(data) / len(lines))),
        len({*zip(words, words[1:], strict=False)}) / n,
    ]


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and `statistics` of every document."""
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([chosen.schema["doc_id"], T.StructField("statistics", T.ArrayType(T.DoubleType()))])

    def counted(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([statistics(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return chosen.mapInArrow(counted, schema)


def summed(df: DataFrame, of, rows: int) -> np.ndarray:
    """The sum over all partitions of the matrix (of `rows` rows) that `of` makes of a partition's numbers."""
    def partial(batches):
        import pandas as pd

        total = None
        for batch in batches:
            for at in range(0, len(batch), 2048):
                x = of(np.array(batch["statistics"].iloc[at:at + 2048].tolist()), batch["label"].iloc[at:at + 2048].to_numpy(dtype=float))
                total = x if total is None else total + x
        if total is not None:
            yield pd.DataFrame({"row": range(rows), "part": [r.tobytes() for r in total]})

    def add(key, parts):
        import pandas as pd

        total = sum(np.frombuffer(p) for p in parts["part"])
        return pd.DataFrame({"row": [key[0]], "part": [total.tobytes()]})

    sums = df.select("statistics", "label").mapInPandas(partial, "row int, part binary").groupBy("row").applyInPandas(add, "row int, part binary").collect()
    return np.stack([np.frombuffer(r.part) for r in sorted(sums, key=lambda r: r.row)]) if sums else np.zeros((rows, 0))


@dataclass
class QualityModel:
    """Ridge regression on random Fourier features, whose cosines approximate a Gaussian kernel, and its calibration."""

    centre: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.spread, -6, 6)
        return np.hstack([np.cos(z @ self.waves + self.phase) * np.sqrt(2 / len(self.phase)), z, np.ones((len(z), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1, with a thousandth left to the order within a calibration step."""
        raw = self.raw(x)
        return 0.999 * np.interp(raw, self.steps, self.levels) + 0.001 * np.clip(raw, 0, 1)


def isotonic(positions: np.ndarray, means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nondecreasing values nearest to the means, by merging neighbours that fall."""
    blocks: list[list[float]] = []
    for mean, weight in zip(means[np.argsort(positions)], weights[np.argsort(positions)], strict=True):
        blocks.append([mean, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m, w, n = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + m * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit(labelled: DataFrame, features: int = 384, width: float = 4.0, ridge: float = 1e-3, bins: int = 400, seed: int = 7) -> QualityModel:
    """A model from the columns doc_id, statistics and label (0 or 1) of all rows given.

    Four fifths of the rows, by a hash of doc_id, give the regression and the
    rest its calibration. Each partition sums its own normal equations, so what
    reaches the driver has the size of the model. Without labels every score is 0.5.
    """
    labelled = labelled.where("label is not null").withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)))
    moments = summed(labelled, lambda x, y: np.stack([np.ones(x.shape[1]) * len(x), x.sum(0), (x * x).sum(0)]), 3)
    if not moments.size:
        zero = np.zeros(STATISTICS)
        return QualityModel(zero, zero + 1, np.zeros((STATISTICS, 1)), np.zeros(1), np.zeros(STATISTICS + 2), np.array([0.0]), np.array([0.5]))
    centre = moments[1] / moments[0]
    spread = np.sqrt(np.maximum(moments[2] / moments[0] - centre**2, 1e-8))
    draw = np.random.default_rng(seed)
    model = QualityModel(centre, spread, draw.normal(size=(STATISTICS, features)) / width, draw.uniform(0, 2 * np.pi, features), np.zeros(0), np.array([0.0]), np.array([0.5]))
    size = features + STATISTICS + 1

    def normal(x, y):
        f = model.features(x)
        return np.hstack([f.T @ f, (f.T @ y)[:, None], np.full((size, 1), float(len(x)))])

    sums = summed(labelled.where("fold > 0"), normal, size)
    if not sums.size:
        sums = summed(labelled, normal, size)
    model.weights = np.linalg.solve(sums[:, :size] + ridge * sums[0, -1] / size * np.eye(size), sums[:, size])

    edges = np.linspace(-0.5, 1.5, bins)

    def binned(x, y):
        at = np.searchsorted(edges[1:-1], model.raw(x))
        return np.stack([np.bincount(at, minlength=bins), np.bincount(at, weights=y, minlength=bins)]).astype(float)

    counts = summed(labelled.where("fold = 0"), binned, 2)
    if not counts.size:
        counts = summed(labelled, binned, 2)
    full = np.flatnonzero(counts[0])
    model.steps = edges[full]
    model.levels = isotonic(model.steps, counts[1, full] / counts[0, full], counts[0, full])
    return model


def quality_scores(stats: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score for every row of document_statistics()."""
    @F.pandas_udf("double")
    def score(x):
        import pandas as pd

        return pd.Series(model.score(np.array(x.tolist())) if len(x) else [], dtype="float64")

    return stats.select("doc_id", score("statistics").alias("score"))


def held_out(doc_id) -> F.Column:
    """Rows whose labels are never learnt from: a quarter, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def known_labels(labels: DataFrame, doc_id: str = "doc_id", label: str = "quality") -> DataFrame:
    """doc_id and label of the rows that may be learnt from."""
    return labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")).where(~held_out(F.col("doc_id")))


def text_scores(text: Column, model: QualityModel) -> Column:
    """The score of each text, straight from the text, for filters that keep or drop rows where they lie."""
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(model.score(np.array([statistics(t) for t in texts])) if len(texts) else [], dtype="float64")

    return score(text.cast("string"))


def good_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", good: float = 0.7) -> DataFrame:
    """docs without those that score below `good`, in all columns as they were.

    The model is learnt first; every document is then judged in one pass over
    docs, by its whole text alone and without a join. Rows with a null id
    are judged like any others, null texts like empty ones. All rows are kept if there is no label to learn from.
    """
    known = known_labels(labels, doc_id, label).where("label is not null")
    labelled = stored(document_statistics(docs, doc_id, text).join(known, "doc_id"))
    if labelled.isEmpty():
        return docs
    return docs.where(text_scores(F.col(f"`{text}`"), fit(labelled)) >= good)


def score_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", good: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    The score, from 0 to 1, is the calibrated chance that the document's label
    is 1; predicted is 1 from `good` on. It rests on the whole text alone. Labels come from the rows
    that are not held out. Null and empty texts get the score of an empty
    text, repeated rows equal scores, null labels are passed over, and other columns play no part.
    """
    stats = stored(document_statistics(docs, doc_id, text))
    scores = quality_scores(stats, fit(stats.join(known_labels(labels, doc_id, label), "doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= good).cast("int").alias("predicted"))
