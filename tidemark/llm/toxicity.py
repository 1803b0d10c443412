"""Scores documents for several toxicity categories with a chain of linear classifiers.

Each category has a logistic model over words and their beginnings, which cover
inflected forms. A later model gets the probabilities of the earlier
categories as inputs. In training these come from models that haven't seen the
document (out-of-fold), so that later models learn how far to trust them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.arrays import list_column, separators, slices, text_bytes, word_codes, words

_SEPARATORS = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Features:
    """Sparse rows: for each entry its row, its feature and how large a part of the row's words have it."""

    rows: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def word_features(column: pa.Array | pa.ChunkedArray, beginnings: Sequence[int] = (4, 5)) -> Features:
    """Shares of words, and of the first characters of longer ones, on a scale on which a few per cent weigh strongly."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    starts, ends, firsts = words(data, offsets, _SEPARATORS)
    rows, sizes = len(column), np.diff(firsts)
    row = np.repeat(np.arange(rows), sizes)
    key = lambda of, until: (row[of] << 20) | (word_codes(data, starts[of], until) % np.uint64(_BUCKETS)).astype(np.int64)
    keys = [key(slice(None), ends)]
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(max(beginnings, default=0), len(data)))
    first = np.searchsorted(characters, starts)
    for length in beginnings:
        longer = np.flatnonzero(characters[first + length] < ends)
        keys.append(key(longer, characters[first[longer] + length]))
    found, counts = np.unique(np.concatenate(keys), return_counts=True)
    row = found >> 20
    return Features(rows, row, found & (_BUCKETS - 1), np.log1p(counts * 200.0 / np.maximum(sizes, 1)[row]))


def _sums(x: Features, width: int, *of: Callable[[slice], np.ndarray], block: int = 1 << 19) -> np.ndarray:
    """Sums of each function's values by feature, some entries at a time, since millions of them take part."""
    total = np.zeros((len(of), width))
    for first in range(0, len(x.feature), block):
        part = slice(first, first + block)
        for i, values in enumerate(of):
            total[i] += np.bincount(x.feature[part], values(part), width)
    return total


@dataclass(frozen=True)
class Linear:
    """A logistic model: a weight for each feature, for each earlier category's logit, and a constant."""

    weights: np.ndarray
    earlier: np.ndarray
    constant: float

    def logits(self, x: Features, earlier: np.ndarray) -> np.ndarray:
        weights = np.append(self.weights, 0.0)[np.minimum(x.feature, len(self.weights))]
        return np.bincount(x.row, weights * x.value, x.rows) + earlier @ self.earlier + self.constant


def fit_linear(x: Features, earlier: np.ndarray, y: np.ndarray, used: np.ndarray, penalty: float = 1e-4, steps: int = 200, most_features: int = 400) -> Linear:
    """Logistic regression over the rows ``used``, by accelerated gradient descent.

    Only the features whose link with the label is surest in those rows take
    part. The classes weigh by the root of their rarity.
    """
    if len(x.feature):
        pull = used * (y - (y[used].mean() if used.any() else 0))
        link = lambda part: pull[x.row[part]] * np.minimum(x.value[part], 1)
        width = int(x.feature.max()) + 1
        surety, spread = _sums(x, width, link, lambda part: link(part) ** 2)
        surety = np.abs(surety) / np.sqrt(spread + 1e-2)
        chosen = np.sort(np.argsort(-surety, kind="stable")[:most_features])
        if len(chosen) < width:
            model = fit_linear(_among(x, chosen), earlier, y, used, penalty, steps, most_features)
            weights = np.zeros(width)
            weights[chosen[: len(model.weights)]] = model.weights
            return Linear(weights, model.earlier, model.constant)
    rate = np.clip(y[used].mean() if used.any() else 0.5, 1e-3, 1 - 1e-3)
    weight = used * np.where(y, 0.5 / rate, 0.5 / (1 - rate)) ** 0.5
    weight = weight / max(weight.sum(), 1e-9)
    width = int(x.feature.max()) + 1 if len(x.feature) else 1
    # the curvature along each feature sets its step
    square = np.bincount(x.feature, weight[x.row] * x.value**2, width)
    scale = np.concatenate([1 / np.sqrt(square + 1e-3), 1 / np.sqrt(weight @ earlier**2 + 1e-3), [1.0]])
    now = before = np.zeros(len(scale))
    step = 0.1
    for i in range(steps):
        ahead = now + (i / (i + 3)) * (now - before)
        model = Linear(ahead[:width] * scale[:width], ahead[width:-1] * scale[width:-1], ahead[-1])
        error = weight * (1 / (1 + np.exp(-np.clip(model.logits(x, earlier), -30, 30))) - y)
        gradient = np.concatenate([np.bincount(x.feature, error[x.row] * x.value, width), error @ earlier, [error.sum()]]) * scale
        before, now = now, ahead - step * (gradient + penalty * np.append(ahead[:-1], 0))
    return Linear(now[:width] * scale[:width], now[width:-1] * scale[width:-1], float(now[-1]))


@dataclass(frozen=True)
class Chain:
    """Models in the order in which their categories are predicted."""

    names: tuple[str, ...]
    features: np.ndarray
    models: tuple[Linear, ...]

    @classmethod
    def fit(cls, names: Sequence[str], features: np.ndarray, x: Features, labels: np.ndarray, folds: int = 3) -> Chain:
        """features: those that ``x`` numbers from 0; labels: a column for each category, NaN where a row has no label for it."""
        earlier, models = np.zeros((x.rows, 0)), []
        fold = np.arange(x.rows) % folds
        for column in labels.T:
            known, y = ~np.isnan(column), np.nan_to_num(column) > 0.5
            models.append(fit_linear(x, earlier, y, known))
            if len(models) < labels.shape[1]:
                held_out = np.zeros(x.rows)
                for k in range(folds):
                    held_out[fold == k] = fit_linear(x, earlier, y, known & (fold != k)).logits(x, earlier)[fold == k]
                earlier = np.column_stack([earlier, _bounded(held_out)])
        return cls(tuple(names), features, tuple(models))

    def probabilities(self, x: Features) -> np.ndarray:
        x = _among(x, self.features)
        earlier = np.zeros((x.rows, 0))
        for model in self.models:
            earlier = np.column_stack([earlier, _bounded(model.logits(x, earlier))])
        return 1 / (1 + np.exp(-earlier))


def _bounded(logits: np.ndarray) -> np.ndarray:
    return np.clip(logits, -8, 8)


def _among(x: Features, kept: np.ndarray) -> Features:
    place = np.full(_BUCKETS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    place = place[x.feature]
    return Features(x.rows, x.row[place >= 0], place[place >= 0], x.value[place >= 0])


def fit_chain(documents: DataFrame, labels: DataFrame, categories: Sequence[str], id_column: str = "doc_id", text: str = "text", most_rows: int = 12_000) -> Chain:
    """Fits a chain to at most ``most_rows`` labelled documents, those with the least hash of their id.

    labels: the id and a column of 0 and 1 for each category, in the order of
        the chain. A null trains no model of its category; ids without a
        document or a text count as empty texts or not at all.

    Raises ``ValueError`` if there are documents, but none has a label for some
    category: a model without examples would score every text alike.
    """
    chosen = labels.select(id_column, *categories).dropna(subset=[id_column]).dropna("all", subset=list(categories))
    chosen = chosen.dropDuplicates([id_column]).orderBy(F.xxhash64(id_column), id_column).limit(most_rows)
    rows = documents.select(id_column, text).join(chosen, id_column)
    schema = T.StructType([T.StructField(id_column, labels.schema[id_column].dataType), T.StructField("labels", T.ArrayType(T.DoubleType())), T.StructField("feature", T.ArrayType(T.IntegerType())), T.StructField("value", T.ArrayType(T.FloatType()))])
    labelled = rows.select(id_column, text, F.array(*(F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in categories)).alias("labels"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, text):
                x = word_features(part[text])
                counts = np.bincount(x.row, minlength=x.rows)
                lists = [list_column(pa.array(v), counts) for v in (x.feature.astype(np.int32), x.value.astype(np.float32))]
                yield pa.record_batch([c.cast(f.type) for c, f in zip([part[id_column], part["labels"], *lists], fields, strict=True)], schema=fields)

    y, kept, x = _gathered(labelled.mapInArrow(features, schema), id_column, len(categories))
    unlabelled = [name for name, column in zip(categories, y.T, strict=True) if np.isnan(column).all()]
    if unlabelled and not documents.isEmpty():
        raise ValueError(f"no document has a label for {', '.join(unlabelled)}")
    return Chain.fit(categories, kept, x, y)


def _gathered(examples: DataFrame, id_column: str, categories: int, least_rows: int = 5) -> tuple[np.ndarray, np.ndarray, Features]:
    """Labels in the order of the ids, the features that ``least_rows`` examples have, and the entries with them."""
    batches = examples.toArrow().to_batches()
    order = np.argsort(np.concatenate([b[id_column].to_numpy() for b in batches] or [np.zeros(0)]), kind="stable")
    labels = np.concatenate([b["labels"].flatten().to_numpy(zero_copy_only=False) for b in batches] or [np.zeros(0)]).reshape(-1, categories)[order]
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    rows_with = np.zeros(_BUCKETS, np.int64)
    for batch in batches:
        rows_with += np.bincount(batch["feature"].flatten().to_numpy(), minlength=_BUCKETS)
    kept, parts, end = np.flatnonzero(rows_with >= least_rows), [], len(order)
    while batches:  # from the last to the first, so that each can be let go
        batch = batches.pop()
        end -= len(batch)
        row = np.repeat(place[end : end + len(batch)], batch["feature"].value_lengths().to_numpy())
        parts.append(_among(Features(len(order), row, batch["feature"].flatten().to_numpy(), batch["value"].flatten().to_numpy()), kept))
    columns = [np.concatenate([getattr(p, name) for p in parts] or [np.zeros(0, kind)]) for name, kind in (("row", np.int32), ("feature", np.int32), ("value", np.float32))]
    return labels, kept, Features(len(order), *columns)


def score_toxicity(documents: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """Adds ``toxicity``, a struct of one probability per category, computed on whole texts.

    Null and empty texts are scored as texts without words. All other columns
    stay; a column ``toxicity`` in the input is replaced.
    """
    documents = documents.drop("toxicity")
    schema = T.StructType([*documents.schema.fields, T.StructField("toxicity", T.StructType([T.StructField(n, T.DoubleType()) for n in chain.names]))])
    shared = documents.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, text):
                found = shared.value.probabilities(word_features(part[text]))
                struct = pa.StructArray.from_arrays([pa.array(c) for c in found.T], list(chain.names))
                yield pa.record_batch([*part.columns, struct], schema=fields)

    return documents.mapInArrow(score, schema)


#: Spam and junk come first; whether a text is one of them helps to tell real abuse from word lists.
CATEGORIES = ("junk", "toxic")


def score_labelled_corpus(documents: DataFrame, tables: str) -> DataFrame:
    """Scores documents with a chain fitted to the label table beside them."""
    spark = documents.sparkSession
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return score_toxicity(documents, fit_chain(spark.read.parquet(f"{tables}/documents.parquet"), labels, CATEGORIES))


def toxicity_report(spark, tables: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether the document is rejected."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return score_labelled_corpus(documents, tables).select("doc_id", "toxicity.*", (F.col("toxicity.toxic") >= 0.5).alias("rejected"))
