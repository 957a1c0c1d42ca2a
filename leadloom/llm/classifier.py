"""A quality classifier: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader.

The optimiser is FTRL-Proximal (McMahan et al., KDD 2013). It is sequential, so the labelled documents are partitioned
into shards, one task trains a model on each shard, and the weights are averaged.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.arrays import splitmix64_finalize, iter_text_slices
from leadloom.llm.sharing import broadcast_model
from leadloom.llm.tables import read_corpus_table
from leadloom.llm.words import Words
from leadloom.operators.staging import staged
from leadloom.storage.warehouse import Warehouse

MODEL_NAME = "quality_classifier"
MIN_QUALITY_SCORE = 0.3
NUM_FOLDS = 5
# A training task buffers examples until they total this many features, which is 64 MB.
_FEATURES_PER_CHUNK = 1 << 23

# One text's (feature buckets, feature values, label).
Example = tuple[np.ndarray, np.ndarray, float]


@dataclass(frozen=True)
class NgramFeatureHasher:
    """Hashes n-grams of up to `longest_ngram` words into 2^`bits` buckets, plus one bucket for the intercept.

    N-grams are built from both words and word shapes. A shape encodes the class of the first and last character, the
    log2 length, and whether the word repeats the previous one. Shapes generalise to words unseen in training.
    """

    bits: int = 18
    longest_ngram: int = 2

    @property
    def buckets(self) -> int:
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse vectors as (buckets, values, offsets). Values are length-normalised as sqrt(count / words)."""
        words = Words.of(texts)
        hashes = words.hashes()
        text_base_keys = np.arange(len(texts) + 1) * self.buckets
        word_base_keys = text_base_keys[words.text_numbers()]
        keys = [text_base_keys[1:] - 1]
        for token_hashes in (hashes, _hash_word_shapes(words, hashes)):
            for size in range(1, self.longest_ngram + 1):
                keys.append(
                    word_base_keys
                    + (
                        words.ngrams(token_hashes, size) >> np.uint64(64 - self.bits)
                    ).view(np.int64)
                )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_idx, buckets = np.divmod(keys, self.buckets)
        values = np.sqrt(
            counts / np.maximum(1, np.diff(words.offsets))[text_idx], dtype=np.float32
        )
        offsets = np.searchsorted(keys, text_base_keys)
        values[offsets[1:] - 1] = 1
        return buckets.astype(np.int32), values, offsets


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    char_class = np.arange(256)
    for chars in (
        string.ascii_uppercase,
        string.digits,
        string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    ):
        char_class[list(map(ord, chars))] = ord(chars[0])
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[words.offsets[words.offsets < len(hashes)]] = False
    first_class = char_class[words.data[words.starts]]
    last_class = char_class[words.data[words.starts + words.lengths - 1]]
    return splitmix64_finalize(
        (
            first_class << 16
            | last_class << 8
            | np.frexp(words.lengths)[1] << 1
            | is_repeat
        ).view(np.uint64)
    )


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL hyperparameters: `alpha` and `beta` set the learning rates, and `l1` and `l2` the regularisation.

    `max_examples` caps the number of labelled documents used for training, sampled by a hash of their ids. Only the
    sampled ids and labels are broadcast, and only the sampled texts are shuffled.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4
    max_examples: int = 50_000
    examples_per_shard: int = 4096

    def learn(self, examples: Iterable[Example], num_buckets: int) -> np.ndarray:
        """Apply one FTRL update per example and epoch, and return the weights."""
        linear_terms = np.zeros(num_buckets)
        squared_grad_sums = np.zeros(num_buckets)

        def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            """Return the weights that minimise the cumulative linearised loss plus penalties. Most are exactly zero."""
            return (np.clip(z, -self.l1, self.l1) - z) / (
                (self.beta + np.sqrt(n)) / self.alpha + self.l2
            )

        for buckets, values, label in self._in_epochs(examples):
            z, n = linear_terms[buckets], squared_grad_sums[buckets]
            weights = compute_weights(z, n)
            gradient = (_sigmoid(weights @ values) - label) * values
            squared_grad_sums[buckets] = updated_n = n + gradient**2
            linear_terms[buckets] = (
                z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
            )
        return compute_weights(linear_terms, squared_grad_sums)

    def _in_epochs(self, examples: Iterable[Example]) -> Iterator[Example]:
        """Buffer examples in chunks that fit in memory, replaying each chunk `epochs` times before reading the next."""
        chunk, num_features = [], 0
        for example in examples:
            chunk.append(example)
            num_features += len(example[0])
            if num_features >= _FEATURES_PER_CHUNK:
                yield from chunk * self.epochs
                chunk, num_features = [], 0
        yield from chunk * self.epochs


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A trained model with one weight per feature bucket."""

    features: NgramFeatureHasher
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a model written by `save`, so that other corpora can be scored without labels of their own."""
        model_data = spark.read.parquet(path).first().asDict()
        weights = np.array(model_data.pop("weights"), np.float32)
        return cls(NgramFeatureHasher(**model_data), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature settings and weights to a new directory as a single Parquet row."""
        model_data = pa.Table.from_pylist(
            [asdict(self.features) | {"weights": self.weights}]
        )
        spark.createDataFrame(model_data).write.parquet(path)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the sigmoid of the dot product of each text's sparse features with the weights."""
        buckets, values, offsets = self.features.of(texts)
        return _sigmoid(
            np.add.reduceat(
                self.weights[buckets] * values, offsets[:-1], dtype=np.float64
            )
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for each full text. Null and empty texts get the intercept-only score."""
        model_broadcast = broadcast_model(spark, self)

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            model_broadcast.value.probabilities(batch["text"])
                            for batch in slices
                        ),
                    ]
                )
            )

        return probability(text)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    hasher: NgramFeatureHasher = NgramFeatureHasher(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Train on the full texts of (`doc_id`, `text`) that have a `label` of 0 or 1 in (`doc_id`, `label`).

    Null ids and labels are ignored, and multiple labels for one id are averaged. Null texts are treated as empty, and
    documents are not deduplicated. With no training examples, every score is 0.5. Other columns are ignored.
    """

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        for batch in iter_text_slices(batches):
            buckets, values, offsets = hasher.of(batch["text"])
            for (start, end), label in zip(
                pairwise(offsets), batch["label"].to_pylist()
            ):
                yield buckets[start:end], values[start:end], label

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = training.learn(iter_examples(batches), hasher.buckets)
        # An extra bucket counts the shards with non-zero weights, which is the divisor for averaging.
        weights = np.append(weights, weights.any())
        yield pa.record_batch(
            {"bucket": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    id_hash = F.xxhash64("doc_id")
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    with staged(mean_labels.orderBy(id_hash).limit(training.max_examples)) as sample:
        num_shards = max(1, math.ceil(sample.count() / training.examples_per_shard))
        examples = documents.select("doc_id", "text").join(
            F.broadcast(sample), "doc_id"
        )
        sharded = examples.repartitionById(
            num_shards, F.pmod(id_hash, F.lit(num_shards)).cast("int")
        )
        shard_weights = sharded.sortWithinPartitions(id_hash, "text").mapInArrow(
            train_shard, "bucket long, weight double"
        )
        bucket_totals = (
            shard_weights.groupBy("bucket")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
    weight_sums = np.zeros(hasher.buckets + 1)
    weight_sums[bucket_totals["bucket"].to_numpy()] = bucket_totals["weight"].to_numpy()
    return QualityClassifier(
        hasher, (weight_sums[:-1] / max(1, weight_sums[-1])).astype(np.float32)
    )


def is_held_out() -> Column:
    """Flag documents in the held-out fold, which is excluded from training so that accuracy can be measured on it."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def train_on_labels(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on the quality labels in `data_dir`, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    documents = read_corpus_table(spark, data_dir, "documents")
    return train_classifier(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )


def filter_by_classifier(
    documents: DataFrame, model: QualityClassifier, keep_from: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least `keep_from`, with all columns unchanged."""
    return documents.filter(model.score(documents.sparkSession) >= keep_from)


def run_quality_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a quality classifier on the labelled documents and score every document.

    If `output_dir` is given, the model is also published to that warehouse as `quality_classifier`.
    """
    model = train_on_labels(spark, data_dir)
    if output_dir:
        Warehouse(spark, output_dir).store_model(MODEL_NAME, partial(model.save, spark))
    score = model.score(spark).alias("score")
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )
