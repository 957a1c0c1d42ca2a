"""Distributed Gram matrix computation for the normal equations of a least-squares problem."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gram_matrix(
    df: DataFrame, indices: Column, values: Column, size: int
) -> np.ndarray:
    """Compute X'X, where each row of X is a sparse vector of length `size` given by the arrays `indices` and `values`.

    Each partition computes a partial product and Spark sums the results, so the driver collects at most `size`
    squared values regardless of the row count.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((size, size))
        for batch in batches:
            batch_indices, batch_values = batch.columns
            matrix = np.zeros((batch.num_rows, size))
            matrix[batch_indices.value_parent_indices(), batch_indices.flatten()] = (
                batch_values.flatten()
            )
            partial_gram += matrix.T @ matrix
        flat_indices = np.flatnonzero(partial_gram)
        yield pa.record_batch(
            {"cell": flat_indices, "product": partial_gram.flat[flat_indices]}
        )

    vectors = df.select(
        indices.alias("positions"), values.cast("array<double>").alias("values")
    )
    partial_products = vectors.mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    flat_indices, sums = (
        partial_products.groupBy("cell").agg(F.sum("product")).toArrow().columns
    )
    gram = np.zeros((size, size))
    gram.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return gram
