"""Broadcast models to executors that don't have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """A wrapper that serializes a value along with its class definition and unpickles as that value.

    Broadcasts use standard pickle, which serializes classes only by reference.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is fixed by its parameters. Each worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
