"""Caching for large column expressions, which take hundreds of JVM calls to build and are session-independent."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Cache an expression builder's result when all arguments are column names rather than Column objects."""
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args: Column | str, **kwargs: Column | str) -> Column:
        is_cacheable = all(isinstance(arg, str) for arg in (*args, *kwargs.values()))
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper
