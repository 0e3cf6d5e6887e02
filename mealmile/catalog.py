"""Registry of queries by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mealmile.learning import queries as learning
from mealmile.plans import queries as plans
from mealmile.quality import queries as quality
from mealmile.reports import queries as reports
from mealmile.spatial import queries as spatial
from mealmile.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quality, reports, spatial, learning, streaming)
    for name, function in vars(module).items()
    if inspect.getmodule(function) is module and not name.startswith("_")
}
