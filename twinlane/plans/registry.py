"""Registry of named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from twinlane.plans.archive import queries as archive
from twinlane.plans.content import queries as content
from twinlane.plans.lake import queries as lake
from twinlane.plans.monitoring import queries as monitoring
from twinlane.plans.serving import queries as serving
from twinlane.plans.streams import queries as streams
from twinlane.plans.topic import queries as topic


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (topic, lake, serving, streams, monitoring, archive, content)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
