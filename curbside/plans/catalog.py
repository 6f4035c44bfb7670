"""Registry of predefined queries by name, used by the CLI."""

import inspect

from curbside.plans import (
    anomalies,
    deliveries,
    monitoring,
    replica,
    runs,
    store,
    streams,
)

QUERIES = {
    name: query
    for module in (deliveries, store, replica, runs, anomalies, monitoring, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
