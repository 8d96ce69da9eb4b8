"""Registry of all predefined jobs, keyed by name."""

import inspect

from trisketch.plans import (
    edge_files,
    edge_tables,
    frequencies,
    graph_structure,
    sketches,
    streams,
    triangle_counts,
    triangle_estimates,
)

_MODULES = (
    edge_files,
    edge_tables,
    triangle_counts,
    triangle_estimates,
    graph_structure,
    frequencies,
    sketches,
    streams,
)

JOBS = {
    name: job
    for module in _MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
