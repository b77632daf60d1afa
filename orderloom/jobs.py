"""Registry of all jobs by name, for the CLI and external schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom import (
    analytics,
    integrity,
    learning,
    listings,
    loading,
    plans,
    reports,
    streaming,
)

PACKAGES = (
    plans,
    loading,
    integrity,
    reports,
    analytics,
    streaming,
    learning,
    listings,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
