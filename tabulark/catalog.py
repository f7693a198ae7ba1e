"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tabulark.plans import (
    campaign,
    credit,
    loans,
    ratings,
    reviews,
    sales,
    shipping,
    vision,
)

JOB_MODULES = (sales, shipping, campaign, credit, loans, ratings, reviews, vision)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
