"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from perkwise.plans.buyers import jobs as buyers
from perkwise.plans.campaign import jobs as campaign
from perkwise.plans.catalog import jobs as catalog
from perkwise.plans.modelling import jobs as modelling
from perkwise.plans.statistics import jobs as statistics
from perkwise.plans.streams import jobs as streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (catalog, campaign, buyers, statistics, modelling, streams)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
