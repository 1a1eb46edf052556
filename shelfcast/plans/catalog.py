"""Registry of all jobs and reports, keyed by name."""

import inspect

from shelfcast.plans import Query
from shelfcast.plans.encoding import queries as encoding
from shelfcast.plans.evaluation import queries as evaluation
from shelfcast.plans.exploration import queries as exploration
from shelfcast.plans.features import queries as features
from shelfcast.plans.forecasts import queries as forecasts
from shelfcast.plans.inventory import queries as inventory
from shelfcast.plans.live import queries as live
from shelfcast.plans.preparation import queries as preparation
from shelfcast.plans.supply import queries as supply

QUERY_MODULES = (
    preparation,
    features,
    encoding,
    exploration,
    inventory,
    supply,
    forecasts,
    evaluation,
    live,
)

JOBS: dict[str, Query] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
