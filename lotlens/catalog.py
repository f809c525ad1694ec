"""Registry of built-in jobs by name. Each job takes a SparkSession and the plant's data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotlens.models import (
    anomalies,
    effects,
    imputation,
    predictions,
    process_window,
    regimes,
    remaining_time,
)
from lotlens.plans import (
    assemble,
    capability,
    context,
    extract,
    full_run,
    history,
    packs,
    recovery,
    refresh,
    runs,
    updates,
    waits,
    widen,
)
from lotlens.reports import (
    causes,
    change_points,
    clipping,
    data_quality,
    equipment,
    flow,
    quality,
    sensors,
    traceability,
    trends,
)
from lotlens.sources import gauge_files, workbooks
from lotlens.streaming import entries, exports, gauges, logs

_MODULES = (
    *(gauge_files, workbooks),
    *(
        extract,
        runs,
        capability,
        widen,
        history,
        waits,
        context,
        assemble,
        full_run,
        packs,
    ),
    *(refresh, updates, recovery),
    *(
        quality,
        trends,
        clipping,
        flow,
        traceability,
        data_quality,
        equipment,
        sensors,
        change_points,
        causes,
    ),
    *(
        effects,
        predictions,
        process_window,
        regimes,
        anomalies,
        remaining_time,
        imputation,
    ),
    *(gauges, logs, entries, exports),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}
