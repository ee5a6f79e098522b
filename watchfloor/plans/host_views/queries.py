"""Host investigation views, computed across all hosts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from watchfloor.investigation.timeline import (
    normalize_events,
    build_host_timeline,
    deduplicate_events,
)
from watchfloor.normalize.silver import PROCESS_EXECUTIONS
from watchfloor.operators.lookup import LookupTable
from watchfloor.plans.inputs import NOW, WEEK_BEFORE, LandingInputs
from watchfloor.storage.scratch import materialize

VIEWS = {}
