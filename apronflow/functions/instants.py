"""Work on all rows of one instant together, many instants at a time.

Traffic at one instant is a small group, and there are millions of instants, so a
call for each would cost more than its work.  Rows are dealt by a stretch of time and
sorted; each Arrow batch is then cut so that it holds whole instants only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apronflow.functions.shipping import ship_by_value


def in_time_order(points: DataFrame, key: str, stretch: int, *then: str) -> DataFrame:
    """Rows of one ``key`` (a whole number that grows with time) side by side in one partition, sorted by ``then``."""
    return points.repartition(F.floor(F.col(key) / stretch)).sortWithinPartitions(key, *then)


def whole_instants(batches: Iterable[pa.RecordBatch], key: str, least: int = 0) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by ``key``, in tables that never part rows of one key.

    All tables but the last have ``least`` rows or more."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.column(key).to_numpy(zero_copy_only=False)
        if held and count >= least and held[-1].column(key)[-1].as_py() != at[0]:
            yield pa.Table.from_batches(held)
            held, count = [], 0
        # The last instant may go on in the next batch.
        begins = int(np.searchsorted(at, at[-1]))
        if begins and count + begins >= least:
            yield pa.Table.from_batches([*held, batch.slice(0, begins)])
            held, count, batch = [], 0, batch.slice(begins)
        held.append(batch)
        count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


ship_by_value(__name__)
