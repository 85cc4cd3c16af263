"""Reading the metrics member of gzip-compressed tar model archives.

The archive bytes are opened on the executors with ``mapInPandas``; Spark
has no built-in gunzip or tar reader, and this is the one step that runs
Python per row. Each archive gets a status:

* ``corrupt`` - the bytes do not decompress and parse as a tar archive;
* ``missing`` - no member is named exactly ``metrics.json`` at the root
  (a copy under a folder does not count);
* ``invalid`` - the member is not a JSON object whose ``validation_auc`` is
  a JSON number (booleans, strings, NaN and infinities are not numbers);
* ``ok`` - with ``validation_auc`` set to that number.

One bad archive never fails the job: every error becomes a status. Arrow
batches handed to Python are bounded by Spark's per-batch byte limit
(``spark.sql.execution.arrow.maxBytesPerBatch``), so large archives do not
pile up in one batch.
"""

from __future__ import annotations

import gzip
import io
import json
import sys
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The archive reader runs in Python workers; ship this module's functions by
# value so executors need no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRICS_MEMBER = "metrics.json"
METRIC_KEY = "validation_auc"

_SCHEMA = "run_id bigint, status string, validation_auc double"


def _reject_constant(token: str):
    raise ValueError(f"not a JSON number: {token}")


def read_metrics(content: bytes | None) -> tuple[str, float | None]:
    """Status and AUC of one archive's bytes."""
    if content is None:
        return "corrupt", None
    try:
        raw = gzip.decompress(bytes(content))
        with tarfile.open(fileobj=io.BytesIO(raw), mode="r:") as archive:
            members = {m.name: m for m in archive.getmembers()}
            member = members.get(METRICS_MEMBER)
            if member is None or not member.isfile():
                return "missing", None
            data = archive.extractfile(member).read()
    except Exception:
        return "corrupt", None
    try:
        doc = json.loads(data.decode("utf-8"), parse_constant=_reject_constant)
    except Exception:
        return "invalid", None
    value = doc.get(METRIC_KEY) if isinstance(doc, dict) else None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return "invalid", None
    try:
        return "ok", float(value)
    except OverflowError:
        return "invalid", None


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = [read_metrics(c) for c in pdf["content"]]
        yield pd.DataFrame(
            {
                "run_id": pdf["run_id"].astype("int64"),
                "status": [s for s, _ in found],
                "validation_auc": [v for _, v in found],
            }
        )


def archive_metrics(archives: DataFrame) -> DataFrame:
    """``run_id, model_group, archive_path, status, validation_auc`` per
    archive row. Only ``run_id`` and ``content`` cross into Python; the other
    columns are joined back on the key, which the table holds once."""
    extracted = archives.select("run_id", "content").mapInPandas(_extract, _SCHEMA)
    meta = archives.select("run_id", "model_group", "archive_path")
    return meta.join(extracted, "run_id").select(
        "run_id", "model_group", "archive_path", "status", "validation_auc"
    )
