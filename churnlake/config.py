"""Names and defaults shared by every job.

The attribute list, the label, the request layout and the training settings
are the fixed vocabulary of the churn data; the jobs take them as defaults
and accept overrides where a caller needs other columns.
"""

from __future__ import annotations

import datetime as _dt

# The 27 customer attributes of the base table, in catalog order.
ATTRIBUTES: tuple[str, ...] = (
    "tenure", "age", "address", "income", "ed", "employ",
    "equip", "callcard", "wireless",
    "longmon", "tollmon", "equipmon", "cardmon", "wiremon",
    "longten", "tollten", "cardten",
    "voice", "pager", "internet", "callwait", "confer", "ebill",
    "loglong", "logtoll", "lninc",
    "custcat",
)

LABEL = "churn"
KEY = "customer_id"
NOTE = "note"

# Positional layout of a scoring request: the 27 attributes, then the key.
REQUEST_FEATURES: tuple[str, ...] = ATTRIBUTES + (KEY,)

# Snapshot used when a job is not told which one to process.
DEFAULT_SNAPSHOT = _dt.date(2026, 1, 29)

# Split cut points in whole percent: a row at position r of a class of n rows
# is train when 100 r <= 70 n, validation when 100 r <= 85 n, else test.
TRAIN_PCT = 70
TRAIN_PLUS_VALIDATION_PCT = 85
SPLITS: tuple[str, ...] = ("train", "validation", "test")

# Boosted-tree settings of the churn model.
GBT_TREES = 300
GBT_DEPTH = 5
GBT_STEP = 0.05
GBT_SUBSAMPLE = 0.8
GBT_FEATURE_SUBSET = "0.8"
GBT_SEED = 42

# Registry vocabulary.
STATUS_APPROVED = "Approved"
STATUS_PENDING = "PendingManualApproval"
STATUS_REJECTED = "Rejected"
# Description written on the revision that approves a group's newest version.
APPROVAL_DESCRIPTION = "Dynamic approval via MLOps pipeline for latest version"

# Catalog names.
DATABASE = "churn_ml_db"
DATABASE_COMMENT = "Churn snapshots split into train, validation and test"

# Request decoding outcomes, in the order they are checked.
ERR_CONTENT_TYPE = "content_type"
ERR_MALFORMED = "malformed"
ERR_SHAPE = "shape"
ERR_NON_NUMERIC = "non_numeric"
ERR_NO_VERSION = "no_version"
ACCEPTED_CONTENT_TYPE = "application/json"

PREDICTION_THRESHOLD = 0.5
