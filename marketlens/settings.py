"""Default parameters of the analyses.

The forecast is trained on months up to the month of ``TRAIN_END`` and scored on the
``HORIZON`` months after it; ``HOLDOUT_END`` bounds the revenue shown in briefs so that
partial trailing months stay hidden.
"""

from __future__ import annotations

import datetime as dt

TRAIN_END = dt.date(2018, 5, 31)
HOLDOUT_END = dt.date(2018, 8, 31)
HORIZON = 3
TOP_N = 5
RECENT_MONTHS = 3

MODEL_NAME = "seasonal_naive_trend_ensemble"

# Provenance tags of recommendation records: no model was called, or every model reply
# failed and the rules were used after it (the model name is prefixed).
NOT_CALLED_TAG = "local_fallback_no_openrouter_key"
FAILED_SUFFIX = "_local_fallback"

MAX_RECOMMENDATIONS = 5
MIN_RECOMMENDATIONS = 3
REPLY_ATTEMPTS = (1, 2)
