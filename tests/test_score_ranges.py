"""Compare exact AUC computed over ranges of synthetic scores with rank-based AUC from value counts."""

import numpy as np
import pyarrow as pa
import pytest
from casesift.operators.frames import create_local_df
from casesift.operators.metrics import evaluate_with_auc
from casesift.operators.tally import count_values


def test_empty_scores_return_no_groups(spark):
    assert evaluate_with_auc(
        create_local_df(spark, [], "model string, label int, score double"), ["model"]
    ).isEmpty()
