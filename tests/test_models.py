"""Tests that validate the models against held-out data and NumPy reference solutions."""

import random
from datetime import timedelta

import numpy as np
import pytest

from tests.support import query_rows, assert_same_rows
from tillwatch.operators.silver import enrich
from tillwatch.plans import streams

LABEL = "is_fraud_simulated"
HOUR, WEEK = timedelta(hours=1), timedelta(days=7)

# The label is learnable only in the sample dataset. The models must still score every row in the other datasets.
parametrize_datasets = pytest.mark.parametrize("data", ["sample", "awkward", "empty"])


def area_under_roc(rows, score_fn):
    positives, negatives = (
        np.array([float(score_fn(row)) for row in rows if row[LABEL] is label])
        for label in (True, False)
    )
    return (
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2
        if len(positives) and len(negatives)
        else None
    )


def rule_score(row):
    return sum(
        row["amount"] >= threshold
        for threshold in (5_000_000.5, 10_000_000.5, 50_000_000.5)
    )


def log_loss(rows, predict_proba):
    return -np.mean(
        [
            np.log(predict_proba(row) if row[LABEL] else 1 - predict_proba(row))
            for row in rows
        ]
    )


def standardised(features, ddof):
    stddev = features.std(axis=0, ddof=ddof)
    return (features - features.mean(axis=0)) / np.where(stddev > 0, stddev, 1)


@parametrize_datasets
def test_scores_each_message_with_valid_amount_exactly_once(
    concurrently, data_dirs, data
):
    def check(spark, data):
        rows = query_rows(
            data_dirs[data],
            f"""SELECT DISTINCT source_partition, source_offset, transaction_id, amount,
                if(kind['{LABEL}'] = 'BOOLEAN', member['{LABEL}'] = 'true', NULL) AS {LABEL}
            FROM bronze WHERE amount >= 0.5 AND amount < 1e13""",
        )
        result = streams.stream_fraud_model_scores(spark, data_dirs[data]).collect()
        assert_same_rows(
            [row[:3] for row in result], [list(row.values())[:3] for row in rows]
        )
        scores = {row[:2]: row.fraud_probability for row in result}
        assert all(0 < score < 1 for score in scores.values())
        if data == "sample":
            model_auc = area_under_roc(
                rows, lambda row: scores[row["source_partition"], row["source_offset"]]
            )
            assert model_auc >= area_under_roc(rows, rule_score) + 0.05

    concurrently(check)
