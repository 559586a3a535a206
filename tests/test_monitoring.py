"""Check calibration against hand-computed values and feature drift against brute force."""

import math
import random

import numpy as np
import pytest
from skipcast.queries import evaluation, feature_tables
from tests import brute_force


def test_drift_report_detects_train_test_distribution_shift(spark, tiny_folder):
    report = evaluation.feature_drift_report(spark, tiny_folder)
    distances = dict(report.select("feature", "distance").collect())
    pdf = feature_tables.compact_feature_table(spark, tiny_folder).toPandas()
    assert len(distances) == 27
    for name, distance in distances.items():
        train, test = (pdf[name][pdf.is_test == is_test].dropna() for is_test in (0, 1))
        assert distance == pytest.approx(brute_force.ks_statistic(train, test))
    assert distances["user_skip_roll5"] > distances["shuffle"]
