"""Names linked to official schools by weighed evidence, and the model of same schools."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import normalize_rows
from namefold.operators import resolve, review
from namefold.plans import official_jobs, resolution_jobs, standardization_jobs
from namefold.sources import tables


@pytest.fixture(scope="module")
def finished(spark, mid_dir):
    return standardization_jobs.survey_standardization_job(spark, mid_dir)


def test_most_reviewed_names_get_their_school(spark, mid_dir, finished):
    names = finished.select("area", "name", "code").distinct()
    assert names.groupBy("area", "name").count().where("count > 1").count() == 0
    result = review.link_accuracy(tables.load(spark, mid_dir, "reviewed_links"), names).first()
    assert result.names >= 100 and result.accuracy >= 0.85
    assert result.correct / (result.correct + result.wrong + result.false_links) >= 0.9


def test_every_line_once_with_a_whole_register_row(spark, mid_dir, finished):
    assert finished.count() == tables.load(spark, mid_dir, "survey_responses").distinct().count()
    given = finished.where("code is not null").select(F.col("school_area").alias("area"), F.col("official_name").alias("name"), "code")
    assert given.exceptAll(given.join(official_jobs.register(spark, mid_dir), ["area", "name", "code"], "left_semi")).count() == 0
    assert finished.where("code is null and (school_area is not null or official_name is not null)").count() == 0


def test_changed_register_equals_two_full_linkings(spark, mid_dir):
    stages = resolution_jobs.Stages(spark, mid_dir)
    later = official_jobs.register(spark, mid_dir, "register_extract_later")
    got = resolve.changed_links(stages.linked, stages.medoids, stages.register, later)
    codes = lambda df, name: df.select("area", "cluster", F.col("code").alias(name))
    full = (codes(stages.linked, "old").join(codes(resolve.link_to_register(stages.medoids, later), "new"), ["area", "cluster"])
            .where("not (old <=> new)").join(stages.medoids, ["area", "cluster"]).select("area", "cluster", "occurrences", "old", "new"))
    assert normalize_rows(got.collect()) == normalize_rows(full.collect()) and got.count() > 0
    assert resolve.changed_links(stages.linked, stages.medoids, stages.register, stages.register).count() == 0
