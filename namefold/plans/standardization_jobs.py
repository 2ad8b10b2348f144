"""The finished survey: every form with the official school that its hand-typed name stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namefold.functions import text
from namefold.operators import linkage
from namefold.plans import official_jobs
from namefold.session import new_run_dir
from namefold.sources import tables
from namefold.sources.text_files import save_stage


def survey_standardization_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(form_id, area, name, code, school_area, official_name), one row per distinct survey line.

    Lines delivered twice count once. The run folder keeps two tables: ``typed_names``,
    to look names up in, and ``survey``, the result."""
    folder = new_run_dir(spark, "survey_standardization")
    lines = tables.load(spark, base_dir, "survey_responses").distinct().select(
        "form_id", text.area_code("province", "canton", "parish").alias("area"), text.clean_survey_name("school_name").alias("name"))
    lines = save_stage(lines, f"{folder}/lines")
    names = linkage.link_names(lines.where("name is not null").select("area", "name").distinct(),
                               official_jobs.register(spark, base_dir), tables.load(spark, base_dir, "area_neighbors"), folder)
    names = save_stage(names, f"{folder}/typed_names")
    return save_stage(lines.join(names, ["area", "name"], "left").select(
        "form_id", "area", "name", "code", "school_area", "official_name"), f"{folder}/survey")
