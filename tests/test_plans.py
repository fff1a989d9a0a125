"""Physical plans: Python runs only in the phi-K step, and scans read only the columns they need."""

import contextlib
import inspect
import io

import pytest

from tablelens.plans import listing_jobs, venue_jobs
from tests.conftest import data_folder

# The phi-K root finding is the one step that runs in Python (an Arrow-batched pandas UDF).
PYTHON_ALLOWED = {"run_venue_phik_matrix", "run_venue_rating_drivers"}

JOBS = [
    (name, fn)
    for module in (listing_jobs, venue_jobs)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.startswith("run_") and fn.__module__ == module.__name__
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name,job", JOBS, ids=[name for name, _ in JOBS])
def test_python_runs_only_for_phik(spark, name, job):
    text = plan_text(job(spark, data_folder("sf0.001")))
    uses_python = "ArrowEvalPython" in text or "BatchEvalPython" in text
    assert uses_python == (name in PYTHON_ALLOWED)


def test_scans_read_only_needed_columns(spark):
    folder = data_folder("sf0.001")
    text = plan_text(listing_jobs.run_listing_date_range(spark, folder))
    assert "ReadSchema: struct<first_day_exposition:date>" in text
    text = plan_text(listing_jobs.run_listing_metro_share(spark, folder))
    assert "ReadSchema: struct<city_id:string>" in text


TOWN_JOBS = [
    listing_jobs.run_town_ranking, listing_jobs.run_town_ranking_by_locality, listing_jobs.run_monthly_seasonality,
    listing_jobs.run_sale_speed_segments, listing_jobs.run_locality_type_resolution,
]


@pytest.mark.parametrize("job", TOWN_JOBS, ids=[job.__name__ for job in TOWN_JOBS])
def test_rows_are_not_shuffled_by_locality(spark, job):
    """With tables of listings too large to broadcast, the set of towns still is, as its size is known."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60kB")
    try:
        assert "SortMergeJoin [city_id" not in plan_text(job(spark, data_folder("sf0.1")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [venue_jobs.run_venue_duplicate_check, venue_jobs.run_venue_pairwise_chi2, venue_jobs.run_venue_rating_drivers])
def test_venue_tables_are_joined_before_several_steps_need_them(spark, job):
    assert "FullOuter" not in plan_text(job(spark, data_folder("sf0.001")))


def shuffles(spark, job) -> int:
    """How often ``job`` distributes rows anew when no table is small enough to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return plan_text(job(spark, data_folder("sf0.001"))).count("Exchange hashpartitioning")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_relistings_are_shuffled_once_after_the_join(spark):
    assert shuffles(spark, listing_jobs.run_listing_relistings) == 3  # both tables by id, then the equal flats


def test_listings_are_joined_once_for_sales_and_offers(spark):
    assert "Join [id#" not in plan_text(listing_jobs.run_listing_comparables(spark, data_folder("sf0.001")))
