"""The report jobs write exactly what the standalone queries return."""

import math

import pytest

from tablelens.plans import listing_jobs as LJ
from tablelens.plans import venue_jobs as VJ
from tablelens.plans.reports import run_concurrently
from tests.conftest import data_folder


def _rows(df):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 9)
        return v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def _written(spark, manifest):
    out = {}
    for row in manifest.collect():
        table = spark.read.parquet(row["path"])
        assert table.count() == row["rows"]
        out[row["report"]] = table
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_market_report_matches_queries(spark, scale):
    folder = data_folder(scale)
    written = _written(spark, LJ.run_listing_market_report(spark, folder))
    assert sorted(written) == ["monthly_seasonality", "sale_speed_segments", "town_ranking"]
    for name, job in [
        ("sale_speed_segments", LJ.run_sale_speed_segments),
        ("monthly_seasonality", LJ.run_monthly_seasonality),
        ("town_ranking", LJ.run_town_ranking),
    ]:
        alone = job(spark, folder)
        assert written[name].columns == alone.columns
        assert _rows(written[name]) == _rows(alone), name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_venue_market_report_matches_queries(spark, scale):
    folder = data_folder(scale)
    written = _written(spark, VJ.run_venue_market_report(spark, folder))
    for name, job in [
        ("category_share", VJ.run_venue_category_share),
        ("district_mix", VJ.run_venue_district_mix),
        ("chain_share_by_category", VJ.run_venue_chain_share_by_category),
        ("median_seats", VJ.run_venue_median_seats),
        ("seats_describe", VJ.run_venue_seats_describe),
        ("top_chains", VJ.run_venue_top_chains),
        ("bill_by_district", VJ.run_venue_bill_by_district),
        ("price_level_share", VJ.run_venue_price_level_share),
        ("rating_drivers", VJ.run_venue_rating_drivers),
    ]:
        alone = job(spark, folder)
        assert written[name].columns == alone.columns
        assert _rows(written[name]) == _rows(alone), name


def test_quality_report_carries_each_check(spark):
    folder = data_folder("sf0.01")
    report = LJ.run_listing_quality_report(spark, folder)
    values = {(r["check"], r["item"], r["metric"]): r["value"] for r in report.collect()}
    duration = LJ.run_listing_duration_stats(spark, folder).collect()[0]
    for metric in ("min_de", "max_de", "avg_de", "med_de"):
        assert float(values[("duration", None, metric)]) == pytest.approx(duration[metric])
    profile = {r["parameter"]: r for r in LJ.run_listing_feature_profile(spark, folder).collect()}
    for parameter, row in profile.items():
        for metric in ("min", "max", "avg", "med", "p99"):
            got = values[("feature_profile", parameter, metric)]
            assert (got is None and row[metric] is None) or float(got) == pytest.approx(row[metric])


def test_run_concurrently_keeps_order():
    builders = [(lambda i=i: i * i) for i in range(20)]
    assert run_concurrently(builders, threads=4) == [i * i for i in range(20)]
    assert run_concurrently([]) == []
