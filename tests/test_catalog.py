"""Test feed selection settings on a catalog in its published CSV format."""

import pytest

from milepost.plans import catalog
from milepost.settings import FeedChoice
from milepost.sources.tables import Tables
from tests.support import make_feed, sorted_rows, write_table

CATALOG = """id,data_type,status,location.country_code,is_official,name,urls.direct_download
fr-1,gtfs,active,FR,False,"National Railways, TGV",https://a.example/1.zip
fr-2,gtfs,active,FR,True,Bus,https://a.example/2.zip
de-1,gtfs,active,DE,,Bus,https://a.example/3.zip
de-2,gtfs,active,DE,,Rail,https://a.example/4.zip
de-3,gtfs,active,DE,,Bus,https://a.example/5.zip
us-1,gtfs,active,US,,Bus,https://a.example/6.zip
"""


@pytest.fixture
def tables(spark, tmp_path):
    (tmp_path / "feed_catalog.csv").write_text(CATALOG)
    write_table(tmp_path / "feeds.parquet", "feeds", make_feed(1, {})["feeds"])
    return Tables(spark, str(tmp_path))


def test_official_feeds_exclude_unofficial_feeds_in_same_country(tables):
    selected_feeds = catalog.select_top_feeds(tables.catalog, FeedChoice(per_country=2))
    assert sorted_rows(selected_feeds, "operator", "score") == [
        ("de-1", 1),
        ("de-2", 2),
        ("fr-2", 3),
    ]


def test_explicit_feed_ids_override_countries_and_scores(tables):
    assert sorted_rows(
        catalog.select_top_feeds(tables.catalog, FeedChoice(feed_ids=("US-1", "fr-1"))),
        "operator",
    ) == [("fr-1",), ("us-1",)]


@pytest.mark.parametrize(
    ("choice", "operators"),
    [
        (FeedChoice(max_feeds=0), ["rail", "de-2", "fr-2"]),
        (FeedChoice(max_feeds=2), ["rail", "de-2"]),
        (FeedChoice(("de",)), ["de-2"]),
    ],
)
def test_sources_respect_country_filter_and_max_feeds(tables, choice, operators):
    assert sorted_rows(
        catalog.build_rail_sources(tables.feeds, tables.catalog, choice),
        "position",
        "operator",
    ) == list(enumerate(operators, 1))
