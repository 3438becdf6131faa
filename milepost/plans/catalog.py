"""Select a run's feeds from the public catalogue and input lists, applying the ignore list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import null_to_empty, trim_to_null
from milepost.functions.urls import last_path_segment, looks_like_feed, url_file_name
from milepost.operators.joins import lookup_join
from milepost.operators.numbering import with_row_number, paginate
from milepost.operators.selection import top_per_group
from milepost.plans.feeds import get_latest_downloads
from milepost.settings import TRANSPORT_COUNTRIES, CatalogPicks, FeedChoice

# Words in a catalogue entry that suggest a national rail feed; each scores one point.
RAIL_KEYWORDS = (
    "rail",
    "railway",
    "train",
    "railways",
    "national",
    "sncf",
    "db",
    "tgv",
    "ic",
    "intercity",
)
# Names that configured sources use in place of a country code.
CONFIGURED_COUNTRY_NAMES = {"FR": "france", "DE": "germany", "GB": "great-britain"}


def _clean_catalog_value(column: str) -> Column:
    """Trim a catalogue value, returning null if it is blank or ``nan`` (the export's marker for missing values)."""
    value = F.trim(column)
    return F.when(~value.isin("", "nan"), value)


def _select_entries_with_url(catalog: DataFrame) -> DataFrame:
    """Add ``url`` (preferring the hosted copy) and ``country``, and drop entries without a URL."""
    url = F.coalesce(
        _clean_catalog_value("url_latest"), _clean_catalog_value("url_direct")
    )
    return catalog.withColumns({"url": url, "country": F.upper("country_code")}).filter(
        "url IS NOT NULL"
    )


def _is_in_countries(countries: Sequence[str]) -> Column:
    return F.col("country").isin([code.upper() for code in countries])


def select_top_feeds(
    catalog: DataFrame, selection: FeedChoice = FeedChoice()
) -> DataFrame:
    """Select active GTFS feeds: those with the requested ids, or else each country's likeliest national rail feeds.

    When ranking by country, unofficial feeds are used only if the country has no official ones.
    """
    is_official = F.lower(null_to_empty("is_official")).isin("true", "t", "1")
    search_text = F.lower(F.concat_ws(" ", "name", "provider", "note"))
    keyword_score = sum(
        search_text.contains(keyword).cast("int") for keyword in RAIL_KEYWORDS
    )
    candidates = _select_entries_with_url(
        catalog.filter("lower(data_type) = 'gtfs' AND lower(status) = 'active'")
    ).withColumns(
        {
            "official": is_official,
            "score": keyword_score
            + _clean_catalog_value("municipality").isNull().cast("int")
            + 2 * is_official.cast("int"),
        }
    )
    if selection.feed_ids:
        selected_feeds = candidates.filter(
            F.lower(F.trim("id")).isin(
                [feed_id.lower() for feed_id in selection.feed_ids]
            )
        )
    else:
        order_by = [F.desc("official"), F.desc("score"), "row_no"]
        top_feeds = top_per_group(
            candidates.filter(_is_in_countries(selection.countries)),
            ["country"],
            order_by,
            selection.per_country,
            "place",
        )
        selected_feeds = top_feeds.selectExpr(
            "*", "max(official) OVER (PARTITION BY country) AS has_official"
        ).filter("official = has_official")
    direct_url = _clean_catalog_value("url_direct")
    return selected_feeds.select(
        "country",
        "row_no",
        F.coalesce(
            *map(_clean_catalog_value, ("id", "provider", "name")),
            F.lit("unknown_operator"),
        ).alias("operator"),
        "url",
        F.when(direct_url != F.col("url"), direct_url).alias("fallback_url"),
        "score",
    )


def select_first_feeds(
    catalog: DataFrame,
    countries: Sequence[str] = TRANSPORT_COUNTRIES,
    per_country: int = 3,
) -> DataFrame:
    """Select each country's first entries whose URL looks like a feed, regardless of status. No URL is fetched."""
    candidates = (
        _select_entries_with_url(catalog)
        .filter(_is_in_countries(countries) & looks_like_feed("url"))
        .select("country", "row_no", "url")
    )
    return top_per_group(
        candidates, ["country"], ["row_no"], per_country, "position"
    ).select("country", "position", "row_no", "url")


def build_rail_sources(
    feeds: DataFrame, catalog: DataFrame, selection: FeedChoice = FeedChoice()
) -> DataFrame:
    """List a rail run's sources in order: configured feeds with a target or blank country, then catalogue feeds."""
    codes = [code.upper() for code in selection.countries]
    allowed_countries = [
        "",
        *map(str.lower, codes),
        *(name for code, name in CONFIGURED_COUNTRY_NAMES.items() if code in codes),
    ]
    configured_feeds = get_latest_downloads(feeds).filter(
        F.lower(F.trim(null_to_empty("country"))).isin(allowed_countries)
    )
    sources = configured_feeds.selectExpr(
        "'configured' AS origin", "url", "operator", "country", "feed_id"
    ).unionByName(
        select_top_feeds(catalog, selection).withColumn("origin", F.lit("catalog")),
        allowMissingColumns=True,
    )
    ranked_sources = paginate(
        sources,
        ["feed_id", "country", F.desc("score"), "row_no"],
        selection.max_feeds or None,
    )
    return ranked_sources.selectExpr(
        "int(position) AS position", "origin", "url", "operator", "country"
    )


def build_url_country_lookup(catalog: DataFrame) -> DataFrame:
    """Map each ``url`` and ``file_name`` to the first country listed for it in the catalogue.

    ``countries`` is the number of distinct countries per key, which reveals ambiguous names such as ``latest.zip``.
    """
    country = F.upper(trim_to_null("country_code")).alias("country")
    url = F.explode(
        F.array(_clean_catalog_value("url_latest"), _clean_catalog_value("url_direct"))
    ).alias("url")
    urls = catalog.select("row_no", country, url).filter(
        "country IS NOT NULL AND url IS NOT NULL"
    )
    lookup_keys = urls.withColumn("file_name", url_file_name("url")).unpivot(
        ["row_no", "country"], ["url", "file_name"], "kind", "lookup"
    )
    return (
        lookup_keys.filter("lookup != ''")
        .groupBy("kind", "lookup", "country")
        .agg(F.min("row_no").alias("row_no"))
        .groupBy("kind", "lookup")
        .agg(
            F.min_by("country", "row_no").alias("country"),
            F.min("row_no").alias("row_no"),
            F.count("*").alias("countries"),
        )
    )


def manifest(
    entries: DataFrame, ignore_list: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Deduplicate input list entries by address, drop ignored ones, and number the rest by first appearance.

    The country comes from the address's first line, falling back to a catalogue match by URL or file name, and then
    to the earliest line that specifies one.
    """
    line = F.struct("file_id", "line_no")
    has_country = F.col("country").isNotNull()
    addresses = entries.groupBy("entry").agg(
        F.min(line).alias("first_line"),
        F.min(F.when(has_country, F.struct(line.alias("line"), "country"))).alias(
            "stated"
        ),
    )
    addresses = addresses.join(
        ignore_list.selectExpr("url AS entry").distinct(), "entry", "left_anti"
    )
    country_lookup = build_url_country_lookup(catalog)
    for kind, join_key in (
        ("url", F.col("entry")),
        ("file_name", last_path_segment("entry")),
    ):
        lookup_df = country_lookup.filter(F.col("kind") == kind).selectExpr(
            "lookup", f"country AS by_{kind}"
        )
        addresses = lookup_join(
            addresses.withColumn("lookup", join_key), lookup_df, ["lookup"]
        )

    def tag_origin(column: str, origin: str) -> Column:
        return F.when(
            F.col(column).isNotNull(),
            F.struct(F.col(column).alias("country"), F.lit(origin).alias("origin")),
        )

    stated_country = tag_origin("stated.country", "stated")
    first_line_country = F.when(
        F.col("stated.line") == F.col("first_line"), stated_country
    )
    resolved_country = F.coalesce(
        first_line_country,
        tag_origin("by_url", "url"),
        tag_origin("by_file_name", "file_name"),
        stated_country,
    )
    resolved_df = addresses.select(
        "entry", "first_line.*", resolved_country.alias("answer")
    )
    return with_row_number(resolved_df, ["file_id", "line_no"], "position").select(
        "entry", "position", "answer.*"
    )


def build_feed_list(
    entries: DataFrame,
    ignore_list: DataFrame,
    catalog: DataFrame,
    selection: CatalogPicks,
) -> DataFrame:
    """Return the ``url`` and ``listed_country`` of a run's inputs, from the manifest and the first catalogue feeds.

    Ignored URLs are dropped. The rest are deduplicated, keeping the first non-null country and preferring the manifest.
    """
    manifest_feeds = manifest(entries, ignore_list, catalog).selectExpr(
        "entry AS url", "country", "1 AS origin", "position"
    )
    catalog_feeds = select_first_feeds(
        catalog, selection.countries, selection.per_country
    ).join(ignore_list, "url", "left_anti")
    priority = F.when(F.col("country").isNotNull(), F.struct("origin", "position"))
    return (
        manifest_feeds.union(catalog_feeds.selectExpr("url", "country", "2", "row_no"))
        .groupBy("url")
        .agg(F.min_by("country", priority).alias("listed_country"))
    )


def find_urls_without_trips(feeds: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the URLs whose latest download is not the ``source`` of any of the long-distance ``trips``."""
    latest_downloads = get_latest_downloads(feeds).selectExpr(
        "string(feed_id) AS source", "url"
    )
    return latest_downloads.join(
        trips.select("source").distinct(), "source", "left_anti"
    ).select("url")


def merge_ignore_list(
    ignore_list: DataFrame, urls_without_trips: DataFrame
) -> DataFrame:
    """Merge URLs that produced no trips into the ignore list, with one row per URL. All existing entries are kept."""
    return (
        ignore_list.selectExpr("url", "true AS old")
        .union(urls_without_trips.selectExpr("url", "false AS old"))
        .groupBy("url")
        .agg(
            F.bool_or("old").alias("was_listed"),
            (~F.bool_and("old")).alias("is_barren"),
        )
    )
