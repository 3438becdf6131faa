"""Clean the country reference table and map free text to country codes, using that table or built-in names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.countries import country_code
from milepost.functions.text import is_blank, trim_to_null

COUNTRY_ATTRIBUTES = (
    "country_name_en",
    "country_name_fr",
    "iso3_code",
    "eu_member",
    "efta_member",
    "candidate_member",
)


def clean_countries(raw_countries: DataFrame) -> DataFrame:
    """Deduplicate by ``country_code``, mapping UK to GB and taking the minimum non-null value of each attribute."""
    is_uk = F.lower("name_engl").contains("united kingdom")
    code = F.when(is_uk | (F.upper("cntr_id") == "UK"), "GB").otherwise(
        F.upper("cntr_id")
    )
    iso3 = F.when(is_uk | ((code == "GB") & is_blank("iso3_code")), "GBR").otherwise(
        F.col("iso3_code")
    )
    values = (
        F.trim("name_engl"),
        F.trim("name_fren"),
        iso3,
        "eu_stat",
        "efta_stat",
        "cc_stat",
    )
    return (
        raw_countries.filter(F.col("cntr_id").isNotNull())
        .groupBy(code.alias("country_code"))
        .agg(
            *(
                F.min(value).alias(name)
                for value, name in zip(values, COUNTRY_ATTRIBUTES)
            )
        )
    )


def normalize_country_column(
    df: DataFrame, column: str, countries: DataFrame | None
) -> DataFrame:
    """Replace free text in ``column`` with a country code, matching on code, ISO3 code or name.

    Unmatched values are trimmed and upper-cased; blank values become null.
    """
    text = trim_to_null(column)
    if countries is None:
        return df.withColumn(column, F.upper(text))
    aliases = F.explode(
        F.array("country_code", "country_name_en", "country_name_fr", "iso3_code")
    )
    code_lookup = (
        countries.select("country_code", aliases.alias("spelling"))
        .groupBy(F.lower(F.trim("spelling")).alias("_spelling"))
        .agg(F.min("country_code").alias("_code"))
    )
    return (
        df.join(code_lookup, F.lower(text) == F.col("_spelling"), "left")
        .withColumn(column, F.coalesce("_code", F.upper(text)))
        .drop("_spelling", "_code")
    )


def resolve_default_countries(
    feeds: DataFrame, fallback: str | None = None
) -> DataFrame:
    """Resolve each feed's ``default_country`` from ``listed_country`` if the column exists, else by built-in names."""
    code = (
        F.col("listed_country")
        if "listed_country" in feeds.columns
        else country_code("country")
    )
    return feeds.select(
        "feed_id", F.coalesce(code, F.lit(fallback)).alias("default_country")
    )


def resolve_feed_countries(feeds: DataFrame, countries: DataFrame) -> DataFrame:
    """Resolve each feed's ``default_country`` from built-in names and its ``rail_country`` from ``countries``."""
    feed_countries = feeds.select(
        "feed_id",
        country_code("country").alias("default_country"),
        F.col("country").alias("rail_country"),
    )
    return normalize_country_column(feed_countries, "rail_country", countries)
