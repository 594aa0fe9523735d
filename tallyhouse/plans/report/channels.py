"""Map sales channels and storefronts to reporting platforms and countries.

Names are matched exactly, the first matching rule applies, and unmatched values default to 'Other'.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.rules import Rule, first_match
from tallyhouse.functions.text import contains_ignore_case

OTHER = "Other"
PARTNER = "Marketplace Partner"

# Channel names used in the sales feed. Together they make up the consumer business.
WEBSHOPS = ("Webshop Country1", "Webshop Country2")
MARKETPLACES = (
    "Amazon",
    "Amazon DE",
    "Amazon ES",
    "Amazon IT",
    "Amazon FR",
    "Amazon NL",
    "Amazon SE",
    "Amazon PL",
    "Pan-EU",
    PARTNER,
)

# Channel names used in the unit plan: its marketplaces, and the channels that have targets.
PLAN_MARKETPLACES = (
    "Amazon DE",
    "Amazon ES",
    "Amazon FR",
    "Amazon IT",
    PARTNER,
    "Pan-EU",
)
PLAN_TARGET_CHANNELS = ("Amazon DE", "Amazon ES", *WEBSHOPS, PARTNER)
PLAN_CHINA_CHANNEL = "TMALL"

# Maps Amazon storefronts to internal country codes, which are not all ISO codes.
STOREFRONT_COUNTRIES = {
    "Amazon Germany": "DE",
    "Amazon FBA Germany": "DE",
    "Amazon FBA Italy": "IT",
    "Amazon FBA Spain": "ES",
    "Amazon FBA France": "FR",
    "Amazon FBA Netherlands": "NL",
    "Amazon FBA Sweden": "SW",
    "Amazon FBA Poland": "PO",
}

CHANNEL_COLUMN = "order_referrer_grouping"
STOREFRONT_COLUMN = "order_referrer_name"
PLATFORM_LEVELS = ("main_platform", "platform_detailed", "platform_detailed_country")


@cache
def is_consumer_sale() -> Column:
    """Return whether a sales row comes from a webshop or a marketplace."""
    return F.col(CHANNEL_COLUMN).isin(*WEBSHOPS, *MARKETPLACES)


@cache
def sales_platforms() -> dict[str, Column]:
    """Return expressions for the three platform levels of a sales row."""
    channel = F.col(CHANNEL_COLUMN)
    storefront = F.col(STOREFRONT_COLUMN)
    in_china = channel.contains("China")
    storefront_rules = [
        *(
            (storefront == name, f"Amazon {code}")
            for name, code in STOREFRONT_COUNTRIES.items()
        ),
        (storefront == PARTNER, PARTNER),
    ]
    levels = (
        # Only the top level matches China case-insensitively.
        _classify_main_platform(
            channel, MARKETPLACES, contains_ignore_case(channel, "china")
        ),
        _classify_detailed_platform(channel, in_china),
        _classify_outlet(channel, storefront_rules, in_china),
    )
    return dict(zip(PLATFORM_LEVELS, levels))


def plan_platforms() -> dict[str, Column]:
    """Return expressions for the three platform levels of a plan row.

    At country level, only 'Amazon SP' maps to Spain; the plan's 'Amazon ES' maps to 'Other'.
    """
    channel = F.col("sales_channel")
    in_china = channel == PLAN_CHINA_CHANNEL
    country_rules = [
        (channel.isin("Amazon DE", "Amazon IT", PARTNER), channel),
        (channel == "Amazon SP", "Amazon ES"),
    ]
    levels = (
        _classify_main_platform(channel, PLAN_MARKETPLACES, in_china),
        _classify_detailed_platform(channel, in_china),
        _classify_outlet(channel, country_rules, in_china),
    )
    return dict(zip(PLATFORM_LEVELS, levels))


def country_code() -> Column:
    """Return the booking country of a sales row. Webshops and partners count as domestic (DE)."""
    channel = F.col(CHANNEL_COLUMN)
    storefront = F.col(STOREFRONT_COLUMN)
    rules = [
        (channel.isin(*WEBSHOPS, "Shopify") | storefront.isin("Amazon", PARTNER), "DE"),
        *((storefront == name, code) for name, code in STOREFRONT_COUNTRIES.items()),
        (channel == "B2B", "DE"),
        (channel.contains("China"), "CH"),
    ]
    return first_match(rules, OTHER)


def _classify_main_platform(
    channel: Column, marketplaces: tuple[str, ...], in_china: Column
) -> Column:
    rules = [
        (channel.isin(*WEBSHOPS), "D2C"),
        (channel.isin(*marketplaces), "Marketplace"),
        (channel == "B2B", "B2B-Retail"),
        (in_china, "China"),
    ]
    return first_match(rules, OTHER)


def _classify_detailed_platform(channel: Column, in_china: Column) -> Column:
    region_rules = [
        (channel.isin("Amazon", "Amazon DE"), "Amazon DE"),
        (channel.startswith("Amazon"), "Amazon Pan-EU"),
        (channel == PARTNER, PARTNER),
    ]
    return _classify_outlet(channel, region_rules, in_china)


def _classify_outlet(
    channel: Column, marketplace_rules: list[Rule], in_china: Column
) -> Column:
    """Classify a channel for the detailed levels, which differ only in their marketplace rules."""
    webshop_rule = (channel.isin(*WEBSHOPS), channel)
    wholesale_rules = [(channel == "B2B", "B2B"), (in_china, "China")]
    return first_match([webshop_rule, *marketplace_rules, *wholesale_rules], OTHER)
