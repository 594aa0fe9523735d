"""Rules for selecting the cost records that the report counts as product marketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.rules import first_match
from tallyhouse.functions.text import contains_ignore_case
from tallyhouse.plans.report.channels import OTHER
from tallyhouse.plans.report.settings import ReportSettings

MARKETING_COST_TYPE = "Marketing"

# Maps each advertising platform to the business segment it serves.
AD_PLATFORMS = {
    "AMAZON": "Marketplace",
    "FACEBOOK": "D2C",
    "GOOGLE": "D2C",
    "MICROSOFT": "D2C",
}

# Campaign name keywords that indicate it does not advertise a specific product.
NON_PRODUCT_WORDS = ("test", "brand", "video")


def is_marketing_spend() -> Column:
    """Return whether a cost record has positive marketing spend, regardless of campaign."""
    return (F.col("cost_type") == MARKETING_COST_TYPE) & (F.col("spend") > 0)


def inclusion_checks(settings: ReportSettings) -> dict[str, Column]:
    """Return the conditions a cost record must meet to be reported, keyed by exclusion reason."""
    campaign = F.col("campaign_name")
    return {
        "date": settings.covers("cost_date"),
        "cost_type": F.col("cost_type") == MARKETING_COST_TYPE,
        "no_spend": F.col("spend") > 0,
        "platform": F.col("cost_platform").isin(*AD_PLATFORMS),
        "no_campaign": campaign.isNotNull(),
        **{word: ~contains_ignore_case(campaign, word) for word in NON_PRODUCT_WORDS},
    }


def cost_main_platform() -> Column:
    """Map a cost record's advertising platform to its ``main_platform``."""
    platform = F.col("cost_platform")
    return first_match(
        ((platform == name, segment) for name, segment in AD_PLATFORMS.items()), OTHER
    )
