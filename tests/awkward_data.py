"""Generate random test tables in which edge cases are common.

Each column is sampled from a small pool of values around the boundaries that matter to the jobs.
The first value in a pool is sampled most often, which makes it a hot key.
"""

import math
import random
from datetime import date, datetime, timedelta

from tallyhouse.plans.report import channels
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import Table
from tests.building import DataFolder

DAYS = [date.fromisoformat(day) for day in """
        2024-09-30 2024-09-29 2024-09-23 2024-09-03 2024-09-02 2024-09-01 2024-08-31 2024-10-01
        2024-05-01 2024-04-30 2021-04-01 2021-03-31 2021-01-01 2023-01-01
    """.split()]
TIMESTAMPS = [datetime.fromisoformat(timestamp) for timestamp in """
        2024-09-20T10:00:00 2024-09-20T10:00:00.500000 2024-09-08T00:30:00 2024-09-08T01:30:00
        2024-09-01T00:00:00 2024-08-31T23:59:59 2024-08-17T00:00:00 2024-10-01T00:00:00
        2024-09-23T00:00:00 2024-09-28T23:00:00 2024-08-20T08:00:00 2024-07-10T12:00:00
    """.split()]
MASTERS = ["M1", "M2", "m1", "M3", ""]
LISTINGS = [
    "B0XYZ12345",
    "L1",
    "L2",
    "l1",
    "L1 ",
    "P1",
    "B0QRS67890",
    "\uff5e",
    "\U0001f600",
]
PARENTS = ["P1", "P2", "p1", "L2", "P3", "P4", "P5"]
BRANDS = ["Brand A", "Brand B", "brand a"]
ACCOUNTS = ["North", "South"]
CHANNELS = [
    "Amazon",
    *channels.WEBSHOPS,
    "Amazon DE",
    "Amazon ES",
    "Pan-EU",
    channels.PARTNER,
]
EDGE_CASE_CHANNELS = [
    "B2B",
    "Shopify",
    "Amazon China",
    "CHINA mall",
    "Amazon ",
    "Amazon SP",
    "TMALL",
]
VARIANT_IDS = [1, 2, 3, 4, 5, 3626620, 7231279]
SUPPLIER_IDS = [10, 2356, 1191, 1895]
SETTING_DAYS = [1, 0, -3, 6, 7, 10, 50, 115]
AMOUNTS = [8.0, 0.0, -2.5, 0.25, 100.5]
FLOAT_VALUES = [1.5, 2.0, 0.0, -0.0, -1.0, 3.25, 1e6, 7.0, 9.0, 0.1, math.nan, math.inf]


def _fill(
    folder: DataFolder,
    rng: random.Random,
    table: Table,
    size: int | list,
    filled: tuple[str, ...] = (),
    **pools: list,
) -> None:
    """Write ``size`` random rows plus some duplicates, or one row per ID if ``size`` is a list."""

    def sample_value(column: str) -> object:
        if column not in filled and rng.random() < 0.05:
            return None
        return pools[column][0] if rng.random() < 0.4 else rng.choice(pools[column])

    def generate_row() -> dict:
        return {column: sample_value(column) for column in pools}

    if isinstance(size, list):
        rows = [{next(iter(table.columns)): key, **generate_row()} for key in size]
    else:
        rows = [generate_row() for _ in range(size)]
        rows += rng.choices(rows, k=size // 5)
    for duplicate in rng.choices(rows, k=30) if "loaded_at" in pools else []:
        rows.append({**duplicate, "loaded_at": sample_value("loaded_at")})
    rng.shuffle(rows)
    folder.add(table, *rows[::2])
    folder.add(table, *rows[1::2])


def write_edge_case_tables(folder: DataFolder, seed: int) -> DataFolder:
    """Populate every input table in ``folder`` with random edge-case data."""
    rng = random.Random(seed)
    _write_sales_tables(folder, rng)
    _write_order_tables(folder, rng)
    _write_modelling_tables(folder, rng)
    return folder


def _write_sales_tables(folder: DataFolder, rng: random.Random) -> None:
    def generate_ad_links() -> list:
        pools = {
            "parent_asin": PARENTS,
            "brand_asin": BRANDS,
            "merchant_customer_id": ACCOUNTS,
        }
        link = {name: rng.choice([*pool, *pool, None]) for name, pool in pools.items()}
        return rng.choice([[], [link], [link, link, None]])

    _fill(
        folder,
        rng,
        schemas.SALES,
        900,
        filled=("order_id", "loaded_at"),
        order_id=list(range(6)),
        order_external_id=["X1", "X2", "x1", ""],
        customer_surrogate_key=list(range(6)),
        item_variation_id=list(range(22)),
        order_purchased_on=DAYS,
        order_referrer_grouping=CHANNELS * 3 + EDGE_CASE_CHANNELS,
        order_referrer_name=[
            *channels.STOREFRONT_COUNTRIES,
            "Amazon",
            channels.PARTNER,
            "Shop",
        ],
        data_source=["erp"] * 8 + ["marketing_costs", "targets_table"],
        order_status_group=["Shipped"],
        order_brand_name=BRANDS,
        item_group=["Product"],
        item_quantity_4er=[1, 0, 2, 5],
        shipping_probability=[1.0, 0.0, 0.5, 0.75, 1.5],
        **dict.fromkeys(
            ("item_revenue_gross", "item_revenue_net", "unit_cost"), AMOUNTS
        ),
        **dict.fromkeys(("fulfillment_cost", "referrer_fee"), AMOUNTS),
        is_existing_customer=[False, True],
        is_existing_customer_channel=[True, False],
        loaded_at=TIMESTAMPS,
    )
    _fill(
        folder,
        rng,
        schemas.PRODUCTS,
        list(range(2, 24)) + [0],
        master_id=MASTERS,
        product_asin=LISTINGS,
        product_launched_on=DAYS,
        item_created_at=TIMESTAMPS[:2],
        brand=BRANDS,
        product_type=["Bars"],
        product_title=["Cocoa", "Cocoa ", 'A "long" title' * 50],
        quantity=[30],
        ad_links=[generate_ad_links() for _ in range(20)],
    )
    _fill(
        folder,
        rng,
        schemas.SNAPSHOTS,
        90,
        filled=("feed", "snapshot_date"),
        snapshot_date=DAYS[:9],
        feed=["inventory", "pricing", "pricing", "pricing", "Pricing"],
        master_id=MASTERS,
        product_asin=LISTINGS,
        **dict.fromkeys(
            ("daily_total_quantity", "list_price", "list_price_d2c"), AMOUNTS
        ),
    )
    _fill(
        folder,
        rng,
        schemas.COSTS,
        300,
        cost_date=DAYS,
        asin=PARENTS,
        merchant_customer_id=ACCOUNTS,
        cost_platform=["AMAZON", "GOOGLE", "FACEBOOK", "MICROSOFT", "amazon"],
        cost_type=["Marketing"] * 4 + ["marketing"],
        campaign_name=[
            "Spring",
            "",
            "Summer",
            "conTEST",
            "BRAND video",
            "Video",
            "Été\nsale",
        ],
        **dict.fromkeys(("clicks", "impressions"), [0, 3, 40]),
        **dict.fromkeys(("spend", "conversions", "conversions_value"), AMOUNTS),
    )
    _fill(
        folder,
        rng,
        schemas.UNIT_PLANS,
        200,
        plan_date=DAYS,
        brand=BRANDS,
        sales_channel=["Amazon DE", "Amazon IT", *CHANNELS, *EDGE_CASE_CHANNELS],
        asin=[*LISTINGS, "unlisted"],
        sold_units=[4, 0, 9],
        plan_version=["2024-05-17"] * 3 + ["2024-01-01"],
    )


def _write_order_tables(folder: DataFolder, rng: random.Random) -> None:
    order_ids = list(range(5))
    line_ids = list(range(130))
    times = TIMESTAMPS + [
        TIMESTAMPS[0] - timedelta(hours=31 * step) for step in range(40)
    ]
    _fill(
        folder,
        rng,
        schemas.ORDER_LINES,
        line_ids[:120],
        filled=("ordr_id",),
        ordr_id=order_ids,
        sale_date=TIMESTAMPS,
        ordr_type_id=["ordr"] * 6 + ["ORDR", "quote"],
        variant_id=[*VARIANT_IDS, 99],
        vendor_id=SUPPLIER_IDS,
        fulfillment_vendor_id=SUPPLIER_IDS,
        ordr_item_status_id=[
            "SHIPD",
            "COMPL",
            "BKORD",
            "cncl",
            "CNCL",
            "AWAIT",
            "APPR",
        ],
    )
    _fill(
        folder,
        rng,
        schemas.PURCHASES,
        600,
        filled=("purchase_ordr_id",),
        purchase_ordr_id=list(range(8)),
        ordr_id=order_ids,
        purchase_ordr_date=times
        + [time + timedelta(minutes=m) for time in times for m in (1, 2)],
        purchase_ordr_status_id=["COMPL", "SHIPD", "COMPL", "SENT"],
        ordr_item_id=line_ids,
        purchase_ordr_item_status_id=["COMPL", "SENT"],
    )
    _fill(
        folder,
        rng,
        schemas.SHIPMENTS,
        400,
        filled=("ordr_shipment_id", "create_date"),
        ordr_shipment_id=list(range(8)),
        ordr_id=order_ids,
        ordr_item_id=line_ids,
        variant_id=VARIANT_IDS,
        create_date=times,
        shipment_date=TIMESTAMPS,
    )
    _fill(
        folder,
        rng,
        schemas.VARIANTS,
        VARIANT_IDS,
        filled=("product_id",),
        product_id=[1, 2],
        modified_date=TIMESTAMPS,
        modified_bs_user_id=[1, 2],
        display_status_id=[1],
        vendor_id=SUPPLIER_IDS,
        brand_id=[1, 11173, 10172, 10129, 10028],
        fitment_type_id=["CMTOR", "UNIV", "cmtor"],
    )
    _fill(
        folder,
        rng,
        schemas.SUPPLIER_SETTINGS,
        45,
        filled=("item_id", "supplier_id"),
        item_id=[*VARIANT_IDS, 97, 98],
        supplier_id=SUPPLIER_IDS,
        sort_priority=[2, 1, 1, 79, 80],
        inventory_behavior_type_id=["STD"] * 6 + ["ESD", "esd"],
        modified_date=TIMESTAMPS,
        **{
            name: SETTING_DAYS
            for name in schemas.SUPPLIER_SETTINGS.columns
            if "_days_" in name
        },
        quantities_available=[[5, -9], [], [None], [0, -1], [None, 2]],
    )


def _write_modelling_tables(folder: DataFolder, rng: random.Random) -> None:
    pools = {
        "int": [12, 0, 7, 250, 2**31 - 1],
        "double": FLOAT_VALUES,
        "string": [
            "INLAND",
            "NEAR BAY",
            "ISLAND",
            "inland",
            "NEAR OCEAN ",
            "",
            "\U0001f30a",
        ],
    }
    for table in (schemas.SHOP_DAYS, schemas.HOUSING_BLOCKS):
        columns = table.without("row_id").columns
        _fill(
            folder,
            rng,
            table,
            list(range(150)),
            **{c: pools[dtype] for c, dtype in columns.items()},
        )
