"""Full-refresh dimensions: dates, cities, employees, products and product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions import calendar
from starloom.functions.calendar import UNKNOWN, UNKNOWN_KEY
from starloom.operators.joins import lookup
from starloom.operators.numbering import Numbering, dense_numbers
from starloom.sources.tables import Sources

NOT_AVAILABLE = "N/A"


def with_unknown_member(members: DataFrame, key: str, **defaults: str) -> DataFrame:
    """Add the Unknown member that unmatched facts reference. ``defaults`` are SQL literals; other columns are null."""
    literals = ", ".join(
        f"{value} AS {column}"
        for column, value in {key: UNKNOWN_KEY, **defaults}.items()
    )
    return members.unionByName(
        members.sparkSession.sql(f"SELECT {literals}"), allowMissingColumns=True
    )


def _build_literal_defaults(value: str, *columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, f"'{value}'")


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Build the date dimension: one row per calendar day, with its fiscal period. Sunday is day 0 of the week."""
    dates = spark.range(
        0, (calendar.LAST_DAY - calendar.FIRST_DAY).days + 1, numPartitions=1
    ).selectExpr(
        f"date_add({calendar.literal(calendar.FIRST_DAY)}, CAST(id AS INT)) AS full_date"
    )
    members = dates.selectExpr(
        f"{calendar.date_key('full_date')} AS date_key",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        f"{calendar.calendar_month('full_date')} AS year_month",
        "day(full_date) AS day_of_month",
        "dayofweek(full_date) - 1 AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
        f"{calendar.fiscal_year('full_date')} AS fiscal_year",
        f"{calendar.fiscal_year_label('full_date')} AS fiscal_year_label",
        f"CAST(({calendar.fiscal_month_number('full_date')} + 2) div 3 AS INT) AS fiscal_quarter",
        f"{calendar.fiscal_month_number('full_date')} AS fiscal_month_number",
    )
    return with_unknown_member(
        members,
        "date_key",
        **_build_literal_defaults(
            UNKNOWN, "month_name", "year_month", "day_name", "fiscal_year_label"
        ),
    )


def join_cities_to_states(sources: Sources) -> DataFrame:
    """Join each city to its state's name, code, sales territory and country id."""
    states = sources.codes(
        "state_province",
        "state_province_id",
        "state_province_code",
        "lookup_name AS state_province_name",
        "sales_territory",
        "country_id",
    )
    return lookup(sources.clean("cities"), states, "state_province_id")


def city_dimension(sources: Sources, number: Numbering = dense_numbers) -> DataFrame:
    """Build the city dimension: one row per city, denormalized with its state and country."""
    country_columns = ["formal_name", "continent", "region", "subregion"]
    countries = sources.codes(
        "country", "country_id", "lookup_name AS country_name", *country_columns
    )
    geography_columns = [
        "state_province_name",
        "sales_territory",
        "country_name",
        *country_columns,
    ]
    members = lookup(
        join_cities_to_states(sources), countries, "country_id"
    ).selectExpr(
        "city_id",
        "city_name",
        "state_province_code",
        *geography_columns,
        "latitude",
        "longitude",
        "latest_recorded_population",
    )
    return with_unknown_member(
        number(members, "city_key", ["city_id"], 0),
        "city_key",
        **_build_literal_defaults(UNKNOWN, "city_name", *geography_columns),
        **_build_literal_defaults(NOT_AVAILABLE, "state_province_code"),
    )


def employee_dimension(
    sources: Sources, number: Numbering = dense_numbers
) -> DataFrame:
    """Build the employee dimension: one row per employee or salesperson."""
    members = (
        sources.clean("people")
        .filter("is_employee OR is_salesperson")
        .select(
            "person_id", "full_name", "preferred_name", "is_employee", "is_salesperson"
        )
        .fillna(False)
    )
    return with_unknown_member(
        number(members, "employee_key", ["person_id"], 0),
        "employee_key",
        **_build_literal_defaults(UNKNOWN, "full_name", "preferred_name"),
        is_employee="false",
        is_salesperson="false",
    )


def stock_item_dimension(
    sources: Sources, number: Numbering = dense_numbers
) -> DataFrame:
    """Build the product dimension: one row per product, with its color, package and supplier names."""
    items = sources.clean("stock_items")
    for lookup_type, id_column, name_column in (
        ("color", "color_id", "color_name"),
        ("package_type", "unit_package_id", "selling_package"),
        ("package_type", "outer_package_id", "buying_package"),
        ("supplier", "supplier_id", "supplier_name"),
    ):
        items = lookup(
            items,
            sources.codes(lookup_type, id_column, f"lookup_name AS {name_column}"),
            id_column,
        )
    members = items.selectExpr(
        "stock_item_id",
        "stock_item_name",
        "color_name",
        "brand",
        "item_size AS size",
        "selling_package",
        "buying_package",
        "supplier_name",
        "lead_time_days",
        "quantity_per_outer",
        "is_chiller_stock",
        "barcode",
        "tax_rate",
        "unit_price",
        "recommended_retail_price",
        "typical_weight_per_unit",
    ).fillna(
        {
            "color_name": NOT_AVAILABLE,
            "brand": NOT_AVAILABLE,
            "size": NOT_AVAILABLE,
            "is_chiller_stock": False,
        }
    )
    return with_unknown_member(
        number(members, "stock_item_key", ["stock_item_id"], 0),
        "stock_item_key",
        **_build_literal_defaults(
            UNKNOWN,
            "stock_item_name",
            "selling_package",
            "buying_package",
            "supplier_name",
        ),
        **_build_literal_defaults(NOT_AVAILABLE, "color_name", "brand", "size"),
        is_chiller_stock="false",
    )


def build_dimension(
    table_name: str, sources: Sources, number: Numbering = dense_numbers
) -> DataFrame:
    """Build the date, city, employee or product dimension by table name."""
    if table_name == "dim_date":
        return build_date_dimension(sources.spark)
    builders = {
        "dim_city": city_dimension,
        "dim_employee": employee_dimension,
        "dim_stock_item": stock_item_dimension,
    }
    return builders[table_name](sources, number)


def join_item_groups(sources: Sources, items: DataFrame) -> DataFrame:
    """Inner join ``items`` to their product categories, adding the category id and name (one row per pair)."""
    groups = sources.codes(
        "stock_group", "stock_group_id", "lookup_name AS stock_group_name"
    )
    item_groups = (
        sources.clean("stock_item_groups")
        .selectExpr("stock_item_id", "stock_group_id")
        .distinct()
    )
    return lookup(
        lookup(item_groups, groups, "stock_group_id", "inner"),
        items,
        "stock_item_id",
        "inner",
    )


def build_stock_item_group_bridge(
    sources: Sources, dim_stock_item: DataFrame
) -> DataFrame:
    """Build the many-to-many product/category bridge table. Aggregating across it counts an item once per category."""
    items = dim_stock_item.select("stock_item_id", "stock_item_key")
    return join_item_groups(sources, items).select(
        "stock_item_key", "stock_group_id", "stock_group_name"
    )
