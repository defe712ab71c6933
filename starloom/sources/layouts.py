"""Layouts and target tables for the 29 files exported by the order system."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from starloom.functions.naming import header_case, snake_case
from starloom.functions.readings import (
    ColumnParser,
    day,
    flag,
    identifier,
    integer,
    measurement,
    moment,
    money,
    text,
)
from starloom.sources.schema import CUSTOMERS, TABLES

# Source file columns that the star schema does not use.
_EXTRA_COLUMNS = {
    "Application.Countries.csv": ("LatestRecordedPopulation",),
    "Application.StateProvinces.csv": ("LatestRecordedPopulation",),
    "Purchasing.Suppliers.csv": (
        "SupplierCategoryID",
        "PrimaryContactPersonID",
        "AlternateContactPersonID",
        "DeliveryMethodID",
        "DeliveryCityID",
        "PostalCityID",
        "SupplierReference",
        "PaymentDays",
        "PhoneNumber",
        "WebsiteURL",
        "DeliveryAddressLine",
        "DeliveryLocationLat",
        "DeliveryLocationLong",
    ),
    "Sales.Customers.csv": (
        "AlternateContactPersonID",
        "IsStatementSent",
        "DeliveryLocationLat",
        "DeliveryLocationLong",
    ),
    "Sales.Invoices.csv": ("ContactPersonID", "AccountsPersonID", "PackedByPersonID"),
    "Sales.Orders.csv": ("ContactPersonID",),
}


@dataclass(frozen=True)
class WarehouseFile:
    """A file loaded into a source table or one code list in ``lookups``. ``headers`` maps columns to header names."""

    file_name: str
    table_name: str
    headers: Mapping[str, str]
    code_list: str | None = None

    @property
    def further_headers(self) -> dict[str, str]:
        """The column-to-header mapping for optional columns, which are loaded if present in the file."""
        return {
            snake_case(header): header
            for header in _EXTRA_COLUMNS.get(self.file_name, ())
        }


@dataclass(frozen=True)
class FileLayout:
    """A file loaded into its own table. ``columns`` maps required header names to parsers, with the key first."""

    file_name: str
    columns: Mapping[str, ColumnParser]
    loads_null_word_as_null: bool = False

    @property
    def table_name(self) -> str:
        """The target table name, e.g. ``customer_transactions`` for ``Sales.CustomerTransactions.csv``."""
        return snake_case(self.file_name.split(".")[1])

    @property
    def headers(self) -> dict[str, str]:
        """The mapping from table column names to file header names."""
        return {snake_case(header): header for header in self.columns}

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.headers))

    @property
    def typed_columns(self) -> list[str]:
        """The SQL expressions that parse the loaded columns into their target types."""
        return [
            f"{self.columns[header](column)} AS {column}"
            for column, header in self.headers.items()
        ]


def _build_table_file(
    file_name: str, table: str, **header_overrides: str
) -> WarehouseFile:
    columns = [column for column in TABLES[table].columns if column != "effective_date"]
    return WarehouseFile(
        file_name,
        table,
        {
            column: header_overrides.get(column, header_case(column))
            for column in columns
        },
    )


def _build_lookup_file(file_name: str, code_list: str, *columns: str) -> WarehouseFile:
    headers = {
        "lookup_id": header_case(f"{code_list}_id"),
        "lookup_name": header_case(f"{code_list}_name"),
    }
    return WarehouseFile(
        file_name,
        "lookups",
        headers | {column: header_case(column) for column in columns},
        code_list,
    )


# Source files for the star schema. A full load requires all of them.
WAREHOUSE_FILES = (
    _build_table_file("Application.Cities.csv", "cities"),
    _build_lookup_file(
        "Application.Countries.csv",
        "country",
        "formal_name",
        "continent",
        "region",
        "subregion",
    ),
    _build_lookup_file("Application.DeliveryMethods.csv", "delivery_method"),
    _build_table_file("Application.People.csv", "people"),
    _build_lookup_file(
        "Application.StateProvinces.csv",
        "state_province",
        "state_province_code",
        "sales_territory",
        "country_id",
    ),
    _build_lookup_file("Purchasing.Suppliers.csv", "supplier"),
    _build_lookup_file("Sales.BuyingGroups.csv", "buying_group"),
    _build_lookup_file("Sales.CustomerCategories.csv", "customer_category"),
    _build_table_file("Sales.Customers.csv", CUSTOMERS),
    _build_table_file("Sales.InvoiceLines.csv", "invoice_lines"),
    _build_table_file("Sales.Invoices.csv", "invoices"),
    _build_table_file("Sales.OrderLines.csv", "order_lines"),
    _build_table_file("Sales.Orders.csv", "sales_orders"),
    _build_lookup_file("Warehouse.Colors.csv", "color"),
    _build_lookup_file("Warehouse.PackageTypes.csv", "package_type"),
    _build_lookup_file("Warehouse.StockGroups.csv", "stock_group"),
    _build_table_file("Warehouse.StockItemStockGroups.csv", "stock_item_groups"),
    _build_table_file("Warehouse.StockItems.csv", "stock_items", item_size="Size"),
)

# Names and required columns of the remaining files: ledgers, purchasing, stock and sensors.
CUSTOMER_TRANSACTIONS = FileLayout(
    "Sales.CustomerTransactions.csv",
    dict(
        CustomerTransactionID=identifier,
        CustomerID=identifier,
        TransactionTypeID=identifier,
        InvoiceID=identifier,
        PaymentMethodID=identifier,
        TransactionDate=day,
        AmountExcludingTax=money,
        TaxAmount=money,
        TransactionAmount=money,
        OutstandingBalance=money,
        FinalizationDate=day,
        IsFinalized=flag,
    ),
    loads_null_word_as_null=True,
)
STOCK_ITEM_TRANSACTIONS = FileLayout(
    "Warehouse.StockItemTransactions.csv",
    dict(
        StockItemTransactionID=identifier,
        StockItemID=identifier,
        TransactionTypeID=identifier,
        CustomerID=identifier,
        InvoiceID=identifier,
        SupplierID=identifier,
        PurchaseOrderID=identifier,
        TransactionOccurredWhen=moment,
        Quantity=integer,
    ),
)
VEHICLE_TEMPERATURES = FileLayout(
    "Warehouse.VehicleTemperatures.csv",
    dict(
        VehicleTemperatureID=identifier,
        VehicleRegistration=text,
        ChillerSensorNumber=integer,
        RecordedWhen=moment,
        Temperature=measurement,
        FullSensorData=text,
    ),
)
OPTIONAL_FILES = (
    FileLayout(
        "Application.PaymentMethods.csv",
        dict(PaymentMethodID=identifier, PaymentMethodName=text),
    ),
    FileLayout(
        "Application.TransactionTypes.csv",
        dict(TransactionTypeID=identifier, TransactionTypeName=text),
    ),
    FileLayout(
        "Purchasing.PurchaseOrderLines.csv",
        dict(
            PurchaseOrderLineID=identifier,
            PurchaseOrderID=identifier,
            StockItemID=identifier,
            OrderedOuters=integer,
            Description=text,
            ReceivedOuters=integer,
            PackageTypeID=identifier,
            ExpectedUnitPricePerOuter=money,
            LastReceiptDate=day,
            IsOrderLineFinalized=flag,
        ),
    ),
    FileLayout(
        "Purchasing.PurchaseOrders.csv",
        dict(
            PurchaseOrderID=identifier,
            SupplierID=identifier,
            OrderDate=day,
            DeliveryMethodID=identifier,
            ContactPersonID=identifier,
            ExpectedDeliveryDate=day,
            SupplierReference=text,
            IsOrderFinalized=flag,
        ),
    ),
    FileLayout(
        "Purchasing.SupplierCategories.csv",
        dict(SupplierCategoryID=identifier, SupplierCategoryName=text),
    ),
    FileLayout(
        "Purchasing.SupplierTransactions.csv",
        dict(
            SupplierTransactionID=identifier,
            SupplierID=identifier,
            TransactionTypeID=identifier,
            PurchaseOrderID=identifier,
            PaymentMethodID=identifier,
            SupplierInvoiceNumber=text,
            TransactionDate=day,
            AmountExcludingTax=money,
            TaxAmount=money,
            TransactionAmount=money,
            OutstandingBalance=money,
            FinalizationDate=day,
            IsFinalized=flag,
        ),
    ),
    CUSTOMER_TRANSACTIONS,
    FileLayout(
        "Warehouse.ColdRoomTemperatures.csv",
        dict(
            ColdRoomTemperatureID=identifier,
            ColdRoomSensorNumber=integer,
            RecordedWhen=moment,
            Temperature=measurement,
        ),
    ),
    FileLayout(
        "Warehouse.StockItemHoldings.csv",
        dict(
            StockItemID=identifier,
            QuantityOnHand=integer,
            BinLocation=text,
            LastStocktakeQuantity=integer,
            LastCostPrice=money,
            ReorderLevel=integer,
            TargetStockLevel=integer,
        ),
    ),
    STOCK_ITEM_TRANSACTIONS,
    VEHICLE_TEMPERATURES,
)
