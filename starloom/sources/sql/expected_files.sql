SELECT file_name, table_name, string_split(required, ' ') AS required
FROM (VALUES
    ('Sales.CustomerTransactions.csv', 'customer_transactions',
     'CustomerTransactionID CustomerID TransactionTypeID InvoiceID PaymentMethodID TransactionDate '
     || 'AmountExcludingTax TaxAmount TransactionAmount OutstandingBalance FinalizationDate IsFinalized'),
    ('Warehouse.StockItemTransactions.csv', 'stock_item_transactions',
     'StockItemTransactionID StockItemID TransactionTypeID CustomerID InvoiceID SupplierID PurchaseOrderID '
     || 'TransactionOccurredWhen Quantity'),
    ('Warehouse.VehicleTemperatures.csv', 'vehicle_temperatures',
     'VehicleTemperatureID VehicleRegistration ChillerSensorNumber RecordedWhen Temperature FullSensorData')
) AS files(file_name, table_name, required)
