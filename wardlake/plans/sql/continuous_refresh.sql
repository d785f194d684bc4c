-- The service ends with the same rows as two one-off refreshes of the same deliveries.
SELECT * FROM ${lakehouse_refresh}
